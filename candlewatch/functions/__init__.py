"""Column helpers: response parsing, clocks and text labels."""

from candlewatch.functions import candles, clocks, labels

__all__ = ["candles", "clocks", "labels"]
