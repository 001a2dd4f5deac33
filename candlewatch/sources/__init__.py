"""Declared schemas and readers for landing and candle tables."""

from candlewatch.sources import landing, schemas

__all__ = ["landing", "schemas"]
