"""candlewatch: daily-candle storage and price-breakout alerts on Apache Spark.

The package turns landed exchange responses (minute polls of the current
daily candle and paged history fetches) into a stored daily OHLCV table, finds
every poll that breaks its day's stored high or low, enriches the alerts with
5/20/60/120-day context, and emits alert, chart-series and dead-letter tables.

Layout:

* ``sources``   - declared schemas and readers for the landing and candle tables.
* ``functions`` - ``Column`` helpers: JSON candle parsing and text labels.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (breakouts,
  upserts, series, ingest, alerts, feed health).
* ``plans``     - end-to-end jobs that read a data folder and write outputs.
* ``streaming`` - the same work as Structured Streaming queries.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
