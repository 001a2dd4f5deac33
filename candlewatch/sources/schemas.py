"""Declared schemas of every table the jobs read or write.

Schemas are always declared, never inferred, so a malformed landing file
cannot silently change a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

QUOTE_POLLS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

HISTORY_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("requested_count", T.IntegerType()),
    T.StructField("cursor_to", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Candles fetched again after their days ended; one page per fetch.
SETTLED_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Which monitor run handled which poll; a run that died has no commit time.
POLL_COMMITS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# The stored daily candle table. last_polled_at / last_seq identify the last
# poll applied to a row; both are null for rows loaded from history.
DAILY_CANDLES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("last_polled_at", T.TimestampType()),
    T.StructField("last_seq", T.LongType()),
])

WATCHLISTS = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("raw_symbols", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

CANDLE_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "volume"]
STORED_COLUMNS = ["symbol", "trade_date", *CANDLE_COLUMNS, "last_polled_at", "last_seq"]

# Feed field names of a daily candle, in the order the stored columns use them.
FEED_FIELDS = {
    "open_price": "opening_price",
    "high_price": "high_price",
    "low_price": "low_price",
    "close_price": "trade_price",
    "volume": "candle_acc_trade_volume",
}
FEED_DAY_FIELD = "candle_date_time_kst"

SNAPSHOT_COLUMNS = ["seq", "symbol", "polled_at", "landed_at", "trade_date", *CANDLE_COLUMNS]

ALERT_COLUMNS = ["seq", "alert_type", "symbol", "trade_date", "polled_at", "price",
                 "prev_high", "prev_low"]

HORIZONS = (5, 20, 60, 120)
