"""Small tables built by tests. All prices, symbols and responses here are
made up for the tests; they are not market data."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from candlewatch.sources import schemas

UTC = dt.timezone.utc
KST = dt.timezone(dt.timedelta(hours=9))


def kst(day: str, hhmm: str) -> dt.datetime:
    """A Korean wall-clock time as an aware datetime."""
    return dt.datetime.fromisoformat(f"{day}T{hhmm}:00").replace(tzinfo=KST)


def candle(day: str, o, h, lo, c, v, sep: str = "T", **extra) -> dict:
    item = {"market": "KRW-X", "candle_date_time_kst": f"{day}{sep}00:00:00",
            "opening_price": o, "high_price": h, "low_price": lo, "trade_price": c,
            "candle_acc_trade_volume": v}
    item.update(extra)
    return item


def poll_row(seq: int, symbol: str, polled_at: dt.datetime, body, status: int | None = 200,
             landed_at: dt.datetime | None = None) -> tuple:
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    landed = landed_at or polled_at + dt.timedelta(seconds=1)
    return (seq, symbol, f"KRW-{symbol}", polled_at, landed, status, text)


def polls(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.QUOTE_POLLS)


def stored(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (symbol, day, open, high, low, close, volume[, last_polled_at, last_seq])."""
    full = []
    for r in rows:
        r = tuple(r) + (None,) * (9 - len(r))
        full.append((r[0], dt.date.fromisoformat(r[1]) if isinstance(r[1], str) else r[1],
                     *[None if x is None else float(x) for x in r[2:7]], r[7], r[8]))
    return spark.createDataFrame(full, schemas.DAILY_CANDLES)


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (fetch_id, page_no, symbol, fetched_at, status, body)."""
    full = []
    for fetch_id, page_no, symbol, fetched_at, status, body in rows:
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        full.append((fetch_id, page_no, symbol, f"KRW-{symbol}", 200 if page_no == 0 else 165,
                     None, fetched_at, status, text))
    return spark.createDataFrame(full, schemas.HISTORY_PAGES)


def watchlists(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (list_id, channel, raw_symbols)."""
    at = dt.datetime(2025, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([(i, ch, raw, at) for i, ch, raw in rows], schemas.WATCHLISTS)


def daily_history(symbol: str, last_day: dt.date, days: int, start_price: float = 100.0
                  ) -> list[dict]:
    """``days`` consecutive daily candles ending at ``last_day``, newest first."""
    out = []
    for i in range(days):
        day = last_day - dt.timedelta(days=i)
        p = start_price + days - i
        out.append(candle(day.isoformat(), p, p + 1, p - 1, p, 1.0))
    return out
