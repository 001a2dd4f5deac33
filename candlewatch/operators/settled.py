"""Final candles of days that have ended, and what they tell about the polls.

A day's candle is final once it is fetched on a later Korean day. Settled pages
deliver such candles; where several fetches deliver one day, the latest fetch
counts, and within one page the first candle of the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewatch.functions import candles as C
from candlewatch.functions.clocks import kst_date, poll_key
from candlewatch.operators import ingest
from candlewatch.sources.schemas import CANDLE_COLUMNS, STORED_COLUMNS

DAY = ["symbol", "trade_date"]
OUTCOME_DAYS = (0, 1, 5, 20)


def final_candles(pages: DataFrame) -> DataFrame:
    """One final candle per symbol-day from the pages that are ok as a whole.

    Copies of a page need no step of their own: they hold the same candles, and
    one candle a day is kept.
    """
    elements = ingest.page_elements(pages)
    failed = (ingest.page_classes(elements).where(F.col("class") != C.OK)
              .select("fetch_id", "page_no"))
    final = (elements.where(F.col("position").isNotNull() & F.col("is_valid")
                            & (F.col("trade_date") < kst_date(F.col("fetched_at"))))
             .join(failed, ["fetch_id", "page_no"], "left_anti"))
    latest = F.struct("fetched_at", "fetch_id", -F.col("position"))
    return (final.groupBy(*DAY)
            .agg(F.max_by(F.struct(*CANDLE_COLUMNS), latest).alias("final"))
            .select(*DAY, "final.*"))


def settle_candles(table: DataFrame, finals: DataFrame) -> DataFrame:
    """The candle table with final candles in place of polled ones, and days
    that were never polled added. The last applied poll of a day stays."""
    settled = finals.select(*DAY, F.struct(*CANDLE_COLUMNS).alias("final"))
    joined = table.select(*STORED_COLUMNS).join(settled, DAY, "full_outer")
    prices = [F.when(F.col("final").isNotNull(), F.col(f"final.{c}")).otherwise(F.col(c)).alias(c)
              for c in CANDLE_COLUMNS]
    return joined.select(*DAY, *prices, "last_polled_at", "last_seq")


def alert_outcomes(alerts: DataFrame, table: DataFrame, days=OUTCOME_DAYS) -> DataFrame:
    """How the price moved after each alert: the close of its day and of the
    days ``days`` later, and whether the day closed beyond the broken level.

    Each stored day offers its close to the alerts of at most ``len(days)``
    earlier days, so the closes of an alert's day come from one join.
    """
    offers = table.select(
        "symbol", "close_price", "trade_date", F.explode(F.array(*map(F.lit, days))).alias("later"))
    closes = (offers.groupBy("symbol", F.date_sub("trade_date", F.col("later")).alias("trade_date"))
              .agg(*[F.max(F.when(F.col("later") == n, F.col("close_price"))).alias(f"close_{n}")
                     for n in days]))
    price = F.col("price")
    changes = [F.when(price != 0, (F.col(f"close_{n}") - price) / F.nullif(price, F.lit(0.0)) * 100)
               .alias(f"change_{n}") for n in days]
    held = (F.when(F.col("alert_type") == "HIGH", F.col("close_0") > F.col("prev_high"))
            .otherwise(F.col("close_0") < F.col("prev_low")))
    return alerts.join(closes, DAY, "left").select(
        "seq", "alert_type", "symbol", "trade_date", "price", *[f"close_{n}" for n in days],
        *changes, held.alias("held"))


def symbol_day_ranges(snapshots: DataFrame, finals: DataFrame) -> DataFrame:
    """Per polled symbol-day, how far the final candle lies beyond the last
    snapshot, in percent. ``snapshots`` holds each poll once."""
    names = ("high", "low", "close")
    last = F.max_by(F.struct(*[F.col(f"{n}_price").alias(f"last_{n}") for n in names]),
                    poll_key(F.col("polled_at"), F.col("seq")))
    polled = (snapshots.groupBy(*DAY).agg(F.count(F.lit(1)).alias("polls"), last.alias("last"))
              .select(*DAY, "polls", "last.*"))
    final = finals.select(*DAY, *[F.col(f"{n}_price").alias(f"final_{n}") for n in names])

    def missed(name: str) -> Column:
        grown = F.col(f"final_{name}") - F.col(f"last_{name}")
        grown = -grown if name == "low" else grown
        return (grown / F.nullif(F.col(f"last_{name}"), F.lit(0.0)) * 100).alias(f"{name}_missed_pct")

    return polled.join(final, DAY, "left").select("*", *[missed(n) for n in names])
