"""Breakout detection: which polls broke their day's stored high or low.

A monitor run compares each poll's current price (``close_price`` of the
snapshot) with the day's row in the candle table: ``HIGH`` when the price is
strictly above the stored high, ``LOW`` when strictly below the stored low.
Both can fire on a corrupt row. After the comparison the poll's snapshot is
written to the table, so the next poll of the day compares with the feed's
high and low as of the previous poll - not with a running maximum of prices.
A poll whose day has no stored row only inserts it and never alerts.

``breakout_replay`` answers the question for a whole poll log at once,
exactly as successive once-per-poll runs would, with no per-symbol loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewatch.functions.clocks import poll_key
from candlewatch.operators.ordered import previous_value, time_bucket
from candlewatch.sources.schemas import ALERT_COLUMNS, CANDLE_COLUMNS

DAY = ["symbol", "trade_date"]


def stored_key(stored: DataFrame) -> Column:
    """Poll key of the last poll applied to a stored row; null for rows
    loaded from history (they skip nothing)."""
    return F.when(F.col("last_polled_at").isNotNull(),
                  poll_key(F.col("last_polled_at"),
                           F.coalesce(F.col("last_seq"), F.lit(-(2 ** 63)))))


def with_stored_day(snapshots: DataFrame, stored: DataFrame) -> DataFrame:
    """Attach the stored row of each snapshot's day (``stored_*`` columns)."""
    day = stored.select(
        *DAY,
        F.lit(True).alias("stored_exists"),
        F.col("open_price").alias("stored_open"),
        F.col("high_price").alias("stored_high"),
        F.col("low_price").alias("stored_low"),
        F.col("close_price").alias("stored_close"),
        F.col("volume").alias("stored_volume"),
        stored_key(stored).alias("stored_key"),
    )
    return snapshots.join(day, DAY, "left")


def kept_snapshots(snapshots: DataFrame, stored: DataFrame) -> DataFrame:
    """Snapshots that change the table: newer than their stored row's last
    applied poll (all of them when the row has none or does not exist).
    Copies are not collapsed here."""
    joined = with_stored_day(snapshots, stored)
    key = poll_key(F.col("polled_at"), F.col("seq"))
    return joined.where(F.col("stored_key").isNull() | (key > F.col("stored_key")))


def replay_states(snapshots: DataFrame, stored: DataFrame, bucket_seconds: int | None = None
                  ) -> DataFrame:
    """Every kept snapshot (copies once) with the state it is compared with.

    The ``prev_*`` columns give that state: the day's previous kept snapshot, else its
    stored row, else null. Nothing else is added, as jobs write the states to disk.
    ``bucket_seconds`` splits each symbol-day over several tasks.
    """
    # Copies collapse first, with a map-side combine, so a response landed
    # many times never piles up in one window partition.
    return distinct_states(snapshots.dropDuplicates(["seq"]), stored, bucket_seconds)


def distinct_states(snapshots: DataFrame, stored: DataFrame, bucket_seconds: int | None = None
                    ) -> DataFrame:
    """``replay_states`` of snapshots that hold no copies. The lookup of the stored row and
    that of the previous snapshot share one shuffle by symbol-day."""
    kept = kept_snapshots(snapshots, stored)
    value = F.struct("seq", *CANDLE_COLUMNS[1:])
    bucket = time_bucket(F.col("polled_at"), bucket_seconds) if bucket_seconds else None
    states = previous_value(kept, DAY, ["polled_at", "seq"], value, bucket, "prev")
    # Guard: a copy that slipped through would follow its original directly.
    states = states.where(F.col("prev").isNull() | (F.col("prev.seq") != F.col("seq")))
    has_prev = F.col("prev").isNotNull()
    return states.select(
        *snapshots.columns,
        (has_prev | F.coalesce("stored_exists", F.lit(False))).alias("has_state"),
        F.when(has_prev, F.col("prev.high_price")).otherwise(F.col("stored_high")).alias("prev_high"),
        F.when(has_prev, F.col("prev.low_price")).otherwise(F.col("stored_low")).alias("prev_low"),
        F.when(has_prev, F.col("prev.close_price")).otherwise(F.col("stored_close"))
        .alias("prev_close"),
        F.when(has_prev, F.col("prev.volume")).otherwise(F.col("stored_volume"))
        .alias("prev_volume"),
    )


def fired_alerts(states: DataFrame) -> DataFrame:
    """One row per alert: HIGH when price > prev_high, LOW when price < prev_low."""
    types = F.filter(F.array(
        F.when(F.col("close_price") > F.col("prev_high"), F.lit("HIGH")),
        F.when(F.col("close_price") < F.col("prev_low"), F.lit("LOW"))),
        lambda t: t.isNotNull())
    return (states.where(F.col("has_state"))
            .withColumn("alert_type", F.explode(types))
            .withColumn("price", F.col("close_price")))


def breakout_replay(snapshots: DataFrame, stored: DataFrame, bucket_seconds: int | None = None
                    ) -> DataFrame:
    """Every alert that successive once-per-poll runs raise over a poll log."""
    return fired_alerts(replay_states(snapshots, stored, bucket_seconds)).select(*ALERT_COLUMNS)


def prior_candle_lookup(snapshots: DataFrame, stored: DataFrame) -> DataFrame:
    """Each snapshot with the stored row of its day as the table stands before
    the run; ``action`` says whether applying it inserts or updates."""
    day = stored.select(*DAY, F.col("high_price").alias("stored_high"),
                        F.col("low_price").alias("stored_low"),
                        F.lit(True).alias("_exists"))
    return (snapshots.join(day, DAY, "left")
            .select("seq", "symbol", "trade_date", "polled_at",
                    F.col("close_price").alias("price"), "stored_high", "stored_low",
                    F.when(F.col("_exists"), F.lit("update")).otherwise(F.lit("insert"))
                    .alias("action")))


def new_high_alerts(lookup: DataFrame) -> DataFrame:
    """Single-cycle check: polls above their day's unchanged stored high."""
    return (lookup.where(F.col("price") > F.col("stored_high"))
            .select("seq", "symbol", "trade_date", "polled_at", "price", "stored_high"))


def new_low_alerts(lookup: DataFrame) -> DataFrame:
    """Single-cycle check: polls below their day's unchanged stored low."""
    return (lookup.where(F.col("price") < F.col("stored_low"))
            .select("seq", "symbol", "trade_date", "polled_at", "price", "stored_low"))


def daily_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per symbol and trading day: alert counts, first/last alert time and
    the most extreme breakout prices."""
    is_high = F.col("alert_type") == "HIGH"
    is_low = F.col("alert_type") == "LOW"
    return alerts.groupBy(*DAY).agg(
        F.count(F.when(is_high, 1)).alias("high_alerts"),
        F.count(F.when(is_low, 1)).alias("low_alerts"),
        F.min("polled_at").alias("first_alert_at"),
        F.max("polled_at").alias("last_alert_at"),
        F.max(F.when(is_high, F.col("price"))).alias("top_price"),
        F.min(F.when(is_low, F.col("price"))).alias("bottom_price"),
    )
