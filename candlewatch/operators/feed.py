"""Feed monitoring: poll outcomes, late landings, poll cadence and the moves
the one-minute polls cannot see."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewatch.functions import candles as C
from candlewatch.functions import labels as L
from candlewatch.functions.clocks import clock_label, kst_date, poll_key, seconds_between
from candlewatch.operators.ordered import (
    DEFAULT_BUCKET_SECONDS,
    previous_value,
    running_value,
    time_bucket,
)

POLL_INTERVAL_SECONDS = 60
HEALTH_CLASSES = (C.OK, C.NO_RESPONSE, C.HTTP_ERROR, C.INVALID_JSON, C.NOT_ARRAY, C.EMPTY,
                  C.BAD_CANDLE)


def is_late(interval_seconds: int = POLL_INTERVAL_SECONDS):
    """A landing more than one poll interval after its poll."""
    return seconds_between(F.col("landed_at"), F.col("polled_at")) > interval_seconds


def health_counts(classified: DataFrame, group: list[str],
                  interval_seconds: int = POLL_INTERVAL_SECONDS) -> DataFrame:
    """Counts of poll outcomes per group; classified rows must be distinct polls."""
    aggs = [F.count(F.lit(1)).alias("polls")]
    aggs += [F.count(F.when(F.col("class") == c, 1)).alias(c) for c in HEALTH_CLASSES]
    aggs.append(F.count(F.when(is_late(interval_seconds), 1)).alias("late"))
    return classified.groupBy(*group).agg(*aggs)


def feed_health_daily(classified: DataFrame) -> DataFrame:
    """Per symbol and Korean calendar day of polling: outcome counts."""
    rows = classified.dropDuplicates(["seq"]).withColumn("poll_day", kst_date(F.col("polled_at")))
    return health_counts(rows, ["symbol", "poll_day"])


def late_landings(polls: DataFrame, interval_seconds: int = POLL_INTERVAL_SECONDS,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Polls that landed more than one interval after they were made, and
    whether a newer poll of the same symbol landed before them."""
    distinct = polls.select("seq", "symbol", "polled_at", "landed_at").dropDuplicates(["seq"])
    later = running_value(distinct, ["symbol"], ["polled_at", "seq"], F.col("landed_at"),
                          time_bucket(F.col("polled_at"), bucket_seconds), "_later_landing",
                          kind="min", after=True)
    delay = seconds_between(F.col("landed_at"), F.col("polled_at"))
    return (later.where(delay > interval_seconds)
            .select("seq", "symbol", "polled_at", "landed_at", delay.alias("delay_seconds"),
                    F.coalesce(F.col("_later_landing") < F.col("landed_at"), F.lit(False))
                    .alias("overtaken")))


def poll_gaps(snapshots: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per symbol and trading day: valid polls, first and last poll time and
    the longest gap between consecutive polls, in seconds."""
    prev = running_value(snapshots, ["symbol", "trade_date"], ["polled_at", "seq"],
                         F.struct("seq", "polled_at"),
                         time_bucket(F.col("polled_at"), bucket_seconds), "_prev")
    rows = prev.where(F.col("_prev").isNull() | (F.col("_prev.seq") != F.col("seq")))
    gap = seconds_between(F.col("polled_at"), F.col("_prev.polled_at"))
    return rows.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("polls"),
        F.min("polled_at").alias("first_poll_at"),
        F.max("polled_at").alias("last_poll_at"),
        F.max(gap).alias("max_gap_seconds"))


def unseen_extremes(snapshots: DataFrame) -> DataFrame:
    """Per symbol-day: how far the feed's final high and low lie beyond any
    polled price. Copies change nothing (``count(distinct seq)``, max, min)."""
    key = poll_key(F.col("polled_at"), F.col("seq"))
    agg = snapshots.groupBy("symbol", "trade_date").agg(
        F.count_distinct("seq").alias("polls"),
        F.max("close_price").alias("max_polled_price"),
        F.min("close_price").alias("min_polled_price"),
        F.max_by(F.struct("high_price", "low_price"), key).alias("_final"))
    return agg.select(
        "symbol", "trade_date", "polls", "max_polled_price", "min_polled_price",
        F.col("_final.high_price").alias("final_high"),
        F.col("_final.low_price").alias("final_low"),
        (F.try_divide(F.col("_final.high_price") - F.col("max_polled_price"),
                      F.col("_final.high_price")) * 100).alias("high_unseen_pct"),
        (F.try_divide(F.col("min_polled_price") - F.col("_final.low_price"),
                      F.col("_final.low_price")) * 100).alias("low_unseen_pct"))


def approx_active_symbols(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols with a valid poll per trading day (HyperLogLog++)."""
    return snapshots.groupBy("trade_date").agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("approx_symbols"))


def time_labels(snapshots: DataFrame) -> DataFrame:
    """Poll time in Korean time and the short trading-day label."""
    return snapshots.select("seq", clock_label(F.col("polled_at")).alias("time_label"),
                            L.date_label(F.col("trade_date")).alias("date_label"))


def intraday_candles(snapshots: DataFrame) -> DataFrame:
    """Hourly candles (UTC hours) of the polled prices; each poll comes once.

    The feed's volume counts up over the day, so an hour's volume is what its last
    snapshot has beyond that of the day's hour before.
    """
    key = poll_key(F.col("polled_at"), F.col("seq"))
    hour = F.timestamp_seconds(F.floor(F.unix_micros("polled_at") / 3_600_000_000) * 3600)
    hours = snapshots.groupBy("symbol", "trade_date", hour.alias("hour_start")).agg(
        F.min_by("close_price", key).alias("open_price"),
        F.max("close_price").alias("high_price"),
        F.min("close_price").alias("low_price"),
        F.max_by("close_price", key).alias("close_price"),
        F.max_by("volume", key).alias("_volume"),
        F.count(F.lit(1)).alias("polls"))
    before = F.lag("_volume", 1, 0.0).over(
        Window.partitionBy("symbol", "trade_date").orderBy("hour_start"))
    return hours.withColumn("volume", F.col("_volume") - before).select(
        "symbol", "trade_date", "hour_start", "open_price", "high_price", "low_price",
        "close_price", "volume", "polls")


def alert_delivery_latency(alerts: DataFrame, commits: DataFrame,
                           target_seconds: int = POLL_INTERVAL_SECONDS) -> DataFrame:
    """Time from each alert's poll to the first run that committed it; null where
    no run did."""
    first = commits.groupBy("seq").agg(F.min("committed_at").alias("outbox_at"))
    latency = seconds_between(F.col("outbox_at"), F.col("polled_at"))
    return alerts.join(first, "seq", "left").select(
        "seq", "alert_type", "symbol", "polled_at", "outbox_at", latency.alias("latency_seconds"),
        (latency <= target_seconds).alias("within_target"))


def uncommitted_polls(polls: DataFrame, commits: DataFrame) -> DataFrame:
    """Polls that no run has committed, each once."""
    done = commits.where(F.col("committed_at").isNotNull()).select("seq")
    return polls.select("seq", "symbol", "polled_at", "landed_at").dropDuplicates(["seq"]).join(
        done, "seq", "left_anti")


def monitor_run_report(commits: DataFrame, classified: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per monitor run: polls handled, those it was the first to commit, failed ones, the
    alerts of its new polls, the longest wait of one, and the time since the run before.

    ``commits`` says which run handled which poll, ``classified`` has the class of each
    landed poll; copies in either count once. A run that died has no ``committed_at``.
    """
    handled = commits.groupBy("run_id", "seq").agg(F.max("committed_at").alias("committed_at"))
    first = handled.where(F.col("committed_at").isNotNull()).groupBy("seq").agg(
        F.min(F.struct("committed_at", "run_id")).alias("first"))
    polls = classified.select("seq", "landed_at", (F.col("class") != "ok").alias("failed")).dropDuplicates(["seq"])
    raised = alerts.groupBy("seq").agg(F.count(F.lit(1)).alias("raised"))
    told = handled.join(first, "seq", "left").join(polls, "seq", "left").join(raised, "seq", "left")
    is_new = F.coalesce(F.col("first.run_id") == F.col("run_id"), F.lit(False))
    wait = seconds_between(F.col("first.committed_at"), F.col("landed_at"))
    runs = told.groupBy("run_id").agg(
        F.max("committed_at").alias("committed_at"), F.count(F.lit(1)).alias("polls"),
        F.count_if(is_new).alias("new_polls"), F.count_if("failed").alias("failed_polls"),
        F.coalesce(F.sum(F.when(is_new, F.col("raised"))), F.lit(0)).alias("alerts"),
        F.max(F.when(is_new, wait)).alias("max_wait_seconds"))
    times = runs.select("committed_at", F.lit(0).alias("_all")).where(F.col("committed_at").isNotNull()).distinct()
    times = previous_value(times, ["_all"], ["committed_at"], F.col("committed_at"),
                           time_bucket(F.col("committed_at"), 86_400), "_before").drop("_all")
    return runs.join(times, "committed_at", "left").select(
        "run_id", "committed_at", "polls", "new_polls", "failed_polls", "alerts", "max_wait_seconds",
        seconds_between(F.col("committed_at"), F.col("_before")).alias("gap_seconds"))
