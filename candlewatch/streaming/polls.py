"""Structured Streaming over landed poll responses.

The landing table is read as a stream of Parquet files with the declared
schema. Every sink is written in ``foreachBatch`` into one folder per batch
id with overwrite: Spark replays an unfinished batch with the same id and the
same input after a restart, so each batch lands exactly once. Results are
read from those folders.

* Copies of a landing share ``seq`` and ``landed_at``, so a batch is compared with
  what earlier batches saved for its own span of landing times. Nothing is too
  late to count, and no state is kept besides the saved tables.
* Each batch saves the earliest and latest snapshot per symbol-day. These merge in any
  order, so Spark derives the candle table after (or before) any batch from the starting
  table and the batches below, and a repeated batch sees the same table again.
* Alerts follow landing time. Where a poll turns up that landed before polls that earlier
  batches applied to its symbol, that symbol is replayed from the start, and what earlier
  batches raised for it no longer counts.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewatch.functions import candles as C
from candlewatch.functions.clocks import kst_date, poll_key
from candlewatch.operators import alerts as A
from candlewatch.operators import breakouts, feed, ingest, store
from candlewatch.operators.ordered import running_value
from candlewatch.plans.lake import Lake, list_names
from candlewatch.sources import landing
from candlewatch.sources.schemas import ALERT_COLUMNS, CANDLE_COLUMNS, SNAPSHOT_COLUMNS

#: Landing files that one batch takes at most.
FILES_PER_BATCH = 200


def source_path(spark: SparkSession, path: str) -> str:
    """A stream source for a landing table: its folder, or for a single file
    a pattern that matches exactly that file."""
    fs_path = path.rstrip("/")
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(fs_path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return fs_path
    folder, name = posixpath.split(fs_path)
    return posixpath.join(folder, f"[{name[0]}]{name[1:]}")


def poll_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    return landing.stream_quote_polls(spark, source_path(spark, path),
                                      max_files_per_trigger or FILES_PER_BATCH)


def _batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id:010d}"


def _read_batches(lake: Lake, table: str, schema: T.StructType) -> DataFrame:
    names = [n for n in list_names(lake.spark, lake.path(table)) if n.startswith("batch_id=")]
    if not names:
        return lake.spark.createDataFrame([], schema)
    return lake.spark.read.schema(schema).parquet(lake.path(table)).select(*schema.fieldNames())


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    query.awaitTermination()
    return query


# Snapshots, dead letters and feed health -----------------------------------------

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("polled_at", T.TimestampType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("trade_date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ("open_price", "high_price", "low_price", "close_price", "volume")],
])

ERROR_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("failed_at", T.TimestampType()),
])


POLL_SCHEMA = T.StructType([*SNAPSHOT_SCHEMA.fields, T.StructField("class", T.StringType())])


def _save_new_polls(lake: Lake, table: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Save the batch's polls that no earlier batch saved, once each, and
    return them. Only what landed in the same span of time is looked at."""
    columns = POLL_SCHEMA.fieldNames()
    polls = batch.select(*columns).dropDuplicates(["seq"])
    if not batch_id:  # no batch before it, so the polls are written only once
        return lake.overwrite(polls, _batch_folder(table, batch_id))
    polls = lake.work_table(polls, table)
    span = polls.agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last")).head()
    if span["first"] is not None:
        with_batch = T.StructType([*POLL_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
        saved = _read_batches(lake, table, with_batch).where(
            (F.col("batch_id") < batch_id)
            & F.col("landed_at").between(F.lit(span["first"]), F.lit(span["last"])))
        polls = polls.join(saved.select("seq"), "seq", "left_anti").select(*columns)
    return lake.overwrite(polls, _batch_folder(table, batch_id))


def run_snapshots(spark: SparkSession, source: str, lake: Lake,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every distinct poll with its class into ``stream/polls``;
    returns the valid ones as snapshots."""
    classified = ingest.classify_polls(poll_stream(spark, source, max_files_per_trigger))
    _run(classified.writeStream.foreachBatch(
        lambda batch, batch_id: _save_new_polls(lake, "stream/polls", batch, batch_id) and None),
        lake.path("stream/_checkpoints/polls"))
    return _read_batches(lake, "stream/polls", POLL_SCHEMA).where(
        F.col("class") == C.OK).select(*SNAPSHOT_COLUMNS)


def read_stream_errors(lake: Lake) -> DataFrame:
    """The failed polls that ``run_snapshots`` saved, as dead letters."""
    return _read_batches(lake, "stream/polls", POLL_SCHEMA).where(F.col("class") != C.OK).select(
        F.col("seq").alias("response_id"), "symbol", F.col("class").alias("reason"),
        F.col("polled_at").alias("failed_at"))


HEALTH_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("poll_day", T.DateType()),
    *[T.StructField(c, T.LongType()) for c in
      ("polls", *feed.HEALTH_CLASSES, "late")],
])


def run_feed_health(spark: SparkSession, source: str, lake: Lake,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Outcome counts per symbol and Korean poll day. Each batch saves the
    counts of its own new polls; the table is their sum."""
    classified = ingest.classify_polls(poll_stream(spark, source, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        polls = _save_new_polls(lake, "stream/health_polls", batch, batch_id)
        lake.overwrite(feed.health_counts(
            polls.withColumn("poll_day", kst_date(F.col("polled_at"))), ["symbol", "poll_day"]),
            _batch_folder("stream/health_counts", batch_id))

    _run(classified.writeStream.foreachBatch(write), lake.path("stream/_checkpoints/health"))
    return read_feed_health(lake)


def read_feed_health(lake: Lake) -> DataFrame:
    """The counts of every group over all batches."""
    return _read_batches(lake, "stream/health_counts", HEALTH_SCHEMA).groupBy(
        "symbol", "poll_day").agg(*[F.sum(c).alias(c) for c in HEALTH_SCHEMA.fieldNames()[2:]])


# Breakouts ---------------------------------------------------------------

ALERT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("alert_type", T.StringType()),
    T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.DateType()),
    T.StructField("polled_at", T.TimestampType()),
    *[T.StructField(c, T.DoubleType()) for c in ("price", "prev_high", "prev_low")],
])


def newest_on_arrival(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose poll is newer than all that landed before it, per
    symbol-day; the others arrive too late to change anything."""
    day = ["symbol", "trade_date"]
    key = poll_key(F.col("polled_at"), F.col("seq"))
    seen = running_value(snapshots, day, ["landed_at", "seq"], key, None, "_newest", kind="max")
    return seen.where(F.col("_newest").isNull() | (key > F.col("_newest"))).drop("_newest")


_LANDING = T.StructType([T.StructField("t", T.TimestampType()), T.StructField("seq", T.LongType())])
_FOLDED = T.StructType([*[T.StructField(c, T.DoubleType()) for c in CANDLE_COLUMNS],
                        T.StructField("polled_at", T.TimestampType()), T.StructField("seq", T.LongType())])
FOLD_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.DateType()),
    T.StructField("earliest", _FOLDED), T.StructField("latest", _FOLDED)])
APPLIED_SCHEMA = T.StructType([*FOLD_SCHEMA.fields, T.StructField("last_landed", _LANDING)])

CHART_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("alert_type", T.StringType()),
    T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ("open_price", "high_price", "low_price", "close_price", "volume",
       "ma5", "ma20", "ma60", "ma120")],
    T.StructField("position", T.IntegerType()), T.StructField("direction", T.StringType()),
    T.StructField("date_label", T.StringType()), T.StructField("close_label", T.StringType()),
    T.StructField("is_tick", T.BooleanType()),
])

OUTBOX_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()), T.StructField("seq", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in ("alert_type", "symbol", "kind", "message")]])


def read_standing(lake: Lake, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """What the batches (those below ``before``) wrote to ``table``, without rows of a
    symbol from before its last replay."""
    batch = T.StructField("batch_id", T.LongType())
    rows = _read_batches(lake, table, T.StructType([*schema.fields, batch]))
    replays = _read_batches(lake, "stream/replayed", T.StructType([T.StructField("symbol", T.StringType()), batch]))
    if before is not None:
        rows, replays = rows.where(F.col("batch_id") < before), replays.where(F.col("batch_id") < before)
    last = replays.groupBy("symbol").agg(F.max("batch_id").alias("_replayed"))
    return (rows.join(last, "symbol", "left")
            .where(F.col("_replayed").isNull() | (F.col("batch_id") >= F.col("_replayed")))
            .select(*schema.fieldNames()))


class BreakoutSink:
    """``foreachBatch`` body of the breakout stream, over classified polls.

    The batch's snapshots are replayed on the candle table as the batches before
    left it, in the order they landed. Alerts, their outbox rows, chart series and
    the snapshots applied go into one folder per batch.
    """

    def __init__(self, lake: Lake, stored: DataFrame):
        self.lake, self.stored = lake, stored

    def _write(self, df: DataFrame, table: str, batch_id: int) -> DataFrame:
        return self.lake.overwrite(df, _batch_folder(f"stream/{table}", batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = _save_new_polls(self.lake, "stream/arrivals", batch, batch_id)
        polls = new.where(F.col("class") == C.OK).select(*SNAPSHOT_COLUMNS)
        self._write(store.day_folds(polls), "day_folds", batch_id)
        earlier = read_standing(self.lake, "stream/applied_days", APPLIED_SCHEMA, batch_id)
        landed = earlier.groupBy("symbol").agg(F.max("last_landed").alias("_last"))
        first = polls.groupBy("symbol").agg(F.min(A.order_key(A.LANDING_ORDER)).alias("_first"))
        replayed = self._write(first.join(landed, "symbol").where(F.col("_first") < F.col("_last"))
                               .select("symbol"), "replayed", batch_id)
        if not replayed.isEmpty():
            with_batch = T.StructType([*POLL_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
            again = _read_batches(self.lake, "stream/arrivals", with_batch).where(
                (F.col("batch_id") < batch_id) & (F.col("class") == C.OK))
            polls = polls.unionByName(
                again.join(replayed, "symbol", "left_semi").select(*SNAPSHOT_COLUMNS))
            earlier = earlier.join(replayed, "symbol", "left_anti")
        table = store.upsert_folds(self.stored, store.merge_folds(earlier))
        applied = self._write(breakouts.distinct_states(newest_on_arrival(polls), table), "steps", batch_id)
        fired = breakouts.fired_alerts(applied)
        alerts = self._write(fired.select(*ALERT_COLUMNS), "alerts", batch_id)
        if not alerts.isEmpty():
            self._enrich(fired, applied, table, batch_id)
        last = applied.groupBy("symbol", "trade_date").agg(
            F.max(A.order_key(A.LANDING_ORDER)).alias("last_landed"))
        self._write(store.day_folds(applied).join(last, ["symbol", "trade_date"]), "applied_days", batch_id)

    def _enrich(self, fired: DataFrame, applied: DataFrame, table: DataFrame, batch_id: int) -> None:
        # The stream applies polls as they arrive: "before" means by landing.
        history = A.alert_history(fired, applied, table, A.LANDING_ORDER, self.lake.work_table)
        enriched = self._write(A.enrich(fired, history), "enriched", batch_id)
        self._write(A.alert_chart_series(fired, history), "charts", batch_id)
        self._write(A.outbox_rows(enriched, history), "outbox", batch_id)


def run_breakouts(spark: SparkSession, source: str, stored: DataFrame, lake: Lake,
                  max_files_per_trigger: int | None = None, symbols: DataFrame | None = None) -> None:
    """Stream the polls (of ``symbols`` only, if given) into the tables of ``BreakoutSink``."""
    polls = poll_stream(spark, source, max_files_per_trigger)
    if symbols is not None:
        polls = polls.join(symbols.select("symbol"), "symbol", "left_semi")
    _run(ingest.classify_polls(polls).writeStream.foreachBatch(BreakoutSink(lake, stored)),
         lake.path("stream/_checkpoints/applied"))


def read_alerts(lake: Lake) -> DataFrame:
    return read_standing(lake, "stream/alerts", ALERT_SCHEMA)


def read_arrival_errors(lake: Lake) -> DataFrame:
    """Dead letters of the failed polls that the breakout stream saved."""
    return ingest.poll_failures(_read_batches(lake, "stream/arrivals", POLL_SCHEMA))


# Candle table upsert -------------------------------------------------------------

def streamed_candles(lake: Lake, stored: DataFrame, folds: str = "stream/day_folds") -> DataFrame:
    """The candle table after all batches, whatever their split and order."""
    return store.upsert_folds(stored, store.merge_folds(_read_batches(lake, folds, FOLD_SCHEMA)))


def run_upsert(spark: SparkSession, source: str, stored: DataFrame, lake: Lake,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the candle table current: each batch saves its folds, and the table
    they give with ``stored`` is published at the end."""
    snapshots = ingest.valid_snapshots(poll_stream(spark, source, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        lake.overwrite(store.day_folds(batch), _batch_folder("stream/upserts", batch_id))

    _run(snapshots.writeStream.foreachBatch(write), lake.path("stream/_checkpoints/candles"))
    return lake.publish(streamed_candles(lake, stored, "stream/upserts"), "streamed_candles")
