"""Structured Streaming jobs over landed poll responses.

Each job streams the ``quote_polls`` landing table of a data folder to the
end of what has landed (``availableNow``), with its checkpoint in the lake of
that folder, and returns the table the stream maintains. Running a job again
resumes from its checkpoint: nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewatch.operators import feed
from candlewatch.plans.inputs import Inputs
from candlewatch.plans.jobs import append_errors
from candlewatch.plans.lake import Lake
from candlewatch.sources import landing, schemas
from candlewatch.sources.schemas import STORED_COLUMNS
from candlewatch.streaming import polls as P


def _source(data_dir: str) -> str:
    return landing.table_path(data_dir, "quote_polls")


def stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed snapshot per distinct valid poll, from the poll stream."""
    return P.run_snapshots(spark, _source(data_dir), Lake.for_input(spark, data_dir))


def stream_error_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters of every failed poll of the stream, each once."""
    lake = Lake.for_input(spark, data_dir)
    P.run_snapshots(spark, _source(data_dir), lake)
    return P.read_stream_errors(lake)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-symbol, per-day poll outcome counts."""
    return P.run_feed_health(spark, _source(data_dir), Lake.for_input(spark, data_dir))


def _breakouts(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.for_input(spark, data_dir)
    stored = landing.daily_candles(spark, data_dir)
    P.run_breakouts(spark, _source(data_dir), stored, lake)
    return lake


def stream_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breakout alerts raised as polls arrive, with state per symbol-day."""
    return P.read_alerts(_breakouts(spark, data_dir))


def alert_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each streamed alert's poll to the run that committed it."""
    return feed.alert_delivery_latency(stream_breakouts(spark, data_dir),
                                       landing.poll_commits(spark, data_dir))


def monitor_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each monitor run handled, raised and how late it was; writes the polls that
    no run committed."""
    inp = Inputs(spark, data_dir)
    commits = landing.poll_commits(spark, data_dir)
    inp.lake.publish(feed.uncommitted_polls(inp.polls, commits), "uncommitted_polls")
    return feed.monitor_run_report(commits, inp.classified, stream_breakouts(spark, data_dir))


def stream_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each streamed alert with its message in the delivery outbox, once."""
    return P.read_standing(_breakouts(spark, data_dir), "stream/outbox", P.OUTBOX_SCHEMA)


def stream_alert_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart series of each streamed alert, from the table the stream
    had left just before it."""
    return P.read_standing(_breakouts(spark, data_dir), "stream/charts", P.CHART_SCHEMA)


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candle table kept current from the poll stream."""
    lake = Lake.for_input(spark, data_dir)
    stored = landing.daily_candles(spark, data_dir)
    return P.run_upsert(spark, _source(data_dir), stored, lake)
