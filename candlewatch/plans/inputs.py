"""The input tables of one data folder, read once per job with declared schemas,
plus the derived frames most jobs start from."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from candlewatch.operators import breakouts, ingest, settled
from candlewatch.plans.lake import Lake
from candlewatch.sources import landing

AS_OF_CONF = "spark.candlewatch.asOf"
CUTOFF_CONF = "spark.candlewatch.cutoff"
# Report date of trailing-range jobs when none is configured: the last day of
# the stored history the monitor starts from.
DEFAULT_AS_OF = dt.date(2025, 2, 28)
# Moment for rebuilding the table as it stood, when none is configured.
DEFAULT_CUTOFF = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)
LAST_RUN_CONF = "spark.candlewatch.lastRunAt"
# When the monitor last ran, when neither the caller nor the session says so.
DEFAULT_LAST_RUN = dt.datetime(2025, 3, 16, 10, tzinfo=dt.timezone.utc)


class Inputs:
    """Lazily read tables of a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def lake(self) -> Lake:
        return Lake.for_input(self.spark, self.data_dir)

    @cached_property
    def polls(self) -> DataFrame:
        return landing.quote_polls(self.spark, self.data_dir)

    @cached_property
    def pages(self) -> DataFrame:
        return landing.history_pages(self.spark, self.data_dir)

    @cached_property
    def final_candles(self) -> DataFrame:
        """The feed's final candle of each ended day, written once."""
        pages = landing.settled_pages(self.spark, self.data_dir)
        return self.lake.work_table(settled.final_candles(pages), "final-candles")

    @cached_property
    def stored(self) -> DataFrame:
        return landing.daily_candles(self.spark, self.data_dir)

    @cached_property
    def watchlists(self) -> DataFrame:
        return landing.watchlists(self.spark, self.data_dir)

    @cached_property
    def classified(self) -> DataFrame:
        """Every poll landing with its class (copies included)."""
        return ingest.classify_polls(self.polls)

    @cached_property
    def snapshots(self) -> DataFrame:
        """Valid poll snapshots, copies not collapsed; parsed once and written
        to the lake's work folder, since most jobs read them more than once."""
        return self.lake.work_table(ingest.valid_snapshots(self.polls), "snapshots")

    @cached_property
    def distinct_snapshots(self) -> DataFrame:
        """Valid poll snapshots, one per ``seq``."""
        return self.snapshots.dropDuplicates(["seq"])

    @cached_property
    def states(self) -> DataFrame:
        """Applied snapshots of the replay with the state each is compared with."""
        return breakouts.replay_states(self.snapshots, self.stored)

    @cached_property
    def alerts(self) -> DataFrame:
        return breakouts.fired_alerts(self.states)

    @property
    def as_of(self) -> dt.date:
        value = self.spark.conf.get(AS_OF_CONF, None)
        return dt.date.fromisoformat(value) if value else DEFAULT_AS_OF

    def _moment(self, conf: str, default: dt.datetime) -> dt.datetime:
        value = self.spark.conf.get(conf, None)
        if not value:
            return default
        parsed = dt.datetime.fromisoformat(value)
        return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)

    @property
    def cutoff(self) -> dt.datetime:
        return self._moment(CUTOFF_CONF, DEFAULT_CUTOFF)

    @property
    def last_run_at(self) -> dt.datetime:
        return self._moment(LAST_RUN_CONF, DEFAULT_LAST_RUN)
