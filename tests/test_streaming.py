"""Streams give the whole-table results, whatever the batch split, and a
restart from the checkpoint neither loses nor repeats anything."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import candlewatch
from candlewatch.operators import ingest
from candlewatch.plans.lake import Lake, path_exists
from candlewatch.sources import landing, schemas
from candlewatch.streaming import polls as P

from . import builders

SQL_DIR = os.path.join(os.path.dirname(candlewatch.__file__), "streaming")


def _sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


@pytest.fixture(scope="module")
def split_landing(spark, sf0001, tmp_path_factory):
    """The poll table cut into five files in landing order, as a poller
    would land them; built from the table with Spark."""
    polls = landing.read_table(spark, sf0001, "quote_polls")
    ranked = polls.withColumn("_part", F.ntile(5).over(Window.orderBy("landed_at", "seq")))
    folder = tmp_path_factory.mktemp("split")
    parts = []
    for i in range(1, 6):
        out = str(folder / f"part-{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        parts.append(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")))
    return parts


def _stage(parts, upto, source):
    os.makedirs(source, exist_ok=True)
    for i, path in enumerate(parts[:upto]):
        target = os.path.join(source, f"landing-{i:03d}.parquet")
        if not os.path.exists(target):
            os.link(path, target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _poll(seq: int, polled: str, landed: str, price: float, day: str = "2025-03-02") -> tuple:
    """A made-up landing of one good response."""
    body = json.dumps([{"candle_date_time_kst": f"{day}T00:00:00", "opening_price": 10.0,
                        "high_price": price, "low_price": price, "trade_price": price,
                        "candle_acc_trade_volume": 1.0}])
    at = [dt.datetime.fromisoformat(f"2025-03-{x}") for x in (polled, landed)]
    return seq, "X", "KRW-X", *at, 200, body


def test_alerts_follow_landing_time_across_batches(spark, tmp_path):
    """Poll 3 is made before poll 5 and lands after it, but in an earlier batch: it comes
    too late to count. Poll 4 has a stale date. The last batch is run again after its end."""
    batches = [[_poll(1, "02 01:00", "02 01:00", 10.0), _poll(2, "02 01:01", "02 01:01", 12.0)],
               [_poll(3, "02 01:02", "02 09:00", 13.0), _poll(4, "02 09:00", "02 09:00", 5.0, "2020-01-01")],
               [_poll(5, "02 01:03", "02 08:00", 14.0), _poll(2, "02 01:01", "02 01:01", 12.0)]]
    source, lake = str(tmp_path / "landing"), Lake(spark, str(tmp_path / "lake"))
    stored = spark.createDataFrame([], schemas.DAILY_CANDLES)

    def found() -> list[tuple]:
        return sorted((r.seq, r.alert_type, r.prev_high) for r in P.read_alerts(lake).collect())

    for rows in batches:
        spark.createDataFrame(rows, schemas.QUOTE_POLLS).coalesce(1).write.mode("append").parquet(source)
        snapshots = P.run_snapshots(spark, source, lake)
        health = P.run_feed_health(spark, source, lake)
        P.run_breakouts(spark, source, stored, lake)
    assert sorted(r.seq for r in snapshots.collect()) == [1, 2, 3, 4, 5]
    assert sum(r.polls for r in health.collect()) == 5
    assert found() == [(2, "HIGH", 10.0), (5, "HIGH", 12.0)]
    outbox = P.read_standing(lake, "stream/outbox", P.OUTBOX_SCHEMA)
    assert sorted(r.seq for r in outbox.collect()) == [2, 5]

    last = ingest.classify_polls(spark.createDataFrame(batches[2], schemas.QUOTE_POLLS))
    P.BreakoutSink(lake, stored)(last, 2)
    assert found() == [(2, "HIGH", 10.0), (5, "HIGH", 12.0)]


def test_charts_show_the_table_just_before_each_alert(spark, tmp_path):
    """Two stored days, then three polls of the next one; the last two raise an alert each."""
    source, lake = str(tmp_path / "landing"), Lake(spark, str(tmp_path / "lake"))
    table = builders.stored(spark, [
        ("X", "2025-02-28", 10, 12, 8, 11, 1), ("X", "2025-03-01", 11, 13, 9, 12, 1), ("Y", "2025-03-01", 1, 1, 1, 1, 1)])
    for rows in ([_poll(1, "02 01:00", "02 01:00", 10.0)],
                 [_poll(2, "02 01:01", "02 01:01", 12.0), _poll(3, "02 01:02", "02 01:02", 14.0)]):
        spark.createDataFrame(rows, schemas.QUOTE_POLLS).coalesce(1).write.mode("append").parquet(source)
        P.run_breakouts(spark, source, table, lake)
    charts = P.read_standing(lake, "stream/charts", P.CHART_SCHEMA).orderBy("seq", "trade_date").collect()
    assert [(r.seq, r.alert_type, r.symbol, r.trade_date.isoformat(), r.open_price, r.high_price, r.low_price,
             r.close_price, r.position, r.direction) for r in charts] == [
        (2, "HIGH", "X", "2025-02-28", 10, 12, 8, 11, 0, "up"),
        (2, "HIGH", "X", "2025-03-01", 11, 13, 9, 12, 1, "up"),
        (2, "HIGH", "X", "2025-03-02", 10, 10, 10, 10, 2, "flat"),
        (3, "HIGH", "X", "2025-02-28", 10, 12, 8, 11, 0, "up"),
        (3, "HIGH", "X", "2025-03-01", 11, 13, 9, 12, 1, "up"),
        (3, "HIGH", "X", "2025-03-02", 10, 12, 12, 12, 2, "up")]
    assert {r.ma5 for r in charts} == {None}


def test_first_batch_writes_its_polls_once(spark, tmp_path):
    source, lake = str(tmp_path / "landing"), Lake(spark, str(tmp_path / "lake"))
    rows = [_poll(1, "02 01:00", "02 01:00", 10.0)] * 2
    spark.createDataFrame(rows, schemas.QUOTE_POLLS).coalesce(1).write.parquet(source)
    assert [r.seq for r in P.run_snapshots(spark, source, lake).collect()] == [1]
    assert not path_exists(spark, lake.path("work/stream/polls"))
