"""Per-alert chart series: the shared-history path equals building each
alert's series from its own table before it (the general path)."""

from __future__ import annotations

import re

import pytest
from candlewatch.operators import alerts as A
from candlewatch.operators import breakouts, ingest, series
from candlewatch.plans.inputs import Inputs
from candlewatch.plans.lake import Lake, list_names

from . import builders as B


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_shared_history_charts_equal_general_path(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    inp = Inputs(spark, folder)
    states = inp.states.checkpoint()
    fired = breakouts.fired_alerts(states)
    history = A.alert_history(fired, states, inp.stored, save=inp.lake.work_table)
    fast = A.alert_chart_series(fired, history)

    before = A.table_before(history.polls, history.index, states, series.CHART_DAYS)
    slow = (series.chart_frame(before, ["seq"], None)
            .join(fired.select("seq", "alert_type").distinct(), "seq")
            .select("seq", "alert_type", *series.CHART_COLUMNS))

    cols = ["seq", "alert_type", *series.CHART_COLUMNS]
    fast_rows = sorted(tuple(r) for r in fast.select(*cols).collect())
    slow_rows = sorted(tuple(r) for r in slow.select(*cols).collect())
    assert len(fast_rows) == len(slow_rows) > 0
    assert fast_rows == slow_rows
    shared, _other = A.split_shared(history.polls, series.CHART_DAYS)
    assert shared.count() > 0


def test_shared_context_equals_general_path(spark, sf001):
    inp = Inputs(spark, sf001)
    states = inp.states.checkpoint()
    fired = breakouts.fired_alerts(states)
    history = A.alert_history(fired, states, inp.stored, save=inp.lake.work_table)
    fast = A.period_context(history)
    before = A.table_before(history.polls, history.index, states, 120)
    slow = A.context_extremes(before)
    cols = sorted(c for c in slow.columns)
    fast_rows = sorted(tuple(r) for r in fast.select(*cols).collect())
    slow_rows = sorted(tuple(r) for r in slow.select(*cols).collect())
    assert fast_rows == slow_rows
    assert any(r is not None for row in fast_rows for r in row[1:])


DAY = "2025-12-21"


def _one_alert(spark):
    """The fired alert of a small log, and its history."""
    stored = B.stored(spark, [("BTC", "2025-12-20", 9, 10, 8, 9, 1), ("BTC", DAY, 10, 11, 9, 10, 1)])
    polls = B.polls(spark, [B.poll_row(1, "BTC", B.kst(DAY, "10:00"), [B.candle(DAY, 10, 12, 9, 12, 2)])])
    states = breakouts.replay_states(ingest.valid_snapshots(polls), stored)
    fired = breakouts.fired_alerts(states)
    return fired, A.alert_history(fired, states, stored)


def test_extremes_read_each_earlier_day_once(spark):
    """Ranges of 5, 20, 60 and 120 days overlap, and each also has a form one day longer."""
    _fired, history = _one_alert(spark)
    plan = A.day_extremes(history.index)._jdf.queryExecution().optimizedPlan().toString()
    frames = {(int(a), int(b)) for a, b in re.findall(r"RangeFrame, (-\d+), (-\d+)", plan)}
    assert frames and sum(last - first + 1 for first, last in frames) == 120 + 4


def test_outbox_rows_leave_messages_where_they_are(spark):
    fired, history = _one_alert(spark)
    enriched = A.enrich(fired, history).localCheckpoint()
    rows = A.outbox_rows(enriched, history)
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [(r.seq, r.kind) for r in rows.collect()] == [(1, "photo")]


def test_first_rows_of_a_table_are_written_once(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    first = lake.append_new(spark.range(3), "outbox", ["id"])
    assert first.count() == 3 and list_names(spark, lake.path("work")) == []
    again = lake.append_new(spark.range(2, 5), "outbox", ["id"])
    assert sorted(r.id for r in again.collect()) == [2, 3, 4] and lake.read("outbox").count() == 5


def test_chart_series_carry_one_exact_sum(spark):
    """Each symbol's whole series is shuffled to its alerts, so every further sum costs disk."""
    _fired, history = _one_alert(spark)
    sums = [name for name, kind in A.final_series(history.index).dtypes if kind.startswith("decimal")]
    assert sums == ["cum"]


def test_chart_rows_are_made_after_the_last_shuffle(spark):
    day = "2025-12-21"
    stored = B.stored(spark, [("BTC", "2025-12-20", 9, 10, 8, 9, 1), ("BTC", day, 10, 11, 9, 10, 1)])
    polls = B.polls(spark, [B.poll_row(1, "BTC", B.kst(day, "10:00"), [B.candle(day, 10, 12, 9, 12, 2)])])
    states = breakouts.replay_states(ingest.valid_snapshots(polls), stored)
    fired = breakouts.fired_alerts(states)
    charts = A.alert_chart_series(fired, A.alert_history(fired, states, stored))
    plan = charts._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Exchange")
    rows = charts.orderBy("position").select("alert_type", "close_price", "position", "ma5").collect()
    assert [tuple(r) for r in rows] == [("HIGH", 9.0, 0, None), ("HIGH", 10.0, 1, None)]
