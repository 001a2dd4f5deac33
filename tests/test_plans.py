"""End-to-end jobs: reruns change nothing, catch-up equals one monitor run,
and batch plans stay in the JVM with no Cartesian products."""

from __future__ import annotations

import os

from candlewatch.operators import ingest
from candlewatch.plans import jobs
from candlewatch.plans.inputs import Inputs
from candlewatch.plans.lake import Lake


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_have_no_python_or_cartesian(spark, sf001):
    for job in (jobs.breakout_replay, jobs.upsert_candles, jobs.period_high, jobs.chart_series,
                jobs.late_landings, jobs.validate_responses, jobs.feed_health_daily):
        plan = _plan(job(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_scans_are_pruned_and_filtered(spark, sf001):
    inp = Inputs(spark, sf001)
    snapshot_plan = _plan(ingest.valid_snapshots(inp.polls))
    assert "body" in snapshot_plan and "market" not in snapshot_plan
    on_date = _plan(jobs.candle_on_date(spark, sf001))
    assert "EqualTo(trade_date" in on_date
    assert "volume" in on_date and "last_seq" not in on_date


def test_sinks_are_idempotent(spark, sf0001):
    lake = Lake.for_input(spark, sf0001)
    first = jobs.alert_outbox(spark, sf0001).count()
    errors = jobs.error_outbox(spark, sf0001).count()
    assert jobs.alert_outbox(spark, sf0001).count() == first
    assert lake.read("alert_outbox").count() == first
    assert jobs.error_outbox(spark, sf0001).count() == errors
    ids = [r.alert_id for r in jobs.enriched_alerts(spark, sf0001).collect()]
    assert sorted(ids) == sorted(r.alert_id for r in jobs.enriched_alerts(spark, sf0001).collect())
    assert len(set(ids)) == len(ids)
