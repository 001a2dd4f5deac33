"""Breakout detection and the candle-table rules on hand-computed cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from candlewatch.operators import alerts as A
from candlewatch.operators import breakouts, ingest, store
from candlewatch.streaming.polls import newest_on_arrival

from . import builders as B


def _alerts(spark, poll_rows, stored_rows=()):
    snaps = ingest.valid_snapshots(B.polls(spark, poll_rows))
    table = B.stored(spark, list(stored_rows)) if stored_rows else B.stored(spark, [])
    rows = breakouts.breakout_replay(snaps, table).collect()
    return sorted((r.seq, r.alert_type) for r in rows)


def test_documented_alert_sequence(spark):
    day = "2025-12-20"
    prices = [("12:59", 133, 133), ("13:00", 135, 135), ("13:01", 134, 135),
              ("13:02", 135, 135), ("13:03", 136, 136)]
    rows = [B.poll_row(i + 1, "BTC", B.kst(day, t), [B.candle(day, 130, h, 130, p, 1)])
            for i, (t, p, h) in enumerate(prices)]
    assert _alerts(spark, rows) == [(2, "HIGH"), (5, "HIGH")]


F2 = [  # seq, day, open, price, high, low, volume
    (1, "2025-12-20", 100, 100, 100, 100, 1),
    (2, "2025-12-20", 100, 100, 110, 100, 2),
    (3, "2025-12-20", 100, 105, 110, 100, 3),
    (4, "2025-12-20", 100, 99, 110, 95, 4),
    (5, "2025-12-20", 100, 95, 110, 95, 5),
    (6, "2025-12-20", 101, 104, 106, 95, 6),
    (7, "2025-12-20", 101, 107, 107, 95, 7),
    (8, "2025-12-21", 200, 200, 200, 200, 1),
]


def _f2_rows():
    start = B.kst("2025-12-20", "10:00")
    return [B.poll_row(seq, "BTC", start + dt.timedelta(minutes=seq),
                       [B.candle(day, o, h, lo, p, v)])
            for seq, day, o, p, h, lo, v in F2]


def test_previous_poll_not_running_extreme(spark):
    assert _alerts(spark, _f2_rows()) == [(4, "LOW"), (7, "HIGH")]


def test_upsert_keeps_open_and_replaces_the_rest(spark):
    snaps = ingest.valid_snapshots(B.polls(spark, _f2_rows()))
    table = store.upsert_candles(B.stored(spark, []), snaps)
    row = table.where(F.col("trade_date") == dt.date(2025, 12, 20)).first()
    assert (row.open_price, row.high_price, row.low_price, row.close_price, row.volume) == \
        (100, 107, 95, 107, 7)
    assert row.last_seq == 7
    assert table.count() == 2


def test_upsert_is_idempotent_and_order_free(spark):
    snaps = ingest.valid_snapshots(B.polls(spark, _f2_rows()))
    once = store.upsert_candles(B.stored(spark, []), snaps)
    twice = store.upsert_candles(once, snaps)
    shuffled = store.upsert_candles(B.stored(spark, []), snaps.orderBy(F.rand(7)))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())


def test_corrupt_stored_row_fires_both(spark):
    day = "2025-12-20"
    rows = [B.poll_row(1, "BTC", B.kst(day, "10:00"), [B.candle(day, 100, 100, 100, 100, 1)])]
    stored = [("BTC", day, 100, 90, 110, 100, 1)]
    assert _alerts(spark, rows, stored) == [(1, "HIGH"), (1, "LOW")]


def test_first_poll_of_a_day_never_alerts_without_a_row(spark):
    day = "2025-12-20"
    rows = [B.poll_row(1, "BTC", B.kst(day, "10:00"), [B.candle(day, 100, 500, 1, 900, 1)])]
    assert _alerts(spark, rows) == []


def test_polls_older_than_the_stored_poll_are_skipped(spark):
    day = "2025-12-20"
    t0 = B.kst(day, "10:00")
    rows = [B.poll_row(1, "BTC", t0, [B.candle(day, 100, 100, 100, 150, 1)]),
            B.poll_row(3, "BTC", t0 + dt.timedelta(minutes=5),
                       [B.candle(day, 100, 100, 100, 150, 1)])]
    stored = [("BTC", day, 100, 120, 90, 110, 1, t0 + dt.timedelta(minutes=1), 2)]
    assert _alerts(spark, rows, stored) == [(3, "HIGH")]


def test_copies_count_once(spark):
    rows = _f2_rows()
    assert _alerts(spark, rows + rows[3:5] + rows[6:7]) == [(4, "LOW"), (7, "HIGH")]


def test_hot_day_split_over_buckets_matches_single_bucket(spark):
    day = "2025-12-20"
    t0 = B.kst(day, "00:30")
    rows = []
    for i in range(300):
        p = 100 + (i * 37 % 23) - 11
        rows.append(B.poll_row(i + 1, "HOT", t0 + dt.timedelta(minutes=4 * i),
                               [B.candle(day, 100, p + (i % 3), p - (i % 5), p, i)]))
    snaps = ingest.valid_snapshots(B.polls(spark, rows))
    table = B.stored(spark, [])
    fine = breakouts.breakout_replay(snaps, table, bucket_seconds=600).collect()
    whole = breakouts.breakout_replay(snaps, table, bucket_seconds=86400 * 30).collect()
    assert sorted(fine) == sorted(whole)
    assert len(fine) > 0


def test_replay_shuffles_distinct_polls_once(spark):
    """The stored row and the previous poll of a symbol-day are found in one place, so the log of
    polls, which may be larger than all else, moves only once."""
    day = "2025-12-20"
    snaps = ingest.valid_snapshots(B.polls(spark, [B.poll_row(1, "BTC", B.kst(day, "13:00"), [B.candle(day, 1, 2, 1, 2, 1)])]))
    stored = B.stored(spark, [("BTC", day, 100, 120, 90, 100, 1)])
    states = breakouts.distinct_states(newest_on_arrival(snaps), stored.hint("merge"))
    plan = states._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the polls and the stored table


def test_context_sees_previous_poll_and_earlier_days(spark):
    stored = [("BTC", "2025-12-14", 1, 500, 1, 1, 1), ("BTC", "2025-12-15", 1, 300, 50, 1, 1),
              ("BTC", "2025-12-20", 100, 120, 90, 100, 1)]
    day = "2025-12-20"
    rows = [B.poll_row(1, "BTC", B.kst(day, "13:00"), [B.candle(day, 100, 330, 90, 330, 1)])]
    snaps = ingest.valid_snapshots(B.polls(spark, rows))
    table = B.stored(spark, stored)
    states = breakouts.replay_states(snaps, table)
    fired = breakouts.fired_alerts(states)
    enriched = A.enrich(fired, A.alert_history(fired, states, table)).first()
    assert enriched.alert_type == "HIGH"
    assert enriched.extreme_5 == 300
    assert enriched.extreme_20 == 500
    assert "5일최고가: 300원 (+10.00%)" in enriched.message


def test_states_hold_only_what_later_steps_read(spark):
    """Jobs write the states of every poll, so each further column costs disk."""
    day = "2025-12-20"
    snaps = ingest.valid_snapshots(B.polls(spark, [B.poll_row(1, "BTC", B.kst(day, "13:00"), [B.candle(day, 1, 2, 1, 2, 1)])]))
    states = breakouts.replay_states(snaps, B.stored(spark, []))
    assert states.columns == [*snaps.columns, "has_state", "prev_high", "prev_low", "prev_close", "prev_volume"]
