"""What-if reports, repairs and run reports on small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest

from candlewatch.operators import feed, ingest, store, trials

from . import builders as B

DAY = dt.date(2025, 3, 3)


def _at(minute: float) -> dt.datetime:
    return B.kst("2025-03-03", "10:00") + dt.timedelta(minutes=minute)


def test_waiting_times_count_from_the_last_message(spark):
    """Alerts after 0, 6, 12 and 15 minutes: with ten minutes to wait, the third is sent."""
    rows = [(i, "HIGH", "X", DAY, _at(m), 100.0 + 10 * i, held)
            for i, (m, held) in enumerate([(0, True), (6, False), (12, None), (15, True)])]
    rows += [(9, "LOW", "X", DAY, _at(0), 0.0, None), (10, "HIGH", "X", dt.date(2025, 3, 4), _at(1440), 50.0, False)]
    alerts = spark.createDataFrame(rows, "seq long, alert_type string, symbol string, trade_date date, "
                                         "polled_at timestamp, price double, held boolean")
    got = {(r.cooldown_minutes, r.alert_type): (r.alerts, r.sent, r.held_pct, r.missed_pct)
           for r in trials.alert_cooldown_trial(alerts, (0, 10, 60)).collect()}
    assert got[0, "HIGH"] == (5, 5, 50.0, 0.0)
    assert got[10, "HIGH"] == (5, 3, 50.0, pytest.approx((10 / 120 * 100 + 0) / 2))
    assert got[60, "HIGH"] == (5, 2, 50.0, pytest.approx((30 / 100 * 100 + 0) / 2))
    assert got[0, "LOW"] == (1, 1, None, None)


def test_crossings_buy_and_sell(spark):
    """Level prices and then a rise: an open trade each. A jump and a fall: a trade that is sold."""
    closes = [10, 20, 15, 30, 40, 20, 25]
    days = [(dt.date(2025, 1, 1) + dt.timedelta(i)).isoformat() for i in range(67)]
    table = B.stored(spark, [("X", d, 1, 1, 1, c, 1) for d, c in zip(days, [10] * 60 + closes, strict=True)])
    trades = [(r.fast, r.slow, r.buy_date.isoformat(), r.buy_price, r.sell_date, r.sell_price, r.return_pct)
              for r in trials.crossover_backtest(table, ((5, 20), (20, 60))).orderBy("fast").collect()]
    assert trades == [(5, 20, days[61], 20.0, None, None, 25.0), (20, 60, days[61], 20.0, None, None, 25.0)]
    fallen = B.stored(spark, [("X", d, 1, 1, 1, c, 1) for d, c in zip(days[:32], [10] * 25 + [20, 1, 1, 1, 1, 1, 1], strict=True)])
    sold = trials.crossover_backtest(fallen).collect()
    assert [(r.buy_date.isoformat(), r.sell_date.isoformat(), r.return_pct) for r in sold] == [(days[25], days[27], -95.0)]


def test_correlations_of_listed_pairs(spark):
    prices = {"A": [1, 2, 1, 2, 4], "B": [10, 20, 10, 20, 40], "C": [8, 4, 8, 4, 2], "D": [5, 5, 5, 5, 5], "E": [1]}
    rows = [(s, f"2025-03-0{i + 1}", 1, 1, 1, c, 1) for s, closes in prices.items() for i, c in enumerate(closes)]
    rows.append(("E", "2025-03-03", 1, 1, 1, 1, 1))
    lists = B.watchlists(spark, [(1, "a", "b, a ,A,nosuch"), (2, None, "A,B,C,D,E"), (3, "c", None)])
    got = {(r.list_id, r.symbol_a + r.symbol_b): (r.days, r.correlation)
           for r in trials.watchlist_correlations(lists, B.stored(spark, rows)).collect()}
    assert len(got) == 11 and got[1, "AB"] == got[2, "AB"] == (4, pytest.approx(1.0))
    assert got[2, "AC"] == (4, pytest.approx(-1.0)) and got[2, "AD"] == (4, None) and got[2, "AE"] == (0, None)


def test_repairs_take_sound_candles_of_ended_days(spark):
    table = B.stored(spark, [("X", "2025-03-01", 1, 2, 0, 1, 1, _at(0), 7), ("X", "2025-03-02", 5, 6, 4, 5, 1),
                             ("X", "2025-03-04", 5, 1, 4, 5, 1), ("Y", "2025-03-01", 1, float("nan"), 1, 1, 1)])
    candles = [B.candle("2025-03-05", 9, 9, 9, 9, 9), B.candle("2025-03-04", 9, 0, 9, 9, 9),
               B.candle("2025-03-03", 3, 3, 3, 3, 3), B.candle("2025-03-02", 7, 7, 7, 7, 7),
               B.candle("2025-03-01", 1, 2, 1, 2, 3)]
    old = [B.candle("2025-03-03", 8, 8, 8, 8, 8), B.candle("2025-02-27", 2, 2, 2, 2, 2)]
    pages = B.pages(spark, [(2, 0, "X", B.kst("2025-03-05", "01:00"), 200, candles),
                            (1, 0, "X", B.kst("2025-03-04", "01:00"), 200, old),
                            (3, 0, "Z", B.kst("2025-03-05", "01:00"), 200, old)])
    elements, _, scan = ingest.history_candidates(pages)
    history, _ = ingest.history_from_scan(elements, scan)
    once = store.repair_candles(table, history, scan)
    got = {(r.symbol, r.trade_date.isoformat()): (r.action, r.close_price, r.last_seq) for r in once.collect()}
    assert got == {("X", "2025-02-27"): ("added", 2.0, None), ("X", "2025-03-01"): ("replaced", 2.0, 7),
                   ("X", "2025-03-02"): ("kept", 5.0, None), ("X", "2025-03-03"): ("added", 3.0, None),
                   ("X", "2025-03-04"): ("unrepaired", 5.0, None), ("Y", "2025-03-01"): ("unrepaired", 1.0, None)}
    again = store.repair_candles(once.drop("action"), history, scan)
    assert {r.action for r in again.collect()} == {"kept", "unrepaired"}


def test_run_report_credits_the_first_commit(spark):
    commits = spark.createDataFrame(
        [(1, 10, _at(1)), (1, 10, _at(1)), (2, 10, _at(1)), (2, 11, None), (3, 11, None), (3, 12, _at(3)),
         (1, 12, _at(3)), (4, 12, _at(3.5)), (9, 12, _at(3))], "seq long, run_id long, committed_at timestamp")
    polls = B.polls(spark, [B.poll_row(i, "X", _at(0), [B.candle("2025-03-03", 1, 1, 1, 1, 1)] if i != 2 else "[]",
                                       landed_at=_at(0.5)) for i in (1, 2, 3, 4, 5)])
    alerts = spark.createDataFrame([(1, "HIGH"), (1, "LOW"), (4, "HIGH")], "seq long, alert_type string")
    report = feed.monitor_run_report(commits, ingest.classify_polls(polls), alerts)
    got = {r.run_id: tuple(r)[2:] for r in report.collect()}
    assert got == {10: (2, 2, 1, 2, 30.0, None), 11: (2, 0, 1, 0, None, None), 12: (4, 3, 0, 1, 180.0, 150.0)}
    assert [r.seq for r in feed.uncommitted_polls(polls, commits).collect()] == [5]
