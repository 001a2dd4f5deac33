"""Final candles, alert outcomes, hourly candles, breadth and delivery times."""

from __future__ import annotations

import datetime as dt

import pytest

from candlewatch.operators import feed, ingest, series, settled, store

from . import builders as B

DAY = dt.date(2025, 3, 3)


def _pages(spark):
    """Page 1 comes twice; page 2 corrects day 2 and repeats it; page 3 has a bad candle."""
    first = (1, 0, "X", B.kst("2025-03-03", "09:00"), 200,
             [B.candle("2025-03-03", 9, 9, 9, 9, 9), B.candle("2025-03-02", 1, 5, 1, 4, 10),
              B.candle("2025-03-01", 1, 3, 1, 2, 10)])
    return B.pages(spark, [
        first, first,
        (2, 0, "X", B.kst("2025-03-04", "00:00"), 200,
         [B.candle("2025-03-02", 1, 6, 1, 5, 11), B.candle("2025-03-02", 1, 7, 1, 7, 12)]),
        (3, 0, "X", B.kst("2025-03-05", "09:00"), 200,
         [B.candle("2025-03-02", 1, 8, 1, 8, 13), B.candle("2025-03-01", 1, "bad", 1, 8, 13)])])


def test_final_candles_come_from_the_latest_sound_fetch(spark):
    rows = settled.final_candles(_pages(spark)).orderBy("trade_date").collect()
    assert [(r.trade_date.day, r.close_price) for r in rows] == [(1, 2.0), (2, 5.0)]


def test_settling_keeps_the_last_poll_and_changes_nothing_twice(spark):
    polled = B.kst("2025-03-02", "10:00")
    table = B.stored(spark, [("X", "2025-03-02", 1, 9, 1, 9, 99, polled, 7), ("Y", "2025-03-02", 1, 1, 1, 1, 1)])
    finals = settled.final_candles(_pages(spark))
    once = settled.settle_candles(table, finals)
    rows = {(r.symbol, r.trade_date.day): (r.high_price, r.volume, r.last_seq) for r in once.collect()}
    assert rows == {("X", 1): (3.0, 10.0, None), ("X", 2): (6.0, 11.0, 7), ("Y", 2): (1.0, 1.0, None)}
    assert sorted(settled.settle_candles(once, finals).collect(), key=str) == sorted(once.collect(), key=str)


def test_outcomes_look_up_calendar_days(spark):
    alerts = spark.createDataFrame(
        [(1, "HIGH", "X", DAY, 100.0, 90.0, 80.0), (2, "LOW", "X", DAY, 0.0, 90.0, 80.0),
         (3, "HIGH", "Z", DAY, 1.0, 1.0, 1.0)],
        "seq long, alert_type string, symbol string, trade_date date, price double, "
        "prev_high double, prev_low double")
    table = B.stored(spark, [("X", "2025-03-03", 1, 1, 1, 95, 1), ("X", "2025-03-04", 1, 1, 1, 50, 1),
                             ("X", "2025-03-23", 1, 1, 1, 110, 1)])
    rows = {r.seq: r for r in settled.alert_outcomes(alerts, table).collect()}
    first = rows[1]
    assert (first.close_0, first.close_1, first.close_5, first.close_20) == (95.0, 50.0, None, 110.0)
    assert (first.change_0, first.change_1, first.change_5, first.change_20) == (-5.0, -50.0, None, 10.0)
    assert (first.held, rows[2].held, rows[3].held) == (True, False, None)
    assert rows[2].change_0 is None


def _snapshots(spark):
    """Hours 00 and 02 (UTC) of one day; the feed's volume counts up, then is revised."""
    def poll(seq, hhmm, price, volume):
        return B.poll_row(seq, "X", B.kst("2025-03-02", hhmm), [B.candle("2025-03-02", 1, 99, 0, price, volume)])
    rows = [poll(1, "09:00", 10, 100), poll(2, "09:30", 14, 150), poll(3, "09:59", 12, 160),
            poll(4, "11:00", 11, 155), poll(4, "11:00", 11, 155)]
    return ingest.latest_candle(B.polls(spark, rows))


def test_hourly_candles_use_polled_prices(spark):
    rows = feed.intraday_candles(_snapshots(spark)).orderBy("hour_start").collect()
    assert [(r.open_price, r.high_price, r.low_price, r.close_price, r.volume, r.polls) for r in rows] == [
        (10.0, 14.0, 10.0, 12.0, 160.0, 3), (11.0, 11.0, 11.0, 11.0, -5.0, 1)]
    assert int(rows[1].hour_start.timestamp()) == int(B.kst("2025-03-02", "11:00").timestamp())


def test_ranges_compare_the_last_snapshot_with_the_final_candle(spark):
    row = settled.symbol_day_ranges(_snapshots(spark), settled.final_candles(_pages(spark))).first()
    assert (row.polls, row.last_high, row.final_high) == (4, 99.0, 6.0)
    assert row.high_missed_pct == pytest.approx(-93 / 99 * 100)
    assert row.low_missed_pct is None
    assert row.close_missed_pct == pytest.approx(-6 / 11 * 100)


def test_breadth_needs_rows_in_the_range_and_enough_history(spark):
    rows = [("A", "2025-01-01", 1, 10, 5, 7, 1), ("A", "2025-01-05", 1, 10, 5, 8, 1),
            ("A", "2025-01-06", 1, 11, 5, 8, 1), ("A", "2025-01-20", 1, 99, 1, 3, 1),
            ("B", "2025-01-06", 1, 99, 1, 3, 1)]
    days = {r.trade_date.day: r for r in series.market_breadth(B.stored(spark, rows)).collect()}
    assert (days[1].symbols, days[1].up, days[1].down, days[1].flat) == (1, 0, 0, 0)
    assert (days[5].up, days[5].new_high_5) == (1, 0)
    assert (days[6].symbols, days[6].flat, days[6].new_high_5, days[6].new_low_5) == (2, 1, 1, 0)
    # Nothing is stored in the five days before the 20th, and 20 days back no row exists.
    assert (days[20].down, days[20].new_high_5, days[20].new_high_20) == (1, 0, 0)


def test_delivery_time_is_that_of_the_first_finished_run(spark):
    at = B.kst("2025-03-02", "10:00")
    alerts = spark.createDataFrame([(1, "HIGH", "X", at), (1, "LOW", "X", at), (2, "LOW", "X", at)],
                                   "seq long, alert_type string, symbol string, polled_at timestamp")
    commits = spark.createDataFrame(
        [(1, 1, None), (1, 2, at + dt.timedelta(seconds=60.5)), (1, 3, at + dt.timedelta(hours=1)),
         (2, 1, None)], "seq long, run_id long, committed_at timestamp")
    rows = feed.alert_delivery_latency(alerts, commits).orderBy("seq", "alert_type").collect()
    assert [(r.latency_seconds, r.within_target) for r in rows] == [(60.5, False), (60.5, False), (None, None)]


def test_settled_table_includes_polled_days(spark):
    table = store.upsert_candles(B.stored(spark, []), _snapshots(spark))
    row = settled.settle_candles(table, settled.final_candles(_pages(spark))).where("last_seq = 4").first()
    assert (row.close_price, row.volume) == (5.0, 11.0)
