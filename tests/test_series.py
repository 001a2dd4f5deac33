"""Trailing ranges, period extremes, moving averages and chart series."""

from __future__ import annotations

import datetime as dt

from candlewatch.operators import series

from . import builders as B

F3 = [("BTC", "2025-12-14", 1, 500, 1, 1, 1), ("BTC", "2025-12-15", 1, 300, 50, 1, 1),
      ("BTC", "2025-12-20", 1, 120, 90, 1, 1)]


def _extremes(spark, rows, as_of):
    r = series.period_extremes(B.stored(spark, rows), as_of, (5,)).first()
    return r.high_5, r.low_5


def test_trailing_calendar_range(spark):
    assert _extremes(spark, F3, "2025-12-20") == (300, 50)
    assert _extremes(spark, F3, "2025-12-19") == (500, 1)
    assert _extremes(spark, F3, "2025-12-26") == (None, None)


def test_zero_low_blanks_the_period(spark):
    rows = [F3[0], ("BTC", "2025-12-15", 1, 300, 0, 1, 1), F3[2]]
    assert _extremes(spark, rows, "2025-12-20") == (300, None)


def _f4(spark):
    as_of = dt.date(2025, 6, 30)
    rows = [("X", as_of - dt.timedelta(days=2 * (130 - i)), i, i, i, i, 1) for i in range(1, 131)]
    return B.stored(spark, rows), as_of


def test_moving_averages_count_rows_and_ignore_gaps(spark):
    table, as_of = _f4(spark)
    frame = series.chart_series(table, as_of).orderBy("position").collect()
    assert len(frame) == 120
    assert [r.close_price for r in frame] == [float(i) for i in range(11, 131)]
    last = frame[-1]
    assert (last.ma5, last.ma20, last.ma60, last.ma120) == (128.0, 120.5, 100.5, 70.5)
    nulls = [sum(1 for r in frame if getattr(r, f"ma{n}") is None) for n in (5, 20, 60, 120)]
    assert nulls == [0, 9, 49, 109]
    assert [r.position for r in frame if r.is_tick] == [0, 29, 59, 89, 119]


def test_ticks_repeat_on_short_series(spark):
    rows = [("S", f"2025-01-0{i}", 1, 1, 1, 1, 1) for i in range(1, 4)]
    ticks = series.evenly_spaced_dates(B.stored(spark, rows)).orderBy("tick").collect()
    assert [t.position for t in ticks] == [0, 0, 1, 1, 2]
    assert [t.date_label for t in ticks] == ["25-01-01", "25-01-01", "25-01-02", "25-01-02",
                                             "25-01-03"]


def test_candle_gaps_and_quality(spark):
    rows = [("G", "2025-01-01", 1, 2, 1, 1, 1), ("G", "2025-01-04", 1, 0.5, 1, 1, 1),
            ("G", "2025-01-05", 0, 1, 0, 1, -1)]
    table = B.stored(spark, rows)
    gaps = series.candle_gaps(table).collect()
    assert [(g.gap_start, g.gap_end, g.missing_days) for g in gaps] == \
        [(dt.date(2025, 1, 2), dt.date(2025, 1, 3), 2)]
    flags = sorted((r.trade_date.day, r.reason) for r in series.quality_flags(table).collect())
    assert flags == [(4, "high_below_body"), (4, "high_below_low"), (5, "negative_volume"),
                     (5, "zero_price")]


def test_move_quantiles_within_rank_error(spark):
    rows = [("Q", dt.date(2024, 1, 1) + dt.timedelta(days=i), 1, 1, 1, 100 + (i % 7), 1)
            for i in range(200)]
    r = series.move_quantiles(B.stored(spark, rows)).first()
    closes = [100 + (i % 7) for i in range(200)]
    moves = sorted(abs(b / a - 1) for a, b in zip(closes, closes[1:]))
    for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
        below_eq = sum(1 for m in moves if m <= v) / len(moves)
        below = sum(1 for m in moves if m < v) / len(moves)
        assert below_eq >= q - 0.01 and below <= q + 0.01
    assert r.moves == 199
