"""What history fetches deliver, row by row, on hand-made pages."""

from __future__ import annotations

import pytest

from candlewatch.operators import ingest

from . import builders as B


@pytest.fixture(scope="module")
def pages(spark):
    """Fetch 1 repeats a day and ends at a failed page, which landed twice; fetch 2, newer, has
    one bad candle; fetch 3 is of another symbol."""
    at = B.kst("2025-03-05", "10:00")
    first = [B.candle("2025-03-04", 4, 5, 3, "4.5", 40), B.candle("2025-03-03", 3, 4, 2, 3, 30)]
    failed = (1, 2, "X", at, 429, "{}")
    return B.pages(spark, [
        (1, 0, "X", at, 200, first), (1, 1, "X", at, 200, [B.candle("2025-03-03", 9, 9, 9, 9, 9, sep=" ")]),
        failed, failed, (1, 3, "X", at, 200, [B.candle("2025-03-01", 1, 1, 1, 1, 1)]),
        (2, 0, "X", B.kst("2025-03-05", "11:00"), 200, [B.candle("2025-03-02", 1, 1, 1, 1, 1), B.candle("2025-03-01", 1, 1, 1, None, 1)]),
        (3, 0, "Y", at, 200, [B.candle("2025-03-04", 0, 1, 2, 3, 4)])])


def test_daily_rows_keep_every_valid_candle(pages):
    rows = {(r.fetch_id, r.page_no, r.position): (r.symbol, r.trade_date.day, r.open_price, r.high_price,
                                                  r.low_price, r.close_price, r.volume)
            for r in ingest.to_daily_rows(pages).collect()}
    assert rows == {(1, 0, 0): ("X", 4, 4.0, 5.0, 3.0, 4.5, 40.0), (1, 0, 1): ("X", 3, 3.0, 4.0, 2.0, 3.0, 30.0),
                    (1, 1, 0): ("X", 3, 9.0, 9.0, 9.0, 9.0, 9.0), (1, 3, 0): ("X", 1, 1.0, 1.0, 1.0, 1.0, 1.0),
                    (2, 0, 0): ("X", 2, 1.0, 1.0, 1.0, 1.0, 1.0), (3, 0, 0): ("Y", 4, 0.0, 1.0, 2.0, 3.0, 4.0)}


def test_fetch_outcomes_tell_where_a_scan_stopped(pages):
    got = {r.fetch_id: (r.symbol, r.pages, r.first_bad_page, r.first_bad_class, r.candles_kept)
           for r in ingest.fetch_outcomes(pages).collect()}
    assert got == {1: ("X", 4, 2, "http_error", 2), 2: ("X", 1, 0, "bad_candle", 0), 3: ("Y", 1, None, None, 1)}
