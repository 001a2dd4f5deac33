"""What watchlists tell about the feed and where alerts go, on hand-made lists and polls."""

from __future__ import annotations

import datetime as dt

import pytest

from candlewatch.operators import alerts, feed, ingest

from . import builders as B

DAY = "2025-03-04"


@pytest.fixture(scope="module")
def lists(spark):
    return B.watchlists(spark, [(1, "a", "btc, xrp"), (2, "b", "XRP,xrp,"), (3, "a", "new"), (4, "c", None)])


@pytest.fixture(scope="module")
def polls(spark):
    """BTC: a good poll that landed twice, a later failed one. XRP: a good poll on each of two
    days. DOGE is polled but on no list."""
    def good(seq, symbol, day, hhmm):
        return B.poll_row(seq, symbol, B.kst(day, hhmm), [B.candle(day, 1, 2, 1, 2, 1)])

    first = good(1, "BTC", DAY, "10:00")
    return B.polls(spark, [first, first, B.poll_row(2, "BTC", B.kst(DAY, "10:01"), "{}", 500),
                           good(3, "XRP", DAY, "10:02"), good(4, "XRP", "2025-03-05", "10:00"),
                           good(5, "DOGE", DAY, "10:00")])


def test_active_symbols_count_each_symbol_once_a_day(polls):
    got = {r.trade_date.day: r.approx_symbols
           for r in feed.approx_active_symbols(ingest.valid_snapshots(polls)).collect()}
    assert got == {4: 3.0, 5: 1.0}
