"""Response classes, candle parsing and the history page scan."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from candlewatch.functions import candles as C
from candlewatch.operators import ingest
from candlewatch.sources import landing

from . import builders as B

T0 = dt.datetime(2025, 12, 21, 1, 0, tzinfo=dt.timezone.utc)
PAGE0 = [B.candle("2025-12-20", 1, 2, 0.5, 1.5, 10), B.candle("2025-12-19", 1, 2, 0.5, 1.5, 10)]

PAGE1_CASES = [
    # label, status, body, class, candles kept
    ("quoted numbers", 200, [B.candle("2025-12-18", "1", "2", "0.5", "1.5", "10", extra="x"),
                             B.candle("2025-12-17", 1, 2, 0.5, 1.5, 10)], "ok", 4),
    ("empty", 200, [], "empty", 2),
    ("rate limited", 429, '{"error": "too many"}', "http_error", 2),
    ("not json", 200, "oops", "invalid_json", 2),
    ("bad candle", 200, [B.candle("2025-12-18", 1, 2, 0.5, 1.5, 10),
                         {"candle_date_time_kst": "2025-12-17T00:00:00", "opening_price": 1,
                          "high_price": 2, "low_price": 0.5, "candle_acc_trade_volume": 10}],
     "bad_candle", 2),
    ("object", 200, {"error": "x"}, "not_array", 0),
]


@pytest.mark.parametrize("label,status,body,klass,kept", PAGE1_CASES,
                         ids=[c[0] for c in PAGE1_CASES])
def test_page_scan(spark, label, status, body, klass, kept):
    pages = B.pages(spark, [(1, 0, "BTC", T0, 200, PAGE0), (1, 1, "BTC", T0, status, body)])
    classes = {r.page_no: r["class"] for r in ingest.page_classes(ingest.page_elements(pages))
               .collect()}
    assert classes == {0: "ok", 1: klass}
    history, _repeated = ingest.candle_history(pages, count=4)
    assert history.count() == kept


def test_poll_uses_only_element_zero(spark):
    body = [B.candle("2025-12-20", 1, 2, 0.5, 1.5, 10), {"candle_date_time_kst": "bad"}]
    polls = B.polls(spark, [B.poll_row(1, "BTC", T0, body)])
    snaps = ingest.latest_candle(polls).collect()
    assert len(snaps) == 1 and snaps[0].trade_date == dt.date(2025, 12, 20)


@pytest.mark.parametrize("body,klass", [
    (None, "invalid_json"), ("[{\"a\":1", "invalid_json"), ("[1] trailing", "invalid_json"),
    ("[]", "empty"), ("null", "not_array"), ("[5]", "bad_candle"),
    ([B.candle("2025-12-20", 1, 2, 0.5, "NaN", 10)], "bad_candle"),
    ([B.candle("2025-12-20", 1, 2, 0.5, None, 10)], "bad_candle"),
    ([B.candle("20251220", 1, 2, 0.5, 1, 10)], "bad_candle"),
    ([B.candle("2025-02-30", 1, 2, 0.5, 1, 10)], "bad_candle"),
    ([B.candle("2025-12-20", 1, 2, 0.5, True, 10)], "bad_candle"),
    ([B.candle("2025-12-20", 1, 2, 0.5, 1, 10, sep=" ")], "ok"),
])
def test_poll_classes(spark, body, klass):
    polls = B.polls(spark, [B.poll_row(1, "BTC", T0, body)])
    assert ingest.classify_polls(polls).first()["class"] == klass


def test_status_rules_come_first(spark):
    good = [B.candle("2025-12-20", 1, 2, 0.5, 1.5, 10)]
    polls = B.polls(spark, [B.poll_row(1, "A", T0, good, status=None),
                            B.poll_row(2, "A", T0, good, status=503)])
    classes = {r.seq: r["class"] for r in ingest.classify_polls(polls).collect()}
    assert classes == {1: "no_response", 2: "http_error"}


def test_repeated_day_across_pages(spark):
    page1 = [B.candle("2025-12-19", 9, 9, 9, 9, 9), B.candle("2025-12-18", 1, 2, 0.5, 1.5, 10)]
    pages = B.pages(spark, [(1, 0, "BTC", T0, 200, PAGE0), (1, 1, "BTC", T0, 200, page1)])
    history, repeated = ingest.candle_history(pages)
    days = sorted((r.trade_date.day, r.open_price) for r in history.collect())
    assert days == [(18, 1.0), (19, 1.0), (20, 1.0)]
    assert [(r.page_no, r.trade_date.day, r.reason) for r in repeated.collect()] == \
        [(1, 19, "repeated_day")]


def test_copies_of_pages_count_once(spark):
    rows = [(1, 0, "BTC", T0, 200, PAGE0)] * 3
    pages = B.pages(spark, rows)
    assert ingest.parse_candles(pages).count() == 2
    landings = ingest.dedupe_landings(B.polls(spark, []), pages).first()
    assert landings.copies == 3


def test_newest_count_kept(spark):
    body = B.daily_history("BTC", dt.date(2025, 12, 20), 10)
    pages = B.pages(spark, [(1, 0, "BTC", T0, 200, body)])
    history, _ = ingest.candle_history(pages, count=4)
    assert sorted(r.trade_date.day for r in history.collect()) == [17, 18, 19, 20]
    assert history.where(F.col("symbol") != "BTC").count() == 0


def test_only_one_whole_json_value_is_valid(spark):
    """Made-up bodies with text around a value, several values or a repeated field."""
    bodies = {"[{}] x]": False, "[] []": False, "5 x": False, "5": True, "1, 2": False, "": False,
              '{"a": 1, "a": 2}': True, "[1]": True, '1} {"c": 2': False, "1] [2": False, " [] ": True,
              "null": True, "[1": False}
    spark.conf.set(*landing.REPEATED_FIELDS)
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.ok for r in rows.select("body", C.parse_body(F.col("body")).isNotNull().alias("ok")).collect()}
    assert got == bodies


def test_elements_are_taken_out_once_per_body(spark):
    """Each time copies the whole body, which for a page with 200 candles costs 200 times as much."""
    polls = B.polls(spark, [B.poll_row(1, "BTC", T0, PAGE0)])
    pages = B.pages(spark, [(1, 0, "BTC", T0, 200, PAGE0)])
    for parsed in (ingest.classify_polls(polls), ingest.page_elements(pages)):
        plan = parsed._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall(r"_v#\d+ as array<variant>", plan)) == 1


def test_bodies_are_parsed_once(spark):
    polls = B.polls(spark, [B.poll_row(1, "BTC", T0, PAGE0)])
    plan = ingest.classify_polls(polls)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_fields_of_a_candle_are_read_by_one_cast(spark):
    polls = B.polls(spark, [B.poll_row(1, "BTC", T0, PAGE0)])
    plan = ingest.classify_polls(polls)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"as struct<opening_price", plan)) == 1
    assert "lambda" not in plan  # functions with lambdas are interpreted, with all that they read
