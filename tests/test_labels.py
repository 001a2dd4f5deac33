"""Text labels: percentages, prices, compact axis values, clocks, messages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewatch.functions import labels as L
from candlewatch.functions.clocks import clock_label, kst_date, utc_date


def _one(spark, col, schema, value):
    return spark.createDataFrame([value], schema).select(col.alias("out")).first().out


@pytest.mark.parametrize("price,ref,label", [
    (102.5, 100.0, " (+2.50%)"), (96.25, 100.0, " (-3.75%)"), (99999.0, 100000.0, " (-0.00%)"),
    (1300.0, 100.0, " (+1200.00%)"), (100.0, 100.0, ""), (100.0, 0.0, ""), (100.0, None, ""),
])
def test_percent_label(spark, price, ref, label):
    col = L.percent_label(F.col("p"), F.col("r"))
    assert _one(spark, col, "p double, r double", (price, ref)) == label


@pytest.mark.parametrize("value,label", [
    (131500000.0, "131,500,000"), (2.5, "2"), (3.5, "4"), (0.4, "0"), (None, "N/A"),
])
def test_price_label(spark, value, label):
    assert _one(spark, L.price_label(F.col("x")), "x double", (value,)) == label


@pytest.mark.parametrize("value,label", [
    (130000.0, "130K"), (9999.9, "9,999"), (10999.0, "10K"), (131500000.0, "131,500K"),
    (-12900.0, "-12K"), (-0.5, "0"),
])
def test_compact_label(spark, value, label):
    assert _one(spark, L.compact_label(F.col("x")), "x double", (value,)) == label


def test_clocks_do_not_depend_on_session_zone(spark):
    ts = dt.datetime(2025, 3, 1, 15, 30, 5, 999999, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Seoul"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.createDataFrame([(ts,)], "t timestamp").select(
                clock_label(F.col("t")).alias("label"), utc_date(F.col("t")).alias("u"),
                kst_date(F.col("t")).alias("k")).first()
            assert row.label == "2025-03-02 00:30:05"
            assert row.u == dt.date(2025, 3, 1)
            assert row.k == dt.date(2025, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_documented_message(spark):
    polled = dt.datetime(2025, 12, 20, 5, 23, 45, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [("HIGH", "BTC", 131500000.0, 132000000.0, 135000000.0, 140000000.0, 145000000.0, polled)],
        "t string, s string, p double, e5 double, e20 double, e60 double, e120 double, "
        "at timestamp")
    message = df.select(L.alert_message(
        F.col("t"), F.col("s"), F.col("p"),
        {5: F.col("e5"), 20: F.col("e20"), 60: F.col("e60"), 120: F.col("e120")},
        F.col("at")).alias("m")).first().m
    # The documented sample text of a HIGH alert, with the distances added.
    assert message == "\n".join([
        "<b>🟥 당일 고가 갱신</b>",
        "<b>종목코드: BTC</b>",
        "현재가: 131,500,000원",
        "5일최고가: 132,000,000원 (-0.38%)",
        "20일최고가: 135,000,000원 (-2.59%)",
        "60일최고가: 140,000,000원 (-6.07%)",
        "120일최고가: 145,000,000원 (-9.31%)",
        "",
        "2025-12-20 14:23:45",
    ])
