"""Golden cases for the text parsers, on rows the tests build (including odd text)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotecast.functions import parsers as P


def run(spark, fn, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    v, ok = fn(F.col("t"))
    return {r["t"]: (r["v"], r["ok"]) for r in df.select("t", v.alias("v"), ok.alias("ok")).collect()}


def test_volume_suffixed(spark):
    got = run(spark, P.parse_volume_suffixed,
              ["10.5M", " 250k\t", "M5", "8.2M", None, "1234", "1.2B", "-", "", "1,200K", "M", "1KM"])
    assert got["10.5M"] == (10500000.0, True)
    assert got[" 250k\t"] == (250000.0, True)
    assert got["M5"] == (5000000.0, True)
    assert got["8.2M"] == (8199999.999999999, True)
    assert got[None] == (0.0, True)
    for t in ["1234", "1.2B", "-", ""]:
        assert got[t] == (0.0, True)
    for t in ["1,200K", "M", "1KM"]:
        assert got[t] == (None, False)


def test_volume_plain(spark):
    got = run(spark, P.parse_volume_plain, ["10.5M", " 250k\t", None, "1234", "1.2B", "-", "", "1,200K", "M"])
    assert got["10.5M"] == (10500000.0, True)
    assert got[" 250k\t"] == (250000.0, True)
    assert got[None] == (0.0, True)
    assert got["1234"] == (1234.0, True)
    for t in ["1.2B", "-", "", "1,200K", "M"]:
        assert got[t] == (None, False)


def test_dates(spark):
    got = run(spark, P.parse_mdy_date, ["01/02/2024", "1/2/2024", "13/02/2024", "2024-01-02", "02/30/2024", None])
    jan2 = dt.datetime(2024, 1, 2)
    assert got["01/02/2024"][0].replace(tzinfo=None) == jan2 and got["01/02/2024"][1]
    assert got["1/2/2024"][0].replace(tzinfo=None) == jan2
    for t in ["13/02/2024", "2024-01-02", "02/30/2024"]:
        assert got[t] == (None, False)
    assert got[None] == (None, True)


def test_dates_are_utc_midnight_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("1/2/2024",)], "t string")
        v, _ = P.parse_mdy_date(F.col("t"))
        secs = df.select(F.unix_seconds(v).alias("s")).first()["s"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert secs == int(dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize(
    "fn,cases",
    [
        (P.parse_price, {"6,242.87": 6242.87, "12": 12.0, "abc": None, "1.5D": None, "-": None, "n/a": None,
                         "nan": None, "inf": None, " 7.5 ": 7.5, "1e3": 1000.0}),
        (P.parse_change_percent, {"-0.06%": -0.06, "1.3": 1.3, "1,200%": None, "%%5%": 5.0}),
    ],
)
def test_numbers(spark, fn, cases):
    got = run(spark, fn, list(cases) + [None])
    for text, want in cases.items():
        assert got[text][0] == want, text
        assert got[text][1] == (want is not None), text
    assert got[None] == (None, True)


def test_feed_times(spark):
    df = spark.createDataFrame([(t,) for t in ["2024-01-02", "2024-01-02 10:11:12", "2024-01-02 10:11:12.5",
                                                "02/01/2024", "2024-1-2", None]], "t string")
    rows = {r["t"]: r["v"] for r in df.select("t", P.parse_feed_time(F.col("t")).alias("v")).collect()}
    assert rows["2024-01-02"].replace(tzinfo=None) == dt.datetime(2024, 1, 2)
    assert rows["2024-01-02 10:11:12.5"].replace(tzinfo=None) == dt.datetime(2024, 1, 2, 10, 11, 12, 500000)
    assert rows["02/01/2024"] is None and rows["2024-1-2"] is None and rows[None] is None


def test_feed_time_with_a_line_end_is_not_a_time(spark):
    texts = spark.createDataFrame([("2024-03-10 02:30:00.5",), ("2024-03-10 02:30:00\n",), ("2024-02-30 10:00:00",)], "t string")
    assert [r[0] for r in texts.select(P.parse_feed_time("t").isNotNull()).collect()] == [True, False, False]
