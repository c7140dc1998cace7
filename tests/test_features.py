"""Feature windows: golden values, odd rows, and chunked windows against a plain global window."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotecast.operators import features as FT
from quotecast.operators import series as S

# Made-up closes of a 22-day series, with volume 0.
CLOSES = [100.0, 102.0, 101.0, 105.0, 104.0, 110.0, 108.0, 111.0, 111.0, 107.0, 103.0,
          109.0, 115.0, 112.0, 118.0, 116.0, 121.0, 119.0, 117.0, 123.0, 120.0, 126.0]


def quotes(spark, rows):
    return spark.createDataFrame(
        rows, "Symbol string, Date timestamp, Price double, Open double, High double, Low double, "
              "Volume double, Change_Pct double")


def day(i):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=i)


@pytest.fixture(scope="module")
def golden(spark):
    rows = [("IDX", day(i), p, p, p, p, 0.0, 0.0) for i, p in enumerate(CLOSES)]
    numbered = FT.quote_series(quotes(spark, rows))
    strict = FT.with_features(numbered, ["Symbol"], "strict", ["difference", "ratio"], label="0")
    partial = FT.with_features(numbered, ["Symbol"], "partial", None)
    s = strict.orderBy(S.POS).toPandas()
    p = partial.orderBy(S.POS).toPandas()
    return s, p


@pytest.mark.parametrize(
    "row,sma5,sma20,p5,p20,diff,ratio,label",
    [
        (1, None, None, 100.0, 100.0, None, None, 1),
        (2, None, None, 101.0, 101.0, None, None, 0),
        (5, 102.4, None, 102.4, 102.4, None, None, 1),
        (6, 104.4, None, 104.4, 103.666667, 10.0, 110.0, 0),
        (19, 118.2, None, 118.2, 109.947368, 5.0, 104.464286, 1),
        (20, 119.2, 110.6, 119.2, 110.6, 5.0, 104.237288, 0),
        (21, 120.0, 111.6, 120.0, 111.6, 4.0, 103.448276, 1),
        (22, 121.0, 112.8, 121.0, 112.8, 5.0, 104.132231, 0),
    ],
)
def test_golden_series(golden, row, sma5, sma20, p5, p20, diff, ratio, label):
    s, p = golden
    r, q = s.iloc[row - 1], p.iloc[row - 1]

    def eq(a, b):
        return (pd.isna(a) and b is None) or (b is not None and abs(a - b) < 1e-6)

    assert eq(r["SMA_5"], sma5) and eq(r["SMA_20"], sma20)
    assert eq(q["SMA_5"], p5) and eq(q["SMA_20"], p20)
    assert eq(r["Momentum_5_difference"], diff) and eq(r["Momentum_5_ratio"], ratio)
    assert r["Target"] == label


def test_strict_mean_needs_full_window_and_labels(spark):
    prices = [1.0, 2.0, None, 4.0, 5.0, 6.0]
    rows = [("A", day(i), p, 1.0, 1.0, 1.0, 1.0, 1.0) for i, p in enumerate(prices)]
    numbered = FT.quote_series(quotes(spark, rows))

    def make(w):
        return {"m3": FT.strict_mean("Price", w, 3), "lab": FT.direction_label("Price", w, "null")}

    out = S.window_columns(numbered, ["Symbol"], make, lookback=2, lookahead=1).orderBy(S.POS).collect()
    assert [r["m3"] for r in out] == [None] * 5 + [5.0]
    assert [r["lab"] for r in out] == [1, None, None, 1, 1, None]


def test_labels_on_ties_and_last_row(spark):
    rows = [("A", day(i), p, 1.0, 1.0, 1.0, 1.0, 1.0) for i, p in enumerate([1.0, 2.0, 2.0])]
    out = FT.with_features(FT.quote_series(quotes(spark, rows)), ["Symbol"], "strict", None, label="0")
    assert [r["Target"] for r in out.orderBy(S.POS).collect()] == [1, 0, 0]


def test_ratio_over_zero_is_null(spark):
    prices = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    rows = [("Z", day(i), p, p, p, p, 1.0, 0.0) for i, p in enumerate(prices)]
    out = FT.with_features(FT.quote_series(quotes(spark, rows)), ["Symbol"], "strict", "ratio")
    got = [r["Momentum_5"] for r in out.orderBy(S.POS).collect()]
    assert got[5] is None and abs(got[6] - 600.0) < 1e-9


def random_quotes(seed, n_symbols=4, n=90):
    rng = random.Random(seed)
    rows = []
    for s in range(n_symbols):
        for i in range(n):
            price = None if rng.random() < 0.05 else round(rng.uniform(1, 100), 2)
            vol = float("nan") if rng.random() < 0.05 else float(rng.randint(0, 9))
            d = day(i // 2)  # two rows a day: ties on the date
            rows.append((f"S{s}", d, price, 1.0, 1.0, 1.0, vol, 0.0))
            if rng.random() < 0.05:
                rows.append(rows[-1])  # an exact repeat
    rows.append(("S0", None, 5.0, 1.0, 1.0, 1.0, 1.0, 0.0))  # undated row, left out of the series
    return rows


@pytest.mark.parametrize("chunk_rows", [21, 25, 64])
def test_chunked_windows_equal_global_window(spark, chunk_rows):
    df = quotes(spark, random_quotes(7))
    numbered = FT.quote_series(df)

    def make(w):
        return FT.feature_columns(w, "strict", "difference", label="0")

    got = S.window_columns(numbered, ["Symbol"], make, lookback=19, lookahead=1, chunk_rows=chunk_rows)
    want = numbered.withColumns(make(S.SeriesWindow(["Symbol"])))
    cols = ["Symbol", S.POS, "SMA_5", "SMA_20", "Momentum_5", "Volume_SMA_20", "Target"]
    a = got.select(*cols).orderBy("Symbol", S.POS).toPandas()
    b = want.select(*cols).orderBy("Symbol", S.POS).toPandas()
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-12)


def test_positions_follow_series_order(spark):
    df = quotes(spark, random_quotes(11))
    numbered = FT.quote_series(df).toPandas()
    for _, g in numbered.groupby("Symbol"):
        assert sorted(g[S.POS].tolist()) == list(range(1, len(g) + 1))
        ordered = g.sort_values(S.POS)
        assert ordered["Date"].is_monotonic_increasing


def test_one_row_serving_features(spark):
    rows = [("IDX", day(0), 5201.94, None, None, None, None, None)]
    out = FT.serving_table(quotes(spark, rows)).first()
    assert (out["SMA_5"], out["SMA_20"], out["Momentum_5"], out["Volume_SMA_20"]) == (5201.94, 5201.94, 100.0, 0.0)


def test_presets_build_the_three_tables(spark, medium):
    from quotecast.plans import features as PF

    h, live = PF.history(spark, medium), PF.live(spark, medium)
    pairs = [(FT.build(h, FT.TRAIN), PF.training_features(spark, medium)),
             (FT.build(h, FT.FALLBACK), PF.fallback_features(spark, medium)),
             (FT.build(live, FT.SERVE), PF.serving_features(spark, medium))]
    for got, want in pairs:
        assert got.columns == want.columns
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_short_and_long_series_have_the_same_windows(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(s, start + dt.timedelta(minutes=40 * (i // 2)), i, float(i * i % 17)) for s, n in (("long", 90), ("short", 25)) for i in range(n)]
    rows.append(("short", None, 0, 5.0))  # a missing time comes last
    frame = spark.createDataFrame(rows, "symbol string, ts timestamp, offset int, price double")

    def means(chunk_rows):
        make = lambda w: {"mean": FT.partial_mean("price", w, 20), "back": F.expr(f"lag(price, 5) OVER {w.ordered()}")}
        return S.series_columns(frame, ["symbol"], ["ts", "offset"], 3600, make, 19, chunk_rows)

    def text(df):
        return df._jdf.queryExecution().toString()

    whole, pieces = means(1000), means(30)
    key = lambda r: (r.symbol, str(r.ts), r.offset)
    assert sorted(whole.collect(), key=key) == sorted(pieces.select(*whole.columns).collect(), key=key)
    assert text(whole.select("*")).count("Exchange hashpartitioning") < text(pieces.select("*")).count("Exchange hashpartitioning")
