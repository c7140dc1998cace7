"""Jobs that watch the live side, against plain versions over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quotecast.operators import model as MD
from quotecast.plans import drift, features, monitoring, recalibration, scoring
from quotecast.sources.tables import prepared_quotes, table


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_scores_of_the_model_in_force(spark, small):
    models, live = table(spark, small, "models"), prepared_quotes(table(spark, small, "live_quotes"))
    found = scoring.in_force_scores(models, live).select("Symbol", "Date", "Price", "model.model_id", "probability_1").toPandas()
    sound = {r.model_id for r in MD.validate(models).collect() if r.status != "corrupt"}
    saved = models.where(F.col("model_id").isin(*sound)).select("model_id", "trained_at").toPandas()

    def newest(date):
        before = saved[saved.trained_at <= date].sort_values(["trained_at", "model_id"])
        return None if before.empty else before.model_id.iloc[-1]

    assert len(found) == live.count() and found.model_id.nunique() > 1
    assert [None if pd.isna(m) else m for m in found.model_id] == [newest(d) for d in found.Date]
    key = ["Symbol", "Date", "Price"]
    for model_id, rows in found.groupby("model_id"):
        alone = scoring.live_scores(MD.require(models, int(model_id)), live).select(*key, "probability_1").toPandas()
        both = rows.merge(alone, on=key, suffixes=("", "_alone"))
        gap = (both.probability_1 - both.probability_1_alone).abs().groupby([both[c] for c in key]).min()
        assert gap.fillna(0).max() < 1e-12


def test_model_in_force_of_ties_and_early_rows(spark):
    saved = dt.datetime(2024, 1, 2, 12)
    made_up = [{"model_id": i, "momentum_kind": "ratio", "features": ["SMA_5"], "weights": [1.0] * n, "intercept": 0.0, "trained_at": at, "active": False}
               for i, n, at in [(1, 1, saved), (2, 1, saved), (3, 2, saved), (4, 1, saved + dt.timedelta(hours=1))]]
    times = [saved + dt.timedelta(minutes=m) for m in (-1, 0, 59, 60, 9000)]
    live = spark.createDataFrame([("A", t, 1.0, *[None] * 5) for t in times],
                                 "Symbol string, Date timestamp, Price double, Open double, High double, Low double, Volume double, Change_Pct double")
    found = scoring.in_force_scores(MD.to_frame(spark, made_up), live).orderBy("Date").collect()
    assert [r.model and r.model.model_id for r in found] == [None, 2, 2, 4, 4]


def test_outages_are_the_missing_market_days(spark):
    days = {"A": [1, 2, 5, 6], "B": [2, 8], "C": [1, 2, 5, 6, 8], "D": [8]}
    rows = [(s, dt.datetime(2024, 1, d, h)) for s, ds in days.items() for d in ds for h in (9, 17)]
    found = {tuple(r) for r in monitoring.outages(spark.createDataFrame(rows, "symbol string, ts timestamp")).collect()}
    day = lambda d: dt.date(2024, 1, d)
    assert found == {("A", day(8), day(8), 1, True), ("B", day(5), day(6), 2, False)}
    assert monitoring.outages(spark.createDataFrame([], "symbol string, ts timestamp")).count() == 0


def test_drift_adds_new_days_only(spark, small):
    path, serving = f"{folder()}/days", features.serving_features(spark, small)
    cut = dt.datetime(2024, 9, 2)
    drift.add_days(serving.where(F.col("Date") < cut), path)
    before = {f: os.stat(os.path.join(at, f)).st_mtime_ns for at, _, files in os.walk(path) for f in files if f.endswith(".parquet")}
    drift.add_days(serving, path)
    after = {f: os.stat(os.path.join(at, f)).st_mtime_ns for at, _, files in os.walk(path) for f in files if f.endswith(".parquet")}
    assert before and before.items() < after.items()
    learned = features.fallback_features(spark, small)
    found = drift.drift(spark.read.parquet(path), drift.summaries(learned)).toPandas()
    values, learned = serving.toPandas(), learned.toPandas()
    values["day"] = values.Date.dt.date
    days = sorted(values.day.unique())
    assert len(found) == 4 * len(days)
    for row in found.itertuples():
        at = days.index(row.day)
        window = np.sort(values[values.day.isin(days[max(0, at - 19) : at + 1])][row.feature].dropna())
        assert row.n == len(window)
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            first, last = np.searchsorted(window, value) + 1, np.searchsorted(window, value, "right")
            assert first <= last and max(first - q * row.n, q * row.n - last) <= 0.01 * row.n + 1
        assert abs((learned[row.feature] <= row.p50).mean() - row.training_share) <= 0.01


def test_pooled_values_never_fall():
    rng = np.random.default_rng(3)
    n, share = rng.integers(1, 9, 60), np.sort(rng.random(60))
    rose = rng.binomial(n, share)
    found = recalibration.pooled(share, n, rose)
    assert (np.diff(found) >= 0).all() and np.isclose((found * n).sum(), rose.sum())
    # the least-squares solution by its min-max formula
    means = lambda i: max(min(rose[a : b + 1].sum() / n[a : b + 1].sum() for b in range(i, 60)) for a in range(i + 1))
    assert np.allclose(found, [means(i) for i in range(60)])


def test_recalibration_learns_from_what_was_known(spark):
    rng, quarters = np.random.default_rng(5), [dt.date(2024, m, 1) for m in (1, 4, 7)]
    # made-up predictions that are far too sure of themselves
    rows = [(float(p), int(rng.random() < 0.5 + 0.2 * (p - 0.5)), quarters[i % 3], quarters[min(2, i % 3 + (i % 50 == 0))]) for i, p in enumerate(rng.random(6000))]
    table_of = spark.createDataFrame(rows, "p double, rose int, quarter date, known date")
    path = f"{folder()}/knots"
    found = recalibration.recalibrate(table_of, path).orderBy("quarter").collect()
    frame = pd.DataFrame(rows, columns=["p", "rose", "quarter", "known"])
    assert [r.quarter for r in found] == quarters[1:]
    for row in found:
        known, test = frame[frame.known < row.quarter].sort_values("p"), frame[frame.quarter == row.quarter]
        exact = np.interp(test.p, known.p, recalibration.pooled(known.p.to_numpy(), np.ones(len(known)), known.rose.to_numpy()))
        assert (row.known_rows, row.test_rows) == (len(known), len(test))
        assert np.isclose(row.error_before, ((test.p - test.rose) ** 2).mean())
        assert abs(row.error_after - ((exact - test.rose) ** 2).mean()) < 0.0025 and row.error_after < row.error_before
    knots = [tuple(r) for r in spark.read.parquet(path).orderBy("probability").collect()]
    fixed = table_of.select(recalibration.corrected(F.col("p"), knots).alias("c")).toPandas()
    assert fixed.c.between(0, 1).all() and fixed.c.std() < frame.p.std()
