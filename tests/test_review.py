"""Model reviews on the test data, against pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from quotecast.operators import model as MD
from quotecast.plans import review, scoring
from quotecast.sources.tables import prepared_quotes, table

VALUES = ["Date", "Price", "Open", "High", "Low", "Volume", "Change_Pct"]
# A made-up model that lists one feature twice and one that no job computes.
MODEL = {"model_id": 1, "name": "made up", "momentum_kind": "difference", "intercept": 0.05,
         "features": ["SMA_5", "Momentum_5", "RSI_14", "SMA_5", "SMA_20"], "weights": [0.03, 0.2, 1.0, -0.01, -0.02]}


@pytest.fixture(scope="module")
def live(spark, medium):
    return prepared_quotes(table(spark, medium, "live_quotes"))


def in_order(quotes):
    return quotes.sort_values(["Symbol", *VALUES], na_position="first")


def test_contributions(spark, live):
    scores = scoring.live_scores(MODEL, live).toPandas().dropna(subset=["margin"])
    got = review.contributions(MODEL, live).toPandas().set_index(["Symbol", "feature"])
    parts = pd.DataFrame({"SMA_5": 0.02 * scores.SMA_5, "Momentum_5": 0.2 * scores.Momentum_5, "RSI_14": 0.0, "SMA_20": -0.02 * scores.SMA_20})
    for symbol, rows in parts.groupby(scores.Symbol):
        assert np.allclose(got.loc[symbol, "mean_contribution"][parts.columns], rows.mean())
        assert np.allclose(got.loc[symbol, "share"][parts.columns], rows.abs().sum() / rows.abs().sum().sum())
        assert np.isclose(got.loc[symbol, "mean_contribution"].sum() + 0.05, scores.margin[rows.index].mean())


def test_calibration(spark, live):
    rows = scoring.live_outcomes(MODEL, live).toPandas().dropna(subset=["prediction", "outcome"])
    want = rows.groupby(np.minimum((rows.probability_1 * 10).astype(int), 9)).agg(n=("outcome", "size"), p=("probability_1", "mean"), up=("outcome", "mean"))
    got = review.calibration(MODEL, live).toPandas().set_index("band").sort_index()
    assert got.index.tolist() == want.index.tolist() and np.allclose(got.to_numpy(float), want.to_numpy(float))


def test_backtest(spark, live):
    scores = scoring.live_scores(MODEL, live).select("Symbol", "Date", "Price", "SMA_5", "prediction").toPandas()
    once = scores[~scores.duplicated(["Symbol", "Date"], keep=False)]
    symbols = set(scores.Symbol) - set(scores.Symbol[~scores.index.isin(once.index)])
    got = review.backtest(MODEL, live).toPandas().set_index("Symbol")
    assert set(got.index) == set(scores.Symbol)
    for symbol, rows in scores[scores.Price > 0].sort_values("Date", kind="stable").groupby("Symbol"):
        assert np.isclose(got.hold_growth[symbol], rows.Price.iloc[-1] / rows.Price.iloc[0]) and got.steps[symbol] == len(rows) - 1
        if symbol in symbols:  # dates are an order only where none repeats
            growth, held = (rows.Price.shift(-1) / rows.Price)[:-1], (rows.prediction == 1)[:-1]
            assert got.held[symbol] == held.sum() and np.isclose(got.model_growth[symbol], growth[held].prod())


def fitted(x, y):
    """The penalised logistic fit by Newton's method, in scaled features for a stable solve."""
    scale = np.append(np.abs(x).max(axis=0), 1.0)
    x, w = np.column_stack([x, np.ones(len(x))]) / scale, np.zeros(x.shape[1] + 1)
    penalty = np.append(1 / scale[:-1] ** 2, 0.0)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
    return w / scale


def test_walk_forward(spark, small):
    quotes = prepared_quotes(table(spark, small, "quote_history").unionByName(table(spark, small, "live_quotes")))
    got = review.walk_forward(quotes).toPandas().set_index("quarter").sort_index()
    rows = in_order(quotes.toPandas().dropna(subset=["Date"]))
    by = rows.groupby("Symbol")
    for name, column, n in (("SMA_5", "Price", 5), ("SMA_20", "Price", 20), ("Volume_SMA_20", "Volume", 20)):
        rows[name] = by[column].transform(lambda s, n=n: s.rolling(n).mean())
    rows["Momentum_5"] = rows.Price - by.Price.shift(5)
    rows["Target"], rows["known"] = (by.Price.shift(-1) > rows.Price).astype(int), by.Date.shift(-1)
    rows = rows.dropna()
    features, frozen = ["SMA_5", "SMA_20", "Momentum_5", "Volume_SMA_20"], None
    quarters = rows.Date.dt.to_period("Q")
    for quarter in sorted(quarters[rows.Date >= "2024-01-01"].unique()):
        train, test = rows[rows.known < quarter.start_time], rows[quarters == quarter]
        weights = fitted(train[features].to_numpy(), train.Target.to_numpy())
        frozen = weights if frozen is None else frozen
        share = [((test[features].to_numpy() @ w[:-1] + w[-1] > 0) == test.Target).mean() for w in (weights, frozen)]
        line = got.loc[quarter.start_time.date()]
        assert [line.train_rows, line.test_rows, line.up_rows] == [len(train), len(test), test.Target.sum()]
        assert np.allclose([line.accuracy, line.frozen_accuracy], share, atol=0.02)


def test_fit_from_given_weights(spark):
    rng = np.random.default_rng(3)
    rows = spark.createDataFrame(pd.DataFrame({"a": rng.normal(size=300), "Target": rng.integers(0, 2, 300)}))
    cold, warm = MD.fit_logistic(rows, ["a"]), MD.fit_logistic(rows, ["a"], start=np.array([2.0, -1.0]))
    assert np.allclose([*cold[0], cold[1]], [*warm[0], warm[1]], atol=1e-6)
