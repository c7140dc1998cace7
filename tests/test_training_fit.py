"""The pooled and per-symbol fits on the sf0.01 training rows reach the minimum of their objective."""

from __future__ import annotations

import numpy as np
import pytest

from quotecast.operators import model as MD
from quotecast.plans import training as TR

from .test_model import FEATURES, numpy_newton_fit, objective


@pytest.fixture(scope="module")
def trained(spark, medium):
    t = TR.train(TR._history(spark, medium))
    train = t.rows.where("role = 'train'").toPandas()
    yield t, train
    t.rows.unpersist()


def test_pooled_fit_is_at_the_minimum(trained):
    t, train = trained
    X, y = train[FEATURES].to_numpy(float), train["Target"].to_numpy(float)
    rw, rb = numpy_newton_fit(X, y)
    best = objective(X, y, rw, rb)
    got = objective(X, y, np.array(t.model["weights"]), t.model["intercept"])
    assert abs(got - best) <= 1e-6 * abs(best)
    assert t.test_rows == sum(-(-n // 5) for n in t.rows.groupBy("Symbol").count().toPandas()["count"])


def test_per_symbol_fits_are_at_their_minimum(spark, medium, trained):
    _, train = trained
    fitted = {r["Symbol"]: r for r in TR.fit_per_symbol(TR._history(spark, medium)).collect()}
    assert fitted
    for sym in sorted(fitted)[:4]:
        g = train[train["Symbol"] == sym]
        X, y = g[FEATURES].to_numpy(float), g["Target"].to_numpy(float)
        rw, rb = numpy_newton_fit(X, y)
        best = objective(X, y, rw, rb)
        got = objective(X, y, np.array(fitted[sym]["weights"]), fitted[sym]["intercept"])
        assert abs(got - best) <= 1e-6 * abs(best), sym


def test_a_fit_that_has_not_settled_is_an_error(spark):
    rows = spark.range(200).selectExpr("id % 7 as a", "id % 3 as b", "cast(id % 7 > 3 as int) as Target", "id % 2 as key")
    with pytest.raises(MD.NotConvergedError):
        MD.fit_logistic(rows, ["a", "b"], max_iter=1)
    with pytest.raises(Exception, match="no minimum within 1 steps"):
        MD.fit_logistic_by_key(rows, ["key"], ["a", "b"], max_iter=1).collect()
