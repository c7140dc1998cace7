"""Model fitting, scoring and metrics on rows the tests build."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotecast.operators import metrics as ME
from quotecast.operators import model as MD


def objective(X, y, w, b):
    m = X @ w + b
    return float(np.sum(np.logaddexp(0.0, m) - y * m) + 0.5 * w @ w)


def numpy_newton_fit(X, y, iters=100):
    """Plain Newton on the same objective, in NumPy, for comparison."""
    n, k = X.shape
    A = np.hstack([X, np.ones((n, 1))])
    theta = np.zeros(k + 1)
    pen = np.diag([1.0] * k + [0.0])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(A @ theta)))
        g = A.T @ (p - y) + pen @ theta
        H = A.T @ (A * (p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(H, g)
        theta -= step
        if np.abs(step).max() < 1e-14:
            break
    return theta[:k], theta[k]


def synthetic(seed, n=400):
    rng = np.random.default_rng(seed)
    # made-up features on very different scales, like prices and volumes
    X = np.column_stack([rng.normal(100, 5, n), rng.normal(100, 5, n), rng.normal(0, 3, n), rng.normal(2e5, 5e4, n)])
    logits = 0.05 * (X[:, 0] - X[:, 1]) + 0.2 * X[:, 2] + 1e-6 * (X[:, 3] - 2e5)
    y = (rng.random(n) < 1 / (1 + np.exp(-logits))).astype(float)
    return X, y


def frame(spark, X, y, key=None):
    rows = [tuple(float(v) for v in x) + (int(t),) + ((key[i],) if key is not None else ()) for i, (x, t) in enumerate(zip(X, y))]
    schema = "SMA_5 double, SMA_20 double, Momentum_5 double, Volume_SMA_20 double, Target int"
    if key is not None:
        schema += ", Symbol string"
    return spark.createDataFrame(rows, schema)


FEATURES = ["SMA_5", "SMA_20", "Momentum_5", "Volume_SMA_20"]


def test_fit_reaches_the_minimum(spark):
    X, y = synthetic(1)
    w, b, _ = MD.fit_logistic(frame(spark, X, y), FEATURES)
    rw, rb = numpy_newton_fit(X, y)
    best = objective(X, y, rw, rb)
    assert abs(objective(X, y, w, b) - best) <= 1e-6 * abs(best)


def test_mllib_fit_reaches_the_same_minimum(spark):
    X, y = synthetic(3)
    w, b = MD.fit_logistic_mllib(frame(spark, X, y), FEATURES)
    rw, rb = numpy_newton_fit(X, y)
    best = objective(X, y, rw, rb)
    assert abs(objective(X, y, w, b) - best) <= 1e-6 * abs(best)


def test_one_class_fails(spark):
    X, _ = synthetic(2, 50)
    with pytest.raises(MD.OneClassError):
        MD.fit_logistic(frame(spark, X, np.ones(50)), FEATURES)


@pytest.mark.parametrize("local_rows", [1_000_000, 200, 0])
def test_fit_by_key_matches_separate_fits(spark, local_rows):
    parts = [synthetic(s, 150 + 40 * s) for s in range(3)]
    X = np.vstack([p[0] for p in parts])
    y = np.concatenate([p[1] for p in parts])
    keys = sum(([f"K{s}"] * len(p[1]) for s, p in enumerate(parts)), [])
    # a key whose rows hold one class gets no model
    X = np.vstack([X, parts[0][0][:10]])
    y = np.concatenate([y, np.zeros(10)])
    keys += ["ONE"] * 10
    # local_rows picks which keys are fitted in one task and which by distributed steps
    fitted = MD.fit_logistic_by_key(frame(spark, X, y, keys), ["Symbol"], FEATURES, local_rows=local_rows).collect()
    got = {r["Symbol"]: (np.array(r["weights"]), r["intercept"]) for r in fitted}
    assert set(got) == {"K0", "K1", "K2"}
    for s, (Xs, ys) in enumerate(parts):
        rw, rb = numpy_newton_fit(Xs, ys)
        w, b = got[f"K{s}"]
        best = objective(Xs, ys, rw, rb)
        assert abs(objective(Xs, ys, w, b) - best) <= 1e-6 * abs(best)


def test_margin_scoring_and_unknown_features(spark):
    model = {"model_id": 1, "features": ["SMA_20", "RSI_14", "SMA_5"], "weights": [2.0, 5.0, -1.0],
             "intercept": 0.5, "momentum_kind": "difference"}
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 0.75)], "SMA_5 double, SMA_20 double")
    out = df.withColumns(MD.score_columns(MD.margin(model))).collect()
    assert out[0]["margin"] == 0.5 + 2 * 2.0 - 1.0
    assert out[0]["prediction"] == 1
    # a margin of exactly 0 is class 0 with even odds
    assert out[1]["margin"] == 0.0 and out[1]["prediction"] == 0 and out[1]["probability_1"] == 0.5


def test_corrupt_model_is_refused(spark):
    with pytest.raises(MD.CorruptModelError):
        MD.check_model({"model_id": 9, "features": ["SMA_5", "SMA_20"], "weights": [1.0]})


def test_classification_report_golden(spark):
    df = spark.createDataFrame(list(zip([0, 0, 1, 1, 1], [0, 1, 1, 1, 0])), "Target int, prediction int")
    rep = {r["row"]: r for r in ME.classification_report(df).collect()}
    assert rep["0"]["precision"] == 0.5 and rep["0"]["support"] == 2
    assert abs(rep["1"]["f1"] - 2 / 3) < 1e-12 and rep["1"]["support"] == 3
    assert rep["accuracy"]["f1"] == 0.6 and rep["accuracy"]["precision"] is None
    assert abs(rep["macro avg"]["recall"] - 0.583333333) < 1e-6
    assert abs(rep["weighted avg"]["f1"] - 0.6) < 1e-12


def test_share_size_is_exact(spark):
    df = spark.range(1, 40).select(F.col("id").alias("n"))
    got = [r["s"] for r in df.select(MD.share_size(F.col("n")).alias("s")).orderBy("n").collect()]
    assert got == [-(-n // 5) for n in range(1, 40)]


def test_expression_scoring_matches_mllib_transform(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    X, y = synthetic(5, 200)
    data = VectorAssembler(inputCols=FEATURES, outputCol="v").transform(frame(spark, X, y))
    fitted = LogisticRegression(featuresCol="v", labelCol="Target", regParam=0.01).fit(data)
    model = {"features": FEATURES, "weights": list(fitted.coefficients.toArray()),
             "intercept": fitted.intercept, "momentum_kind": "difference"}
    ours = {f"our_{k}": v for k, v in MD.score_columns(MD.margin(model)).items()}
    rows = fitted.transform(data.withColumns(ours)).select(
        "our_prediction", "our_probability_1",
        F.col("prediction").cast("int").alias("mllib_prediction"),
        vector_to_array("probability")[1].alias("mllib_p1"),
    ).collect()
    assert len(rows) == 200
    for r in rows:
        assert r["our_prediction"] == r["mllib_prediction"]
        assert abs(r["our_probability_1"] - r["mllib_p1"]) < 1e-12


def test_model_groups_cover_every_sound_model(spark):
    rows = [(i, f"m{i}", "difference", ["SMA_5", "SMA_20"], [1.0, 2.0] if i % 7 else [1.0], 0.0, None, False)
            for i in range(1, 23)]
    models = spark.createDataFrame(rows, MD.MODEL_SCHEMA)
    groups = list(MD.model_groups(models, size=5))
    ids = [m["model_id"] for g in groups for m in g]
    assert all(len(g) <= 5 for g in groups)
    assert ids == [i for i in range(1, 23) if i % 7]
