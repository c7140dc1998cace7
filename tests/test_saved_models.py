"""Which model is scored with, and what the training jobs save and report."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quotecast.operators import model as MD
from quotecast.plans import features, training
from quotecast.sources.tables import table

TERMS = ["SMA_5", "SMA_20", "Momentum_5", "Volume_SMA_20", "intercept"]


def test_saved_corrupt_and_absent_models(spark, small):
    models, history = table(spark, small, "models"), features.history(spark, small)
    active = models.where("active").first()
    saved = training.resolve_model(spark, models, history).first()
    assert (saved.source, saved.model_id, saved.weights) == ("saved", active.model_id, active.weights)
    corrupt = models.where(F.size("weights") != F.size("features")).first()
    with pytest.raises(MD.CorruptModelError):
        training.resolve_model(spark, models, history, corrupt.model_id)
    trained = training.resolve_model(spark, models, history, -1).first()
    assert (trained.source, trained.momentum_kind, trained.features) == ("trained", "ratio", TERMS[:4])
    fitted = {r.term: r for r in training.train_fallback_model(spark, small).collect()}
    assert [fitted[t].weight for t in TERMS] == pytest.approx([*trained.weights, trained.intercept], rel=1e-6)
    rows = features.fallback_features(spark, small).groupBy("Symbol").count().collect()
    held_out = sum(math.ceil(r["count"] / 5) for r in rows)
    assert {(r.train_rows, r.test_rows) for r in fitted.values()} == {(sum(r["count"] for r in rows) - held_out, held_out)}
    assert training.evaluate_fallback_model(spark, small).first().test_rows == held_out


def test_saved_training_and_its_report(spark, small, tmp_path):
    trained, path = training.train_direction(features.history(spark, small), str(tmp_path))
    back = MD.load(spark, path).first()
    assert (back.momentum_kind, back.features, back.weights) == ("difference", TERMS[:4], trained.model["weights"])
    report = {r["row"]: r for r in training.evaluate_direction_model(spark, small).collect()}
    margin = MD.margin(trained.model)
    right = trained.rows.where("role = 'test'").agg(F.avg(((margin > 0).cast("int") == F.col("Target")).cast("double"))).first()[0]
    assert report["accuracy"].f1 == pytest.approx(right) and report["accuracy"].support == trained.test_rows


def test_raw_exports_to_model(spark, small):
    terms = {r.term: r.weight for r in training.raw_to_model(spark, small).collect()}
    assert sorted(terms) == sorted(TERMS) and all(map(math.isfinite, terms.values()))
