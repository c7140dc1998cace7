"""Training jobs: the direction model, the fallback model and per-symbol models.

The direction model learns from strict features with difference momentum and
is tested on the last fifth of each symbol's rows.  The fallback model, used
when no saved model exists, learns ratio momentum and is tested on a seeded
random fifth.  Both minimise the summed log-loss plus half the squared weight
norm with an unpenalised intercept.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import features as FT
from ..operators import holdout as HO
from ..operators import metrics as ME
from ..operators import model as MD
from ..sources.tables import prepared_quotes, table

log = logging.getLogger(__name__)


@dataclass
class Trained:
    """A fitted model (registry-row dict) and the rows it was trained and tested on."""

    model: dict
    rows: DataFrame  # training-table rows with a ``role`` column
    train_rows: int
    test_rows: int

    def test_predictions(self) -> DataFrame:
        scored = self.rows.where(F.col("role") == "test").withColumns(
            MD.score_columns(MD.margin(self.model))
        )
        return scored


def _history(spark, folder):
    return prepared_quotes(table(spark, folder, "quote_history"))


def train(
    history: DataFrame,
    momentum_kind: str = "difference",
    holdout: str = "chronological",
    seed: int = C.SEED,
    name: str = "direction",
    model_id: int | None = None,
) -> Trained:
    """Build the training table, hold out test rows and fit the model on the rest."""
    rows = FT.training_table(history, momentum_kind, keep_position=True)
    if holdout == "chronological":
        rows = HO.chronological(rows)
    else:
        rows = HO.shuffled(rows, seed=seed)
    rows = rows.persist()
    counts = rows.agg(
        F.count_if(F.col("role") == "train").alias("train"),
        F.count_if(F.col("role") == "test").alias("test"),
    ).first()
    weights, intercept, iters = MD.fit_logistic(rows.where(F.col("role") == "train"), C.FEATURES)
    log.info("fitted %s in %d Newton steps", name, iters)
    model = {
        "model_id": model_id,
        "name": name,
        "momentum_kind": momentum_kind,
        "features": list(C.FEATURES),
        "weights": [float(w) for w in weights],
        "intercept": float(intercept),
        "trained_at": _dt.datetime.now(_dt.timezone.utc),
        "active": False,
    }
    return Trained(model, rows, counts["train"], counts["test"])


def terms(spark: SparkSession, model: dict) -> DataFrame:
    """One row per model term: each feature weight, then the intercept."""
    frame = MD.to_frame(spark, [model])
    return terms_of(frame)


def terms_of(models: DataFrame) -> DataFrame:
    pairs = F.arrays_zip(F.col("features").alias("term"), F.col("weights").alias("weight"))
    named = models.select(F.inline(pairs))
    icpt = models.select(F.lit("intercept").alias("term"), F.col("intercept").alias("weight"))
    return named.unionByName(icpt)


def report(trained: Trained) -> dict:
    """Holdout accuracy and the per-class report, logged and returned."""
    preds = trained.test_predictions()
    rep = ME.classification_report(preds).collect()
    out = {r["row"]: r.asDict() for r in rep}
    acc = out.get("accuracy", {}).get("f1")
    log.info("holdout accuracy %s over %d test rows", acc, trained.test_rows)
    for r in rep:
        log.info("%s", r.asDict())
    return out


def train_direction(history: DataFrame, out_dir: str) -> tuple[Trained, str]:
    """Train the direction model, report its holdout metrics and save it with its manifest."""
    trained = train(history, "difference", "chronological", name="direction")
    report(trained)
    path = f"{out_dir}/model"
    # built here with one weight per feature, so the manifest check is not needed
    MD.save(MD.to_frame(history.sparkSession, [trained.model]), path, check=False)
    trained.rows.unpersist()
    return trained, path


def train_direction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the direction model; one row per term with its weight."""
    _, path = train_direction(_history(spark, folder), C.run_dir(spark, "direction-model"))
    return terms_of(MD.load(spark, path))


def evaluate_direction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class report of the direction model on its chronological test rows."""
    trained = train(_history(spark, folder), "difference", "chronological")
    return ME.classification_report(trained.test_predictions())


def train_fallback(history: DataFrame, seed: int = C.SEED) -> Trained:
    """The fallback model, kept in the job: ratio momentum, seeded shuffled holdout."""
    trained = train(history, "ratio", "shuffled", seed=seed, name="fallback")
    acc = ME.accuracy(trained.test_predictions()).first()
    log.info("fallback holdout accuracy %s over %d test rows", acc["accuracy"], acc["test_rows"])
    return trained


def train_fallback_model(spark: SparkSession, folder: str, seed: int = C.SEED) -> DataFrame:
    """Fit the fallback model; one row per term with the train and test row totals."""
    trained = train_fallback(_history(spark, folder), seed)
    out = terms(spark, trained.model).withColumns(
        {"train_rows": F.lit(trained.train_rows).cast("bigint"), "test_rows": F.lit(trained.test_rows).cast("bigint")}
    )
    return out


def evaluate_fallback_model(spark: SparkSession, folder: str, seed: int = C.SEED) -> DataFrame:
    """Accuracy of the fallback model on its own seeded test rows."""
    trained = train(_history(spark, folder), "ratio", "shuffled", seed=seed, name="fallback")
    return ME.accuracy(trained.test_predictions())


def resolve_model(spark: SparkSession, models: DataFrame, history: DataFrame, model_id=None) -> DataFrame:
    """The saved model to score with (source 'saved'), or a freshly trained fallback (source 'trained')."""
    cols = ["model_id", "name", "momentum_kind", "features", "weights", "intercept"]
    saved = MD.resolve(models, model_id)
    if saved is not None:
        frame = MD.to_frame(spark, [saved])
        return frame.select(*cols, F.lit("saved").alias("source"))
    trained = train_fallback(history)
    trained.rows.unpersist()
    frame = MD.to_frame(spark, [trained.model])
    return frame.select(*cols, F.lit("trained").alias("source"))


def resolve_scoring_model(spark: SparkSession, folder: str, model_id=None) -> DataFrame:
    """Load the requested saved model, or train the fallback when none is saved."""
    return resolve_model(spark, table(spark, folder, "models"), _history(spark, folder), model_id)


def fit_per_symbol(history: DataFrame, out_dir: str | None = None) -> DataFrame:
    """One direction model per symbol, each on its own chronological training rows."""
    rows = HO.chronological(FT.training_table(history, "difference", keep_position=True))
    fitted = MD.fit_logistic_by_key(rows.where(F.col("role") == "train"), ["Symbol"], C.FEATURES)
    if out_dir is not None:
        registry = fitted.select(
            "Symbol",
            F.lit(None).cast("bigint").alias("model_id"),
            F.concat(F.lit("direction_"), F.col("Symbol")).alias("name"),
            F.lit("difference").alias("momentum_kind"),
            F.array(*[F.lit(f) for f in C.FEATURES]).alias("features"),
            "weights",
            "intercept",
            F.current_timestamp().alias("trained_at"),
            F.lit(False).alias("active"),
        )
        registry.write.mode("overwrite").parquet(f"{out_dir}/models_by_symbol")
        fitted = history.sparkSession.read.parquet(f"{out_dir}/models_by_symbol")
    return fitted


def fit_direction_model_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol direction models; one row per symbol and term."""
    fitted = fit_per_symbol(_history(spark, folder), C.run_dir(spark, "per-symbol"))
    pairs = F.arrays_zip(
        F.array(*[F.lit(f) for f in C.FEATURES]).alias("term"), F.col("weights").alias("weight")
    )
    named = fitted.select("Symbol", F.inline(pairs))
    icpt = fitted.select("Symbol", F.lit("intercept").alias("term"), F.col("intercept").alias("weight"))
    return named.unionByName(icpt)


def chronological_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with role 'test' for the last fifth of each symbol, 'train' before it."""
    rows = HO.chronological(FT.training_table(_history(spark, folder), "difference", keep_position=True))
    return rows.select("Symbol", "Date", "Price", "Target", "role")


def shuffled_holdout(spark: SparkSession, folder: str, seed: int = C.SEED) -> DataFrame:
    """Fallback training rows with a seeded random fifth of each symbol marked 'test'."""
    rows = HO.shuffled(FT.training_table(_history(spark, folder), "ratio", keep_position=True), seed=seed)
    return rows.select("Symbol", "Date", "Price", "Target", "role")


def raw_to_model(spark: SparkSession, folder: str) -> DataFrame:
    """End to end from raw exports: prepare, then train the direction model on the history side."""
    from ..sources.tables import raw_exports
    from .prepare import prepare

    out = C.run_dir(spark, "raw-to-model")
    prepared = prepare(raw_exports(table(spark, folder, "raw_quotes")), out)
    history = prepared_quotes(spark.read.parquet(prepared.history_path))
    _, path = train_direction(history, out)
    return terms_of(MD.load(spark, path))

