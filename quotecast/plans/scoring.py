"""Scoring jobs: saved models applied to training rows, holdouts and live daily quotes.

A model is resolved once from the registry and turned into a column
expression; every job then scores in a single pass over its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.codec import utc_text
from ..functions.parsers import utc_day
from ..operators import features as FT
from ..operators import holdout as HO
from ..operators import metrics as ME
from ..operators import model as MD
from ..sources.tables import prepared_quotes, table


def _models(spark, folder):
    return table(spark, folder, "models")


def _history(spark, folder):
    return prepared_quotes(table(spark, folder, "quote_history"))


def _live(spark, folder):
    return prepared_quotes(table(spark, folder, "live_quotes"))


def training_rows_for(model: dict, rows: DataFrame) -> DataFrame:
    """Training rows with ``Momentum_5`` in the model's kind (ratio rows without a value skipped)."""
    if model["momentum_kind"] == "ratio":
        return rows.withColumn("Momentum_5", F.col("Momentum_5_ratio")).where(F.col("Momentum_5").isNotNull())
    return rows


def _scored(model: dict, rows: DataFrame) -> DataFrame:
    return training_rows_for(model, rows).withColumns(MD.score_columns(MD.margin(model)))


def predict_direction(spark: SparkSession, folder: str, model_id=None) -> DataFrame:
    """Margin, predicted direction and class probabilities for every training row."""
    model = MD.require(_models(spark, folder), model_id)
    rows = FT.training_table_both(_history(spark, folder))
    return _scored(model, rows).select("Symbol", "Date", "margin", "prediction", "probability_0", "probability_1")


def test_rows(history: DataFrame) -> DataFrame:
    """The chronological test rows, with both momentum kinds available."""
    rows = FT.training_table_both(history)
    return HO.chronological(rows).where(F.col("role") == "test")


def holdout_accuracy(spark: SparkSession, folder: str, model_id=None) -> DataFrame:
    """Share of chronological test rows whose direction the saved model predicts."""
    model = MD.require(_models(spark, folder), model_id)
    return ME.accuracy(_scored(model, test_rows(_history(spark, folder))))


def classification_report(spark: SparkSession, folder: str, model_id=None) -> DataFrame:
    """Per-class precision, recall, F1 and support of the saved model on the test rows."""
    model = MD.require(_models(spark, folder), model_id)
    return ME.classification_report(_scored(model, test_rows(_history(spark, folder))))


def accuracy_per_symbol(spark: SparkSession, folder: str, model_id=None) -> DataFrame:
    """Per symbol: test rows, correct predictions, accuracy and the share of up days."""
    model = MD.require(_models(spark, folder), model_id)
    scored = _scored(model, test_rows(_history(spark, folder)))
    return scored.groupBy("Symbol").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("prediction") == F.col("Target")).alias("correct"),
        F.avg(F.col("Target").cast("double")).alias("up_share"),
    ).select("Symbol", "test_rows", "correct",
             (F.col("correct") / F.col("test_rows")).alias("accuracy"), "up_share")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of every sound saved model on the same test rows.

    Models are scored in groups, one pass over the test rows per group, with
    every model of a group evaluated in that single pass.
    """
    rows = test_rows(_history(spark, folder))
    out = None
    for models in MD.model_groups(_models(spark, folder)):
        part = _confusion_pass(rows, models)
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "model_id bigint, tn bigint, fp bigint, fn bigint, tp bigint")
    return out


def _confusion_pass(rows: DataFrame, models: list[dict]) -> DataFrame:
    aggs = []
    for i, m in enumerate(models):
        mom = F.col("Momentum_5_ratio") if m["momentum_kind"] == "ratio" else F.col("Momentum_5")
        mg = MD.margin(m, {"Momentum_5": mom})
        pred = F.when(mom.isNotNull(), (mg > 0).cast("int"))
        aggs += ME.confusion_sums(F.col("Target"), pred, prefix=f"m{i}_")
    one = rows.agg(*aggs)
    stacked = F.array(
        *[
            F.struct(
                F.lit(m["model_id"]).cast("bigint").alias("model_id"),
                *[F.col(f"m{i}_{c}").alias(c) for c in ("tn", "fp", "fn", "tp")],
            )
            for i, m in enumerate(models)
        ]
    )
    return one.select(F.inline(stacked))


def validate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved model's status: corrupt, naming an unknown feature, or ok."""
    return MD.validate(_models(spark, folder))


def serving_for(model: dict, live: DataFrame, next_price: bool = False) -> DataFrame:
    """Serving features with momentum in the model's kind (neutral fill 100 or 0)."""
    return FT.serving_table(live, model["momentum_kind"], next_price=next_price)


def align_features(model: dict, live: DataFrame) -> DataFrame:
    return serving_for(model, live).select("Symbol", "Date", MD.feature_vector(model).alias("x"))


def align_model_features(spark: SparkSession, folder: str, model_id=None) -> DataFrame:
    """Live serving features shaped to a saved model's manifest."""
    model = MD.require(_models(spark, folder), model_id)
    return align_features(model, _live(spark, folder))


def live_scores(model: dict, live: DataFrame, next_price: bool = False) -> DataFrame:
    """Serving features scored by the model; a row without a price gets null scores."""
    feats = serving_for(model, live, next_price)
    mg = F.when(F.col("Price").isNotNull(), MD.margin(model))
    return feats.withColumns(MD.score_columns(mg))


def score_live(spark: SparkSession, models: DataFrame, live: DataFrame, out_path: str | None = None,
               model_id=None) -> DataFrame:
    """Predictions for every live quote; written to ``out_path`` (replacing a previous run) if given."""
    model = MD.require(models, model_id)
    out = live_scores(model, live).select(
        "Symbol",
        utc_text(spark, F.col("Date")).alias("Date"),
        "Price",
        "prediction",
        "probability_0",
        "probability_1",
    )
    if out_path is None:
        return out
    out.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def score_live_quotes(spark: SparkSession, folder: str, model_id=None) -> DataFrame:
    """Batch-score every live quote with the saved model and write the predictions table."""
    return score_live(spark, _models(spark, folder), _live(spark, folder),
                      f"{C.run_dir(spark, 'live-scores')}/predictions", model_id)


def models_in_force(models: DataFrame) -> DataFrame:
    """Each sound model (a struct) with the time ``since`` which it is the newest, and ``until`` when; null for the last one.

    Of models saved at the same time the greatest id counts.  The registry is small by design.
    """
    sound = models.join(MD.validate(models).where("status != 'corrupt'").select("model_id"), "model_id")
    newest = sound.groupBy("trained_at").agg(F.max_by(F.struct("model_id", "momentum_kind", "features", "weights", "intercept"), "model_id").alias("model"))
    return newest.select("model", F.col("trained_at").alias("since"), F.lead("trained_at").over(Window.orderBy("trained_at")).alias("until"))


def _with_model(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``rows`` with the ``model`` in force at their ``Date``, null if there is none.

    Models are listed under each day on which they are in force, so rows meet those of their day only.
    """
    span = rows.agg(F.min(utc_day("Date")), F.max(utc_day("Date"))).first()
    first, last = (F.lit(day).cast("date") for day in span)
    begin, end = F.greatest(utc_day("since"), first), F.least(F.coalesce(utc_day("until"), last), last)
    days = models_in_force(models).where(begin <= end).select("*", F.explode(F.sequence(begin, end)).alias("_day"))
    valid = (F.col("Date") >= F.col("since")) & (F.col("until").isNull() | (F.col("Date") < F.col("until")))
    dated = rows.withColumn("_on", utc_day("Date"))
    return dated.join(days, (F.col("_on") == F.col("_day")) & valid, "left").drop("_on", "_day", "since", "until")


def in_force_scores(models: DataFrame, live: DataFrame) -> DataFrame:
    """Every live quote scored with the newest model saved by its date; features rest on the whole live series."""
    feats = FT.with_features(FT.quote_series(live), ["Symbol"], "partial", list(C.MOMENTUM_KINDS))
    rows = _with_model(feats, models)
    momentum = F.when(F.col("model.momentum_kind") == "ratio", F.coalesce("Momentum_5_ratio", F.lit(100.0))).otherwise(F.coalesce("Momentum_5_difference", F.lit(0.0)))
    rows = FT.serving_fill(rows.withColumn("Momentum_5", momentum))
    value = lambda name: F.coalesce(*[F.when(name == known, F.col(known)) for known in MD.KNOWN_FEATURES], F.lit(0.0))
    terms = F.zip_with("model.features", "model.weights", lambda name, weight: weight * value(name))
    margin = F.when(F.col("Price").isNotNull(), F.aggregate(terms, F.col("model.intercept"), lambda total, term: total + term))
    return rows.withColumn("margin", margin).withColumns(MD.score_columns(F.col("margin")))


def score_with_model_in_force(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """What a run without hindsight would have predicted: each live quote scored with the model that was newest then.

    The predictions table goes to ``out_path``, replacing an earlier one there, or to a new folder of the shared storage.
    """
    scored = in_force_scores(_models(spark, folder), _live(spark, folder)).select(
        "Symbol", utc_text(spark, F.col("Date")).alias("Date"), "Price", "model.model_id", "prediction", "probability_0", "probability_1",
    )
    path = out_path or f"{C.run_dir(spark, 'scores-in-force')}/predictions"
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def live_outcomes(model: dict, live: DataFrame) -> DataFrame:
    """Live scores with ``outcome``: 1 if the next quote closed higher, 0 if not, null if unknown."""
    s = live_scores(model, live, next_price=True)
    outcome = F.when(
        F.col("_next_price").isNotNull() & F.col("Price").isNotNull(),
        (F.col("_next_price") > F.col("Price")).cast("int"),
    )
    return s.withColumn("outcome", outcome)


def live_prediction_accuracy(spark: SparkSession, folder: str, model_id=None) -> DataFrame:
    """Per symbol: live predictions against the direction the next live quote moved."""
    model = MD.require(_models(spark, folder), model_id)
    s = live_outcomes(model, _live(spark, folder)).where(
        F.col("prediction").isNotNull() & F.col("outcome").isNotNull()
    )
    return s.groupBy("Symbol").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count_if(F.col("prediction") == F.col("outcome")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("scored_rows"))


def daily_direction_breadth(spark: SparkSession, folder: str, model_id=None) -> DataFrame:
    """Per live day: share of symbols predicted up, share actually up next, and the hit rate."""
    model = MD.require(_models(spark, folder), model_id)
    s = live_outcomes(model, _live(spark, folder)).where(F.col("prediction").isNotNull())
    both = F.col("outcome").isNotNull()
    return s.groupBy("Date").agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg(F.col("prediction").cast("double")).alias("predicted_up"),
        F.avg(F.col("outcome").cast("double")).alias("actual_up"),
        F.avg(F.when(both, (F.col("prediction") == F.col("outcome")).cast("double"))).alias("hit_rate"),
    )


def model_roundtrip(spark: SparkSession, folder: str, model_id=None) -> DataFrame:
    """Write a saved model with its manifest and momentum kind to storage and read it back."""
    models = _models(spark, folder)
    cond = F.col("active") if model_id is None else F.col("model_id") == F.lit(model_id)
    chosen = models.where(cond)
    path = f"{C.run_dir(spark, 'model-roundtrip')}/model"
    MD.save(chosen, path)
    back = MD.load(spark, path)
    return back.select("model_id", "name", "momentum_kind", "features", "weights", "intercept")
