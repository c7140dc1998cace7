"""Judging a direction model on live quotes: what drives it, whether its odds hold, what acting on it earns, whether refitting pays."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import features as FT
from ..operators import model as MD
from ..operators.series import DAILY_BUCKET_SECONDS, LEN, POS, number_rows, time_bucket, window_columns
from ..sources.tables import prepared_quotes, table
from .scoring import live_outcomes, live_scores


def _inputs(spark: SparkSession, folder: str, model_id) -> tuple[dict, DataFrame]:
    return MD.require(table(spark, folder, "models"), model_id), prepared_quotes(table(spark, folder, "live_quotes"))


def contributions(model: dict, live: DataFrame) -> DataFrame:
    """Per symbol and feature, its mean part of the margin and its share of all features' absolute parts."""
    weights: dict[str, float] = {}
    for name, weight in zip(model["features"], model["weights"], strict=True):
        weights[name] = weights.get(name, 0.0) + float(weight)  # a name listed twice is one feature
    if not weights:
        return live.sparkSession.createDataFrame([], "Symbol string, feature string, mean_contribution double, share double")
    parts = [F.lit(w) * F.col(n) if n in MD.KNOWN_FEATURES else F.lit(0.0) for n, w in weights.items()]
    sums = [F.struct(F.lit(n).alias("feature"), F.avg(p).alias("mean_contribution"), F.sum(F.abs(p)).alias("size")) for n, p in zip(weights, parts, strict=True)]
    by_symbol = live_scores(model, live).where("margin is not null").groupBy("Symbol").agg(F.array(*sums).alias("parts"))
    total = F.aggregate("parts", F.lit(0.0), lambda t, p: t + p["size"])
    each = by_symbol.select("Symbol", total.alias("total"), F.inline("parts"))
    return each.select("Symbol", "feature", "mean_contribution", F.try_divide("size", "total").alias("share"))


def feature_contribution_per_symbol(spark: SparkSession, folder: str, model_id=None) -> DataFrame:
    """Which features drive the model's calls on live quotes, per symbol."""
    return contributions(*_inputs(spark, folder, model_id))


def calibration(model: dict, live: DataFrame) -> DataFrame:
    """Per tenth of predicted probability, the mean prediction and the share of rises."""
    known = live_outcomes(model, live).where("prediction is not null and outcome is not null")
    band = F.least(F.floor(F.col("probability_1") * 10), F.lit(9)).cast("int").alias("band")
    return known.groupBy(band).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability_1").alias("predicted_up"), F.avg(F.col("outcome").cast("double")).alias("actual_up"),
    )


def probability_calibration(spark: SparkSession, folder: str, model_id=None) -> DataFrame:
    """Whether the model's probabilities match how often live prices rose."""
    return calibration(*_inputs(spark, folder, model_id))


def backtest(model: dict, live: DataFrame) -> DataFrame:
    """Per symbol, the growth of holding it after up calls only, and of always holding it.

    Rows without a positive price take no part; a step leads from one of the others to the next.
    """
    spec = FT.FeatureSpec("partial", model["momentum_kind"], "fill", label=False)
    scored = FT.build(live, spec, keep_position=True).where("Price > 0").withColumns(MD.score_columns(MD.margin(model)))
    priced = scored.select("Symbol", "Date", "Price", "prediction", F.col(POS).alias("_series_pos"))
    numbered = number_rows(priced, ["Symbol"], [F.col("_series_pos")], time_bucket("Date", DAILY_BUCKET_SECONDS))
    steps = window_columns(numbered, ["Symbol"], lambda w: {"_next": FT.next_value("Price", w)}, lookback=0, lookahead=1)
    held, growth = F.col("prediction") == 1, F.col("_next") / F.col("Price")
    return steps.where("_next is not null").groupBy("Symbol").agg(
        F.count(F.lit(1)).alias("steps"), F.count_if(held).alias("held"),
        (F.max_by("_next", POS) / F.min_by("Price", POS)).alias("hold_growth"),
        F.coalesce(F.product(F.when(held, growth)), F.lit(1.0)).alias("model_growth"),
    )


def direction_backtest(spark: SparkSession, folder: str, model_id=None) -> DataFrame:
    """What acting on the model's calls would have earned on live quotes, before costs."""
    return backtest(*_inputs(spark, folder, model_id))


def _quarter(ts: str) -> Column:
    """The first day of a timestamp's UTC quarter."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")), "quarter")


def walk_forward(quotes: DataFrame, start: dt.date = C.CUT_DATE.date()) -> DataFrame:
    """Per quarter from ``start``, accuracy of a model refitted on all that was known before it, and of one fitted once.

    A row is known once the next row of its series is, as that decides its label.
    Features are computed and written once; each fit begins at the weights of the one before.
    """
    spark = quotes.sparkSession

    def columns(w):
        return FT.feature_columns(w, "strict", "difference", label="0") | {"_next_date": FT.next_value("Date", w)}

    rows = window_columns(FT.quote_series(quotes), ["Symbol"], columns, lookback=C.LONG_WINDOW - 1, lookahead=1).drop(POS, LEN)
    rows = rows.na.drop("any", subset=[*FT.TRAINING_COLUMNS, "_next_date"])
    rows = C.written(rows.select(*C.FEATURES, "Target", _quarter("Date").alias("quarter"), _quarter("_next_date").alias("known")), "walk-forward")
    tests = rows.where(F.col("quarter") >= F.lit(start))
    quarters = [r[0] for r in tests.select("quarter").distinct().orderBy("quarter").collect()]  # four a year
    if not quarters:
        return spark.createDataFrame([], "quarter date, train_rows bigint, test_rows bigint, up_rows bigint, accuracy double, frozen_accuracy double")

    weights, margins = None, {}
    for quarter in dict.fromkeys([start, *quarters]):
        fitted, intercept, _ = MD.fit_logistic(rows.where(F.col("known") < F.lit(quarter)), C.FEATURES, start=weights)
        weights = np.append(fitted, intercept)
        margins[quarter] = MD.margin({"features": C.FEATURES, "weights": fitted, "intercept": intercept})
    known = rows.agg(*[F.count_if(F.col("known") < F.lit(q)) for q in quarters]).first()
    refitted, train_rows = F.lit(None).cast("double"), F.lit(None).cast("bigint")
    for quarter, n in zip(quarters, known, strict=True):
        refitted = F.when(F.col("quarter") == F.lit(quarter), margins[quarter]).otherwise(refitted)
        train_rows = F.when(F.col("quarter") == F.lit(quarter), F.lit(n).cast("bigint")).otherwise(train_rows)

    def accuracy(margin: Column) -> Column:
        return F.avg(((margin > 0).cast("int") == F.col("Target")).cast("double"))

    judged = tests.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum("Target").cast("bigint").alias("up_rows"),
        accuracy(refitted).alias("accuracy"), accuracy(margins[start]).alias("frozen_accuracy"),
    )
    return judged.select("quarter", train_rows.alias("train_rows"), "test_rows", "up_rows", "accuracy", "frozen_accuracy")


def walk_forward_retraining(spark: SparkSession, folder: str) -> DataFrame:
    """Whether refitting the direction model every live quarter beats fitting it once."""
    both = table(spark, folder, "quote_history").unionByName(table(spark, folder, "live_quotes"))
    return walk_forward(prepared_quotes(both))
