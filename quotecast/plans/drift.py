"""How far live features have moved, day by day, from the values that the model was trained on.

Each day's values are summed up once, in a quantile sketch for each feature.  Sketches merge,
so any span of days is answered from the stored ones, and a new day reads its own rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.parsers import utc_day
from ..operators import features as FT
from ..sources.tables import prepared_quotes, table
from ..streaming.jobs import read_output

#: Size of a sketch: ranks are right within about 0.2 per cent.
SKETCH_SIZE = 2000
SPAN = 20
#: Training values that stand for equal shares of all.
LEARNED_RANKS = 500
SUMMARY_SCHEMA = "feature string, n bigint, sketch binary, day date"


def summaries(values: DataFrame, *by: str) -> DataFrame:
    """Per feature, and by the columns ``by``, the number of values and their sketch, null without any."""
    each = values.select(*by, F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in C.FEATURES])))
    return each.groupBy(*by, "feature").agg(F.count("value").alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")).withColumn(
        "sketch", F.when(F.col("n") > 0, F.col("sketch")))


def add_days(features: DataFrame, path: str) -> None:
    """Sum up the days of ``features`` that the table at ``path`` lacks, and add them to it."""
    known = read_output(features.sparkSession, path, SUMMARY_SCHEMA).select("day").distinct()
    new = features.withColumn("day", utc_day("Date")).join(known, "day", "left_anti")
    summaries(new, "day").write.mode("append").partitionBy("day").parquet(path)


def drift(days: DataFrame, training: DataFrame, span: int = SPAN) -> DataFrame:
    """Per day and feature, quantiles of the last ``span`` days, and the share of training values up to their median."""
    numbers = days.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    numbered = days.join(numbers, "day").drop("day")
    # a day counts for itself and those that follow it
    windows = numbered.select("feature", "n", "sketch", F.explode(F.sequence(F.col("number"), F.col("number") + span - 1)).alias("number"))
    merged = windows.groupBy("number", "feature").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quantile = lambda q: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
    found = merged.join(numbers, "number").select("day", "feature", "n", *[quantile(q / 100).alias(f"p{q}") for q in (10, 50, 90)])
    ranks = F.array(*[F.lit((i + 0.5) / LEARNED_RANKS) for i in range(LEARNED_RANKS)])
    learned = training.where("n > 0").select("feature", F.kll_sketch_get_quantile_double("sketch", ranks).alias("learned"))
    share = F.when(F.col("p50").isNotNull(), F.size(F.filter("learned", lambda value: value <= F.col("p50"))) / F.size("learned"))
    return found.join(learned, "feature", "left").withColumn("training_share", share).select("day", "feature", "n", "p10", "p50", "p90", "training_share")


def feature_drift_by_day(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Live features against training values, day by day; ``path`` keeps the daily summaries for the next run."""
    path = path or f"{C.run_dir(spark, 'drift')}/days"
    live, history = (prepared_quotes(table(spark, folder, name)) for name in ("live_quotes", "quote_history"))
    add_days(FT.serving_table(live, "ratio"), path)
    training = C.written(summaries(FT.training_table(history, "ratio")), "training-summary")
    return drift(read_output(spark, path, SUMMARY_SCHEMA), training)
