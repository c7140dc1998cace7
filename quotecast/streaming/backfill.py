"""Scores the quotes that a stream has missed while it was down or failing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions.codec import RECORD_ID
from ..operators.series import INTRADAY_BUCKET_SECONDS, number_rows, time_bucket, window_columns
from ..plans.feed import landed
from ..sources.tables import table
from . import jobs


def missed_predictions(records: DataFrame, known: DataFrame, model: dict) -> DataFrame:
    """Predictions for the landed ``records`` whose ids are not in ``known``.

    Their features rest on all earlier records of their symbol, so they equal what a stream without a gap gives.
    Symbols of which nothing is missing are not put in order.
    """
    scored = known.select(*RECORD_ID).distinct().withColumn("_known", F.lit(True))
    marked = records.select(*jobs.CARRIED).join(scored, RECORD_ID, "left")
    gaps = marked.where("_known is null").select("symbol").distinct()
    series = number_rows(marked.join(gaps, "symbol", "left_semi"), ["symbol"], jobs.arrival_order(), time_bucket("arrived", INTRADAY_BUCKET_SECONDS))
    features = window_columns(series, ["symbol"], lambda w: jobs.carried_columns(w, model["momentum_kind"]), lookback=jobs.TAIL, lookahead=0)
    return jobs.scored(records.sparkSession, features.where("_known is null"), model).select(*jobs.PREDICTION_OUT)


def backfill(spark: SparkSession, records: DataFrame, model: dict, store: str) -> DataFrame:
    """Add the missing predictions to ``store``/predictions and enter them in ``store``/scoring_log; returns them.

    Predictions are written before they are entered.  A run that ended between the two leaves
    predictions without an entry: the next run enters these and does not make them again.
    """
    log, made = spark.read.parquet(f"{store}/scoring_log"), f"{store}/predictions"
    stored = jobs.read_output(spark, made, jobs.PREDICTIONS_SCHEMA + ", run string")
    run = f"{made}/run={uuid.uuid4().hex}"
    missed_predictions(records, log.select(*RECORD_ID).union(stored.select(*RECORD_ID)), model).write.parquet(run)
    batch = (log.agg(F.max("batch_id")).first()[0] or 0) + 1
    entries = spark.read.parquet(made).join(log, RECORD_ID, "left_anti").withColumns({"batch_id": F.lit(batch), "written_at": F.current_timestamp()})
    entries.select(*[F.col(f.name).cast(f.dataType) for f in log.schema]).write.mode("append").parquet(f"{store}/scoring_log")
    return spark.read.parquet(run)


def backfill_missed_predictions(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """Score the landed quotes that the scoring log does not have, and enter them in a copy of the log."""
    store = C.run_dir(spark, "backfill")
    table(spark, folder, "scoring_log").write.parquet(f"{store}/scoring_log")
    return backfill(spark, landed(spark, folder), jobs._model_for(spark, folder, model_id), store)
