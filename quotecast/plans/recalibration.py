"""Corrects a model's probabilities by its own record.

The correction is the never-decreasing function that comes closest to how known predictions
turned out.  Spark sums the outcomes of neighbouring probabilities up in a few thousand groups
of about equal size; what is left for the driver is to pool groups that go down.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions.parsers import utc_day
from ..operators import features as FT
from ..operators import model as MD
from ..operators.series import window_columns
from ..sources.tables import prepared_quotes, table

#: Groups of neighbouring probabilities, at most; equal ones are always in one group.
GROUPS = 4000
RESULT = "quarter date, known_rows bigint, test_rows bigint, error_before double, error_after double"


def settled(model: dict, live: DataFrame) -> DataFrame:
    """``p``, the probability of a rise, ``rose``, the ``quarter`` of each live quote, and the quarter in which its outcome was ``known``."""

    def columns(w):
        return FT.feature_columns(w, "partial", model["momentum_kind"], next_price=True) | {"_next_date": FT.next_value("Date", w)}

    rows = FT.serving_fill(window_columns(FT.quote_series(live), ["Symbol"], columns, lookback=C.LONG_WINDOW - 1, lookahead=1), model["momentum_kind"])
    scored = rows.where("Price is not null and _next_price is not null").withColumns(MD.score_columns(MD.margin(model)))
    quarter = lambda ts: F.trunc(utc_day(ts), "quarter")
    return scored.where("probability_1 is not null").select(
        F.col("probability_1").alias("p"), (F.col("_next_price") > F.col("Price")).cast("int").alias("rose"),
        quarter("Date").alias("quarter"), quarter("_next_date").alias("known"),
    )


def pooled(p: np.ndarray, n: np.ndarray, rose: np.ndarray) -> np.ndarray:
    """The never-decreasing values closest to the share ``rose / n`` at each ``p``, which ascend."""
    blocks: list[list[float]] = []  # rows, rises and groups
    for rows, ups in zip(n, rose, strict=True):
        blocks.append([rows, ups, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.repeat([ups / rows for rows, ups, _ in blocks], [int(groups) for *_, groups in blocks])


def corrected(p: Column, knots: list[tuple[float, float]]) -> Column:
    """A probability corrected by ``knots``, pairs of probability and correction: straight between them, level outside."""
    x, y = (np.array(column) for column in zip(*knots, strict=True))

    def correct(values: pd.Series) -> pd.Series:
        return pd.Series(np.interp(values, x, y))

    return F.pandas_udf(correct, "double")(p)


def recalibrate(rows: DataFrame, out_path: str | None = None) -> DataFrame:
    """Per quarter, the squared error of probabilities as they are, and corrected by what was known when it began.

    ``rows`` are those of :func:`settled`.  The newest correction is written to ``out_path`` as its knots.
    """
    spark = rows.sparkSession
    rows = C.written(rows, "settled")
    edges = np.unique(rows.agg(F.percentile_approx("p", [i / GROUPS for i in range(1, GROUPS)], 20 * GROUPS)).first()[0] or [])

    def number(p: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, p)).astype("int32")

    grouped = rows.groupBy(F.pandas_udf(number, "int")("p").alias("group"), "quarter", "known")
    # a row for each group and quarter, twice where outcomes became known in the next one
    sums = grouped.agg(F.count(F.lit(1)).alias("n"), F.sum("rose").alias("rose"), F.sum("p").alias("p"), F.sum((F.col("p") - F.col("rose")) ** 2).alias("error")).toPandas()
    found, knots = [], []
    for quarter in sorted(sums.quarter.unique()):
        known, test = (part.groupby("group")[["n", "rose", "p", "error"]].sum() for part in (sums[sums.known < quarter], sums[sums.quarter == quarter]))
        if len(known):
            at = (known.p / known.n).to_numpy()
            knots = list(zip(at.tolist(), pooled(at, known.n.to_numpy(), known.rose.to_numpy()).tolist(), strict=True))
            fixed = np.interp(test.p / test.n, *zip(*knots, strict=True))
            after = (test.n * fixed**2 - 2 * fixed * test.rose + test.rose).sum()
            found.append((quarter, int(known.n.sum()), int(test.n.sum()), float(test.error.sum() / test.n.sum()), float(after / test.n.sum())))
    if out_path:
        spark.createDataFrame(knots, "probability double, corrected double").coalesce(1).write.mode("overwrite").parquet(out_path)
    return spark.createDataFrame(found, RESULT)


def recalibrate_probabilities(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """Whether correcting the model's probabilities by its own record lowers their error on the next quarter."""
    model, live = MD.require(table(spark, folder, "models"), model_id), prepared_quotes(table(spark, folder, "live_quotes"))
    return recalibrate(settled(model, live), f"{C.run_dir(spark, 'recalibration')}/correction")
