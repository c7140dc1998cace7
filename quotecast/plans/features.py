"""Feature-table jobs over the prepared quote tables.

Each job reads its tables from a data folder and returns a DataFrame; the
heavy lifting lives in :mod:`quotecast.operators.features`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as FT
from ..operators.strength import relative_strength
from ..sources.tables import prepared_quotes, table


def history(spark: SparkSession, folder: str) -> DataFrame:
    return prepared_quotes(table(spark, folder, "quote_history"))


def live(spark: SparkSession, folder: str) -> DataFrame:
    return prepared_quotes(table(spark, folder, "live_quotes"))


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training table: strict averages, difference momentum, next-day label, complete rows only."""
    return FT.training_table(history(spark, folder), "difference")


def fallback_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback training table: as the training table but with ratio momentum."""
    return FT.training_table(history(spark, folder), "ratio")


def serving_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring features for every live quote, with the scorer's gap fills."""
    return FT.serving_table(live(spark, folder), "ratio")


def _series(spark, folder, live_side=False):
    src = live(spark, folder) if live_side else history(spark, folder)
    return FT.quote_series(src)


def sma_strict(spark: SparkSession, folder: str) -> DataFrame:
    """5- and 20-row strict moving averages of the close per symbol."""
    out = FT.with_features(_series(spark, folder), ["Symbol"], "strict", None)
    return out.select("Symbol", "Date", "Price", "SMA_5", "SMA_20")


def volume_sma_strict(spark: SparkSession, folder: str) -> DataFrame:
    """20-row strict moving average of volume per symbol."""
    out = FT.with_features(_series(spark, folder), ["Symbol"], "strict", None)
    return out.select("Symbol", "Date", "Price", "Volume", "Volume_SMA_20")


def momentum_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Close minus the close five rows earlier, per symbol."""
    out = FT.with_features(_series(spark, folder), ["Symbol"], "strict", "difference")
    return out.select("Symbol", "Date", "Price", "Momentum_5")


def momentum_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Close as a percentage of the close five rows earlier, per symbol."""
    out = FT.with_features(_series(spark, folder), ["Symbol"], "strict", "ratio")
    return out.select("Symbol", "Date", "Price", "Momentum_5")


def direction_labels(spark: SparkSession, folder: str, unknown: str = "0") -> DataFrame:
    """1 when the next row closes strictly higher, else 0 (or null for unknown, if asked)."""
    out = FT.with_features(_series(spark, folder), ["Symbol"], "strict", None, label=unknown)
    return out.select("Symbol", "Date", "Price", "Target")


def sma_partial(spark: SparkSession, folder: str) -> DataFrame:
    """5- and 20-row moving averages of the live close over the rows that exist so far."""
    out = FT.with_features(_series(spark, folder, True), ["Symbol"], "partial", None)
    return out.select("Symbol", "Date", "Price", "SMA_5", "SMA_20")


def volume_sma_partial(spark: SparkSession, folder: str) -> DataFrame:
    """20-row moving average of live volume over the rows that exist so far."""
    out = FT.with_features(_series(spark, folder, True), ["Symbol"], "partial", None)
    return out.select("Symbol", "Date", "Price", "Volume", "Volume_SMA_20")


def relative_strength_index(spark: SparkSession, folder: str) -> DataFrame:
    """The 14-row relative strength index over each symbol's history and live quotes."""
    return relative_strength(history(spark, folder).unionByName(live(spark, folder)))


def assemble_feature_vectors(spark: SparkSession, folder: str, manifest=None) -> DataFrame:
    """Training rows as feature arrays in manifest order, with the label."""
    from .. import config as C

    names = list(manifest or C.FEATURES)
    t = FT.training_table(history(spark, folder), "difference")
    return t.select(
        "Symbol",
        "Date",
        F.array(*[F.col(n).cast("double") for n in names]).alias("features"),
        F.col("Target").cast("int").alias("label"),
    )
