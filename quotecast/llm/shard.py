"""Splits a table into shards that all have the sources' overall mixture.

Rows are put in a seeded random order within each source.  A row's place there,
as a fraction of the source, is its place in the overall order, so every stretch of
that order holds the sources in proportion; equal cuts make the shards.

Both ranks are taken in two steps, so that a source with most of the rows is
spread over many tasks: rows are counted by ranges of their sort value, and ranked
within a range after the total of the ranges before it.

Shard sizes differ by one row at most.  Rows without a source form a source of
their own, null texts count as empty, and whole copies of a row are
interchangeable.  Texts of any length only count as rows.  An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotecast.llm.arrow import boxed, column, without
from quotecast.llm.tables import documents

#: Rows that one ranking step sorts at a time, about.
RANGE_ROWS = 20_000


def _fraction(*columns: Column) -> Column:
    """A fixed random number from 0 to below 1 for each value of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _ranked(df: DataFrame, group: list[str], n_ranges: int) -> DataFrame:
    """``df`` with each row's ``_rank`` (from 0) among the ``_total`` rows of its group, ordered by ``_place`` and ``_tie``."""
    ranged = df.withColumn("_range", F.floor(F.col("_place") * n_ranges))
    each = Window.partitionBy(*group)
    before = each.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*group, "_range").agg(F.count("*").alias("_n")).select(
        *[F.col(c).alias(f"{c}_of") for c in group], F.col("_range").alias("_range_of"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(each).alias("_total"),
    )
    within = Window.partitionBy(*group, "_range").orderBy("_place", "_tie")
    same = F.col("_range") == F.col("_range_of")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"{c}_of"))
    numbered = ranged.withColumn("_row", F.row_number().over(within)).join(offsets, same)
    return numbered.withColumn("_rank", F.col("_before") + F.col("_row") - 1).drop("_row", "_before", "_range", "_range_of", *[f"{c}_of" for c in group])


def stratified_shards(df: DataFrame, n_shards: int, source: str = "source", seed: int = 0, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``df`` with ``shard`` (0 to ``n_shards - 1``) and ``slot``, the row's gapless place in its shard."""
    df = without(df, ["shard", "slot"])
    n_rows = df.count()
    n_ranges = max(1, math.ceil(n_rows / range_rows))
    hashed = [column(f.name) for f in df.schema if "map<" not in f.dataType.simpleString() and "variant" not in f.dataType.simpleString()]
    shuffled = boxed(df, column(source).alias("_source"), F.xxhash64(F.lit(seed), *hashed).alias("_tie"))
    in_source = _ranked(shuffled.withColumn("_place", _fraction(F.lit(seed), F.col("_tie"))), ["_source"], n_ranges)
    # each source starts at a random phase, else all would begin with a row of every source
    phase = _fraction(F.lit(seed), F.col("_source"))
    placed = in_source.withColumn("_place", (F.col("_rank") + phase) / F.col("_total")).drop("_rank", "_total")
    cut = _ranked(placed, [], n_ranges)
    cut = cut.withColumn("shard", F.expr(f"cast(_rank * {n_shards} div _total as int)"))
    cut = cut.withColumn("slot", F.expr(f"_rank - (shard * _total + {n_shards - 1}) div {n_shards}"))
    return cut.select("row.*", "shard", "slot")


def document_shards(spark: SparkSession, folder: str, n_shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents(spark, folder).select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return stratified_shards(docs, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source",
    )
