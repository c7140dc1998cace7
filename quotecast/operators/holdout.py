"""Train/test holdouts per series: the last share in time, or a seeded random share of exact size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from .model import share_size
from .series import CHUNK, DAILY_BUCKET_SECONDS, LEN, POS, number_rows, time_bucket

# Rows of a shuffled series that one task ranks at a time, about.
RANGE_ROWS = 200_000


def rank_in_chunks(rows: DataFrame, keys=("Symbol",)) -> DataFrame:
    """Add ``_rank``, a row's place in its window chunk, on the partitioning that the feature windows made."""
    return rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys, CHUNK).orderBy(POS)))


def chronological(rows: DataFrame, keys=("Symbol",), share: float = C.TEST_SHARE) -> DataFrame:
    """Mark the last ``ceil(share * n)`` rows of each series 'test', the rest 'train'.

    ``rows`` carries ``_pos`` (its place in the full series).  When it also
    carries ``_chunk`` (the feature windows' chunk), the kept rows are ranked
    per chunk and written to shared storage; each chunk's offset then comes from a
    small count table, without computing the features again.  Otherwise rows
    are renumbered per key.  Either way no whole series meets in one task.
    """
    keys = list(keys)
    if CHUNK in rows.columns:
        ranked = C.written(rank_in_chunks(rows, keys), "holdout")
        counts = ranked.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
        per_key = Window.partitionBy(*keys)
        before = per_key.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(*keys, CHUNK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                                F.sum("_n").over(per_key).alias("_n_all"))
        place = F.col("_off") + F.col("_rank")
        test = place > F.col("_n_all") - share_size(F.col("_n_all"), share)
        marked = ranked.join(offsets, keys + [CHUNK]).withColumn("role", F.when(test, F.lit("test")).otherwise(F.lit("train")))
        return marked.drop("_off", "_n_all", "_rank", CHUNK)
    base = rows.withColumnRenamed(POS, "_series_pos").drop(LEN)
    numbered = number_rows(
        base, keys, [F.col("_series_pos")], time_bucket("Date", DAILY_BUCKET_SECONDS)
    )
    test = F.col(POS) > F.col(LEN) - share_size(F.col(LEN), share)
    return numbered.withColumn("role", F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop(
        POS, LEN
    ).withColumnRenamed("_series_pos", POS)


def shuffled(rows: DataFrame, keys=("Symbol",), share: float = C.TEST_SHARE, seed: int = C.SEED) -> DataFrame:
    """Mark a seeded pseudo-random ``ceil(share * n)`` rows of each series 'test'.

    Rows are ranked by a hash of (seed, key, series position), which depends
    on neither labels nor values.  Ranges of that hash, as many as the series'
    length asks for, are ranked one by one, so a long series is never ranked in one task.
    """
    keys = list(keys)
    rows = C.written(rows.drop(CHUNK, LEN).withColumnRenamed(POS, "_series_pos"), "holdout")
    ranges = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / F.lit(RANGE_ROWS)).alias("_ranges"))
    hashed = rows.join(ranges, keys).withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col("_series_pos")))
    # the hash as a fraction of its span, from 0 to below 1
    place = F.shiftright(F.col("_h"), 12) / F.lit(float(2**52)) + F.lit(0.5)
    numbered = number_rows(hashed, keys, [F.col("_h"), F.col("_series_pos")], F.floor(place * F.col("_ranges")))
    test = F.col(POS) <= share_size(F.col(LEN), share)
    return (
        numbered.withColumn("role", F.when(test, F.lit("test")).otherwise(F.lit("train")))
        .drop(POS, LEN, "_h", "_ranges")
        .withColumnRenamed("_series_pos", POS)
    )
