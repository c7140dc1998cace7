"""The relative strength index: smoothed gains against smoothed losses, over series of any length.

Each average takes a share of the one before it, so a value depends on its whole series.
What a chunk of rows does to an average is one linear map, though: so much of the old value,
and something on top.  Every chunk is summed up on its own; the maps of a series' chunks are
then composed, doubling the distance each time, which gives the average that each chunk starts with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .features import quote_series
from .series import CHUNK, POS, window_columns

LENGTH = 14
#: Rows summed up at a time; the oldest one weighs (13/14)^1000, which a double still holds.
CHUNK_ROWS = 1000


def relative_strength(quotes: DataFrame, length: int = LENGTH) -> DataFrame:
    """``Symbol``, ``Date``, ``Price`` and ``RSI_<length>`` of every dated quote; rows without a price have none and are passed over.

    The first average is the plain mean of ``length`` changes.  The index is null before it, and 50 if nothing has moved.
    """
    name, keep = f"RSI_{length}", (length - 1) / length
    priced = quote_series(quotes.where("Price is not null and not isnan(Price)"))
    change = window_columns(
        priced, ["Symbol"], lambda w: {"_change": F.expr(f"Price - lag(Price, 1) OVER {w.ordered()}")},
        lookback=1, lookahead=0, chunk_rows=CHUNK_ROWS, keep_chunk=True,
    )

    def decays(at: Column) -> Column:
        """How often the average has shrunk after the change at position ``at``: never within the first mean."""
        return F.greatest(at - 1 - length, F.lit(0))

    own = decays(F.col(POS)) - decays(F.col(CHUNK) * CHUNK_ROWS)  # since the chunk began
    within = Window.partitionBy("Symbol", CHUNK).orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    moves = {"gain": F.greatest("_change", F.lit(0.0)), "loss": F.greatest(-F.col("_change"), F.lit(0.0))}
    rows = change.withColumn("_shrunk", F.pow(F.lit(keep), own))
    sums = {f"_{m}": F.coalesce(F.sum(c / length / F.col("_shrunk")).over(within), F.lit(0.0)) * F.col("_shrunk") for m, c in moves.items()}
    rows = rows.withColumns(sums)

    ends = rows.groupBy("Symbol", CHUNK).agg(F.min("_shrunk").alias("_keep"), *[F.max_by(f"_{m}", POS).alias(f"_{m}") for m in moves])
    series = Window.partitionBy("Symbol").orderBy(CHUNK)
    reach, last = 1, ends.agg(F.max(CHUNK)).first()[0] or 0
    while reach <= last:
        earlier = {c: F.lag(c, reach).over(series) for c in ("_keep", "_gain", "_loss")}
        ends = ends.withColumns({f"_earlier{c}": e for c, e in earlier.items()})
        ends = ends.select("Symbol", CHUNK, (F.col("_keep") * F.coalesce("_earlier_keep", F.lit(1.0))).alias("_keep"),
                           *[(F.col(c) + F.col("_keep") * F.coalesce(f"_earlier{c}", F.lit(0.0))).alias(c) for c in ("_gain", "_loss")])
        reach *= 2
    starts = ends.select("Symbol", (F.col(CHUNK) + 1).alias(CHUNK), *[F.col(f"_{m}").alias(f"_start_{m}") for m in moves])
    rows = rows.join(starts, ["Symbol", CHUNK], "left")
    gain, loss = (F.col(f"_{m}") + F.col("_shrunk") * F.coalesce(f"_start_{m}", F.lit(0.0)) for m in moves)
    index = F.when(F.col(POS) > length, F.coalesce(100 * F.try_divide(gain, gain + loss), F.lit(50.0)))
    unpriced = quotes.where("Date is not null and (Price is null or isnan(Price))")
    return rows.select("Symbol", "Date", "Price", index.alias(name)).union(
        unpriced.select("Symbol", "Date", F.lit(None).cast("double"), F.lit(None).cast("double")))
