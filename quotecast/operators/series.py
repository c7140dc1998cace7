"""Ordered series on Spark without putting a whole series into one task.

A plain ``Window.partitionBy(symbol).orderBy(date)`` sends every row of a
symbol to one task.  That is fine for a short daily series, but one hot key
(the market index in the live feed, or a single unkeyed series) can hold a
large share of all rows.  The helpers here compute the same row-frame windows
in bounded pieces:

1. :func:`number_rows` gives every row its 1-based position in its series.
   Rows are counted per (key, coarse bucket) with a map-side partial
   aggregate, a running total over that small count table gives each bucket's
   offset, and ``row_number`` is only taken inside one (key, bucket).
2. :func:`window_columns` cuts each numbered series into fixed-size chunks and
   copies the few rows a chunk needs from its neighbours (the look-back rows
   before it and the look-ahead rows after it).  Windows then run per
   (key, chunk) and the copies are dropped.

The result equals the global window exactly, because positions reproduce the
full ordering and every frame a home row needs lies inside its chunk.

Numbering and cutting cost two shuffles of all rows more than a plain window.
Where most series are short, :func:`series_columns` spends them on the long ones only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsers import nan_to_null

POS = "_pos"
LEN = "_len"
CHUNK = "_chunk"
HOME = "_home"
BUCKET = "_bucket"

# Rows per window chunk.  Large enough that look-back copies are negligible,
# small enough that one chunk's window sort fits comfortably in a task.
DEFAULT_CHUNK_ROWS = 200_000

# Coarse buckets for numbering, in seconds of the series' time column.
DAILY_BUCKET_SECONDS = 90 * 86400
INTRADAY_BUCKET_SECONDS = 3600


def time_bucket(ts, seconds: int, nulls_last: bool = True) -> Column:
    """Coarse, order-preserving bucket of a timestamp; null times sort last (or first)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    b = F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000))
    edge = F.lit(2**62) if nulls_last else F.lit(-(2**62))
    return F.coalesce(b, edge)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
) -> DataFrame:
    """Add ``_pos`` (1-based position within each key's series) and ``_len`` (series length).

    ``bucket`` must never decrease along ``order`` and should hold a bounded
    number of rows per key, so that only one bucket of one key meets in a task.
    """
    keys = list(keys)
    b = df.withColumn(BUCKET, bucket)
    counts = b.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    per_key = Window.partitionBy(*keys) if keys else Window.partitionBy()
    before = per_key.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys,
        BUCKET,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(per_key).alias(LEN),
    )
    joined = b.join(offsets, on=keys + [BUCKET], how="inner")
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    return joined.withColumn(POS, F.col("_off") + F.row_number().over(in_bucket)).drop(
        "_off", BUCKET
    )


class SeriesWindow:
    """An ordered row window over series, written as SQL window text.

    Window columns are built as single SQL expressions (one call into the
    JVM each) rather than chains of Column calls.
    """

    def __init__(self, partition: Sequence[str], order: str = f"`{POS}`"):
        parts = ", ".join(f"`{c}`" for c in partition)
        self.spec = (f"PARTITION BY {parts} " if parts else "") + f"ORDER BY {order}"

    def ordered(self) -> str:
        return f"({self.spec})"

    def rows(self, n: int) -> str:
        """The current row and the ``n - 1`` rows before it."""
        return f"({self.spec} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _with_chunks(df: DataFrame, lookback: int, lookahead: int, chunk_rows: int) -> DataFrame:
    if chunk_rows <= max(lookback, lookahead):
        raise ValueError("chunk_rows must exceed the look-back and look-ahead")
    c, i = chunk_rows, f"(`{POS}` - 1)"
    chunk = f"floor({i} / {c})"
    r = f"({i} - {chunk} * {c})"
    targets = (
        f"filter(array(named_struct('{CHUNK}', {chunk}, '{HOME}', true), "
        f"IF({r} >= {c - lookback}, named_struct('{CHUNK}', {chunk} + 1, '{HOME}', false), NULL), "
        f"IF({r} < {lookahead} AND {chunk} > 0, named_struct('{CHUNK}', {chunk} - 1, '{HOME}', false), NULL)), "
        "x -> x IS NOT NULL)"
    )
    return df.select("*", F.inline(F.expr(targets)))


def window_columns(
    df: DataFrame,
    keys: Sequence[str],
    make: Callable[[SeriesWindow], dict[str, Column]],
    lookback: int,
    lookahead: int,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    keep_chunk: bool = False,
) -> DataFrame:
    """Evaluate window columns over numbered series (``_pos``), chunk by chunk.

    ``make`` receives the ordered window (partitioned by key and chunk, ordered
    by position) and returns the new columns.  Frames may reach at most
    ``lookback`` rows back and ``lookahead`` rows ahead.  With ``keep_chunk``
    the ``_chunk`` column stays, so a later step can rank rows per chunk
    on the partitioning the windows already made.
    """
    keys = list(keys)
    pieces = _with_chunks(df, lookback, lookahead, chunk_rows)
    cols = make(SeriesWindow(keys + [CHUNK]))
    out = pieces.withColumns(cols).where(F.col(HOME)).drop(HOME)
    return out if keep_chunk else out.drop(CHUNK)


def by_length(df: DataFrame, keys: Sequence[str], most: int = DEFAULT_CHUNK_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """(Rows of the series with at most ``most`` rows, rows of the longer ones, if there are any)."""
    keys = list(keys)
    long = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select(*keys)
    found = long.collect()  # one key for every ``most`` rows at the utmost
    if not found:
        return df, None
    long = F.broadcast(df.sparkSession.createDataFrame(found, long.schema))
    return df.join(long, keys, "left_anti"), df.join(long, keys, "left_semi")


def series_columns(
    df: DataFrame,
    keys: Sequence[str],
    place: Sequence[str],
    bucket_seconds: int,
    make: Callable[[SeriesWindow], dict[str, Column]],
    lookback: int,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Evaluate window columns over series ordered by ``place``: a time (nulls last), then tie-breaks.

    A series of up to ``chunk_rows`` rows is one window.  Longer ones are numbered and
    go through :func:`window_columns`, with the same results.
    """
    keys, (time, *ties) = list(keys), place
    short, long = by_length(df, keys, chunk_rows)
    whole = short.withColumns(make(SeriesWindow(keys, ", ".join([f"`{time}` NULLS LAST", *[f"`{c}`" for c in ties]]))))
    if long is None:
        return whole
    numbered = number_rows(long, keys, [F.col(time).asc_nulls_last(), *series_order(ties)], time_bucket(time, bucket_seconds))
    return whole.unionByName(window_columns(numbered, keys, make, lookback, 0, chunk_rows).drop(POS, LEN))


def series_order(cols: Sequence[str]) -> list[Column]:
    """Ascending order on ``cols``, nulls first."""
    return [F.col(c).asc_nulls_first() for c in cols]


def clean_doubles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn NaN into null in the given double columns."""
    return df.withColumns({c: nan_to_null(c) for c in cols})


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` (lexicographic, nulls lowest) per key.

    An aggregate of ``max_by`` over a struct, so partial aggregation collapses
    each key map-side and a hot key costs no more than any other.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    sort_key = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in rest])
    agg = df.groupBy(*keys).agg(F.max_by(row, sort_key).alias("_row"))
    return agg.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])
