"""Adds columns to a DataFrame from Python code that sees small Arrow batches.

Batches are cut by text size, so a task holds a few megabytes of text at a time
however long single documents are; a row is never split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 1 << 20


def column(name: str):
    """A column by its literal name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` less the columns of these names, whatever their case."""
    gone = {n.lower() for n in names}
    return df.select(*[column(c) for c in df.columns if c.lower() not in gone])


def boxed(df: DataFrame, *columns) -> DataFrame:
    """Each row of ``df`` as one column ``row``, beside some columns to work on: new ones cannot clash with its own."""
    return df.select(F.struct("*").alias("row"), *columns)


def unboxed(df: DataFrame, like: DataFrame, **replaced) -> DataFrame:
    """The columns of ``like`` from ``row``, but for those with a new value in ``replaced``."""
    return df.select(*[replaced.get(c, F.col("row")[c]).alias(c) for c in like.columns])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each row begins and ends in them; null reads as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "" if not pa.types.is_binary(texts.type) else b"")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    splits = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[splits[0] : splits[-1]], splits - splits[0]


def chunks(batch: pa.RecordBatch, text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``limit`` bytes of text, or values of a list column; a longer row comes alone."""
    if not batch.num_rows:
        return
    sized = batch.column(batch.schema.get_field_index(text))
    splits = sized.offsets.to_numpy() if pa.types.is_list(sized.type) else utf8(sized)[1]
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(splits, splits[begin] + limit, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], fields: str | StructType, text: str = "text", limit: int = CHUNK_BYTES, done: Callable[[], None] | None = None) -> DataFrame:
    """``df`` with the columns that ``compute`` makes for each slice of rows; each task ends with a call of ``done``.

    Input columns that share a name with a new one are replaced by it.
    """
    fields = StructType.fromDDL(fields) if isinstance(fields, str) else fields
    source = without(df, fields.names)
    schema = StructType(source.schema.fields + fields.fields)
    # PySpark reads a dot in a column's name as a field access here
    names = [name.replace(".", "\N{MIDDLE DOT}") for name in schema.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for part in chunks(batch, text, limit):
                    yield pa.RecordBatch.from_arrays([*part.columns, *compute(part)], names=names)
        finally:
            if done:
                done()

    plain = StructType([StructField(name, f.dataType) for name, f in zip(names, schema.fields, strict=True)])
    return source.toDF(*names[: len(source.columns)]).mapInArrow(run, plain).toDF(*schema.names)


def lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from flat values and the number that each row has."""
    splits = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=splits[1:])
    return pa.ListArray.from_arrays(pa.array(splits), pa.array(values, type=kind))
