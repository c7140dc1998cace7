"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.config import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table: later steps start from files, so a lost executor costs only its own step."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark, folder: str, *columns: str) -> DataFrame:
    """The document table of a data folder, or some of its columns."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select(*columns) if columns else docs


def row_key(doc_id: str = "doc_id", text: str = "text"):
    """A 64-bit key of a document row, whole copies of a row sharing one."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
