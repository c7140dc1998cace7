"""Readers for the quote tables: vendor exports, prepared quotes, the models registry."""

from __future__ import annotations

import csv
import re
import urllib.parse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config as C
from ..functions.parsers import nan_to_null

PREPARED_SCHEMA = T.StructType(
    [T.StructField("Symbol", T.StringType())]
    + [T.StructField("Date", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in C.DOUBLE_COLUMNS]
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, by name."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class MissingColumnsError(ValueError):
    """A source lacks columns that the job binds by name."""


def require_columns(df: DataFrame, required, what: str) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def raw_exports(df: DataFrame) -> DataFrame:
    """Vendor exports bound by header name, every value as written.

    Required columns come first as text; any further columns pass through.
    Nothing is trimmed, re-cased or filtered.
    """
    require_columns(df, C.RAW_REQUIRED, "raw quote export")
    lead = [c for c in ["Symbol"] + C.RAW_REQUIRED if c in df.columns]
    rest = [c for c in df.columns if c not in lead]
    return df.select(*[F.col(c).cast("string").alias(c) for c in lead], *rest)


def read_raw_exports(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read vendor export files by header name with every column as text.

    CSV is read without a schema: a schema would bind by position, and the
    export's column order is not fixed.  Other formats are read as they are.
    """
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False)
        return raw_exports(reader.csv(path))
    return raw_exports(reader.format(fmt).load(path))


#: The vendor's own names for the columns of an export.
VENDOR_HEADERS = {"Date": "Date", "Price": "Price", "Open": "Open", "High": "High", "Low": "Low", "Vol": "Vol.", "Change": "Change %"}


def _file_headers(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Each file below ``path`` with its first line; only that leaves the task that reads it."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("at"),
    )
    first = lines.where(F.trim("value") != "").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    return [tuple(row) for row in first.orderBy("file").collect()]


def vendor_exports(spark: SparkSession, path: str, headers: dict[str, str] | None = None, symbol: str | None = None,
                   symbol_pattern: str = r"([^/]+?)(?:\.csv)?(?:\.gz)?$") -> DataFrame:
    """Vendor CSV exports as downloaded, every value as written: one file for each instrument, without a symbol column.

    ``path`` is a file, or a folder with files at any depth.  Each file's own header says where its
    columns are; ``headers`` maps our column names to the vendor's.  The symbol is ``symbol``, or what
    the first group of ``symbol_pattern`` finds in the file's path.  A file that lacks a required
    header fails the read.  Files without any line are passed over.
    """
    headers = headers or VENDOR_HEADERS
    layouts: dict[tuple[str, ...], list[str]] = {}  # files with equal headers are read together
    for file, line in _file_headers(spark, path):
        names = tuple(name.strip() for name in next(csv.reader([line.lstrip("\ufeff")])))
        missing = [name for name in headers.values() if name not in names]
        if missing:
            raise MissingColumnsError(f"{file} lacks required column(s): {', '.join(missing)}")
        # the path comes URL-encoded, and a reader would take some characters for wildcards
        layouts.setdefault(names, []).append(re.sub(r"([\[\]{}*?\\])", r"\\\1", urllib.parse.unquote(file)))
    found = F.regexp_extract(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), symbol_pattern, 1)
    name = F.lit(symbol) if symbol is not None else found
    out = spark.createDataFrame([], ", ".join(f"{c} string" for c in ["Symbol", *C.RAW_REQUIRED]))
    for names, files in layouts.items():
        schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
        reader = spark.read.schema(schema).options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        columns = [F.col(f"_{names.index(headers[c])}").alias(c) for c in C.RAW_REQUIRED]
        out = out.union(reader.csv(files).select(name.alias("Symbol"), *columns))
    return out


def prepared_quotes(df: DataFrame) -> DataFrame:
    """Prepared quotes checked against the declared schema, NaN turned into null.

    The columns must be exactly the declared names (order aside); values are
    cast to the declared types.
    """
    declared = [f.name for f in PREPARED_SCHEMA.fields]
    if sorted(df.columns) != sorted(declared):
        raise MissingColumnsError(
            f"prepared quotes have columns {df.columns}, expected {declared}"
        )
    cols = []
    for f in PREPARED_SCHEMA.fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_prepared_quotes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read prepared quote files (Parquet, or CSV with a header that must match)."""
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("enforceSchema", False)
            .option("timestampFormat", "yyyy-MM-dd[ HH:mm:ss]")
            .schema(PREPARED_SCHEMA)
            .csv(path)
        )
        return prepared_quotes(df)
    return prepared_quotes(spark.read.format(fmt).load(path))
