"""Jobs over the vendor exports and prepared tables: scanning, parsing, cleaning, splitting.

``prepare`` is the batch job that turns raw export lines into the written
history and live tables plus a quarantine; the other jobs expose its steps
and checks as tables of their own.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import parsers as P
from ..operators import cleaning as CL
from ..operators.series import LEN, POS, latest_per_key, number_rows, time_bucket
from ..sources.tables import prepared_quotes, raw_exports, table, vendor_exports

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return raw_exports(table(spark, folder, "raw_quotes"))


def _cut(cut) -> Column:
    if isinstance(cut, str):
        cut = _dt.datetime.fromisoformat(cut)
    if cut.tzinfo is None:
        cut = cut.replace(tzinfo=_dt.timezone.utc)
    return F.lit(cut).cast("timestamp")


def _side(ts: Column, cut) -> Column:
    return F.when(ts < _cut(cut), F.lit("history")).when(ts >= _cut(cut), F.lit("live"))


# ---------------------------------------------------------------- scans

def scan_raw_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines bound by header name, all text, failing when a required column is missing."""
    return _raw(spark, folder)


def scan_quote_history(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared history checked against the declared schema, NaN as null."""
    return prepared_quotes(table(spark, folder, "quote_history"))


# ---------------------------------------------------------------- parsers

def _distinct_parse(texts: DataFrame, name: str, value: str, fn) -> DataFrame:
    v, ok = fn(F.col(name))
    return texts.distinct().select(F.col(name), v.alias(value), ok.alias("ok"))


def parse_quote_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct Date text with its UTC timestamp and whether it is a valid month/day/year date."""
    texts = _raw(spark, folder).select(F.col("Date").alias("date_text"))
    return _distinct_parse(texts, "date_text", "parsed", P.parse_mdy_date)


def parse_quote_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct price text (any of the four price columns) with its value and validity."""
    raw = _raw(spark, folder)
    texts = raw.select(F.explode(F.array(*[F.col(c) for c in C.PRICE_COLUMNS])).alias("price_text"))
    return _distinct_parse(texts, "price_text", "value", P.parse_price)


def parse_volume_suffixed(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct volume text under the cleaning rule (unsuffixed gives 0)."""
    texts = _raw(spark, folder).select(F.col("Vol").alias("vol_text"))
    return _distinct_parse(texts, "vol_text", "volume", P.parse_volume_suffixed)


def parse_change_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct day-change text in percentage points, with validity."""
    texts = _raw(spark, folder).select(F.col("Change").alias("change_text"))
    return _distinct_parse(texts, "change_text", "change_pct", P.parse_change_percent)


def volume_parser_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct volume texts that the cleaning and scoring rules turn into different values."""
    texts = _raw(spark, folder).select(F.col("Vol").alias("vol_text")).where(F.col("vol_text").isNotNull())
    s, _ = P.parse_volume_suffixed(F.col("vol_text"))
    p, _ = P.parse_volume_plain(F.col("vol_text"))
    out = texts.distinct().select("vol_text", s.alias("suffixed"), p.alias("plain"))
    return out.where(~F.col("suffixed").eqNullSafe(F.col("plain")))


# ---------------------------------------------------------------- cleaning

def clean_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line as a typed quote; unparseable values become null."""
    return CL.clean(_raw(spark, folder))


def import_exports(spark: SparkSession, path: str, **options) -> DataFrame:
    """Vendor files as downloaded, one for each instrument, as typed quotes; see :func:`vendor_exports` for ``options``."""
    return CL.clean(vendor_exports(spark, path, **options))


def quarantine_raw_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that fail to parse, with the first failing column."""
    return CL.quarantine(_raw(spark, folder))


def raw_quote_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: lines, nulls, unparseable and parsed counts."""
    return CL.quality_report(_raw(spark, folder))


# ---------------------------------------------------------------- splitting

def split_by_date(spark: SparkSession, folder: str, cut=C.CUT_DATE) -> DataFrame:
    """All prepared quotes with their side of the cut; undated rows are in neither side."""
    both = table(spark, folder, "quote_history").unionByName(table(spark, folder, "live_quotes"))
    q = prepared_quotes(both)
    return q.select("Symbol", "Date", "Price", _side(F.col("Date"), cut).alias("side")).where(
        F.col("Date").isNotNull()
    )


class EmptySideError(RuntimeError):
    """One side of the date split holds no rows."""


def split_counts_of(raw: DataFrame, cut=C.CUT_DATE) -> DataFrame:
    """Per symbol, export lines before and from the cut (unparseable dates not counted)."""
    ts, _ = P.parse_mdy_date(F.col("Date"))
    side = _side(ts, cut)
    return raw.groupBy("Symbol").agg(
        F.count_if(side == "history").alias("history_rows"),
        F.count_if(side == "live").alias("live_rows"),
    )


def split_counts(spark: SparkSession, folder: str, cut=C.CUT_DATE) -> DataFrame:
    """Per-symbol line counts on each side of the cut; fails when a side is empty overall."""
    counts = split_counts_of(_raw(spark, folder), cut).cache()
    totals = counts.agg(F.sum("history_rows").alias("h"), F.sum("live_rows").alias("l")).first()
    if not totals["h"] or not totals["l"]:
        counts.unpersist()
        raise EmptySideError(f"date split leaves an empty side: history={totals['h']}, live={totals['l']}")
    return counts


# ---------------------------------------------------------------- ordering

def sort_by_time(quotes: DataFrame) -> DataFrame:
    """``quotes`` with ``position``, their gap-free place in date order; missing dates come last, ties go by symbol and values.

    Rows are numbered within their hour, time by time and symbol by symbol, after the
    total of the hours before, which comes from a table of one row per hour; no task holds
    a whole hour.  Every step is deterministic, so a recomputed task gives the same numbers.
    """
    q = quotes.withColumn("_hour", time_bucket("Date", 3600))
    order = [F.col(c).asc_nulls_first() for c in C.DOUBLE_COLUMNS]
    in_hour = number_rows(q, ["_hour"], order, F.struct("Date", "Symbol")).drop(LEN)
    hours = q.groupBy("_hour").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))
    numbered = in_hour.join(hours.select("_hour", F.coalesce(earlier, F.lit(0)).alias("_before")), "_hour")
    return numbered.withColumn("position", F.col("_before") + F.col(POS)).drop("_hour", "_before", POS)


def sort_quotes_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history in date order (missing dates last), with gap-free positions."""
    return sort_by_time(prepared_quotes(table(spark, folder, "quote_history"))).select("position", "Symbol", "Date", "Price")


def latest_quote_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's newest live quote by date (ties: the last in column order)."""
    q = prepared_quotes(table(spark, folder, "live_quotes"))
    return latest_per_key(q, ["Symbol"], ["Date"] + C.DOUBLE_COLUMNS).select(*C.QUOTE_COLUMNS)


def drop_incomplete_rows(spark: SparkSession, folder: str, subset=None) -> DataFrame:
    """Live quotes with no missing (null or NaN) value in the checked columns."""
    q = prepared_quotes(table(spark, folder, "live_quotes"))
    return q.na.drop("any", subset=list(subset or C.QUOTE_COLUMNS))


# ---------------------------------------------------------------- the prepare job

@dataclass
class Prepared:
    """Where the prepare job wrote its tables, and how many rows each side holds."""

    history_path: str
    live_path: str
    quarantine_path: str
    history_rows: int
    live_rows: int
    quarantined: int


def write_quotes(df: DataFrame, path: str, fmt: str = "parquet", by: str | None = None) -> None:
    """Write a quote table in date order, replacing an earlier copy.

    With ``by``, one sorted pass writes one sub-table per value of that
    column (``<path>/<by>=<value>``), each in date order.  ``fmt='csv'``
    writes a header and ISO dates (``yyyy-MM-dd`` for daily data).
    """
    # with the symbol as a second key, one day can be split over several tasks
    order = [*([by] if by else []), "Date", "Symbol"]
    out = df.orderBy(*order).write.mode("overwrite")
    if by:
        out = out.partitionBy(by)
    if fmt == "csv":
        out.option("header", True).option("timestampFormat", "yyyy-MM-dd").csv(path)
    else:
        out.format(fmt).save(path)


def prepare(raw: DataFrame, out_dir: str, cut=C.CUT_DATE, fmt: str = "parquet") -> Prepared:
    """Clean export lines, quarantine bad ones and write the history and live tables.

    Lines with an unparseable value go to the quarantine with their text and
    reason; lines without a date go nowhere.  Both sides are counted before
    anything is written, and the job fails if either is empty.  Each side is
    written in date order, replacing an earlier copy, as Parquet or as CSV.
    """
    flagged = CL.with_reason(raw)
    ts = F.col("_Date")
    lines = flagged.withColumn(
        "side", F.when(F.col("reason").isNull(), _side(ts, cut))
    ).persist()
    try:
        counts = lines.agg(
            F.count_if(F.col("side") == "history").alias("h"),
            F.count_if(F.col("side") == "live").alias("l"),
            F.count_if(F.col("reason").isNotNull()).alias("q"),
        ).first()
        if not counts["h"] or not counts["l"]:
            raise EmptySideError(
                f"date split leaves an empty side: history={counts['h']}, live={counts['l']}"
            )
        typed = lines.select(
            "Symbol",
            *[F.col(f"_{c}").alias(c) for c in C.QUOTE_COLUMNS[1:]],
            "side",
        )
        paths = {s: f"{out_dir}/quotes/side={s}" for s in ("history", "live")}
        paths["quarantine"] = f"{out_dir}/quarantine"
        # both sides in one sorted pass; each lands in its own folder, in date order
        write_quotes(typed.where(F.col("side").isNotNull()), f"{out_dir}/quotes", fmt, by="side")
        (
            lines.where(F.col("reason").isNotNull())
            .select("Symbol", *C.RAW_REQUIRED, "reason")
            .write.mode("overwrite")
            .parquet(paths["quarantine"])
        )
    finally:
        lines.unpersist()
    log.info("prepared %d history rows and %d live rows; %d lines quarantined", counts["h"], counts["l"], counts["q"])
    return Prepared(paths["history"], paths["live"], paths["quarantine"], counts["h"], counts["l"], counts["q"])


def read_prepared(spark: SparkSession, result: Prepared) -> DataFrame:
    """Both written sides as one table with a ``side`` column."""
    h = spark.read.parquet(result.history_path).withColumn("side", F.lit("history"))
    l_ = spark.read.parquet(result.live_path).withColumn("side", F.lit("live"))
    return h.unionByName(l_)


def prepare_quotes(spark: SparkSession, folder: str, cut=C.CUT_DATE) -> DataFrame:
    """Run the prepare job on the raw exports and return the written rows with their side."""
    result = prepare(_raw(spark, folder), C.run_dir(spark, "prepare"), cut)
    return read_prepared(spark, result)
