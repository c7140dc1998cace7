"""Watching the live feed and the scoring stream: delays, gaps, and the two live sources side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from ..config import written
from ..functions.codec import RECORD_ID
from ..functions.parsers import utc_day
from ..operators.series import latest_per_key
from ..sources.tables import prepared_quotes, table
from .feed import daily_bars, landed

#: Offsets of a topic partition that one task puts in order at a time.
OFFSET_RANGE = 100_000


def scoring_lag(log: DataFrame, records: DataFrame) -> DataFrame:
    """Per micro-batch and symbol, how long after their arrival records were scored.

    A record that one batch wrote several times counts once, when it was first written.
    """
    written = log.groupBy("batch_id", *RECORD_ID).agg(F.min("written_at").alias("written_at"))
    lag = (F.unix_micros("written_at") - F.unix_micros("arrived")) / F.lit(1_000_000.0)
    return written.join(records.select(*RECORD_ID, "symbol", "arrived"), RECORD_ID).groupBy("batch_id", "symbol").agg(
        F.count(F.lit(1)).alias("records"), F.avg(lag).alias("mean_lag_s"), F.max(lag).alias("max_lag_s"),
    )


def stream_scoring_lag(spark: SparkSession, folder: str) -> DataFrame:
    """The delay between a feed record's arrival and its prediction, per micro-batch and symbol."""
    return scoring_lag(table(spark, folder, "scoring_log"), landed(spark, folder))


def unscored_ranges(records: DataFrame, log: DataFrame, offset_range: int = OFFSET_RANGE) -> DataFrame:
    """The longest stretches of landed records, in offset order, that have no row in ``log``.

    Unscored records with the same number of scored ones before them are one stretch.
    That number is counted per range of offsets first, so no task orders a whole topic partition.
    """
    scored = log.select(*RECORD_ID).distinct().withColumn("_scored", F.lit(1))
    marked = records.select(*RECORD_ID, "arrived").join(scored, RECORD_ID, "left").withColumns({
        "_scored": F.coalesce("_scored", F.lit(0)), "_range": F.floor(F.col("offset") / offset_range),
    })
    ranges = marked.groupBy("topic", "partition", "_range").agg(F.sum("_scored").alias("_n"))
    before = Window.partitionBy("topic", "partition").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("topic", "partition", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("topic", "partition", "_range").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    counted = marked.withColumn("_here", F.sum("_scored").over(within)).join(ranges, ["topic", "partition", "_range"])
    stretch = (F.col("_before") + F.col("_here")).alias("_stretch")
    return counted.where("_scored = 0").groupBy("topic", "partition", stretch).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"), F.min("arrived").alias("first_arrived"),
    ).drop("_stretch")


def unscored_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of the quote topic that the scoring stream has missed, to be read again."""
    return unscored_ranges(landed(spark, folder), table(spark, folder, "scoring_log"))


def outages(records: DataFrame) -> DataFrame:
    """Per symbol, the longest runs of market days without a record, after its first one.

    A market day is one on which any symbol has a record.  Days are numbered, so a run shows as
    a jump between the numbers of a symbol's days; what is sorted is one row for each symbol and day.
    """
    active = records.select("symbol", utc_day("ts").alias("day")).distinct()
    days = written(active.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day"))), "market-days")
    last = days.agg(F.max("number")).first()[0] or 0
    numbered = active.join(days, "day")
    after = F.lead("number").over(Window.partitionBy("symbol").orderBy("number"))
    runs = numbered.select("symbol", (F.col("number") + 1).alias("first"), (F.coalesce(after, F.lit(last + 1)) - 1).alias("last")).where("first <= last")
    named = lambda side: days.select(F.col("number").alias(side), F.col("day").alias(f"{side}_day"))
    return runs.join(named("first"), "first").join(named("last"), "last").select(
        "symbol", "first_day", "last_day", (F.col("last") - F.col("first") + 1).cast("bigint").alias("market_days"), (F.col("last") == last).alias("ongoing"),
    )


def feed_outages_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """When the feed went silent for a symbol while the market traded."""
    return outages(landed(spark, folder))


def without_replays(records: DataFrame) -> DataFrame:
    """Landed quotes less those that repeat an earlier one's symbol, time and values at another offset."""
    same = [c for c in records.columns if c not in [*RECORD_ID, "arrived"]]
    first = records.groupBy(*same).agg(F.min(F.struct("partition", "offset")).alias("_first"))
    return first.select(*same, "_first.partition", "_first.offset")


def compare_daily(records: DataFrame, live: DataFrame) -> DataFrame:
    """Daily bars of the feed's ``records`` beside the ``live`` daily quotes, with the days that only one of them has."""
    bars = daily_bars(without_replays(records)).select(
        "symbol", utc_day("day").alias("day"), F.lit(True).alias("_feed"),
        *[F.col(c).alias(f"feed_{c}") for c in ("open", "high", "low", "close", "volume")],
    )
    daily = live.where("Date is not null").withColumn("day", utc_day("Date"))
    # of a day's revisions the last in series order holds
    daily = latest_per_key(daily, ["Symbol", "day"], ["Date", *C.DOUBLE_COLUMNS]).select(
        F.col("Symbol").alias("symbol"), "day", F.lit(True).alias("_live"), F.col("Open").alias("live_open"), F.col("High").alias("live_high"),
        F.col("Low").alias("live_low"), F.col("Price").alias("live_close"), F.col("Volume").alias("live_volume"),
    )
    side = F.when(F.col("_live").isNull(), "feed").when(F.col("_feed").isNull(), "live").otherwise("both")
    joined = bars.join(daily, ["symbol", "day"], "full").withColumns({"side": side, "close_diff": F.col("feed_close") - F.col("live_close")})
    values = [f"{s}_{c}" for s in ("feed", "live") for c in ("open", "high", "low", "close", "volume")]
    return joined.select("symbol", "day", "side", *values, "close_diff")


def daily_bars_vs_live_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciles the feed with the daily live quotes, per symbol and day."""
    return compare_daily(landed(spark, folder), prepared_quotes(table(spark, folder, "live_quotes")))
