"""Batch jobs over the landed quote topic: decoding, dead letters, replays, lateness, publishing.

The topic is read as a table of records in the source's layout (key, value,
topic, partition, offset, timestamp).  A record is identified by topic,
partition and offset, so exact copies collapse before anything is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions import codec as CD
from ..functions.parsers import parse_feed_time
from ..functions.parsers import parse_volume_plain as plain_rule
from ..operators import features as FT
from ..operators.series import INTRADAY_BUCKET_SECONDS, number_rows, time_bucket
from ..sources.tables import prepared_quotes, table


def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """The topic's records as stored, spread over at least the default parallelism.

    Decoding is the CPU-heavy step; a topic landed in a few large files is
    round-robin spread first so every core decodes.  Copies of a record are
    removed later, on the narrow decoded rows, rather than by shuffling the
    raw payloads.
    """
    df = table(spark, folder, "quote_feed")
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The topic's records, one per (topic, partition, offset)."""
    return CD.unique_records(raw_records(spark, folder))


def landed(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded quotes with a symbol and a time (as the landing stream writes them)."""
    good, _ = CD.land(raw_records(spark, folder))
    return CD.unique_records(good)


def decode_quote_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every record decoded by the scorer's fixed schema; absent or misspelled keys give null."""
    d = CD.decoded(raw_records(spark, folder))
    staged = CD.with_once(d, {"_date": CD.text_field("Date"), "_vol": CD.text_field("Vol")})
    fields = CD.scorer_fields()
    fields["Date"] = F.when(F.col("_is_obj"), parse_feed_time(F.col("_date")))
    fields["Vol"] = F.col("_vol")
    out = staged.select(*CD.RECORD_ID, *[c.alias(n) for n, c in fields.items()])
    return CD.unique_records(out)


def parse_volume_plain(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct ``Vol`` text of the feed's JSON objects under the scorer's volume rule."""
    d = CD.decoded(raw_records(spark, folder))
    vol = CD.scorer_fields()["Vol"]
    texts = d.where(F.col("_is_obj")).select(vol.alias("vol_text")).where(F.col("vol_text").isNotNull())
    nul = spark.range(1).select(F.lit(None).cast("string").alias("vol_text"))
    v, ok = plain_rule(F.col("vol_text"))
    return texts.unionByName(nul).distinct().select("vol_text", v.alias("volume"), ok.alias("ok"))


def feed_dead_letters(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write records that cannot be landed, with raw bytes and reason, and count them per topic, partition and reason.

    The table goes to ``out``, replacing an earlier one there, or to a new folder of the shared storage.
    """
    _, dead = CD.land(raw_records(spark, folder))
    path = out or C.run_dir(spark, "dead-letters")
    CD.unique_records(dead).write.mode("overwrite").parquet(path)
    dead = spark.read.parquet(path)
    return dead.groupBy("topic", "partition", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset")
    )


def feed_schema_variants(spark: SparkSession, folder: str) -> DataFrame:
    """How many records use the producer's field names, the older names, both or neither."""
    d = raw_records(spark, folder)
    keys = CD.object_keys(F.col("value").cast("string"))

    def has(k):
        return F.array_contains(keys, F.lit(k))

    new = has("Volume") | has("Change_Pct")
    old = has("Vol") | has("Change")
    variant = (
        F.when(keys.isNull(), F.lit("not_json"))
        .when(new & ~old, F.lit("producer"))
        .when(old & ~new, F.lit("consumer"))
        .when(old & new, F.lit("both"))
        .otherwise(F.lit("neither"))
    )
    narrow = d.select(*CD.RECORD_ID, variant.alias("variant"),
                      F.coalesce(has("Symbol"), F.lit(False)).alias("_sym"))
    return CD.unique_records(narrow).groupBy("variant").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_sym")).alias("symbol_keys"),
    )


def feed_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads sent more than once at different offsets, with their first and last arrival.

    Candidates are found on narrow rows first: each record's id, a 64-bit
    hash and the length of its payload.  Only payloads whose (hash, length)
    occurs at two or more records are then grouped by their exact bytes, so
    the full payloads of the (usually few) replays are all that is shuffled,
    and a hash collision cannot make a false replay.
    """
    raw = raw_records(spark, folder).where(F.col("value").isNotNull())
    sig = raw.select(*CD.RECORD_ID, F.xxhash64("value").alias("_h"), F.length("value").alias("_len"))
    repeated = (
        CD.unique_records(sig).groupBy("_h", "_len").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2).select("_h", "_len")
    )
    candidates = raw.withColumns({"_h": F.xxhash64("value"), "_len": F.length("value")}).join(
        repeated, ["_h", "_len"], "left_semi"
    )
    r = CD.unique_records(candidates.select(*CD.RECORD_ID, "value", "timestamp"))
    g = r.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_arrived"),
        F.max("timestamp").alias("last_arrived"),
    )
    return g.where(F.col("copies") >= 2).select(
        F.col("value").cast("string").alias("payload"), "copies", "first_arrived", "last_arrived"
    )


def feed_late_arrivals(spark: SparkSession, folder: str, limit_seconds: float = 3600.0) -> DataFrame:
    """Per symbol: landed records, how many arrived more than ``limit_seconds`` after their time, worst delay."""
    q = landed(spark, folder)
    delay = (F.unix_micros("arrived") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return q.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(delay > F.lit(limit_seconds)).alias("late"),
        F.max(delay).alias("max_delay_s"),
    )


def daily_bars(landed_quotes: DataFrame) -> DataFrame:
    """Landed intraday records rolled up to one bar per symbol and UTC day.

    open is the open of the day's first record that has one, close the price
    of its last record that has one (order: time, partition, offset); high and
    low are the extremes, volume the sum, records the count.  All of it is a
    partial aggregate, so a hot symbol is combined map-side.
    """
    order = F.struct("ts", "partition", "offset")

    def first_of(c):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    def last_of(c):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    day = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / F.lit(86400)) * F.lit(86400))
    return landed_quotes.groupBy("symbol", day.alias("day")).agg(
        first_of("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_of("price").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("records"),
    )


def feed_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily open/high/low/close/volume bars per symbol, built from the live feed's intraday records."""
    return daily_bars(landed(spark, folder))


def single_series_features(spark: SparkSession, folder: str, symbol: str = "^BRDX") -> DataFrame:
    """Training features and labels over one symbol's landed records as a single global series.

    The series is numbered in hour buckets and windowed in chunks, so even a
    very hot symbol never sits in one task.
    """
    q = landed(spark, folder).where(F.col("symbol") == F.lit(symbol))
    order = [F.col("ts").asc(), F.col("topic").asc(), F.col("partition").asc(), F.col("offset").asc()]
    numbered = number_rows(q, [], order, time_bucket("ts", INTRADAY_BUCKET_SECONDS))
    out = FT.with_features(numbered, [], "strict", "difference", label="0", price="price", volume="volume")
    return out.select("topic", "partition", "offset", "ts", "price", "SMA_5", "SMA_20", "Momentum_5",
                      "Volume_SMA_20", "Target")


def publish(spark: SparkSession, quotes: DataFrame, sink: str, fmt: str = "parquet",
            options: dict | None = None) -> None:
    """Publish quotes as keyed JSON messages in one pass, each symbol's messages in date order.

    Messages are hash-partitioned by symbol and sorted by date within each
    partition, so one symbol's messages leave from one writer in order.  With
    ``fmt='kafka'`` ``sink`` is the topic; otherwise it is a message folder.
    """
    msgs = CD.encode_quotes(spark, quotes).repartition("Symbol").sortWithinPartitions("Symbol", "Date")
    if fmt == "kafka":
        (msgs.select("key", "value").write.format("kafka").options(**(options or {}))
         .option("topic", sink).save())
    else:
        msgs.select("key", "value").write.mode("overwrite").format(fmt).options(**(options or {})).save(sink)


def publish_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every live quote to a message folder and return the messages as written."""
    live = prepared_quotes(table(spark, folder, "live_quotes"))
    sink = f"{C.run_dir(spark, 'publish')}/{C.TOPIC}"
    publish(spark, live, sink)
    return spark.read.parquet(sink)
