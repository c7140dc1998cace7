"""The quote message codec: JSON encoding for publishing, decoding for landing and scoring.

Decoding reads each record once against the typed quote schema, which keeps
the fields that fit even when another field has the wrong kind (NaN tokens
accepted).  Records the parser flags are read again as a string map, which is
non-null exactly when the value is a JSON object.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .parsers import nan_to_null, normalised_volume, parse_feed_time, parse_volume_plain, volume_value

# Fields a quote message may carry; both the producer's and the older names.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("Symbol", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Volume", T.DoubleType()),
        T.StructField("Change_Pct", T.DoubleType()),
        T.StructField("Vol", T.StringType()),
        T.StructField("Change", T.DoubleType()),
    ]
)

# What a JSON value other than text looks like once it has been read as text.
_NOT_TEXT = r"(?s)^([\[{].*|-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|\"?[+-]?(NaN|INF|Infinity)\"?)$"

# Record layout of the quote topic.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORD_ID = ["topic", "partition", "offset"]


def utc_text(spark: SparkSession, ts: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp rendered in UTC, whatever the session zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    shown = ts if zone in ("UTC", "Z", "+00:00", "Etc/UTC", "GMT") else F.to_utc_timestamp(ts, zone)
    return F.date_format(shown, fmt)


# Double quotes only, as the JSON standard has it.
STRICT = {"allowSingleQuotes": "false"}


def whole_text(text: Column) -> Column:
    """True for valid UTF-8 that ends with a closing brace and has nothing behind its first JSON value.

    The parser ignores what follows an object.  Where anything follows a closing brace, the text
    is read again inside brackets and inside braces: both work only if it is a single value.
    Most messages have their only closing brace at the end, which is told without a pattern.
    """
    maps = "map<string,string>"
    in_list = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{maps}>", STRICT))
    in_object = F.size(F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), maps, STRICT))
    alone = F.coalesce((in_list == 1) & (in_object == 1), F.lit(False))
    before_last = F.substring(text.cast("binary"), F.lit(1), F.octet_length(text) - 1).cast("string")  # by bytes, which is faster
    only_brace = text.endswith("}") & ~before_last.contains("}")
    return F.is_valid_utf8(text) & (only_brace | (text.rlike(r"\}\s*$") & (~text.rlike(r"\}\s*\S") | alone)))


_WITH_CORRUPT = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField("_corrupt", T.StringType())])


def with_once(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add columns that are computed once per row, whatever later steps reference them.

    The columns come out of a generator over a one-element array; the
    optimizer does not copy a generator's expressions into the projections
    above it, so a costly expression (a JSON parse) is never repeated per use.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def decoded(records: DataFrame, add: Callable[[DataFrame, dict[str, Column]], DataFrame] = with_once) -> DataFrame:
    """Add ``_text``, ``_msg`` (typed fields) and ``_is_obj`` (the value is a JSON object).

    Each record is parsed once against the typed schema.  A record the parser
    flags (not an object, or a field of the wrong kind) is parsed again as a
    string map, only to tell those two cases apart.  The parse is produced by
    a generator over a one-element array, so the optimizer cannot fold it
    back into every later field access and parse the same text per field.
    ``add`` may be another way to add columns, see :func:`decode_all`.
    """
    text = F.col("value").cast("string")
    d = add(records, {
        "_text": text,
        "_msg": F.from_json(text, _WITH_CORRUPT, {"columnNameOfCorruptRecord": "_corrupt", **STRICT}),
    })
    clean = F.col("_msg").isNotNull() & F.col("_msg._corrupt").isNull()
    as_map = F.from_json(F.col("_text"), T.MapType(T.StringType(), T.StringType()), STRICT)
    whole = F.coalesce(whole_text(F.col("_text")), F.lit(False))
    is_obj = F.when(~whole, F.lit(False)).when(clean, F.lit(True)).otherwise(as_map.isNotNull())
    return add(d, {"_is_obj": is_obj})


def object_keys(text: Column) -> Column:
    """The keys of a JSON object text (NaN tokens accepted), null when it is not an object."""
    return F.when(whole_text(text), F.map_keys(F.from_json(text, T.MapType(T.StringType(), T.StringType()), STRICT)))


def text_field(name: str) -> Column:
    """A string field, null when the JSON value was anything but text.

    Only values that look like something else are checked, by reading the
    field again with its own type, so the extra parse runs for few records.
    """
    raw = F.col(f"_msg.{name}")
    kind = F.schema_of_variant(F.from_json(F.col("_text"), f"{name} variant", STRICT)[name])
    is_text = F.when(raw.rlike(_NOT_TEXT), kind == "STRING").otherwise(F.lit(True))
    return F.when(F.col("_is_obj") & is_text, raw)


def _number_field(name: str) -> Column:
    return F.when(F.col("_is_obj"), nan_to_null(F.col(f"_msg.{name}")))


def scorer_fields() -> dict[str, Column]:
    """The scorer's fixed schema: absent or misspelled keys and wrong kinds give null."""
    return {
        "Date": F.when(F.col("_is_obj"), parse_feed_time(text_field("Date"))),
        "Price": _number_field("Price"),
        "Open": _number_field("Open"),
        "High": _number_field("High"),
        "Low": _number_field("Low"),
        "Vol": text_field("Vol"),
        "Change": _number_field("Change"),
    }


def landing_fields() -> dict[str, Column]:
    """Typed quote fields from either spelling of the message."""
    vol, _ = parse_volume_plain(text_field("Vol"))
    return {
        "symbol": F.coalesce(text_field("Symbol"), F.col("key").cast("string")),
        "ts": F.when(F.col("_is_obj"), parse_feed_time(text_field("Date"))),
        "price": _number_field("Price"),
        "open": _number_field("Open"),
        "high": _number_field("High"),
        "low": _number_field("Low"),
        "volume": F.when(F.col("_is_obj"), F.coalesce(_number_field("Volume"), vol)),
        "change_pct": F.coalesce(_number_field("Change_Pct"), _number_field("Change")),
    }


def dead_letter_reason() -> Column:
    """Why a decoded record cannot be landed, or null when it can."""
    f = landing_fields()
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("_is_obj"), F.lit("not_json"))
        .when(f["ts"].isNull(), F.lit("no_time"))
        .when(f["symbol"].isNull(), F.lit("no_symbol"))
    )


LANDED_COLUMNS = [
    "topic", "partition", "offset", "arrived", "symbol", "ts",
    "price", "open", "high", "low", "volume", "change_pct",
]


def decode_all(records: DataFrame, filtered: bool = False) -> DataFrame:
    """Every record decoded: id, arrival, the landing fields and ``reason`` (null when it lands).

    Raw ``key`` and ``value`` are kept only for records that do not land,
    which the quarantine needs, so later shuffles carry narrow rows.  The
    text fields are taken out of the parse in one step and turned into
    values in the next, so each is computed once per record.

    The optimizer copies costly steps into filters on their results.  Rows that are
    ``filtered`` before they are cached or shuffled need :func:`with_once` against that;
    others go without it, which takes a third less time.
    """
    add = with_once if filtered else DataFrame.withColumns
    d = decoded(records, add)
    d = add(d, {"_sym": text_field("Symbol"), "_date": text_field("Date"), "_vol": text_field("Vol")})
    d = d.select(
        *RECORD_ID, "timestamp", "key", "value", "_is_obj", "_sym", "_date", "_vol",
        *[_number_field(n).alias(f"_{n}") for n in ("Price", "Open", "High", "Low", "Volume", "Change_Pct", "Change")],
    )
    d = add(d, {"_volu": normalised_volume(F.col("_vol"))})
    vol = volume_value(F.col("_vol"), F.col("_volu"), plain=True)
    d = d.select(
        *RECORD_ID, "timestamp", "key", "value", "_is_obj",
        F.coalesce(F.col("_sym"), F.col("key").cast("string")).alias("symbol"),
        F.when(F.col("_is_obj"), parse_feed_time(F.col("_date"))).alias("ts"),
        F.col("_Price").alias("price"), F.col("_Open").alias("open"),
        F.col("_High").alias("high"), F.col("_Low").alias("low"),
        F.when(F.col("_is_obj"), F.coalesce(F.col("_Volume"), vol)).alias("volume"),
        F.coalesce(F.col("_Change_Pct"), F.col("_Change")).alias("change_pct"),
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("_is_obj"), F.lit("not_json"))
        .when(F.col("ts").isNull(), F.lit("no_time"))
        .when(F.col("symbol").isNull(), F.lit("no_symbol"))
    )
    d = d.withColumn("reason", reason)
    dead = F.col("reason").isNotNull()
    return d.select(
        *RECORD_ID, F.col("timestamp").alias("arrived"), *LANDED_COLUMNS[4:],
        F.when(dead, F.col("key")).alias("key"), F.when(dead, F.col("value")).alias("value"), "reason",
    )


def split_landed(decoded_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landed quotes, dead letters with raw bytes and reason) from :func:`decode_all` rows."""
    landed = decoded_records.where(F.col("reason").isNull()).select(*LANDED_COLUMNS)
    dead = decoded_records.where(F.col("reason").isNotNull()).select(
        *RECORD_ID, "arrived", "key", "value", "reason"
    )
    return landed, dead


def land(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (landed quotes, dead letters with raw bytes and reason)."""
    return split_landed(decode_all(records, filtered=True))


def unique_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); exact copies of a record collapse.

    A record goes if its own id comes right before it.  Rows are put in order once, after they
    are brought together; an aggregate would do so before as well, though copies are rare.
    Offsets come first in that order, since they tell most records apart in one comparison.
    """
    same = Window.partitionBy(*reversed(RECORD_ID)).orderBy("offset")
    return records.withColumn("_copy", F.lag(F.lit(True)).over(same)).where("_copy is null").drop("_copy")


def encode_quotes(spark: SparkSession, quotes: DataFrame, *keep: str) -> DataFrame:
    """Prepared quotes as keyed JSON messages (``key``, ``value`` bytes, plus ``Symbol``, ``Date`` and the columns ``keep``).

    Every column is written, nulls as JSON null; dates as ``yyyy-MM-dd``.
    """
    body = F.struct(
        F.col("Symbol").alias("Symbol"),
        utc_text(spark, F.col("Date"), "yyyy-MM-dd").alias("Date"),
        *[nan_to_null(c).alias(c) for c in ["Price", "Open", "High", "Low", "Volume", "Change_Pct"]],
    )
    return quotes.select(
        "Symbol",
        "Date",
        *keep,
        F.encode(F.col("Symbol"), "UTF-8").alias("key"),
        F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
    )
