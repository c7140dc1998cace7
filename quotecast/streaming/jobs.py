"""Structured Streaming jobs over the quote topic.

Every job reads the topic (Kafka, or a folder of record files with the same
layout) and handles each micro-batch in ``foreachBatch``.
The ``*_stream`` functions pass ``trigger`` and ``copies`` on to :func:`run_stream`;
with a trigger they return the running query.

* outputs are written to ``<out>/<table>/batch_id=<n>`` with overwrite, so a
  batch replayed after a restart replaces its own rows instead of adding
  copies;
* state that must outlive a batch (each symbol's last 19 records, or the
  newest row per symbol) is a small table written as version ``v=<n>`` and
  read back by the next batch from the newest complete earlier version;
* a record that arrives with an earlier time than its symbol's last one changes the
  windows of up to 19 records after it.  Their outputs are computed again from a table of
  records by day, of which only the days since shortly before the late record are read, and
  written with the batch at hand; readers take the newest row of each record.

Windows over the carried state plus the new records go through the series
operators, so a hot symbol is never one task even in a large batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import codec as CD
from ..functions.parsers import utc_day
from ..operators import features as FT
from ..operators import model as MD
from ..operators.series import INTRADAY_BUCKET_SECONDS, latest_per_key, series_columns
from ..sources.tables import prepared_quotes, table

TAIL = C.LONG_WINDOW - 1
# Days before a late record that are searched for the rows its windows need, before all are read.
MAX_DAYS_BACK = 64


# ---------------------------------------------------------------- sources and sinks

def feed_stream(spark: SparkSession, source: str, fmt: str = "files", options: dict | None = None,
                file_glob: str = "*.parquet", max_files_per_trigger: int = 1000,
                spread: int | None = None) -> DataFrame:
    """The quote topic as a stream, from the earliest offsets.

    ``fmt='kafka'`` subscribes to topic ``source`` (its ``minPartitions``
    option splits topic partitions over more tasks); ``fmt='files'`` reads
    record files (Parquet, topic layout) from folder ``source``.  ``spread``
    round-robins each micro-batch over that many tasks before decoding, for
    a topic landed in a few large files.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", source)
        reader = reader.option("startingOffsets", "earliest").options(**(options or {}))
        stream = reader.load()
    else:
        reader = (
            spark.readStream.schema(CD.FEED_SCHEMA)
            .option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .options(**(options or {}))
        )
        stream = reader.parquet(source)
    return stream.repartition(spread) if spread else stream


def folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The ``quote_feed`` table of a data folder, one file or a folder of part files, read as a stream.

    When the table holds fewer splits than the session has cores, records
    are spread over the cores before decoding.
    """
    path = f"{folder.rstrip('/')}/quote_feed.parquet"
    splits = spark.read.parquet(path).rdd.getNumPartitions()
    cores = spark.sparkContext.defaultParallelism
    # a stream takes a single file only by a pattern; this one matches exactly the path
    return feed_stream(spark, f"{path[:-1]}[t]", spread=cores if splits < cores else None)


# Offsets of one topic partition that share a folder of the table of known records.
OFFSET_RANGE = 1_000_000


def new_records(batch: DataFrame, batch_id: int, known: str, ids: DataFrame | None = None) -> DataFrame:
    """The records of a micro-batch that no other one has handled, each once.

    ``known`` is a table of the handled records' ids, in folders by topic partition and offset
    range.  Only the folders that this batch touches are listed and read.  A batch that runs
    again replaces its own ids and is not compared with them, so a restart neither loses nor repeats a record.
    ``ids`` may name the same records as ``batch`` where that takes costly steps to compute.
    """
    spark = batch.sparkSession
    part = F.floor(F.col("offset") / OFFSET_RANGE).alias("range")
    touched = (batch if ids is None else ids).select("partition", part).distinct().collect()  # a row for each topic partition, or a few
    paths = [p for row in touched if _exists(spark, p := f"{known}/partition={row['partition']}/range={row['range']}")]
    unique = CD.unique_records(batch)
    if paths:
        others = spark.read.schema("topic string, offset bigint, batch_id bigint, partition int").option("basePath", known).parquet(*paths)
        unique = unique.join(others.where(F.col("batch_id") != batch_id).select(*CD.RECORD_ID), CD.RECORD_ID, "left_anti")
    return unique


def _write_parts(df: DataFrame, path: str, *by: str) -> None:
    """Write ``df`` into folders by ``by``, the last of which is the batch; folders of other batches stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               trigger: dict | None = None, copies: bool = True):
    """Start ``handler`` on every micro-batch of decoded, unique records, which are cached while it runs.

    With the default trigger the query runs until the input is drained.  With
    another, such as ``{"processingTime": "1 minute"}``, it is returned running.
    Files may hold a record more than once; a Kafka source delivers each once,
    and ``copies=False`` spares it the table of known records.
    """
    known = f"{checkpoint}-records"

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = CD.decode_all(batch)
        fresh = (new_records(decoded, batch_id, known, ids=batch) if copies else decoded).persist()
        try:
            handler(fresh, batch_id)
            if copies:
                part = F.floor(F.col("offset") / OFFSET_RANGE).alias("range")
                ids = fresh.select("topic", "offset", "partition", part, F.lit(batch_id).cast("bigint").alias("batch_id"))
                # without this, each task would write a file into every folder
                _write_parts(ids.hint("rebalance", "partition", "range"), known, "partition", "range", "batch_id")
        finally:
            fresh.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None:
        query.awaitTermination()
    return query


class Versions:
    """A small table kept as one complete copy per micro-batch (``v=<batch id>``)."""

    def __init__(self, spark: SparkSession, path: str, keep: int = 2):
        self.spark = spark
        self.path = path
        self.keep = keep
        self._written: list[int] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p, jvm

    def complete(self) -> list[int]:
        fs, p, jvm = self._fs()
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def before(self, batch_id: int) -> DataFrame | None:
        older = [v for v in self.complete() if v < batch_id]
        if not older:
            return None
        return self.spark.read.parquet(f"{self.path}/v={older[-1]}")

    def latest(self) -> DataFrame | None:
        done = self.complete()
        return self.spark.read.parquet(f"{self.path}/v={done[-1]}") if done else None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write version ``batch_id``; drop older versions this object wrote, keeping the newest few."""
        df.write.mode("overwrite").parquet(f"{self.path}/v={batch_id}")
        if batch_id not in self._written:
            self._written.append(batch_id)
        fs, _, jvm = self._fs()
        while len(self._written) > self.keep:
            old = self._written.pop(0)
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.path}/v={old}"), True)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _folders(spark: SparkSession, path: str, start: str) -> list[str]:
    """Names in the folder ``path`` that begin with ``start``, in order; none when there is no such folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(n for f in fs.listStatus(p) if (n := f.getPath().getName()).startswith(start)) if fs.exists(p) else []


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A job's output folder as a table, or an empty table of ``schema`` when no batch wrote one."""
    return spark.read.parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


LANDED_SCHEMA = (
    "topic string, partition int, offset bigint, arrived timestamp, symbol string, ts timestamp, "
    "price double, open double, high double, low double, volume double, change_pct double"
)
FEATURES_SCHEMA = (
    "topic string, partition int, offset bigint, symbol string, ts timestamp, price double, "
    "SMA_5 double, SMA_20 double, Momentum_5 double, Volume_SMA_20 double"
)
PREDICTIONS_SCHEMA = (
    "topic string, partition int, offset bigint, symbol string, Date string, Price double, "
    "prediction int, probability_0 double, probability_1 double"
)
LATEST_PREDICTION_SCHEMA = (
    "symbol string, ts timestamp, partition int, offset bigint, Price double, prediction int, "
    "probability_0 double, probability_1 double"
)
LATEST_QUOTE_SCHEMA = (
    "symbol string, ts timestamp, partition int, offset bigint, price double, open double, high double, "
    "low double, volume double, change_pct double"
)


def _latest_or_empty(spark: SparkSession, versions: Versions, schema: str) -> DataFrame:
    found = versions.latest()
    return found if found is not None else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- landing

def land_batch(out: str) -> Callable[[DataFrame, int], None]:
    """Land one micro-batch: unique records decoded into quotes, the rest into the quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        good, dead = CD.split_landed(batch)
        _write_batch(good, f"{out}/landed", batch_id)
        _write_batch(dead, f"{out}/quarantine", batch_id)

    return handle


def land_stream(spark: SparkSession, stream: DataFrame, out: str, **run) -> DataFrame:
    query = run_stream(stream, land_batch(out), f"{out}/_checkpoint", **run)
    if query.isActive:
        return query
    return read_output(spark, f"{out}/landed", LANDED_SCHEMA + ", batch_id int").drop("batch_id")


def land_quote_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Land the quote topic as a stream: typed quotes appended per batch, undecodable records quarantined."""
    out = C.run_dir(spark, "land-feed")
    return land_stream(spark, folder_stream(spark, folder), out)


# ---------------------------------------------------------------- carried series

# Each symbol's series order on the topic.
ARRIVAL = ("arrived", "partition", "offset")


def arrival_order():
    """Each symbol's series order on the topic: arrival time, then partition, then offset."""
    return [F.col(c).asc() for c in ARRIVAL]


CARRIED = ["topic", "partition", "offset", "arrived", "symbol", "ts", "price", "volume"]
SERIES_SCHEMA = ("topic string, partition int, offset bigint, arrived timestamp, symbol string, ts timestamp, "
                 "price double, volume double, day date, batch_id bigint")


def series_days(spark: SparkSession, series: str, batch_id: int, first: dt.date | None = None) -> DataFrame:
    """Records that earlier batches have put into the table ``series``, from the day ``first`` on."""
    paths = [f"{series}/{name}" for name in _folders(spark, series, "day=") if first is None or name >= f"day={first}"]
    if not paths:
        return spark.createDataFrame([], SERIES_SCHEMA)
    return spark.read.schema(SERIES_SCHEMA).option("basePath", series).parquet(*paths).where(F.col("batch_id") < batch_id)


def since_late_records(series: Callable[[dt.date | None], DataFrame], late: DataFrame,
                       place: tuple[str, ...] = ARRIVAL, rows: int = TAIL) -> DataFrame:
    """The records of symbols with late ones (``symbol``, ``_first``) that new windows can need.

    Windows after a late record reach back over the ``rows`` before it, in the order of ``place``.  These are looked for
    in the day before, then in two, four and more days, as far back as the sparsest symbol asks for.
    """
    oldest = late.agg(utc_day(F.min(f"_first.{place[0]}"))).first()[0]
    reach = 1
    while reach <= MAX_DAYS_BACK:
        found = series(oldest - dt.timedelta(days=reach)).join(late, "symbol")
        before = F.count_if(F.struct(*place) < F.col("_first"))
        enough = late.select("symbol").join(found.groupBy("symbol").agg(before.alias("n")), "symbol", "left")
        if enough.where(F.coalesce("n", F.lit(0)) < rows).isEmpty():
            return found.drop("_first")
        reach *= 2
    return series(None).join(late, "symbol").drop("_first")


def last_records(records: DataFrame) -> DataFrame:
    """Each symbol's last 19 records in arrival order, which the windows of its next ones need."""
    newest_first = Window.partitionBy("symbol").orderBy(F.col("arrived").desc_nulls_first(), F.col("partition").desc(), F.col("offset").desc())
    return records.select(*CARRIED, F.row_number().over(newest_first).alias("_back")).where(F.col("_back") <= TAIL).drop("_back")


def _features(records: DataFrame, make, late: bool) -> DataFrame:
    """Window columns of the new records and, if some are ``late``, of those whose windows hold a new one."""
    changed = lambda w: {"_changed": F.expr(f"max(_new) OVER {w.rows(C.LONG_WINDOW)}") if late else F.col("_new")}
    out = series_columns(records, ["symbol"], ARRIVAL, INTRADAY_BUCKET_SECONDS, lambda w: make(w) | changed(w), lookback=TAIL)
    return out.where(F.col("_changed")).drop("_changed")


def late_symbols(good: DataFrame, prev: DataFrame, order: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """Symbols with a record in this batch that belongs before, or beside, the last one of ``prev``."""
    place = F.struct(*order)
    last = prev.groupBy("symbol").agg(F.max(place).alias("_last"))
    first = good.groupBy("symbol").agg(F.min(place).alias("_first"))
    return first.join(last, "symbol").where(F.col("_first") <= F.col("_last")).select("symbol", "_first")


def newest_rows(outputs: DataFrame) -> DataFrame:
    """One row per record: the one of the last batch that computed it."""
    return latest_per_key(outputs, CD.RECORD_ID, ["batch_id"])


def read_newest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """:func:`newest_rows` of a job's output folder.  A single batch computes each record once, so its rows are taken as they are."""
    rows = read_output(spark, path, schema + ", batch_id int")
    return rows if len(_folders(spark, path, "batch_id=")) <= 1 else newest_rows(rows)


def carried_columns(w, momentum_kind: str = "ratio"):
    """Partial means and momentum over a symbol's records (no fills)."""
    return FT.feature_columns(w, "partial", momentum_kind, price="price", volume="volume")


def series_batch(state: Versions, series: str, emit: Callable[[DataFrame, int], None],
                 momentum_kind: str = "ratio") -> Callable[[DataFrame, int], None]:
    """A batch handler computing carried serving features and passing them to ``emit``.

    ``series`` is a table of all records by day of arrival, from which symbols with late records are read.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, held = batch.sparkSession, []
        if batch.isEmpty():
            return
        try:
            good = CD.split_landed(batch)[0].select(*CARRIED)
            parts = good.withColumns({"day": utc_day("arrived"), "batch_id": F.lit(batch_id).cast("bigint")})
            _write_parts(parts.hint("rebalance", "day").sortWithinPartitions("day", "symbol"), series, "day", "batch_id")
            records, prev, any_late = good.withColumn("_new", F.lit(True)), state.before(batch_id), False
            if prev is not None:
                prev = prev.select(*CARRIED)
                late = late_symbols(good, prev).persist()
                held.append(late)
                any_late = not late.isEmpty()
                if any_late:
                    earlier = since_late_records(lambda day: series_days(spark, series, batch_id, day), late).select(*CARRIED).persist()
                    held.append(earlier)
                    prev = prev.join(late, "symbol", "left_anti").unionByName(earlier)
                records = records.unionByName(prev.withColumn("_new", F.lit(False)))
            emit(_features(records, lambda w: carried_columns(w, momentum_kind), any_late), batch_id)
            state.write(last_records(records), batch_id)
        finally:
            for df in held:
                df.unpersist()

    return handle


FEATURE_OUT = ["topic", "partition", "offset", "symbol", "ts", "price"] + C.FEATURES


def carried_features_stream(spark: SparkSession, stream: DataFrame, out: str, **run) -> DataFrame:
    """Serving features for every landed record, each symbol's history carried across batches."""
    state = Versions(spark, f"{out}/_tail")

    def emit(feats: DataFrame, batch_id: int) -> None:
        _write_batch(feats.select(*FEATURE_OUT), f"{out}/features", batch_id)

    query = run_stream(stream, series_batch(state, f"{out}/_series", emit, "ratio"), f"{out}/_checkpoint", **run)
    if query.isActive:
        return query
    return read_newest(spark, f"{out}/features", FEATURES_SCHEMA).select(*FEATURE_OUT)


def stream_features_carried(spark: SparkSession, folder: str) -> DataFrame:
    """Carried serving features over the quote topic read as a stream."""
    out = C.run_dir(spark, "carried-features")
    return carried_features_stream(spark, folder_stream(spark, folder), out)


# ---------------------------------------------------------------- scoring

PREDICTION_OUT = ["topic", "partition", "offset", "symbol", "Date", "Price",
                  "prediction", "probability_0", "probability_1"]


def scored(spark: SparkSession, feats: DataFrame, model: dict) -> DataFrame:
    """Filled features scored by ``model``; a null used value leaves the scores null."""
    neutral = 100.0 if model["momentum_kind"] == "ratio" else 0.0
    filled = feats.withColumns(
        {
            "SMA_5": F.coalesce(F.col("SMA_5"), F.col("price")),
            "SMA_20": F.coalesce(F.col("SMA_20"), F.col("price")),
            "Momentum_5": F.coalesce(F.col("Momentum_5"), F.lit(neutral)),
            "Volume_SMA_20": F.coalesce(F.col("Volume_SMA_20"), F.col("volume"), F.lit(0.0)),
        }
    )
    s = filled.withColumns(MD.score_columns(MD.margin(model)))
    return s.select(
        "topic", "partition", "offset", "symbol", "ts",
        CD.utc_text(spark, F.col("ts")).alias("Date"),
        F.col("price").alias("Price"), "prediction", "probability_0", "probability_1",
    )


def scoring_batch(spark: SparkSession, model: dict, out: str, keep_latest: bool = False) -> Callable[[DataFrame, int], None]:
    """A batch handler that scores every landed record with ``model``.

    With ``keep_latest`` it also upserts, per symbol, the prediction of
    its newest record by event time.  That is read from the predictions just written,
    which then have their ``ts``, so that a large batch is neither scored twice nor kept in memory.
    """
    state = Versions(spark, f"{out}/_tail")
    latest = Versions(spark, f"{out}/latest")

    def emit(feats: DataFrame, batch_id: int) -> None:
        preds = scored(spark, feats, model)
        _write_batch(preds if keep_latest else preds.drop("ts"), f"{out}/predictions", batch_id)
        if keep_latest:
            done = spark.read.schema(preds.schema).parquet(f"{out}/predictions/batch_id={batch_id}")
            rows = done.select("symbol", "ts", "partition", "offset", "Price",
                               "prediction", "probability_0", "probability_1", F.lit(batch_id).alias("batch_id"))
            before = latest.before(batch_id)
            pool = rows if before is None else before.unionByName(rows)
            latest.write(latest_per_key(pool, ["symbol"], ["ts", "partition", "offset", "batch_id"]), batch_id)

    return series_batch(state, f"{out}/_series", emit, model["momentum_kind"])


def scoring_stream(spark: SparkSession, stream: DataFrame, model: dict, out: str,
                   keep_latest: bool = False, **run):
    """Score every landed record with ``model`` (resolved once, before the stream starts)."""
    query = run_stream(stream, scoring_batch(spark, model, out, keep_latest), f"{out}/_checkpoint", **run)
    if query.isActive:
        return query


def _model_for(spark: SparkSession, folder: str, model_id=None) -> dict:
    from ..plans.training import resolve_model

    row = resolve_model(spark, table(spark, folder, "models"),
                        prepared_quotes(table(spark, folder, "quote_history")), model_id).first()
    return MD.check_model(MD._as_dict(row))


def score_quote_stream(spark: SparkSession, folder: str, model_id=None) -> DataFrame:
    """Score every live message with carried history; predictions land per batch, idempotently."""
    model = _model_for(spark, folder, model_id)
    out = C.run_dir(spark, "score-stream")
    scoring_stream(spark, folder_stream(spark, folder), model, out)
    return read_newest(spark, f"{out}/predictions", PREDICTIONS_SCHEMA).select(*PREDICTION_OUT)


def stream_latest_prediction_per_symbol(spark: SparkSession, folder: str, model_id=None) -> DataFrame:
    """The upserted table of each symbol's newest prediction after the stream has run."""
    model = _model_for(spark, folder, model_id)
    out = C.run_dir(spark, "latest-prediction")
    scoring_stream(spark, folder_stream(spark, folder), model, out, keep_latest=True)
    return _latest_or_empty(spark, Versions(spark, f"{out}/latest"), LATEST_PREDICTION_SCHEMA).drop("batch_id")


# ---------------------------------------------------------------- upserts of landed quotes

LATEST_OUT = ["symbol", "ts", "partition", "offset", "price", "open", "high", "low", "volume", "change_pct"]


def latest_quote_stream(spark: SparkSession, stream: DataFrame, out: str, **run) -> DataFrame:
    """Upsert, per symbol, the newest landed quote by event time (ties: partition, then offset)."""
    latest = Versions(spark, f"{out}/latest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        good, _ = CD.split_landed(batch)
        rows = good.select(*LATEST_OUT)
        before = latest.before(batch_id)
        pool = rows if before is None else before.unionByName(rows)
        latest.write(latest_per_key(pool, ["symbol"], ["ts", "partition", "offset"]), batch_id)

    query = run_stream(stream, handle, f"{out}/_checkpoint", **run)
    if query.isActive:
        return query
    return _latest_or_empty(spark, latest, LATEST_QUOTE_SCHEMA)


def feed_latest_quote_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's newest decoded quote, maintained by upserts as the stream runs."""
    out = C.run_dir(spark, "latest-quote")
    return latest_quote_stream(spark, folder_stream(spark, folder), out)


# ---------------------------------------------------------------- per-batch scorer

def batch_window_features(good: DataFrame, batch_id: int) -> DataFrame:
    """Serving features computed inside one micro-batch only (windows restart every batch)."""
    rows = good.select("topic", "partition", "offset", "symbol", "ts", "price", "volume")
    feats = series_columns(rows, ["symbol"], ["ts", "partition", "offset"], INTRADAY_BUCKET_SECONDS,
                           lambda w: carried_columns(w, "ratio"), lookback=TAIL)
    return feats.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def batch_features_stream(spark: SparkSession, stream: DataFrame, out: str, **run) -> DataFrame:
    """Serving features computed within each micro-batch only, with the batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, _ = CD.split_landed(batch)
        feats = batch_window_features(good, batch_id)
        _write_batch(feats.select(*FEATURE_OUT, "volume"), f"{out}/features", batch_id)

    query = run_stream(stream, handle, f"{out}/_checkpoint", **run)
    if query.isActive:
        return query
    return read_output(spark, f"{out}/features", FEATURES_SCHEMA + ", volume double, batch_id bigint")


def stream_batch_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch serving features: partial averages, ratio momentum and volume average within each batch."""
    return batch_features_stream(spark, folder_stream(spark, folder), C.run_dir(spark, "batch-features"))


def batch_latest_stream(spark: SparkSession, stream: DataFrame, model: dict, out: str, **run) -> DataFrame:
    """Per micro-batch: features within the batch only, then each symbol's newest row scored."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        good, _ = CD.split_landed(batch)
        feats = batch_window_features(good, batch_id).drop("batch_id")
        newest = latest_per_key(feats, ["symbol"], ["ts", "partition", "offset"])
        _write_batch(scored(spark, newest, model), f"{out}/predictions", batch_id)

    query = run_stream(stream, handle, f"{out}/_checkpoint", **run)
    if query.isActive:
        return query
    return read_output(spark, f"{out}/predictions",
                       "symbol string, topic string, partition int, offset bigint, ts timestamp, Date string, "
                       "Price double, prediction int, probability_0 double, probability_1 double, batch_id int")


def score_stream_batch_latest(spark: SparkSession, folder: str, model_id=None) -> DataFrame:
    """Per micro-batch: features within the batch only, then each symbol's newest row scored."""
    model = _model_for(spark, folder, model_id)
    return batch_latest_stream(spark, folder_stream(spark, folder), model, C.run_dir(spark, "batch-latest"))
