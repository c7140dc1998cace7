"""The live half end to end: quotes are published to a topic while a running stream scores them.

The topic is a folder of record files.  Its publisher does what a broker does besides: each
symbol keeps to one topic partition, and messages get offsets in the order in which they are sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions import codec as CD
from ..operators import features as FT
from ..operators.series import LEN, POS, number_rows
from ..sources.tables import prepared_quotes, table
from . import jobs

TOPIC_PARTITIONS = 8
#: Places in their series up to which symbols' messages are numbered together.
NUMBERED_TOGETHER = 1000


def messages(quotes: DataFrame, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """One record for each dated quote, in the topic's layout but for the time of arrival.

    Symbols take turns, each in the order of its series.
    """
    series = FT.quote_series(quotes).drop(LEN).withColumnRenamed(POS, "_place")
    sent = CD.encode_quotes(quotes.sparkSession, series, "_place")
    sent = sent.withColumn("partition", F.pmod(F.xxhash64("Symbol"), F.lit(partitions)).cast("int"))
    sent = number_rows(sent, ["partition"], [F.col("_place"), F.col("Symbol")], F.floor(F.col("_place") / NUMBERED_TOGETHER))
    return sent.select("key", "value", F.lit(C.TOPIC).alias("topic"), "partition", (F.col(POS) - 1).alias("offset"))


def open_topic(spark: SparkSession, topic: str) -> None:
    """Make an empty topic, so that a stream can start before the first message."""
    spark.createDataFrame([], CD.FEED_SCHEMA).write.mode("append").parquet(topic)


def send(records: DataFrame, topic: str) -> None:
    """Append records to the topic; they have arrived once this returns, and a failed call leaves none."""
    arrived = records.withColumns({"timestamp": F.current_timestamp(), "timestampType": F.lit(0)})
    arrived.select(*CD.FEED_SCHEMA.names).write.mode("append").parquet(topic)


def start_scoring(spark: SparkSession, topic: str, model: dict, out: str):
    """A running query that scores what arrives at ``topic``.  With an ``out`` that was used before, it goes on from there."""
    stream = jobs.feed_stream(spark, topic)
    return jobs.scoring_stream(spark, stream, model, out, trigger={"processingTime": "0 seconds"}, copies=False)


def stop_scoring(query) -> None:
    """Stop a running query once it has handled every message that has arrived."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def predictions(spark: SparkSession, out: str) -> DataFrame:
    """What the scoring query has written to ``out``, one row for each message."""
    rows = jobs.newest_rows(jobs.read_output(spark, f"{out}/predictions", jobs.PREDICTIONS_SCHEMA + ", batch_id int"))
    return rows.select(F.col("symbol").alias("Symbol"), "Date", "Price", "prediction", "probability_0", "probability_1")


def replay(spark: SparkSession, quotes: DataFrame, model: dict, out: str, calls: int = 3) -> DataFrame:
    """Send ``quotes`` in a number of ``calls`` while a stream scores them with ``model``; returns the predictions."""
    topic = f"{out}/{C.TOPIC}"
    records = C.written(messages(quotes), "messages")
    last = records.agg(F.max("offset")).first()[0] or 0
    open_topic(spark, topic)
    query = start_scoring(spark, topic, model, out)
    try:
        for call in range(calls):
            send(records.where(F.floor(F.col("offset") * calls / (last + 1)) == call), topic)
    finally:
        stop_scoring(query)
    return predictions(spark, out)


def replay_live_scoring(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """Publish every live quote while a running stream scores each one."""
    model = jobs._model_for(spark, folder, model_id)
    return replay(spark, prepared_quotes(table(spark, folder, "live_quotes")), model, C.run_dir(spark, "replay"))
