"""Settles the predictions of a running stream by the quotes that follow them.

A prediction is settled once a later quote of its symbol is known.  Quotes come in any order:
one that belongs between a quote and the next one so far takes that place, and the outcome is
written again.  Per symbol, only the quotes of its newest time are carried from batch to batch; older ones
are read, from a table by day, for symbols with late quotes alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import codec as CD
from ..functions.parsers import utc_day
from ..operators import features as FT
from ..operators.series import DEFAULT_CHUNK_ROWS, INTRADAY_BUCKET_SECONDS, by_length, number_rows, time_bucket, window_columns
from . import jobs

SETTLED = [*CD.RECORD_ID, "symbol", "ts", "price", "next_ts", "next_price"]
SETTLED_SCHEMA = ("topic string, partition int, offset bigint, symbol string, ts timestamp, price double, "
                  "next_ts timestamp, next_price double")


def next_quotes(quotes: DataFrame, longest: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Priced ``quotes`` with time and price of their symbol's next one; those without a next one are left out.

    Quotes of the same time have the same next one.  Of several next ones, the first to arrive counts.
    Symbols with more than ``longest`` quotes are handled in pieces.
    """
    short, long = by_length(quotes, ["symbol"], longest)
    # From the newest quote back, the one before the first of each time is the next one of that whole time.
    back = Window.partitionBy("symbol").orderBy(*[F.col(c).desc() for c in ("ts", *jobs.ARRIVAL)])
    beside = F.lag(F.struct("ts", "price")).over(back)
    found = short.withColumn("_next", F.when(beside["ts"] > F.col("ts"), beside))
    found = found.withColumn("_next", F.last("_next", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)))
    found = found.where("_next is not null").withColumns({"next_ts": F.col("_next.ts"), "next_price": F.col("_next.price")}).drop("_next")
    return found if long is None else found.unionByName(_next_in_pieces(long))


def _next_in_pieces(quotes: DataFrame) -> DataFrame:
    """:func:`next_quotes` of symbols with too many quotes for one task."""
    times = quotes.groupBy("symbol", "ts").agg(F.min_by("price", F.struct(*jobs.ARRIVAL)).alias("first_price"))
    numbered = number_rows(times, ["symbol"], [F.col("ts").asc()], time_bucket("ts", INTRADAY_BUCKET_SECONDS))
    after = window_columns(numbered, ["symbol"], lambda w: {"next_ts": FT.next_value("ts", w), "next_price": FT.next_value("first_price", w)},
                           lookback=0, lookahead=1)
    return quotes.join(after.where("next_ts is not null").select("symbol", "ts", "next_ts", "next_price"), ["symbol", "ts"])


def settling_batch(spark: SparkSession, out: str) -> Callable[[DataFrame, int], None]:
    """A batch handler that writes the next quote of all quotes which got one, or another one, by this batch."""
    newest, known = jobs.Versions(spark, f"{out}/_newest"), f"{out}/_quotes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        quotes = CD.split_landed(batch)[0].select(*jobs.CARRIED).where("price is not null")
        held = []
        try:
            if quotes.isEmpty():
                return
            parts = quotes.withColumns({"day": utc_day("ts"), "batch_id": F.lit(batch_id).cast("bigint")})
            jobs._write_parts(parts.hint("rebalance", "day").sortWithinPartitions("day", "symbol"), known, "day", "batch_id")
            before, around = newest.before(batch_id), quotes
            if before is not None:
                late = jobs.late_symbols(quotes, before, ("ts",)).persist()
                held.append(late)
                around = around.unionByName(before.join(quotes, "symbol", "left_semi").join(late, "symbol", "left_anti"))
                if not late.isEmpty():
                    earlier = jobs.since_late_records(lambda day: jobs.series_days(spark, known, batch_id, day), late, ("ts",), rows=1)
                    around = around.unionByName(earlier.select(*jobs.CARRIED))
            jobs._write_batch(next_quotes(around).select(*SETTLED), f"{out}/outcomes", batch_id)
            pool = quotes if before is None else quotes.unionByName(before)
            by_time = F.rank().over(Window.partitionBy("symbol").orderBy(F.col("ts").desc()))
            newest.write(pool.withColumn("_rank", by_time).where(F.col("_rank") == 1).drop("_rank"), batch_id)
        finally:
            for df in held:
                df.unpersist()

    return handle


def outcome_stream(spark: SparkSession, stream: DataFrame, model: dict, out: str, **run):
    """Score every landed record with ``model`` and settle earlier predictions, batch by batch."""
    score, settle = jobs.scoring_batch(spark, model, out), settling_batch(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        score(batch, batch_id)
        settle(batch, batch_id)

    query = jobs.run_stream(stream, handle, f"{out}/_checkpoint", **run)
    if query.isActive:
        return query


def outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The settled predictions that such a stream has written to ``out`` so far, one row for each record."""
    settled = jobs.read_newest(spark, f"{out}/outcomes", SETTLED_SCHEMA).select(*SETTLED)
    made = jobs.read_newest(spark, f"{out}/predictions", jobs.PREDICTIONS_SCHEMA)
    both = settled.join(made.where("prediction is not null").select(*CD.RECORD_ID, "prediction"), CD.RECORD_ID)
    rose = F.when(F.col("next_price") > F.col("price"), 1).otherwise(0)
    return both.withColumn("outcome", rose).select(
        *CD.RECORD_ID, "symbol", "ts", "price", "prediction", "next_ts", "next_price", "outcome", (F.col("prediction") == F.col("outcome")).alias("correct"),
    )


def live_prediction_outcomes(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """Each streamed prediction beside what the symbol's next quote did."""
    model, out = jobs._model_for(spark, folder, model_id), C.run_dir(spark, "outcomes")
    outcome_stream(spark, jobs.folder_stream(spark, folder), model, out)
    return outcomes(spark, out)
