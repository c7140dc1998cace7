"""Settled and backfilled predictions, against plain versions over the same made-up quotes."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from quotecast.functions.codec import RECORD_ID
from quotecast.plans.feed import landed
from quotecast.sources.tables import table
from quotecast.streaming import backfill as BF
from quotecast.streaming import jobs as SJ
from quotecast.streaming import outcomes as OC

from .test_streaming import MODEL, make_feed, write_files


def settled_plainly(quotes: list, predictions: dict) -> dict:
    """Each record's next quote, by looking through all quotes of its symbol."""
    found = {}
    for q in quotes:
        later = [o for o in quotes if o.symbol == q.symbol and o.price is not None and o.ts > q.ts]
        if later and q.price is not None and predictions[q.partition, q.offset] is not None:
            after = min(later, key=lambda o: (o.ts, o.arrived, o.partition, o.offset))
            outcome = int(after.price > q.price)
            found[q.partition, q.offset] = (after.ts, after.price, outcome, predictions[q.partition, q.offset] == outcome)
    return found


@pytest.mark.parametrize("order", ["sent", "shuffled"])
def test_outcomes_follow_the_next_quote_in_any_order(spark, order):
    rows = make_feed()
    # another message for the time of an earlier one, which arrives after it
    rows.append((*rows[40][:4], 1000, rows[41][5], 0))
    if order == "shuffled":
        random.Random(3).shuffle(rows)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, out = os.path.join(folder, "in"), os.path.join(folder, "out")
    for half, piece in enumerate((rows[:70], rows[70:])):  # the second half arrives after a stop
        write_files(spark, piece, os.path.join(folder, f"half{half}"), 2)
        os.makedirs(source, exist_ok=True)
        for name in os.listdir(os.path.join(folder, f"half{half}")):
            if name.endswith(".parquet"):
                os.replace(os.path.join(folder, f"half{half}", name), os.path.join(source, f"{half}-{name}"))
        OC.outcome_stream(spark, SJ.feed_stream(spark, source, max_files_per_trigger=1), MODEL, out)
    SJ.land_stream(spark, SJ.feed_stream(spark, source), os.path.join(folder, "landed"))
    quotes = spark.read.parquet(os.path.join(folder, "landed", "landed")).collect()
    made = SJ.newest_rows(spark.read.parquet(f"{out}/predictions")).collect()
    expected = settled_plainly(quotes, {(r.partition, r.offset): r.prediction for r in made})
    found = OC.outcomes(spark, out).collect()
    assert {(r.partition, r.offset): (r.next_ts, r.next_price, r.outcome, r.correct) for r in found} == expected
    assert len(found) == len(expected) > 100


def test_next_quotes_are_the_same_in_one_pass_and_in_pieces(spark):
    # made-up quotes, up to three of the same time, which arrive in another order than they are numbered
    rows = [("t", 0, i, -i * 7 % 40, s, i // 3 * 1900, float(i * i % 13), 1.0) for s, n in (("long", 40), ("short", 7)) for i in range(n)]
    quotes = spark.createDataFrame(rows, "topic string, partition int, offset bigint, arrived int, symbol string, ts int, price double, volume double")
    quotes = quotes.withColumns({c: F.timestamp_seconds(c) for c in ("arrived", "ts")})
    once, pieces = OC.next_quotes(quotes), OC.next_quotes(quotes, longest=10)
    found = {tuple(r) for r in once.select(*OC.SETTLED).collect()}
    assert found == {tuple(r) for r in pieces.select(*OC.SETTLED).collect()} and len(found) == 39 + 6
    plan = lambda df: df._jdf.queryExecution().toString().count("Exchange hashpartitioning")
    assert plan(once) == 1 < plan(pieces)


def test_backfilled_predictions_equal_those_of_a_whole_stream(spark, small):
    whole = SJ.score_quote_stream(spark, small)
    log, records, model = table(spark, small, "scoring_log"), landed(spark, small), SJ._model_for(spark, small)
    expected = {tuple(r) for r in whole.join(log, RECORD_ID, "left_anti").select(*SJ.PREDICTION_OUT[:7], F.round("probability_1", 9)).collect()}
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log.write.parquet(f"{store}/scoring_log")
    found = BF.backfill(spark, records, model, store)
    assert {tuple(r) for r in found.select(*SJ.PREDICTION_OUT[:7], F.round("probability_1", 9)).collect()} == expected
    assert found.count() == len(expected) > 0
    assert BF.backfill(spark, records, model, store).isEmpty()
    entered = spark.read.parquet(f"{store}/scoring_log")
    assert entered.count() == log.count() + len(expected) and entered.columns == log.columns


def test_predictions_of_a_broken_run_are_entered_once(spark, small):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log, records, model = table(spark, small, "scoring_log"), landed(spark, small), SJ._model_for(spark, small)
    log.write.parquet(f"{store}/scoring_log")
    # the run ended after it had written its predictions
    BF.missed_predictions(records, log, model).write.parquet(f"{store}/predictions/run=broken")
    assert BF.backfill(spark, records, model, store).isEmpty()
    assert records.join(spark.read.parquet(f"{store}/scoring_log"), RECORD_ID, "left_anti").isEmpty()
