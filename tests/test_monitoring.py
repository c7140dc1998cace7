"""Feed and stream monitoring on small made-up records, against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from quotecast.plans import monitoring as MO

T0 = dt.datetime(2024, 3, 1, 10)
LANDED = ("topic string, partition int, offset bigint, arrived timestamp, symbol string, ts timestamp, "
          "price double, open double, high double, low double, volume double, change_pct double")
LOG = "topic string, partition int, offset bigint, batch_id bigint, written_at timestamp"


def landed(spark, ids):
    rows = [("t", p, o, T0 + dt.timedelta(seconds=o), "AB"[o % 2], T0, *[1.0] * 6) for p, o in ids]
    return spark.createDataFrame(rows, LANDED)


@pytest.mark.parametrize("offset_range", [3, 1000])
def test_unscored_stretches(spark, offset_range):
    pick = random.Random(4)
    ids = [(p, o) for p in (0, 1, 2) for o in range(60) if pick.random() < 0.8]
    scored = {i for i in ids if pick.random() < 0.4} | {i for i in ids if i[0] == 2}
    # one record is logged twice, and one log row has no record
    log = spark.createDataFrame([("t", p, o, 1, T0) for p, o in [*scored, min(scored), (0, 999)]], LOG)
    want = []
    for (partition, missed), run in itertools.groupby(sorted(ids), lambda i: (i[0], i not in scored)):
        if missed:
            offsets = [o for _, o in run]
            want.append(("t", partition, offsets[0], offsets[-1], len(offsets), T0 + dt.timedelta(seconds=offsets[0])))
    got = MO.unscored_ranges(landed(spark, ids), log, offset_range).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_lag_counts_a_record_once_a_batch(spark):
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    log = spark.createDataFrame([
        ("t", 0, 2, 1, at(5.5)), ("t", 0, 2, 1, at(9)),  # written twice by one batch
        ("t", 0, 4, 1, at(5)), ("t", 0, 2, 2, at(1)), ("t", 0, 77, 2, at(1)),
    ], LOG)
    got = {(r.batch_id, r.symbol): (r.records, r.mean_lag_s, r.max_lag_s) for r in MO.scoring_lag(log, landed(spark, [(0, 2), (0, 4), (0, 6)])).collect()}
    assert got == {(1, "A"): (2, 2.25, 3.5), (2, "A"): (1, -1.0, -1.0)}


def test_daily_comparison(spark):
    def quote(offset, symbol, hour, price, volume, day=1):
        ts = dt.datetime(2024, 3, day, hour)
        return ("t", 0, offset, ts, symbol, ts, price, price, price, price, volume, None)

    records = spark.createDataFrame([
        quote(1, "A", 9, 10.0, 5.0), quote(2, "A", 9, 10.0, 5.0),  # sent twice
        quote(3, "A", 12, None, None), quote(4, "A", 11, 12.0, 1.0), quote(5, "A", 9, 7.0, None, day=2),
    ], LANDED)
    live = spark.createDataFrame([
        ("A", dt.datetime(2024, 3, 1), 11.0, 1.0, 2.0, 3.0, 4.0, None), ("A", dt.datetime(2024, 3, 1), 11.5, 1.0, 2.0, 3.0, 4.0, None),
        ("a", dt.datetime(2024, 3, 1), None, None, None, None, None, None),
    ], "Symbol string, Date timestamp, Price double, Open double, High double, Low double, Volume double, Change_Pct double")
    got = {(r.symbol, r.day.day): tuple(r)[2:] for r in MO.compare_daily(records, live).collect()}
    assert got == {
        ("A", 1): ("both", 10.0, 12.0, 10.0, 12.0, 6.0, 1.0, 2.0, 3.0, 11.5, 4.0, 0.5),
        ("A", 2): ("feed", 7.0, 7.0, 7.0, 7.0, None, *[None] * 6),
        ("a", 1): ("live", *[None] * 11),
    }
