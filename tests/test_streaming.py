"""Streaming jobs on a small made-up quote topic split into several micro-batches."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotecast.functions import codec as CD
from quotecast.functions.parsers import utc_day
from quotecast.plans.scoring import live_scores
from quotecast.streaming import jobs as SJ
from quotecast.streaming import replay as RE


def record(sym, i, price, partition, offset, arrived, style="producer"):
    # made-up quote messages in both field spellings
    body = {"Symbol": sym, "Date": f"2024-03-01 10:{i // 60:02d}:{i % 60:02d}", "Price": price,
            "Open": price, "High": price, "Low": price}
    if style == "producer":
        body.update({"Volume": float(i), "Change_Pct": 0.1})
    else:
        body.update({"Vol": f"{i}K", "Change": 0.1})
    return (sym.encode(), json.dumps(body).encode(), "quotes.live", partition, offset, arrived, 0)


def make_feed():
    base = dt.datetime(2024, 3, 1, 10, 0, 0)
    rows, offsets = [], {0: 0, 1: 0}
    for i in range(60):
        for sym, part in (("AAA", 0), ("BBB", 1)):
            price = None if (i % 17 == 5 and sym == "BBB") else 100.0 + ((i * 7) % 11) - (0 if sym == "AAA" else 3)
            if i == 30 and sym == "AAA":
                price = 0.0  # a zero price five records back makes the ratio null
            rows.append(record(sym, i, price, part, offsets[part], base + dt.timedelta(seconds=i),
                               "producer" if i % 3 else "consumer"))
            offsets[part] += 1
    rows.append((None, b"oops", "quotes.live", 0, offsets[0], base + dt.timedelta(seconds=61), 0))  # not JSON
    rows.append(rows[10])  # an exact copy of a record
    return rows


def write_files(spark, rows, folder, pieces):
    os.makedirs(folder, exist_ok=True)
    n = len(rows)
    bounds = [round(k * n / pieces) for k in range(pieces + 1)]
    for k in range(pieces):
        part = rows[bounds[k]:bounds[k + 1]]
        df = spark.createDataFrame(part, CD.FEED_SCHEMA)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"piece{k:02d}"))
        for f in os.listdir(os.path.join(folder, f"piece{k:02d}")):
            if f.endswith(".parquet"):
                os.replace(os.path.join(folder, f"piece{k:02d}", f), os.path.join(folder, f"feed-{k:02d}.parquet"))


def expected(rows):
    """Partial means and ratio momentum over each symbol's records in arrival order, in pandas."""
    seen, out = set(), []
    for r in rows:
        if (r[2], r[3], r[4]) in seen or r[1] == b"oops":
            continue
        seen.add((r[2], r[3], r[4]))
        body = json.loads(r[1])
        out.append({"symbol": body["Symbol"], "partition": r[3], "offset": r[4], "arrived": r[5],
                    "price": body["Price"], "volume": body.get("Volume", 1000.0 * r[4])})
    df = pd.DataFrame(out).sort_values(["symbol", "arrived", "partition", "offset"])
    g = df.groupby("symbol")["price"]
    df["SMA_5"] = g.transform(lambda s: s.rolling(5, min_periods=1).mean())
    df["SMA_20"] = g.transform(lambda s: s.rolling(20, min_periods=1).mean())
    df["Volume_SMA_20"] = df.groupby("symbol")["volume"].transform(lambda s: s.rolling(20, min_periods=1).mean())
    prev = g.shift(5)
    df["Momentum_5"] = (df["price"] / prev.where(prev != 0)) * 100
    return df


@pytest.mark.parametrize("pieces,order", [(1, "sent"), (4, "sent"), (4, "newest first"), (3, "shuffled")])
def test_carried_features_ignore_batch_boundaries(spark, pieces, order):
    rows = make_feed()
    if order == "newest first":
        rows.reverse()
    elif order == "shuffled":
        random.Random(5).shuffle(rows)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_files(spark, rows, os.path.join(folder, "in"), pieces)
    stream = SJ.feed_stream(spark, os.path.join(folder, "in"), file_glob="feed-*.parquet", max_files_per_trigger=1)
    got = SJ.carried_features_stream(spark, stream, os.path.join(folder, "out")).toPandas()
    want = expected(rows)
    merged = want.merge(got, on=["partition", "offset"], suffixes=("", "_got"))
    assert len(got) == len(want) == len(merged)
    for c in ["SMA_5", "SMA_20", "Momentum_5", "Volume_SMA_20"]:
        a, b = merged[c].astype(float), merged[f"{c}_got"].astype(float)
        assert ((a - b).abs().fillna(0) < 1e-9).all() and (a.isna() == b.isna()).all(), c


def test_landing_restarts_without_repeats(spark):
    rows = make_feed()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(folder, "in")
    write_files(spark, rows[:60], src, 2)
    out = os.path.join(folder, "out")
    SJ.land_stream(spark, SJ.feed_stream(spark, src, file_glob="feed-*.parquet", max_files_per_trigger=1), out)
    # more records arrive after a stop; the restarted query picks up only those
    more = os.path.join(folder, "more")
    write_files(spark, rows[60:], more, 2)
    for f in sorted(os.listdir(more)):
        if f.endswith(".parquet"):
            os.replace(os.path.join(more, f), os.path.join(src, f.replace("feed-", "feed-late-")))
    landed = SJ.land_stream(spark, SJ.feed_stream(spark, src, file_glob="feed-*.parquet", max_files_per_trigger=1), out).toPandas()
    ids = landed[["partition", "offset"]]
    assert not ids.duplicated().any()
    assert len(landed) == 120  # every distinct decodable record once
    dead = spark.read.parquet(os.path.join(out, "quarantine")).toPandas()
    assert dead["reason"].tolist() == ["not_json"]


def test_latest_quote_upsert(spark):
    rows = make_feed()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_files(spark, rows, os.path.join(folder, "in"), 3)
    stream = SJ.feed_stream(spark, os.path.join(folder, "in"), file_glob="feed-*.parquet", max_files_per_trigger=1)
    got = SJ.latest_quote_stream(spark, stream, os.path.join(folder, "out")).toPandas().set_index("symbol")
    assert got.loc["AAA", "offset"] == 59 and got.loc["BBB", "offset"] == 59


MODEL = {"model_id": 1, "name": "made-up test model", "momentum_kind": "ratio",
         "features": ["SMA_5", "SMA_20", "Momentum_5", "Volume_SMA_20"],
         "weights": [0.02, -0.02, 0.01, 0.0], "intercept": -1.0}


def score(spark, rows, pieces, keep_latest=False, out=None, folder=None):
    folder = folder or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_files(spark, rows, os.path.join(folder, "in"), pieces)
    out = out or os.path.join(folder, "out")
    stream = SJ.feed_stream(spark, os.path.join(folder, "in"), file_glob="feed-*.parquet", max_files_per_trigger=1)
    SJ.scoring_stream(spark, stream, MODEL, out, keep_latest=keep_latest)
    return out


def test_stream_scores_ignore_batch_boundaries(spark):
    rows = make_feed()
    one = spark.read.parquet(os.path.join(score(spark, rows, 1), "predictions")).toPandas()
    many = spark.read.parquet(os.path.join(score(spark, rows, 5), "predictions")).toPandas()
    key = ["partition", "offset"]
    a = one.drop(columns=["batch_id"]).sort_values(key).reset_index(drop=True)
    b = many.drop(columns=["batch_id"]).sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-12)
    assert len(a) == 120 and a["prediction"].notna().sum() > 100


def test_scores_of_late_records_match_plain_python(spark):
    rows = make_feed()[::-1]
    out = score(spark, rows, 3, keep_latest=True)
    got = SJ.newest_rows(spark.read.parquet(os.path.join(out, "predictions"))).toPandas().set_index(["partition", "offset"])
    want = expected(rows).set_index(["partition", "offset"])
    assert sorted(got.index) == sorted(want.index)
    for at, row in want.iterrows():
        values = [row.SMA_5, row.SMA_20, 100.0 if pd.isna(row.Momentum_5) else row.Momentum_5, row.Volume_SMA_20]
        margin = MODEL["intercept"] + sum(w * v for w, v in zip(MODEL["weights"], values))
        assert math.isclose(got.probability_1[at], 1 / (1 + math.exp(-margin)), rel_tol=1e-9)
    latest = SJ.Versions(spark, os.path.join(out, "latest")).latest().toPandas().set_index("symbol")
    for partition, symbol in enumerate(["AAA", "BBB"]):
        assert math.isclose(latest.probability_1[symbol], got.probability_1[partition, 59], rel_tol=1e-12)


def test_latest_prediction_upsert_and_restart(spark):
    rows = make_feed()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = score(spark, rows, 3, keep_latest=True, folder=folder)
    preds = spark.read.parquet(os.path.join(out, "predictions")).toPandas()
    latest = SJ.Versions(spark, os.path.join(out, "latest")).latest().toPandas().set_index("symbol")
    for sym, g in preds.groupby("symbol"):
        top = g.sort_values(["Date", "partition", "offset"]).iloc[-1]
        assert latest.loc[sym, "offset"] == top["offset"]
        assert latest.loc[sym, "prediction"] == top["prediction"]
    # running again on the same checkpoint finds nothing new and writes nothing twice
    stream = SJ.feed_stream(spark, os.path.join(folder, "in"), file_glob="feed-*.parquet", max_files_per_trigger=1)
    SJ.scoring_stream(spark, stream, MODEL, out, keep_latest=True)
    again = spark.read.parquet(os.path.join(out, "predictions")).toPandas()
    assert len(again) == len(preds) and not again[["partition", "offset"]].duplicated().any()


def test_empty_topic_gives_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(folder, "in")
    os.makedirs(src)
    spark.createDataFrame([], CD.FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "empty"))
    for f in os.listdir(os.path.join(folder, "empty")):
        if f.endswith(".parquet"):
            os.replace(os.path.join(folder, "empty", f), os.path.join(src, "feed-00.parquet"))
    landed = SJ.land_stream(spark, SJ.feed_stream(spark, src, file_glob="feed-*.parquet", max_files_per_trigger=1), os.path.join(folder, "o1"))
    assert landed.count() == 0 and "symbol" in landed.columns
    latest = SJ.latest_quote_stream(spark, SJ.feed_stream(spark, src, file_glob="feed-*.parquet", max_files_per_trigger=1),
                                    os.path.join(folder, "o2"))
    assert latest.count() == 0 and "ts" in latest.columns


def test_per_batch_features_restart_in_every_batch(spark):
    rows = make_feed()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_files(spark, rows, os.path.join(folder, "in"), 3)
    stream = SJ.feed_stream(spark, os.path.join(folder, "in"), file_glob="feed-*.parquet", max_files_per_trigger=1)
    got = SJ.batch_features_stream(spark, stream, os.path.join(folder, "out")).toPandas()
    assert got["batch_id"].nunique() == 3
    for (_, _), g in got.groupby(["batch_id", "symbol"]):
        g = g.sort_values(["ts", "partition", "offset"])
        first = g.iloc[0]
        # the first record of a symbol in a batch has no earlier rows in that batch
        assert pd.isna(first["Momentum_5"])
        assert (pd.isna(first["price"]) and pd.isna(first["SMA_5"])) or first["SMA_5"] == first["price"]


def test_batch_latest_scores_the_newest_record(spark):
    rows = make_feed()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_files(spark, rows, os.path.join(folder, "in"), 3)
    stream = SJ.feed_stream(spark, os.path.join(folder, "in"), file_glob="feed-*.parquet", max_files_per_trigger=1)
    got = SJ.batch_latest_stream(spark, stream, MODEL, os.path.join(folder, "out")).toPandas()
    feats = SJ.batch_features_stream(
        spark, SJ.feed_stream(spark, os.path.join(folder, "in"), file_glob="feed-*.parquet", max_files_per_trigger=1),
        os.path.join(folder, "out2")).toPandas()
    assert len(got) == feats.groupby(["batch_id", "symbol"]).ngroups
    for r in got.itertuples(index=False):
        g = feats[(feats["batch_id"] == r.batch_id) & (feats["symbol"] == r.symbol)]
        assert r.offset == g.sort_values(["ts", "partition", "offset"]).iloc[-1]["offset"]


def feed_pieces(spark, small, order):
    """The feed table in 8 files, oldest or newest offsets first, as a stream takes them one by one."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = spark.read.parquet(f"{small}/quote_feed.parquet")
    for at in range(8):
        piece = feed.where(F.floor(F.col("offset") / 60) % 8 == at).coalesce(1)
        path = os.path.join(folder, "parts", str(at))
        piece.write.parquet(path)
        name = next(n for n in os.listdir(path) if n.endswith(".parquet"))
        os.makedirs(os.path.join(folder, "in"), exist_ok=True)
        target = os.path.join(folder, "in", f"feed-{at}.parquet")
        os.link(os.path.join(path, name), target)
        age = at if order == "oldest" else 8 - at
        os.utime(target, (1_700_000_000 + age, 1_700_000_000 + age))
    return folder


@pytest.mark.parametrize("order", ["oldest", "newest"])
def test_landing_loses_no_record_however_old(spark, small, order):
    folder = feed_pieces(spark, small, order)
    ids = ["topic", "partition", "offset"]
    unique = spark.read.parquet(f"{small}/quote_feed.parquet").select(ids).distinct().count()
    out = os.path.join(folder, "out")
    for _ in range(2):  # the second run finds nothing new
        stream = SJ.feed_stream(spark, os.path.join(folder, "in"), max_files_per_trigger=1)
        landed = SJ.land_stream(spark, stream, out)
    dead = spark.read.parquet(f"{out}/quarantine")
    assert landed.count() + dead.count() == unique
    assert landed.select(ids).union(dead.select(ids)).distinct().count() == unique


def test_feed_table_of_part_files(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = spark.read.parquet(f"{small}/quote_feed.parquet")
    feed.repartition(4).write.parquet(f"{folder}/quote_feed.parquet")
    landed = SJ.land_quote_feed(spark, folder)
    assert landed.count() == SJ.land_quote_feed(spark, small).count() > 0


def test_job_that_keeps_running(spark, small):
    folder = feed_pieces(spark, small, "oldest")
    source, out = os.path.join(folder, "live"), os.path.join(folder, "out")
    os.makedirs(source)
    query = SJ.land_stream(spark, SJ.feed_stream(spark, source), out, trigger={"processingTime": "0 seconds"})
    try:
        for at in (0, 1):
            os.link(os.path.join(folder, "in", f"feed-{at}.parquet"), os.path.join(source, f"feed-{at}.parquet"))
            query.processAllAvailable()
            batches = [n for n in os.listdir(f"{out}/landed") if n.startswith("batch_id=")]
            assert len(batches) == at + 1
    finally:
        query.stop()


def test_late_records_read_their_days_only(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("t", 0, i, start + dt.timedelta(hours=3 * i), s, None, 1.0, 1.0) for i in range(400) for s in ("often", "other")]
    rows += [("t", 1, i, start + dt.timedelta(days=5 * i), "seldom", None, 1.0, 1.0) for i in range(10)]
    stored = spark.createDataFrame(rows, SJ.SERIES_SCHEMA.removesuffix(", day date, batch_id bigint")).withColumns({"day": utc_day("arrived"), "batch_id": F.lit(1).cast("bigint")})
    SJ._write_parts(stored, f"{folder}/series", "day", "batch_id")

    def read(symbol):
        late = spark.createDataFrame([(symbol, (start + dt.timedelta(days=45), 0, 0))], "symbol string, _first struct<arrived: timestamp, partition: int, offset: bigint>")
        return SJ.since_late_records(lambda day: SJ.series_days(spark, f"{folder}/series", 2, day), late)

    often = read("often")
    days = sorted({name.split("day=")[1][:10] for name in often.inputFiles()})
    assert days[0] == "2024-02-11" and days[-1] == "2024-02-19"  # four days before, as two hold too few rows
    assert often.where(F.col("arrived") < F.lit(start + dt.timedelta(days=45))).count() >= SJ.TAIL
    assert read("seldom").count() == 10  # all it has
    assert SJ.series_days(spark, f"{folder}/series", 1).count() == 0  # a batch that runs again does not see its own rows


def test_known_records_are_read_by_range(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ids = spark.createDataFrame([("t", o, p, o // SJ.OFFSET_RANGE, 1) for p in (0, 1) for o in (5, 2_000_005)], "topic string, offset bigint, partition int, range bigint, batch_id bigint")
    SJ._write_parts(ids, f"{folder}/known", "partition", "range", "batch_id")
    batch = spark.createDataFrame([("t", 0, 2_000_005), ("t", 0, 2_000_006), ("t", 0, 2_000_006)], "topic string, partition int, offset bigint")
    fresh = SJ.new_records(batch, 2, f"{folder}/known")
    assert [r.offset for r in fresh.collect()] == [2_000_006]
    assert all("partition=0/range=2/" in name for name in fresh.inputFiles()) and fresh.inputFiles()
    assert SJ.new_records(batch, 1, f"{folder}/known").count() == 2


def test_replay_goes_on_after_a_stop(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = dt.datetime(2024, 1, 1)
    # made-up daily quotes, one of them repeated
    quotes = [(s, day + dt.timedelta(days=i), 100.0 + (i * k) % 7, *[1.0] * 4, 0.1) for k, s in ((3, "AAA"), (5, "BBB")) for i in range(12)]
    live = spark.createDataFrame([*quotes, quotes[3]], "Symbol string, Date timestamp, Price double, Open double, High double, Low double, Volume double, Change_Pct double")
    records, topic = RE.messages(live), f"{out}/topic"
    RE.open_topic(spark, topic)
    for first, last in ((0, 6), (6, 99)):  # the second query finds the first one's checkpoint
        query = RE.start_scoring(spark, topic, MODEL, out)
        try:
            RE.send(records.where(F.col("offset").between(first, last - 1)), topic)
        finally:
            RE.stop_scoring(query)
    found = RE.predictions(spark, out).toPandas()
    whole = live_scores(MODEL, live).select("Symbol", F.date_format("Date", "yyyy-MM-dd HH:mm:ss").alias("Date"), "probability_1").toPandas()
    key = ["Symbol", "Date", "probability_1"]
    assert len(found) == 25
    pd.testing.assert_frame_equal(found[key].sort_values(key).reset_index(drop=True), whole.sort_values(key).reset_index(drop=True), rtol=1e-12)


def test_each_record_is_decoded_once(spark, monkeypatch):
    decoded, plain = spark.sparkContext.accumulator(0), CD.decode_all

    def count(price):
        decoded.add(1)
        return price

    counted = F.udf(count, "double").asNondeterministic()
    monkeypatch.setattr(CD, "decode_all", lambda records: plain(records).withColumn("price", counted("price")))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_files(spark, make_feed(), os.path.join(folder, "in"), 1)
    stream = SJ.feed_stream(spark, os.path.join(folder, "in"), file_glob="feed-*.parquet")
    assert SJ.batch_features_stream(spark, stream, os.path.join(folder, "out")).count() == 120
    assert decoded.value == len(make_feed())
    known = os.path.join(folder, "out", "_checkpoint-records")
    files = [path for path, _, names in os.walk(known) for n in names if n.endswith(".parquet")]
    assert len(files) == len(set(files)) == 2  # one for each topic partition, not one for each task


def test_output_of_one_batch_is_read_as_it_is(spark):
    out = score(spark, make_feed(), 1)
    one = SJ.read_newest(spark, f"{out}/predictions", SJ.PREDICTIONS_SCHEMA)
    assert one.count() == 120 and "Exchange" not in one._jdf.queryExecution().toString()
    out = score(spark, make_feed()[::-1], 3)  # later batches compute earlier records again
    assert spark.read.parquet(f"{out}/predictions").count() > 120
    assert SJ.read_newest(spark, f"{out}/predictions", SJ.PREDICTIONS_SCHEMA).count() == 120


def test_copies_of_records_are_found_by_one_sort(spark):
    rows = [("quotes", p, o, f"text {p} {o}") for p in range(3) for o in range(40)]
    records = spark.createDataFrame(rows + rows[:50], "topic string, partition int, offset bigint, value string").repartition(5)
    found = CD.unique_records(records)
    assert sorted(tuple(r) for r in found.collect()) == rows
    assert "Aggregate" not in found._jdf.queryExecution().sparkPlan().toString()  # it would sort the rows of each task before they are brought together


def test_only_late_records_change_earlier_windows(spark):
    good = spark.createDataFrame([("q", 0, i, dt.datetime(2024, 1, 1, 10, i), "A", None, float(i), 1.0, i > 5) for i in range(9)],
                                 "topic string, partition int, offset bigint, arrived timestamp, symbol string, ts timestamp, "
                                 "price double, volume double, _new boolean")
    in_order, late = (SJ._features(good, SJ.carried_columns, late) for late in (False, True))
    assert "max(_new" not in in_order._jdf.queryExecution().toString()
    assert sorted(in_order.collect()) == sorted(late.collect()) and in_order.count() == 3


def test_batch_latest_scores_no_older_record(spark, monkeypatch):
    given, plain = [], SJ.scored

    def count(session, feats, model):
        given.append((feats.count(), feats.select("symbol").distinct().count()))
        return plain(session, feats, model)

    monkeypatch.setattr(SJ, "scored", count)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_files(spark, make_feed(), os.path.join(folder, "in"), 1)
    stream = SJ.feed_stream(spark, os.path.join(folder, "in"), file_glob="feed-*.parquet")
    got = SJ.batch_latest_stream(spark, stream, MODEL, os.path.join(folder, "out"))
    assert given == [(got.count(), got.count())]


def test_whole_messages_are_told_by_their_only_brace(spark):
    # texts made up for the test
    texts = {'{"a": 1}': True, '{"a": 1} \n': True, '{"a": {"b": 1}}': True, '{"a": "}"}': True, '{"a": "é"}': True,
             '{"a": 1}{"b": 2}': False, '{"a": 1} x}': False, '{"a": 1': False, "": False}
    df = spark.createDataFrame(list(texts.items()), "text string, whole boolean")
    checked = df.select("text", "whole", CD.whole_text(F.col("text")).alias("found"))
    assert [r for r in checked.collect() if r["whole"] != r["found"]] == []
    assert "EndsWith(text" in checked._jdf.queryExecution().toString()


def test_stream_decoding_parses_once_in_plain_projections(spark):
    # messages made up for the test
    values = ['{"Symbol": "A", "Date": "2024-01-02 10:00:00", "Price": 1.5, "Vol": "2K"}', '{"Symbol": "A", "Date": "2024-01-02"}',
              '{"Symbol": "A", "Date": "2024-01-02 10:00"}', '{"Symbol": 5, "Date": "2024-01-02", "Price": "x"}', '{"a": 1} x}', "no", None]
    records = spark.createDataFrame([(b"K", v and v.encode(), "quotes", 0, i, dt.datetime(2024, 1, 2), 0) for i, v in enumerate(values)], CD.FEED_SCHEMA)
    plain, filtered = CD.decode_all(records), CD.decode_all(records, filtered=True)
    assert sorted(plain.collect(), key=lambda r: r["offset"]) == sorted(filtered.collect(), key=lambda r: r["offset"])
    assert [r["reason"] for r in plain.orderBy("offset").collect()] == [None, None, "no_time", None, "not_json", "not_json", "null_value"]
    plan = plain._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and plan.count("from_json(StructField(Symbol,StringType") == 1


def test_latest_predictions_come_from_those_written(spark):
    out = score(spark, make_feed(), 2, keep_latest=True)
    written = spark.read.parquet(f"{out}/predictions")
    newest = SJ.latest_per_key(written, ["symbol"], ["ts", "partition", "offset", "batch_id"])
    latest = SJ.Versions(spark, f"{out}/latest").latest()
    assert sorted(newest.select(latest.columns).collect()) == sorted(latest.collect()) and latest.count() > 1
