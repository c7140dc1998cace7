"""Removes passages that an earlier document, or an earlier place of the same one, already has.

A window is a run of ``WINDOW`` words.  Each window has a mark, the least hash of the
short runs in it, so equal windows have equal marks.  The steps:

* marks are counted; only texts with a mark that recurs are read again;
* their windows of such marks are cut out as phrases, one for each stretch of windows
  with the same mark, and equal phrases are aggregated to their first place;
* phrases are dealt out by mark.  Each task turns those that share windows into
  Aho-Corasick automata of bounded size, whose patterns are the recurring windows
  with their first place, and runs the first copy of each phrase through them; later
  copies of a whole phrase are found by a join on its hash;
* words covered by a window that also starts earlier are removed.

Windows with a very common mark are phrases of their own, each under its own key, so
what a passage shared by many documents sends to one task is a few aggregated rows.

Null and empty texts have no words.  Whole copies of a row with the same ``doc_id`` are
the same document and leave each other alone; rows without ``doc_id`` come first, and ids
that are text go in code-point order.  Long texts are handled whole, one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.arrow import add_columns, chunks, column, without
from quotecast.llm.tables import documents, row_key, written
from quotecast.llm.words import SPACES, Words, byte_values, run_hashes

WINDOW = 20
#: Words in the runs whose hashes are marks; a window holds ``REACH`` of them.
RUN = 6
REACH = WINDOW - RUN + 1
#: Occurrences from which the windows of a mark are dealt out one by one.
COMMON = 10_000
#: Words of the phrases that one automaton is made for, about.
SHARD_WORDS = 30_000
#: Compressed text that a task unpacks at a time.
PACKED_BYTES = 400_000
TABLE = byte_values(SPACES)


def _sliding(values: np.ndarray, width: int, choose: Callable) -> np.ndarray:
    """``choose`` (minimum or maximum) over each ``width`` neighbouring values."""
    size = 1
    while size < width and len(values):
        step = min(size, width - size)
        values = choose(values[:-step], values[step:])
        size += step
    return values


def window_marks(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The mark of each window, by first word, or 0 where a window leaves its text; and the hashes of all short runs."""
    runs = run_hashes(words.hashes, RUN)
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64), runs
    return np.where(words.runs(WINDOW)[1], _sliding(runs, REACH, np.minimum), np.uint64(0)), runs


def pack(docs: DataFrame) -> DataFrame:
    """``docs`` with ``packed`` for ``text``: texts are shuffled by row twice, and compressed take a third of the space."""

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        press = zstandard.ZstdCompressor().compress
        texts = part.column(part.schema.get_field_index("text")).cast(pa.binary())
        return [pa.array([None if t is None else press(t) for t in texts.to_pylist()], pa.binary())]

    return add_columns(docs, compute, "packed binary").drop("text")


def _unpack(part: pa.RecordBatch) -> pa.Array:
    release = zstandard.ZstdDecompressor().decompress
    packed = part.column(part.schema.get_field_index("packed")).to_pylist()
    return pa.array([None if t is None else release(t) for t in packed], pa.binary())


def _marks(part: pa.RecordBatch) -> list[pa.Array]:
    words = Words(part.column(part.schema.get_field_index("text")), TABLE)
    marks, runs = window_marks(words)
    edge = np.zeros(REACH - 1, np.uint64)
    # a run is chosen if it is the mark of any window around it
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, marks, edge]), REACH, np.maximum) == runs) if len(marks) else np.zeros(0, int)
    # a text that repeats a mark more often gives it twice, which is enough to see that it recurs
    found = [np.unique(runs[row], return_counts=True) for row in np.split(chosen, np.searchsorted(chosen, words.splits[1:-1]))]
    return [pa.array([np.repeat(marks, np.minimum(n, 2)).view(np.int64) for marks, n in found], pa.list_(pa.int64()))]


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``packed``, ``row``, ``place``, ``recurring`` and ``common``: the phrases of recurring marks."""
    for batch in batches:
        for part in chunks(batch, "packed", PACKED_BYTES):
            words = Words(_unpack(part), TABLE)
            marks, _ = window_marks(words)
            recurring, common = (np.unique(part.column(i).flatten().to_numpy().view(np.uint64)) for i in (3, 4))
            wanted = np.isin(marks, recurring) & (marks != 0)
            opens = wanted & ~np.append(False, wanted[:-1])
            opens[1:] |= wanted[1:] & (marks[1:] != marks[:-1])
            single = np.isin(marks, common)
            opens |= single & wanted
            first = np.flatnonzero(opens)
            closes = np.flatnonzero(wanted & np.append(~wanted[1:] | opens[1:], [True] * len(wanted[:1])))
            key = np.where(single[first], run_hashes(words.hashes, WINDOW)[first], marks[first])
            row = np.searchsorted(words.splits, first, side="right") - 1
            data, phrases = words.data.tobytes(), []
            for a, b in zip(first.tolist(), closes.tolist(), strict=True):
                phrases.append(b" ".join(data[words.begin[a] : words.end[b + WINDOW - 1]].split()))
            columns = [part.column(1).take(pa.array(row)), part.column(2).take(pa.array(row)), pa.array(first - words.splits[row]), pa.array(closes - first + 1), pa.array(key.view(np.int64)), pa.array(phrases, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "place", "start", "windows", "mark", "phrase"])


def _locate(held: list[tuple]) -> Iterator[tuple[int, int, int]]:
    """Where windows of the phrases ``held`` also start earlier: row, first word and number of words.

    ``held`` has each phrase with its first place, as document, first word and row.
    """
    held = sorted(held)
    numbers: dict[bytes, int] = {}
    texts = [tuple([numbers.setdefault(word, len(numbers)) for word in phrase.split(b" ")]) for *_, phrase in held]
    automaton, seen = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE), {}
    rank = 0
    for text in texts:  # in the order of their places, which makes the first one seen the earliest
        for i in range(len(text) - WINDOW + 1):
            window = text[i : i + WINDOW]
            if window in seen:
                automaton.add_word(window, seen[window])
            else:
                seen[window] = rank
            rank += 1
    if not len(automaton):
        return
    automaton.make_automaton()
    rank = 0
    for (place, start, row, _), text in zip(held, texts, strict=True):
        for end, earliest in automaton.iter(text):
            if earliest < rank + end - WINDOW + 1:
                yield row, start + end - WINDOW + 1, WINDOW
        rank += len(text) - WINDOW + 1


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs phrases, sorted by mark, through automata made for whole marks."""
    mark, held, size = None, [], 0

    def located() -> pa.RecordBatch:
        columns = zip(*found, strict=True) if (found := list(_locate(held))) else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row", "start", "words"])

    for batch in batches:
        for of, *phrase in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
            if of != mark and size > SHARD_WORDS:
                yield located()
                held, size = [], 0
            mark = of
            held.append(tuple(phrase))
            size += phrase[-1].count(b" ") + 1
    if held:
        yield located()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``row`` and ``spans`` (first word, number of words) of what an earlier place already has.

    ``docs`` has ``row``, ``place`` (the documents' order) and ``text``.
    """
    marks = add_columns(docs, _marks, "marks array<bigint>").select("row", F.explode("marks").alias("mark"))
    recurring = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    found = marks.join(recurring, "mark").groupBy("row").agg(
        F.collect_set("mark").alias("recurring"), F.collect_set(F.when(F.col("n") > COMMON, F.col("mark"))).alias("common"),
    )
    cut = pack(docs).join(found, "row").select("packed", "row", "place", "recurring", "common")
    phrases = written(cut.mapInArrow(_phrases, f"row bigint, place {docs.schema['place'].dataType.simpleString()}, start bigint, windows bigint, mark bigint, phrase binary"), "phrases")
    phrases = phrases.withColumn("hash", F.xxhash64("phrase"))
    by_text = phrases.groupBy("mark", "hash")
    firsts = by_text.agg(F.min(F.struct("place", "start")).alias("first"))
    later = phrases.join(firsts, ["mark", "hash"]).where(F.struct("place", "start") > F.col("first"))
    texts = by_text.agg(F.min(F.struct("place", "start", "row")).alias("at"), F.first("phrase").alias("phrase"))
    dealt = texts.select("mark", "at.place", "at.start", "at.row", "phrase").repartition("mark").sortWithinPartitions("mark")
    earlier = dealt.mapInArrow(_shards, "row bigint, start bigint, words bigint")
    spans = later.select("row", "start", (F.col("windows") + WINDOW - 1).alias("words")).union(earlier)
    return spans.groupBy("row").agg(F.collect_set(F.struct("start", "words")).alias("spans"))


def _remove(part: pa.RecordBatch, single_spaces: bool) -> list[pa.Array]:
    words = Words(_unpack(part), TABLE)
    edge = np.zeros(len(words) + 1, np.int64)
    for first, spans in zip(words.splits.tolist(), part.column(part.schema.get_field_index("_spans")).to_pylist(), strict=False):
        for span in spans or ():
            edge[first + span["start"]] += 1
            edge[first + span["start"] + span["words"]] -= 1
    gone = np.cumsum(edge)[:-1] > 0
    begin, end, n = words.begin, words.end, len(words.data)
    steps = np.zeros(n + 1, np.int64)
    data = np.append(words.data, np.uint8(0))
    if single_spaces:  # kept words, each but a text's last with the byte after it
        kept = np.flatnonzero(~gone)
        last = np.append(np.diff(np.searchsorted(words.splits, kept, side="right")) != 0, True)[: len(kept)]
        data[end[kept[~last]]] = ord(" ")
        np.add.at(steps, begin[kept], 1)
        np.add.at(steps, end[kept] + ~last, -1)
    else:
        steps[0] = 1
        np.add.at(steps, begin[gone], -1)
        np.add.at(steps, end[gone], 1)
    stays = np.cumsum(steps)[:n] > 0
    splits = np.append(0, np.cumsum(stays))[words.rows].astype(np.int32)
    texts = pa.StringArray.from_buffers(part.num_rows, pa.py_buffer(splits), pa.py_buffer(data[:n][stays]))
    removed = np.append(0, np.cumsum(gone))[words.splits]
    return [texts, pa.array(words.counts), pa.array(np.diff(removed))]


def remove_repeats(docs: DataFrame, single_spaces: bool = False) -> DataFrame:
    """``docs`` with ``kept_text`` for ``text``, ``n_words`` and ``n_removed``; ``single_spaces`` puts one blank between kept words.

    Input columns that share a name with a new one are replaced by it.
    """
    kind, least = ("string", "") if docs.schema["doc_id"].dataType.simpleString() == "string" else ("bigint", -(2**63))
    place = F.coalesce(F.col("doc_id").cast(kind), F.lit(least))
    spans = repeated_spans(docs.select("text", row_key().alias("row"), place.alias("place"))).toDF("key", "_spans")
    others = [column(c) for c in without(docs, ["text", "kept_text", "n_words", "n_removed"]).columns]
    marked = pack(docs.select(F.struct(*others).alias("row"), "text", row_key().alias("key"))).join(spans, "key", "left")
    found = add_columns(marked, lambda part: _remove(part, single_spaces), "kept_text string, n_words bigint, n_removed bigint", "packed", PACKED_BYTES)
    return found.select("row.*", "kept_text", "n_words", "n_removed")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, how many repeat an earlier passage, and a digest of the rest."""
    found = remove_repeats(documents(spark, folder, "doc_id", "text"), single_spaces=True)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
