"""Finds groups of near-duplicate documents by tensored MinHash banding.

A document is the set of its shingles (runs of ``shingle`` words).  Two collections
of ``TUPLES`` short MinHash tuples each are made; a table key joins one tuple of the
first with one of the second, so 2 x 19 tuples serve 361 tables.  Texts that
share a key are candidates; whether they are linked is decided on their full sets.

Steps after hashing, each over what the step before it left:

* equal sets become one class;
* a tuple that no other class has cannot be part of a shared key, so only classes
  with shared tuples on both sides make table keys;
* classes that share a key are compared by their sketches, a byte of each MinHash, so that
  pages which only have a template in common part here;
* classes of similar sketches, directly or through others, form a cluster, and only
  clusters' texts are read again.  A cluster of many words is cut into blocks, and each
  pair of blocks is compared on its own, so its size bounds no task;
* links within a pair of blocks come out as a spanning forest, never as all pairs.

Two sets of similarity 0.8 share no key, or have sketches that differ too much, with a
probability of about 1 in 10,000.

Null and empty texts have no shingles and are linked with nothing; a text of fewer
words than a shingle is one shingle.  Rows may repeat.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.arrow import add_columns, boxed
from quotecast.llm.graph import components
from quotecast.llm.tables import documents, row_key, written
from quotecast.llm.words import SPACES, Words, byte_values, mix, randoms

TUPLES = 19
ROWS = 4
#: Classes under one tuple or key that a task compares at a time.
HELD = 20_000
#: Shingles in one block of a cluster, about.
BLOCK = 500_000
#: A word is a run of anything but ASCII white space; A-Z count as a-z.
TABLE = byte_values(SPACES, fold_case=True)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes."""
    words = Words(texts, TABLE)
    hashes, _ = words.runs(size)
    for first, last in itertools.pairwise(words.splits.tolist()):
        if last - first >= size:
            yield np.unique(hashes[first : last - size + 1])
        elif last > first:
            lone = words.hashes[first:last] * randoms(last - first, seed=11)
            yield mix(lone.sum(keepdims=True, dtype=np.uint64) + np.uint64(last - first))
        else:
            yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """``2 * TUPLES`` hashes, each of the least of ``ROWS`` random orders of the set, and a sketch: a byte of each least one.

    The first half of the tuples is one collection, the rest the other.
    """
    factors, least = randoms(2 * TUPLES * ROWS, seed=13), np.full(2 * TUPLES * ROWS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (factors[:, None] * shingles[None, at : at + 4096]).min(axis=1))
    rows = least.reshape(2 * TUPLES, ROWS) * randoms(ROWS, seed=17)
    return mix(rows.sum(axis=1, dtype=np.uint64) + np.arange(2 * TUPLES, dtype=np.uint64)), mix(least).astype(np.uint8).tobytes()


def similar(sizes: np.ndarray, sketches: np.ndarray, x: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``others`` can be linked with ``x``, by the sizes of their sets and by their sketches.

    The equal bytes of two sketches may fall four standard deviations short of what ``percent`` leads to expect.
    """
    share, n = percent / 100, sketches.shape[1]
    least = n * share - 4 * (n * share * (1 - share)) ** 0.5
    fits = 100 * np.minimum(sizes[others], sizes[x]) >= percent * np.maximum(sizes[others], sizes[x])
    fits[fits] = np.count_nonzero(sketches[others[fits]] == sketches[x], axis=1) >= least
    return fits


def _signed(values: np.ndarray | list[np.ndarray]) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def sign(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` with the size of each text's set (``n_shingles``), its hash (``node``, null if empty), its ``tuples`` and ``sketch``."""

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        sets = list(shingle_sets(part.column(part.schema.get_field_index("text")), shingle))
        nodes = _signed([mix(s * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets])
        tuples, sketches = zip(*(signature(s) if len(s) else (None, None) for s in sets), strict=True)
        tuples = pa.array([t if t is None else t.view(np.int64) for t in tuples], pa.list_(pa.int64()))
        return [pa.array([len(s) for s in sets], pa.int64()), nodes, tuples, pa.array(sketches, pa.binary())]

    signed = add_columns(docs, compute, "n_shingles bigint, node bigint, tuples array<bigint>, sketch binary")
    return signed.withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node")))


def units(batches: Iterator[pa.RecordBatch], most: int | None = None) -> Iterator[tuple[bool, list[tuple]]]:
    """The rows of each unit, whose number is their first column and which come one after another.

    A unit of over ``most`` rows comes in parts; the flag tells whether a part goes on with the unit before it.
    """
    unit, held, goes_on = None, [], False
    for batch in batches:
        for of, *row in zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns), strict=True):
            if held and (of != unit or len(held) == most):
                yield goes_on, held
                held, goes_on = [], of == unit
            elif of != unit:
                goes_on = False
            unit = of
            held.append(tuple(row))
    if held:
        yield goes_on, held


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def alike(nodes: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, seconds: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Edges that connect all texts of one first tuple which share a second one too and have similar sketches."""
    at, names = np.repeat(np.arange(len(nodes)), [len(s) for s in seconds]), np.concatenate(seconds)
    order, root = np.argsort(names, kind="stable"), np.arange(len(nodes))
    for left in np.split(at[order], np.flatnonzero(np.diff(names[order])) + 1):
        while len(left) > 1:
            x, left = left[0], left[1:]
            others = left[root[left] != root[x]]
            if not len(others):
                break  # all that are left are connected with x
            near = others[similar(sizes, sketches, x, others, percent)]
            roots, first = np.unique(root[near], return_index=True)
            root[np.isin(root, roots)] = root[x]
            for y in near[first].tolist():
                yield int(nodes[x]), int(nodes[y])


def candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all classes (``node``, ``n_shingles``, ``tuples``, ``sketch``) which share a table key and can be linked."""
    each = classes.select("node", F.posexplode("tuples").alias("i", "hash"))
    shared = each.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    left = each.join(shared, "hash").groupBy("node").agg(
        F.collect_list(F.when(F.col("i") < TUPLES, F.struct("hash", "n"))).alias("first"),
        F.collect_list(F.when(F.col("i") >= TUPLES, F.col("hash"))).alias("second"),
    )
    keyed = classes.select("node", "n_shingles", "sketch").join(left.where("size(second) > 0"), "node")
    keyed = keyed.select("node", "n_shingles", "sketch", F.explode("first").alias("one"), "second")
    # texts come together by one tuple, or by whole keys where very many have it
    crowded = F.col("one.n") > HELD
    keyed = keyed.withColumn("second", F.explode(F.when(crowded, F.transform("second", lambda two: F.array(two))).otherwise(F.array("second"))))
    keyed = keyed.select(F.xxhash64("one.hash", F.when(crowded, F.col("second")[0])).alias("unit"), "node", "n_shingles", "sketch", "second")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        for goes_on, rows in units(batches, HELD):
            nodes, sizes, sketches, seconds = zip(*rows, strict=True)
            if goes_on or len(rows) == HELD:  # too many texts of one key to compare: they are one cluster
                first = first if goes_on else nodes[0]
                yield _edges([(int(first), int(node)) for node in nodes])
            elif len(rows) > 1:
                sketches = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(rows), -1)
                yield _edges(list(alike(np.array(nodes), np.array(sizes), sketches, list(seconds), percent)))

    return keyed.repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, "a bigint, b bigint").distinct()


def forest(nodes: np.ndarray, sketches: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among some texts: each is compared with those not reached yet."""
    sizes = np.array([len(s) for s in sets])
    names, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sets, marked = np.split(numbers, np.cumsum(sizes)[:-1]), np.zeros(len(names), bool)
    left = np.arange(len(nodes))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = similar(sizes, sketches, x, left, percent)
            marked[sets[x]] = True
            for i in np.flatnonzero(near).tolist():
                y = left[i]
                both = int(np.count_nonzero(marked[sets[y]]))
                if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                    reached.append(y)
                    yield int(nodes[x]), int(nodes[y])
                else:
                    near[i] = False
            marked[sets[x]] = False
            left = left[~near]


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each unit, whose rows come one after another."""
    for _, rows in units(batches):
        if len(rows) > 1:
            nodes, sketches, sets = zip(*rows, strict=True)
            sketches = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(rows), -1)
            yield _edges(list(forest(np.array(nodes), sketches, [np.frombuffer(s, np.uint64) for s in sets], percent)))


def links(docs: DataFrame, classes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` between classes of at least ``percent`` similarity, enough to connect all that are linked.

    ``docs`` has the texts by ``row``, ``classes`` one such row for each ``node``.
    """
    clusters = components(written(candidates(classes, percent), "candidates"))
    members = classes.select("node", "row", "n_shingles", "sketch").join(clusters, "node")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("n_blocks"))
    members = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([s.tobytes() for s in shingle_sets(part.column(part.schema.get_field_index("text")), shingle)], pa.binary())]

    read = docs.select("row", "text").join(members, "row").dropDuplicates(["node"])
    sets = add_columns(read, compute, "shingles binary").drop("text")
    # a cluster of one block is one unit; else there is a unit for every two blocks
    others = F.filter(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda b: (b != F.col("block")) | (F.col("n_blocks") == 1))
    pairs = sets.withColumn("other", F.explode(others))
    pairs = pairs.withColumn("unit", F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")))
    dealt = pairs.select("unit", "node", "sketch", "shingles").repartition("unit").sortWithinPartitions("unit")
    return dealt.mapInArrow(lambda batches: _compare(batches, percent), "a bigint, b bigint")


def group(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs``, its ``doc_id``, ``row`` key, ``n_shingles``, and ``label``, which exactly the rows of its group share.

    Two texts are linked if they have ``percent`` of their shingles in common; groups are the connected texts.
    """
    docs = docs.select("doc_id", "text", row_key().alias("row"))
    signed = written(sign(docs, shingle).drop("text"), "signatures")
    classes = signed.where("node is not null").groupBy("node").agg(
        F.min("row").alias("row"), *[F.first(c).alias(c) for c in ("n_shingles", "tuples", "sketch")],
    )
    linked = written(links(docs, written(classes, "classes"), shingle, percent), "links")
    found = signed.join(components(linked), "node", "left")
    return found.select("doc_id", "row", "n_shingles", F.coalesce("root", "node", F.xxhash64(F.lit("no words"), "row")).alias("label"))


def keep_one(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that of the smallest ``doc_id``; all rows without words stay."""
    worded = F.coalesce(F.col("text").rlike(r"[^\t-\r ]"), F.lit(False))
    texts = docs.where(worded)
    first = group(texts, shingle, percent).groupBy("label").agg(F.min(F.struct("doc_id", "row")).alias("first")).select(F.col("first.row").alias("key"))
    kept = boxed(texts, row_key().alias("key")).join(first, "key", "left_semi").dropDuplicates(["key"])
    return kept.select("row.*").union(docs.where(~worded))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the size of its set of four-word shingles and the first document of its group."""
    found = written(group(documents(spark, folder, "doc_id", "text"), shingle=4), "groups")
    first = found.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return found.join(first, "label").select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
