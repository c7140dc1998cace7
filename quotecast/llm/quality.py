"""Scores documents for quality with learned embeddings of words and parts of words.

Every word and every three-character part of a word has a bucket, and every bucket a
learned vector.  A document is the mean of its vectors; a softmax layer turns that
into the probability of label 1.  Vectors and layer are fitted together by
stochastic gradient descent on a random sample of about ``fit_rows`` labelled rows.

For scoring, layer and vectors are multiplied into one number for each bucket.
A word that repeats the one before it goes to a bucket of its own.  Null and empty texts have the score that no evidence gives; without labels, every
score is 0.5.  Case, punctuation and symbols count, as they mark poor texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.arrow import add_columns
from quotecast.llm.bpe import code_points
from quotecast.llm.tables import documents, held_out
from quotecast.llm.words import SPACES, Words, byte_values, randoms

FIT_ROWS = 4_000
BUCKETS = 1 << 17
SIZE = 8
EPOCHS = 8
RATE = 4.0
GOOD = 0.7
#: Characters in a part of a word.
PART = 3


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and parts of words, by text, and how many each text has."""
    values = byte_values(SPACES)
    words = Words(texts, values)
    points, begin = code_points(words.data)
    points = np.where(values[words.data[begin]] != 0, points, 0).astype(np.uint64)  # separators are alike
    shift = np.uint64(65 - BUCKETS.bit_length())
    n = max(0, len(points) - PART + 1)
    factors = randoms(PART + 1, seed=7)
    # a part may begin or end with a separator, which marks the word's edge
    inner = np.flatnonzero(points[1 : n + 1])
    with np.errstate(over="ignore"):
        parts = sum(points[inner + i] * factors[i] for i in range(PART)) * factors[PART]
    row_points = np.searchsorted(begin, words.rows)
    rows = np.concatenate([np.repeat(np.arange(len(texts)), words.counts), np.searchsorted(row_points, inner, side="right") - 1])
    crosses = np.append(np.zeros(len(words), bool), np.searchsorted(row_points, inner + PART - 1, side="right") - 1 != rows[len(words) :])
    named = words.hashes.copy()
    named[1:][words.hashes[1:] == words.hashes[:-1]] = 0
    found = np.append(named >> shift, parts >> shift).astype(np.int32)[~crosses]
    rows = rows[~crosses]
    return found[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=len(texts))


def _train(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """By bucket, the vectors' effect on the odds of label 1; the last value is the effect of no evidence."""
    random = np.random.default_rng(0)
    vectors = random.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE))
    layer, bias = np.zeros((SIZE, 2)), np.zeros(2)
    steps, done = EPOCHS * len(rows), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(rows)):
            used, weights, label = rows[i]
            rate = RATE * (1 - done / steps)
            mean = weights @ vectors[used]
            odds = np.exp(mean @ layer + bias)
            error = odds / odds.sum()
            error[label] -= 1
            pull = layer @ error
            layer -= 0.1 * rate * np.outer(mean, error)
            bias -= 0.01 * rate * error
            vectors[used] -= rate * np.outer(weights, pull)
            done += 1
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0])


def fit(labelled: DataFrame) -> np.ndarray:
    """Bucket effects learned from a bounded table of ``text`` and ``quality`` (0 or 1)."""

    def features(part: pa.RecordBatch) -> list[pa.Array]:
        found, counts = buckets(part.column(0))
        split = [np.unique(row, return_counts=True) for row in np.split(found, np.cumsum(counts)[:-1])]
        weights = [n / max(1, n.sum()) for _, n in split]
        return [pa.array([used for used, _ in split], pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float32()))]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches]
        rows = sorted((row for batch in columns for row in zip(*batch, strict=True)), key=lambda row: row[:2])
        if rows:
            effects = _train([(used, weights, label) for _, label, used, weights in rows])
            yield pa.RecordBatch.from_arrays([pa.array([effects], pa.list_(pa.float64()))], names=["effects"])

    rows = labelled.select("text", F.xxhash64("text").alias("order"), F.col("quality").cast("int"))
    hashed = add_columns(rows, features, "used array<int>, weights array<float>").drop("text")
    fitted = hashed.repartition(1).mapInArrow(train, "effects array<double>").collect()
    return np.array(fitted[0]["effects"]) if fitted else np.zeros(BUCKETS + 1)


def sample_labels(labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """A random part of ``labels`` with about ``fit_rows`` rows at most, the same at every run."""
    share = min(1.0, fit_rows / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)


def score(docs: DataFrame, effects: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(effects)

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        found, counts = buckets(part.column(part.schema.get_field_index("text")))
        sums = np.append(0, np.cumsum(shared.value[found]))
        ends = np.cumsum(counts)
        mean = (sums[ends] - sums[ends - counts]) / np.maximum(counts, 1)
        return [pa.array(1 / (1 + np.exp(-(mean + shared.value[-1]))))]

    return add_columns(docs, compute, "score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, by a model that learns from labels of those not held out."""
    docs = documents(spark, folder, "doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").where(~held_out() & F.col("quality").isin(0, 1))
    sample = F.broadcast(sample_labels(labels))  # bounded by the size of the sample
    scored = score(docs, fit(docs.join(sample, "doc_id")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
