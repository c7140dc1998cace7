"""Predicts the language of documents from the character n-grams of their text.

The model is a sparse multinomial logistic regression on TF-IDF weights of hashed
n-grams.  Document frequencies come from all labelled rows.  The weights are fitted
with the follow-the-regularised-leader rule, whose L1 penalty keeps most of them at
zero, on a random sample of distinct texts.  The sample has about ``fit_rows`` rows
in the mixture of the table, and of each language ``LEAST_ROWS`` at least or all it
has, so every labelled language is learned however rare it is.  A temperature, fitted
on a part of the sample that the weights have not seen, makes the scores
probabilities.

Texts that are null or have no letter are ``und`` with score 0; so are all texts if
no row is labelled.  Repeated rows have equal results.  Long texts are read whole, a strip at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.arrow import add_columns, chunks, utf8
from quotecast.llm.bpe import code_points
from quotecast.llm.tables import documents, held_out
from quotecast.llm.words import randoms

UNDETERMINED = "und"
FIT_ROWS = 4_000
#: Rows that each language has in the sample at least, about, if it has so many distinct texts.
LEAST_ROWS = 100
#: Characters in an n-gram, and the number of features they are hashed to.
ORDERS = (1, 2, 3)
FEATURES = 1 << 15
#: Text whose features are computed at a time, which takes about 60 times as much memory.
SLICE_BYTES = 1 << 18
EPOCHS = 3
#: Learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
#: One row in so many of each language's sample is for the temperature.
CALIBRATE_EVERY = 5


def _features(points: np.ndarray, row_of: np.ndarray) -> np.ndarray:
    """The features that begin at each code point, one for each order, or ``FEATURES`` where the row ends before."""
    points = np.where((points >= ord("A")) & (points <= ord("Z")), points + 32, points).astype(np.uint64)
    features = np.full((len(points), len(ORDERS)), FEATURES, np.int32)
    factors = randoms(max(ORDERS) + 1, seed=5)
    with np.errstate(over="ignore"):
        for column, order in enumerate(ORDERS):
            n = max(0, len(points) - order + 1)
            hashes = sum(points[i : i + n] * factors[i] for i in range(order)) * factors[-1]
            whole = row_of[:n] == row_of[len(points) - n :]
            features[:n, column][whole] = (hashes[whole] >> np.uint64(65 - FEATURES.bit_length())).astype(np.int32)
    return features


def _count(features: np.ndarray) -> np.ndarray:
    return np.bincount(features.reshape(-1), minlength=FEATURES + 1)[:FEATURES]


def gram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's features and how often it has them; A-Z count as a-z.  A long text that comes alone is read in strips."""
    data, rows = utf8(texts)
    if len(texts) == 1 and len(data) > SLICE_BYTES:
        counts, overlap = np.zeros(FEATURES, np.int64), 4 * max(ORDERS)
        cuts = [*range(0, len(data), SLICE_BYTES), len(data)]
        for first, last in itertools.pairwise(cuts):
            while first and data[first] & 0xC0 == 0x80:
                first += 1  # the strip before has the whole character
            points, begin = code_points(data[first : last + overlap])
            own = int(np.searchsorted(begin, last - first))
            counts += _count(_features(points, np.zeros(len(points), np.int8))[:own])
        used = np.flatnonzero(counts)
        yield used, counts[used]
        return
    points, begin = code_points(data)
    splits = np.searchsorted(begin, rows)
    features = _features(points, np.repeat(np.arange(len(texts)), np.diff(splits)))
    for first, last in itertools.pairwise(splits.tolist()):
        counts = _count(features[first:last])
        used = np.flatnonzero(counts)
        yield used, counts[used]


@dataclass
class Model:
    """Weights by feature and language, already divided by the temperature, and the rarity of each feature."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray

    def probabilities(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(_tf_idf(used, counts, self.idf) @ self.weights[used])


def _tf_idf(used: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = (1 + np.log(counts)) * idf[used]
    return x / max(np.sqrt(x @ x), 1e-9)


def _softmax(logits: np.ndarray) -> np.ndarray:
    p = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return p / p.sum(axis=-1, keepdims=True)


def _fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int) -> np.ndarray:
    """Follow the regularised leader: weights follow from summed gradients ``z`` and their squares ``n``."""
    z, n = np.zeros((FEATURES, n_labels)), np.zeros((FEATURES, n_labels))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(EPOCHS):
        for (used, x), label in zip(rows, labels, strict=True):
            w = weights(z[used], n[used])
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            squares = n[used] + gradient**2
            z[used] += gradient - (np.sqrt(squares) - np.sqrt(n[used])) / ALPHA * w
            n[used] = squares
    return weights(z, n)


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits, from 1/100 to 100, that makes the labels likeliest."""
    if not len(labels):
        return 1.0
    tried = np.exp(np.linspace(-np.log(100), np.log(100), 200))
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    """For each feature, in how many rows it occurs; the last value is the number of rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for part in chunks(batch, "text", SLICE_BYTES):
                for used, _ in gram_counts(part.column(0)):
                    total[used] += 1
                total[-1] += part.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["feature", "rows"])

    counted = labelled.select("text").mapInArrow(count, "feature bigint, rows bigint").groupBy("feature").agg(F.sum("rows"))
    frequencies = np.zeros(FEATURES + 1)
    for feature, rows in counted.collect():  # one row for each feature at most
        frequencies[feature] = rows
    return frequencies


def sample_languages(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Distinct rows of ``text`` and ``lang`` with a random ``order``, the same at every run; every language has some."""
    counts = dict(labelled.groupBy("lang").agg(F.approx_count_distinct("text", 0.01)).collect())  # one row for each language
    share = fit_rows / max(1, sum(counts.values()))
    # hashes are spread evenly from -2**63 to 2**63
    last = [(lang, (2 * min(1.0, max(share, LEAST_ROWS / max(1, count))) - 1) * 2.0**63) for lang, count in counts.items()]
    limits = labelled.sparkSession.createDataFrame(last, "lang string, last double")
    ordered = labelled.select("text", "lang", F.xxhash64("text", "lang").alias("order"))
    return ordered.join(F.broadcast(limits), "lang").where("order <= last").select("text", "order", "lang").distinct()


def fit(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """A model of the column ``lang`` from the column ``text``; rows where either is null are passed over."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    frequencies = _document_frequencies(labelled)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1

    def features(part: pa.RecordBatch) -> list[pa.Array]:
        used, counts = zip(*gram_counts(part.column(0)), strict=True)
        return [pa.array(used, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row for batch in batches for row in zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns), strict=True)), key=lambda row: row[:2])
        if not rows:
            return
        languages = sorted({row[1] for row in rows})
        xs = [(row[2], _tf_idf(row[2], row[3], idf)) for row in rows]
        labels = np.array([languages.index(row[1]) for row in rows])
        late = np.zeros(len(rows), bool)
        for i in range(len(languages)):
            late[np.flatnonzero(labels == i)[CALIBRATE_EVERY - 1 :: CALIBRATE_EVERY]] = True
        weights = _fit_weights([x for x, l in zip(xs, late, strict=True) if not l], labels[~late], len(languages))
        logits = np.array([x @ weights[used] for (used, x), l in zip(xs, late, strict=True) if l])
        weights = weights / _temperature(logits, labels[late])
        used = [np.flatnonzero(weights[:, i]) for i in range(len(languages))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(languages), pa.array(used, pa.list_(pa.int32())), pa.array([weights[u, i] for i, u in enumerate(used)], pa.list_(pa.float64()))],
            names=["lang", "features", "weights"],
        )

    # the sample is bounded, so one task can fit it; the driver only gets the weights
    hashed = add_columns(sample_languages(labelled, fit_rows), features, "used array<int>, counts array<int>", limit=SLICE_BYTES).drop("text")
    fitted = hashed.repartition(1).mapInArrow(train, "lang string, features array<int>, weights array<double>").collect()
    weights = np.zeros((FEATURES, len(fitted)))
    for i, row in enumerate(fitted):
        weights[row["features"], i] = row["weights"]
    return Model([row["lang"] for row in fitted], weights, idf)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        known, best, scores = shared.value, [], []
        for used, counts in gram_counts(part.column(part.schema.get_field_index("text"))):
            p = known.probabilities(used, counts) if known.languages else np.zeros(1)
            best.append(known.languages[int(p.argmax())] if known.languages else UNDETERMINED)
            scores.append(float(p.max()))
        return [pa.array(best, pa.string()), pa.array(scores, pa.float64())]

    found = add_columns(docs, compute, "lang_pred string, score double", limit=SLICE_BYTES)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({
        "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(lettered, F.col("score")).otherwise(0.0),
    })


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model that learns from those that are not held out."""
    docs = documents(spark, folder, "doc_id", "text", "lang")
    model = fit(docs.where(~held_out()))
    return predict(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
