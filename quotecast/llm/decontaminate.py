"""Finds and removes benchmark passages in training documents.

The windows of consecutive normalised words of a benchmark are broadcast as
hashes.  Every window of every document is looked up; a hit counts only once the
words themselves agree.  Benchmarks of more than ``block_bytes`` of text are taken
in blocks, one pass over the documents for each, so that no broadcast grows
with the benchmark.

Null and empty texts have no words and are never hit.  Repeated benchmark rows
count once, and an item without an id counts under an empty id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.arrow import add_columns, boxed, column, unboxed, without
from quotecast.llm.tables import documents, written
from quotecast.llm.words import Words, byte_values

WINDOW = 10
#: Benchmark text in one broadcast; its windows take about 50 times as much memory.
BLOCK_BYTES = 1 << 20
#: Words are runs of digits, ASCII letters in any case, and characters beyond ASCII.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
FILTER_BITS = 20
SPAN = "struct<first: bigint, words: bigint, begin: bigint, end: bigint>"


class Windows:
    """Benchmark items by the words of their windows, with a bit table of window hashes before it."""

    def __init__(self, items: list[tuple[str, str]], size: int) -> None:
        table = byte_values(SEPARATORS, fold_case=True)
        self.items: dict[bytes, set[str]] = defaultdict(set)
        self.known: dict[int, np.ndarray] = {}
        for item, text in items:
            words = Words(pa.array([text], pa.string()), table)
            if not len(words):
                continue
            k = min(size, len(words))
            self.known.setdefault(k, np.zeros(1 << FILTER_BITS, bool))[words.runs(k)[0] >> np.uint64(64 - FILTER_BITS)] = True
            parts = [w.lower() for w in words.words(0, len(words))]
            for i in range(len(parts) - k + 1):
                self.items[b" ".join(parts[i : i + k])].add(item)
        self.items = dict(self.items)


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    rows = benchmark.select(F.coalesce(column(item).cast("string"), F.lit("")), F.coalesce(column(text), F.lit("")))
    for row in rows.toLocalIterator():
        if block and size + len(row[1]) > limit:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row[1])
    yield block


def _scan(part: pa.RecordBatch, windows: Windows, table: np.ndarray) -> list[pa.Array]:
    texts = part.column(part.schema.get_field_index("text"))
    words = Words(texts, table)
    hit = np.zeros(len(words) + 1, bool)
    found: dict[int, set[str]] = defaultdict(set)
    earlier = part.schema.get_field_index("_spans")
    if earlier >= 0:  # what the blocks before this one have found
        for row, (spans, items) in enumerate(zip(part.column(earlier).to_pylist(), part.column(earlier + 1).to_pylist(), strict=True)):
            found[row].update(items)
            for span in spans:
                hit[words.splits[row] + span["first"] :][: span["words"]] = True
    for k, known in windows.known.items():
        hashes, whole = words.runs(k)
        for i in np.flatnonzero(known[hashes >> np.uint64(64 - FILTER_BITS)] & whole).tolist():
            items = windows.items.get(b" ".join(words.words(i, i + k)).lower())
            if items:
                hit[i : i + k] = True
                found[int(np.searchsorted(words.splits, i, side="right")) - 1].update(items)
    opens = hit.copy()
    opens[1:] &= ~hit[:-1]
    opens[words.splits] |= hit[words.splits]  # a span ends with its row
    spans: list[list[dict]] = [[] for _ in range(part.num_rows)]
    for first in np.flatnonzero(opens).tolist():
        row = int(np.searchsorted(words.splits, first, side="right")) - 1
        rest = hit[first : words.splits[row + 1]]
        n = int(np.argmin(rest)) if not rest.all() else len(rest)
        spans[row].append({"first": first - words.splits[row], "words": n, "begin": words.begin[first] - words.rows[row], "end": words.end[first + n - 1] - words.rows[row]})
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "words", "begin", "end")]))
    items = pa.array([sorted(found.get(row, ())) for row in range(part.num_rows)], pa.list_(pa.string()))
    return [pa.array(spans, kind), items, pa.array(words.counts, pa.int64())]


def _find(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, item: str = "item_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``row``, ``text``, ``n_words``, ``spans`` and ``items`` of each document."""
    table, out = byte_values(SEPARATORS, fold_case=True), boxed(docs, "text")
    for number, block in enumerate(_blocks(benchmark, item, "text", block_bytes)):
        windows = docs.sparkSession.sparkContext.broadcast(Windows(block, window))
        if number:
            out = written(out, "passages").withColumnsRenamed({"spans": "_spans", "items": "_items"})
        out = add_columns(out, lambda part, windows=windows: _scan(part, windows.value, table), f"spans array<{SPAN}>, items array<string>, n_words bigint")
        out = out.drop("_spans", "_items")
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (word and byte ranges that occur in the benchmark) and ``items`` (ids, sorted as strings).

    Input columns that share a name with a new one are replaced by it.
    """
    return _find(without(docs, ["spans", "items", "n_words"]), benchmark, **options).select("row.*", "spans", "items", "n_words")


def _cut(part: pa.RecordBatch) -> list[pa.Array]:
    texts, spans = (part.column(part.schema.get_field_index(name)).to_pylist() for name in ("text", "spans"))
    kept = []
    for text, cuts in zip(texts, spans, strict=True):
        if cuts:
            data, at, parts = text.encode(), 0, []
            for cut in cuts:
                parts.append(data[at : cut["begin"]])
                at = cut["end"]
            text = b"".join([*parts, data[at:]]).decode()
        kept.append(text)
    return [pa.array(kept, pa.string())]


def remove_passages(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.5, **options) -> DataFrame:
    """``docs`` without the benchmark's passages, and without documents of which they are more than ``max_share`` of the words."""
    kept = _find(docs, benchmark, **options).where(_n_hit() <= F.col("n_words") * max_share)
    return unboxed(add_columns(kept, _cut, "kept_text string"), docs, text=F.col("kept_text"))


def _n_hit():
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["words"])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and a digest of the items that these come from."""
    found = find_passages(documents(spark, folder, "doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", _n_hit().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (_n_hit() > 0).alias("contaminated"),
    )
