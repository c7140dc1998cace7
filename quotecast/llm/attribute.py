"""Counts tokens by section of a document.

A document is encoded once, as a whole, so counts add up to what a model sees.
Token and section byte ranges are then joined.  A token that reaches over a
boundary goes to the section given by ``rule``: ``first``, where it begins, or
``most``, which holds most of its bytes, the earlier one if two hold as many.

A null or empty text has no tokens and no sections.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotecast.llm.arrow import add_columns, lists, utf8
from quotecast.llm.bpe import SLICE, forget, read_ranks, tokenise
from quotecast.llm.tables import documents

RULES = ("first", "most")


def line_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where sections begin if each line, with its line feed, is one."""
    after = np.flatnonzero(data == ord("\n")) + 1
    return np.unique(np.concatenate([rows[:-1][np.diff(rows) > 0], after[after < len(data)]]))


def section_of(begin: np.ndarray, end: np.ndarray, starts: np.ndarray, rule: str = "most") -> tuple[np.ndarray, np.ndarray]:
    """The section that each byte range counts for, and whether it reaches over a boundary."""
    first = np.searchsorted(starts, begin, side="right") - 1
    last = np.searchsorted(starts, end - 1, side="right") - 1
    chosen = first.copy()
    if rule == "most":
        for i in np.flatnonzero(first != last).tolist():
            edges = np.clip([*starts[first[i] : last[i] + 1], end[i]], begin[i], end[i])
            chosen[i] += int(np.argmax(np.diff(edges)))
    return chosen, first != last


def count_by_section(docs: DataFrame, rule: str = "most", tokenizer_dir: str | None = None, find_starts=line_starts) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``sections``: each one's first byte, its tokens, and how many of these cross its edges."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        texts = part.column(part.schema.get_field_index("text"))
        data, rows = utf8(texts)
        _, begin, counts = tokenise(texts, ranks.value)
        begin = begin + np.repeat(rows[:-1], counts)
        starts = find_starts(data, rows)
        owner, crosses = section_of(begin, np.append(begin[1:], len(data)), starts, rule)
        row_of = np.searchsorted(rows[:-1], starts, side="right") - 1
        columns = [starts - rows[row_of], np.bincount(owner, minlength=len(starts)), np.bincount(owner[crosses], minlength=len(starts))]
        sections = pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["begin", "tokens", "crossing"])
        return [pa.array(counts.astype(np.int64)), lists(sections, np.bincount(row_of, minlength=len(texts)), sections.type)]

    fields = "n_tokens bigint, sections array<struct<begin: bigint, tokens: bigint, crossing: bigint>>"
    return add_columns(docs, compute, fields, limit=SLICE, done=lambda: forget(ranks.value))


def tokens_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its tokens and how they spread over its lines."""
    return count_by_section(documents(spark, folder, "doc_id", "text")).drop("text")
