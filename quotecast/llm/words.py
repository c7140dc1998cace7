"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

Texts are read as UTF-8 bytes.  A table gives each byte a random 64-bit value, or
zero for separators; letters that shall count as equal share a value.  A word's
hash sums its bytes' values times a random odd factor of their place in it, so
all words of a slice of documents are hashed by a few array operations.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from quotecast.llm.arrow import utf8

SPACES = bytes([0x20, *range(0x09, 0x0E)])
TOP = np.uint64(2**64 - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = np.asarray(x, np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def randoms(n: int, seed: int, first: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers; ``first`` skips that many."""
    with np.errstate(over="ignore"):
        return mix(np.arange(first + 1, first + n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def byte_values(separators: bytes, fold_case: bool = False) -> np.ndarray:
    """The value of each byte: zero for separators; with ``fold_case``, A-Z as a-z."""
    values = randoms(256, seed=1)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(separators)] = 0
    return values


@functools.lru_cache(maxsize=1)
def _places(n: int) -> np.ndarray:
    return randoms(n, seed=2)


class Words:
    """The words of some texts: ``hashes``, the bytes ``begin`` to ``end`` of each, and where rows begin by word (``splits``) and byte (``rows``)."""

    def __init__(self, texts: pa.Array, values: np.ndarray) -> None:
        self.data, self.rows = utf8(texts)
        rows = self.rows
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = values[self.data] != 0
        before = np.zeros(len(self.data) + 1, bool)
        before[1:] = inside[:-1]
        before[rows] = False  # words end with their row
        self.begin = np.flatnonzero(inside & ~before)
        after = np.zeros(len(self.data) + 1, bool)
        after[:-1] = inside[1:]
        after[rows[rows > 0] - 1] = False
        self.end = np.flatnonzero(inside & ~after) + 1
        self.splits = np.searchsorted(self.begin, rows)
        self.hashes = np.zeros(0, np.uint64)
        if len(self.begin):
            lengths = self.end - self.begin
            first = np.zeros(len(lengths), np.int64)
            np.cumsum(lengths[:-1], out=first[1:])
            place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
            longest = 1 << int(lengths.max() - 1).bit_length()
            with np.errstate(over="ignore"):
                self.hashes = mix(np.add.reduceat(values[self.data[inside[:-1]]] * _places(max(longest, 1024))[place], first))

    def __len__(self) -> int:
        return len(self.begin)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.splits)

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words, by first word, and which of them lie within one row."""
        n = len(self) - k + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        whole = np.ones(len(self) + 1, bool)
        for split in self.splits[1:-1]:
            whole[max(0, split - k + 1) : split] = False
        return run_hashes(self.hashes, k), whole[:n]

    def words(self, first: int, last: int) -> list[bytes]:
        """Words ``first`` to ``last - 1`` as bytes."""
        data = self.data[self.begin[first] : self.end[last - 1]].tobytes() if last > first else b""
        base = self.begin[first] if last > first else 0
        return [data[a - base : b - base] for a, b in zip(self.begin[first:last].tolist(), self.end[first:last].tolist(), strict=True)]


def run_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash for each run of ``k`` consecutive word hashes."""
    n = max(0, len(hashes) - k + 1)
    factors = randoms(k, seed=3 + k)
    total = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(k):
            total += hashes[i : i + n] * factors[i]
    return mix(total)
