"""Groups spelling variants: words of a corpus that are one inserted, deleted or replaced letter apart.

Each word is linked with its commonest such neighbour, its form, if that is at least
twice as common; following forms leads to the root of a group of variants.

Two words one edit apart agree before and after it.  So every word is dealt out under
keys that leave out ``GAP`` neighbouring letters at a time, and two such words meet
under the key whose gap holds the edit.  Words that share a key differ in a few
letters at one place only, so their number is bounded by the alphabet and not by the
table.  They are compared in tiles: matrices of code points, padded to one width, give
the common prefix and suffix of all pairs of two blocks of words at once.  One edit
separates two words exactly if prefix and suffix together reach the longer length less one.
Each pair is reported under one key alone, that of the first gap that can hold its edit.

Null and empty texts have no words.  Repeated rows count as often as they occur.  Texts of any
length are handled whole, and an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.tables import written

#: Words are runs of Latin letters; only A-Z have a lower case here.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 5
MIN_COUNT = 3
#: Neighbouring letters that a key leaves out.
GAP = 2
#: Words in a block; a tile compares two blocks.
TILE = 32


def letter_runs(docs: DataFrame) -> DataFrame:
    """One row of ``doc_id`` and ``word`` for each word of each text, in lower case."""
    lowered = F.translate("text", UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """Each distinct ``word`` that is long and common enough, with its number of rows ``n``."""
    return words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _keys(vocab: DataFrame, min_chars: int) -> DataFrame:
    """``vocab`` under each key: ``shorter``, the length of the shorter word of a pair, and the number of the ``gap``."""
    lengths = F.filter(F.array(F.length("word"), F.length("word") - 1), lambda n: n >= max(1, min_chars))
    gaps = vocab.select("word", "n", F.explode(lengths).alias("shorter"))
    gaps = gaps.select("*", F.explode(F.sequence(F.lit(0), F.expr(f"(shorter - 1) div {GAP}").cast("int"))).alias("gap"))
    after = F.greatest(F.col("shorter") - GAP * (F.col("gap") + 1), F.lit(0))
    parts = F.substring("word", F.lit(1), GAP * F.col("gap")), F.substring("word", F.length("word") - after + 1, after)
    return gaps.select(F.xxhash64("shorter", "gap", *parts).alias("key"), "shorter", "gap", "word", "n")


def _matrix(words: list[str]) -> np.ndarray:
    """Code points of each word in a row, padded with zeros."""
    return np.array(words, dtype=np.str_).view(np.uint32).reshape(len(words), -1)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of ``a`` with each row of ``b``, the number of columns before the first difference."""
    return (a[:, None, :] != b[None, :, :]).argmax(axis=2)


def single_edits(keys: np.ndarray, shorter: np.ndarray, gaps: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of words one edit apart, among neighbours in ``keys``, which are sorted."""
    ahead, behind, sizes = _matrix(words), _matrix([w[::-1] for w in words]), np.array([len(w) for w in words])
    firsts, seconds = [], []
    for top in range(0, len(words), TILE):
        rows = slice(top, top + TILE)
        for left in range(top, len(words), TILE):
            if keys[left] > keys[rows][-1]:
                break
            columns = slice(left, left + TILE)
            prefix = _common(ahead[rows], ahead[columns])
            reach = prefix + _common(behind[rows], behind[columns])
            longer, less = (choose(sizes[rows, None], sizes[None, columns]) for choose in (np.maximum, np.minimum))
            near = (keys[rows, None] == keys[None, columns]) & (longer - less <= 1) & (less == shorter[rows, None]) & (reach >= longer - 1)
            near &= np.minimum(prefix, less - 1) // GAP == gaps[rows, None]  # the first gap that can hold the edit
            i, j = np.nonzero(near)
            once = top + i < left + j
            firsts.append(top + i[once])
            seconds.append(left + j[once])
    return np.concatenate(firsts), np.concatenate(seconds)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of each pair, from rows sorted by key."""
    held = None
    for batch in itertools.chain(batches, [None]):
        table = pa.Table.from_batches([b for b in (held, batch) if b is not None]) if held or batch else None
        if table is None or not table.num_rows:
            continue
        table = table.combine_chunks()
        keys = table["key"].to_numpy()
        done = int(np.searchsorted(keys, keys[-1])) if batch is not None else len(keys)  # the last key may go on
        held = table.slice(done).combine_chunks().to_batches()[0] if done < len(keys) else None
        same = keys[1:done] == keys[: max(0, done - 1)]
        chosen = np.flatnonzero(np.append(same, False)[:done] | np.append(False, same)[:done])
        if not len(chosen):
            continue
        key, shorter, gap, word, n = (table.column(i).take(pa.array(chosen)) for i in range(5))
        i, j = single_edits(key.to_numpy(), shorter.to_numpy(), gap.to_numpy(), word.to_pylist())
        i, j = pa.array(np.append(i, j)), pa.array(np.append(j, i))
        pairs = pa.table([word.take(i), word.take(j), n.take(j)], names=["word", "near", "n"])
        yield from pairs.combine_chunks().to_batches()


def neighbours(vocab: DataFrame, min_chars: int = 1) -> DataFrame:
    """``word``, ``near`` and the ``n`` of ``near``, for each word of ``vocab`` and each one that is one edit away."""
    dealt = _keys(vocab, min_chars).repartition("key").sortWithinPartitions("key", "word")
    return dealt.mapInArrow(_compare, "word string, near string, n bigint")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its ``form``, the form of that and so on end.

    A form is at least twice as common as its word, so such chains are short and have no loops.
    Each round doubles how far every word has looked.
    """
    reached, moving = forms.select("word", F.col("form").alias("root")), True
    while moving:
        onward = reached.select(F.col("word").alias("at"), F.col("root").alias("next"))
        looked = reached.join(onward, F.col("root") == F.col("at"), "left")
        looked = written(looked.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached, moving = looked.drop("moved"), not looked.where("moved").isEmpty()
    return reached


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """For each distinct word of the column ``word``, the commonest word one edit away and the root of its group.

    ``form`` is null, and ``root`` the word itself, if no such word is at least twice as common.
    ``n_near`` counts the words one edit away; of equally common ones the first in code-point order is taken.
    """
    vocab = written(vocabulary(words, min_chars, min_count), "vocabulary")
    best = neighbours(vocab, min_chars).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best"))
    found = vocab.join(best, "word", "left")
    common = -F.col("best.n") >= 2 * F.col("n")
    found = written(found.select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.n")).alias("form_n"),
    ), "forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
