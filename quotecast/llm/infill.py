"""Turns documents into fill-in-the-middle examples: the middle of a text is moved behind its rest.

A text is cut after a random number of units, twice.  A unit is a word with the white
space before it, or the white space that ends a text.  Cuts are found without listing
the units: each character has a class, which says whether a unit ends there, and a
wavelet matrix over the classes counts how many of each class come before any place.
The counts of the two classes that end a unit add up to the units before a place, and
bisection on them finds the place of every cut.

Random numbers come from a digest of seed and document id, so a run can be repeated.
Texts that are null, empty or contain one of the marks stay as they are.  Repeated rows
have equal results, an empty table gives an empty one, and rows without an id share
their random numbers.  Long texts take about 30 bytes of memory a character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.arrow import add_columns, column, utf8, without
from quotecast.llm.bpe import code_points
from quotecast.llm.tables import documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPACE_POINTS = [0x20, *range(0x09, 0x0E)]
#: Classes of characters: two binary digits, white space or not, and whether a unit ends here.
INNER_SPACE, INNER_WORD, LAST_SPACE, LAST_WORD = range(4)


class Bits:
    """A row of bits that counts the ones before any place."""

    def __init__(self, ones: np.ndarray) -> None:
        packed = np.packbits(ones, bitorder="little")
        self.words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))
        self.zeros = len(ones) - int(self.before[-1])

    def rank(self, places: np.ndarray) -> np.ndarray:
        at = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at] + np.bitwise_count(self.words[at] & below)


class WaveletMatrix:
    """Counts any symbol before any place of a sequence, by one row of bits for each binary digit."""

    def __init__(self, symbols: np.ndarray, digits: int) -> None:
        self.levels = []
        for digit in reversed(range(digits)):
            ones = (symbols >> digit) & 1 == 1
            self.levels.append((digit, Bits(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How many of the symbols before each of ``places`` are ``symbol``."""
        first, last = np.zeros_like(places), places
        for digit, bits in self.levels:
            ones_first, ones_last = bits.rank(first), bits.rank(last)
            if symbol >> digit & 1:
                first, last = bits.zeros + ones_first, bits.zeros + ones_last
            else:
                first, last = first - ones_first, last - ones_last
        return last - first


class Units:
    """The units of some texts, counted by ranks and located by bisection."""

    def __init__(self, texts: pa.Array) -> None:
        data, rows = utf8(texts)
        points, begin = code_points(data)
        self.splits = np.searchsorted(begin, rows)
        word = ~np.isin(points, SPACE_POINTS)
        ends = self.splits[1:][np.diff(self.splits) > 0] - 1
        last = word & ~np.append(word[1:], False)
        last[ends] = True
        self.matrix = WaveletMatrix(word + 2 * last.astype(np.uint8), digits=2)
        self.before = self._count(self.splits)
        self.counts = np.diff(self.before)

    def _count(self, places: np.ndarray) -> np.ndarray:
        return self.matrix.rank(LAST_SPACE, places) + self.matrix.rank(LAST_WORD, places)

    def ends(self, units: np.ndarray) -> np.ndarray:
        """How many characters of each text its first ``units`` units have."""
        wanted = self.before[:-1] + units
        low, high = self.splits[:-1].copy(), self.splits[1:].copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self._count(middle) >= wanted
            high = np.where(enough, middle, high)
            low = np.where(enough, low, np.minimum(middle + 1, high))
        return low - self.splits[:-1]


def _cut(part: pa.RecordBatch) -> list[pa.Array]:
    text, one, two = (part.column(part.schema.get_field_index(name)) for name in ("text", "_one", "_two"))
    units = Units(text)
    one, two = (h.to_numpy() % (units.counts + 1) for h in (one, two))
    first, second = units.ends(np.minimum(one, two)), units.ends(np.maximum(one, two))
    return [pa.array(units.counts), pa.array(first), pa.array(second - first)]


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """``docs`` with its example ``output`` and how it was made.

    ``rate`` is the percentage of texts that are cut, ``suffix_first`` that of those which begin
    with the suffix (``form`` ``spm``) instead of the prefix (``psm``); the others are ``plain``.
    ``n`` counts a text's units, ``prefix_chars`` and ``middle_chars`` its characters up to the cuts, null if
    it is plain.  Input columns that share a name with a new one are replaced by it.
    """
    docs = without(docs, ["n", "form", "prefix_chars", "middle_chars", "output"])
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    random = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = (text == "") | (random[2] % 100 >= rate)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(text, F.lit(mark))
    form = F.when(plain, "plain").when(random[3] % 100 < suffix_first, "spm").otherwise("psm")
    drawn = docs.select(F.struct("*").alias("_row"), "text", random[0].alias("_one"), random[1].alias("_two"), form.alias("form"))
    cut = add_columns(drawn, _cut, "n bigint, prefix_chars bigint, middle_chars bigint")
    first, second = F.col("prefix_chars").cast("int"), F.col("middle_chars").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second)
    suffix = F.substring("text", first + second + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    chars = [F.when(F.col("form") != "plain", F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")]
    return cut.select(*[F.col("_row")[c].alias(c) for c in docs.columns], "n", "form", *chars, output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # an empty one comes before the first mark
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the form and cuts of its example, with digests of the example and of the text rebuilt from it."""
    made = fill_in_middle(documents(spark, folder, "doc_id", "text"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(column("output"), column("form")), 256).alias("restored_sha256"),
    )
