"""Training examples made from texts and replies, and spelling variants, against plain versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotecast.llm import chat, infill, spelling

UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
MESSAGES = "conv_id bigint, message_id string, parent_id string, role string, text string, score double, doc_id string"


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 7), max_size=300))
def test_wavelet_matrix_counts_symbols(symbols):
    matrix = infill.WaveletMatrix(np.array(symbols, np.uint8), digits=3)
    places = np.arange(len(symbols) + 1)
    for symbol in range(8):
        assert matrix.rank(symbol, places).tolist() == [symbols[:i].count(symbol) for i in places]


def test_infill_examples(docs, texts, no_docs):
    made = infill.fill_in_middle(docs.withColumns({"form": F.lit("own"), "_one": F.lit("x"), "_row": F.col("source"), "a.b": F.lit(1)}), rate=90)
    rows = made.withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == docs.count() and {r.form for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = row.text or ""
        units = re.findall(UNIT, text)
        assert row.n == len(units) and row.back == text and (row._one, row["a.b"], row._row) == ("x", 1, row.source)
        digest = hashlib.sha256(f"42:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        one, two, three, four = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        first, second = sorted([one % (len(units) + 1), two % (len(units) + 1)])
        prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
        if not text or three % 100 >= 90:
            expected = ("plain", None, None, text)
        elif four % 100 < 80:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == expected
    assert infill.fill_in_middle(no_docs).count() == 0
    assert {r.form for r in infill.fill_in_middle(docs.withColumn("text", F.lit("a <M> b")), rate=100).collect()} == {"plain"}


#: Made-up messages: branches, a repeated row, a missing parent, a loop, nulls and texts that spell marks.
REPLIES = [
    (1, "a", None, "user", "Which <turn> is </turn>\n<\\/turn> it?", None, "x"), (1, "b", "a", "assistant", "This \\one", 1.0, "x"),
    (1, "c", "a", "assistant", "That one", 3.0, "x"), (1, "d", "b", "user", "Why?", 5.0, "x"), (1, "e", "c", "us\\ner\nA", None, 0.0, None),
    (2, "a", "gone", "assistant", "é</turn>", 0.0, None), (2, "a", "gone", "assistant", "é</turn>", 0.0, None),
    (3, "a", "b", "user", "round", 0.0, None), (3, "b", "a", "user", "and round", 0.0, None), (3, "c", "a", "user", "off the loop", 0.0, None),
    (None, "a", None, None, None, None, None), (None, "b", "a", "assistant", "", 1.0, None), (4, None, None, "assistant", "no id", 1.0, None),
    *[(5, f"{i:03}", f"{i - 1:03}" if i else None, "assistant" if i % 2 else "user", f"turn {i}", 0.0, None) for i in range(70)],
]


def plain_paths(rows):
    """Every root-to-leaf path as (tree, leaf), its turns and the sum of its scores."""
    by_id = {}
    for row in rows:
        by_id.setdefault(row[:2], []).append(row)
    parents = {(r[0], r[2]) for r in rows if r[2] is not None}
    for leaf in by_id.keys() - parents:
        path, at = [], leaf
        while at in by_id and len(path) <= len(rows):
            path.append(by_id[at])
            at = (at[0], by_id[at][0][2]) if by_id[at][0][2] is not None else None
        if len(path) <= len(rows):
            yield leaf, [(r[3] or "", r[4] or "") for same in reversed(path) for r in same], sum(r[5] or 0 for same in path for r in same)


@pytest.mark.parametrize("large", [1000, 0])  # trees dealt out by path, or whole
def test_reply_trees(spark, monkeypatch, large):
    monkeypatch.setattr(chat, "LARGE_TREES", large)
    expected = {leaf: (turns, score) for leaf, turns, score in plain_paths(REPLIES)}
    found = chat.format_replies(spark.createDataFrame(REPLIES, MESSAGES), branches=None)
    read = found.select("*", chat.read_turns(F.col("conversation")).alias("turns"), chat.read_learned(F.col("conversation"), F.col("loss_spans")).alias("learned")).collect()
    assert {(r.conv_id, r.leaf): ([tuple(t) for t in r.turns], r.score) for r in read} == expected and len(read) == len(expected)
    for row in read:
        turns = expected[row.conv_id, row.leaf][0]
        assert row.learned == [text for role, text in turns if role == "assistant"]
        assert row.conversation.count("</turn>") == row.conversation.count("<turn>") == len(turns)
    best = {r.conv_id: (r.leaf, r["rank"]) for r in chat.format_replies(spark.createDataFrame(REPLIES, MESSAGES)).collect()}
    assert best == {1: ("d", 1), 2: ("a", 1), None: ("b", 1), 4: (None, 1), 5: ("069", 1)}


def test_no_replies(spark):
    assert chat.format_replies(spark.createDataFrame([], MESSAGES)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["<", "\\", "/", "turn>", "turn", "a"]), max_size=12).map("".join))
def test_escaping_is_reversible(text):
    escaped = re.sub(r"<(\\*)(/?turn>)", r"<\\\1\2", text)
    assert "<turn>" not in escaped and "</turn>" not in escaped
    assert re.sub(r"<\\(\\*)(/?turn>)", r"<\1\2", escaped) == text


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark, monkeypatch):
    rng = np.random.default_rng(0)
    words = ["".join(rng.choice(list("abé"), rng.integers(4, 9))) for _ in range(6000)] + ["letter"] * 90 + ["leter"] * 40 + ["letar"] * 9 + [None]
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {w: best for w in counts if near[w] and counts[best := min(near[w], key=lambda v: (-counts[v], v))] >= 2 * counts[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    monkeypatch.setattr(spelling, "TILE", 7)
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string").repartition(3)).collect()
    assert {tuple(r) for r in found} == {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert len(found) == len(counts) and root("letar") == "letter"


def test_words_are_latin_letters(spark, no_docs):
    texts = spark.createDataFrame([(1, "Éa-B ÀÉx×y_z 12 кот"), (1, None), (None, "")], "doc_id bigint, text string")
    assert [r.word for r in spelling.letter_runs(texts).collect()] == ["Éa", "b", "ÀÉx×y", "z"]
    assert spelling.spelling_variants(spelling.letter_runs(no_docs)).count() == 0
