"""Operators on words and passages, against plain versions of what they promise."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from quotecast.llm import decontaminate, neardup, rules, substring
from quotecast.llm.graph import components

SPACE_WORDS = r"[^\x20\x09-\x0D]+"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def runs(words: list[str], k: int) -> list[tuple]:
    return [tuple(words[i : i + k]) for i in range(len(words) - k + 1)]


def test_every_benchmark_window_is_found(docs, benchmark_items, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    expected = {}
    for i, text in enumerate(texts):
        own, hit, items = words(text), set(), set()
        for item, passage in benchmark_items.collect():
            k = min(10, len(words(passage)))
            for at, run in enumerate(runs(own, k) if k else []):
                if run in runs(words(passage), k):
                    hit.update(range(at, at + k))
                    items.add(str(item))
        expected[i] = (len(own), len(hit), sorted(items))
    for block_bytes in (1 << 20, 100):  # in one broadcast, and in several
        found = decontaminate.find_passages(docs, benchmark_items, block_bytes=block_bytes).where("doc_id is not null").collect()
        assert {r.doc_id: (r.n_words, sum(s.words for s in r.spans), r["items"]) for r in found} == expected
    assert expected[4][1] > 40 and expected[11][2] == ["2"]


def test_removed_passages_leave_the_rest_of_the_text(docs, benchmark_items, texts):
    kept = decontaminate.remove_passages(docs, benchmark_items)
    assert kept.columns == docs.columns
    by_id = {r.doc_id: r.text for r in kept.collect()}
    assert 18 not in by_id and 11 not in by_id  # nothing but a benchmark passage
    assert by_id[3] == texts[3] and by_id[6] is None
    again = decontaminate.find_passages(kept, benchmark_items).where(F.size("spans") > 0)
    assert again.isEmpty()


def expected_groups(texts: list[str | None], size: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(SPACE_WORDS, lower(text))
        sets[i] = set(runs(words, size)) or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i]) for i, s in sets.items()}


def grouped(docs, **options) -> dict[int, tuple[int, int]]:
    found = neardup.group(docs, **options).where("doc_id is not null").distinct().collect()
    first = {}
    for row in found:
        first[row.label] = min(first.get(row.label, row.doc_id), row.doc_id)
    return {r.doc_id: (r.n_shingles, first[r.label]) for r in found}


def test_near_duplicates_are_the_connected_texts(docs, texts, monkeypatch):
    expected = expected_groups(texts, 4)
    assert expected[2][1] == 0 and expected[10][1] == 9
    assert grouped(docs, shingle=4) == expected
    monkeypatch.setattr(neardup, "BLOCK", 150)  # clusters of several blocks
    assert grouped(docs, shingle=4) == expected


def test_one_row_of_each_group_stays(docs, texts):
    kept = neardup.keep_one(docs, shingle=4)
    assert kept.columns == docs.columns
    expected = {i for i, (_, first) in expected_groups(texts, 4).items() if i == first}
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(expected)


def test_rows_without_words_all_stay(spark):
    rows = [(None, None, "a"), (None, None, "b"), (None, " \t\x0b\r\n", "c"), (None, " \t\x0b\r\n", "d"), (1, "one two", "e"), (2, "one two", "f")]
    kept = neardup.keep_one(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert sorted(r.source for r in kept.collect()) == ["a", "b", "c", "d", "e"]


def test_only_words_that_start_no_repeat_stay(docs, texts, monkeypatch):
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        words = re.findall(SPACE_WORDS, text or "")
        gone = set()
        for at, run in enumerate(runs(words, 20)):
            if seen.setdefault(run, (i, at)) < (i, at):
                gone.update(range(at, at + 20))
        expected[i] = (len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone))
    assert expected[13][1] == 240 and expected[12][1] == 59
    for common in (10_000, 1):  # phrases by mark, and window by window
        monkeypatch.setattr(substring, "COMMON", common)
        found = substring.remove_repeats(docs, single_spaces=True).where("doc_id is not null").collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected


def test_line_rules(docs, texts, spark):
    found = {r.doc_id: r for r in rules.clean_lines(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(SPACE_WORDS, text or "")
        again = {at + k for at, run in enumerate(runs(words, 3)) if runs(words, 3).count(run) > 1 for k in range(3)} if len(words) < 1000 else None
        assert found[i].n_words == len(words) and found[i].word_chars == sum(map(len, words))
        assert again is None or found[i].n_repeat_words == len(again)
    menu = "Home | News | Shop | Help | About\n"
    plain = texts[0] + ".\n"
    made_up = [(1, plain), (2, menu + plain), (3, menu * 60), (4, plain + "Copyright 2020, all rights reserved"), (5, "BUY!! NOW!! " * 30 + plain[:100])]
    kept = {r.doc_id: r for r in rules.clean_lines(spark.createDataFrame(made_up, "doc_id bigint, text string")).collect()}
    assert [kept[i].kept for i in range(1, 6)] == [True, True, False, True, False]
    assert kept[2].cleaned == plain and kept[4].cleaned == texts[0] + "."


def test_good_lines_stay_and_notices_go(spark):
    """All lines are made up."""
    good = ["Thank you!", "• Fresh eggs", "# Title", "### A title", "A $5 fee", "R&D spend", "He could not sign in time.", "News | Today", "1. First", "",
            "Bake the cookie cake for an hour, and mind the copyright of the recipe.", "Yes.", "No.", "Why?", "Because.", "- eggs", "- milk", "- rice", "- salt", "- oil",
            "A long line may mention its terms of use once. " + "It says a lot of other things before and after that. " * 5]
    bad = ["© 2020 Example", "Tous droits réservés.", "Diese Seite verwendet Cookies", "Política de privacidad", "Mentions légales", "Home | News | Shop | Help",
           "BUY NOW!!! BUY NOW!!! BUY NOW!!! BUY NOW!!!", "th### on$$$ to%%%", "Home", "News", "Our shop", "Help", "About us", "Contact",
           "Licensed under the Apache License. You may use this file in compliance with the License. It is distributed without warranties of any kind; see the License "
           "for permissions and limitations under the License. " + "Permission is hereby granted to any person to deal with it free of charge. " * 3]
    rows = spark.createDataFrame([(1, "\n".join(good)), (2, "\n".join(bad)), (3, "\n".join(bad[8:12]))], "doc_id bigint, text string")
    found = {r.doc_id: r.cleaned for r in rules.clean_lines(rows).collect()}
    assert found == {1: "\n".join(good), 2: "", 3: "\n".join(bad[8:12])}


def test_pages_of_one_template_do_not_cluster(spark):
    """3,000 made-up pages with 64 of 136 shingles in common, a similarity of 0.31, and a near copy of every tenth."""
    template, rng = [f"t{i}" for i in range(68)], random.Random(5)
    pages = [(i, template + [f"w{rng.getrandbits(40)}" for _ in range(68)]) for i in range(3000)]
    pages += [(3000 + i, [*page[:-6], *(f"n{rng.getrandbits(40)}" for _ in range(6))]) for i, page in pages[::10]]
    docs = spark.createDataFrame([(i, " ".join(page)) for i, page in pages], "doc_id bigint, text string")
    signed = neardup.sign(docs, 5).withColumnRenamed("doc_id", "row").cache()
    clusters = components(neardup.candidates(signed, 80)).groupBy("root").count()
    assert clusters.agg(F.max("count")).first()[0] <= 4
    found = {}
    for row in neardup.group(docs).collect():
        found.setdefault(row.label, []).append(row.doc_id)
    pairs = sorted(sorted(ids) for ids in found.values() if len(ids) > 1)
    assert pairs == [[i, 3000 + i] for i in range(0, 3000, 10)]


def test_crowded_keys(docs, texts, monkeypatch):
    expected = expected_groups(texts, 4)
    for held in (1, 2):  # all of a key in one cluster; texts by whole keys
        monkeypatch.setattr(neardup, "HELD", held)
        assert grouped(docs, shingle=4) == expected
