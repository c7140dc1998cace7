"""Archive records, shards, and what all operators do with empty tables and clashing columns."""

from __future__ import annotations

import hashlib
import time

import pytest
from pyspark.sql import functions as F

from quotecast.llm import attribute, bpe, decontaminate, derive, neardup, rules, shard, substring
from quotecast.llm.graph import components

PAGE = "<html lang=fr><head><title>A &amp; B</title><script>x<y</script></head><body><p>One <b>two</b><!-- no -->&eacute;</p><a href='/a'>go</a></body></html>"


def test_records_refer_to_their_response(spark):
    made_up = [("<urn:1>", "http://a.example/", "Server: x\r\nAge: 1\r\n", PAGE), ("<urn:2>", None, None, None)]
    responses = spark.createDataFrame(made_up, "record_id string, target_uri string, headers string, payload string")
    found = {(r.refers_to, r.record_type): r for r in derive.serialised(derive.derive_records(responses), "2025-01-01T00:00:00Z").collect()}
    assert len(found) == 4 and len({r.record_id for r in found.values()}) == 4
    text, fields = found["<urn:1>", "conversion"], found["<urn:1>", "metadata"]
    assert text.block == "One twoé\ngo" and text.payload_digest == "sha256:" + hashlib.sha256(PAGE.encode()).hexdigest()
    assert fields.block == "title: A & B\r\nlanguage: fr\r\noutlink: /a\r\nsource-header: Server: x\r\nsource-header: Age: 1\r\n"
    head, _, body = text.record.encode().partition(b"\r\n\r\n")
    assert f"Content-Length: {len(body) - 4}".encode() in head and b"WARC-Refers-To: <urn:1>" in head
    assert all(f"\r\nWARC-Source-Payload-Digest: {r.payload_digest}\r\n" in r.record.partition("\r\n\r\n")[0] + "\r\n" for r in found.values())
    assert found["<urn:2>", "conversion"].block == ""


@pytest.mark.parametrize("range_rows", [20_000, 50])
def test_shards_have_the_mixture_of_the_table(spark, range_rows):
    rows = spark.range(1003).select("id", F.when(F.col("id") < 700, "big").when(F.col("id") < 900, "small").alias("source"))
    found = shard.stratified_shards(rows, 8, range_rows=range_rows).toPandas()
    assert sorted(found.id) == list(range(1003))
    sizes = found.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    shares = found.fillna("none").groupby(["shard", "source"]).size().unstack()
    assert (shares.max() - shares.min() <= 2).all()


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 7 + 100), (107, 3000), (55, 55), (60, 61), (61, 60)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 107: 100, 3000: 100, 60: 60, 61: 60}


def operators(benchmark, folder):
    return {
        "passages": lambda d: decontaminate.find_passages(d, benchmark),
        "rules": rules.clean_lines,
        "near": neardup.keep_one,
        "repeats": substring.remove_repeats,
        "tokens": lambda d: bpe.decode(bpe.encode(d, folder), folder),
        "sections": lambda d: attribute.count_by_section(d, tokenizer_dir=folder),
        "shards": lambda d: shard.stratified_shards(d, 4),
    }


@pytest.mark.parametrize("name", ["passages", "rules", "near", "repeats", "tokens", "sections", "shards"])
def test_empty_tables_and_clashing_columns(name, docs, no_docs, benchmark_items, tokenizer_dir):
    apply = operators(benchmark_items, tokenizer_dir)[name]
    assert apply(no_docs).count() == 0
    # columns with names that the operators use or report, whatever their case; all but the reported ones keep their values
    names = ["N_words", "row", "_row", "spans", "_spans", "_source", "_tie", "_place", "_words", "_lines", "key", "items", "token_ids", "shard", "node", "a.b", "kept", "cleaned", "_rank", "score"]
    clashing = docs.withColumns({c: F.concat(F.lit(c), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for c in names})
    plain, found = apply(docs), apply(clashing)
    assert found.count() == plain.count()
    added = {c.lower() for c in plain.columns} - {c.lower() for c in docs.columns}
    rest = [c for c in names if c.lower() not in added]
    assert name != "near" or rest == names
    for row in found.select("doc_id", *[F.col(f"`{c}`") for c in rest]).collect():
        assert row[1:] == tuple(f"{c}{'none' if row.doc_id is None else row.doc_id}" for c in rest)


def test_cleaned_tables_keep_their_columns(docs, benchmark_items):
    own = docs.withColumns({c: F.concat(F.lit(c), F.col("source")) for c in ("spans", "n_words", "kept_text", "items", "_spans")})
    for row in decontaminate.remove_passages(own, benchmark_items).collect():
        assert all(row[c] == (row.source and c + row.source) for c in ("spans", "n_words", "kept_text", "items", "_spans"))


def test_broken_pages_take_no_longer_than_others():
    for piece in ("<!--", "<script>", "<title>", "<title ", "<p ", "<a href=", "<a href='", "</head ", "<html lang"):
        page, began = piece * (1_000_000 // len(piece)), time.process_time()
        derive.page_text(page), derive.page_fields(page)
        assert time.process_time() - began < 5, piece


def test_ids_may_be_text(docs):
    named = docs.withColumn("doc_id", F.concat(F.lit("d"), F.col("doc_id") + 100))
    found, plain = (substring.remove_repeats(d).agg(F.sum("n_removed")).first()[0] for d in (named, docs))
    assert found == plain > 0
