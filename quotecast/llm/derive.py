"""Derives metadata and plain-text records from archived web responses.

For each response there is one ``metadata`` record (title, language, links, and the
source's headers) and one ``conversion`` record (the page's text).  Both name
the response in ``refers_to`` and carry the digest of its payload, so a reader can go
from a text back to the capture it came from.

Ids are made from what a record holds: a repeated response gives equal records, and
a repeated run gives the same ids.  A null payload counts as an empty one and gives
records with an empty text; null headers are left out.  Pages are read in a time
that grows with their length, unclosed tags included.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.arrow import add_columns, column, without

HIDDEN = re.compile(r"<!--|<(script|style|template|noscript|head)\b", re.I)
SCRIPTS = re.compile(r"<!--|<(script|style)\b", re.I)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|blockquote|pre|title|body)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!][^>]*>")
FIELD_TAG = re.compile(r"<(/?)(title|html|a)\b([^>]*)>", re.I)
LANGUAGE = re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
LINK = re.compile(r"\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _without(page: str, opening: re.Pattern) -> str:
    """``page`` less comments and elements that ``opening`` begins.  One that is never closed stays, and its end is looked for once."""
    kept, at, unclosed = [], 0, set()
    for found in opening.finditer(page):
        name = (found[1] or "").lower()
        if found.start() < at or name in unclosed:
            continue
        end = re.compile(rf"</{name}\s*>" if name else "-->", re.I).search(page, found.end())
        if end:
            kept.append(page[at : found.start()])
            at = end.end()
        else:
            unclosed.add(name)
    return "".join([*kept, page[at:]])


def _replaced(tags: re.Pattern, by: str, page: str) -> str:
    """``page`` with ``tags`` replaced; none can begin behind the last bracket, so none is looked for there."""
    end = page.rfind(">") + 1
    return tags.sub(by, page[:end]) + page[end:]


def page_text(page: str) -> str:
    """The visible text of an HTML page, one line for each block."""
    text = html.unescape(_replaced(TAG, "", _replaced(BREAK, "\n", _without(page, HIDDEN))))
    return "\n".join(line for part in text.split("\n") if (line := " ".join(part.split())))


def page_fields(page: str) -> str:
    """Title, language and links of an HTML page, as ``name: value`` lines."""
    bare = _without(page, SCRIPTS)
    title, language, begin, links = None, None, None, {}
    for tag in FIELD_TAG.finditer(bare, 0, bare.rfind(">") + 1):
        closing, name = tag[1], tag[2].lower()
        if name == "title" and title is None:
            if closing and begin is not None:
                title = bare[begin : tag.start()]
            elif not closing and begin is None:
                begin = tag.end()
        elif name == "html" and not closing and language is None and (found := LANGUAGE.search(tag[3])):
            language = found[1]
        elif name == "a" and not closing and (found := LINK.search(tag[3])):
            links[found[1] or found[2] or found[3] or ""] = None
    fields = [("title", title), ("language", language), *(("outlink", link) for link in links)]
    return "".join(f"{name}: {' '.join(html.unescape(value).split())}\r\n" for name, value in fields if value is not None)


def record_id(*parts: Column) -> Column:
    """A URN made from ``parts``, in the form of a UUID."""
    digest = F.md5(F.to_json(F.struct(*[p.alias(f"p{i}") for i, p in enumerate(parts)])))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``record_id``, ``target_uri``, ``headers`` and ``payload``; other columns stay."""

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        pages = [page or "" for page in part.column(part.schema.get_field_index("payload")).to_pylist()]
        return [pa.array(map(page_fields, pages), pa.string()), pa.array(map(page_text, pages), pa.string())]

    kept = without(responses, ["record_id", "target_uri", "headers", "payload"]).columns
    digest = F.concat(F.lit("sha256:"), F.sha2(F.coalesce("payload", F.lit("")), 256))
    read = add_columns(responses.withColumn("payload_digest", digest), compute, "page_fields string, page_text string", text="payload")
    fields = F.concat(F.col("page_fields"), F.coalesce(F.concat(F.regexp_replace(F.regexp_replace("headers", r"\s+$", ""), "(?m)^", "source-header: "), F.lit("\r\n")), F.lit("")))
    blocks = F.array(
        F.struct(F.lit("metadata").alias("record_type"), F.lit("application/warc-fields").alias("content_type"), fields.alias("block")),
        F.struct(F.lit("conversion").alias("record_type"), F.lit("text/plain").alias("content_type"), F.col("page_text").alias("block")),
    )
    each = read.withColumn("made", F.explode(blocks)).withColumn("refers_to", F.col("record_id"))
    return each.select(
        *[column(c) for c in kept], "made.record_type", record_id(F.col("refers_to"), F.col("made.record_type"), F.col("made.block")).alias("record_id"),
        "refers_to", "target_uri", "payload_digest", "headers", "made.content_type", "made.block",
        F.concat(F.lit("sha256:"), F.sha2("made.block", 256)).alias("block_digest"),
    )


def serialised(records: DataFrame, date: str) -> DataFrame:
    """``records`` with ``record``: header and block in the archive format, dated ``date`` (as 2025-01-31T00:00:00Z).

    The format's own payload digest is that of the record itself, so the response's has a field of another name.
    """
    named = {
        "WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri",
        "WARC-Source-Payload-Digest": "payload_digest", "WARC-Block-Digest": "block_digest", "Content-Type": "content_type",
    }
    lines = [F.concat(F.lit(f"{name}: "), F.col(c), F.lit("\r\n")) for name, c in named.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit("\r\n\r\n"))
    head = [F.lit("WARC/1.1\r\n"), F.lit(f"WARC-Date: {date}\r\n"), *[F.coalesce(line, F.lit("")) for line in lines], length]
    return records.withColumn("record", F.concat(*head, F.col("block"), F.lit("\r\n\r\n")))


def page_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and text records of all fetched pages, each page taken as the response to its URL."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return derive_records(pages.select(
        "page_id", record_id(F.col("page_id"), F.col("url"), F.md5("html")).alias("record_id"), F.col("url").alias("target_uri"),
        F.lit("Content-Type: text/html").alias("headers"), F.col("html").alias("payload"),
    ))
