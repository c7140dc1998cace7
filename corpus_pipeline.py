"""Prepares a document table for training, stage by stage.

Each stage takes what the one before it kept, and is written and read again, so a
lost executor costs one stage at most.  All but the last return the documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm import bpe, decontaminate, language, neardup, substring
from quotecast.llm.arrow import boxed, column, unboxed, without
from quotecast.llm.tables import documents, held_out, written

#: Short texts are often unsure of their language; only nearly even guesses are rejected.
MIN_SCORE = 0.3


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with their character count renewed, if they have one."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a recognisable language; fills in ``lang`` where it is missing."""
    found = language.predict(boxed(docs, "text"), language.fit(docs.where(~held_out())))
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_SCORE))
    return unboxed(kept, docs, lang=F.coalesce(F.col("row")["lang"], F.col("lang_pred")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return neardup.keep_one(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; drops documents of which nothing is left."""
    others = [column(c) for c in without(docs, ["text"]).columns]
    found = substring.remove_repeats(docs.select(F.struct(*others).alias("row"), "doc_id", "text")).where("n_removed < n_words")
    return _counted(unboxed(found, docs, text=F.col("kept_text")))


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts benchmark passages; drops documents that consist mostly of them."""
    return _counted(decontaminate.remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``token_ids``, and whether they decode to exactly the text."""
    decoded = bpe.decode(bpe.encode(docs).drop("token_starts"))
    return decoded.withColumn("exact", F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).drop("decoded")


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmarks", remove_benchmarks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents of a data folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
