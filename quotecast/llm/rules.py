"""Cleans documents line by line, then rejects those that lose too much text.

A line fails if it is mostly symbols or shouted (punctuation), mostly separators
or one of several menu entries in a row (navigation), or a notice that sites repeat
(boilerplate, in four languages).  Marks of lists and headings do not count, and a few
symbols in a short line say nothing.
What remains is the cleaned text.  A document is kept if its words pass the base
rules (enough words, few repeated phrases) and failed lines hold at most
``max_lost`` of its characters.

Everything is a column expression on one row, so nothing is shuffled.  A null text
has no words and no lines, and fails the base rules as an empty one does.  Repeated
rows have equal results, and long texts and lines are judged whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.arrow import boxed, without
from quotecast.llm.tables import documents

MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of the words, in phrases of three words found before or again
MAX_LOST = 0.3
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SEPARATORS = "|»·•"
#: Symbols and separators that a line needs before their share says anything, and its length from which exclamation marks count.
MIN_SYMBOLS, MIN_SEPARATORS, LONG_LINE = 3, 2, 40
#: What list items and headings begin with.
LEADING_MARK = r"^\s*([•·*-]|#{1,6}|[0-9]{1,3}[.)])\s+"
#: Lines of a menu: a few words without a mark before or punctuation behind them, so many in a row.
MENU_ENTRY = r"^\s*[^\s•·*#-]\S*( \S+){0,2}(?<![.!?:;,…\"”»)])\s*$"
MENU_LINES = 5
#: Phrases of notices that sites repeat, in lower case; a line is a notice if it has one for each ``NOTICE_CHARS`` characters.
NOTICE_CHARS = 200
NOTICES = (
    # English
    "all rights reserved", "terms of (use|service)", "privacy policy", "(this site|we) uses? cookies", "accept (all )?cookies", "enable javascript",
    "subscribe to our newsletter", "copyright (©|\\(c\\)|[12][0-9]{3})",
    # French
    "tous droits réservés", "conditions (générales )?d['’]utilisation", "politique de confidentialité", "utilise des cookies", "abonnez-vous à notre",
    # German
    "alle rechte vorbehalten", "nutzungsbedingungen", "datenschutzerklärung", "verwende[nt] cookies", "abonnieren sie unseren",
    # Spanish
    "todos los derechos reservados", "términos (y condiciones )?de uso", "política de privacidad", "utiliza(mos)? cookies", "suscríbete a nuestr",
    # licences
    "licensed under", "general public license", "permission is hereby granted", "redistribution and use in source", "in compliance with the license",
    "without warrant(y|ies)", "limitations under the license",
)
#: Other notices: a sign with a year, and links that stand alone.
SIGNS = r"© ?[12][0-9]{3}|^\s*(sign in|log in|legal notice|se connecter|mentions légales|anmelden|impressum|iniciar sesión|aviso legal)\s*$"


#: Columns that cleaning adds, in place of any of the same name.
REPORTED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "cleaned", "lost", "base_failed", "kept"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[ \t\n\x0B\f\r]+"))


def _lacking(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word phrase that the text has more than once."""

    def count(starts: Column) -> Column:
        # a phrase adds the words that the one before it did not cover
        add = lambda seen, at: F.struct((seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n"), at.alias("last"))
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), add, lambda seen: seen["n"])

    def find(phrases: Column) -> Column:
        # sorted by phrase, equal ones are neighbours; beyond the ends there is none
        near = lambda phrase, i: (phrase["phrase"] == F.get(phrases, i - 1)["phrase"]) | (phrase["phrase"] == F.get(phrases, i + 1)["phrase"])
        return count(F.sort_array(F.transform(F.filter(phrases, near), lambda phrase: phrase["at"])))

    def phrases(words: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(words) - 3)
        return F.sort_array(F.transform(at, lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("phrase"), i.alias("at"))))

    return _let(words, lambda w: F.when(F.size(w) < 4, 0).otherwise(_let(phrases(w), find)))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(_lacking(text, characters))


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rule on its own."""
    length = F.length(line)
    body = F.regexp_replace(line, LEADING_MARK, "")
    symbols, separators = _count(body, SYMBOLS), _count(body, SEPARATORS)
    return (
        ((symbols >= MIN_SYMBOLS) & (symbols * 12 > length))
        | ((length >= LONG_LINE) & ((symbols + _count(body, "!")) * 12 > length))
        | ((separators >= MIN_SEPARATORS) & (separators * 18 > length))
        | (F.regexp_count(F.lower(line), F.lit(rf"\b(?:{'|'.join(NOTICES)})|{SIGNS}")) * NOTICE_CHARS > length)
    )


def menu_lines(lines: Column) -> Column:
    """For each line, ``x`` if it is one of several menu entries in a row."""
    entries = F.array_join(F.transform(lines, lambda line: F.when(line.rlike(MENU_ENTRY), "1").otherwise("0")), "")
    inside = "|".join(f"(?<=1{{{before}}})1(?=1{{{MENU_LINES - 1 - before}}})" for before in range(MENU_LINES))
    return F.split(F.regexp_replace(entries, inside, "x"), "")


def clean_lines(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """``docs`` with the counts behind the base rules, ``base_failed``, ``cleaned`` text, ``lost`` characters and ``kept``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = boxed(without(docs, REPORTED), "text", _words(text).alias("_words"), F.split(text, "\n").alias("_lines"))
    worded = F.filter("_lines", lambda line: F.btrim(line, F.lit(SPACES)) != "")
    found = found.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": _count(text, SYMBOLS).cast("bigint"),
        "n_dup_lines": _let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
        "n_repeat_words": repeated_words(F.col("_words")).cast("bigint"),
        "cleaned": _let(menu_lines(F.col("_lines")), lambda menu: F.array_join(
            F.filter("_lines", lambda line, i: (F.get(menu, i) != "x") & ~line_fails(line)), "\n")),
    })
    found = found.withColumns({
        "lost": F.length(text) - F.length("cleaned"),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
    })
    return found.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost * F.length(text))).select("row.*", *REPORTED)


def line_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the counts that the rules use and whether it is kept."""
    return clean_lines(documents(spark, folder, "doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost",
    )
