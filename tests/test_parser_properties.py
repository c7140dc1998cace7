"""Property checks of the number and volume parsers against a plain-Python reading of the rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotecast.functions import parsers as P

NUMBER = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")

# text built from the characters vendor exports mix into numbers (made up for the test)
TEXT = st.text(alphabet="0123456789.,+-eEMKmkB% \t", max_size=10)


def number(t):
    return float(t) if NUMBER.match(t) else None


def volume(t, plain):
    if t is None:
        return 0.0
    u = t.strip().upper()
    for letter, scale in (("M", 1e6), ("K", 1e3)):
        if letter in u:
            n = number(u.replace(letter, ""))
            return None if n is None else n * scale
    return number(u) if plain else 0.0


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_parsers_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    price, _ = P.parse_price(F.col("t"))
    change, _ = P.parse_change_percent(F.col("t"))
    suffixed, _ = P.parse_volume_suffixed(F.col("t"))
    plain, _ = P.parse_volume_plain(F.col("t"))
    rows = df.select("t", price.alias("p"), change.alias("c"), suffixed.alias("s"), plain.alias("v")).collect()
    for r in rows:
        t = r["t"]
        assert r["p"] == number(t.replace(",", "")), t
        assert r["c"] == number(t.replace("%", "")), t
        assert r["s"] == volume(t, plain=False), t
        assert r["v"] == volume(t, plain=True), t
