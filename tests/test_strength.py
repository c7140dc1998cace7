"""The relative strength index against a plain loop over each series."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from quotecast.operators import strength

QUOTES = "Symbol string, Date timestamp, Price double, Open double, High double, Low double, Volume double, Change_Pct double"


def plain_index(prices, n=14):
    """The index of each of a series' prices; rows without a price have none."""
    last, gains, losses, found = None, [], [], []
    for price in prices:
        if price is None or math.isnan(price):
            found.append(None)
            continue
        if last is not None:
            gains.append(max(price - last, 0.0))
            losses.append(max(last - price, 0.0))
        last = price
        if len(gains) == n:
            gain, loss = sum(gains) / n, sum(losses) / n
        elif len(gains) > n:
            gain, loss = ((n - 1) * gain + gains[-1]) / n, ((n - 1) * loss + losses[-1]) / n
        found.append(None if len(gains) < n else 50.0 if gain + loss == 0 else 100 * gain / (gain + loss))
    return found


@pytest.mark.parametrize("chunk_rows", [1000, 7])  # in one chunk, and carried over many
def test_index_equals_a_plain_loop(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(strength, "CHUNK_ROWS", chunk_rows)
    rng, day = random.Random(1), dt.datetime(2020, 1, 1)
    series = {
        "walk": [100 + rng.gauss(0, 5) for _ in range(300)], "flat": [5.0] * 40, "short": [1.0, 2.0] * 7,
        "gaps": [None if i % 9 == 4 else math.nan if i % 11 == 0 else rng.random() for i in range(120)], "still": [*range(30), *[30] * 100],
    }
    rows = [(symbol, day + dt.timedelta(days=i), None if p is None else float(p), *[None] * 5) for symbol, prices in series.items() for i, p in enumerate(prices)]
    rows.append(("walk", None, 7.0, *[None] * 5))
    rng.shuffle(rows)
    found = sorted(strength.relative_strength(spark.createDataFrame(rows, QUOTES)).collect(), key=lambda r: (r.Symbol, r.Date))
    assert len(found) == len(rows) - 1
    for symbol, prices in series.items():
        got = [r.RSI_14 for r in found if r.Symbol == symbol]
        for a, b in zip(got, plain_index(prices), strict=True):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), symbol
