"""The feed decoder against a plain-Python decoder of the same rules, over the whole sf0.01 topic."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd
import pytest

from quotecast.functions import codec as CD
from quotecast.plans import feed as FD

NUMBER = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    v = float(v)
    return None if math.isnan(v) else v


def text(v):
    return v if isinstance(v, str) else None


def when(v):
    if not isinstance(v, str):
        return None
    for fmt, pat in (("%Y-%m-%d", r"^\d{4}-\d{2}-\d{2}$"), ("%Y-%m-%d %H:%M:%S", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                     ("%Y-%m-%d %H:%M:%S.%f", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}$")):
        if re.match(pat, v):
            try:
                return dt.datetime.strptime(v, fmt)
            except ValueError:
                return None
    return None


def plain_volume(t):
    if t is None:
        return 0.0
    u = t.strip().upper()
    for letter, scale in (("M", 1e6), ("K", 1e3)):
        if letter in u:
            rest = u.replace(letter, "")
            return float(rest) * scale if NUMBER.match(rest) else None
    return float(u) if NUMBER.match(u) else None


def decode(value):
    if value is None:
        return "null_value", None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    return None, obj


@pytest.fixture(scope="module")
def feed(spark, medium):
    return spark.read.parquet(f"{medium}/quote_feed.parquet").toPandas().drop_duplicates(
        subset=["topic", "partition", "offset"])


def expected_landing(feed):
    landed, dead = [], []
    for r in feed.itertuples(index=False):
        reason, obj = decode(r.value)
        if obj is not None:
            ts = when(obj.get("Date"))
            sym = text(obj.get("Symbol")) or (bytes(r.key).decode() if r.key is not None else None)
            if ts is None:
                reason = "no_time"
            elif sym is None:
                reason = "no_symbol"
        if reason:
            dead.append((r.topic, r.partition, r.offset, reason))
            continue
        vol = num(obj.get("Volume"))
        if vol is None:
            vol = plain_volume(text(obj.get("Vol")))
        chg = num(obj.get("Change_Pct"))
        landed.append({"partition": r.partition, "offset": r.offset, "symbol": sym, "ts": ts,
                       "price": num(obj.get("Price")), "volume": vol,
                       "change_pct": chg if chg is not None else num(obj.get("Change"))})
    return pd.DataFrame(landed), pd.DataFrame(dead, columns=["topic", "partition", "offset", "reason"])


def test_landing_matches_python_decoder(spark, medium, feed):
    want, want_dead = expected_landing(feed)
    got = FD.landed(spark, medium).toPandas()
    assert len(got) == len(want)
    m = want.merge(got, on=["partition", "offset"], suffixes=("", "_got"))
    assert len(m) == len(want)
    assert (m["symbol"] == m["symbol_got"]).all()
    assert (pd.to_datetime(m["ts"]) == pd.to_datetime(m["ts_got"]).dt.tz_localize(None)).all()
    for c in ["price", "volume", "change_pct"]:
        a, b = m[c].astype(float), m[f"{c}_got"].astype(float)
        assert ((a - b).abs().fillna(0) < 1e-9).all() and (a.isna() == b.isna()).all(), c
    dead = FD.feed_dead_letters(spark, medium).toPandas()
    counts = want_dead.groupby(["partition", "reason"]).size()
    got_counts = dead.set_index(["partition", "reason"])["records"]
    assert counts.sort_index().to_dict() == got_counts.sort_index().to_dict()


def test_scorer_schema_decode(spark, medium, feed):
    got = FD.decode_quote_messages(spark, medium).toPandas().set_index(["partition", "offset"])
    assert len(got) == len(feed)
    for r in feed.itertuples(index=False):
        _, obj = decode(r.value)
        row = got.loc[(r.partition, r.offset)]
        if obj is None:
            assert pd.isna(row["Price"]) and row["Vol"] is None
            continue
        p = num(obj.get("Price"))
        assert (pd.isna(row["Price"]) and p is None) or row["Price"] == p
        assert row["Vol"] == text(obj.get("Vol"))


def test_schema_variants_add_up(spark, medium, feed):
    v = FD.feed_schema_variants(spark, medium).toPandas().set_index("variant")
    assert v["records"].sum() == len(feed)
    expected = {}
    for r in feed.itertuples(index=False):
        _, obj = decode(r.value)
        if obj is None:
            k = "not_json"
        else:
            new = "Volume" in obj or "Change_Pct" in obj
            old = "Vol" in obj or "Change" in obj
            k = "both" if new and old else "producer" if new else "consumer" if old else "neither"
        expected[k] = expected.get(k, 0) + 1
    assert v["records"].to_dict() == expected


def test_daily_bars_match_pandas(spark, medium):
    landed = FD.landed(spark, medium).toPandas()
    got = FD.feed_daily_bars(spark, medium).toPandas()
    landed["day"] = pd.to_datetime(landed["ts"]).dt.floor("D")
    landed = landed.sort_values(["ts", "partition", "offset"])
    rows = {}
    for (sym, day), g in landed.groupby(["symbol", "day"]):
        o, c = g["open"].dropna(), g["price"].dropna()
        rows[(sym, day)] = (o.iloc[0] if len(o) else None, g["high"].max(), g["low"].min(),
                            c.iloc[-1] if len(c) else None, g["volume"].sum(min_count=1), len(g))
    assert len(got) == len(rows)
    for r in got.itertuples(index=False):
        want = rows[(r.symbol, pd.Timestamp(r.day).tz_localize(None).floor("D"))]
        for a, b in zip((r.open, r.high, r.low, r.close, r.volume, r.records), want):
            assert (pd.isna(a) and pd.isna(b)) or abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_single_series_matches_pandas(spark, medium):
    landed = FD.landed(spark, medium).toPandas()
    s = landed[landed["symbol"] == "^BRDX"].sort_values(["ts", "topic", "partition", "offset"]).reset_index(drop=True)
    want = pd.DataFrame({"partition": s["partition"], "offset": s["offset"]})
    p, v = s["price"], s["volume"]
    want["SMA_5"] = p.rolling(5, min_periods=5).mean()
    want["SMA_20"] = p.rolling(20, min_periods=20).mean()
    want["Volume_SMA_20"] = v.rolling(20, min_periods=20).mean()
    want["Momentum_5"] = p - p.shift(5)
    want["Target"] = (p.shift(-1) > p).astype(int)
    got = FD.single_series_features(spark, medium).toPandas()
    m = want.merge(got, on=["partition", "offset"], suffixes=("", "_got"))
    assert len(m) == len(want) == len(got) and len(got) > 100
    for c in ["SMA_5", "SMA_20", "Volume_SMA_20", "Momentum_5", "Target"]:
        a, b = m[c].astype(float), m[f"{c}_got"].astype(float)
        assert ((a - b).abs().fillna(0) <= 1e-9 * a.abs().clip(lower=1).fillna(1)).all(), c
        assert (a.isna() == b.isna()).all(), c


def test_late_arrivals_match_pandas(spark, medium):
    landed = FD.landed(spark, medium).toPandas()
    delay = (pd.to_datetime(landed["arrived"]) - pd.to_datetime(landed["ts"])).dt.total_seconds()
    want = landed.assign(delay=delay).groupby("symbol").agg(
        records=("delay", "size"), late=("delay", lambda d: int((d > 3600).sum())), max_delay_s=("delay", "max"))
    got = FD.feed_late_arrivals(spark, medium).toPandas().set_index("symbol")
    assert sorted(got.index) == sorted(want.index)
    for sym, row in want.iterrows():
        assert got.loc[sym, "records"] == row["records"] and got.loc[sym, "late"] == row["late"]
        assert abs(got.loc[sym, "max_delay_s"] - row["max_delay_s"]) < 1e-6


def test_symbol_keys_and_plain_volume_texts(spark, medium, feed):
    v = FD.feed_schema_variants(spark, medium).toPandas().set_index("variant")
    keyed, texts = {}, set()
    for r in feed.itertuples(index=False):
        _, obj = decode(r.value)
        if obj is None:
            continue
        new = "Volume" in obj or "Change_Pct" in obj
        old = "Vol" in obj or "Change" in obj
        k = "both" if new and old else "producer" if new else "consumer" if old else "neither"
        keyed[k] = keyed.get(k, 0) + ("Symbol" in obj)
        if isinstance(obj.get("Vol"), str):
            texts.add(obj["Vol"])
    for k, n in keyed.items():
        assert v.loc[k, "symbol_keys"] == n, k
    got = {r["vol_text"]: (r["volume"], r["ok"]) for r in FD.parse_volume_plain(spark, medium).collect()}
    assert set(got) == texts | {None}
    for t in texts:
        want = plain_volume(t)
        assert got[t] == (want, want is not None), t
    assert got[None] == (0.0, True)


def test_only_whole_json_objects_land(spark):
    """All values are made up."""
    day = b'"Date": "2024-01-02 10:00:00", "Price": 1}'
    values = [b'{"Symbol": "AAAAA", ' + day, b"{" + day + b" more", b'{"Symbol": "\xff\xfe", ' + day, (b"{" + day).replace(b'"', b"'"), b'{"Symbol": true, ' + day, b"[1]"]
    rows = [(b"KEYED", v, "quotes.live", 0, i, None, 0) for i, v in enumerate(values)]
    good, dead = CD.land(spark.createDataFrame(rows, CD.FEED_SCHEMA))
    assert {r.offset: r.symbol for r in good.collect()} == {0: "AAAAA", 4: "KEYED"}
    assert {r.offset: bytes(r.value) for r in dead.collect()} == {i: values[i] for i in (1, 2, 3, 5)}


def test_text_behind_an_object_and_fields_of_another_kind(spark):
    """All values are made up."""
    day = b'"Date": "2024-01-02", "Price": 1'
    whole = {
        0: (b'{"Symbol": {"a": 1}, ' + day + b"}", "KEYED"), 1: (b'{"Symbol": ["x"], ' + day + b"}", "KEYED"), 2: (b'{"Symbol": NaN, ' + day + b"}", "KEYED"),
        3: (b'{"Symbol": "[x]", ' + day + b', "Note": "a } b {"} ', "[x]"), 4: (b'{"Symbol": "NaN", "More": {"a": {}}, ' + day + b"}\n", "NaN"),
    }
    broken = [b"{%s}{%s}", b"{%s} junk }", b'{%s},{"x":1}', b"{%s}] [{%s}", b'{%s}} {"x":{}', b'{%s},"value":{}', b'{%s}}']
    rows = [v for v, _ in whole.values()] + [b.replace(b"%s", day) for b in broken]
    records = spark.createDataFrame([(b"KEYED", v, "quotes.live", 0, i, None, 0) for i, v in enumerate(rows)], CD.FEED_SCHEMA)
    good, dead = CD.land(records)
    assert {r.offset: r.symbol for r in good.collect()} == {i: s for i, (_, s) in whole.items()}
    assert {r.reason for r in dead.collect()} == {"not_json"} and dead.count() == len(broken)
    volumes = [b'{"Vol": ["1K"]}', b'{"Vol": {"a": 1}}', b'{"Vol": NaN}', b'{"Vol": "1K"}']
    decoded = CD.decoded(spark.createDataFrame([(None, v, "quotes.live", 0, i, None, 0) for i, v in enumerate(volumes)], CD.FEED_SCHEMA))
    assert {r.offset: r.v for r in decoded.select("offset", CD.text_field("Vol").alias("v")).collect()} == {0: None, 1: None, 2: None, 3: "1K"}
