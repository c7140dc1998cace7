"""Jobs over the sf0.01 tables whose results are checked by their defining properties."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest

from quotecast.plans import feed as FD
from quotecast.plans import features as PF
from quotecast.plans import scoring as SC
from quotecast.plans import training as TR


def test_shuffled_holdout_sizes_and_repeatability(spark, medium):
    a = TR.shuffled_holdout(spark, medium).toPandas()
    b = TR.shuffled_holdout(spark, medium).toPandas()
    for _, g in a.groupby("Symbol"):
        assert (g["role"] == "test").sum() == math.ceil(len(g) / 5)
    key = ["Symbol", "Date", "Price", "Target", "role"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    other = TR.shuffled_holdout(spark, medium, seed=7).toPandas()
    assert not a.sort_values(key[:4])["role"].reset_index(drop=True).equals(
        other.sort_values(key[:4])["role"].reset_index(drop=True))


def test_publish_round_trip_and_order(spark, medium):
    msgs = FD.publish_quotes(spark, medium).toPandas()
    live = PF.live(spark, medium).toPandas()
    assert len(msgs) == len(live)
    bodies = [json.loads(bytes(v)) for v in msgs["value"]]
    assert all(set(b) == {"Symbol", "Date", "Price", "Open", "High", "Low", "Volume", "Change_Pct"} for b in bodies)
    assert all(bytes(k).decode() == b["Symbol"] for k, b in zip(msgs["key"], bodies))
    got = pd.DataFrame(bodies)
    want = live.assign(Date=live["Date"].dt.strftime("%Y-%m-%d"))
    cols = ["Symbol", "Date", "Price", "Volume"]
    g = got[cols].sort_values(cols).reset_index(drop=True)
    w = want[cols].sort_values(cols).reset_index(drop=True)
    pd.testing.assert_frame_equal(g, w, check_dtype=False)


def test_model_roundtrip_is_exact(spark, medium):
    back = SC.model_roundtrip(spark, medium).collect()
    stored = spark.read.parquet(f"{medium}/models.parquet").where("active").collect()
    assert len(back) == 1
    for c in ["model_id", "name", "momentum_kind", "features", "weights", "intercept"]:
        assert back[0][c] == stored[0][c]


def test_live_scores_null_when_price_missing(spark, odd):
    s = SC.score_live_quotes(spark, odd).toPandas()
    missing = s["Price"].isna()
    assert s.loc[missing, "prediction"].isna().all()
    assert s.loc[~missing, "prediction"].notna().all()
    assert ((s["probability_0"] + s["probability_1"] - 1).abs().dropna() < 1e-12).all()


@pytest.fixture(scope="module")
def odd():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
