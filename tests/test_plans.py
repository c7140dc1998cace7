"""Physical-plan checks: native expressions only, and windows that never hold a whole series in one task."""

from __future__ import annotations

import re

import pytest

from quotecast.plans import feed as FD
from quotecast.plans import features as PF
from quotecast.plans import prepare as PP
from quotecast.plans import scoring as SC


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [PF.training_features, PF.serving_features, SC.predict_direction,
                                 PP.clean_quotes, FD.decode_quote_messages])
def test_no_python_in_hot_paths(spark, small, job):
    text = plan_text(job(spark, small))
    assert "EvalPython" not in text and "PythonUDF" not in text


def windows(text: str) -> list[str]:
    return [line for line in text.splitlines() if re.search(r"\bWindow\b", line) and "row_number" not in line]


def test_feature_windows_run_per_chunk(spark, small):
    text = plan_text(PF.training_features(spark, small))
    feature_windows = [w for w in windows(text) if "avg(" in w or "lag(" in w]
    assert feature_windows and all("_chunk" in w for w in feature_windows)


def test_single_series_is_chunked(spark, small):
    text = plan_text(FD.single_series_features(spark, small))
    feature_windows = [w for w in windows(text) if "avg(" in w or "lead(" in w]
    assert feature_windows and all("_chunk" in w for w in feature_windows)


def test_pruned_scan_for_narrow_job(spark, small):
    # the split counts need only the symbol and the date text of each export line
    text = plan_text(PP.split_counts_of(PP.raw_exports(PP.table(spark, small, "raw_quotes"))))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all(s == "struct<Symbol:string,Date:string>" for s in schemas)


def test_holdout_ranking_reuses_the_window_partitioning(spark, small):
    from quotecast.operators import features as FT
    from quotecast.operators import holdout as HO

    table = FT.training_table(PF.history(spark, small), keep_position=True)
    lines = plan_text(HO.rank_in_chunks(table)).splitlines()
    rank = next(i for i, line in enumerate(lines) if "row_number()" in line and "_chunk" in line)
    below = next(line for line in lines[rank + 1:] if re.search(r"\b(Window|Exchange)\b", line))
    # the next operator under the ranking is the feature window itself, not a new shuffle
    assert "Window" in below and "Exchange" not in below
    # and the features are not computed again to count them
    marked = plan_text(HO.chronological(table))
    assert "SMA_20" in marked and "avg(" not in marked and "lead(" not in marked
