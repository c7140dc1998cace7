"""The command-line runner finds the jobs by name."""

from __future__ import annotations

from quotecast.__main__ import jobs, main


def test_jobs_are_found_by_name():
    found = jobs()
    for name in ["training_features", "prepare_quotes", "score_quote_stream", "feed_daily_bars", "confusion_matrix"]:
        assert name in found


def test_list_prints_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(jobs()) and all(": " in line for line in out)
