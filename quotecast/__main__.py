"""Run one job over a data folder and write its result.

    python -m quotecast <job> <data folder> <output path> [--format parquet|csv|json]
    python -m quotecast --list

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever ``spark-submit`` or the
environment set.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans import drift, feed, features, monitoring, prepare, recalibration, reports, review, scoring, training
from .streaming import jobs as streaming
from .streaming import backfill, outcomes, replay

MODULES = [prepare, features, training, scoring, reports, feed, monitoring, review, drift, recalibration, streaming, replay, outcomes, backfill]


def jobs() -> dict:
    """Every public job of ``(spark, folder)``, by name."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "folder"):
                out[name] = fn
    return out


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="quotecast", description="Run a quotecast job over a data folder.")
    p.add_argument("job", nargs="?")
    p.add_argument("folder", nargs="?")
    p.add_argument("output", nargs="?")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    p.add_argument("--list", action="store_true", help="list the job names and exit")
    args = p.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.folder or not args.output:
        p.error("give a known job, a data folder and an output path")
    spark = SparkSession.builder.appName(f"quotecast-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
