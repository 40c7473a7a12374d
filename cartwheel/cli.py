"""Run one job from the command line and store its result as Parquet.

    spark-submit cartwheel/cli.py best_sellers /data/shop /data/out/best_sellers
    python -m cartwheel.cli --list

The session comes from ``spark-submit`` (or a local default); ``spark.checkpoint.dir``
must name a folder every executor can reach, since jobs store their tables there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cartwheel.plans import jobs

# Helpers in the jobs module that are not jobs themselves.
_NOT_JOBS = {"event_dates", "conversion_snapshot"}


def available_jobs() -> dict:
    """Every job of :mod:`cartwheel.plans.jobs` by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _NOT_JOBS
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a cartwheel job and store its result.")
    parser.add_argument("job", nargs="?", help="job name, e.g. best_sellers")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name in sorted(found):
            print(name)
        return 0
    if args.job not in found or not args.data_dir or not args.output:
        parser.error("give a known job, the input folder and an output path")
    spark = SparkSession.builder.appName(f"cartwheel-{args.job}").getOrCreate()
    result = found[args.job](spark, args.data_dir)
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
