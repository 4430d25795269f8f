"""Run one job from the command line and store its result.

    python -m rentwise <job> <data_dir> [--out <folder>] [--show N]

``job`` is the name of a job function in :mod:`rentwise.plans.models`,
:mod:`rentwise.plans.workbooks`, :mod:`rentwise.plans.pipeline`,
:mod:`rentwise.plans.listing_state` or the streaming modules, e.g.
``mart_affordability`` or ``monthly_refresh``.  The session comes from the
usual Spark configuration (``spark-submit`` options or ``spark-defaults``);
stored outputs go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

JOB_MODULES = ["rentwise.plans.models", "rentwise.plans.workbooks", "rentwise.plans.pipeline",
               "rentwise.plans.listing_state", "rentwise.streaming.listings", "rentwise.streaming.landing"]


def find_job(name: str):
    """The public job function ``name`` from the job modules."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module_name:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rentwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. mart_affordability")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"rentwise-{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
