"""Run one named job and write its result: ``python -m feedlake JOB DATA_DIR OUTPUT``.

The job is looked up by name in ``feedlake.jobs``; the result is written as
Parquet (or CSV or JSON with ``--format``) to OUTPUT.  ``--dataset`` and ``--run-month`` go to jobs
that work on one of them (``transform_bucket``, ``monthly_refresh``).  Spark settings come from
the environment as usual (``spark-submit`` options or ``--conf`` style
``PYSPARK_SUBMIT_ARGS``); on a cluster set ``spark.checkpoint.dir`` to shared
storage for jobs that write intermediate data.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = ("statistics", "feeds", "reports", "logs", "loading")


def find_job(name: str):
    """The job function called ``name`` in one of the job modules."""
    for module in JOB_MODULES:
        mod = importlib.import_module(f"feedlake.jobs.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == mod.__name__:
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="feedlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, such as report_income_gap or log_readback")
    parser.add_argument("data_dir", help="folder holding the input tables (one Parquet dataset each)")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--dataset", help="work on this dataset only")
    parser.add_argument("--run-month", help="work on this run month only (YYYY-MM)")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    job = find_job(args.job)
    chosen = {name: value for name in ("dataset", "run_month") if (value := getattr(args, name))}
    if unknown := set(chosen) - set(inspect.signature(job).parameters):
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"feedlake-{args.job}").getOrCreate()
    try:
        writer = job(spark, args.data_dir, **chosen).write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
