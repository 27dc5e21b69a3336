"""Transforming the snapshots of an existing bucket where they lie.

The bucket holds one JSON array per dataset-month at
``trend/{run_month}/{dataset}/{dataset}.json``.  Its curated form goes beside it, as header CSV
under ``trend/{run_month}/{dataset}/csv``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.datasets import curate, spec_for
from feedlake.plans.concurrency import run_concurrently
from feedlake.sources import csv_snapshot
from feedlake.sources.json_objects import blocks_inside_strings, scan_json_arrays
from feedlake.workspace import is_file

#: Snapshots written at the same time.
WRITERS = 8
_MONTH_OF_PATH = r"/trend/([^/]+)/[^/]+/csv/"


def object_folder(bucket: str, run_month: str, dataset: str) -> str:
    return f"{bucket}/trend/{run_month}/{dataset}"


def transform_bucket(spark: SparkSession, bucket: str, datasets: Sequence[str], run_months: Sequence[str]) -> DataFrame:
    """Curate the raw snapshot of each dataset and run month, replacing the earlier curated one.

    A missing object is reported as ``missing`` and nothing is written for it; an empty array is
    ``transformed`` into a snapshot without rows.  Raw objects are only read.  An unknown
    dataset name raises before anything is written.

    Columns: run_month, dataset, state, rows_out, null_keys, distinct_keys.
    """
    specs = {name: spec_for(name) for name in datasets}
    pairs = [(month, name) for name in specs for month in run_months]
    present = [(m, d) for m, d in pairs if is_file(spark, f"{object_folder(bucket, m, d)}/{d}.json")]

    begin_inside = blocks_inside_strings(spark, [f"{object_folder(bucket, m, d)}/{d}.json" for m, d in present]) if present else set()

    def write(run_month: str, dataset: str) -> None:
        folder = object_folder(bucket, run_month, dataset)
        raw = scan_json_arrays(spark, [f"{folder}/{dataset}.json"], begin_inside)
        csv_snapshot.write_snapshot(curate(raw, specs[dataset]), f"{folder}/csv")

    run_concurrently([partial(write, *pair) for pair in present], max_workers=WRITERS)

    written = spark.createDataFrame([], "run_month string, dataset string, row_key string")
    for name, spec in specs.items():
        paths = [f"{object_folder(bucket, m, name)}/csv" for m, d in present if d == name]
        if paths:
            rows = spark.read.schema(spec.curated_schema).options(**csv_snapshot.READ_OPTIONS).csv(paths)
            month = F.regexp_extract("_metadata.file_path", _MONTH_OF_PATH, 1)
            written = written.unionByName(rows.select(month.alias("run_month"), F.lit(name).alias("dataset"), F.col(spec.key).alias("row_key")))
    counts = written.groupBy("run_month", "dataset").agg(
        F.count("*").alias("rows_out"),
        F.count(F.when(F.col("row_key").isNull(), 1)).alias("null_keys"),
        F.countDistinct("row_key").alias("distinct_keys"),
    )
    states = [(m, d, "transformed" if (m, d) in set(present) else "missing") for m, d in pairs]
    expected = spark.createDataFrame(states, "run_month string, dataset string, state string")
    return expected.join(counts, ["run_month", "dataset"], "left").select(
        "run_month",
        "dataset",
        "state",
        *(F.when(F.col("state") == "transformed", F.coalesce(c, F.lit(0))).alias(c) for c in ("rows_out", "null_keys", "distinct_keys")),
    )
