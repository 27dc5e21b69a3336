"""Transform: raw snapshots to curated header-CSV snapshots.

Curation is one projection per dataset, so the transform is a narrow job: scan,
project, write.  Snapshots are laid out as
``{root}/dataset={name}/run_month={YYYY-MM}/part-*.csv`` and a rerun replaces only
the dataset-months it writes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators.datasets import SPECS, UnknownDatasetError, curate, curate_dataset, spec_for
from feedlake.plans.concurrency import run_concurrently
from feedlake.sources import csv_snapshot
from feedlake.sources.raw_zone import landed_snapshots, scan_raw


def check_datasets(raw: DataFrame) -> list[str]:
    """The dataset names present in ``raw``; an unknown name raises rather than being skipped."""
    names = sorted(r["dataset"] for r in raw.select("dataset").distinct().collect())
    unknown = [n for n in names if n not in SPECS]
    if unknown:
        raise UnknownDatasetError(f"no transform for dataset(s): {', '.join(map(repr, unknown))}")
    return names


def snapshot_dir(root: str, dataset: str, run_month: str | None = None) -> str:
    """Folder of a dataset's snapshots, or of one run month's snapshot."""
    base = f"{root}/dataset={dataset}"
    return base if run_month is None else f"{base}/run_month={run_month}"


def transform_all(raw: DataFrame, root: str) -> list[str]:
    """Curate every dataset-month of ``raw`` and write its CSV snapshot; returns the datasets written."""
    names = check_datasets(raw)

    def write(name: str) -> None:
        csv_snapshot.write_partitioned_snapshots(
            curate_dataset(raw, name), snapshot_dir(root, name), ("run_month",)
        )

    run_concurrently([partial(write, name) for name in names])
    return names


class MissingSnapshotError(ValueError):
    """Raised for a dataset-month that never landed, as opposed to one that landed without rows."""


def transform_one(spark: SparkSession, raw_root: str, dataset: str, run_month: str, root: str) -> str:
    """Curate one dataset-month from the raw zone and replace its snapshot, even with no rows."""
    spec = spec_for(dataset)
    landed = landed_snapshots(spark, raw_root).filter((F.col("dataset") == dataset) & (F.col("run_month") == run_month))
    if landed.isEmpty():
        raise MissingSnapshotError(f"no raw snapshot of {dataset} for {run_month}")
    raw = scan_raw(spark, raw_root, dataset=dataset, run_month=run_month)
    path = snapshot_dir(root, dataset, run_month)
    csv_snapshot.write_snapshot(curate(raw, spec), path)
    return path


def read_snapshots(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Every CSV part of every run month of one dataset, with ``run_month``."""
    spec = spec_for(dataset)
    return csv_snapshot.read_snapshot(
        spark, snapshot_dir(root, dataset), spec.curated_schema, partition_cols=("run_month",)
    )


def snapshot_summary(spark: SparkSession, raw: DataFrame, root: str, names: list[str]) -> DataFrame:
    """Per (run_month, dataset): raw rows in, curated rows written, NULL and distinct keys written."""
    written = None
    for name in names:
        spec = spec_for(name)
        part = read_snapshots(spark, root, name).select(
            "run_month", F.lit(name).alias("dataset"), F.col(spec.key).alias("row_key")
        )
        written = part if written is None else written.unionByName(part)
    if written is None:
        written = spark.createDataFrame(
            [], T.StructType([T.StructField(c, T.StringType()) for c in ("run_month", "dataset", "row_key")])
        )
    out = written.groupBy("run_month", "dataset").agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count(F.when(F.col("row_key").isNull(), 1)).alias("null_keys"),
        F.countDistinct("row_key").alias("distinct_keys"),
    )
    rows_in = raw.groupBy("run_month", "dataset").agg(F.count(F.lit(1)).alias("rows_in"))
    return rows_in.join(out, ["run_month", "dataset"], "left").select(
        "run_month",
        "dataset",
        "rows_in",
        F.coalesce("rows_out", F.lit(0)).alias("rows_out"),
        F.coalesce("null_keys", F.lit(0)).alias("null_keys"),
        F.coalesce("distinct_keys", F.lit(0)).alias("distinct_keys"),
    )
