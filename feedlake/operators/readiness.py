"""Readiness of snapshots: what should exist, what is missing, and stage gates that stop a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.sources.inventory import classify_objects


class NotReadyError(RuntimeError):
    """Raised when a stage's inputs are missing; the message lists the dataset-months."""


def expected_pairs(catalog: DataFrame, run_months: Sequence[str]) -> DataFrame:
    """Every catalog dataset with every listed run month: (run_month, dataset).

    The month list is a parameter, so it is expanded per catalog row with
    ``explode`` rather than joined.
    """
    months = F.array(*[F.lit(m) for m in run_months]) if run_months else F.array().cast("array<string>")
    return catalog.select(F.explode(months).alias("run_month"), "dataset")


def pair_inventory(objects: DataFrame) -> DataFrame:
    """Per (run_month, dataset) of a bucket listing: raw presence and size, CSV parts, marker, last change."""
    inv = classify_objects(objects)
    kind = F.col("kind")
    return inv.groupBy("run_month", "dataset").agg(
        F.max((kind == "raw").cast("int")).alias("has_raw"),
        F.max(F.when(kind == "raw", F.col("size"))).alias("raw_size"),
        F.count(F.when(kind == "csv", 1)).alias("n_csv"),
        F.sum(F.when(kind == "csv", F.col("size"))).alias("csv_bytes"),
        F.max((kind == "marker").cast("int")).alias("has_marker"),
        F.max("last_modified").alias("last_modified"),
    )


def raw_readiness(expected: DataFrame, objects: DataFrame) -> DataFrame:
    """Expected raw snapshots that are missing or empty: (run_month, dataset, reason)."""
    inv = pair_inventory(objects)
    joined = expected.join(inv, ["run_month", "dataset"], "left")
    reason = (
        F.when(F.coalesce(F.col("has_raw"), F.lit(0)) == 0, F.lit("missing"))
        .when(F.col("raw_size") == 0, F.lit("empty"))
    )
    return joined.select("run_month", "dataset", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def csv_readiness(expected: DataFrame, objects: DataFrame) -> DataFrame:
    """CSV part count of each expected dataset-month: (run_month, dataset, n_csv, ready)."""
    inv = pair_inventory(objects)
    joined = expected.join(inv, ["run_month", "dataset"], "left")
    n_csv = F.coalesce(F.col("n_csv"), F.lit(0)).cast("long")
    return joined.select("run_month", "dataset", n_csv.alias("n_csv"), (n_csv > 0).alias("ready"))


def status_board(expected: DataFrame, objects: DataFrame) -> DataFrame:
    """One status row per expected dataset-month from a bucket listing."""
    inv = pair_inventory(objects)
    joined = expected.join(inv, ["run_month", "dataset"], "left")
    raw_state = (
        F.when(F.coalesce(F.col("has_raw"), F.lit(0)) == 0, F.lit("missing"))
        .when(F.col("raw_size") == 0, F.lit("empty"))
        .otherwise(F.lit("present"))
    )
    return joined.select(
        "run_month",
        "dataset",
        raw_state.alias("raw_state"),
        F.coalesce(F.col("n_csv"), F.lit(0)).cast("long").alias("n_csv"),
        F.coalesce(F.col("csv_bytes"), F.lit(0)).cast("long").alias("csv_bytes"),
        (F.coalesce(F.col("has_marker"), F.lit(0)) == 1).alias("has_marker"),
        "last_modified",
    )


def require_empty(problems: DataFrame, what: str) -> None:
    """Raise ``NotReadyError`` naming every dataset-month of ``problems``, one row each, if there are any."""
    found = problems.select("run_month", "dataset").orderBy("run_month", "dataset").collect()
    if found:
        listed = ", ".join(f"{r['dataset']}@{r['run_month']}" for r in found)
        raise NotReadyError(f"{what}: {listed}")


def require_raw_ready(expected: DataFrame, objects: DataFrame) -> None:
    """Stop the run when any expected raw snapshot is missing or empty."""
    require_empty(raw_readiness(expected, objects), "raw snapshot missing or empty")


def require_csv_ready(expected: DataFrame, objects: DataFrame) -> None:
    """Stop the load when any expected dataset-month has no CSV part."""
    require_empty(
        csv_readiness(expected, objects).filter(~F.col("ready")),
        "curated CSV snapshot has no part file",
    )
