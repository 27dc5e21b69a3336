"""Replaying monthly loads into keyed tables, in run-month order.

Each batch is one (dataset, run_month) of curated rows.  The batch-local gates
(NOT NULL, conversion, duplicate keys) of every batch are computed in a single
aggregation.  What remains depends on the order of loading:

* ``on_conflict='error'``: a batch whose key is already in the table is
  rejected whole, so whether a batch lands depends on which earlier batches
  landed.  Spark computes which earlier batches share a key with each batch (a
  table of at most months-squared entries); the months are then walked in order
  on the driver over that small table, one step per batch, never per row.
* ``on_conflict='skip'``: every passing batch lands and skips the keys already
  loaded, so a key lands from the first passing batch that holds it.  That is a
  single grouping by key; no walk is needed.

Either way the table is written once, with exactly the rows the ordered replay
appends.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import gates
from feedlake.operators.datasets import SPECS, DatasetSpec, curate_dataset
from feedlake.plans.concurrency import run_concurrently
from feedlake.sources.warehouse import KeyedTable


def _batch_verdicts(conformed: DataFrame, spec: DatasetSpec) -> list:
    summary = gates.batch_gate_summary(conformed, spec, ("run_month",)).withColumn(
        "verdict", gates.local_verdict()
    )
    return sorted(summary.select("run_month", "rows", "verdict").collect(), key=lambda r: r["run_month"])


def replay_dataset(
    spark: SparkSession, raw: DataFrame, spec: DatasetSpec, table_path: str, on_conflict: str
) -> list[tuple]:
    """Replay one dataset's batches into a new keyed table; one result tuple per batch."""
    curated = curate_dataset(raw, spec)
    conformed = gates.conform(curated, spec, keep=("run_month",))
    verdicts = _batch_verdicts(conformed, spec)
    passing = [r["run_month"] for r in verdicts if r["verdict"] is None]
    key = spec.key
    keys = conformed.filter(F.col("run_month").isin(passing)).select(key, "run_month")
    table = KeyedTable(table_path, spec)
    table.create_if_absent(spark)
    results = []
    if on_conflict == "skip":
        first = keys.groupBy(key).agg(F.min("run_month").alias("_first"))
        landed = (
            conformed.join(first, key)
            .filter(F.col("run_month") == F.col("_first"))
        )
        counts = {r["run_month"]: r["n"] for r in landed.groupBy("run_month").agg(F.count(F.lit(1)).alias("n")).collect()}
        landed.select(*spec.warehouse_schema.names).write.mode("append").parquet(table_path)
        for r in verdicts:
            rows = int(r["rows"])
            if r["verdict"] is not None:
                results.append((spec.name, r["run_month"], rows, 0, 0, r["verdict"]))
            else:
                n = int(counts.get(r["run_month"], 0))
                results.append((spec.name, r["run_month"], rows, n, rows - n, "appended"))
        return results

    earlier = _earlier_overlaps(keys, key)
    appended: list[str] = []
    for r in verdicts:
        rows, month = int(r["rows"]), r["run_month"]
        verdict = r["verdict"]
        if verdict is None and earlier.get(month, set()) & set(appended):
            verdict = "key_conflict"
        if verdict is None:
            appended.append(month)
            results.append((spec.name, month, rows, rows, "appended"))
        else:
            results.append((spec.name, month, rows, 0, verdict))
    if appended:
        (
            conformed.filter(F.col("run_month").isin(appended))
            .select(*spec.warehouse_schema.names)
            .write.mode("append")
            .parquet(table_path)
        )
    return results


def _earlier_overlaps(keys: DataFrame, key: str) -> dict[str, set[str]]:
    """For each passing month, the earlier passing months that share at least one key with it.

    Each key's months are gathered into a sorted array (at most one entry per run
    month), identical arrays are collapsed, and only then are (earlier, later)
    month pairs listed, so the work is bounded by the distinct month sets, not by
    the keys.  The result has at most months-squared entries.
    """
    chains = (
        keys.groupBy(key)
        .agg(F.array_sort(F.collect_set("run_month")).alias("chain"))
        .select("chain")
        .distinct()
    )
    pairs = (
        chains.select("chain", F.posexplode("chain").alias("pos", "month"))
        .select("month", F.explode(F.slice("chain", F.lit(1), F.col("pos"))).alias("prev"))
        .distinct()
        .collect()
    )
    out: dict[str, set[str]] = {}
    for p in pairs:
        out.setdefault(p["month"], set()).add(p["prev"])
    return out


def replay_loads(spark: SparkSession, raw: DataFrame, root: str, on_conflict: str = "error") -> DataFrame:
    """Replay every dataset's monthly batches into empty keyed tables under ``root``."""
    per_dataset = run_concurrently(
        [
            partial(replay_dataset, spark, raw, spec, f"{root}/{spec.name}", on_conflict)
            for spec in SPECS.values()
        ]
    )
    rows = [r for results in per_dataset for r in results]
    if on_conflict == "skip":
        schema = "dataset string, run_month string, rows bigint, appended bigint, skipped bigint, verdict string"
    else:
        schema = "dataset string, run_month string, rows bigint, appended bigint, verdict string"
    return spark.createDataFrame(rows, schema)
