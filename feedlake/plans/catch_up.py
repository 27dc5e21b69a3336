"""Bringing every dataset-month up to date after missed or broken runs, doing only what is still lacking.

A dataset-month with curated files is left alone; one with a raw snapshot is transformed; any other is
fetched first.  Layout under ``root``: ``raw`` (the raw zone of fetched snapshots), ``curated`` (CSV snapshots) and
``completed``, one row per dataset-month brought up to date here.  A run that breaks off may be repeated with the same
``root``: what it completed counts as ready, and what it fetched is transformed without being fetched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import readiness, responses
from feedlake.operators.datasets import curate, spec_for
from feedlake.plans import transform
from feedlake.schemas import RAW_FIELDS
from feedlake.sources import csv_snapshot
from feedlake.sources.raw_zone import land_raw, landed_snapshots, scan_raw
from feedlake.workspace import path_exists

_PAIR = "run_month string, dataset string"
_KEYS = ["run_month", "dataset"]


def _pairs(table: DataFrame) -> set[tuple[str, str]]:
    """The dataset-months of a table with one row each."""
    return {(r.run_month, r.dataset) for r in table.select(*_KEYS).collect()}


def of_pairs(rows: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """The rows of some dataset-months, picked where they lie: a month's responses or records are never gathered in one task."""
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame(pairs, _PAIR)), _KEYS, "left_semi")


def catch_up(spark: SparkSession, expected: DataFrame, objects: DataFrame, raw: DataFrame, fetched: DataFrame, root: str) -> DataFrame:
    """Do the stages that each expected dataset-month lacks; returns one row per dataset-month.

    ``expected`` is (run_month, dataset), ``objects`` the bucket's listing, ``raw`` the records of its raw snapshots and
    ``fetched`` the responses that a fetch brings.  An unknown dataset name raises before anything is written.

    Columns: run_month, dataset, action ('none', 'transform' or 'fetch'), done (false when a fetch did not land),
    rows_out and distinct_keys of the curated snapshot written (NULL when none was).
    """
    completed = f"{root}/completed"
    ready = _pairs(spark.read.schema(_PAIR).parquet(completed)) if path_exists(spark, completed) else set()
    zone = _pairs(landed_snapshots(spark, f"{root}/raw"))
    actions = {}
    for row in readiness.status_board(expected.distinct(), objects).collect():  # one row per dataset-month
        pair = (row.run_month, row.dataset)
        spec_for(row.dataset)
        has_raw = row.raw_state == "present" or pair in zone
        actions[pair] = "none" if row.n_csv or pair in ready else "transform" if has_raw else "fetch"

    to_fetch = [pair for pair, action in actions.items() if action == "fetch"]
    if to_fetch:
        records, status = responses.landed_records(of_pairs(fetched, to_fetch))
        land_raw(records, f"{root}/raw", status.filter("landed"))
        zone = _pairs(landed_snapshots(spark, f"{root}/raw"))

    written = [pair for pair, action in actions.items() if action == "transform" or action == "fetch" and pair in zone]
    counts = spark.createDataFrame([], f"{_PAIR}, rows_out long, distinct_keys long")
    if written:
        sources = (scan_raw(spark, f"{root}/raw"), [p for p in written if p in zone]), (raw, [p for p in written if p not in zone])
        parts = [of_pairs(rows.select(*_KEYS, *RAW_FIELDS), pairs) for rows, pairs in sources]
        snapshots = parts[0].unionByName(parts[1])
        names = transform.transform_all(snapshots, f"{root}/curated")
        counts = transform.snapshot_summary(spark, snapshots, f"{root}/curated", names).select(*_KEYS, "rows_out", "distinct_keys")
        for run_month, dataset in set(written) - _pairs(counts):
            empty = curate(snapshots.limit(0), spec_for(dataset))
            csv_snapshot.write_snapshot(empty, transform.snapshot_dir(f"{root}/curated", dataset, run_month))
        spark.createDataFrame(written, _PAIR).coalesce(1).write.mode("append").parquet(completed)

    made = set(written)
    report = [(*pair, action, action == "none" or pair in made, pair in made) for pair, action in actions.items()]
    return (
        spark.createDataFrame(report, f"{_PAIR}, action string, done boolean, made boolean")
        .join(counts, _KEYS, "left")
        .select(*_KEYS, "action", "done", *(F.when(F.col("made"), F.coalesce(c, F.lit(0))).alias(c) for c in ("rows_out", "distinct_keys")))
    )
