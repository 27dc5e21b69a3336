"""Month after month into one lasting table per dataset.

``refresh_history`` takes every dataset-month that is complete and not loaded yet from fetched
responses into the tables.  The first row to arrive for a key stays; later ones are skipped, also
if their value differs.  Rows that cannot load are set aside with the columns at fault.

Layout under ``root``: ``raw`` (the raw zone), ``curated`` (CSV snapshots), ``tables/{dataset}`` and
``quarantine/{dataset}`` (Parquet, one folder per load) and ``ledger``, one row per loaded
dataset-month.  A load counts once the ledger names it.  The ledger is written last, in one
file for all datasets, so a run that breaks off leaves the tables as they were and the next run
starts its months afresh.  One run at a time.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.operators import gates, responses
from feedlake.operators.datasets import spec_for
from feedlake.plans import transform
from feedlake.plans.concurrency import run_concurrently
from feedlake.sources import csv_snapshot
from feedlake.sources.raw_zone import land_raw, scan_raw
from feedlake.workspace import path_exists

_COUNTS = ("landed_rows", "appended", "skipped", "quarantined")
_LEDGER = "run_month string, dataset string, load string, " + ", ".join(f"{name} long" for name in _COUNTS)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The loaded dataset-months with their row counts."""
    if not path_exists(spark, f"{root}/ledger"):
        return spark.createDataFrame([], _LEDGER)
    return spark.read.schema(_LEDGER).parquet(f"{root}/ledger")


def _loads(spark: SparkSession, root: str, dataset: str, folder: str) -> list[str]:
    ledger = read_ledger(spark, root).filter(F.col("dataset") == dataset)
    paths = [f"{root}/{folder}/{dataset}/load={r.load}" for r in ledger.select("load").distinct().collect()]
    return [path for path in paths if path_exists(spark, path)]


def read_history(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """The lasting table of one dataset."""
    spec = spec_for(dataset)
    paths = _loads(spark, root, dataset, "tables")
    return spark.read.schema(spec.warehouse_schema).parquet(*paths) if paths else spark.createDataFrame([], spec.warehouse_schema)


def read_quarantine(spark: SparkSession, root: str, dataset: str) -> DataFrame | None:
    """The rows of one dataset that could not load, with ``run_month`` and ``reasons``; None if there are none."""
    paths = _loads(spark, root, dataset, "quarantine")
    return spark.read.parquet(*paths) if paths else None


def _load_dataset(spark: SparkSession, root: str, dataset: str, months: list[str], load: str) -> list[tuple]:
    """Append the first row of each new key and set faulty rows aside; one ledger entry per month."""
    spec = spec_for(dataset)
    curated = transform.read_snapshots(spark, f"{root}/curated", dataset).filter(F.col("run_month").isin(months))
    conformed = gates.conform(curated, spec, keep=("run_month",))
    out_of_range = F.when(F.col("violation"), F.array(F.lit(spec.measure))).otherwise(F.array().cast("array<string>"))
    checked = conformed.withColumn("reasons", F.concat(gates.null_violation_list(spec), out_of_range)).drop("violation")
    faulty, good = checked.filter(F.size("reasons") > 0), checked.filter(F.size("reasons") == 0)
    faulty.write.parquet(f"{root}/quarantine/{dataset}/load={load}")

    columns = spec.warehouse_schema.names
    first = good.groupBy(spec.key).agg(F.min(F.struct("run_month", *columns)).alias("row"))
    new = first.join(read_history(spark, root, dataset).select(spec.key), spec.key, "left_anti").select("row.*")
    new.write.parquet(f"{root}/tables/{dataset}/load={load}")

    rows = checked.groupBy("run_month").agg(F.count("*").alias("n"), F.count(F.when(F.size("reasons") > 0, 1)).alias("faulty"))
    counts = {r.run_month: (r.n, r.faulty) for r in rows.collect()}
    stored = spark.read.parquet(f"{root}/tables/{dataset}/load={load}").groupBy("run_month").count()
    appended = {r["run_month"]: r["count"] for r in stored.collect()}
    entries = []
    for month in months:
        (n, bad), added = counts.get(month, (0, 0)), appended.get(month, 0)
        entries.append((month, dataset, load, n, added, n - bad - added, bad))
    return entries


def refresh_history(spark: SparkSession, feed_responses: DataFrame, root: str) -> DataFrame:
    """Load every complete dataset-month that the ledger lacks, in order of run months.

    Returns a row per dataset-month of ``feed_responses`` with its ``outcome`` (``loaded`` or ``not_landed``), the rows
    landed, appended, skipped and quarantined when it was loaded, and the table's size after that month.
    An unknown dataset name raises before anything is written.
    """
    seen = feed_responses.select("run_month", "dataset").distinct()
    transform.check_datasets(seen)
    ledger = read_ledger(spark, root)
    pending = feed_responses.join(ledger.select("run_month", "dataset"), ["run_month", "dataset"], "left_anti")
    records, status = responses.landed_records(pending)
    months: dict[str, list[str]] = {}
    for r in status.filter("landed").select("run_month", "dataset").collect():  # one row per dataset-month
        months.setdefault(r.dataset, []).append(r.run_month)
    if months:
        pairs = [(month, dataset) for dataset, held in months.items() for month in sorted(held)]
        land_raw(records, f"{root}/raw", spark.createDataFrame(pairs, "run_month string, dataset string"))
        load = uuid.uuid4().hex

        def refresh(dataset: str) -> list[tuple]:
            """Curate the new months' snapshots and load them."""
            held = sorted(months[dataset])
            raw = scan_raw(spark, f"{root}/raw", dataset=dataset).filter(F.col("run_month").isin(held))
            transform.transform_all(raw, f"{root}/curated")
            spec = spec_for(dataset)
            for month in held:  # a month without records has an empty snapshot
                path = transform.snapshot_dir(f"{root}/curated", dataset, month)
                if not path_exists(spark, path):
                    csv_snapshot.write_snapshot(spark.createDataFrame([], spec.curated_schema), path)
            return _load_dataset(spark, root, dataset, held, load)

        entries = [e for of_one in run_concurrently([partial(refresh, d) for d in months]) for e in of_one]
        spark.createDataFrame(entries, _LEDGER).coalesce(1).write.mode("append").parquet(f"{root}/ledger")
    return history_report(seen, read_ledger(spark, root))


def history_report(seen: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each dataset-month in ``seen`` with its ledger entry and the size of the table after it."""
    so_far = Window.partitionBy("dataset").orderBy("run_month")  # one row per dataset-month
    joined = seen.join(ledger, ["run_month", "dataset"], "left")
    return joined.select(
        "run_month",
        "dataset",
        F.when(F.col("load").isNull(), "not_landed").otherwise("loaded").alias("outcome"),
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in _COUNTS),
    ).withColumn("table_rows", F.sum("appended").over(so_far))
