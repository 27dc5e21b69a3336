"""The raw zone: landed feed records, partitioned by run month and dataset.

Layout: ``{root}/records/landing=ID/run_month=YYYY-MM/dataset=NAME/part-*.json``, one JSON
record per line, so every file splits across tasks and a month or dataset filter prunes
folders instead of reading them.

``{root}/manifest`` says which landing holds a dataset-month now.  Landing writes its records
first and then adds one small file to the manifest, so a dataset-month is replaced at once and
as a whole, also by a snapshot without any rows; every other one stays as it is, and the
records of a landing that broke off are never read.  The zone assumes one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.schemas import RAW_FIELDS, RAW_RECORD
from feedlake.workspace import path_exists

PARTITION_COLUMNS = ("run_month", "dataset")

# Landed rows: the record fields plus the response each came from.
LANDED_SCHEMA = T.StructType(
    [T.StructField("response_id", T.LongType(), True), *RAW_RECORD.fields]
)


def _zone_schema() -> T.StructType:
    # Declaring the partition columns as strings keeps '2024-12' from being typed.
    return T.StructType(
        [
            *LANDED_SCHEMA.fields,
            T.StructField("landing", T.StringType(), True),
            T.StructField("run_month", T.StringType(), True),
            T.StructField("dataset", T.StringType(), True),
        ]
    )


def land_raw(records: DataFrame, root: str, snapshots: DataFrame | None = None) -> str:
    """Land records under ``root`` as the new snapshots of their dataset-months; returns the landing's name.

    ``records`` holds run_month, dataset, response_id and the raw fields.  ``snapshots``
    (run_month, dataset) names the dataset-months to replace, which may have no records; by
    default those that have some.  Explicit nulls are written, so a missing field reads back as
    NULL.  The rebalance hint gathers each dataset-month's records into few files, and
    adaptive execution splits a dataset-month with a large share of the records
    over several tasks instead of sending it to one.
    """
    spark, landing = records.sparkSession, uuid.uuid4().hex
    cols = ["response_id", *RAW_FIELDS, *PARTITION_COLUMNS]
    (
        records.select(*cols)
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.option("ignoreNullFields", "false")
        .partitionBy(*PARTITION_COLUMNS)
        .json(f"{root}/records/landing={landing}")
    )
    if snapshots is None:
        snapshots = spark.read.schema(_zone_schema()).json(f"{root}/records/landing={landing}")
    earlier = _manifest(spark, root)
    number = 0 if earlier is None else (earlier.agg(F.max("number")).first()[0] or 0) + 1
    entries = snapshots.select(*PARTITION_COLUMNS).distinct().withColumn("number", F.lit(number).cast("long"))
    # a shuffle into the one file: coalesce(1) would do the work behind ``snapshots`` in a single task
    entries.withColumn("landing", F.lit(landing)).repartition(1).write.mode("append").parquet(f"{root}/manifest")
    return landing


def _manifest(spark: SparkSession, root: str) -> DataFrame | None:
    if not path_exists(spark, f"{root}/manifest"):
        return None
    return spark.read.schema("run_month string, dataset string, number long, landing string").parquet(f"{root}/manifest")


def landed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The dataset-months in the zone, with the ``landing`` that holds each; those without records too."""
    manifest = _manifest(spark, root)
    if manifest is None:
        return spark.createDataFrame([], "run_month string, dataset string, landing string")
    return manifest.groupBy(*PARTITION_COLUMNS).agg(F.max_by("landing", "number").alias("landing"))


def scan_raw(
    spark: SparkSession,
    root: str,
    dataset: str | None = None,
    run_month: str | None = None,
) -> DataFrame:
    """Read the raw zone with the declared schema; the filters prune partition folders.

    Columns: run_month, dataset, response_id and the twelve raw fields.
    """
    snapshots = landed_snapshots(spark, root)
    if dataset is not None:
        snapshots = snapshots.filter(F.col("dataset") == dataset)
    if run_month is not None:
        snapshots = snapshots.filter(F.col("run_month") == run_month)
    current = snapshots.collect()  # one row per dataset-month
    if not current:
        return spark.createDataFrame([], _zone_schema()).select(*PARTITION_COLUMNS, "response_id", *RAW_FIELDS)
    months: dict[str, dict[str, list[str]]] = {}
    for row in current:
        months.setdefault(row.landing, {}).setdefault(row.dataset, []).append(row.run_month)
    paths = [f"{root}/records/landing={landing}" for landing in months]
    df = spark.read.schema(_zone_schema()).option("basePath", f"{root}/records").json(paths)
    if dataset is not None:
        df = df.filter(F.col("dataset") == dataset)
    if run_month is not None:
        df = df.filter(F.col("run_month") == run_month)
    wanted = F.lit(False)
    for landing, datasets in months.items():
        for name, held in datasets.items():
            wanted |= (F.col("landing") == landing) & (F.col("dataset") == name) & F.col("run_month").isin(held)
    return df.filter(wanted).select(*PARTITION_COLUMNS, "response_id", *RAW_FIELDS)
