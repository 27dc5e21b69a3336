"""Reading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` and select its declared columns in order.

    Parquet carries its own schema, so no inference pass runs; selecting the
    declared columns lets the scan prune any column a job does not use.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    declared = TABLES.get(name)
    if declared is None:
        return df
    return df.select(*[f.name for f in declared.fields])
