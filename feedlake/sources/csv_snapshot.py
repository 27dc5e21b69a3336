"""Curated snapshots as header CSV that round-trip without loss.

Spark's CSV defaults lose data: the writer trims outer spaces and escapes quotes
with a backslash, and a reader cannot tell NULL from empty text.  Both sides here
use the same options instead: RFC 4180 quote doubling, outer spaces kept, NULL
written as ``\\N`` and empty text as ``""``, and multi-line records on read, so
text with commas, quotes, line breaks or outer spaces comes back byte for byte.
A text that reads ``\\N`` itself is written with one more backslash, and so is one that
looks like that already.

Snapshots are read back from every part file, never only the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "pathGlobFilter": "*.csv",
}


def _for_texts(df: DataFrame, change) -> DataFrame:
    """Apply ``change`` to every text column."""
    return df.select(*(change(F.col(f"`{c}`")).alias(c) if kind == "string" else F.col(f"`{c}`") for c, kind in df.dtypes))


def _mark_texts(df: DataFrame) -> DataFrame:
    """Put a backslash before texts that would read as the NULL marker."""
    return _for_texts(df, lambda c: F.when(c.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))


def _unmark_texts(df: DataFrame) -> DataFrame:
    return _for_texts(df, lambda c: F.when(c.rlike(r"\A\\\\+N\z"), c.substr(F.lit(2), F.length(c))).otherwise(c))


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the snapshot at ``path`` with ``df``, also when ``df`` has no rows."""
    _mark_texts(df).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def write_partitioned_snapshots(
    df: DataFrame, root: str, partition_cols: tuple[str, ...] = ("run_month", "dataset")
) -> None:
    """Write one snapshot folder per partition value, replacing only those present.

    The rebalance hint gathers each partition's rows before the write, so a
    snapshot is a few part files rather than one per input task, and adaptive
    execution splits a partition with a large share of the rows over several
    tasks (and files) instead of funnelling it through one.
    """
    (
        _mark_texts(df).hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**WRITE_OPTIONS)
        .partitionBy(*partition_cols)
        .csv(root)
    )


def read_snapshot(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Read every CSV part under ``path`` with the declared ``schema``.

    ``partition_cols`` names string partition folders (``col=value``) to read
    back as columns, placed in front of the data columns.
    """
    full = T.StructType(
        [*schema.fields, *[T.StructField(c, T.StringType(), True) for c in partition_cols]]
    )
    df = _unmark_texts(spark.read.schema(full).options(**READ_OPTIONS).csv(path))
    return df.select(*partition_cols, *[f.name for f in schema.fields])
