"""Keyed warehouse tables on Parquet, and appends to a JDBC database.

File tables enforce no constraints, so a keyed table checks its rules before it
writes: the batch is conformed to the declared types, every gate is evaluated,
and only then is the batch appended in one write.  A rejected batch leaves the
table as it was.  The table assumes a single writer at a time.

``MergedTable`` keeps one row per key (the latest run month wins) and is
partitioned by period, so a merge rewrites only the periods its batch touches.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import gates
from feedlake.operators.datasets import DatasetSpec, spec_for
from feedlake.operators.merge import latest_by_key, merged_columns
from feedlake.workspace import path_exists


def _read_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


@dataclass
class AppendResult:
    """Outcome of one gated append: verdict and row counts."""

    verdict: str
    rows: int
    appended: int
    skipped: int


class KeyedTable:
    """An append-only Parquet table of one dataset, keyed by the dataset's key column."""

    def __init__(self, path: str, spec: DatasetSpec | str):
        self.path = path
        self.spec = spec_for(spec) if isinstance(spec, str) else spec

    def create_if_absent(self, spark: SparkSession) -> None:
        """Create the empty table with its declared types; an existing table is left alone."""
        empty = spark.createDataFrame([], self.spec.warehouse_schema)
        empty.write.mode("ignore").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.spec.warehouse_schema).parquet(self.path)

    def append(
        self,
        spark: SparkSession,
        curated_batch: DataFrame,
        on_conflict: str = "error",
    ) -> AppendResult:
        """Gate and append one curated batch.

        Gates in order, the first failure rejecting the whole batch: NULL in a
        required column (``null_violation``), a value that cannot take its
        warehouse type (``conversion_violation``), a key twice in the batch
        (``duplicate_key``), and with ``on_conflict='error'`` a key already in
        the table (``key_conflict``).  With ``on_conflict='skip'`` rows whose key
        the table holds are left out instead, so loading a batch twice adds
        nothing the second time.
        """
        if on_conflict not in ("error", "skip"):
            raise ValueError("on_conflict must be 'error' or 'skip'")
        self.create_if_absent(spark)
        conformed = gates.conform(curated_batch, self.spec)
        summary = gates.batch_gate_summary(conformed, self.spec, ()).withColumn(
            "verdict", gates.local_verdict()
        )
        s = summary.first()
        rows = int(s["rows"])
        if s["verdict"] is not None:
            return AppendResult(s["verdict"], rows, 0, 0)
        return self.append_gated(spark, conformed, rows, on_conflict)

    def append_gated(
        self, spark: SparkSession, conformed: DataFrame, rows: int, on_conflict: str = "error"
    ) -> AppendResult:
        """Append a conformed batch that passed the batch-local gates; checks keys against the table."""
        if rows == 0:
            return AppendResult("appended", 0, 0, 0)
        key = self.spec.key
        table_keys = self.read(spark).select(key)
        conflicting = conformed.select(key).join(table_keys, key, "left_semi").count()
        if conflicting and on_conflict == "error":
            return AppendResult("key_conflict", rows, 0, 0)
        new_rows = conformed.drop("violation")
        if conflicting:
            new_rows = new_rows.join(table_keys, key, "left_anti")
        new_rows.select(*self.spec.warehouse_schema.names).write.mode("append").parquet(self.path)
        return AppendResult("appended", rows, rows - conflicting, conflicting)


class MergedTable:
    """One row per key, the latest run month's row winning; partitioned by ``date``."""

    def __init__(self, path: str, spec: DatasetSpec | str):
        self.path = path
        self.spec = spec_for(spec) if isinstance(spec, str) else spec

    @property
    def columns(self) -> list[str]:
        return merged_columns(self.spec)

    def _schema(self):
        from pyspark.sql import types as T

        types = dict(self.spec.curated_types)
        return T.StructType(
            [
                T.StructField(c, types.get(c, T.StringType()), True)
                for c in self.columns
            ]
        )

    def read(self, spark: SparkSession) -> DataFrame:
        df = _read_or_none(spark, self.path, self._schema())
        if df is None:
            return spark.createDataFrame([], self._schema())
        return df.select(*self.columns)

    def merge(self, curated_batch: DataFrame) -> None:
        """Merge curated rows (any run months) into the table.

        Only the periods present in the batch are read back and rewritten
        (dynamic partition overwrite); the merged rows are checkpointed first so
        the write never reads the folders it is replacing.  Merging rows already
        applied changes nothing.
        """
        spark = curated_batch.sparkSession
        incoming = latest_by_key(curated_batch, self.spec)
        existing = _read_or_none(spark, self.path, self._schema())
        if existing is None:
            merged = incoming
        else:
            touched = incoming.select("date").distinct()
            current = existing.join(touched, "date", "left_semi")
            merged = latest_by_key(current.unionByName(incoming), self.spec)
        merged = merged.select(*self.columns).checkpoint(eager=True)
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(self.path)
        )


def jdbc_execute(spark: SparkSession, url: str, statements: list[str], properties: dict[str, str] | None = None) -> None:
    """Run SQL statements on the driver in one transaction; roll back all of them on failure."""
    properties = dict(properties or {})
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    cast_to: dict[str, str] | None = None,
) -> None:
    """Append ``df`` to a database table in one transaction.

    Spark commits a JDBC write per partition, so the rows go to a fresh staging
    table first and are moved with a single ``INSERT ... SELECT``: a key
    violation rolls back the whole batch and the table is left as it was.
    ``cast_to`` maps columns to the SQL type they are cast to on the way in,
    for targets whose column types differ from the staging table Spark creates
    (text staged as CLOB going into a VARCHAR column, for instance).  The staging
    table is dropped afterwards either way.
    """
    spark = df.sparkSession
    staging = f"{table}_STAGE_{uuid.uuid4().hex[:12]}".upper()
    df.write.jdbc(url, staging, mode="overwrite", properties=dict(properties or {}))
    cols = ", ".join(df.columns)
    casts = cast_to or {}
    # Spark creates the staging table with quoted (case-preserved) column names.
    quoted = {c: f'"{c}"' for c in df.columns}
    selected = ", ".join(
        f"CAST({quoted[c]} AS {casts[c]})" if c in casts else quoted[c] for c in df.columns
    )
    try:
        jdbc_execute(
            spark, url, [f"INSERT INTO {table} ({cols}) SELECT {selected} FROM {staging}"], properties
        )
    finally:
        jdbc_execute(spark, url, [f"DROP TABLE {staging}"], properties)
