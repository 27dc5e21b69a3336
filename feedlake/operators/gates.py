"""Load gates: the rules a keyed warehouse table enforces, run as ordinary queries.

File tables enforce no constraints, so each rule is checked before a batch is
appended: NOT NULL columns, values that fit their warehouse type, one row per
key within the batch, and no key already present in the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.casts import round_half_away_to_int
from feedlake.operators.datasets import DatasetSpec, spec_for


def conform(curated: DataFrame, spec: DatasetSpec | str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Coerce curated columns to the warehouse types, adding a ``violation`` flag.

    Integer columns fed by a float (population ``value``) are rounded half away
    from zero at the float's decimal text; a non-NULL value that cannot fit
    becomes NULL and sets ``violation``.  Float and int measures widen to double.
    """
    spec = spec_for(spec) if isinstance(spec, str) else spec
    curated_types = dict(spec.curated_types)
    exprs = []
    violation = F.lit(False)
    for name, target in spec.warehouse_types:
        source = curated_types[name]
        col = F.col(name)
        if source == target:
            exprs.append(col.alias(name))
        elif target.typeName() == "integer":
            out = round_half_away_to_int(col)
            violation = violation | (col.isNotNull() & out.isNull())
            exprs.append(out.alias(name))
        else:
            exprs.append(col.cast(target).alias(name))
    return curated.select(*keep, *exprs, violation.alias("violation"))


def required_columns(spec: DatasetSpec) -> tuple[str, ...]:
    """Columns the warehouse declares NOT NULL: date, gender and the key."""
    return ("date", "gender", spec.key)


def null_violation_list(spec: DatasetSpec) -> Column:
    """Names of the required columns that are NULL in a row, in declaration order."""
    return F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required_columns(spec)])
    )


def not_null_violations(curated: DataFrame, spec: DatasetSpec | str) -> DataFrame:
    """Rows of one dataset's curated batch that break a NOT NULL rule.

    Columns: run_month, dataset, row_key, violations (names of the NULL columns).
    """
    spec = spec_for(spec) if isinstance(spec, str) else spec
    return (
        curated.select(
            "run_month",
            F.lit(spec.name).alias("dataset"),
            F.col(spec.key).alias("row_key"),
            null_violation_list(spec).alias("violations"),
        )
        .filter(F.size("violations") > 0)
    )


def duplicate_keys(curated: DataFrame, spec: DatasetSpec | str) -> DataFrame:
    """Keys occurring more than once within one run month of one dataset's curated rows.

    ``copies`` counts the rows, ``n_variants`` the distinct full rows among them.
    Both aggregate partially before the shuffle, so a key repeated a million
    times crosses the network once per map task.
    Columns: run_month, dataset, row_key, copies, n_variants.
    """
    spec = spec_for(spec) if isinstance(spec, str) else spec
    row = F.struct(*[F.col(c) for c in spec.curated_columns])
    return (
        curated.filter(F.col(spec.key).isNotNull())
        .groupBy("run_month", F.col(spec.key).alias("row_key"))
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct(row).alias("n_variants"))
        .filter(F.col("copies") > 1)
        .select("run_month", F.lit(spec.name).alias("dataset"), "row_key", "copies", "n_variants")
    )


def key_conflicts(batch_keys: DataFrame, table_keys: DataFrame) -> DataFrame:
    """Distinct keys of a batch that the table already holds, with the earliest month holding them.

    ``batch_keys``: row_key.  ``table_keys``: row_key, run_month.  The table side
    is reduced to one row per key before the join.
    """
    held = table_keys.groupBy("row_key").agg(F.min("run_month").alias("first_run_month"))
    return batch_keys.select("row_key").distinct().join(held, "row_key", "inner")


def batch_gate_summary(conformed: DataFrame, spec: DatasetSpec, group: tuple[str, ...]) -> DataFrame:
    """Per batch (``group`` columns), the counts every gate needs, in one aggregation.

    Columns: the group, rows, null_rows, conversion_rows, distinct_keys, key_rows.
    A batch has a duplicate key when key_rows > distinct_keys.
    """
    req = [F.col(c).isNull() for c in required_columns(spec)]
    any_null = req[0]
    for r in req[1:]:
        any_null = any_null | r
    return conformed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(any_null, 1).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.col("violation"), 1).otherwise(0)).alias("conversion_rows"),
        F.countDistinct(spec.key).alias("distinct_keys"),
        F.count(spec.key).alias("key_rows"),
    )


def local_verdict() -> Column:
    """The first failing batch-local gate of a ``batch_gate_summary`` row, or NULL if all pass."""
    return (
        F.when(F.col("null_rows") > 0, F.lit("null_violation"))
        .when(F.col("conversion_rows") > 0, F.lit("conversion_violation"))
        .when(F.col("key_rows") > F.col("distinct_keys"), F.lit("duplicate_key"))
    )
