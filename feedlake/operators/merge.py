"""Merging monthly snapshots into one keyed table, and comparing snapshots.

Every run month republishes recent periods, sometimes with revised values.  The
merged table keeps one row per key from the latest run month that holds it.
Picking that row is a ``max`` over a struct whose first field is the run month,
so it aggregates partially on each task before the shuffle and stays correct
when one key has very many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.functions.labels import series_of_key
from feedlake.operators.datasets import DatasetSpec, measure_as_double, spec_for

# Tie-break order among different rows of one key within its latest run month,
# after the run month itself: the measure first, then the other columns.
MERGE_ORDER = {
    "population_trend": ("value", "date", "gender", "country", "category"),
    "average_first_marriage_age": ("age", "date", "gender", "country"),
    "gender_income": ("value", "unit", "date", "category", "employment_type", "gender"),
}


def merged_columns(spec: DatasetSpec) -> list[str]:
    """Columns of the merged table: key, the curated columns, then last_run_month."""
    return [spec.key, *[c for c, _ in spec.columns], "last_run_month"]


def latest_by_key(curated: DataFrame, spec: DatasetSpec | str) -> DataFrame:
    """One row per non-NULL key: the row of the latest run month (``run_month`` or ``last_run_month``).

    Among different rows of that month the greatest by ``MERGE_ORDER`` wins, NULL
    lowest.  Applying it again to its own output, or to output plus any month
    already applied, gives the same table.
    """
    spec = spec_for(spec) if isinstance(spec, str) else spec
    month = "run_month" if "run_month" in curated.columns else "last_run_month"
    order = MERGE_ORDER[spec.name]
    value_cols = [c for c, _ in spec.columns]
    ranked = F.struct(
        F.col(month).alias("_m"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(c) for c in value_cols],
    )
    best = (
        curated.filter(F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(F.max(ranked).alias("_best"))
    )
    return best.select(
        spec.key,
        *[F.col(f"_best.{c}").alias(c) for c in value_cols],
        F.col("_best._m").alias("last_run_month"),
    )


def measure_per_month(curated: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Per (key, run_month) of non-NULL keys, the greatest measure as double (NULL lowest)."""
    return (
        curated.filter(F.col(spec.key).isNotNull())
        .groupBy(F.col(spec.key).alias("row_key"), "run_month")
        .agg(F.max(measure_as_double(spec)).alias("v"))
    )


def value_revisions(curated: DataFrame, spec: DatasetSpec | str) -> DataFrame:
    """Keys whose value changed since the previous run month that published them.

    The per-month values are aggregated first (partial aggregation), then each
    key's months are compared in order with ``lag``; a key spans at most the
    number of run months, so its window stays small.
    """
    spec = spec_for(spec) if isinstance(spec, str) else spec
    per_month = measure_per_month(curated, spec)
    w = Window.partitionBy("row_key").orderBy("run_month")
    with_prev = per_month.select(
        "row_key",
        "run_month",
        F.lag("run_month").over(w).alias("prev_run_month"),
        F.lag("v").over(w).alias("prev_value"),
        F.col("v").alias("value"),
    )
    return with_prev.filter(
        F.col("prev_run_month").isNotNull() & ~F.col("value").eqNullSafe(F.col("prev_value"))
    ).select(
        F.lit(spec.name).alias("dataset"),
        "row_key",
        "run_month",
        "prev_run_month",
        "prev_value",
        "value",
    )


def snapshot_diff(curated: DataFrame, spec: DatasetSpec | str, old_month: str, new_month: str) -> DataFrame:
    """Keys added, removed or changed in value between two run months.

    One grouping by key with conditional aggregates; no join is needed.
    """
    spec = spec_for(spec) if isinstance(spec, str) else spec
    m = F.col("run_month")
    two = curated.filter(m.isin(old_month, new_month) & F.col(spec.key).isNotNull())
    measure = measure_as_double(spec)
    agg = two.groupBy(F.col(spec.key).alias("row_key")).agg(
        F.max(F.when(m == old_month, measure)).alias("old_value"),
        F.max(F.when(m == new_month, measure)).alias("new_value"),
        F.max((m == old_month).cast("int")).alias("in_old"),
        F.max((m == new_month).cast("int")).alias("in_new"),
    )
    change = (
        F.when(F.col("in_old") == 0, F.lit("added"))
        .when(F.col("in_new") == 0, F.lit("removed"))
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("changed"))
    )
    return agg.select("row_key", change.alias("change"), "old_value", "new_value").filter(
        F.col("change").isNotNull()
    )


def series_period_gaps(merged: DataFrame, spec: DatasetSpec | str) -> DataFrame:
    """Years missing inside each series of a merged table, between its first and last year.

    Each series' years are ordered with ``lead``; a step of more than one year is
    expanded into the years it skips, so only missing years are produced.  A
    merged key is its period text followed by its series, so (series, year) pairs
    are already unique and need no further grouping.
    """
    spec = spec_for(spec) if isinstance(spec, str) else spec
    years = (
        merged.filter(F.col("date").isNotNull())
        .select(series_of_key(spec.key).alias("series_id"), "date")
        .filter(F.col("series_id").isNotNull())
    )
    w = Window.partitionBy("series_id").orderBy("date")
    steps = years.select(
        "series_id",
        F.col("date").cast("long").alias("date"),
        F.lead("date").over(w).cast("long").alias("next_date"),
    )
    gaps = steps.filter(F.col("next_date") - F.col("date") > 1)
    return gaps.select(
        F.lit(spec.name).alias("dataset"),
        "series_id",
        F.explode(F.sequence(F.col("date") + 1, F.col("next_date") - 1)).alias("missing"),
    ).select("dataset", "series_id", F.col("missing").cast("int").alias("missing_date"))



def snapshot_drift(curated: DataFrame, spec: DatasetSpec | str) -> DataFrame:
    """Keys a run month silently dropped: present in the previous landed month, inside
    this month's period range, yet absent from this month.

    One row per run month that has a previous month: run_month, prev_run_month,
    n_keys (distinct non-NULL keys this month) and n_dropped.  The month sequence
    is a small table; keys are compared by joins on (run_month, key), so no
    month's keys are gathered in one place.
    """
    spec = spec_for(spec) if isinstance(spec, str) else spec
    keys = (
        curated.filter(F.col(spec.key).isNotNull())
        .select("run_month", F.col(spec.key).alias("row_key"), "date")
        .distinct()
    )
    months = curated.select("run_month").distinct()
    prev = months.select(
        "run_month", F.lag("run_month").over(Window.orderBy("run_month")).alias("prev_run_month")
    ).filter(F.col("prev_run_month").isNotNull())
    span = keys.groupBy("run_month").agg(
        F.count(F.lit(1)).alias("n_keys"), F.min("date").alias("lo"), F.max("date").alias("hi")
    )
    carried = (
        keys.withColumnRenamed("run_month", "prev_run_month")
        .join(prev, "prev_run_month")
        .join(span, "run_month")
        .filter(F.col("date").between(F.col("lo"), F.col("hi")))
    )
    dropped = carried.join(keys.select("run_month", "row_key"), ["run_month", "row_key"], "left_anti")
    n_dropped = dropped.groupBy("run_month").agg(F.count(F.lit(1)).alias("n_dropped"))
    return (
        prev.join(span, "run_month", "left")
        .join(n_dropped, "run_month", "left")
        .select(
            F.lit(spec.name).alias("dataset"),
            "run_month",
            "prev_run_month",
            F.coalesce("n_keys", F.lit(0)).alias("n_keys"),
            F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        )
    )
