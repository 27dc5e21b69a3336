"""Jobs over landed statistics records: curation, quality checks, gates and merges.

Every job takes ``(spark, data_dir)``, reads its input tables from ``data_dir``
and returns a DataFrame.  Jobs whose purpose includes writing (snapshots,
quarantine tables, merged tables) write under a fresh folder in the session's
checkpoint location and return what they wrote, read back.

The ``*_SQL`` constants state what a job returns in DuckDB SQL over the same
tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.jobs.sql_fragments import (
    CURATED_INCOME_CTE,
    CURATED_MARRIAGE_CTE,
    CURATED_POPULATION_CTE,
    decimal_float_sql,
    lenient_int_sql,
)
from feedlake.operators import gates, merge, quality
from feedlake.operators.datasets import (
    AVERAGE_FIRST_MARRIAGE_AGE,
    GENDER_INCOME,
    POPULATION_TREND,
    SPECS,
    curate_dataset,
)
from feedlake.schemas import RAW_FIELDS
from feedlake.sources import csv_snapshot
from feedlake.sources.tables import read_table
from feedlake.workspace import new_run_dir


def raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_observations")


# --- curation ---------------------------------------------------------------


def curate_population_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population records typed, region-recoded and keyed; one row per raw row."""
    return curate_dataset(raw_observations(spark, data_dir), POPULATION_TREND)


def curate_marriage_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-marriage-age records: spouse recoded to sex, age truncated, keyed."""
    return curate_dataset(raw_observations(spark, data_dir), AVERAGE_FIRST_MARRIAGE_AGE)


def curate_gender_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income records: item label sanitised, sex recoded, value as float, keyed."""
    return curate_dataset(raw_observations(spark, data_dir), GENDER_INCOME)


CURATE_POPULATION_TREND_SQL = (
    f"WITH {CURATED_POPULATION_CTE} "
    "SELECT run_month, date, value, gender, country, category, trend_id FROM pop"
)

CURATE_MARRIAGE_AGE_SQL = (
    f"WITH {CURATED_MARRIAGE_CTE} SELECT run_month, date, gender, age, country, age_id FROM mar"
)

CURATE_GENDER_INCOME_SQL = (
    f"WITH {CURATED_INCOME_CTE} "
    "SELECT run_month, date, category, unit, employment_type, gender, value, income_id FROM inc"
)


def csv_snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated income rows as one header-CSV snapshot per run month and read every part back."""
    curated = curate_gender_income(spark, data_dir)
    root = new_run_dir(spark, "csv_snapshot_roundtrip")
    csv_snapshot.write_partitioned_snapshots(curated, root, ("run_month",))
    return csv_snapshot.read_snapshot(
        spark, root, GENDER_INCOME.curated_schema, partition_cols=("run_month",)
    )


# --- raw quality ------------------------------------------------------------


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed dataset-month: rows, repeats, missing and unparsable periods and values."""
    return quality.quality_profile(raw_observations(spark, data_dir))


_BAD_PERIOD_SQL = f"(PRD_DE IS NOT NULL AND {lenient_int_sql('PRD_DE')} IS NULL)"
_BAD_VALUE_SQL = (
    "(DT IS NOT NULL AND (CASE WHEN dataset = 'average_first_marriage_age' "
    f"THEN CAST({lenient_int_sql('DT')} AS DOUBLE) "
    f"ELSE CAST({decimal_float_sql('DT')} AS DOUBLE) END) IS NULL)"
)

RAW_QUALITY_PROFILE_SQL = f"""
WITH d AS (
  SELECT run_month, dataset, count(*) AS n_distinct
  FROM (SELECT DISTINCT * FROM raw_observations) GROUP BY run_month, dataset
)
SELECT run_month, dataset, count(*) AS n_rows, count(*) - any_value(n_distinct) AS n_repeats,
       count(*) FILTER (WHERE PRD_DE IS NULL) AS n_null_period,
       count(*) FILTER (WHERE {_BAD_PERIOD_SQL}) AS n_bad_period,
       count(*) FILTER (WHERE DT IS NULL) AS n_null_value,
       count(*) FILTER (WHERE {_BAD_VALUE_SQL}) AS n_bad_value
FROM raw_observations JOIN d USING (run_month, dataset)
GROUP BY run_month, dataset
"""


def quarantine_unparsable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside raw rows with unparsable period or value text, written to their own table."""
    rows = quality.quarantine(raw_observations(spark, data_dir))
    path = new_run_dir(spark, "quarantine_unparsable_values")
    rows.write.mode("overwrite").partitionBy("dataset").parquet(path)
    return spark.read.parquet(path).select(*rows.columns)


QUARANTINE_UNPARSABLE_VALUES_SQL = f"""
SELECT run_month, dataset, PRD_DE, DT, C1_NM_ENG, C1_NM, C2_NM, C2_NM_ENG, ITM_NM_ENG, UNIT_NM,
       CASE WHEN {_BAD_PERIOD_SQL} AND {_BAD_VALUE_SQL} THEN 'bad_period_and_value'
            WHEN {_BAD_PERIOD_SQL} THEN 'bad_period' ELSE 'bad_value' END AS reason
FROM raw_observations WHERE {_BAD_PERIOD_SQL} OR {_BAD_VALUE_SQL}
"""


def label_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label spellings that differ only in case or outer spaces and so escape exact recodes."""
    return quality.label_case_variants(raw_observations(spark, data_dir))


LABEL_CASE_VARIANTS_SQL = """
WITH s AS (
  SELECT dataset, 'C1_NM_ENG' AS field, C1_NM_ENG AS label FROM raw_observations
  UNION ALL SELECT dataset, 'C1_NM', C1_NM FROM raw_observations
  UNION ALL SELECT dataset, 'C2_NM', C2_NM FROM raw_observations
  UNION ALL SELECT dataset, 'C2_NM_ENG', C2_NM_ENG FROM raw_observations
  UNION ALL SELECT dataset, 'ITM_NM_ENG', ITM_NM_ENG FROM raw_observations
), l AS (
  SELECT dataset, field, label, lower(trim(label, ' ')) AS normal_form, count(*) AS n_rows
  FROM s WHERE label IS NOT NULL GROUP BY ALL
)
SELECT dataset, field, normal_form, label, n_rows FROM l
WHERE (dataset, field, normal_form) IN (
  SELECT (dataset, field, normal_form) FROM l GROUP BY ALL HAVING count(*) > 1)
"""


def unmapped_gender_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex and spouse labels that the exact recodes leave unmapped, with row counts."""
    return quality.unmapped_gender_labels(raw_observations(spark, data_dir))


UNMAPPED_GENDER_LABELS_SQL = """
SELECT dataset, label, count(*) AS n_rows FROM (
  SELECT dataset, ITM_NM_ENG AS label FROM raw_observations
  WHERE dataset = 'average_first_marriage_age' AND ITM_NM_ENG IS DISTINCT FROM 'Husband'
    AND ITM_NM_ENG IS DISTINCT FROM 'Wife'
  UNION ALL
  SELECT dataset, C2_NM_ENG FROM raw_observations
  WHERE dataset = 'gender_income' AND C2_NM_ENG IS DISTINCT FROM 'Male'
    AND C2_NM_ENG IS DISTINCT FROM 'Female'
) GROUP BY dataset, label
"""


def sanitize_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct income item labels that sanitise to the same category."""
    return quality.sanitize_key_collisions(raw_observations(spark, data_dir))


SANITIZE_KEY_COLLISIONS_SQL = """
WITH l AS (
  SELECT ITM_NM_ENG AS label, translate(ITM_NM_ENG, ' /&', '___') AS category, count(*) AS n_rows
  FROM raw_observations WHERE dataset = 'gender_income' AND ITM_NM_ENG IS NOT NULL GROUP BY 1, 2
)
SELECT category, label, n_rows FROM l
WHERE category IN (SELECT category FROM l GROUP BY category HAVING count(*) > 1)
"""


def scan_raw_snapshot(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "gender_income",
    run_month: str = "2024-12",
) -> DataFrame:
    """One landed dataset-month with every raw field as text, unchanged."""
    raw = raw_observations(spark, data_dir)
    return raw.filter((F.col("dataset") == dataset) & (F.col("run_month") == run_month)).select(
        *RAW_FIELDS
    )


SCAN_RAW_SNAPSHOT_SQL = (
    f"SELECT {', '.join(RAW_FIELDS)} FROM raw_observations "
    "WHERE dataset = 'gender_income' AND run_month = '2024-12'"
)


def raw_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records repeated within one landed snapshot, with their copy count."""
    return quality.duplicate_records(raw_observations(spark, data_dir))


RAW_DUPLICATE_RECORDS_SQL = (
    f"SELECT run_month, dataset, {', '.join(RAW_FIELDS)}, count(*) AS copies "
    "FROM raw_observations GROUP BY ALL HAVING count(*) > 1"
)


# --- gates ------------------------------------------------------------------


def conform_population_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated population rows in warehouse types, with values that cannot fit flagged."""
    curated = curate_population_trend(spark, data_dir)
    return gates.conform(curated, POPULATION_TREND, keep=("run_month",))


CONFORM_POPULATION_TREND_SQL = f"""
WITH {CURATED_POPULATION_CTE}
SELECT run_month, date,
       TRY_CAST(round(CAST(CAST(value AS VARCHAR) AS DOUBLE)) AS INTEGER) AS value,
       gender, country, category, trend_id,
       value IS NOT NULL AND TRY_CAST(round(CAST(CAST(value AS VARCHAR) AS DOUBLE)) AS INTEGER) IS NULL
         AS violation
FROM pop
"""


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows that break the warehouse NOT NULL rules, naming the NULL columns."""
    raw = raw_observations(spark, data_dir)
    parts = [gates.not_null_violations(curate_dataset(raw, s), s) for s in SPECS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys occurring more than once within one dataset-month batch."""
    raw = raw_observations(spark, data_dir)
    parts = [gates.duplicate_keys(curate_dataset(raw, s), s) for s in SPECS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_conflicts(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "gender_income",
    run_month: str = "2024-12",
) -> DataFrame:
    """Keys of one month's batch already held by the table loaded from earlier months."""
    spec = SPECS[dataset]
    curated = curate_dataset(raw_observations(spark, data_dir), spec)
    keyed = curated.filter(F.col(spec.key).isNotNull()).select(
        F.col(spec.key).alias("row_key"), "run_month"
    )
    batch = keyed.filter(F.col("run_month") == run_month)
    table = keyed.filter(F.col("run_month") < run_month)
    return gates.key_conflicts(batch, table).select(
        F.lit(dataset).alias("dataset"),
        F.lit(run_month).alias("run_month"),
        "row_key",
        "first_run_month",
    )


KEY_CONFLICTS_SQL = f"""
WITH {CURATED_INCOME_CTE}
SELECT 'gender_income' AS dataset, '2024-12' AS run_month, b.income_id AS row_key,
       min(t.run_month) AS first_run_month
FROM (SELECT DISTINCT income_id FROM inc WHERE run_month = '2024-12' AND income_id IS NOT NULL) b
JOIN inc t ON t.income_id = b.income_id AND t.run_month < '2024-12'
GROUP BY b.income_id
"""


def preview_batch(spark: SparkSession, data_dir: str, run_month: str = "2024-12") -> DataFrame:
    """The first five rows of one income batch in key order, as shown before a load."""
    curated = curate_gender_income(spark, data_dir).filter(F.col("run_month") == run_month)
    cols = ["date", "category", "unit", "employment_type", "gender", "value", "income_id"]
    rows = curated.select(*[F.col(c).cast("double") if c == "value" else F.col(c) for c in cols])
    order = [F.col("income_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in cols if c != "income_id"
    ]
    return rows.orderBy(*order).limit(5)


PREVIEW_BATCH_SQL = f"""
WITH {CURATED_INCOME_CTE}
SELECT date, category, unit, employment_type, gender, CAST(value AS DOUBLE) AS value, income_id
FROM inc WHERE run_month = '2024-12'
ORDER BY income_id ASC NULLS FIRST, date ASC NULLS FIRST, category ASC NULLS FIRST,
         unit ASC NULLS FIRST, employment_type ASC NULLS FIRST, gender ASC NULLS FIRST,
         value ASC NULLS FIRST
LIMIT 5
"""


# --- merges -----------------------------------------------------------------


def _merge_all(spark: SparkSession, data_dir: str, spec) -> DataFrame:
    from feedlake.sources.warehouse import MergedTable

    curated = curate_dataset(raw_observations(spark, data_dir), spec)
    table = MergedTable(new_run_dir(spark, f"upsert_{spec.name}"), spec)
    table.merge(curated)
    return table.read(spark)


def upsert_population_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run month merged into one population table; the latest month's row wins."""
    return _merge_all(spark, data_dir, POPULATION_TREND)


def upsert_marriage_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run month merged into one first-marriage-age table; the latest month's row wins."""
    return _merge_all(spark, data_dir, AVERAGE_FIRST_MARRIAGE_AGE)


def upsert_gender_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run month merged into one income table; the latest month's row wins."""
    return _merge_all(spark, data_dir, GENDER_INCOME)


def merged_rows(spark: SparkSession, data_dir: str, spec) -> DataFrame:
    """The merged table of one dataset, computed without writing it."""
    curated = curate_dataset(raw_observations(spark, data_dir), spec)
    return merge.latest_by_key(curated, spec)


UPSERT_POPULATION_TREND_SQL = f"""
WITH {CURATED_POPULATION_CTE}
SELECT trend_id, date, value, gender, country, category, run_month AS last_run_month
FROM pop WHERE trend_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trend_id ORDER BY run_month DESC, value DESC NULLS LAST,
  date DESC NULLS LAST, gender DESC NULLS LAST, country DESC NULLS LAST,
  category DESC NULLS LAST) = 1
"""

UPSERT_MARRIAGE_AGE_SQL = f"""
WITH {CURATED_MARRIAGE_CTE}
SELECT age_id, date, gender, age, country, run_month AS last_run_month
FROM mar WHERE age_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY age_id ORDER BY run_month DESC, age DESC NULLS LAST,
  date DESC NULLS LAST, gender DESC NULLS LAST, country DESC NULLS LAST) = 1
"""

UPSERT_GENDER_INCOME_SQL = f"""
WITH {CURATED_INCOME_CTE}
SELECT income_id, date, category, unit, employment_type, gender, value, run_month AS last_run_month
FROM inc WHERE income_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY income_id ORDER BY run_month DESC, value DESC NULLS LAST,
  unit DESC NULLS LAST, date DESC NULLS LAST, category DESC NULLS LAST,
  employment_type DESC NULLS LAST, gender DESC NULLS LAST) = 1
"""


def value_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that changed between consecutive run months publishing the same key."""
    raw = raw_observations(spark, data_dir)
    parts = [merge.value_revisions(curate_dataset(raw, s), s) for s in SPECS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "gender_income",
    old_month: str = "2024-11",
    new_month: str = "2024-12",
) -> DataFrame:
    """Keys added, removed or changed in value between two run months of one dataset."""
    spec = SPECS[dataset]
    curated = curate_dataset(raw_observations(spark, data_dir), spec)
    return merge.snapshot_diff(curated, spec, old_month, new_month)


SNAPSHOT_DIFF_SQL = f"""
WITH {CURATED_INCOME_CTE},
v AS (SELECT income_id AS row_key, run_month, max(CAST(value AS DOUBLE)) AS v
      FROM inc WHERE income_id IS NOT NULL AND run_month IN ('2024-11', '2024-12') GROUP BY 1, 2),
a AS (SELECT * FROM v WHERE run_month = '2024-11'),
b AS (SELECT * FROM v WHERE run_month = '2024-12')
SELECT coalesce(a.row_key, b.row_key) AS row_key,
       CASE WHEN a.row_key IS NULL THEN 'added' WHEN b.row_key IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       a.v AS old_value, b.v AS new_value
FROM a FULL OUTER JOIN b ON a.row_key = b.row_key
WHERE a.row_key IS NULL OR b.row_key IS NULL OR a.v IS DISTINCT FROM b.v
"""


def series_period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years missing inside each merged series between its first and last year."""
    parts = [
        merge.series_period_gaps(merged_rows(spark, data_dir, s), s) for s in SPECS.values()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _violations_sql(key: str) -> str:
    return (
        "list_filter([CASE WHEN date IS NULL THEN 'date' END, "
        "CASE WHEN gender IS NULL THEN 'gender' END, "
        f"CASE WHEN {key} IS NULL THEN '{key}' END], lambda x: x IS NOT NULL)"
    )


NOT_NULL_VIOLATIONS_SQL = f"""
WITH {CURATED_POPULATION_CTE}, {CURATED_MARRIAGE_CTE}, {CURATED_INCOME_CTE}
SELECT * FROM (
  SELECT run_month, 'population_trend' AS dataset, trend_id AS row_key,
         {_violations_sql('trend_id')} AS violations FROM pop
  UNION ALL
  SELECT run_month, 'average_first_marriage_age', age_id, {_violations_sql('age_id')} FROM mar
  UNION ALL
  SELECT run_month, 'gender_income', income_id, {_violations_sql('income_id')} FROM inc
) WHERE len(violations) > 0
"""

DUPLICATE_KEYS_SQL = f"""
WITH {CURATED_POPULATION_CTE}, {CURATED_MARRIAGE_CTE}, {CURATED_INCOME_CTE}
SELECT * FROM (
  SELECT run_month, 'population_trend' AS dataset, trend_id AS row_key, count(*) AS copies,
         count(DISTINCT {{'d': date, 'v': value, 'g': gender, 'c': country, 'k': category}})
           AS n_variants
  FROM pop WHERE trend_id IS NOT NULL GROUP BY run_month, trend_id
  UNION ALL
  SELECT run_month, 'average_first_marriage_age', age_id, count(*),
         count(DISTINCT {{'d': date, 'g': gender, 'a': age, 'c': country}})
  FROM mar WHERE age_id IS NOT NULL GROUP BY run_month, age_id
  UNION ALL
  SELECT run_month, 'gender_income', income_id, count(*),
         count(DISTINCT {{'d': date, 'k': category, 'u': unit, 'e': employment_type, 'g': gender,
                         'v': value}})
  FROM inc WHERE income_id IS NOT NULL GROUP BY run_month, income_id
) WHERE copies > 1
"""

VALUE_REVISIONS_SQL = f"""
WITH {CURATED_POPULATION_CTE}, {CURATED_MARRIAGE_CTE}, {CURATED_INCOME_CTE},
v AS (
  SELECT 'population_trend' AS dataset, trend_id AS row_key, run_month,
         max(CAST(value AS DOUBLE)) AS v FROM pop WHERE trend_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'average_first_marriage_age', age_id, run_month, max(CAST(age AS DOUBLE))
  FROM mar WHERE age_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'gender_income', income_id, run_month, max(CAST(value AS DOUBLE))
  FROM inc WHERE income_id IS NOT NULL GROUP BY ALL
), l AS (
  SELECT dataset, row_key, run_month,
         lag(run_month) OVER (PARTITION BY dataset, row_key ORDER BY run_month) AS prev_run_month,
         lag(v) OVER (PARTITION BY dataset, row_key ORDER BY run_month) AS prev_value, v AS value
  FROM v
)
SELECT * FROM l WHERE prev_run_month IS NOT NULL AND value IS DISTINCT FROM prev_value
"""

SERIES_PERIOD_GAPS_SQL = f"""
WITH up AS ({UPSERT_POPULATION_TREND_SQL}), um AS ({UPSERT_MARRIAGE_AGE_SQL}),
ui AS ({UPSERT_GENDER_INCOME_SQL}),
s AS (
  SELECT 'population_trend' AS dataset, substr(trend_id, strpos(trend_id, '_') + 1) AS series_id,
         date FROM up
  UNION ALL SELECT 'average_first_marriage_age', substr(age_id, strpos(age_id, '_') + 1), date FROM um
  UNION ALL SELECT 'gender_income', substr(income_id, strpos(income_id, '_') + 1), date FROM ui
), b AS (SELECT dataset, series_id, min(date) AS lo, max(date) AS hi FROM s GROUP BY ALL),
y AS (SELECT dataset, series_id, CAST(unnest(generate_series(lo + 1, hi - 1)) AS INTEGER) AS missing_date
      FROM b WHERE hi - lo > 1)
SELECT * FROM y
WHERE (dataset, series_id, missing_date) NOT IN (SELECT (dataset, series_id, date) FROM s)
"""


def raw_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and run month, keys of the previous landed month dropped inside this month's period range."""
    raw = raw_observations(spark, data_dir)
    parts = [merge.snapshot_drift(curate_dataset(raw, s), s) for s in SPECS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _drift_sql(alias: str, key: str, name: str) -> str:
    return f"""
  SELECT '{name}' AS dataset, m.run_month, m.prev_run_month,
         (SELECT count(DISTINCT {key}) FROM {alias} x WHERE x.run_month = m.run_month
            AND {key} IS NOT NULL) AS n_keys,
         (SELECT count(*) FROM (SELECT DISTINCT {key}, date FROM {alias} p
            WHERE p.run_month = m.prev_run_month AND {key} IS NOT NULL
              AND date BETWEEN (SELECT min(date) FROM {alias} c WHERE c.run_month = m.run_month
                                  AND {key} IS NOT NULL)
                           AND (SELECT max(date) FROM {alias} c WHERE c.run_month = m.run_month
                                  AND {key} IS NOT NULL)
              AND {key} NOT IN (SELECT {key} FROM {alias} c WHERE c.run_month = m.run_month
                                  AND {key} IS NOT NULL))) AS n_dropped
  FROM (SELECT run_month, lag(run_month) OVER (ORDER BY run_month) AS prev_run_month
        FROM (SELECT DISTINCT run_month FROM {alias})) m
  WHERE m.prev_run_month IS NOT NULL"""


RAW_SNAPSHOT_DRIFT_SQL = (
    f"WITH {CURATED_POPULATION_CTE}, {CURATED_MARRIAGE_CTE}, {CURATED_INCOME_CTE} "
    + _drift_sql("pop", "trend_id", "population_trend")
    + " UNION ALL "
    + _drift_sql("mar", "age_id", "average_first_marriage_age")
    + " UNION ALL "
    + _drift_sql("inc", "income_id", "gender_income")
)
