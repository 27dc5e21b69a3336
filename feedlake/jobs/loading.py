"""End-to-end jobs: transform snapshots, replayed loads and the monthly refresh.

Each takes ``(spark, data_dir)``, writes under a fresh folder in the session's
checkpoint location and returns a summary DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlake.jobs.sql_fragments import (
    CURATED_INCOME_CTE,
    CURATED_MARRIAGE_CTE,
    CURATED_POPULATION_CTE,
)
from feedlake.functions.periods import default_run_months, due_run_months
from feedlake.jobs.feeds import FEED_HEALTH_REPORT_SQL, LAND_RAW_SNAPSHOTS_SQL, SNAPSHOT_STATUS_BOARD_SQL
from feedlake.operators.datasets import SPECS
from feedlake.operators.readiness import expected_pairs
from feedlake.plans import catch_up, history, loads, refresh, transform
from feedlake.plans.bucket import transform_bucket as transform_objects
from feedlake.sources.tables import read_table
from feedlake.workspace import new_run_dir


def transform_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate every landed dataset-month into a header-CSV snapshot; rows and bad keys per snapshot."""
    raw = read_table(spark, data_dir, "raw_observations")
    root = new_run_dir(spark, "transform_snapshot")
    names = transform.transform_all(raw, root)
    return transform.snapshot_summary(spark, raw, root, names)


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the monthly loads in order into empty keyed tables; a key conflict rejects a batch."""
    raw = read_table(spark, data_dir, "raw_observations")
    return loads.replay_loads(spark, raw, new_run_dir(spark, "append_table"), on_conflict="error")


def append_table_skip_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the monthly loads in rerun-safe mode: keys already loaded are skipped."""
    raw = read_table(spark, data_dir, "raw_observations")
    return loads.replay_loads(
        spark, raw, new_run_dir(spark, "append_table_skip_existing"), on_conflict="skip"
    )


def monthly_refresh(spark: SparkSession, data_dir: str, run_month: str = "2024-12") -> DataFrame:
    """One run month through landing, curation and gated load into empty tables."""
    return refresh.refresh_month(
        spark,
        read_table(spark, data_dir, "feed_catalog"),
        read_table(spark, data_dir, "feed_responses"),
        run_month,
        new_run_dir(spark, "monthly_refresh"),
    )


def refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run month in order from fetched responses into lasting keyed tables."""
    responses = read_table(spark, data_dir, "feed_responses")
    return history.refresh_history(spark, responses, new_run_dir(spark, "refresh_history"))


def catch_up_refresh(spark: SparkSession, data_dir: str, first: date = date(2022, 1, 1), last: date = date(2024, 12, 31)) -> DataFrame:
    """Every dataset-month due between two days brought up to date by the stages that the bucket still lacks."""
    expected = expected_pairs(read_table(spark, data_dir, "feed_catalog"), due_run_months(first, last))
    tables = (read_table(spark, data_dir, name) for name in ("bucket_objects", "raw_observations", "feed_responses"))
    return catch_up.catch_up(spark, expected, *tables, new_run_dir(spark, "catch_up_refresh"))


def transform_bucket(spark: SparkSession, bucket: str, dataset: str | None = None, run_month: str | None = None) -> DataFrame:
    """Curate the raw snapshots of an existing bucket where they lie: all, or those of one dataset or run month."""
    datasets = [dataset] if dataset else list(SPECS)
    return transform_objects(spark, bucket, datasets, [run_month] if run_month else default_run_months())


# --- reference SQL ------------------------------------------------------------

_KEYED_CTE = f"""
{CURATED_POPULATION_CTE}, {CURATED_MARRIAGE_CTE}, {CURATED_INCOME_CTE},
keyed AS (
  SELECT run_month, 'population_trend' AS dataset, date, gender, trend_id AS row_key,
         value IS NOT NULL AND TRY_CAST(round(CAST(CAST(value AS VARCHAR) AS DOUBLE)) AS INTEGER)
           IS NULL AS conv
  FROM pop
  UNION ALL
  SELECT run_month, 'average_first_marriage_age', date, gender, age_id, false FROM mar
  UNION ALL
  SELECT run_month, 'gender_income', date, gender, income_id, false FROM inc
)"""

TRANSFORM_SNAPSHOT_SQL = f"""
WITH {_KEYED_CTE}
SELECT run_month, dataset, count(*) AS rows_in, count(*) AS rows_out,
       count(*) FILTER (WHERE row_key IS NULL) AS null_keys, count(DISTINCT row_key) AS distinct_keys
FROM keyed GROUP BY run_month, dataset
"""

APPEND_TABLE_SKIP_EXISTING_SQL = f"""
WITH {_KEYED_CTE},
b AS (
  SELECT dataset, run_month, count(*) AS rows,
         CASE WHEN bool_or(date IS NULL OR gender IS NULL OR row_key IS NULL) THEN 'null_violation'
              WHEN bool_or(conv) THEN 'conversion_violation'
              WHEN count(row_key) > count(DISTINCT row_key) THEN 'duplicate_key' END AS verdict
  FROM keyed GROUP BY dataset, run_month
),
ok AS (SELECT k.* FROM keyed k JOIN b USING (dataset, run_month) WHERE b.verdict IS NULL),
first AS (SELECT dataset, row_key, min(run_month) AS first_month FROM ok GROUP BY ALL),
n AS (SELECT ok.dataset, ok.run_month, count(*) AS appended FROM ok
      JOIN first f ON f.dataset = ok.dataset AND f.row_key = ok.row_key
      WHERE f.first_month = ok.run_month GROUP BY ALL)
SELECT b.dataset, b.run_month, b.rows,
       CASE WHEN b.verdict IS NULL THEN coalesce(n.appended, 0) ELSE 0 END AS appended,
       CASE WHEN b.verdict IS NULL THEN b.rows - coalesce(n.appended, 0) ELSE 0 END AS skipped,
       coalesce(b.verdict, 'appended') AS verdict
FROM b LEFT JOIN n USING (dataset, run_month)
"""

REFRESH_HISTORY_SQL = f"""
WITH raw_observations AS (SELECT * FROM ({LAND_RAW_SNAPSHOTS_SQL})), {_KEYED_CTE.strip()},
arrivals AS (SELECT *, date IS NULL OR gender IS NULL OR row_key IS NULL OR conv AS faulty FROM keyed),
firsts AS (
  SELECT dataset, run_month, count(*) AS n FROM (
    SELECT dataset, row_key, min(run_month) AS run_month FROM arrivals WHERE NOT faulty GROUP BY dataset, row_key
  ) GROUP BY dataset, run_month
), landed AS (
  SELECT dataset, run_month, count(*) AS n, count(*) FILTER (WHERE faulty) AS faulty FROM arrivals GROUP BY dataset, run_month
), months AS (
  SELECT h.run_month, h.dataset, CASE WHEN h.landed THEN 'loaded' ELSE 'not_landed' END AS outcome,
         coalesce(l.n, 0) AS landed_rows, coalesce(f.n, 0) AS appended,
         coalesce(l.n - l.faulty, 0) - coalesce(f.n, 0) AS skipped, coalesce(l.faulty, 0) AS quarantined
  FROM ({FEED_HEALTH_REPORT_SQL}) h LEFT JOIN landed l USING (run_month, dataset) LEFT JOIN firsts f USING (run_month, dataset)
)
SELECT *, CAST(sum(appended) OVER (PARTITION BY dataset ORDER BY run_month) AS BIGINT) AS table_rows FROM months
"""

CATCH_UP_REFRESH_SQL = f"""
WITH actions AS (
  SELECT DISTINCT run_month, dataset,
         CASE WHEN n_csv > 0 THEN 'none' WHEN raw_state = 'present' THEN 'transform' ELSE 'fetch' END AS action
  FROM ({SNAPSHOT_STATUS_BOARD_SQL})
), landing AS (SELECT run_month, dataset, landed FROM ({FEED_HEALTH_REPORT_SQL})),
raw_observations AS (
  SELECT r.* FROM main.raw_observations r JOIN actions USING (run_month, dataset) WHERE action = 'transform'
  UNION ALL BY NAME
  SELECT r.* EXCLUDE (response_id) FROM ({LAND_RAW_SNAPSHOTS_SQL}) r JOIN actions USING (run_month, dataset) WHERE action = 'fetch'
), {_KEYED_CTE.strip()},
counts AS (SELECT run_month, dataset, count(*) AS rows_out, count(DISTINCT row_key) AS distinct_keys FROM keyed GROUP BY ALL),
outcomes AS (SELECT a.*, action <> 'fetch' OR coalesce(landed, false) AS done FROM actions a LEFT JOIN landing USING (run_month, dataset))
SELECT run_month, dataset, action, done,
       CASE WHEN done AND action <> 'none' THEN coalesce(rows_out, 0) END AS rows_out,
       CASE WHEN done AND action <> 'none' THEN coalesce(distinct_keys, 0) END AS distinct_keys
FROM outcomes LEFT JOIN counts USING (run_month, dataset)
"""
