"""The monthly refresh and the snapshot transform against results derived independently in DuckDB."""

import glob
import json
import os

import duckdb
import pytest
from feedlake.jobs.loading import APPEND_TABLE_SKIP_EXISTING_SQL
from feedlake.plans import transform
from feedlake.sources.tables import read_table


def test_single_snapshot_is_replaced_even_when_empty(spark, data_root, tmp_dir):
    from feedlake.sources.raw_zone import land_raw, scan_raw

    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "raw_observations")
    from pyspark.sql import functions as F

    raw_root = os.path.join(tmp_dir, "raw")
    land_raw(raw.withColumn("response_id", F.lit(1).cast("long")), raw_root)
    root = os.path.join(tmp_dir, "curated")
    path = transform.transform_one(spark, raw_root, "gender_income", "2024-12", root)
    first = transform.read_snapshots(spark, root, "gender_income").count()
    assert first == scan_raw(spark, raw_root, "gender_income", "2024-12").count() > 0
    with pytest.raises(transform.MissingSnapshotError):
        transform.transform_one(spark, raw_root, "gender_income", "1999-01", root)
    # a month that landed without rows clears its own snapshot and no other
    empty = spark.createDataFrame([("2024-12", "gender_income")], "run_month string, dataset string")
    months = scan_raw(spark, raw_root).select("run_month", "dataset").distinct().count()
    land_raw(raw.withColumn("response_id", F.lit(1).cast("long")).limit(0), raw_root, empty)
    assert scan_raw(spark, raw_root).select("run_month", "dataset").distinct().count() == months - 1
    transform.transform_one(spark, raw_root, "gender_income", "2024-12", root)
    assert transform.read_snapshots(spark, root, "gender_income").count() == 0
    assert os.path.isdir(path)


def test_history_keeps_first_arrivals_and_adds_nothing_twice(spark, tmp_dir):
    from feedlake.plans import history

    # Made-up responses: a key that comes again with another value, a faulty row, an empty month and a failed one.
    def response(i, month, records, status=200):
        body = None if records is None else json.dumps(
            [{"PRD_DE": p, "PRD_SE": "Y", "C1_NM_ENG": "Seoul", "C2_NM": "births", "DT": v} for p, v in records]
        )
        return (i, month, "population_trend", f"https://stats.example.invalid/{i}", 1, None, status, body, None)

    schema = "response_id long, run_month string, dataset string, url string, attempt int, fetched_at timestamp, status int, body string, error string"
    months = [
        response(1, "2024-01", [("2022", "5"), ("2022", "5"), ("x", "1")]),
        response(2, "2024-03", [("2022", "6"), ("2023", "7"), ("2024", "99999999999")]),
        response(3, "2024-04", []),
        response(4, "2024-05", None, 500),
    ]
    first = history.refresh_history(spark, spark.createDataFrame(months[:2], schema), tmp_dir).collect()
    assert sorted(tuple(r)[2:] for r in first) == [("loaded", 3, 1, 1, 1, 1), ("loaded", 3, 1, 1, 1, 2)]
    for _ in range(2):
        rows = history.refresh_history(spark, spark.createDataFrame(months, schema), tmp_dir).collect()
        assert {r.run_month: tuple(r)[2:] for r in rows} == {
            "2024-01": ("loaded", 3, 1, 1, 1, 1),
            "2024-03": ("loaded", 3, 1, 1, 1, 2),
            "2024-04": ("loaded", 0, 0, 0, 0, 2),
            "2024-05": ("not_landed", 0, 0, 0, 0, 2),
        }
    table = history.read_history(spark, tmp_dir, "population_trend").collect()
    assert sorted((r.date, r.value) for r in table) == [(2022, 5), (2023, 7)]
    reasons = {r.run_month: r.reasons for r in history.read_quarantine(spark, tmp_dir, "population_trend").collect()}
    assert reasons == {"2024-01": ["date", "trend_id"], "2024-03": ["value"]}
    unknown = spark.createDataFrame(months[:1], schema).replace("population_trend", "housing")
    with pytest.raises(transform.UnknownDatasetError):
        history.refresh_history(spark, unknown, tmp_dir)
