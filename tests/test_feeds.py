"""Landing, readiness and listing classification on small made-up inputs."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from feedlake.operators import readiness, responses
from feedlake.plans import transform
from feedlake.sources.raw_zone import land_raw, scan_raw

T0 = dt.datetime(2024, 12, 30, 0, 0, 0)


def _responses(spark, rows):
    return spark.createDataFrame(
        rows,
        "response_id long, run_month string, dataset string, url string, attempt int, "
        "fetched_at timestamp, status int, body string, error string",
    )


def test_landing_takes_latest_accepted_attempt_and_whole_months_only(spark, tmp_dir):
    # Made-up fetch attempts, including failed and malformed responses.
    rows = [
        # url u1: ok, then a later failure: the ok attempt is accepted
        (1, "2024-12", "gender_income", "u1", 1, T0, 200, '[{"DT":"1"},{"DT":"1"}]', None),
        (2, "2024-12", "gender_income", "u1", 2, T0 + dt.timedelta(days=1), 500, None, "boom"),
        # url u2: two accepted attempts: the later one wins
        (3, "2024-12", "gender_income", "u2", 1, T0, 200, '[{"DT":"a"}]', None),
        (4, "2024-12", "gender_income", "u2", 2, T0 + dt.timedelta(hours=1), 200, '[{"DT":"b","X":"y"}]', None),
        # a month with one url never accepted: nothing of it lands
        (5, "2024-11", "gender_income", "u1", 1, T0, 200, '{"err":"30"}', None),
        (6, "2024-11", "gender_income", "u2", 1, T0, 200, '[{"DT":"c"}]', None),
        # an empty array is accepted and lands no rows
        (7, "2024-12", "population_trend", "p1", 1, T0, 200, "[]", None),
    ]
    records, status = responses.landed_records(_responses(spark, rows))
    got = sorted((r["response_id"], r["DT"]) for r in records.collect())
    assert got == [(1, "1"), (1, "1"), (4, "b")]
    landed = {(r["run_month"], r["dataset"]): r["landed"] for r in status.collect()}
    assert landed == {
        ("2024-12", "gender_income"): True,
        ("2024-11", "gender_income"): False,
        ("2024-12", "population_trend"): True,
    }
    root = os.path.join(tmp_dir, "raw")
    land_raw(records, root)
    assert scan_raw(spark, root, dataset="gender_income", run_month="2024-12").count() == 3
    # a rerun of one month replaces that month and leaves the others alone
    land_raw(records.filter("response_id = 4").withColumn("run_month", F.lit("2024-10")), root)
    assert scan_raw(spark, root, run_month="2024-12").count() == 3
    assert scan_raw(spark, root, run_month="2024-10").count() == 1


def _objects(spark, keys):
    rows = [(k, s, T0, '"abc"', "STANDARD") for k, s in keys]
    return spark.createDataFrame(
        rows, "object_key string, size long, last_modified timestamp, etag string, storage_class string"
    )


def test_readiness_reports_and_stops(spark):
    catalog = spark.createDataFrame([("a",), ("b",), ("c",)], "dataset string")
    objects = _objects(
        spark,
        [
            ("trend/2024-12/a/a.json", 5),
            ("trend/2024-12/b/b.json", 0),
            ("trend/2024-12/a/csv/p.csv", 1),
            ("trend/2024-12/b/csv/_SUCCESS", 0),
        ],
    )
    expected = readiness.expected_pairs(catalog, ["2024-12"])
    raw = sorted(tuple(r) for r in readiness.raw_readiness(expected, objects).collect())
    assert raw == [("2024-12", "b", "empty"), ("2024-12", "c", "missing")]
    csv = sorted(tuple(r) for r in readiness.csv_readiness(expected, objects).collect())
    assert csv == [("2024-12", "a", 1, True), ("2024-12", "b", 0, False), ("2024-12", "c", 0, False)]
    with pytest.raises(readiness.NotReadyError):
        readiness.require_raw_ready(expected, objects)
    with pytest.raises(readiness.NotReadyError):
        readiness.require_csv_ready(expected, objects)


def test_transform_fails_on_unknown_dataset(spark, tmp_dir):
    raw = spark.createDataFrame(
        [("2024-12", "housing", "2023", "1")], "run_month string, dataset string, PRD_DE string, DT string"
    )
    with pytest.raises(transform.UnknownDatasetError):
        transform.transform_all(raw, tmp_dir)


def test_json_array_objects_read_one_row_per_element(spark, tmp_dir):
    from feedlake.sources.json_objects import scan_json_arrays

    # Made-up snapshots in the one-array-per-object layout: pretty-printed, with braces and quotes inside strings, empty.
    awkward = ["{", "}", '"{', "a {}, {b", '\\', '\\"{"', "x" * 300, '[{"DT":"1"}]']
    bodies = {
        "pretty": '[\n  {"PRD_DE": "2023", "DT": 1.50, "X": 5},\n  {"C1_NM": "\\uc804\\uccb4"}\n]\n',
        "awkward": json.dumps([{"PRD_DE": str(i), "DT": awkward[i % len(awkward)] * (i % 3)} for i in range(200)]),
        "empty": " [ ]\n",
    }
    for name, body in bodies.items():
        with open(os.path.join(tmp_dir, f"{name}.json"), "w", encoding="utf-8") as f:
            f.write(body)

    def read(name):
        rows = scan_json_arrays(spark, [os.path.join(tmp_dir, f"{name}.json")]).collect()
        return sorted((int(r.PRD_DE or 0), r.DT, r.C1_NM) for r in rows)

    assert read("pretty") == [(0, None, "전체"), (2023, "1.50", None)] and read("empty") == []
    expected = [(i, awkward[i % len(awkward)] * (i % 3), None) for i in range(200)]
    assert read("awkward") == expected
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert read("awkward") == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    with open(os.path.join(tmp_dir, "object.json"), "w", encoding="utf-8") as f:
        f.write('{"err": "20"}')
    with pytest.raises(Exception, match="JSON array"):
        read("object")


def test_command_line_runs_a_job(spark, data_root, tmp_dir):
    import subprocess
    import sys

    out = os.path.join(tmp_dir, "out")
    env = dict(
        os.environ,
        PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
        PYSPARK_SUBMIT_ARGS="--conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=8 pyspark-shell",
    )
    done = subprocess.run(
        [sys.executable, "-m", "feedlake", "report_income_gap", os.path.join(data_root, "sf0.001"), out],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(out).count() > 0


def test_only_complete_json_values_pass(spark):
    # Made-up response bodies, some of them damaged on purpose.
    bodies = {
        '[{"DT":"1"}]] junk': "not_json",
        '[{"DT":"1"}] x': "not_json",
        '[{"DT":"1"}],[2]': "not_json",
        '[{"DT":"1"}': "not_json",
        '[{"DT":"1","DT":"2"}]': "ok",
        ' [] ': "empty",
        '{"err":"x"}': "not_array",
        '[{"DT":"' + "7" * 21_000_000 + '"}]': "ok",
    }
    rows = [(i, "2024-01", "d", f"u{i}", 1, None, 200, body, None) for i, body in enumerate(bodies)]
    schema = "response_id long, run_month string, dataset string, url string, attempt int, fetched_at timestamp, status int, body string, error string"
    df = spark.createDataFrame(rows, schema)
    from feedlake.operators import responses

    got = {r.response_id: r.verdict for r in responses.validate_responses(df).collect()}
    assert [got[i] for i in range(len(rows))] == list(bodies.values())
    assert responses.explode_records(df.where("response_id = 7")).selectExpr("length(DT)").first()[0] == 21_000_000
