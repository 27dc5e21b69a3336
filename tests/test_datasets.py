"""Curation of the three datasets on hand-worked records, and the shape of its plan."""

from pyspark.sql import Row

from feedlake.operators.datasets import SPECS, UnknownDatasetError, curate, spec_for
from feedlake.operators.gates import not_null_violations
from feedlake.schemas import RAW_RECORD

import pytest

GOLDEN = [
    ("population_trend",
     {"PRD_DE": "2023", "DT": "230000", "PRD_SE": "A", "C1_NM_ENG": "Whole country", "C2_NM": "출생"},
     [2023, 230000.0, "A", "Total", "출생", "2023_Total_출생"]),
    ("population_trend",
     {"PRD_DE": "2023", "DT": "-", "PRD_SE": "A", "C1_NM_ENG": "whole country", "C2_NM": "혼인"},
     [2023, None, "A", "whole country", "혼인", "2023_whole country_혼인"]),
    ("population_trend",
     {"PRD_DE": "2023", "DT": "2.5", "PRD_SE": "A", "C2_NM": "이혼"},
     [2023, 2.5, "A", None, "이혼", None]),
    ("average_first_marriage_age",
     {"PRD_DE": "2023", "DT": "33.97", "ITM_NM_ENG": "Husband", "C1_NM_ENG": "Whole country"},
     [2023, "M", 33, "Total", "2023_M_Total"]),
    ("average_first_marriage_age",
     {"PRD_DE": "2023", "DT": "31.45", "ITM_NM_ENG": "Wife", "C1_NM_ENG": "Seoul"},
     [2023, "F", 31, "Seoul", "2023_F_Seoul"]),
    ("average_first_marriage_age",
     {"PRD_DE": "2023 Q1", "DT": "32", "ITM_NM_ENG": "Both", "C1_NM_ENG": "Seoul"},
     [None, "Both", 32, "Seoul", None]),
    ("gender_income",
     {"PRD_DE": "2022", "DT": "410.5", "ITM_NM_ENG": "Bonus & overtime", "UNIT_NM": "천원",
      "C1_NM": "정규 근로자", "C2_NM_ENG": "Male"},
     [2022, "Bonus___overtime", "천원", "정규 근로자", "M", 410.5,
      "2022_Bonus___overtime_M_정규 근로자"]),
    ("gender_income",
     {"PRD_DE": "2022", "DT": "18000", "ITM_NM_ENG": "Wage/hour", "UNIT_NM": "원", "C1_NM": "전체",
      "C2_NM_ENG": "Female"},
     [2022, "Wage_hour", "원", "전체", "F", 18000.0, "2022_Wage_hour_F_전체"]),
    ("gender_income",
     {"PRD_DE": "2022", "DT": "18", "ITM_NM_ENG": "Wage hour", "UNIT_NM": "천원", "C1_NM": "전체",
      "C2_NM_ENG": "Female"},
     [2022, "Wage_hour", "천원", "전체", "F", 18.0, "2022_Wage_hour_F_전체"]),
]


def _raw(spark, records):
    rows = [Row(**{f.name: rec.get(f.name) for f in RAW_RECORD.fields}) for rec in records]
    return spark.createDataFrame(rows, RAW_RECORD)


@pytest.mark.parametrize("dataset", sorted(SPECS))
def test_golden_records(spark, dataset):
    cases = [(i, o) for d, i, o in GOLDEN if d == dataset]
    out = curate(_raw(spark, [i for i, _ in cases]), dataset).collect()
    assert [list(r) for r in out] == [o for _, o in cases]
    assert out[0].__fields__ == SPECS[dataset].curated_columns


def test_null_keys_fail_not_null_and_shared_keys_collide(spark):
    raw = _raw(spark, [i for d, i, _ in GOLDEN if d == "population_trend"])
    cur = curate(raw, "population_trend", keep=()).selectExpr("'2024-12' AS run_month", "*")
    bad = not_null_violations(cur, "population_trend").collect()
    assert [r["violations"] for r in bad] == [["trend_id"]]
    income = curate(_raw(spark, [i for d, i, _ in GOLDEN if d == "gender_income"]), "gender_income")
    keys = [r["income_id"] for r in income.collect()]
    assert keys.count("2022_Wage_hour_F_전체") == 2


def test_unknown_dataset_raises():
    with pytest.raises(UnknownDatasetError):
        spec_for("housing_prices")


@pytest.mark.parametrize("dataset", sorted(SPECS))
def test_curation_plan_has_no_shuffle_and_no_python(spark, data_root, capsys, dataset):
    from feedlake.operators.datasets import curate_dataset
    from feedlake.sources.tables import read_table

    raw = read_table(spark, f"{data_root}/sf0.01", "raw_observations")
    curate_dataset(raw, dataset).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert f"EqualTo(dataset,{dataset})" in plan


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_curation_keeps_every_row(spark, data_root, data_set):
    from pyspark.sql import functions as F

    from feedlake.operators.datasets import curate_dataset
    from feedlake.sources.tables import read_table

    raw = read_table(spark, f"{data_root}/{data_set}", "raw_observations")
    for name in SPECS:
        assert curate_dataset(raw, name).count() == raw.filter(F.col("dataset") == name).count()


def test_month_scan_prunes_partitions(spark, data_root, tmp_dir, capsys):
    from pyspark.sql import functions as F

    from feedlake.sources.raw_zone import land_raw, scan_raw
    from feedlake.sources.tables import read_table

    raw = read_table(spark, f"{data_root}/sf0.01", "raw_observations")
    root = f"{tmp_dir}/raw"
    land_raw(raw.withColumn("response_id", F.lit(0).cast("long")), root)
    scan = scan_raw(spark, root, dataset="gender_income", run_month="2024-12")
    scan.explain("formatted")
    plan = capsys.readouterr().out
    line = next(ln for ln in plan.splitlines() if "PartitionFilters:" in ln)
    assert "= gender_income)" in line and "(run_month#" in line
    assert scan.count() == raw.filter("dataset = 'gender_income' AND run_month = '2024-12'").count()


def test_texts_like_the_null_marker_survive_csv(spark, tmp_dir):
    from feedlake.sources import csv_snapshot

    texts = ["\\N", "\\\\N", "\\\\\\N", "\\n", "N", "\\N\n", "", None, " \\N"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, v string")
    csv_snapshot.write_snapshot(df, f"{tmp_dir}/csv")
    got = csv_snapshot.read_snapshot(spark, f"{tmp_dir}/csv", df.schema)
    assert [r.v for r in got.orderBy("i").collect()] == texts
