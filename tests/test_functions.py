"""Cast, recode, key and JSON-verdict rules on hand-worked cases."""

import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake.functions.casts import widen_float
from feedlake.functions.json_text import json_records, with_json_shape
from feedlake.functions import (
    composite_key,
    decimal_float,
    lenient_int,
    recode_region,
    recode_sex,
    recode_spouse,
    response_verdict,
    round_half_away_to_int,
    sanitize_label,
    series_of_key,
)

# (text, lenient int, 32-bit float)
CAST_CASES = [
    ("2023", 2023, 2023.0),
    ("202301", 202301, 202301.0),
    ("33.97", 33, 33.97),
    ("-1.9", -1, -1.9),
    (" 31 ", 31, 31.0),
    (".5", 0, 0.5),
    ("5.", 5, 5.0),
    (".", 0, None),
    ("+7", 7, 7.0),
    ("1e3", None, 1000.0),
    ("1,234", None, None),
    ("-", None, None),
    ("", None, None),
    ("51751065", 51751065, 51751064.0),
    ("3000000000", None, 3000000000.0),
    (None, None, None),
    ("2023 Q1", None, None),
    ("2020.0", 2020, 2020.0),
    ("NaN", None, None),
    ("Infinity", None, None),
    ("1.5f", None, None),
    ("x", None, None),
    ("..", None, None),
    ("   ", None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_match_hand_worked_cases(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in CAST_CASES], "t string")
        rows = df.select(
            "t", lenient_int("t").alias("i"), decimal_float("t").alias("f")
        ).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    got = {r["t"]: (r["i"], r["f"]) for r in rows}
    for text, want_int, want_float in CAST_CASES:
        i, f = got[text]
        assert i == want_int, text
        if want_float is None:
            assert f is None, text
        else:
            assert f == pytest.approx(want_float, rel=1e-7), text


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.from_regex(r"\A[ ]{0,2}[+-]?[0-9]{0,12}(\.[0-9]{0,4})?[ ]{0,2}\Z", fullmatch=True),
        min_size=1,
        max_size=20,
    )
)
def test_lenient_int_equals_non_ansi_cast(spark, texts):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        rows = df.select(lenient_int("t").alias("a"), F.col("t").cast("int").alias("b")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    for r in rows:
        assert r["a"] == r["b"]


def test_rounding_to_int_halves_away_from_zero(spark):
    df = spark.createDataFrame(
        [(2.5,), (0.72,), (-2.5,), (3.0e9,), (None,), (51751064.0,)], "v float"
    )
    got = [r[0] for r in df.select(round_half_away_to_int("v")).collect()]
    assert got == [3, 1, -3, None, None, 51751064]


def test_recodes_are_exact(spark):
    rows = [
        ("Whole country", "Husband", "Male"),
        ("whole country", "husband", "MALE"),
        ("Whole country ", "Wife", "Female"),
        (None, "Both", " Female"),
    ]
    df = spark.createDataFrame(rows, "r string, s string, x string")
    got = df.select(recode_region("r"), recode_spouse("s"), recode_sex("x")).collect()
    assert [tuple(r) for r in got] == [
        ("Total", "M", "M"),
        ("whole country", "husband", "MALE"),
        ("Whole country ", "F", "F"),
        (None, "Both", " Female"),
    ]


def test_sanitize_keeps_runs_and_other_white_space(spark):
    df = spark.createDataFrame([("a & b",), ("Wage/hour",), ("tab\there",), (None,)], "t string")
    got = [r[0] for r in df.select(sanitize_label("t")).collect()]
    assert got == ["a___b", "Wage_hour", "tab\there", None]


def test_composite_key_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([(2023, "Total", "x"), (2023, None, "x")], "d int, c string, k string")
    got = [r[0] for r in df.select(composite_key("d", "c", "k")).collect()]
    assert got == ["2023_Total_x", None]


def test_series_of_key(spark):
    df = spark.createDataFrame([("2023_Total_X",), ("2023_a_b_c",), (None,)], "k string")
    assert [r[0] for r in df.select(series_of_key("k")).collect()] == ["Total_X", "a_b_c", None]


VERDICT_CASES = [
    (200, '[{"DT":"1"}]', "ok", 1),
    (200, "[]", "empty", 0),
    (200, " [ ] \n", "empty", 0),
    (200, '{"err":"20"}', "not_array", None),
    (200, "<html>", "not_json", None),
    (200, '[{"DT":"1"}', "not_json", None),
    (200, "[1] [2]", "not_json", None),
    (200, "[1,2] x", "not_json", None),
    (200, "", "not_json", None),
    (200, None, "not_json", None),
    (200, "null", "not_array", None),
    (200, "['a']", "not_json", None),
    (200, "[{'DT':'7'}]", "not_json", None),
    (200, "[NaN]", "not_json", None),
    (200, "[007]", "not_json", None),
    (200, '[{"DT":1.50e3,"DT":"it\'s"}]', "ok", 1),
    (204, "[]", "bad_status", None),
    (404, "[]", "bad_status", None),
    (500, '[{"DT":"1"}]', "bad_status", None),
    (None, "[]", "bad_status", None),
]


def test_response_verdicts(spark):
    df = spark.createDataFrame(
        [(i, s, b) for i, (s, b, _, _) in enumerate(VERDICT_CASES)], "i int, status int, body string"
    )
    verdict, n = response_verdict("status", "body", "_shape")
    got = {r["i"]: (r["v"], r["n"]) for r in with_json_shape(df, "body").select("i", verdict.alias("v"), n.alias("n")).collect()}
    for i, (_, body, want_v, want_n) in enumerate(VERDICT_CASES):
        assert got[i] == (want_v, want_n), body


def test_floats_widen_at_their_shortest_text(spark):
    rng = np.random.default_rng(6)
    values = [53481328.0, 2.5, 0.72, -0.0, 1e-3, 3.4e38, 1.17549435e-38, 16777216.0, *(10 ** rng.uniform(-30, 30, 500))]
    floats = [np.float32(v) for v in values]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(floats)], "i int, v double")
    got = {r.i: r.w for r in df.select("i", widen_float(F.col("v").cast("float")).alias("w")).collect()}
    assert [got[i] for i in range(len(floats))] == [float(str(v)) for v in floats]
    assert df.select(round_half_away_to_int(F.col("v").cast("float"))).first()[0] == 53481330


NUMBERS = ["12.50", "1e3", "-0.0", "1234567890123456789012345678901", "7"]


def test_numbers_keep_their_text(spark):
    long_text = 'a "1" \\\\ 2, ' * 20_000
    rows = [{"DT": f"<{n}>", "UNIT_NM": long_text, "C1_NM": "3"} for n in NUMBERS]
    body = json.dumps(rows, ensure_ascii=False)
    for n in NUMBERS:
        body = body.replace(f'"<{n}>"', n)
    df = spark.createDataFrame([(body + " ",)], "body string")
    got = df.select(F.explode(json_records("body", ["DT", "UNIT_NM", "C1_NM", "TBL_NM"])).alias("r")).select("r.*").collect()
    assert [tuple(r) for r in got] == [(n, long_text, "3", None) for n in NUMBERS]


def test_period_arithmetic_does_not_overflow(spark):
    from feedlake.operators.merge import series_period_gaps
    from feedlake.operators.reports import linear_forecast, marriage_age_by_sex, year_over_year

    top = 2147483647
    trend = spark.createDataFrame([(top, "c", 1.0), (top - 1, "c", 2.0)], "date int, category string, total_value double")
    assert {r["date"]: r["prev_value"] for r in year_over_year(trend).collect()} == {top: 2.0, top - 1: None}
    assert linear_forecast(trend).first()["next_date"] is None
    ages = spark.createDataFrame(
        [(2023, "X", "M", top), (2023, "X", "F", -5)], "date int, country string, gender string, age int"
    )
    assert marriage_age_by_sex(ages).first()["gap"] is None
    merged = spark.createDataFrame(
        [("-2147483648_s", -2147483648), ("-2147483646_s", -2147483646)], "trend_id string, date int"
    )
    gaps = series_period_gaps(merged, "population_trend").collect()
    assert [r["missing_date"] for r in gaps] == [-2147483647]
