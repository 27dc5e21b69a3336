"""SQL text of the cast and recode rules, for the reference SQL that tests compare jobs with.

These strings are DuckDB SQL that state the same rules as ``feedlake.functions``
independently, so a job's output can be checked against a second implementation.
"""

from __future__ import annotations


def lenient_int_sql(c: str) -> str:
    return (
        rf"(CASE WHEN regexp_matches({c}, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)\s*$') "
        rf"THEN TRY_CAST(regexp_extract({c}, '^\s*([+-]?)', 1) || '0' || "
        rf"regexp_extract({c}, '^\s*[+-]?([0-9]*)', 1) AS INTEGER) END)"
    )


def decimal_float_sql(c: str) -> str:
    return (
        rf"(CASE WHEN regexp_matches({c}, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') "
        rf"THEN TRY_CAST(trim({c}) AS FLOAT) END)"
    )


def recode_sql(c: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {c} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {whens} ELSE {c} END)"


def sanitize_sql(c: str) -> str:
    return f"translate({c}, ' /&', '___')"


POPULATION_SELECT = (
    "run_month, "
    f"{lenient_int_sql('PRD_DE')} AS date, "
    f"{decimal_float_sql('DT')} AS value, "
    "PRD_SE AS gender, "
    f"{recode_sql('C1_NM_ENG', {'Whole country': 'Total'})} AS country, "
    "C2_NM AS category"
)

MARRIAGE_SELECT = (
    "run_month, "
    f"{lenient_int_sql('PRD_DE')} AS date, "
    f"{recode_sql('ITM_NM_ENG', {'Husband': 'M', 'Wife': 'F'})} AS gender, "
    f"{lenient_int_sql('DT')} AS age, "
    f"{recode_sql('C1_NM_ENG', {'Whole country': 'Total'})} AS country"
)

INCOME_SELECT = (
    "run_month, "
    f"{lenient_int_sql('PRD_DE')} AS date, "
    f"{sanitize_sql('ITM_NM_ENG')} AS category, "
    "UNIT_NM AS unit, "
    "C1_NM AS employment_type, "
    f"{recode_sql('C2_NM_ENG', {'Male': 'M', 'Female': 'F'})} AS gender, "
    f"{decimal_float_sql('DT')} AS value"
)

CURATED_POPULATION_CTE = (
    "pop AS (SELECT *, CAST(date AS VARCHAR) || '_' || country || '_' || category AS trend_id "
    f"FROM (SELECT {POPULATION_SELECT} FROM raw_observations "
    "WHERE dataset = 'population_trend'))"
)

CURATED_MARRIAGE_CTE = (
    "mar AS (SELECT *, CAST(date AS VARCHAR) || '_' || gender || '_' || country AS age_id "
    f"FROM (SELECT {MARRIAGE_SELECT} FROM raw_observations "
    "WHERE dataset = 'average_first_marriage_age'))"
)

CURATED_INCOME_CTE = (
    "inc AS (SELECT *, CAST(date AS VARCHAR) || '_' || category || '_' || gender || '_' "
    "|| employment_type AS income_id "
    f"FROM (SELECT {INCOME_SELECT} FROM raw_observations "
    "WHERE dataset = 'gender_income'))"
)
