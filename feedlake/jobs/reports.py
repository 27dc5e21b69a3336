"""Chart data and analyses, computed from the merged (latest-run-month) tables.

Each job takes ``(spark, data_dir)``; ``*_SQL`` constants state the result in
DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.jobs.statistics import (
    UPSERT_GENDER_INCOME_SQL,
    UPSERT_MARRIAGE_AGE_SQL,
    UPSERT_POPULATION_TREND_SQL,
    merged_rows,
)
from feedlake.operators import reports
from feedlake.operators.datasets import AVERAGE_FIRST_MARRIAGE_AGE, GENDER_INCOME, POPULATION_TREND


def report_population_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """National population value per period and category."""
    return reports.population_trend(merged_rows(spark, data_dir, POPULATION_TREND))


def report_marriage_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male and female age at first marriage and their gap, per period and region."""
    return reports.marriage_age_by_sex(merged_rows(spark, data_dir, AVERAGE_FIRST_MARRIAGE_AGE))


def report_income_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male and female income, difference and ratio per period, item, unit and employment type."""
    return reports.income_gap(merged_rows(spark, data_dir, GENDER_INCOME))


def population_trend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each national population series."""
    return reports.year_over_year(report_population_trend(spark, data_dir))


def marriage_age_gap_top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period, the three regions with the widest male-female gap in age at first marriage."""
    return reports.widest_marriage_gaps(report_marriage_age(spark, data_dir))


def marriage_age_regional_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of age at first marriage across regions, per period and sex."""
    return reports.regional_spread(merged_rows(spark, data_dir, AVERAGE_FIRST_MARRIAGE_AGE))


def income_gap_top_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period and item, the three employment types where women's pay falls furthest below men's."""
    return reports.lowest_pay_ratios(report_income_gap(spark, data_dir))


def income_gap_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each income gap series smoothed with a three-period trailing average."""
    return reports.trailing_average(report_income_gap(spark, data_dir))


def population_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """A least-squares line per national population series, projected one period ahead."""
    return reports.linear_forecast(report_population_trend(spark, data_dir))


def gender_trends_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births, marriages, divorces, age at first marriage and pay by sex per year and region."""
    merged = (merged_rows(spark, data_dir, spec) for spec in (POPULATION_TREND, AVERAGE_FIRST_MARRIAGE_AGE, GENDER_INCOME))
    return reports.gender_trends_panel(*merged)


GENDER_TRENDS_PANEL_SQL = f"""
WITH up AS ({UPSERT_POPULATION_TREND_SQL}), um AS ({UPSERT_MARRIAGE_AGE_SQL}), ui AS ({UPSERT_GENDER_INCOME_SQL}),
births AS (SELECT date, country, CAST(value AS DOUBLE) AS births FROM up WHERE category = '출생아수'),
marriages AS (SELECT date, country, CAST(value AS DOUBLE) AS marriages FROM up WHERE category = '혼인건수'),
divorces AS (SELECT date, country, CAST(value AS DOUBLE) AS divorces FROM up WHERE category = '이혼건수'),
age_m AS (SELECT date, country, age AS age_m FROM um WHERE gender = 'M'),
age_f AS (SELECT date, country, age AS age_f FROM um WHERE gender = 'F'),
wage AS (SELECT date, 'Total' AS country, gender, CAST(value AS DOUBLE) AS v FROM ui
         WHERE category = 'Monthly_wage' AND unit = '천원' AND employment_type = '전체'),
wage_m AS (SELECT date, country, v AS wage_m FROM wage WHERE gender = 'M'),
wage_f AS (SELECT date, country, v AS wage_f FROM wage WHERE gender = 'F')
SELECT date, country, births, marriages, divorces, age_m, age_f, wage_m, wage_f,
       CASE WHEN wage_m <> 0 THEN wage_f / wage_m END AS wage_ratio
FROM births FULL JOIN marriages USING (date, country) FULL JOIN divorces USING (date, country)
FULL JOIN age_m USING (date, country) FULL JOIN age_f USING (date, country)
FULL JOIN wage_m USING (date, country) FULL JOIN wage_f USING (date, country)
"""


def gender_trend_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely births, marriages and divorces move with age at first marriage and pay by sex, per region."""
    return reports.gender_trend_links(gender_trends_panel(spark, data_dir))


GENDER_TREND_LINKS_SQL = f"""
WITH panel AS ({GENDER_TRENDS_PANEL_SQL}),
outcomes AS (UNPIVOT (SELECT date, country, births, marriages, divorces FROM panel)
             ON births, marriages, divorces INTO NAME outcome VALUE x),
factors AS (UNPIVOT (SELECT date, country, CAST(age_m AS DOUBLE) AS age_m, CAST(age_f AS DOUBLE) AS age_f, wage_m, wage_f, wage_ratio FROM panel)
            ON age_m, age_f, wage_m, wage_f, wage_ratio INTO NAME factor VALUE y),
pairs AS (SELECT country, outcome, factor, date, x, y FROM outcomes JOIN factors USING (country, date)),
changes AS (
  SELECT a.*, a.x - b.x AS dx, a.y - b.y AS dy
  FROM pairs a LEFT JOIN pairs b ON a.country IS NOT DISTINCT FROM b.country AND a.outcome = b.outcome AND a.factor = b.factor AND b.date = a.date - 1
)
SELECT country, outcome, factor, count(*) AS n_years,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr, count(dx) AS n_changes,
       CASE WHEN count(dx) >= 3 AND min(dx) < max(dx) AND min(dy) < max(dy) THEN corr(dx, dy) END AS corr_changes
FROM changes GROUP BY ALL
"""

_TREND_CTE = f"""
up AS ({UPSERT_POPULATION_TREND_SQL}),
trend AS (
  SELECT date, category, sum(CAST(value AS DOUBLE)) AS total_value, count(*) AS n_rows
  FROM up WHERE country = 'Total' GROUP BY date, category
)"""

_MARRIAGE_CTE = f"""
um AS ({UPSERT_MARRIAGE_AGE_SQL}),
bysex AS (
  SELECT date, country, max(age) FILTER (WHERE gender = 'M') AS age_m,
         max(age) FILTER (WHERE gender = 'F') AS age_f,
         max(age) FILTER (WHERE gender = 'M') - max(age) FILTER (WHERE gender = 'F') AS gap
  FROM um WHERE gender IN ('M', 'F') GROUP BY date, country
)"""

_INCOME_CTE = f"""
ui AS ({UPSERT_GENDER_INCOME_SQL}),
g AS (
  SELECT date, category, unit, employment_type,
         max(CAST(value AS DOUBLE)) FILTER (WHERE gender = 'M') AS value_m,
         max(CAST(value AS DOUBLE)) FILTER (WHERE gender = 'F') AS value_f
  FROM ui WHERE gender IN ('M', 'F') GROUP BY date, category, unit, employment_type
), gap AS (
  SELECT *, value_m - value_f AS gap,
         CASE WHEN value_m <> 0 THEN value_f / value_m END AS ratio FROM g
)"""

REPORT_POPULATION_TREND_SQL = f"WITH {_TREND_CTE} SELECT date, category, total_value, n_rows FROM trend"

REPORT_MARRIAGE_AGE_SQL = f"WITH {_MARRIAGE_CTE} SELECT date, country, age_m, age_f, gap FROM bysex"

REPORT_INCOME_GAP_SQL = (
    f"WITH {_INCOME_CTE} SELECT date, category, unit, employment_type, value_m, value_f, gap, ratio "
    "FROM gap"
)

POPULATION_TREND_GROWTH_SQL = f"""
WITH {_TREND_CTE}
SELECT t.category, t.date, t.total_value, p.total_value AS prev_value,
       t.total_value - p.total_value AS change,
       CASE WHEN p.total_value <> 0 THEN 100 * (t.total_value - p.total_value) / p.total_value END
         AS pct_change
FROM trend t LEFT JOIN trend p ON p.category = t.category AND p.date = t.date - 1
"""

MARRIAGE_AGE_GAP_TOP_REGIONS_SQL = f"""
WITH {_MARRIAGE_CTE}
SELECT date, rank, country, gap FROM (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY gap DESC, country ASC) AS INTEGER)
           AS rank, country, gap
  FROM bysex WHERE gap IS NOT NULL AND country <> 'Total'
) WHERE rank <= 3
"""

MARRIAGE_AGE_REGIONAL_SPREAD_SQL = f"""
WITH um AS ({UPSERT_MARRIAGE_AGE_SQL})
SELECT date, gender, count(*) AS n_regions, min(age) AS min_age, max(age) AS max_age,
       avg(CAST(age AS DOUBLE)) AS mean_age, stddev_samp(CAST(age AS DOUBLE)) AS stddev_age
FROM um WHERE gender IN ('M', 'F') AND age IS NOT NULL AND country <> 'Total'
GROUP BY date, gender
"""

INCOME_GAP_TOP_EMPLOYMENT_SQL = f"""
WITH {_INCOME_CTE}
SELECT date, category, unit, rank, employment_type, ratio FROM (
  SELECT date, category, unit, employment_type, ratio,
         CAST(row_number() OVER (PARTITION BY date, category, unit
                                 ORDER BY ratio ASC, employment_type ASC) AS INTEGER) AS rank
  FROM gap WHERE ratio IS NOT NULL
) WHERE rank <= 3
"""

INCOME_GAP_MOVING_AVERAGE_SQL = f"""
WITH {_INCOME_CTE}
SELECT category, unit, employment_type, date, gap,
       avg(gap) OVER w AS gap_avg3, CAST(count(gap) OVER w AS INTEGER) AS n_periods
FROM gap
WINDOW w AS (PARTITION BY category, unit, employment_type ORDER BY date
             RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

POPULATION_TREND_FORECAST_SQL = f"""
WITH {_TREND_CTE}
SELECT category, count(*) AS n_points, max(date) + 1 AS next_date,
       CASE WHEN count(DISTINCT date) >= 2 THEN regr_slope(total_value, date) END AS slope,
       CASE WHEN count(DISTINCT date) >= 2
            THEN regr_intercept(total_value, date) + regr_slope(total_value, date) * (max(date) + 1)
       END AS predicted
FROM trend GROUP BY category
"""


def population_regional_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's share of the national population value, per period and category."""
    return reports.regional_share(merged_rows(spark, data_dir, POPULATION_TREND))


POPULATION_REGIONAL_SHARE_SQL = f"""
WITH up AS ({UPSERT_POPULATION_TREND_SQL}),
n AS (SELECT date, category, CAST(value AS DOUBLE) AS national_value FROM up WHERE country = 'Total')
SELECT r.date, r.category, r.country, CAST(r.value AS DOUBLE) AS value, n.national_value,
       CASE WHEN n.national_value <> 0 THEN CAST(r.value AS DOUBLE) / n.national_value END AS share
FROM up r LEFT JOIN n ON n.date = r.date AND n.category = r.category
WHERE lower(trim(r.country)) NOT IN ('total', 'whole country')
"""


def income_ratio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per income series, how the female/male pay ratio moved over its last five periods."""
    return reports.ratio_trend(report_income_gap(spark, data_dir))


INCOME_RATIO_TREND_SQL = f"""
WITH {_INCOME_CTE},
r AS (
  SELECT * FROM gap WHERE ratio IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY category, unit, employment_type ORDER BY date DESC) <= 5
)
SELECT category, unit, employment_type, count(*) AS n_points, min(date) AS first_date,
       max(date) AS last_date, arg_min(ratio, date) AS first_ratio, arg_max(ratio, date) AS last_ratio,
       CASE WHEN count(*) >= 2 THEN regr_slope(ratio, date) END AS slope
FROM r GROUP BY category, unit, employment_type
"""
