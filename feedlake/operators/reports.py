"""Chart data and analyses over the merged statistics tables.

National rows (country 'Total') share a column with regional rows, so values
are never summed across countries; income rows carry their own unit, so they are
never combined across items or units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NATIONAL = "Total"


def population_trend(merged: DataFrame) -> DataFrame:
    """National value per period and category: the sum of 'Total' rows as double."""
    return (
        merged.filter(F.col("country") == NATIONAL)
        .groupBy("date", "category")
        .agg(
            F.sum(F.col("value").cast("double")).alias("total_value"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def marriage_age_by_sex(merged: DataFrame) -> DataFrame:
    """Male and female age at first marriage and their gap, per period and region."""
    g = F.col("gender")
    out = (
        merged.filter(g.isin("M", "F"))
        .groupBy("date", "country")
        .agg(
            F.max(F.when(g == "M", F.col("age"))).alias("age_m"),
            F.max(F.when(g == "F", F.col("age"))).alias("age_f"),
        )
    )
    # try_subtract: NULL instead of an overflow error for out-of-range ages.
    return out.withColumn("gap", F.try_subtract(F.col("age_m"), F.col("age_f")))


def income_gap(merged: DataFrame) -> DataFrame:
    """Male and female values, difference and ratio per period, item, unit and employment type."""
    g = F.col("gender")
    out = (
        merged.filter(g.isin("M", "F"))
        .groupBy("date", "category", "unit", "employment_type")
        .agg(
            F.max(F.when(g == "M", F.col("value").cast("double"))).alias("value_m"),
            F.max(F.when(g == "F", F.col("value").cast("double"))).alias("value_f"),
        )
    )
    m, f = F.col("value_m"), F.col("value_f")
    return out.select(
        "date",
        "category",
        "unit",
        "employment_type",
        "value_m",
        "value_f",
        (m - f).alias("gap"),
        F.when(m != 0, f / m).alias("ratio"),
    )


def year_over_year(trend: DataFrame) -> DataFrame:
    """Change of each national series against the same category one period earlier."""
    prev = trend.select(
        "category",
        F.try_add(F.col("date"), F.lit(1)).alias("date"),
        F.col("total_value").alias("prev_value"),
    ).filter(F.col("date").isNotNull())
    joined = trend.join(prev, ["category", "date"], "left")
    change = F.col("total_value") - F.col("prev_value")
    pv = F.col("prev_value")
    return joined.select(
        "category",
        "date",
        "total_value",
        "prev_value",
        change.alias("change"),
        F.when(pv.isNotNull() & (pv != 0), 100 * change / pv).alias("pct_change"),
    )


def top_n_per_group(df: DataFrame, group: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def widest_marriage_gaps(by_sex: DataFrame, n: int = 3) -> DataFrame:
    """Per period, the regions with the widest male-female gap (ties by country)."""
    regional = by_sex.filter(F.col("gap").isNotNull() & (F.col("country") != NATIONAL))
    ranked = top_n_per_group(regional, ["date"], [F.col("gap").desc(), F.col("country").asc()], n)
    return ranked.select("date", "rank", "country", "gap")


def regional_spread(merged: DataFrame) -> DataFrame:
    """Spread of age at first marriage across regions, per period and sex."""
    rows = merged.filter(
        F.col("gender").isin("M", "F") & F.col("age").isNotNull() & (F.col("country") != NATIONAL)
    )
    return rows.groupBy("date", "gender").agg(
        F.count(F.lit(1)).alias("n_regions"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.avg(F.col("age").cast("double")).alias("mean_age"),
        F.stddev_samp(F.col("age").cast("double")).alias("stddev_age"),
    )


def lowest_pay_ratios(gap: DataFrame, n: int = 3) -> DataFrame:
    """Per period, item and unit, the employment types with the lowest female/male ratio."""
    rows = gap.filter(F.col("ratio").isNotNull())
    ranked = top_n_per_group(
        rows,
        ["date", "category", "unit"],
        [F.col("ratio").asc(), F.col("employment_type").asc()],
        n,
    )
    return ranked.select("date", "category", "unit", "rank", "employment_type", "ratio")


def trailing_average(gap: DataFrame, periods: int = 3) -> DataFrame:
    """Mean of the non-NULL gaps of the same series over the last ``periods`` dates."""
    w = (
        Window.partitionBy("category", "unit", "employment_type")
        .orderBy("date")
        .rangeBetween(-(periods - 1), 0)
    )
    return gap.select(
        "category",
        "unit",
        "employment_type",
        "date",
        "gap",
        F.avg("gap").over(w).alias("gap_avg3"),
        F.count("gap").over(w).cast("int").alias("n_periods"),
    )


def linear_forecast(trend: DataFrame) -> DataFrame:
    """Least-squares line through each national series, projected one period ahead."""
    x, y = F.col("date").cast("double"), F.col("total_value")
    fit = trend.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.try_add(F.max("date"), F.lit(1)).alias("next_date"),
        F.countDistinct("date").alias("n_dates"),
        F.regr_slope(y, x).alias("b"),
        F.regr_intercept(y, x).alias("a"),
    )
    enough = F.col("n_dates") >= 2
    return fit.select(
        "category",
        "n_points",
        "next_date",
        F.when(enough, F.col("b")).alias("slope"),
        F.when(enough, F.col("a") + F.col("b") * F.col("next_date")).alias("predicted"),
    )


def regional_share(merged: DataFrame) -> DataFrame:
    """Each region's value as a share of the national value of the same period and category.

    The national side has one row per (period, category), so the join is against
    a table far smaller than the regional rows.
    """
    national = merged.filter(F.col("country") == NATIONAL).select(
        "date", "category", F.col("value").cast("double").alias("national_value")
    )
    everywhere = F.lower(F.trim("country")).isin("total", "whole country")  # other spellings of the national series
    regions = merged.filter(~everywhere).select(
        "date", "category", "country", F.col("value").cast("double").alias("value")
    )
    nv = F.col("national_value")
    return regions.join(national, ["date", "category"], "left").select(
        "date",
        "category",
        "country",
        "value",
        "national_value",
        F.when(nv.isNotNull() & (nv != 0), F.col("value") / nv).alias("share"),
    )


def ratio_trend(gap: DataFrame, periods: int = 5) -> DataFrame:
    """How each income series' female/male ratio moved over its last ``periods`` periods.

    A series is (category, unit, employment_type); only periods with a ratio
    count.  Columns: category, unit, employment_type, n_points, first_date,
    last_date, first_ratio, last_ratio, slope (least squares, per period; NULL
    with fewer than two periods).
    """
    rows = gap.filter(F.col("ratio").isNotNull())
    series = ["category", "unit", "employment_type"]
    recent = top_n_per_group(rows, series, [F.col("date").desc()], periods, rank_col="_r")
    x, y = F.col("date").cast("double"), F.col("ratio")
    fit = recent.groupBy(*series).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("ratio", "date").alias("first_ratio"),
        F.max_by("ratio", "date").alias("last_ratio"),
        F.regr_slope(y, x).alias("_b"),
    )
    return fit.select(
        *series,
        "n_points",
        "first_date",
        "last_date",
        "first_ratio",
        "last_ratio",
        F.when(F.col("n_points") >= 2, F.col("_b")).alias("slope"),
    )


#: Population categories of the panel's columns.
PANEL_CATEGORIES = {"births": "출생아수", "marriages": "혼인건수", "divorces": "이혼건수"}
#: The income series of the panel: item, unit and employment type.
PANEL_WAGE = {"category": "Monthly_wage", "unit": "천원", "employment_type": "전체"}


def gender_trends_panel(
    population: DataFrame,
    ages: DataFrame,
    income: DataFrame,
    categories: dict[str, str] = PANEL_CATEGORIES,
    wage: dict[str, str] = PANEL_WAGE,
) -> DataFrame:
    """Births, marriages, divorces, age at first marriage and pay by sex, side by side per year and region.

    Takes the three merged tables.  Each becomes rows of (date, country, figure, value); one grouping of their
    union lines them up, so a year and region that only one table has keeps its row.  Income
    is national and belongs to 'Total'.
    """
    figure = F.lit(None).cast("string")
    for name, category in categories.items():
        figure = F.when(F.col("category") == category, name).otherwise(figure)
    sex = F.when(F.col("gender").isin("M", "F"), F.lower("gender"))
    of_wage = F.lit(True)
    for column, label in wage.items():
        of_wage &= F.col(column) == label
    long = [
        population.select("date", "country", figure.alias("figure"), F.col("value").cast("double").alias("value")),
        ages.select("date", "country", F.concat(F.lit("age_"), sex).alias("figure"), F.col("age").cast("double").alias("value")),
        income.filter(of_wage).select(
            "date", F.lit(NATIONAL).alias("country"), F.concat(F.lit("wage_"), sex).alias("figure"), F.col("value").cast("double").alias("value")
        ),
    ]
    rows = long[0].unionByName(long[1]).unionByName(long[2]).filter(F.col("figure").isNotNull())
    kinds = {**dict.fromkeys(categories, "double"), "age_m": "int", "age_f": "int", "wage_m": "double", "wage_f": "double"}
    panel = rows.groupBy("date", "country").agg(
        *(F.max(F.when(F.col("figure") == name, F.col("value"))).cast(kind).alias(name) for name, kind in kinds.items())
    )
    return panel.withColumn("wage_ratio", F.when(F.col("wage_m") != 0, F.col("wage_f") / F.col("wage_m")))


#: Figures of the panel that are compared with each other.
PANEL_OUTCOMES = ("births", "marriages", "divorces")
PANEL_FACTORS = ("age_m", "age_f", "wage_m", "wage_f", "wage_ratio")


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation; NULL with fewer than three pairs or when one side never varies.

    ``corr`` would fail under ANSI arithmetic for a group with a side that never varies, whatever is made of its result.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    x_of, y_of = F.when(both, F.col(x)), F.when(both, F.col(y))
    varies = (F.min(x_of) < F.max(x_of)) & (F.min(y_of) < F.max(y_of))
    spread = F.stddev_pop(x_of) * F.stddev_pop(y_of)
    return F.when((F.count(F.when(both, 1)) >= 3) & varies, F.try_divide(F.covar_pop(x_of, y_of), spread))


def gender_trend_links(panel: DataFrame) -> DataFrame:
    """How closely births, marriages and divorces move with age at first marriage and pay by sex, per region.

    Takes the rows of :func:`gender_trends_panel`.  ``corr`` compares the figures themselves, which may just share a
    long trend; ``corr_changes`` compares their changes from one year to the next.  A year without the year before has
    no change.  Columns: country, outcome, factor, n_years, corr, n_changes, corr_changes.
    """
    years = Window.partitionBy("country").orderBy("date")
    figures = [F.col(name).cast("double").alias(name) for name in (*PANEL_OUTCOMES, *PANEL_FACTORS)]
    follows = F.lag("date").over(years) == F.col("date") - 1
    changes = [F.when(follows, F.col(name) - F.lag(name).over(years)).alias(f"d_{name}") for name in (*PANEL_OUTCOMES, *PANEL_FACTORS)]
    pairs = F.array(*(
        F.struct(
            F.lit(outcome).alias("outcome"), F.lit(factor).alias("factor"), F.col(outcome).alias("x"), F.col(factor).alias("y"),
            F.col(f"d_{outcome}").alias("dx"), F.col(f"d_{factor}").alias("dy"),
        )
        for outcome in PANEL_OUTCOMES for factor in PANEL_FACTORS
    ))
    return (
        panel.select("country", "date", *figures)
        .select("*", *changes)
        .select("country", F.inline(pairs))
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("country", "outcome", "factor")
        .agg(
            F.count("*").alias("n_years"),
            _correlation("x", "y").alias("corr"),
            F.count(F.when(F.col("dx").isNotNull() & F.col("dy").isNotNull(), 1)).alias("n_changes"),
            _correlation("dx", "dy").alias("corr_changes"),
        )
    )
