"""Data-quality checks on landed raw records, before anything is curated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.casts import decimal_float, lenient_int
from feedlake.functions.labels import SEX_RECODE, SPOUSE_RECODE, sanitize_label
from feedlake.schemas import RAW_FIELDS

# Label fields whose spelling decides a recode or a key.
LABEL_FIELDS = ("C1_NM_ENG", "C1_NM", "C2_NM", "C2_NM_ENG", "ITM_NM_ENG")


def value_rule(dataset: Column | str = "dataset", text: Column | str = "DT") -> Column:
    """The dataset's parsed value: integer rule for first-marriage age, 32-bit float otherwise."""
    ds = F.col(dataset) if isinstance(dataset, str) else dataset
    return F.when(
        ds == "average_first_marriage_age", lenient_int(text).cast("double")
    ).otherwise(decimal_float(text).cast("double"))


def bad_period() -> Column:
    """True when PRD_DE is present but the lenient integer rule cannot read it."""
    return F.col("PRD_DE").isNotNull() & lenient_int("PRD_DE").isNull()


def bad_value() -> Column:
    """True when DT is present but the dataset's value rule cannot read it."""
    return F.col("DT").isNotNull() & value_rule().isNull()


def quality_profile(raw: DataFrame) -> DataFrame:
    """Per (run_month, dataset): rows, exact repeats, and missing or unparsable periods and values.

    One scan and two aggregations: identical records are counted first (combined
    map-side, so a record repeated a million times crosses the shuffle once per
    task), then the per-record counts are rolled up per snapshot.  Every other
    measure depends only on a record's fields, so it is weighted by its count.
    """
    all_cols = ["run_month", "dataset", *RAW_FIELDS]
    per_record = raw.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("c"))

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("c")).otherwise(0)).cast("long")

    return per_record.groupBy("run_month", "dataset").agg(
        F.sum("c").cast("long").alias("n_rows"),
        (F.sum("c") - F.count(F.lit(1))).cast("long").alias("n_repeats"),
        weighted(F.col("PRD_DE").isNull()).alias("n_null_period"),
        weighted(bad_period()).alias("n_bad_period"),
        weighted(F.col("DT").isNull()).alias("n_null_value"),
        weighted(bad_value()).alias("n_bad_value"),
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows whose period or value text is present but unparsable, with the reason."""
    bp, bv = bad_period(), bad_value()
    reason = (
        F.when(bp & bv, F.lit("bad_period_and_value"))
        .when(bp, F.lit("bad_period"))
        .when(bv, F.lit("bad_value"))
    )
    return raw.select(
        "run_month",
        "dataset",
        "PRD_DE",
        "DT",
        "C1_NM_ENG",
        "C1_NM",
        "C2_NM",
        "C2_NM_ENG",
        "ITM_NM_ENG",
        "UNIT_NM",
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


def label_case_variants(raw: DataFrame, fields: tuple[str, ...] = LABEL_FIELDS) -> DataFrame:
    """Label spellings that differ only in case or outer spaces, per dataset and field.

    Labels are counted per exact spelling first (a partial aggregation), so the
    later grouping by normal form sees one row per spelling, not one per record.
    """
    stacked = raw.select(
        "dataset",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("label")) for f in fields])
        ).alias("kv"),
    ).select("dataset", "kv.field", "kv.label")
    per_label = (
        stacked.filter(F.col("label").isNotNull())
        .groupBy("dataset", "field", "label")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("normal_form", F.lower(F.trim(F.col("label"))))
    )
    groups = (
        per_label.groupBy("dataset", "field", "normal_form")
        .agg(F.count(F.lit(1)).alias("n_labels"))
        .filter(F.col("n_labels") > 1)
        .drop("n_labels")
    )
    return per_label.join(groups, ["dataset", "field", "normal_form"]).select(
        "dataset", "field", "normal_form", "label", "n_rows"
    )


def unmapped_gender_labels(raw: DataFrame) -> DataFrame:
    """Spouse and sex labels that the exact recodes leave as they are, NULL included."""
    spouse = raw.filter(
        (F.col("dataset") == "average_first_marriage_age")
        & ~F.coalesce(F.col("ITM_NM_ENG").isin(*SPOUSE_RECODE), F.lit(False))
    ).select("dataset", F.col("ITM_NM_ENG").alias("label"))
    sex = raw.filter(
        (F.col("dataset") == "gender_income")
        & ~F.coalesce(F.col("C2_NM_ENG").isin(*SEX_RECODE), F.lit(False))
    ).select("dataset", F.col("C2_NM_ENG").alias("label"))
    return (
        spouse.unionByName(sex)
        .groupBy("dataset", "label")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def sanitize_key_collisions(raw: DataFrame) -> DataFrame:
    """Distinct income item labels that sanitise to a category shared with another label."""
    per_label = (
        raw.filter((F.col("dataset") == "gender_income") & F.col("ITM_NM_ENG").isNotNull())
        .groupBy(F.col("ITM_NM_ENG").alias("label"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("category", sanitize_label("label"))
    )
    shared = (
        per_label.groupBy("category")
        .agg(F.count(F.lit(1)).alias("n_labels"))
        .filter(F.col("n_labels") > 1)
        .select("category")
    )
    return per_label.join(shared, "category").select("category", "label", "n_rows")


def duplicate_records(raw: DataFrame) -> DataFrame:
    """Raw records that occur more than once in the same snapshot; NULLs compare equal."""
    cols = ["run_month", "dataset", *RAW_FIELDS]
    return (
        raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
