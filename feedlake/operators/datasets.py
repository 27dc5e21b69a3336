"""The three statistics datasets as declarative specs, and the transform that curates them.

A spec says how raw text fields become typed, recoded, keyed columns.  One
generic ``curate`` applies any spec as a single projection: no filter, no
shuffle, one output row per input row, so it runs as one narrow stage inside
the scan.  Adding a dataset means adding a spec here.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.casts import decimal_float, lenient_int
from feedlake.functions.labels import (
    composite_key,
    recode_region,
    recode_sex,
    recode_spouse,
    sanitize_label,
)


@dataclass(frozen=True)
class DatasetSpec:
    """How one dataset's raw fields become curated and warehouse columns."""

    name: str
    # Curated columns in output order: name -> expression over raw fields.
    columns: tuple[tuple[str, Callable[[], Column]], ...]
    # Key column and the curated columns it joins, in order.
    key: str
    key_parts: tuple[str, ...]
    # The measured column (value or age) and the warehouse type of every column.
    measure: str
    curated_types: tuple[tuple[str, T.DataType], ...]
    warehouse_types: tuple[tuple[str, T.DataType], ...]

    @property
    def curated_columns(self) -> list[str]:
        return [c for c, _ in self.columns] + [self.key]

    @property
    def curated_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.curated_types])

    @property
    def warehouse_schema(self) -> T.StructType:
        required = {"date", "gender", self.key}
        return T.StructType(
            [T.StructField(c, t, c not in required) for c, t in self.warehouse_types]
        )


POPULATION_TREND = DatasetSpec(
    name="population_trend",
    columns=(
        ("date", lambda: lenient_int("PRD_DE")),
        ("value", lambda: decimal_float("DT")),
        ("gender", lambda: F.col("PRD_SE")),
        ("country", lambda: recode_region("C1_NM_ENG")),
        ("category", lambda: F.col("C2_NM")),
    ),
    key="trend_id",
    key_parts=("date", "country", "category"),
    measure="value",
    curated_types=(
        ("date", T.IntegerType()),
        ("value", T.FloatType()),
        ("gender", T.StringType()),
        ("country", T.StringType()),
        ("category", T.StringType()),
        ("trend_id", T.StringType()),
    ),
    warehouse_types=(
        ("date", T.IntegerType()),
        ("value", T.IntegerType()),
        ("gender", T.StringType()),
        ("country", T.StringType()),
        ("category", T.StringType()),
        ("trend_id", T.StringType()),
    ),
)

AVERAGE_FIRST_MARRIAGE_AGE = DatasetSpec(
    name="average_first_marriage_age",
    columns=(
        ("date", lambda: lenient_int("PRD_DE")),
        ("gender", lambda: recode_spouse("ITM_NM_ENG")),
        ("age", lambda: lenient_int("DT")),
        ("country", lambda: recode_region("C1_NM_ENG")),
    ),
    key="age_id",
    key_parts=("date", "gender", "country"),
    measure="age",
    curated_types=(
        ("date", T.IntegerType()),
        ("gender", T.StringType()),
        ("age", T.IntegerType()),
        ("country", T.StringType()),
        ("age_id", T.StringType()),
    ),
    warehouse_types=(
        ("date", T.IntegerType()),
        ("gender", T.StringType()),
        ("age", T.DoubleType()),
        ("country", T.StringType()),
        ("age_id", T.StringType()),
    ),
)

GENDER_INCOME = DatasetSpec(
    name="gender_income",
    columns=(
        ("date", lambda: lenient_int("PRD_DE")),
        ("category", lambda: sanitize_label("ITM_NM_ENG")),
        ("unit", lambda: F.col("UNIT_NM")),
        ("employment_type", lambda: F.col("C1_NM")),
        ("gender", lambda: recode_sex("C2_NM_ENG")),
        ("value", lambda: decimal_float("DT")),
    ),
    key="income_id",
    key_parts=("date", "category", "gender", "employment_type"),
    measure="value",
    curated_types=(
        ("date", T.IntegerType()),
        ("category", T.StringType()),
        ("unit", T.StringType()),
        ("employment_type", T.StringType()),
        ("gender", T.StringType()),
        ("value", T.FloatType()),
        ("income_id", T.StringType()),
    ),
    warehouse_types=(
        ("date", T.IntegerType()),
        ("category", T.StringType()),
        ("unit", T.StringType()),
        ("employment_type", T.StringType()),
        ("gender", T.StringType()),
        ("value", T.DoubleType()),
        ("income_id", T.StringType()),
    ),
)

SPECS: dict[str, DatasetSpec] = {
    s.name: s for s in (POPULATION_TREND, AVERAGE_FIRST_MARRIAGE_AGE, GENDER_INCOME)
}


class UnknownDatasetError(ValueError):
    """Raised for a dataset name that has no spec; such data is never skipped silently."""


def spec_for(name: str) -> DatasetSpec:
    """The spec of dataset ``name``; an unknown name raises ``UnknownDatasetError``."""
    try:
        return SPECS[name]
    except KeyError:
        raise UnknownDatasetError(
            f"unknown dataset {name!r}; known: {', '.join(sorted(SPECS))}"
        ) from None


def curate(raw: DataFrame, spec: DatasetSpec | str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw records of one dataset to its curated columns, one row out per row in.

    ``keep`` names raw columns (such as ``run_month``) to carry in front of the
    curated ones.  The caller selects the dataset's rows; nothing is filtered here.
    """
    spec = spec_for(spec) if isinstance(spec, str) else spec
    typed = raw.select(*keep, *[expr().alias(name) for name, expr in spec.columns])
    return typed.withColumn(spec.key, composite_key(*spec.key_parts))


def curate_dataset(raw: DataFrame, spec: DatasetSpec | str) -> DataFrame:
    """The rows of ``raw`` of one dataset (all run months), curated, with ``run_month`` first."""
    spec = spec_for(spec) if isinstance(spec, str) else spec
    return curate(raw.filter(F.col("dataset") == spec.name), spec, keep=("run_month",))


def measure_as_double(spec: DatasetSpec) -> Column:
    """The dataset's measured column (value or age) widened to double."""
    return F.col(spec.measure).cast("double")
