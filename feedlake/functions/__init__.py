"""Column functions: casts, recodes, keys, JSON checks and UTC time text."""

from feedlake.functions.casts import (
    decimal_float,
    lenient_int,
    round_half_away_to_int,
    widen_float,
)
from feedlake.functions.json_text import is_one_json_value, response_verdict
from feedlake.functions.labels import (
    composite_key,
    recode,
    recode_region,
    recode_sex,
    recode_spouse,
    sanitize_label,
    series_of_key,
)
from feedlake.functions.periods import default_run_months, month_range, run_month

__all__ = [
    "composite_key",
    "decimal_float",
    "default_run_months",
    "lenient_int",
    "month_range",
    "recode",
    "recode_region",
    "recode_sex",
    "recode_spouse",
    "response_verdict",
    "round_half_away_to_int",
    "run_month",
    "sanitize_label",
    "series_of_key",
    "widen_float",
    "is_one_json_value",
]
