"""Label recodes, sanitising and composite keys.

Recodes are exact and case-sensitive: a label that does not match passes through
unchanged, NULL included.  Keys join their parts with a separator and are NULL
when any part is NULL, so a row with a missing part is caught by the NOT NULL
gate rather than loaded under a partial key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.columns import as_col

# Exact recodes applied by the curated datasets.
REGION_RECODE = {"Whole country": "Total"}
SPOUSE_RECODE = {"Husband": "M", "Wife": "F"}
SEX_RECODE = {"Male": "M", "Female": "F"}

# Characters of an item label that become '_' in its category, one for one.
SANITIZED_CHARS = " /&"


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches of ``mapping``'s keys; everything else passes through."""
    c = as_col(c)
    expr = None
    for src, dst in mapping.items():
        expr = F.when(c == src, dst) if expr is None else expr.when(c == src, dst)
    return c if expr is None else expr.otherwise(c)


def recode_region(c: Column | str) -> Column:
    """'Whole country' becomes 'Total'; every other region passes through."""
    return recode(c, REGION_RECODE)


def recode_spouse(c: Column | str) -> Column:
    """'Husband' becomes 'M' and 'Wife' 'F'; every other label passes through."""
    return recode(c, SPOUSE_RECODE)


def recode_sex(c: Column | str) -> Column:
    """'Male' becomes 'M' and 'Female' 'F'; every other label passes through."""
    return recode(c, SEX_RECODE)


def sanitize_label(c: Column | str) -> Column:
    """Each space, '/' and '&' becomes '_'; runs are kept: 'a & b' -> 'a___b'."""
    return F.translate(as_col(c), SANITIZED_CHARS, "_" * len(SANITIZED_CHARS))


def composite_key(*parts: Column | str, sep: str = "_") -> Column:
    """Parts joined by ``sep``; NULL when any part is NULL (unlike ``concat_ws``)."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(as_col(p).cast("string"))
    return F.concat(*pieces)


def series_of_key(key: Column | str) -> Column:
    """A key without its leading period text and the '_' after it: '2023_Total_X' -> 'Total_X'."""
    key = as_col(key)
    cut = F.instr(key, "_")
    return F.when(cut > 0, key.substr(cut + 1, F.length(key)))
