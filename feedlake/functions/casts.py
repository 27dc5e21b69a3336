"""Text-to-number casts that behave the same whatever the session's ANSI mode.

The feeds deliver every number as text.  Periods and ages are read by a lenient
integer rule (fractions cut off toward zero, junk gives NULL) and values by a
strict decimal rule rounded to 32-bit float.  Both are built from ``rlike`` and
``try_cast`` so that a malformed value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.columns import as_col

# Optional sign, then digits with at most one dot and at least one digit or dot,
# with white space around it.
LENIENT_INT_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)\s*$"
_SIGN_PATTERN = r"^\s*([+-]?)"
_INT_DIGITS_PATTERN = r"^\s*[+-]?([0-9]*)"

# A plain decimal number with an optional exponent; no NaN, Infinity, hex or
# type suffixes, which the JVM's float parser would otherwise accept.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def lenient_int(c: Column | str) -> Column:
    """Text to 32-bit int, truncating toward zero: '33.97' -> 33, '.' -> 0, '1e3' -> NULL.

    Values outside the 32-bit range are NULL.
    """
    c = as_col(c)
    digits = F.concat(
        F.regexp_extract(c, _SIGN_PATTERN, 1),
        F.lit("0"),
        F.regexp_extract(c, _INT_DIGITS_PATTERN, 1),
    )
    return F.when(c.rlike(LENIENT_INT_PATTERN), digits.try_cast("int"))


def decimal_float(c: Column | str) -> Column:
    """Text to 32-bit float: white space trimmed, exponent allowed, junk NULL."""
    c = as_col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("float"))


def widen_float(c: Column | str) -> Column:
    """32-bit float to double through its shortest decimal text, so 33.97f gives 33.97 and 53481328f gives 53481330.

    The text has the fewest digits that cast back to the same float, whatever the Java version writes.
    """
    c = as_col(c)
    texts = [F.format_string(f"%.{digits - 1}e", c.cast("double")) for digits in (6, 7, 8)]  # 9 always survive
    shortest = F.coalesce(*[F.when(text.try_cast("float") == c, text) for text in texts], c.cast("string"))
    return F.when(c.isNotNull(), shortest.try_cast("double"))


def round_half_away_to_int(c: Column | str) -> Column:
    """Round a float or double to the nearest 32-bit int, halves away from zero.

    The value is read at its decimal text first, so 2.5f rounds to 3 and 0.72f to 1.
    NULL when the input is NULL or the result does not fit in 32 bits.
    """
    return F.round(widen_float(c), 0).try_cast("int")
