"""JSON text checks and field extraction, done JVM-side.

Whether a text is one complete JSON value is asked of two wrapped forms: ``'[' || text || ']'``
must be an array of one element to a strict reader, and ``'{"v":' || text || '}'`` an object with
the one key ``v``.  A cut-off text fails both, and whatever follows a complete value fails at
least one.  Neither check looks at what the value holds, so repeated keys and very long
strings are no obstacle.

Spark's JSON reader turns a number into its canonical text (``12.50`` into ``12.5``).  Where the exact
text counts, :func:`quote_numbers` makes strings of all bare numbers first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import as_col

#: Reader options that lift the length limit on single strings.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}
#: Reader options for JSON without extensions such as single quotes and NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", **ANY_LENGTH}

# From the end of the last match: anything but strings and numbers, and whole strings; then a number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def is_one_json_value(text: Column | str) -> Column:
    """True when the text is one complete JSON value, with white space around it allowed; never NULL."""
    text = as_col(text)
    elements = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT))
    keys = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.coalesce((elements == 1) & (keys == F.array(F.lit("v"))), F.lit(False))


def quote_numbers(text: Column | str) -> Column:
    """JSON text with every bare number made a string of the same characters; strings are left alone.

    Only for text that is known to be JSON: ``007`` would become valid.
    """
    return F.regexp_replace(as_col(text), _NEXT_NUMBER, '$1"$2"')


def with_json_shape(df: DataFrame, text: str, name: str = "_shape") -> DataFrame:
    """Add ``name``: whether column ``text`` is one JSON value (``complete``) and its ``size`` if it is an array.

    The struct is produced by a generator (``explode`` of a one-element array), so
    Catalyst neither copies it into every expression that reads a field nor
    pushes a later filter beneath it, which would parse the text again for each
    reference.  Exactly one row comes out per row in.
    """
    size = F.when(starts_with_char(text, "["), F.json_array_length(as_col(text)))
    shape = F.struct(is_one_json_value(text).alias("complete"), size.alias("size"))
    return df.select("*", F.explode(F.array(shape)).alias(name))


def starts_with_char(text: Column | str, ch: str) -> Column:
    """True when the first non-blank character of ``text`` is ``ch`` ('[' or '{')."""
    return as_col(text).rlike("^\\s*\\" + ch)


def json_records(text: Column | str, keys: Iterable[str]) -> Column:
    """The objects of a JSON array as structs of the texts of their fields ``keys``.

    A string is returned unchanged (escapes decoded) and a number or boolean as it is written; a
    missing key or JSON null gives NULL, as does every field of an element that is no object.
    A nested value comes back as JSON text with its numbers quoted.
    """
    schema = ", ".join(f"`{key}` string" for key in keys)
    elements = F.from_json(quote_numbers(text), "array<string>", ANY_LENGTH)
    return F.transform(elements, lambda element: F.from_json(element, schema, ANY_LENGTH))


def response_verdict(status: Column | str, body: Column | str, shape: Column | str) -> tuple[Column, Column]:
    """Verdict and record count of one HTTP response, from the body's :func:`with_json_shape`.

    ``bad_status`` when the status is NULL or not 200 (tested first), ``not_json``
    when the body is NULL or not one complete JSON value, ``not_array`` when that
    value is not an array, ``empty`` for ``[]`` and ``ok`` otherwise.  The record
    count is the array length for ``ok`` and ``empty``, else NULL.
    """
    status, body, shape = as_col(status), as_col(body), as_col(shape)
    verdict = (
        F.when(status.isNull() | (status != 200), F.lit("bad_status"))
        .when(body.isNull() | ~shape["complete"], F.lit("not_json"))
        .when(shape["size"].isNull(), F.lit("not_array"))
        .when(shape["size"] == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return verdict, F.when(verdict.isin("ok", "empty"), shape["size"].cast("int"))
