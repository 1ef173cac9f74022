"""Strict number parsing.

Spark's casts trim white space and accept forms that Java's ``Long.valueOf``
and ``Float.parseFloat`` reject (and the reverse), so the text is checked
against the accepted grammar before it is cast.  ``try_cast`` turns
out-of-range values into NULL, which callers treat as invalid input.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# An optional sign followed by ASCII digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal forms, NaN and Infinity, after a trim of characters up to U+0020.  A
# unit or type letter at the end (16.9F) is refused.
FLOAT_TEXT = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_long(col: Column | str) -> Column:
    """64-bit integer from text of an optional sign and digits; NULL otherwise."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def strict_int(col: Column | str) -> Column:
    """32-bit integer from text of an optional sign and digits; NULL otherwise."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def java_float(col: Column | str) -> Column:
    """32-bit float from number text, NaN and Infinity included; NULL for anything else."""
    t = F.regexp_replace(_c(col), JAVA_TRIM, "")
    return (
        F.when(~t.rlike(FLOAT_TEXT), F.lit(None).cast("float"))
        .when(t.rlike("NaN\\z"), F.lit(float("nan")).cast("float"))
        .when(t.rlike("^-Infinity\\z"), F.lit(float("-inf")).cast("float"))
        .when(t.rlike("Infinity\\z"), F.lit(float("inf")).cast("float"))
        .otherwise(t.try_cast("float"))
    )


# A decimal number with an optional sign, fraction and exponent, white space around it allowed.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def number_or_null(col: Column | str) -> Column:
    """A double from number text; NULL for other text, such as ``3d`` or ``NaN``."""
    c = _c(col)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))
