"""Percentages and rounding to cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(c: Column) -> Column:
    """Round a double to ``decimal(10,2)``, halves away from zero; NULL when it does not fit.

    10.125 gives 10.13 and -0.125 gives -0.13; a magnitude of 1e8 or more gives
    NULL instead of an error whatever the session's ANSI setting.
    """
    return c.try_cast("decimal(10,2)")


def percentage(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double: multiply first, then divide; NULL on a zero whole."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


# Digits with an optional sign, fraction and exponent; spaces around them are allowed.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def text_to_number(text: Column, dtype) -> Column:
    """Type a number that arrived as text; text that is no number gives NULL.

    Integer columns accept integral values written with a fraction or an
    exponent ("4.0", "4e0") and reject fractional ones ("4.5"); other types use
    ``try_cast``.  Type suffixes ("12.5d"), "NaN" and "Infinity" are no numbers.
    """
    name = dtype.simpleString() if hasattr(dtype, "simpleString") else str(dtype)
    if name == "string":
        return text
    text = F.when(text.rlike(NUMBER_PATTERN), text)
    if name in ("int", "bigint", "smallint", "tinyint"):
        exact = text.try_cast(name)
        as_decimal = F.trim(text).try_cast("decimal(38,9)")
        integral = F.when(as_decimal == F.floor(as_decimal), as_decimal.try_cast(name))
        return F.coalesce(exact, integral)
    return text.try_cast(dtype)
