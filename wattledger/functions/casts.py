"""Strict casts from strings. Invalid input becomes null so that data quality checks can count and report it.

Spark's built-in casts are too lenient: they accept ``1.5d``, ``0x1p3`` and ``NaN`` as numbers and
``2025-02`` as a date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, as_column

DECIMAL_NUMBER = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
SIMPLE_NUMBER = r"\A\d{1,18}+\.?+\d{0,18}+\z"
PADDED_DATE = r"\A\p{IsWhite_Space}*+((?!0000)\d{4}-\d\d?-\d\d?)\p{IsWhite_Space}*+\z"
ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def strict_double(value: ColumnOrName) -> Column:
    """Parse a decimal with optional sign, point and exponent as a finite double. Surrounding whitespace is invalid."""
    text = as_column(value).cast("string")
    number = text.try_cast("double")
    # Fast paths: most outages are zero and need no parsing, and simple numbers need no overflow check.
    return (
        F.when(text == "0", 0.0)
        .when(text.rlike(SIMPLE_NUMBER), number)
        .when(text.rlike(DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)
    )


def strict_date(value: ColumnOrName) -> Column:
    """Parse a valid year-month-day date, allowing surrounding whitespace and single-digit months and days."""
    text = as_column(value).cast("string")
    return F.coalesce(
        iso_date(text), F.regexp_extract(text, PADDED_DATE, 1).try_cast("date")
    )


def iso_date(value: ColumnOrName) -> Column:
    """Parse a valid date formatted exactly as YYYY-MM-DD."""
    text = as_column(value)
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))
