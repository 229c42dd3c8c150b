"""Validation and parsing of the string arguments in page requests. Invalid input never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def is_integer(text: Column) -> Column:
    """Return whether the text is an optionally signed integer of any length. Never null."""
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def integer_value(text: Column) -> Column:
    """Parse a bigint, or return null if it is malformed or too large to match any stored value."""
    return F.when(is_integer(text), F.trim(text).try_cast("bigint"))


def date_value(text: Column) -> Column:
    """Parse a date in strict `YYYY-MM-DD` format, or return null if it is invalid."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def is_blank(text: Column) -> Column:
    """Return whether the text is null or empty."""
    return text.isNull() | (text == "")
