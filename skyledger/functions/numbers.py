"""Exact means, rounding rules and number formats."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.domain import MISSING_TEMPERATURE_SENTINEL
from skyledger.schemas import MEASURE_TYPE

PLAIN_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"

# At or above this magnitude, doubles are so far apart that rounding to a tenth cannot change them.
TENTHS_PRECISION_LIMIT = 2.0**49


def to_hundredths(measure: Column) -> Column:
    """Scale a two-decimal measure to integer hundredths, so sums are exact and cheap."""
    return F.rint(measure.cast("double") * 100).cast("bigint")


def mean_from_hundredths(total: Column, count: Column) -> Column:
    """Divide `total` (in hundredths) by `count` and return a measure rounded half away from zero.

    Spark's decimal `avg` rounds to six places first, so rounding it again can be off by 0.01.
    Integer division avoids this double rounding. Returns null if `count` is zero.
    """
    numerator = 2 * total + F.when(total < 0, -count).otherwise(count)
    rounded = F.call_function("div", numerator, F.when(count != 0, 2 * count))
    return (rounded.cast("decimal(7,0)") * F.lit(Decimal("0.01"))).cast(MEASURE_TYPE)


def exact_mean(measure: Column) -> Column:
    """Aggregate a measure to its mean, rounded to two decimals and ignoring nulls."""
    return mean_from_hundredths(F.sum(to_hundredths(measure)), F.count(measure))


def partial_mean_aggregates(measure: Column, prefix: str) -> list[Column]:
    """Return partial aggregates `<prefix>_total` and `<prefix>_count` for rolling up means."""
    return [
        F.sum(to_hundredths(measure)).alias(f"{prefix}_total"),
        F.count(measure).alias(f"{prefix}_count"),
    ]


def merge_partial_means(prefix: str) -> Column:
    """Aggregate rows of `partial_mean_aggregates` into the exact mean of the underlying values."""
    return mean_from_hundredths(F.sum(f"{prefix}_total"), F.sum(f"{prefix}_count"))


def nullify_temperature_sentinel(column_name: str = "temperature_celsius") -> Column:
    """Replace the missing-value sentinel in a temperature column with null."""
    return F.when(
        F.col(column_name) != MISSING_TEMPERATURE_SENTINEL, F.col(column_name)
    )


def round_to_tenth(value: Column) -> Column:
    """Round a double's exact binary value to one decimal, half to even.

    0.15 is stored slightly low and rounds to 0.1; 4.45 is stored slightly high and rounds to 4.5.
    The value is scaled by ten as the sum of two exact products, so the rounding error of that sum
    is known and can resolve false ties.
    """
    scaled = 8 * value + 2 * value
    error = 2 * value - (scaled - 8 * value)
    is_false_tie = (F.abs(scaled % 1) == 0.5) & (error != 0)
    tenths = F.when(is_false_tie, scaled + F.signum(error) / 2).otherwise(
        F.rint(scaled)
    )
    return F.when(F.abs(value) < TENTHS_PRECISION_LIMIT, tenths / 10).otherwise(value)


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and fraction; commas, units and exponents return null."""
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), F.trim(text).try_cast("double"))


def shortest_decimal(text: Column) -> Column:
    """Strip padding from a decimal string and ensure it has a fraction: `+012` becomes `12.0`."""
    unpadded = F.regexp_replace(F.trim(text), r"^\+?(-?)0*(?=[0-9])", "$1")
    with_point = F.when(text.contains("."), unpadded).otherwise(
        F.concat(unpadded, F.lit(".0"))
    )
    return F.regexp_replace(with_point, r"(\.[0-9]+?)0*\z", "$1")


def display_number(measure: Column) -> Column:
    """Format a measure without trailing zeros, e.g. `8` or `-0.5`."""
    return F.regexp_replace(
        measure.cast(MEASURE_TYPE).cast("string"), r"\.00\z|0\z", ""
    )
