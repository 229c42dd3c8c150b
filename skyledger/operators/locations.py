"""Validation of publisher location lists and planning of forecast requests."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.domain import FORECAST_PARAMETERS
from skyledger.functions.arguments import is_blank
from skyledger.functions.numbers import plain_decimal, shortest_decimal
from skyledger.periods import as_utc


def validate_locations(raw_locations: DataFrame) -> DataFrame:
    """Add `reject_reason`, null for rows with a city name and plain decimal coordinates."""
    return raw_locations.withColumn(
        "reject_reason",
        F.when(is_blank(F.col("city")), "no_city")
        .when(plain_decimal(F.col("lat")).isNull(), "bad_latitude")
        .when(plain_decimal(F.col("lng")).isNull(), "bad_longitude"),
    )


def _filter_valid_lines(raw_locations: DataFrame) -> DataFrame:
    return validate_locations(raw_locations).filter(F.col("reject_reason").isNull())


def get_valid_locations(raw_locations: DataFrame) -> DataFrame:
    """Return valid locations with typed coordinates, without range checks or deduplication."""
    coordinates = [plain_decimal(F.col(name)).alias(name) for name in ("lat", "lng")]
    return _filter_valid_lines(raw_locations).select(
        "location_id", "city", *coordinates
    )


def get_rejected_locations(raw_locations: DataFrame) -> DataFrame:
    """Return invalid locations with their raw values and `reject_reason`."""
    return validate_locations(raw_locations).filter(F.col("reject_reason").isNotNull())


def plan_requests(raw_locations: DataFrame, request_time: datetime) -> DataFrame:
    """Build forecast request parameters per valid location for the UTC hour of `request_time`.

    The service URL and API key belong to the transport layer and are never stored in a column.
    """
    start = as_utc(request_time).replace(minute=0, second=0, microsecond=0, tzinfo=None)
    datetime_range = f"{start.isoformat()}Z/{(start + timedelta(hours=1)).isoformat()}Z"
    longitude = shortest_decimal(F.col("lng"))
    latitude = shortest_decimal(F.col("lat"))
    return _filter_valid_lines(raw_locations).select(
        "location_id",
        "city",
        F.format_string("POINT(%s %s)", longitude, latitude).alias("coords"),
        F.lit("crs84").alias("crs"),
        F.lit(",".join(FORECAST_PARAMETERS)).alias("parameter_name"),
        F.lit(datetime_range).alias("datetime_range"),
    )
