"""Queries and aggregations of readings by UTC hour."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.domain import MISSING_TEMPERATURE_SENTINEL, STORED_STATUSES
from skyledger.functions.numbers import exact_mean, to_hundredths
from skyledger.functions.statuses import (
    STATUS_COUNTERS,
    most_frequent_status,
    status_counters,
)
from skyledger.functions.times import hour_label, hour_start
from skyledger.operators.joins import filter_known_cities, with_city_name
from skyledger.operators.readings import filter_by_city, filter_by_days

HOUR_KEY = ("city_id", "recorded_date", "hour")
DOMINANT_STATUS = "if(other_count >= count_to_win, other, commonest) AS dominant_status"


def label_hours(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Add `city_name` and `recorded_hour` (`HH:00:00`) to every reading."""
    label = hour_label(F.hour("recorded_at"))
    return with_city_name(readings, cities).withColumn("recorded_hour", label)


def hourly_readings(
    readings: DataFrame, cities: DataFrame, day: date, city_id: int | None = None
) -> DataFrame:
    """Return one UTC day's readings for one city or all cities, ordered by city name and hour."""
    return (
        label_hours(filter_by_city(filter_by_days(readings, [day]), city_id), cities)
        # Including link_id lets the sort split a skewed city-hour across several tasks.
        .orderBy("city_name", "recorded_hour", "link_id").select(
            "city_id",
            "city_name",
            "recorded_hour",
            "temperature_celsius",
            "wind_speed_ms",
            "weather_status",
        )
    )


def aggregate_by_hour(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the means and most frequent stored status or null (`commonest`) per city and UTC hour.

    `count_to_win` is the number of readings any other status needs to be dominant: it must
    outnumber every stored status and at least tie with null.
    """
    key = [*HOUR_KEY, *extra_keys]
    by_hour = readings.withColumn("hour", F.hour("recorded_at")).groupBy(key)
    aggregated = by_hour.agg(
        exact_mean(F.col("temperature_celsius")).alias("avg_temp"),
        exact_mean(F.col("wind_speed_ms")).alias("avg_wind"),
        *status_counters(F.col("weather_status")),
    )
    *stored_counters, null_counter = STATUS_COUNTERS
    return aggregated.select(
        *key,
        hour_label(F.col("hour")).alias("recorded_hour"),
        "avg_temp",
        "avg_wind",
        most_frequent_status().alias("commonest"),
        F.greatest(F.greatest(*stored_counters) + 1, null_counter).alias(
            "count_to_win"
        ),
    )


def aggregate_other_statuses(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the most frequent status outside `STORED_STATUSES` and its count per city-hour."""
    key = [*HOUR_KEY, *extra_keys]
    status = F.col("weather_status")
    return (
        readings.filter(~status.isin(list(STORED_STATUSES)))
        .withColumn("hour", F.hour("recorded_at"))
        .groupBy(*key, status)
        .count()
        .groupBy(key)
        .agg(
            F.min_by(status, F.struct(-F.col("count"), status)).alias("other"),
            F.max("count").alias("other_count"),
        )
    )


def hourly_summary(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute mean temperature, mean wind and the most frequent status per city and UTC hour.

    Null counts as a status. Ties go to the stored statuses in order, then any other string, then
    null. One hash aggregate counts the stored statuses; only the rare readings with another status
    are grouped twice.
    """
    hourly_stats = aggregate_by_hour(readings).join(
        aggregate_other_statuses(readings), list(HOUR_KEY), "left"
    )
    return with_city_name(hourly_stats, cities).select(
        "city_id",
        "city_name",
        "recorded_date",
        "recorded_hour",
        "avg_temp",
        "avg_wind",
        F.expr(DOMINANT_STATUS),
    )


def filter_valid_temperatures(readings: DataFrame) -> DataFrame:
    """Keep readings whose temperature is neither null nor the missing-value sentinel."""
    return readings.filter(F.col("temperature_celsius") != MISSING_TEMPERATURE_SENTINEL)


def compute_hourly_temperatures(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Average valid temperatures per `city_id` and `hour_start`, as `avg_temp` and `unrounded`.

    A city has at most 8,784 such rows a year, so later steps may safely partition by city.
    """
    temperature = F.col("temperature_celsius")
    means = (
        filter_valid_temperatures(readings)
        .groupBy("city_id", hour_start(F.col("recorded_at")).alias("hour_start"))
        .agg(
            exact_mean(temperature).alias("avg_temp"),
            (F.sum(to_hundredths(temperature)) / F.count(temperature) / 100).alias(
                "unrounded"
            ),
        )
    )
    return filter_known_cities(means, cities)
