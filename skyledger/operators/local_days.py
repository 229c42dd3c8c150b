"""Aggregations of readings by local calendar day and wall-clock time.

When daylight saving time ends, both occurrences of the repeated hour are merged. When it starts,
the skipped hour is empty.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.domain import LOCAL_ZONE
from skyledger.functions.numbers import (
    exact_mean,
    merge_partial_means,
    partial_mean_aggregates,
)
from skyledger.functions.times import epoch_hours, hours_in_local_day, local_time
from skyledger.operators.hourly import filter_valid_temperatures
from skyledger.operators.joins import (
    filter_known_cities,
    filter_by_city_membership,
    with_city_name,
)
from skyledger.operators.readings import filter_by_city, filter_by_days, recency_key
from skyledger.operators.sizing import repartition_by_size
from skyledger.periods import utc_days_for_local_day
from skyledger.schemas import MEASURE_TYPE

HOURS = range(24)


def collect_hourly_values(hour: Column, value: Column) -> Column:
    """Aggregate at most one row per hour into a 24-element array, with null for missing hours."""
    return F.array(*(F.max(F.when(hour == slot, value)) for slot in HOURS))


def empty_curve() -> Column:
    """Return the curve for a day without readings: an array of 24 nulls."""
    return F.array_repeat(F.lit(None).cast(MEASURE_TYPE), len(HOURS))


def with_local_time(
    readings: DataFrame, day: date | None = None, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add `local_time` and `local_date`.

    If `day` is given, filter to that local day and read only the UTC days that overlap it.
    """
    time = local_time(F.col("recorded_at"), zone)
    local_readings = readings.withColumns(
        {"local_time": time, "local_date": F.to_date(time)}
    )
    if day is None:
        return local_readings
    return filter_by_days(local_readings, utc_days_for_local_day(day, zone)).filter(
        F.col("local_date") == day
    )


def local_time_means(
    readings: DataFrame,
    cities: DataFrame,
    day: date,
    city_id: int | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compute mean temperature per timestamp of a local day, for one city or all, in time order."""
    local_readings = with_local_time(filter_by_city(readings, city_id), day, zone)
    mean = exact_mean(F.col("temperature_celsius")).alias("avg_temp")
    return (
        with_city_name(
            local_readings.groupBy("city_id", "local_time").agg(mean), cities
        )
        .select("city_id", "city_name", "local_time", "avg_temp")
        .orderBy("local_time", "city_id")
    )


def compute_chart_slots(
    local_readings: DataFrame, whole_hour: bool = False
) -> DataFrame:
    """Compute the chart value (`drawn`) and `last_time` per `city_id`, `local_date` and `hour`.

    The value is the mean at the hour's latest timestamp or, with `whole_hour`, over the full hour.
    It is zero if those readings have no temperature. A large history is shuffled once, by city and
    day, and both the slots and the curves built from them reuse that partitioning.
    """
    slot_key = "city_id", "local_date", "hour"
    df = repartition_by_size(local_readings, "city_id", "local_date").withColumn(
        "hour", F.hour("local_time")
    )
    if not whole_hour:
        latest_first = Window.partitionBy(*slot_key).orderBy(F.desc("local_time"))
        df = df.withColumn("place", F.rank().over(latest_first)).filter("place = 1")
    chart_value = F.coalesce(
        exact_mean(F.col("temperature_celsius")), F.lit(0).cast(MEASURE_TYPE)
    )
    return df.groupBy(*slot_key).agg(
        chart_value.alias("drawn"), F.max("local_time").alias("last_time")
    )


def _aggregate_curves(slots: DataFrame, *keys: str) -> DataFrame:
    curve = collect_hourly_values(F.col("hour"), F.col("drawn")).alias("curve")
    return slots.groupBy(*keys, "local_date").agg(curve)


def build_city_curves(slots: DataFrame, cities: DataFrame) -> DataFrame:
    """Build a `curve` per `city_id` and `local_date` from the output of `compute_chart_slots`.

    Hours without a slot are null.
    """
    return filter_known_cities(_aggregate_curves(slots, "city_id"), cities)


def build_any_city_curves(slots: DataFrame, cities: DataFrame) -> DataFrame:
    """Build the `curve` per `local_date` used when no city is selected.

    Each slot comes from the city that reported last in that hour; ties go to the lowest id. The
    sort key is a single number because Spark sorts all of a task's rows to aggregate by a struct.
    """
    sort_key = recency_key(F.col("last_time"), F.bitwise_not("city_id"))
    latest_value = F.max_by("drawn", sort_key).alias("drawn")
    return _aggregate_curves(
        filter_by_city_membership(slots, cities)
        .groupBy("local_date", "hour")
        .agg(latest_value)
    )


def explode_curves(curves: DataFrame) -> DataFrame:
    """Explode each `curve` into 24 rows of `recorded_hour` and `avg_temp`."""
    slots = F.posexplode("curve").alias("recorded_hour", "avg_temp")
    return curves.select("*", slots).drop("curve")


def day_curves(
    readings: DataFrame,
    cities: DataFrame,
    zone: str = LOCAL_ZONE,
    whole_hour: bool = False,
    day: date | None = None,
) -> DataFrame:
    """Build a 24-row curve per city and local day with readings, optionally for a single day."""
    slots = compute_chart_slots(with_local_time(readings, day, zone), whole_hour)
    return explode_curves(build_city_curves(slots, cities))


def compute_local_day_stats(
    readings: DataFrame, cities: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute statistics of valid temperatures per city and local day.

    `hour_weighted_temp` is the mean of the hourly means, so often-polled hours do not dominate it.
    """
    time = F.col("recorded_at")
    temperature = F.col("temperature_celsius")
    day = F.to_date(local_time(time, zone)).alias("local_date")
    hourly_stats = (
        filter_valid_temperatures(readings)
        .groupBy("city_id", day, epoch_hours(time).alias("hour"))
        .agg(
            F.min(temperature).alias("min_temp"),
            F.max(temperature).alias("max_temp"),
            exact_mean(temperature).alias("hour_mean"),
            *partial_mean_aggregates(temperature, "temp"),
        )
    )
    daily_stats = hourly_stats.groupBy("city_id", "local_date").agg(
        hours_in_local_day(F.col("local_date"), zone).alias("day_hours"),
        F.count("*").cast("int").alias("hours_covered"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        merge_partial_means("temp").alias("avg_temp"),
        exact_mean(F.col("hour_mean")).alias("hour_weighted_temp"),
    )
    return filter_known_cities(daily_stats, cities)


def build_country_curves(
    readings: DataFrame, cities: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Summarise the cities' hourly means as 24 rows per local day, weighting cities equally."""
    time = F.col("local_time")
    city_hours = (
        filter_valid_temperatures(readings)
        .withColumn("local_time", local_time(F.col("recorded_at"), zone))
        .groupBy(
            "city_id", F.to_date(time).alias("local_date"), F.hour(time).alias("hour")
        )
        .agg(exact_mean(F.col("temperature_celsius")).alias("mean"))
    )
    summary = F.struct(
        F.count("*").alias("cities"),
        F.min("mean").alias("min_temp"),
        F.max("mean").alias("max_temp"),
        exact_mean(F.col("mean")).alias("avg_temp"),
    )
    return (
        filter_known_cities(city_hours, cities)
        .groupBy("local_date", "hour")
        .agg(summary.alias("summary"))
        .groupBy("local_date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "summary"))).alias(
                "by_hour"
            )
        )
        .withColumn("recorded_hour", F.explode(F.lit(list(HOURS))))
        .withColumn("summary", F.try_element_at("by_hour", "recorded_hour"))
        .select("local_date", "recorded_hour", "summary.*")
        .fillna(0, ["cities"])
    )
