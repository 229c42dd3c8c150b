"""Operators for readings, which are facts linked to the cities they were measured in.

A `readings` DataFrame has `link_id`, `city_id`, `weather_data_id`, the fact columns and the UTC
`recorded_date`. Operators take it together with `cities` and, where possible, aggregate before
joining the two. This reduces skew, as even the largest city contributes only a few rows to the
join. The join also drops readings of cities that no longer exist.
"""

from collections.abc import Collection
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import format_wire_time
from skyledger.operators.joins import filter_known_cities, merge_join
from skyledger.periods import DaySpan
from skyledger.schemas import FACT_COLUMNS


def with_facts(links: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Join the fact columns to each link on `weather_data_id`."""
    fact_values = facts.select(F.col("id").alias("weather_data_id"), *FACT_COLUMNS)
    return merge_join(links, fact_values, ["weather_data_id"], how)


def join_links_to_facts(
    links: DataFrame, facts: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Return one reading per link with a matching fact, optionally limited to the UTC `days`.

    Ids correlate with time, so filtering on those days' fact id range prunes most links at scan.
    """
    if days is not None:
        facts = filter_by_days(facts, days)
        min_id, max_id = facts.agg(F.min("id"), F.max("id")).first()
        links = links.filter(F.col("weather_data_id").between(min_id, max_id))
    readings = with_facts(links.withColumnRenamed("id", "link_id"), facts)
    return readings.withColumn("recorded_date", F.to_date("recorded_at"))


def join_links_to_facts_by_day(links: DataFrame, facts: DataFrame) -> DataFrame:
    """Return all readings, for queries that filter to one day on both `recorded_date` and `day`.

    That filter selects a single day's id range, which prunes most links before the shuffle. The
    broadcast table has at most one range per calendar day, regardless of the number of facts.
    """
    day = F.to_date("recorded_at")
    id_ranges = facts.groupBy(day.alias("day")).agg(
        F.min("id").alias("lowest"), F.max("id").alias("highest")
    )
    in_range = F.col("weather_data_id").between(F.col("lowest"), F.col("highest"))
    candidate_links = links.join(F.broadcast(id_ranges), in_range)
    readings = with_facts(candidate_links.withColumnRenamed("id", "link_id"), facts)
    return readings.filter(day == F.col("day")).withColumn("recorded_date", day)


def filter_by_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter to rows recorded on the UTC `days`. The enclosing range is pushed down to the scan."""
    if not days:
        return df.limit(0)
    span = days if isinstance(days, DaySpan) else DaySpan(min(days), max(days))
    start = F.lit(f"{span.first} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{span.last} 23:59:59.999999").cast("timestamp_ntz")
    span_df = df.filter(F.col("recorded_at").between(start, end))
    return (
        span_df
        if days is span
        else span_df.filter(F.to_date("recorded_at").isin(sorted(days)))
    )


def filter_by_city(df: DataFrame, city_id: int | None) -> DataFrame:
    """Filter to one city, or return all rows if `city_id` is None."""
    return df if city_id is None else df.filter(F.col("city_id") == city_id)


def with_city(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Add `city` (the name), `country`, `latitude` and `longitude` to every reading."""
    return readings.join(
        cities.withColumnsRenamed({"id": "city_id", "name": "city"}), "city_id"
    )


def denormalise_readings(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one denormalised row per reading, so that consumers need no joins."""
    return with_city(readings, cities).select(
        "link_id",
        "city",
        "country",
        "recorded_at",
        F.col("temperature_celsius").cast("double"),
        F.col("wind_speed_ms").cast("double"),
        "weather_status",
        "recorded_date",
    )


def recency_key(time: Column, row_id: Column) -> Column:
    """Build an exact numeric sort key that orders by time (nulls first), then by id."""
    since_epoch = time - F.lit("1970-01-01").cast("timestamp_ntz")
    epoch_micros = (since_epoch.cast("decimal(19,6)") * 1_000_000).cast("bigint")
    time_key = F.coalesce(epoch_micros, F.lit(-(2**62)))
    return time_key * F.lit(Decimal(2**64)) + row_id


def latest_readings(
    readings: DataFrame, cities: DataFrame, city_id: int | None = None
) -> DataFrame:
    """Return the latest reading per city, or only for `city_id`. Ties go to the highest fact id.

    Aggregating a struct or string makes Spark sort all rows in a task. To avoid that, a first pass
    over numeric values reduces the input to the latest reading per city and status.
    """
    numeric_cols = "weather_data_id", "temperature_celsius", "wind_speed_ms"
    latest_per_status = (
        filter_by_city(readings, city_id)
        .withColumn(
            "recency", recency_key(F.col("recorded_at"), F.col("weather_data_id"))
        )
        .groupBy("city_id", "weather_status")
        .agg(
            F.max("recorded_at").alias("recorded_at"),
            *(F.max_by(name, "recency").alias(name) for name in numeric_cols),
        )
    )
    fact = F.struct("weather_data_id", *FACT_COLUMNS)
    latest_fact = F.max_by(fact, F.struct("recorded_at", "weather_data_id")).alias(
        "fact"
    )
    latest_per_city = latest_per_status.groupBy("city_id").agg(latest_fact)
    return filter_known_cities(latest_per_city, cities).select("city_id", "fact.*")


def as_message_fields(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the message fields needed to re-ingest each reading."""
    return with_city(readings, cities).withColumns(
        {
            "temperature": F.col("temperature_celsius"),
            "wind_speed": F.col("wind_speed_ms"),
            "precipitation": F.col("weather_status"),
            "updated_time": format_wire_time(F.col("recorded_at")),
        }
    )
