"""Per-city time series: gaps, interpolation, rolling baselines, frost spells and status episodes.

Windows partitioned only by city run on one row per hour, day or block, never on raw readings.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.domain import MISSING_TEMPERATURE_SENTINEL
from skyledger.functions.numbers import to_hundredths, mean_from_hundredths
from skyledger.functions.times import add_hours, epoch_hours, minutes_between
from skyledger.operators.joins import filter_known_cities, lookup_join, with_city_name
from skyledger.operators.ordered import assign_range_blocks, repartition_by_block
from skyledger.sources.folders import materialize


def find_reading_gaps(readings: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find gaps longer than `min_hours` between a city's consecutive readings.

    No such gap fits within a `min_hours` bucket, so only each bucket's min and max time are needed.
    """
    bucket = F.floor(epoch_hours(F.col("recorded_at")) / min_hours).alias("bucket")
    start, end = F.col("gap_start"), F.col("gap_end")
    return (
        readings.groupBy("city_id", bucket)
        .agg(
            F.min("recorded_at").alias("gap_end"), F.max("recorded_at").alias("last_at")
        )
        .withColumn(
            "gap_start",
            F.lag("last_at").over(Window.partitionBy("city_id").orderBy("bucket")),
        )
        .filter(end - start > timedelta(hours=min_hours))
        .select("city_id", start, end, minutes_between(start, end).alias("gap_minutes"))
    )


def count_failures_in_gaps(
    gaps: DataFrame, cities: DataFrame, failures: DataFrame
) -> DataFrame:
    """Count the `failures` (`city`, `time`) that lie strictly inside each gap of a known city.

    Gaps are exploded by day, so each failure joins only to the few gaps that overlap its day.
    """
    time = F.col("time")
    failure_counts = (
        failures.groupBy("city", "time").count().withColumn("day", F.to_date(time))
    )
    days = F.explode(F.sequence(F.to_date("gap_start"), F.to_date("gap_end")))
    gap_days = with_city_name(gaps, cities, "city").withColumn("day", days)
    in_gap = (time > F.col("gap_start")) & (time < F.col("gap_end"))
    return (
        gap_days.join(failure_counts, ["city", "day"], "left")
        .groupBy(*gaps.columns)
        .agg(F.sum(F.when(in_gap, F.col("count")).otherwise(0)).alias("failed_fetches"))
    )


def interpolate_hours(hourly: DataFrame, max_missing: int = 6) -> DataFrame:
    """Add the missing hours to the output of `compute_hourly_temperatures`.

    Gaps of up to `max_missing` hours are linearly interpolated. Longer gaps get null temperatures.
    """
    window = Window.partitionBy("city_id").orderBy("hour_start")
    hour = F.col("hour_start")
    span = F.col("span")
    step = F.col("step")
    hours_to_next = epoch_hours(F.lead(hour).over(window)) - epoch_hours(hour)
    weighted_sum = (
        to_hundredths(F.col("avg_temp")) * (span - step)
        + to_hundredths(F.col("next")) * step
    )
    is_observed = step == 0
    can_interpolate = span <= max_missing + 1
    return (
        hourly.withColumns(
            {
                "span": F.coalesce(hours_to_next, F.lit(1)),
                "next": F.lead("avg_temp").over(window),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), span - 1)))
        .select(
            "city_id",
            add_hours(hour, step).alias("hour_start"),
            F.when(is_observed, F.col("avg_temp"))
            .when(can_interpolate, mean_from_hundredths(weighted_sum, span))
            .alias("temperature"),
            F.when(is_observed, "observed")
            .when(can_interpolate, "interpolated")
            .otherwise("missing")
            .alias("source"),
        )
    )


def filter_complete_days(daily: DataFrame, cities: DataFrame) -> DataFrame:
    """Keep daily reports of known cities with all three temperatures and a non-sentinel minimum."""
    non_null_df = daily.dropna(subset=["min_temp", "max_temp", "avg_temp"])
    return filter_known_cities(
        non_null_df.filter(F.col("min_temp") != MISSING_TEMPERATURE_SENTINEL), cities
    )


def compute_rolling_anomaly(
    daily: DataFrame, cities: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Compare each complete day with the city's complete days in the preceding `lookback_days`."""
    window = (
        Window.partitionBy("city_id")
        .orderBy("day_number")
        .rangeBetween(-lookback_days, -1)
    )
    day_count = F.count("*").over(window)
    baseline = mean_from_hundredths(
        F.sum(to_hundredths(F.col("avg_temp"))).over(window), day_count
    )
    return (
        filter_complete_days(daily, cities)
        .withColumn("day_number", F.unix_date("report_date"))
        .select(
            "city_id",
            "report_date",
            "avg_temp",
            day_count.cast("int").alias("baseline_days"),
            baseline.alias("baseline_temp"),
            (F.col("avg_temp") - baseline).alias("anomaly"),
            (F.col("max_temp") > F.max("max_temp").over(window)).alias("new_high"),
            (F.col("min_temp") < F.min("min_temp").over(window)).alias("new_low"),
        )
    )


def find_frost_spells(daily: DataFrame, cities: DataFrame) -> DataFrame:
    """Find each city's runs of consecutive days with a non-sentinel minimum below zero."""
    min_temp = F.col("min_temp")
    row_number = F.row_number().over(
        Window.partitionBy("city_id").orderBy("report_date")
    )
    return (
        filter_known_cities(
            daily.filter((min_temp < 0) & (min_temp != MISSING_TEMPERATURE_SENTINEL)),
            cities,
        )
        .withColumn("spell", F.unix_date("report_date") - row_number)
        .groupBy("city_id", "spell")
        .agg(
            F.min("report_date").alias("start_date"),
            F.max("report_date").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            F.min(min_temp).alias("lowest_temp"),
        )
        .drop("spell")
    )


def _starts_episode(
    status: Column,
    time: Column,
    prev_status: Column,
    prev_time: Column,
    max_gap: timedelta,
) -> Column:
    """Return 1 if a reading starts a new episode, else 0. The previous values may be null."""
    return F.when((status == prev_status) & (time - prev_time <= max_gap), 0).otherwise(
        1
    )


def _find_block_episodes(readings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find the episodes within each city and block, numbered by `piece`."""
    order = ["recorded_at", "weather_data_id", "link_id"]
    status = F.col("weather_status")
    time = F.col("recorded_at")
    status_df = readings.filter(status.isNotNull()).select(
        "city_id", *order, status, "wind_speed_ms"
    )
    block_window = Window.partitionBy("city_id", "block")
    prev_values = (
        F.lag(column).over(block_window.orderBy(*order)) for column in (status, time)
    )
    running_window = block_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        repartition_by_block(assign_range_blocks(status_df, ["city_id", *order]))
        .withColumn("starts", _starts_episode(status, time, *prev_values, max_gap))
        .withColumn("piece", F.sum("starts").over(running_window))
        .groupBy("city_id", "block", "piece", "weather_status")
        .agg(
            F.min(time).alias("started_at"),
            F.max(time).alias("ended_at"),
            F.count("*").alias("readings"),
            F.max("wind_speed_ms").alias("max_wind"),
        )
        .withColumn("next_status", F.lead(status).over(block_window.orderBy("piece")))
    )


def _compute_block_offsets(block_episodes: DataFrame, max_gap: timedelta) -> DataFrame:
    """Compute the piece-to-episode `offset` and the following status for each city and block."""
    blocks = block_episodes.groupBy("city_id", "block").agg(
        F.max("piece").alias("pieces"),
        F.min_by("weather_status", "piece").alias("first_status"),
        F.max_by("weather_status", "piece").alias("last_status"),
        F.min("started_at").alias("first_at"),
        F.max("ended_at").alias("last_at"),
    )
    city_window = Window.partitionBy("city_id").orderBy("block")
    prev_values = (F.lag(name).over(city_window) for name in ("last_status", "last_at"))
    start_flag = _starts_episode(
        F.col("first_status"), F.col("first_at"), *prev_values, max_gap
    )
    return blocks.withColumn("episodes", F.col("pieces") - 1 + start_flag).select(
        "city_id",
        "block",
        (F.sum("episodes").over(city_window) - F.col("pieces")).alias("offset"),
        F.lead("first_status").over(city_window).alias("status_after"),
    )


def status_episodes(
    readings: DataFrame, cities: DataFrame, max_gap: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Sessionize readings into episodes with the same status and no gap longer than `max_gap`.

    Episodes are found within blocks of similar size, merged across block boundaries and numbered
    per city.
    """
    block_episodes = materialize(_find_block_episodes(readings, max_gap))
    block_offsets = filter_known_cities(
        _compute_block_offsets(block_episodes, max_gap), cities
    )
    episode = (F.col("offset") + F.col("piece")).alias("episode")
    return (
        lookup_join(block_episodes, block_offsets, ["city_id", "block"])
        .groupBy("city_id", episode, "weather_status")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.max("max_wind").alias("max_wind"),
            F.max_by(F.coalesce("next_status", "status_after"), "block").alias(
                "next_status"
            ),
        )
    )
