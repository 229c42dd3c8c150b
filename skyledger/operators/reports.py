"""Compute, list and validate the daily and monthly reports."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import (
    exact_mean,
    merge_partial_means,
    partial_mean_aggregates,
)
from skyledger.functions.times import month_start
from skyledger.operators.joins import filter_known_cities, with_city_name
from skyledger.periods import days_of_month

DAILY_VALUES = ("min_temp", "max_temp", "avg_temp")
SIDES = ("min", "max")
EXTREME_COLUMNS = tuple(
    f"{side}_{name}" for side in SIDES for name in ("city", "temp", "recorded_at")
)


def compute_daily_stats(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute min, max and mean temperature per city and UTC day, or nulls if none was recorded."""
    temperature = F.col("temperature_celsius")
    stats = readings.groupBy(
        F.col("recorded_date").alias("report_date"), "city_id"
    ).agg(
        F.min(temperature).alias("min_temp"),
        F.max(temperature).alias("max_temp"),
        exact_mean(temperature).alias("avg_temp"),
    )
    city_stats = with_city_name(stats, cities, "city")
    return city_stats.select("report_date", "city_id", "city", *DAILY_VALUES)


def compute_link_totals(readings: DataFrame, period: Column) -> DataFrame:
    """Aggregate temperatures and `links` per period, city and status, including unknown cities."""
    temperature = F.col("temperature_celsius")
    return readings.groupBy(
        period.alias("report_date"), "city_id", "weather_status"
    ).agg(
        F.min(temperature).alias("min_temp"),
        F.max(temperature).alias("max_temp"),
        *partial_mean_aggregates(temperature, "temp"),
        F.count("*").alias("links"),
    )


def day_totals(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate temperatures per UTC day, city and status in one pass for all three reports."""
    return filter_known_cities(
        compute_link_totals(readings, F.col("recorded_date")), cities
    )


def compute_month_totals(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate temperatures per month, city and status, as needed by `compute_status_means`."""
    return filter_known_cities(
        compute_link_totals(readings, month_start(F.col("recorded_date"))), cities
    )


def build_daily_reports(totals: DataFrame) -> DataFrame:
    """Roll up the output of `day_totals` into `daily_report` rows."""
    return totals.groupBy("report_date", "city_id").agg(
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        merge_partial_means("temp").alias("avg_temp"),
    )


def compute_status_means(totals: DataFrame) -> DataFrame:
    """Compute the mean temperature per month and status. `totals` must cover whole months.

    Readings with a null status and statuses with no temperatures are excluded.
    """
    return (
        totals.filter(F.col("weather_status").isNotNull() & (F.col("temp_count") > 0))
        .groupBy(
            month_start(F.col("report_date")).alias("report_month"), "weather_status"
        )
        .agg(merge_partial_means("temp").alias("avg_temp"))
    )


def find_monthly_extremes(daily: DataFrame, cities: DataFrame) -> DataFrame:
    """Find each month's coldest and warmest city-day, timestamped at midnight.

    Ties are broken by earliest day, then city name. Months missing either extreme are excluded.
    """

    def aggregate_extreme(side: str, sign: int) -> Column:
        temperature = F.col(f"{side}_temp")
        record = F.struct(
            F.col("city_id").alias(f"{side}_city_id"),
            F.col("city").alias(f"{side}_city"),
            temperature,
            F.col("report_date").cast("timestamp_ntz").alias(f"{side}_recorded_at"),
        )
        sort_key = F.struct(sign * temperature, "report_date", "city", "city_id")
        return F.min_by(record, F.when(temperature.isNotNull(), sort_key))

    return (
        with_city_name(daily, cities, "city")
        .groupBy(month_start(F.col("report_date")).alias("report_month"))
        .agg(
            aggregate_extreme("min", 1).alias("coldest"),
            aggregate_extreme("max", -1).alias("warmest"),
        )
        .filter(F.col("coldest").isNotNull() & F.col("warmest").isNotNull())
        .select("report_month", "coldest.*", "warmest.*")
    )


def unpivot_extremes(extremes: DataFrame) -> DataFrame:
    """Unpivot monthly extremes into daily rows, each with only `min_temp` or `max_temp` set."""
    coldest, warmest = (
        extremes.select(
            F.col(f"{side}_city_id").alias("city_id"),
            F.to_date(f"{side}_recorded_at").alias("report_date"),
            f"{side}_temp",
        )
        for side in SIDES
    )
    return coldest.unionByName(warmest, allowMissingColumns=True)


def join_daily_city_names(
    daily: DataFrame, cities: DataFrame, name_col: str = "city_name"
) -> DataFrame:
    """Join city names to the stored daily reports, dropping unknown cities."""
    return with_city_name(daily, cities, name_col).select(
        "report_date", "city_id", name_col, *DAILY_VALUES
    )


def list_daily_reports(
    daily: DataFrame, cities: DataFrame, day: date | None = None
) -> DataFrame:
    """List reports for `day`, or for all days, ordered by date descending and then city name."""
    filtered_df = daily if day is None else daily.filter(F.col("report_date") == day)
    return join_daily_city_names(filtered_df, cities).orderBy(
        F.desc("report_date"), "city_name"
    )


def list_daily_reports_for_month(
    daily: DataFrame, cities: DataFrame, year: int, month: int
) -> DataFrame:
    """List one month's daily reports, using a date range to allow predicate pushdown."""
    days = days_of_month(year, month)
    filtered_df = daily.filter(F.col("report_date").between(days[0], days[-1]))
    return join_daily_city_names(filtered_df, cities, "city")


def with_extreme_city_names(extremes: DataFrame, cities: DataFrame) -> DataFrame:
    """Add `min_city` and `max_city`. Rows with an unknown city are kept with a null name."""
    for side in SIDES:
        join_key = f"{side}_city_id"
        city_names = cities.select(
            F.col("id").alias(join_key), F.col("name").alias(f"{side}_city")
        )
        extremes = extremes.join(city_names, join_key, "left")
    return extremes


def build_monthly_reports(
    means: DataFrame, extremes: DataFrame, cities: DataFrame
) -> DataFrame:
    """Build one row per month and status, including the month's extremes where available."""
    return means.join(
        with_extreme_city_names(extremes, cities), "report_month", "left"
    ).select("report_month", "weather_status", "avg_temp", *EXTREME_COLUMNS)


def get_monthly_temperature_ranges(means: DataFrame, extremes: DataFrame) -> DataFrame:
    """Return the lowest and highest temperature of each reported month, or null if unknown."""
    months = means.select("report_month").distinct()
    return months.join(extremes, "report_month", "left").select(
        "report_month",
        F.col("min_temp").alias("lowest_temp"),
        F.col("max_temp").alias("highest_temp"),
    )


def union_reports(
    daily: DataFrame, means: DataFrame, extremes: DataFrame, cities: DataFrame
) -> DataFrame:
    """Union the three report tables, excluding rows for unknown cities.

    `report` is `daily`, `status`, `min` or `max`; `subject` is the city's name or the status.
    """

    def build_section(
        df: DataFrame, report_type: str, period_col: str, subject_col: str, *value_cols
    ) -> DataFrame:
        common_cols = {
            "report": F.lit(report_type),
            "period": F.col(period_col),
            "subject": F.col(subject_col),
        }
        return df.withColumns(common_cols).select(*common_cols, *value_cols)

    sections = [
        build_section(
            with_city_name(daily, cities),
            "daily",
            "report_date",
            "city_name",
            *DAILY_VALUES,
        ),
        build_section(means, "status", "report_month", "weather_status", "avg_temp"),
    ]
    for side in SIDES:
        city_extremes = with_city_name(
            extremes.withColumnRenamed(f"{side}_city_id", "city_id"), cities
        )
        time = F.col(f"{side}_recorded_at").alias("recorded_at")
        sections.append(
            build_section(
                city_extremes, side, "report_month", "city_name", f"{side}_temp", time
            )
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sections)


def label_upsert_actions(
    existing: DataFrame, updates: DataFrame, merged: DataFrame, keys: list[str]
) -> DataFrame:
    """Label each row of the upsert result `merged` as `inserted`, `updated` or `kept`."""
    action = (
        F.when(F.col("is_new").isNull(), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        merged.join(updates.select(*keys, F.lit(True).alias("is_new")), keys, "left")
        .join(existing.select(*keys, F.lit(True).alias("was_stored")), keys, "left")
        .select(*keys, *merged.drop(*keys).columns, action.alias("action"))
    )


def find_stale_reports(fresh_stats: DataFrame, daily: DataFrame) -> DataFrame:
    """Reconcile stored daily reports with `fresh_stats` for the days that have readings.

    A finding is `missing` (no report), `unbacked` (no readings) or `different`.
    """

    def pack_stats(df: DataFrame, name: str) -> DataFrame:
        values = (
            F.col(f"{stat}_temp").alias(f"{name}_{stat}")
            for stat in ("min", "max", "avg")
        )
        return df.select("report_date", "city_id", F.struct(*values).alias(name))

    # Safe to broadcast: one row per calendar day, regardless of the number of readings.
    days = F.broadcast(fresh_stats.select("report_date").distinct())
    finding = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("fresh").isNull(), "unbacked")
        .when(F.col("stored") != F.col("fresh"), "different")
    )
    return (
        pack_stats(daily.join(days, "report_date", "left_semi"), "stored")
        .join(pack_stats(fresh_stats, "fresh"), ["report_date", "city_id"], "full")
        .select(
            "report_date", "city_id", finding.alias("finding"), "stored.*", "fresh.*"
        )
        .filter(F.col("finding").isNotNull())
    )
