"""Monthly aggregates of the readings: a cube, rankings and sketch-based estimates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import (
    exact_mean,
    merge_partial_means,
    partial_mean_aggregates,
    nullify_temperature_sentinel,
)
from skyledger.functions.times import month_start
from skyledger.operators.joins import filter_known_cities, with_city_name

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def _report_month() -> Column:
    return month_start(F.col("recorded_date")).alias("report_month")


def build_temperature_cube(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate temperature by month, city and status, including all subtotals.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for month, 2 for city and 1 for status.
    Readings are pre-aggregated so that the cube's eightfold expansion only applies to the groups.
    """
    temperature = F.col("temperature_celsius")
    pre_aggregated = readings.groupBy(_report_month(), "city_id", "weather_status").agg(
        F.count("*").alias("readings"),
        F.min(temperature).alias("min_temp"),
        F.max(temperature).alias("max_temp"),
        *partial_mean_aggregates(temperature, "temp"),
    )
    cube = (
        filter_known_cities(pre_aggregated, cities)
        .cube("report_month", "city_id", "weather_status")
        .agg(
            F.sum("readings").alias("readings"),
            F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"),
            merge_partial_means("temp").alias("avg_temp"),
            F.grouping_id().cast("int").alias("rolled_up"),
        )
    )
    return cube.select("rolled_up", *cube.columns[:-1])


def rank_cities(readings: DataFrame, cities: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the warmest, coldest and windiest cities by monthly mean, breaking ties by name."""

    def leaderboard_entry(board: str, score_column: str, sort_sign: int) -> Column:
        return F.struct(
            F.lit(board).alias("board"),
            F.col(score_column).alias("score"),
            (sort_sign * F.col(score_column)).alias("order"),
        )

    monthly_means = readings.groupBy(_report_month(), "city_id").agg(
        exact_mean(nullify_temperature_sentinel()).alias("temperature"),
        exact_mean(F.col("wind_speed_ms")).alias("wind"),
    )
    leaderboards = F.array(
        leaderboard_entry("warmest", "temperature", -1),
        leaderboard_entry("coldest", "temperature", 1),
        leaderboard_entry("windiest", "wind", -1),
    )
    rank_window = Window.partitionBy("report_month", "board").orderBy(
        "order", "city_name", "city_id"
    )
    return (
        with_city_name(monthly_means, cities)
        .select("report_month", "city_id", "city_name", F.inline(leaderboards))
        .filter(F.col("score").isNotNull())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("report_month", "board", "place", "city_id", "city_name", "score")
    )


def estimate_cities_per_status(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Count readings and estimate distinct cities per status, by UTC day and by month.

    HyperLogLog sketches are built once per day and merged to get the monthly estimates.
    """

    def period_struct(grain: str, first_day: Column) -> Column:
        return F.struct(F.lit(grain).alias("grain"), first_day.alias("period"))

    day = F.col("day")
    daily_city_counts = (
        readings.filter(F.col("weather_status").isNotNull())
        .groupBy(F.col("recorded_date").alias("day"), "weather_status", "city_id")
        .count()
    )
    return (
        filter_known_cities(daily_city_counts, cities)
        .groupBy("day", "weather_status")
        .agg(
            F.sum("count").alias("count"),
            F.hll_sketch_agg("city_id", SKETCH_BITS).alias("seen"),
        )
        .select(
            "*",
            F.inline(
                F.array(
                    period_struct("day", day), period_struct("month", month_start(day))
                )
            ),
        )
        .groupBy("grain", "period", "weather_status")
        .agg(
            F.sum("count").alias("readings"),
            F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("cities"),
        )
    )


def estimate_weather_quantiles(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Estimate quantiles of non-sentinel temperatures and wind speeds per city and UTC month."""
    temp_quantiles = F.percentile_approx(
        nullify_temperature_sentinel(), [0.05, 0.5, 0.95], QUANTILE_ACCURACY
    )
    quantiles = readings.groupBy("city_id", _report_month()).agg(
        F.count(nullify_temperature_sentinel()).alias("temp_count"),
        F.count("wind_speed_ms").alias("wind_count"),
        temp_quantiles[0].alias("temp_p05"),
        temp_quantiles[1].alias("temp_p50"),
        temp_quantiles[2].alias("temp_p95"),
        F.percentile_approx("wind_speed_ms", 0.95, QUANTILE_ACCURACY).alias("wind_p95"),
    )
    return filter_known_cities(quantiles, cities)
