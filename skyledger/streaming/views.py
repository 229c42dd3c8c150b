"""Materialized views maintained directly from the message stream, keyed by city name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.numbers import partial_mean_aggregates, mean_from_hundredths
from skyledger.functions.statuses import (
    STATUS_COUNTERS,
    most_frequent_status,
    status_counters,
)
from skyledger.functions.times import hour_start
from skyledger.schemas import FACT_SCHEMA, FACT_COLUMNS, MEASURE_TYPE
from skyledger.sources.changing_tables import SummaryTable
from skyledger.sources.tables import ParquetTable, Partitioning
from skyledger.streaming.batches import (
    Batch,
    get_accepted_readings,
    start_batches,
    start_summary,
)

WIND_TOTALS = ("wind_total", "wind_count")
HOURLY_TOTALS = ("readings", "temp_total", "temp_count", *WIND_TOTALS, *STATUS_COUNTERS)


def _with_averages(totals_df: DataFrame, *measures: str) -> DataFrame:
    sum_count_cols = {
        name: (F.col(f"{name}_total"), F.col(f"{name}_count")) for name in measures
    }
    return totals_df.withColumns(
        {
            f"avg_{name}": mean_from_hundredths(*cols)
            for name, cols in sum_count_cols.items()
        }
    )


def _finalize_hourly_summary(totals_df: DataFrame) -> DataFrame:
    return _with_averages(totals_df, "temp", "wind").withColumn(
        "dominant_status", most_frequent_status()
    )


def hourly_summary_table(spark: SparkSession, path: str) -> SummaryTable:
    """Return the output table of `start_hourly_summary`, including its partial aggregates."""
    totals_schema = ", ".join(f"{name} bigint" for name in HOURLY_TOTALS)
    schema = (
        f"city string, hour_start timestamp_ntz, avg_temp {MEASURE_TYPE}, avg_wind {MEASURE_TYPE}, "
        f"dominant_status string, {totals_schema}, batch string"
    )
    key = ("city", "hour_start")
    partitioning = Partitioning.by_day("hour_start")

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in HOURLY_TOTALS)
        return _finalize_hourly_summary(partials_df.groupBy(*key).agg(*sums))

    return SummaryTable(
        ParquetTable(spark, path, schema, key, partitioning), merge_partials
    )


def start_hourly_summary(
    envelopes: DataFrame, path: str, state: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain averages and the most frequent status per city and UTC hour."""

    def aggregate_batch(readings: DataFrame) -> DataFrame:
        totals_df = readings.groupBy(
            "city", hour_start(F.col("recorded_at")).alias("hour_start")
        ).agg(
            F.count("*").alias("readings"),
            *partial_mean_aggregates(F.col("temperature_celsius"), "temp"),
            *partial_mean_aggregates(F.col("wind_speed_ms"), "wind"),
            *status_counters(F.col("weather_status")),
        )
        return _finalize_hourly_summary(totals_df)

    table = hourly_summary_table(envelopes.sparkSession, path)
    return start_summary(envelopes, table, aggregate_batch, state, interval)


def _finalize_wind_summary(totals_df: DataFrame) -> DataFrame:
    return _with_averages(totals_df, "wind").withColumn("readings", F.col("wind_count"))


def sliding_wind_table(spark: SparkSession, path: str) -> SummaryTable:
    """Return the output table of `start_sliding_wind`, including its partial aggregates."""
    schema = (
        f"city string, window_start timestamp_ntz, readings bigint, avg_wind {MEASURE_TYPE}, "
        f"max_wind {MEASURE_TYPE}, wind_total bigint, wind_count bigint, batch string"
    )
    key = ("city", "window_start")
    partitioning = Partitioning.by_day("window_start")

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in WIND_TOTALS)
        return _finalize_wind_summary(
            partials_df.groupBy(*key).agg(F.max("max_wind").alias("max_wind"), *sums)
        )

    return SummaryTable(
        ParquetTable(spark, path, schema, key, partitioning), merge_partials
    )


def start_sliding_wind(
    envelopes: DataFrame, path: str, state: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain wind statistics per city over three-hour sliding windows starting each UTC hour."""

    def aggregate_batch(readings: DataFrame) -> DataFrame:
        wind = F.col("wind_speed_ms")
        return _finalize_wind_summary(
            readings.filter(wind.isNotNull())
            .withColumn(
                "window_start", F.window("recorded_at", "3 hours", "1 hour")["start"]
            )
            .groupBy("city", "window_start")
            .agg(F.max(wind).alias("max_wind"), *partial_mean_aggregates(wind, "wind"))
        )

    table = sliding_wind_table(envelopes.sparkSession, path)
    return start_summary(envelopes, table, aggregate_batch, state, interval)


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("seq", *FACT_COLUMNS), F.struct("recorded_at", "seq"))
    return (
        readings.groupBy("city").agg(latest.alias("newest")).select("city", "newest.*")
    )


def latest_conditions_table(spark: SparkSession, path: str) -> SummaryTable:
    """Return the output table of `start_latest_conditions`."""
    schema = f"city string, seq bigint, {FACT_SCHEMA}, batch string"
    partitioning = Partitioning.by_hash("city")
    return SummaryTable(
        ParquetTable(spark, path, schema, ("city",), partitioning), _get_latest_readings
    )


def start_latest_conditions(
    envelopes: DataFrame, path: str, state: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest reading per city. A late message never replaces a newer one."""
    table = latest_conditions_table(envelopes.sparkSession, path)
    return start_summary(envelopes, table, _get_latest_readings, state, interval)


def distinct_readings_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the output table of `start_distinct_readings`."""
    schema = f"city string, {FACT_SCHEMA}"
    key = ("city", *FACT_COLUMNS)
    return ParquetTable(
        spark, path, schema, key, Partitioning.by_day("recorded_at"), ("city",)
    )


def start_distinct_readings(
    envelopes: DataFrame, path: str, state: str, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct reading once, no matter how late its duplicates arrive.

    The table itself is the deduplication state: each batch is checked against the existing rows
    within the batch's time and city range.
    """
    table = distinct_readings_table(envelopes.sparkSession, path)

    def process_batch(batch: Batch) -> None:
        table.append_missing(batch.rows.select(*table.key).distinct())
        if batch.compacts:
            table.compact()

    return start_batches(
        get_accepted_readings(envelopes), process_batch, state, interval
    )
