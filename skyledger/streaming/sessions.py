"""Streaming sessionization of readings into periods of uninterrupted reporting per city."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import epoch_hours
from skyledger.sources.changing_tables import SummaryTable
from skyledger.sources.tables import ParquetTable, Partitioning
from skyledger.streaming.batches import start_summary

SESSION_SCHEMA = (
    "city string, started_at timestamp_ntz, last_at timestamp_ntz, readings bigint"
)


def _merge_intervals(intervals_df: DataFrame, group_key: Column) -> DataFrame:
    """Merge intervals into one per city and group key."""
    return (
        intervals_df.groupBy("city", group_key.alias("group"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_at").alias("last_at"),
            F.sum("readings").alias("readings"),
        )
        .drop("group")
    )


def _bucket_readings(readings: DataFrame, gap_hours: int) -> DataFrame:
    """Pre-aggregate readings into `gap_hours` buckets, which cannot span a session boundary."""
    event_time = F.col("recorded_at")
    intervals_df = readings.withColumns(
        {"started_at": event_time, "last_at": event_time, "readings": F.lit(1)}
    )
    return _merge_intervals(intervals_df, F.floor(epoch_hours(event_time) / gap_hours))


def _sessionize(stretches: DataFrame, gap_hours: int) -> DataFrame:
    """Merge each city's intervals that overlap or are less than `gap_hours` apart."""
    city_window = Window.partitionBy("city").orderBy("started_at")
    max_previous_end = F.max("last_at").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("started_at") - max_previous_end >= timedelta(
        hours=gap_hours
    )
    flagged_df = stretches.withColumn("opens", is_new_session)
    sessionized_df = flagged_df.withColumn(
        "session", F.count_if("opens").over(city_window)
    )
    return _merge_intervals(sessionized_df, F.col("session"))


def sessions_table(spark: SparkSession, path: str, gap_hours: int = 2) -> SummaryTable:
    """Return the output table of `start_sessions`. `gap_hours` must match the writer's value."""
    key = ("city", "started_at")
    partitioning = Partitioning.by_month("last_at")
    partials_table = ParquetTable(
        spark, path, f"{SESSION_SCHEMA}, batch string", key, partitioning
    )
    return SummaryTable(partials_table, partial(_sessionize, gap_hours=gap_hours))


def start_sessions(
    envelopes: DataFrame,
    path: str,
    state: str,
    interval: str | None = None,
    gap_hours: int = 2,
) -> StreamingQuery:
    """Maintain sessions per city. A gap of `gap_hours` or more starts a new session.

    A late message may extend a session or merge two, which Spark's session windows can report only
    by re-emitting all sessions. Instead, each batch appends its sessions and the table merges them.
    """
    table = sessions_table(envelopes.sparkSession, path, gap_hours)

    def sessionize_batch(readings: DataFrame) -> DataFrame:
        return table.merge(_bucket_readings(readings, gap_hours))

    return start_summary(envelopes, table, sessionize_batch, state, interval)
