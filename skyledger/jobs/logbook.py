"""CSV logs: the publishers' event logs and the audit log of all failures.

Both are partitioned by day, so an append only reads the partitions that it writes to.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import parse_log_time
from skyledger.operators.forecasts import build_fetch_failure_log, validate_responses
from skyledger.operators.logs import count_events, loss_counts, get_rejected_lines
from skyledger.operators.messages import judge_messages, build_rejection_log
from skyledger.schemas import EVENT_LOG_SCHEMA, FAILURE_LOG_SCHEMA, TABLE_SCHEMAS
from skyledger.session import cached
from skyledger.sources.folders import list_child_names
from skyledger.sources.text_files import read_csv, write_csv


def _append_if_absent(
    lines: DataFrame,
    log_path: str,
    schema: str,
    time_column: str,
    key_columns: list[str],
) -> None:
    """Append the lines whose key is not yet in the log, so reruns create no duplicates."""
    spark = lines.sparkSession
    dated_lines = lines.withColumn("day", F.to_date(parse_log_time(F.col(time_column))))
    if not (existing_partitions := list_child_names(spark, log_path)):
        write_csv(dated_lines, log_path, append=True, folder_by="day")
        return
    with cached(dated_lines):
        partitions = {
            f"day={day}" for (day,) in dated_lines.select("day").distinct().collect()
        }
        existing_lines = read_csv(
            spark,
            [f"{log_path}/{day}" for day in partitions & existing_partitions],
            schema,
        )
        new_lines = dated_lines.join(existing_lines, key_columns, "left_anti").select(
            dated_lines.columns
        )
        write_csv(new_lines, log_path, append=True, folder_by="day")


def read_failures(spark: SparkSession, failure_log: str) -> DataFrame:
    """Read an audit log."""
    return read_csv(spark, failure_log, FAILURE_LOG_SCHEMA)


def append_failures(lines: DataFrame, failure_log: str) -> None:
    """Append lines to an audit log, skipping those already logged."""
    _append_if_absent(
        lines,
        failure_log,
        FAILURE_LOG_SCHEMA,
        "logged_at",
        ["event", "source_id", "logged_at"],
    )


def log_failures(responses: DataFrame, envelopes: DataFrame, failure_log: str) -> None:
    """Append failed fetches, invalid forecast data and rejected messages to an audit log."""
    fetch_failures = build_fetch_failure_log(validate_responses(responses))
    rejections = build_rejection_log(judge_messages(envelopes))
    append_failures(fetch_failures.unionByName(rejections), failure_log)


def append_events(lines: DataFrame, event_log: str) -> None:
    """Append `timestamp,event,details` lines to a publisher's log, unless already logged."""
    _append_if_absent(lines, event_log, EVENT_LOG_SCHEMA, "timestamp", lines.columns)


def read_events(
    spark: SparkSession, event_log: str, publisher_id: int = 0
) -> DataFrame:
    """A publisher's `timestamp,event,details` log in the form of `publisher_log`.

    Every line gets an id of its own, so equal lines all count.
    """
    return read_csv(spark, event_log, EVENT_LOG_SCHEMA).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(publisher_id).cast("bigint").alias("publisher_id"),
        F.col("timestamp").alias("logged_at"),
        "event",
        "details",
    )


def count_lost_readings(spark: SparkSession, event_log: str) -> DataFrame:
    """Count the lost readings in a publisher's log by city and cause."""
    return loss_counts(read_events(spark, event_log))


def summarise_logs(spark: SparkSession, log_path: str, rejects_path: str) -> DataFrame:
    """Count events in a publisher's log or collected logs. Malformed lines go to `rejects_path`."""
    if "timestamp" in read_csv(spark, log_path, None).columns:
        lines = read_events(spark, log_path)
    else:
        lines = read_csv(spark, log_path, TABLE_SCHEMAS["publisher_log"])
    write_csv(get_rejected_lines(lines), rejects_path)
    return count_events(lines)
