"""Exports for the web page and other consumers. Each job reads back and returns its output."""

from datetime import date

from pyspark.sql import DataFrame

from skyledger.operators.messages import encode_messages
from skyledger.operators.readings import as_message_fields, denormalise_readings
from skyledger.operators.reports import build_monthly_reports
from skyledger.operators.serving import (
    build_city_markers,
    build_city_panels,
    monthly_records,
)
from skyledger.sources.snapshot import HistorySource
from skyledger.sources.text_files import read_json_records, write_json
from skyledger.sources.topics import Topic


def _export_json(records: DataFrame, path: str) -> DataFrame:
    write_json(records, path)
    return read_json_records(records.sparkSession, path, records.schema)


def export_city_list(history: HistorySource, path: str) -> DataFrame:
    """Export the city map markers as JSON records."""
    return _export_json(build_city_markers(history.cities()), path)


def export_city_panels(history: HistorySource, day: date, path: str) -> DataFrame:
    """Export each city's pop-up panel, with the chart for one local day, as JSON records."""
    return _export_json(
        build_city_panels(history.readings(), history.cities(), day), path
    )


def export_monthly_reports(history: HistorySource, path: str) -> DataFrame:
    """Export all monthly reports as JSON records."""
    means = history.table("monthly_avg_by_status")
    extremes = history.table("monthly_extremes")
    return _export_json(
        monthly_records(build_monthly_reports(means, extremes, history.cities())), path
    )


def export_history(history: HistorySource, path: str) -> DataFrame:
    """Export the denormalised history as Parquet, partitioned by `recorded_date`."""
    df = denormalise_readings(history.readings(), history.cities())
    df.hint("rebalance", "recorded_date").write.partitionBy("recorded_date").parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replay_history(history: HistorySource, topic: Topic) -> DataFrame:
    """Publish every reading to a topic, using its link id as the message offset."""
    fields = as_message_fields(history.readings(), history.cities())
    topic.append(encode_messages(fields, "link_id", "recorded_at"))
    return topic.read()
