"""Queries that run a streaming job until it has processed all messages in the archived topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.joins import with_city_name
from skyledger.operators.readings import with_city
from skyledger.plans import sql_fragments as sql
from skyledger.plans.messages import REGISTERED_CITIES_WITHOUT_IDS_SQL
from skyledger.plans.workspace import read_report_listing, create_working_copy
from skyledger.schemas import FACT_COLUMNS, REPORT_TABLES, STORE_TABLES
from skyledger.sources.changing_tables import SummaryTable
from skyledger.sources.folders import work_folder
from skyledger.sources.snapshot import Snapshot
from skyledger.sources.tables import ParquetTable
from skyledger.sources.topics import FolderTopic
from skyledger.streaming import alerts, sessions, views
from skyledger.streaming.bridge import start_bridge
from skyledger.streaming.drill import run_restart_drill
from skyledger.streaming.ingest import start_ingest


def _run_stream_and_read(
    snapshot: Snapshot,
    start: Callable[..., StreamingQuery],
    table_factory: Callable[[SparkSession, str], ParquetTable | SummaryTable],
    **options,
) -> DataFrame:
    """Run a streaming query to completion and read its output table."""
    work_dir = work_folder(snapshot.spark, "stream")
    start(
        snapshot.message_stream(), f"{work_dir}/table", f"{work_dir}/state", **options
    ).awaitTermination()
    return (
        table_factory(snapshot.spark, f"{work_dir}/table").read().drop("day", "month")
    )


def bridge_relay_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bridge and read the forwarded payloads from its target topic."""
    work_dir = work_folder(spark, "bridge")
    target_topic = FolderTopic(spark, f"{work_dir}/topic")
    dead_letter_topic = FolderTopic(spark, f"{work_dir}/dropped")
    payloads_df = Snapshot(spark, folder).message_stream()
    for query in start_bridge(
        payloads_df, target_topic, dead_letter_topic, f"{work_dir}/state"
    ):
        query.awaitTermination()
    return target_topic.read().select(
        "seq", F.col("value").cast("string").alias("payload")
    )


BRIDGE_RELAY_STREAM_SQL = f"""WITH {sql.PARSED_MESSAGES}
SELECT seq, doc AS payload FROM documents WHERE doc IS NOT NULL"""


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the stream into a copy of the store and return the new readings with city details."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_working_copy(snapshot, *STORE_TABLES)
    start_ingest(
        snapshot.message_stream(), warehouse, work_folder(spark, "state")
    ).awaitTermination()
    ingested_df = with_city(warehouse.loaded_readings(), warehouse.cities())
    return ingested_df.select(
        "seq", "city_id", "city", "country", "latitude", "longitude", *FACT_COLUMNS
    )


INGESTED_READINGS_WITHOUT_IDS_SQL = f"""WITH {sql.VALIDATED_MESSAGES}
SELECT seq, city, country, c.latitude, c.longitude, recorded_at, temperature_celsius, wind_speed_ms,
       weather_status
FROM accepted JOIN ({REGISTERED_CITIES_WITHOUT_IDS_SQL}) c ON name = city"""


def ingest_stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals per city and day after stopping and restarting the ingest stream."""
    messages_df = Snapshot(spark, folder).table("weather_messages")
    warehouse = run_restart_drill(messages_df, work_folder(spark, "drill"))
    totals_df = (
        warehouse.readings()
        .groupBy("city_id", "recorded_date")
        .agg(
            F.count("*").alias("readings"),
            F.sum(F.col("temperature_celsius").cast("decimal(8,2)")).alias("temp_sum"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )
    return with_city_name(totals_df, warehouse.cities(), "city").select(
        "city", *totals_df.columns[1:]
    )


INGEST_STREAM_RESTART_SQL = f"""WITH {sql.VALIDATED_MESSAGES}
SELECT city, recorded_at::DATE AS recorded_date, count(*) AS readings,
       sum(temperature_celsius)::DECIMAL(18,2) AS temp_sum, max(recorded_at) AS last_recorded_at
FROM accepted GROUP BY ALL"""


def ingest_with_reports_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return all three report tables after ingestion has refreshed each affected day and month."""
    snapshot = Snapshot(spark, folder)
    checkpoint_dir = work_folder(spark, "state")
    warehouse = create_working_copy(snapshot, *STORE_TABLES, *REPORT_TABLES)
    start_ingest(
        snapshot.message_stream(), warehouse, checkpoint_dir, with_reports=True
    ).awaitTermination()
    return read_report_listing(warehouse, warehouse.cities())


INGEST_WITH_REPORTS_STREAM_SQL = f"""WITH {sql.VALIDATED_MESSAGES}, {sql.READINGS},
places AS (
    SELECT id, name FROM city
    UNION ALL SELECT (1::BIGINT << 62) + min(seq), city FROM accepted
    WHERE city NOT IN (SELECT name FROM city) GROUP BY city),
stored AS (
    SELECT city_id, recorded_at, temperature_celsius, weather_status FROM readings
    UNION ALL SELECT id, recorded_at, temperature_celsius, weather_status
    FROM accepted JOIN places ON name = city),
{sql.refreshed_reports_sql("stored", "SELECT DISTINCT recorded_at::DATE FROM accepted", "places")}"""


def stream_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stream into means and the most frequent status per city and UTC hour."""
    snapshot = Snapshot(spark, folder)
    summary_df = _run_stream_and_read(
        snapshot, views.start_hourly_summary, views.hourly_summary_table
    )
    return summary_df.select(
        "city", "hour_start", "readings", "avg_temp", "avg_wind", "dominant_status"
    )


STREAM_HOURLY_SUMMARY_SQL = f"""WITH {sql.VALIDATED_MESSAGES},
hours AS (SELECT *, date_trunc('hour', recorded_at) AS hour_start FROM accepted)
SELECT city, hour_start, count(*) AS readings, {sql.mean("temperature_celsius")} AS avg_temp,
       {sql.mean("wind_speed_ms")} AS avg_wind, dominant_status
FROM hours JOIN {sql.dominant_status_sql("hours", "city, hour_start")} USING (city, hour_start) GROUP BY ALL"""


def stream_sliding_wind(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stream's wind speeds per city over three-hour sliding windows."""
    wind_df = _run_stream_and_read(
        Snapshot(spark, folder), views.start_sliding_wind, views.sliding_wind_table
    )
    return wind_df.select("city", "window_start", "readings", "avg_wind", "max_wind")


STREAM_SLIDING_WIND_SQL = f"""WITH {sql.VALIDATED_MESSAGES}
SELECT city, date_trunc('hour', recorded_at) - to_hours(back) AS window_start, count(*) AS readings,
       {sql.mean("wind_speed_ms")} AS avg_wind, max(wind_speed_ms) AS max_wind
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM accepted WHERE wind_speed_ms IS NOT NULL)
GROUP BY 1, 2"""


def stream_latest_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest conditions per city, updated incrementally from the stream."""
    snapshot = Snapshot(spark, folder)
    return _run_stream_and_read(
        snapshot, views.start_latest_conditions, views.latest_conditions_table
    )


STREAM_LATEST_CONDITIONS_SQL = f"""WITH {sql.VALIDATED_MESSAGES}
SELECT DISTINCT ON (city) city, seq, recorded_at, temperature_celsius, wind_speed_ms, weather_status
FROM accepted ORDER BY city, recorded_at DESC, seq DESC"""


def stream_drop_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream, dropping redelivered or identical readings."""
    snapshot = Snapshot(spark, folder)
    return _run_stream_and_read(
        snapshot, views.start_distinct_readings, views.distinct_readings_table
    )


STREAM_DROP_REPEATS_SQL = f"""WITH {sql.VALIDATED_MESSAGES}
SELECT DISTINCT city, recorded_at, temperature_celsius, wind_speed_ms, weather_status
FROM accepted"""


def stream_city_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each city's readings using a two-hour inactivity gap."""
    return _run_stream_and_read(
        Snapshot(spark, folder), sessions.start_sessions, sessions.sessions_table
    )


STREAM_CITY_SESSIONS_SQL = f"""WITH {sql.VALIDATED_MESSAGES},
marked AS (
    SELECT city, recorded_at,
           recorded_at >= lag(recorded_at) OVER (PARTITION BY city ORDER BY recorded_at)
                          + INTERVAL 2 HOUR AS opens
    FROM accepted),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY recorded_at) AS number
    FROM marked)
SELECT city, min(recorded_at) AS started_at, max(recorded_at) AS last_at, count(*) AS readings
FROM numbered GROUP BY city, number"""


def stream_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving readings more than an hour behind their city's latest event time so far."""
    snapshot = Snapshot(spark, folder)
    return _run_stream_and_read(
        snapshot, alerts.start_late_readings, alerts.late_readings_table
    )


STREAM_LATE_READINGS_SQL = f"""WITH {sql.VALIDATED_MESSAGES},
compared AS (
    SELECT seq, city, recorded_at,
           max(recorded_at) OVER (PARTITION BY city ORDER BY seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM accepted)
SELECT *, (epoch_us(newest_before) - epoch_us(recorded_at)) // 60000000 AS minutes_behind
FROM compared WHERE newest_before > recorded_at + INTERVAL 1 HOUR"""


def stream_monthly_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find messages that set a new month-to-date low or high temperature for their city."""
    snapshot = Snapshot(spark, folder)
    start = alerts.start_monthly_records
    table_factory = alerts.monthly_records_table
    return _run_stream_and_read(snapshot, start, table_factory, history=snapshot)


STREAM_MONTHLY_RECORDS_SQL = f"""WITH {sql.VALIDATED_MESSAGES}, {sql.READINGS},
seen AS (
    SELECT seq, city, recorded_at, temperature_celsius FROM accepted
    UNION ALL SELECT NULL, city, recorded_at, temperature_celsius FROM readings),
compared AS (
    SELECT *, min(temperature_celsius) OVER earlier AS low,
           max(temperature_celsius) OVER earlier AS high
    FROM seen WHERE temperature_celsius <> -273
    WINDOW earlier AS (PARTITION BY city, date_trunc('month', recorded_at) ORDER BY seq NULLS FIRST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT seq, city, recorded_at, if(temperature_celsius < low, 'low', 'high') AS kind,
       temperature_celsius, if(temperature_celsius < low, low, high) AS previous_record
FROM compared WHERE seq IS NOT NULL AND temperature_celsius NOT BETWEEN low AND high"""
