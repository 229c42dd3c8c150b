"""Queries over the publishers' logs."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.logbook import summarise_logs
from skyledger.operators import logs, series
from skyledger.plans import sql_fragments as sql
from skyledger.sources.folders import work_folder
from skyledger.sources.snapshot import Snapshot
from skyledger.sources.text_files import write_csv


def publisher_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per publisher and day after a round trip through the CSV log format."""
    work_dir = work_folder(spark, "logs")
    write_csv(Snapshot(spark, folder).table("publisher_log"), f"{work_dir}/csv")
    return summarise_logs(spark, f"{work_dir}/csv", f"{work_dir}/unreadable")


PUBLISHER_LOG_SUMMARY_SQL = f"""WITH {sql.LOG_LINES}
SELECT publisher_id, time::DATE AS log_date, event, count(*) AS line_count, min(time) AS first_at,
       max(time) AS last_at
FROM lines WHERE time IS NOT NULL AND event <> '' GROUP BY ALL"""


def publisher_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find each publisher's broker connection outages, with their cause and reconnect attempts."""
    return logs.find_outages(Snapshot(spark, folder).table("publisher_log"))


PUBLISHER_OUTAGES_SQL = f"""WITH {sql.LOG_LINES},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY time, line_id) AS place
    FROM lines WHERE time IS NOT NULL),
openings AS (
    SELECT * FROM numbered WHERE event IN {(logs.CONNECTED, *logs.CONNECTION_LOSS_EVENTS)}
    QUALIFY event <> 'MQTT Connected' AND lag(event, 1, 'MQTT Connected')
            OVER (PARTITION BY publisher_id ORDER BY place) = 'MQTT Connected')
SELECT o.line_id AS start_line_id, o.publisher_id, o.time AS started_at, o.event AS cause,
       c.time AS ended_at, date_diff('second', o.time, c.time) AS seconds_down,
       (SELECT count(*) FROM numbered a
        WHERE a.publisher_id = o.publisher_id AND a.event = 'MQTT Connect Attempt'
          AND a.place > o.place AND coalesce(a.place < c.place, true)) AS attempts
FROM openings o ASOF LEFT JOIN (FROM numbered WHERE event = 'MQTT Connected') c
  ON c.publisher_id = o.publisher_id AND c.place > o.place"""


def lost_readings_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Count each city's logged reading losses by cause, alongside its stored reading count."""
    snapshot = Snapshot(spark, folder)
    return logs.summarise_losses_by_city(
        snapshot.table("publisher_log"), snapshot.readings(), snapshot.cities()
    )


LOST_READINGS_BY_CITY_SQL = f"""WITH {sql.LOG_LINES}, {sql.READINGS},
named AS (
    SELECT event, CASE
        WHEN event IN ('API Fetch Failed', 'API Data Invalid', 'MQTT Publish Exception')
             AND contains(details, ': ') THEN split_part(details, ': ', 1)
        WHEN event = 'MQTT Publish Failed' AND contains(details, ' RC=')
             THEN array_to_string(string_split(details, ' RC=')[:-2], ' RC=')
        WHEN event = 'Queue Full' AND starts_with(details, 'Dropping data for ')
             THEN details[19:] END AS name
    FROM lines)
SELECT name AS city, count(*) FILTER (event = 'API Fetch Failed') AS fetch_failed,
       count(*) FILTER (event = 'API Data Invalid') AS data_invalid,
       count(*) FILTER (event = 'Queue Full') AS queue_full,
       count(*) FILTER (event LIKE 'MQTT%') AS publish_failed,
       (SELECT count(*) FROM readings r WHERE r.city = name) AS stored_readings
FROM named WHERE name IS NOT NULL GROUP BY name"""


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of over three hours in each city's readings and count failed fetches per gap."""
    snapshot = Snapshot(spark, folder)
    failures = logs.extract_failed_fetches(snapshot.table("publisher_log"))
    return series.count_failures_in_gaps(
        series.find_reading_gaps(snapshot.readings()), snapshot.cities(), failures
    )


READING_GAPS_SQL = f"""WITH {sql.LOG_LINES}, {sql.READINGS},
gaps AS (
    SELECT city_id, city, recorded_at AS gap_start,
           lead(recorded_at) OVER (PARTITION BY city_id ORDER BY recorded_at) AS gap_end
    FROM readings QUALIFY gap_end > gap_start + INTERVAL 3 HOUR),
failures AS (
    SELECT split_part(details, ': ', 1) AS name, time FROM lines
    WHERE event = 'API Fetch Failed' AND contains(details, ': '))
SELECT city_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS gap_minutes,
       count(time) AS failed_fetches
FROM gaps LEFT JOIN failures ON name = city AND time > gap_start AND time < gap_end GROUP BY ALL"""
