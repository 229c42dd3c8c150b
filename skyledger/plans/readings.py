"""Queries that list stored readings and aggregate them by hour and by local day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs.exports import export_history, replay_history
from skyledger.operators import hourly, local_days, readings
from skyledger.operators.messages import decode_messages
from skyledger.periods import utc_days_for_local_day
from skyledger.plans import sql_fragments as sql
from skyledger.schemas import MESSAGE_FIELDS
from skyledger.sources.folders import work_folder
from skyledger.sources.topics import FolderTopic
from skyledger.sources.warehouse import open_history
from skyledger.sql_functions import register_sql_functions

# Daylight saving time ended on this date, making it a 25-hour local day.
LONGEST_DAY = date(2024, 10, 27)


def weather_history(spark: SparkSession, folder: str) -> DataFrame:
    """Export the denormalized history, partitioned by date, and return it newest first."""
    path = f"{work_folder(spark, 'export')}/history"
    exported_df = export_history(open_history(spark, folder), path)
    return exported_df.orderBy(F.desc("recorded_at"), "link_id")


WEATHER_HISTORY_SQL = f"""WITH {sql.READINGS}
SELECT link_id, city, country, recorded_at, temperature_celsius::DOUBLE AS temperature_celsius,
       wind_speed_ms::DOUBLE AS wind_speed_ms, weather_status, recorded_date
FROM readings ORDER BY recorded_at DESC"""


def replay_store_as_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all stored readings to a topic and return the decoded messages."""
    topic = FolderTopic(spark, work_folder(spark, "topic"))
    envelopes_df = replay_history(open_history(spark, folder), topic)
    return decode_messages(envelopes_df).select(*MESSAGE_FIELDS)


REPLAY_STORE_AS_MESSAGES_SQL = f"""WITH {sql.READINGS}
SELECT city, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude,
       temperature_celsius::DOUBLE AS temperature, wind_speed_ms::DOUBLE AS wind_speed,
       weather_status AS precipitation, strftime(recorded_at, '%d/%m-%Y-%H:%M') AS updated_time
FROM readings"""


def latest_readings(
    spark: SparkSession, folder: str, city_id: int | None = None
) -> DataFrame:
    """Return the latest reading per city, optionally filtered to one city."""
    history = open_history(spark, folder)
    return readings.latest_readings(history.readings(), history.cities(), city_id)


LATEST_READINGS_SQL = f"""WITH {sql.READINGS}
SELECT DISTINCT ON (city_id) city_id, weather_data_id, recorded_at, temperature_celsius,
       wind_speed_ms, weather_status
FROM readings ORDER BY city_id, recorded_at DESC, weather_data_id DESC"""


def hourly_readings(
    spark: SparkSession,
    folder: str,
    day: date = LONGEST_DAY,
    city_id: int | None = None,
) -> DataFrame:
    """Return one UTC day's readings labeled with their hour, optionally filtered to one city."""
    history = open_history(spark, folder)
    return hourly.hourly_readings(
        history.readings([day]), history.cities(), day, city_id
    )


HOURLY_READINGS_SQL = f"""WITH {sql.READINGS}
SELECT city_id, city AS city_name, strftime(recorded_at, '%H:00:00') AS recorded_hour,
       temperature_celsius, wind_speed_ms, weather_status
FROM readings WHERE recorded_date = DATE '2024-10-27' ORDER BY city_name, recorded_hour"""


def hourly_summary(
    spark: SparkSession,
    folder: str,
    day: date | None = None,
    city_id: int | None = None,
) -> DataFrame:
    """Compute mean temperature, mean wind speed and most frequent status per city and UTC hour."""
    history = open_history(spark, folder)
    readings_df = readings.filter_by_city(
        history.readings([day] if day else None), city_id
    )
    return hourly.hourly_summary(readings_df, history.cities())


HOURLY_SUMMARY_SQL = f"""WITH {sql.READINGS}
SELECT city_id, city AS city_name, recorded_date, strftime(hour_start, '%H:00:00') AS recorded_hour,
       {sql.mean("temperature_celsius")} AS avg_temp, {sql.mean("wind_speed_ms")} AS avg_wind,
       dominant_status
FROM readings JOIN {sql.dominant_status_sql("readings", "city_id, hour_start")} USING (city_id, hour_start)
GROUP BY ALL"""


def sql_table_functions(
    spark: SparkSession, folder: str, day: date = date(2024, 10, 5)
) -> DataFrame:
    """Join a day's hourly means to its daily and monthly reports using the SQL table functions."""
    register_sql_functions(open_history(spark, folder))
    return spark.sql(f"""
        SELECT h.city_id, h.city_name, h.recorded_hour, h.avg_temp, h.dominant_status,
               d.avg_temp AS day_avg_temp, m.avg_temp AS status_avg_temp,
               m.max_temp AS month_max_temp
        FROM get_hourly_weather_avg(DATE '{day:%F}') h
        LEFT JOIN get_daily_reports(DATE '{day:%F}') d ON d.city_id = h.city_id
        LEFT JOIN get_monthly_report({day.year}, {day.month}) m
          ON m.weather_status = h.dominant_status AND day(m.report_month) = 1
        """)


SQL_TABLE_FUNCTIONS_SQL = f"""WITH {sql.MONTHLY_REPORTS}
SELECT h.city_id, city_name, recorded_hour, h.avg_temp, dominant_status, d.avg_temp AS day_avg_temp,
       m.avg_temp AS status_avg_temp, m.max_temp AS month_max_temp
FROM ({HOURLY_SUMMARY_SQL}) h
LEFT JOIN daily_report d ON d.city_id = h.city_id AND d.report_date = h.recorded_date
LEFT JOIN monthly m ON m.report_month = DATE '2024-10-01' AND m.weather_status = dominant_status
WHERE h.recorded_date = DATE '2024-10-05'"""


def local_time_means(
    spark: SparkSession,
    folder: str,
    day: date = LONGEST_DAY,
    city_id: int | None = None,
) -> DataFrame:
    """Compute the mean temperature per city and local timestamp for one local day."""
    history = open_history(spark, folder)
    return local_days.local_time_means(
        history.readings(utc_days_for_local_day(day)), history.cities(), day, city_id
    )


LOCAL_TIME_MEANS_SQL = f"""WITH {sql.CURVE_SLOTS}
SELECT city_id, city AS city_name, local_time, avg_temp
FROM moments WHERE local_time::DATE = DATE '2024-10-27' ORDER BY local_time"""


def day_curves(
    spark: SparkSession,
    folder: str,
    day: date | None = None,
    city_id: int | None = None,
) -> DataFrame:
    """Build the chart's 24-slot temperature curve per city and local day, with optional filters."""
    history = open_history(spark, folder)
    readings_df = readings.filter_by_city(
        history.readings(day and utc_days_for_local_day(day)), city_id
    )
    return local_days.day_curves(readings_df, history.cities(), day=day)


DAY_CURVES_SQL = f"""WITH {sql.CURVE_SLOTS}
SELECT city_id, local_date, hour AS recorded_hour, drawn AS avg_temp
FROM (SELECT *, {sql.UNNEST_HOURS} FROM (SELECT DISTINCT city_id, local_date FROM slots))
LEFT JOIN slots USING (city_id, local_date, hour)"""


def any_city_day_curves(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Build the curve the chart shows when no city is selected, for one or all local days."""
    history = open_history(spark, folder)
    local_readings_df = local_days.with_local_time(
        history.readings(day and utc_days_for_local_day(day)), day
    )
    curves_df = local_days.build_any_city_curves(
        local_days.compute_chart_slots(local_readings_df), history.cities()
    )
    return local_days.explode_curves(curves_df)


ANY_CITY_DAY_CURVES_SQL = f"""WITH {sql.CURVE_SLOTS}
SELECT DISTINCT ON (local_date, hour) local_date, hour AS recorded_hour, drawn AS avg_temp
FROM (SELECT *, {sql.UNNEST_HOURS} FROM (SELECT DISTINCT local_date FROM slots))
LEFT JOIN slots USING (local_date, hour) ORDER BY local_date, hour, last_time DESC, city_id"""


def hourly_mean_curves(
    spark: SparkSession,
    folder: str,
    day: date | None = None,
    city_id: int | None = None,
) -> DataFrame:
    """Build day curves that average all readings in each hour instead of only the latest ones."""
    history = open_history(spark, folder)
    readings_df = readings.filter_by_city(
        history.readings(day and utc_days_for_local_day(day)), city_id
    )
    return local_days.day_curves(
        readings_df, history.cities(), whole_hour=True, day=day
    )


HOURLY_MEAN_CURVES_SQL = f"""WITH {sql.READINGS},
slots AS (
    SELECT city_id, local_time::DATE AS local_date, hour(local_time)::INT AS hour,
           coalesce({sql.mean("temperature_celsius")}, 0)::DECIMAL(5,2) AS avg_temp
    FROM readings GROUP BY ALL)
SELECT city_id, local_date, hour AS recorded_hour, avg_temp
FROM (SELECT *, {sql.UNNEST_HOURS} FROM (SELECT DISTINCT city_id, local_date FROM slots))
LEFT JOIN slots USING (city_id, local_date, hour)"""


def local_day_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistics per city and local day, including a mean that weights hours equally."""
    history = open_history(spark, folder)
    return local_days.compute_local_day_stats(history.readings(), history.cities())


LOCAL_DAY_STATS_SQL = f"""WITH {sql.READINGS},
used AS (SELECT *, local_time::DATE AS local_date FROM readings WHERE real_temp IS NOT NULL),
hours AS (
    SELECT city_id, local_date, hour_start, {sql.mean("real_temp")} AS hour_mean
    FROM used GROUP BY ALL),
weighted AS (
    SELECT city_id, local_date, count(*)::INT AS hours_covered,
           {sql.mean("hour_mean")} AS hour_weighted_temp
    FROM hours GROUP BY ALL)
SELECT city_id, local_date,
       ((epoch(timezone('Europe/Copenhagen', (local_date + 1)::TIMESTAMP))
         - epoch(timezone('Europe/Copenhagen', local_date::TIMESTAMP))) / 3600)::INT AS day_hours,
       hours_covered, min(real_temp) AS min_temp, max(real_temp) AS max_temp,
       {sql.mean("real_temp")} AS avg_temp, hour_weighted_temp
FROM used JOIN weighted USING (city_id, local_date) GROUP BY ALL"""


def country_day_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Build the nationwide temperature curve for each local day, weighting cities equally."""
    history = open_history(spark, folder)
    return local_days.build_country_curves(history.readings(), history.cities())


COUNTRY_DAY_CURVES_SQL = f"""WITH {sql.READINGS},
means AS (
    SELECT city_id, local_time::DATE AS local_date, hour(local_time)::INT AS hour,
           {sql.mean("real_temp")} AS mean
    FROM readings WHERE real_temp IS NOT NULL GROUP BY ALL)
SELECT local_date, hour AS recorded_hour, count(mean) AS cities, min(mean) AS min_temp,
       max(mean) AS max_temp, {sql.mean("mean")} AS avg_temp
FROM (SELECT *, {sql.UNNEST_HOURS} FROM (SELECT DISTINCT local_date FROM means))
LEFT JOIN means USING (local_date, hour) GROUP BY ALL"""
