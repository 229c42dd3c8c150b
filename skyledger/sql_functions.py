"""The stored queries as SQL table functions.

After `register_sql_functions`, a session can query and join these functions:

    SELECT * FROM get_weather_data();
    SELECT * FROM get_daily_reports([day]);
    SELECT * FROM get_monthly_report(year, month);
    SELECT * FROM get_hourly_weather(day [, city id]);
    SELECT * FROM get_hourly_weather_avg(day [, city id]);

An omitted or null optional argument means no filter. A function returns sorted rows when queried
directly; under a join or an aggregate, Spark eliminates the sort.
"""

from skyledger.operators.hourly import (
    DOMINANT_STATUS,
    aggregate_by_hour,
    label_hours,
    aggregate_other_statuses,
)
from skyledger.operators.joins import with_city_name
from skyledger.operators.readings import join_links_to_facts_by_day, with_city
from skyledger.operators.reports import build_monthly_reports, join_daily_city_names
from skyledger.sources.snapshot import HistorySource
from skyledger.sources.warehouse import Warehouse

DAY_AND_CITY_FILTER = (
    "recorded_date = on_day AND day = on_day AND (of_city IS NULL OR city_id = of_city)"
)

# The functions only filter views built on the library's operators, so SQL and Python results match.
# Catalyst pushes the filters down below the views' joins and aggregates.
FUNCTIONS = {
    "get_weather_data()": """
        SELECT city, country, recorded_at, temperature_celsius, wind_speed_ms, weather_status
        FROM skyledger_readings ORDER BY recorded_at DESC, link_id""",
    "get_daily_reports(on_day DATE DEFAULT NULL)": """
        SELECT * FROM skyledger_daily_reports WHERE on_day IS NULL OR report_date = on_day
        ORDER BY report_date DESC, city_name""",
    "get_monthly_report(in_year INT, in_month INT)": """
        SELECT * FROM skyledger_monthly_reports
        WHERE year(report_month) = in_year AND month(report_month) = in_month
        ORDER BY weather_status""",
    "get_hourly_weather(on_day DATE, of_city BIGINT DEFAULT NULL)": f"""
        SELECT city_id, city_name, recorded_hour, temperature_celsius, wind_speed_ms, weather_status
        FROM skyledger_hourly_readings WHERE {DAY_AND_CITY_FILTER}
        ORDER BY city_name, recorded_hour, link_id""",
    "get_hourly_weather_avg(on_day DATE, of_city BIGINT DEFAULT NULL)": f"""
        SELECT city_id, city_name, recorded_hour, avg_temp, avg_wind, {DOMINANT_STATUS}
        FROM (SELECT * FROM skyledger_hour_totals WHERE {DAY_AND_CITY_FILTER})
        LEFT JOIN (SELECT * FROM skyledger_other_statuses WHERE {DAY_AND_CITY_FILTER})
        USING (city_id, hour)
        ORDER BY city_name, recorded_hour""",
}


def register_sql_functions(history: HistorySource) -> None:
    """Register the five functions in the session of `history`, over its current files."""
    readings = history.readings()
    cities = history.cities()
    by_day = readings.withColumn("day", readings["recorded_date"])
    if not isinstance(history, Warehouse):
        by_day = join_links_to_facts_by_day(
            history.table("weather"), history.table("weather_data")
        )
    averages = history.table("monthly_avg_by_status")
    extremes = history.table("monthly_extremes")
    views = {
        "skyledger_readings": with_city(readings, cities),
        "skyledger_daily_reports": join_daily_city_names(
            history.table("daily_report"), cities
        ),
        "skyledger_monthly_reports": build_monthly_reports(averages, extremes, cities),
        "skyledger_hourly_readings": label_hours(by_day, cities),
        "skyledger_hour_totals": with_city_name(
            aggregate_by_hour(by_day, "day"), cities
        ),
        "skyledger_other_statuses": aggregate_other_statuses(by_day, "day"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for signature, body in FUNCTIONS.items():
        history.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE RETURN {body}"
        )
