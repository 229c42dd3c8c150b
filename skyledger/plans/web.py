"""Queries that back the web page: batch responses to API requests, and JSON exports.

Requests are read from the folder's `page_requests` table, or from the Parquet files at `requests`.
Pass `requests` to serve them from a warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import exports
from skyledger.operators import serving
from skyledger.operators.reports import build_monthly_reports
from skyledger.plans import sql_fragments as sql
from skyledger.plans.readings import LATEST_READINGS_SQL, LONGEST_DAY
from skyledger.plans.workspace import create_working_copy
from skyledger.schemas import REPORT_TABLES, STORE_TABLES, TABLE_SCHEMAS
from skyledger.sources.folders import work_folder
from skyledger.sources.snapshot import Snapshot
from skyledger.sources.warehouse import open_history
from skyledger.streaming.ingest import start_ingest

_REQUESTS = r"""requests AS (
    SELECT *, coalesce(regexp_full_match(city_id_arg, ' *[+-]?\d+ *'), false) AS has_city,
           CASE WHEN has_city THEN try_cast(trim(city_id_arg) AS BIGINT) END AS city_id
    FROM page_requests)"""


def _read_requests(spark: SparkSession, folder: str, location: str | None) -> DataFrame:
    location = location or Snapshot(spark, folder).location("page_requests")
    return spark.read.schema(TABLE_SCHEMAS["page_requests"]).parquet(location)


def serve_graph_requests(
    spark: SparkSession, folder: str, requests: str | None = None
) -> DataFrame:
    """Return the response to each temperature graph request."""
    source = open_history(spark, folder)
    requests_df = _read_requests(spark, folder, requests)
    readings_df = source.readings(serving.get_graph_request_days(requests_df))
    return serving.answer_graph_requests(requests_df, readings_df, source.cities())


SERVE_GRAPH_REQUESTS_SQL = f"""WITH {sql.CURVE_SLOTS}, {_REQUESTS},
asked AS (
    SELECT request_id, city_id, coalesce(city_id_arg, '') = '' AS any_city,
           CASE WHEN regexp_full_match(date_arg, '\\d{{4}}-\\d\\d-\\d\\d') AND date_arg >= '0001'
                THEN try_cast(date_arg AS DATE) END AS local_date,
           local_date IS NOT NULL AND (any_city OR has_city) AS valid
    FROM requests WHERE route = '/api/getgraphdata'),
last_words AS (
    SELECT DISTINCT ON (local_date, hour) local_date, hour, drawn AS of_any
    FROM slots ORDER BY local_date, hour, last_time DESC, city_id)
SELECT request_id, if(valid, 200, 400) AS http_status,
       CASE WHEN valid THEN list(if(any_city, of_any, drawn) ORDER BY hour) END AS temperatures
FROM (SELECT *, {sql.UNNEST_HOURS} FROM asked)
LEFT JOIN slots USING (city_id, local_date, hour)
LEFT JOIN last_words USING (local_date, hour)
GROUP BY request_id, valid"""


def serve_latest_requests(
    spark: SparkSession, folder: str, requests: str | None = None
) -> DataFrame:
    """Return the response to each request for a city's latest weather."""
    source = open_history(spark, folder)
    requests_df = _read_requests(spark, folder, requests)
    return serving.answer_latest_requests(
        requests_df, source.readings(), source.cities()
    )


SERVE_LATEST_REQUESTS_SQL = f"""WITH {_REQUESTS}
SELECT request_id,
       CASE WHEN NOT has_city THEN 400 WHEN weather_data_id IS NULL THEN 404 ELSE 200
       END AS http_status,
       weather_data_id, {sql.iso_timestamp("recorded_at")} AS recorded_at,
       temperature_celsius::DOUBLE AS temperature_celsius, wind_speed_ms::DOUBLE AS wind_speed_ms,
       weather_status
FROM requests LEFT JOIN ({LATEST_READINGS_SQL}) USING (city_id)
WHERE route = '/api/latest_weather_for_city'"""


def serve_monthly_requests(
    spark: SparkSession, folder: str, requests: str | None = None
) -> DataFrame:
    """Return the response to each monthly report request."""
    source = open_history(spark, folder)
    requests_df = _read_requests(spark, folder, requests)
    avg_df = source.table("monthly_avg_by_status")
    extremes_df = source.table("monthly_extremes")
    reports_df = build_monthly_reports(avg_df, extremes_df, source.cities())
    return serving.answer_monthly_requests(requests_df, reports_df)


SERVE_MONTHLY_REQUESTS_SQL = f"""WITH {sql.MONTHLY_REPORTS},
asked AS (
    SELECT request_id, try_cast(trim(year_arg) AS BIGINT) AS in_year,
           try_cast(trim(month_arg) AS BIGINT) AS in_month,
           coalesce(regexp_full_match(year_arg, ' *[+-]?\\d+ *')
                    AND regexp_full_match(month_arg, ' *[+-]?\\d+ *')
                    AND in_month BETWEEN 1 AND 12, false) AS valid
    FROM page_requests WHERE route = '/api/monthly_report')
SELECT request_id,
       CASE WHEN NOT valid THEN 400 WHEN report_month IS NULL THEN 404 ELSE 200 END AS http_status,
       monthly.*
FROM asked
LEFT JOIN monthly ON valid AND year(report_month) = in_year AND month(report_month) = in_month"""


def serve_from_live_store(spark: SparkSession, folder: str) -> DataFrame:
    """Run streaming ingestion into a warehouse, then serve all three request types from it."""
    snapshot = Snapshot(spark, folder)
    state_dir = work_folder(spark, "state")
    warehouse = create_working_copy(snapshot, *STORE_TABLES, *REPORT_TABLES)
    start_ingest(
        snapshot.message_stream(), warehouse, state_dir, with_reports=True
    ).awaitTermination()
    handlers = serve_graph_requests, serve_latest_requests, serve_monthly_requests
    requests_path = snapshot.location("page_requests")
    return serving.union_answers(
        *(handler(spark, warehouse.root, requests_path) for handler in handlers)
    )


def freshness_at_request_time(
    spark: SparkSession, folder: str, requests: str | None = None
) -> DataFrame:
    """Return the age of the requested city's latest reading as of each request's timestamp."""
    source = open_history(spark, folder)
    requests_df = _read_requests(spark, folder, requests)
    return serving.compute_freshness(requests_df, source.readings(), source.cities())


FRESHNESS_AT_REQUEST_TIME_SQL = f"""WITH {sql.READINGS}, {_REQUESTS},
shown AS (
    SELECT DISTINCT ON (city_id, recorded_at) * FROM readings
    ORDER BY city_id, recorded_at, weather_data_id DESC)
SELECT request_id, q.city_id, weather_data_id, recorded_at, temperature_celsius,
       (epoch_us(requested_at) - epoch_us(recorded_at)) // 1000000 AS age_seconds
FROM requests q ASOF LEFT JOIN shown s ON s.city_id = q.city_id AND s.recorded_at <= q.requested_at
WHERE route = '/api/latest_weather_for_city' AND q.city_id IN (SELECT id FROM city)"""


def export_city_list(spark: SparkSession, folder: str) -> DataFrame:
    """Export the city map markers as JSON and read them back."""
    path = f"{work_folder(spark, 'export')}/cities"
    return exports.export_city_list(open_history(spark, folder), path)


EXPORT_CITY_LIST_SQL = """
SELECT id, name, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon FROM city"""


def export_city_panels(
    spark: SparkSession, folder: str, day: date = LONGEST_DAY
) -> DataFrame:
    """Export each city's pop-up panel (labels and the chart for `day`) as JSON and read it back."""
    path = f"{work_folder(spark, 'export')}/panels"
    return exports.export_city_panels(open_history(spark, folder), day, path)


EXPORT_CITY_PANELS_SQL = f"""WITH {sql.CURVE_SLOTS},
charts AS (
    SELECT city_id, city_name, list(coalesce(drawn, 0)::DECIMAL(5,2) ORDER BY hour) AS chart
    FROM (SELECT id AS city_id, name AS city_name, DATE '2024-10-27' AS local_date, {sql.UNNEST_HOURS}
          FROM city)
    LEFT JOIN slots USING (city_id, local_date, hour) GROUP BY ALL)
SELECT city_id, city_name,
       coalesce(printf('%g', temperature_celsius::DOUBLE), 'N/A') AS temperature_label,
       coalesce(printf('%g m/s', wind_speed_ms::DOUBLE), 'N/A') AS wind_label,
       coalesce(weather_status, 'N/A') AS status_label,
       coalesce(strftime(timezone('Europe/Copenhagen', timezone('UTC', recorded_at)),
                         '%H:%M %d/%m-%Y'), 'N/A') AS updated_label,
       chart
FROM charts LEFT JOIN ({LATEST_READINGS_SQL}) USING (city_id)"""


def export_monthly_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Export all monthly reports as JSON and read them back, sorted by month and status."""
    path = f"{work_folder(spark, 'export')}/monthly"
    exported_df = exports.export_monthly_reports(open_history(spark, folder), path)
    return exported_df.orderBy("report_month", "weather_status")


EXPORT_MONTHLY_REPORTS_SQL = f"""WITH {sql.MONTHLY_REPORTS}
SELECT * REPLACE (report_month::TEXT AS report_month,
                  {sql.iso_timestamp("min_recorded_at")} AS min_recorded_at,
                  {sql.iso_timestamp("max_recorded_at")} AS max_recorded_at)
FROM monthly ORDER BY report_month, weather_status"""
