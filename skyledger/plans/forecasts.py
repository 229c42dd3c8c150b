"""Queries over the location lists and the forecast service's recorded responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.domain import FORECAST_PARAMETERS, PRECIPITATION_NAMES
from skyledger.jobs import end_to_end, logbook, publish
from skyledger.operators import forecasts
from skyledger.operators.locations import plan_requests
from skyledger.operators.messages import decode_messages, judge_messages
from skyledger.plans import sql_fragments as sql
from skyledger.plans.logs import LOST_READINGS_BY_CITY_SQL
from skyledger.plans.messages import VALIDATE_MESSAGES_SQL
from skyledger.plans.workspace import read_report_listing
from skyledger.schemas import MESSAGE_FIELDS
from skyledger.sources.folders import materialize, work_folder
from skyledger.sources.snapshot import Snapshot
from skyledger.sources.text_files import write_csv, write_location_list
from skyledger.sources.topics import FolderTopic

_LOCATIONS = r"""usable AS (
    SELECT location_id, city, trim(lat)::DOUBLE AS lat, trim(lng)::DOUBLE AS lng FROM locations l
    WHERE city <> '' AND regexp_full_match(l.lat, ' *[+-]?\d+(\.\d+)? *')
      AND regexp_full_match(l.lng, ' *[+-]?\d+(\.\d+)? *')),
listed AS (
    SELECT * REPLACE (regexp_replace(city, '[^\x00-\xFF]', '?', 'g') AS city) FROM usable)"""

_BODIES = """bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE json_type(body) WHEN 'OBJECT' THEN body END
              END AS doc
    FROM forecast_responses WHERE http_status = 200)"""

_FIRST_VALUES = f"""{_BODIES},
paths AS (
    SELECT *, '$.ranges."' || parameter || '"' AS path
    FROM (SELECT *, unnest({list(FORECAST_PARAMETERS)}) AS parameter FROM bodies)),
checked AS (
    SELECT *, {sql.number("doc", "path || '.values[0]'")} AS first_number,
           json_type(doc, '$.ranges') NOT IN ('OBJECT', 'NULL')
           OR json_type(doc, path) NOT IN ('OBJECT', 'NULL')
           OR json_type(doc, path || '.values') NOT IN ('ARRAY', 'NULL')
           OR json_extract(doc, path || '.values')::TEXT = '[]'
           OR json_type(doc, path || '.values[0]') <> 'NULL' AND first_number IS NULL AS faulty
    FROM paths),
firsts AS (
    SELECT response_id, location_id, fetched_at,
           CASE WHEN bool_or(doc IS NULL) THEN 'bad_body' WHEN bool_or(faulty) THEN 'bad_values'
           END AS reject_reason,
           max(first_number) FILTER (parameter = 'temperature-0m') AS kelvin,
           max(first_number) FILTER (parameter = 'wind-speed-10m') AS wind,
           max(first_number) FILTER (parameter = 'precipitation-type') AS code
    FROM checked GROUP BY 1, 2, 3)"""

_MEASURES = f"""try_cast(round_even(kelvin - 273.15::DOUBLE, 0) AS BIGINT) AS temperature,
       printf('%.1f', wind)::DOUBLE AS wind_speed,
       CASE WHEN trunc(code) BETWEEN 0 AND 7 THEN {list(PRECIPITATION_NAMES)}[trunc(code)::INT + 1]
            WHEN code IS NOT NULL THEN 'Unknown' END AS precipitation"""


def _export_locations_csv(snapshot: Snapshot, work_dir: str) -> list[str]:
    """Export the locations table in the publishers' CSV format and return the output paths."""
    path = f"{work_dir}/locations"
    write_location_list(snapshot.table("locations"), path)
    return [path]


def read_locations_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid locations with typed coordinates after a round trip through Latin-1 CSV."""
    work_dir = work_folder(spark, "locations")
    location_paths = _export_locations_csv(Snapshot(spark, folder), work_dir)
    return publish.load_locations(spark, location_paths, f"{work_dir}/unusable")


READ_LOCATIONS_CSV_SQL = f"WITH {_LOCATIONS} SELECT * FROM listed"


def plan_forecast_requests(
    spark: SparkSession,
    folder: str,
    clock: datetime = datetime(2024, 12, 31, 23, 45, 10),
) -> DataFrame:
    """Build one forecast request per valid location for the UTC hour containing `clock`."""
    return plan_requests(Snapshot(spark, folder).table("locations"), clock)


PLAN_FORECAST_REQUESTS_SQL = f"""WITH {_LOCATIONS}
SELECT location_id, city, 'POINT(' || lng || ' ' || lat || ')' AS coords, 'crs84' AS crs,
       'temperature-0m,wind-speed-10m,precipitation-type' AS parameter_name,
       '2024-12-31T23:00:00Z/2025-01-01T00:00:00Z' AS datetime_range
FROM usable"""


def replay_fetch_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each recorded fetch under the retry policy."""
    work_dir = work_folder(spark, "fetches")
    responses = Snapshot(spark, folder).table("forecast_responses")
    return publish.record_fetch_outcomes(
        responses, f"{work_dir}/bodies", f"{work_dir}/failure_log"
    ).select(
        "fetch_id",
        "response_id",
        "location_id",
        "calls",
        "http_status",
        "fetched_at",
        "outcome",
    )


REPLAY_FETCH_RETRIES_SQL = """WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY attempt, response_id)::INT AS calls,
           coalesce(http_status IN (500, 502, 503, 504), true) AS retried
    FROM forecast_responses QUALIFY calls <= 6)
SELECT DISTINCT ON (fetch_id) fetch_id, response_id, location_id, calls, http_status, fetched_at,
       CASE WHEN retried THEN 'gave_up' WHEN http_status <> 200 THEN 'refused'
            WHEN json_valid(body) THEN 'ok' ELSE 'bad_body' END AS outcome
FROM calls ORDER BY fetch_id, retried, if(retried, -calls, calls)"""


def normalise_forecasts_keep_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return each successful response's measures or reject reason, leaving missing values null."""
    validated = forecasts.validate_responses(
        forecasts.filter_successful_responses(Snapshot(spark, folder).responses())
    )
    return forecasts.normalise(validated, missing_as_zero=False).select(
        "response_id",
        "location_id",
        F.col("temperature").try_cast("bigint"),
        "wind_speed",
        "precipitation",
        "reject_reason",
    )


NORMALISE_FORECASTS_KEEP_NULLS_SQL = f"""WITH {_FIRST_VALUES}
SELECT response_id, location_id, {_MEASURES}, reject_reason FROM firsts WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT response_id, location_id, reject_reason FROM firsts WHERE reject_reason IS NOT NULL"""


def publish_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the recorded responses and read the resulting messages back from the topic."""
    snapshot = Snapshot(spark, folder)
    work_dir = work_folder(spark, "publisher")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    responses_path = snapshot.location("forecast_responses")
    location_paths = _export_locations_csv(snapshot, work_dir)
    publish.publish_forecasts(
        spark, location_paths, responses_path, topic, f"{work_dir}/event_log"
    )
    messages = decode_messages(topic.read()).select(*MESSAGE_FIELDS)
    return messages.withColumn("temperature", F.col("temperature").try_cast("bigint"))


PUBLISH_FORECASTS_SQL = f"""WITH {_LOCATIONS}, {_FIRST_VALUES},
filled AS (
    SELECT location_id, fetched_at, coalesce(kelvin, 0) AS kelvin, coalesce(wind, 0) AS wind,
           coalesce(code, 0) AS code
    FROM firsts WHERE reject_reason IS NULL)
SELECT city, lat AS latitude, lng AS longitude, {_MEASURES},
       strftime(fetched_at, '%d/%m-%Y-%H:%M') AS updated_time
FROM filled JOIN listed USING (location_id)"""


def publish_and_count_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Run the publisher and return cumulative logged losses and the run's counts per city."""
    snapshot = Snapshot(spark, folder)
    work_dir = work_folder(spark, "publisher")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    log_path = f"{work_dir}/event_log"
    existing_log = snapshot.table("publisher_log").distinct()
    write_csv(
        existing_log.select(F.col("logged_at").alias("timestamp"), "event", "details"),
        log_path,
    )
    last_attempts = forecasts.get_last_attempts(snapshot.table("forecast_responses"))
    publish.publish_responses(
        last_attempts, snapshot.table("locations"), topic, log_path
    )

    messages = decode_messages(topic.read()).select(
        *topic.read().columns, F.col("city").alias("name")
    )
    by_city = judge_messages(messages).groupBy(F.col("name").alias("city"))
    counts = by_city.agg(
        F.count("*").alias("published"), F.count("reject_reason").alias("rejected")
    )
    return (
        logbook.count_lost_readings(spark, log_path)
        .join(counts, "city", "full")
        .fillna(0)
    )


PUBLISH_AND_COUNT_LOSSES_SQL = f"""WITH {_LOCATIONS}, {_FIRST_VALUES},
last_calls AS (
    SELECT DISTINCT ON (fetch_id) * FROM forecast_responses
    ORDER BY fetch_id, attempt DESC, response_id DESC),
fetches AS (
    SELECT city, lat, lng,
           http_status IS DISTINCT FROM 200 OR json_valid(body) IS NOT true AS failed,
           NOT failed AND reject_reason IS NULL AS sent, coalesce(kelvin, 0) AS kelvin,
           coalesce(wind, 0) AS wind, coalesce(code, 0) AS code
    FROM last_calls JOIN usable USING (location_id) LEFT JOIN firsts USING (response_id)),
counts AS (
    SELECT city, failed::INT AS fetch_failed, (NOT failed AND NOT sent)::INT AS data_invalid,
           0 AS queue_full, 0 AS publish_failed, sent::INT AS published,
           (sent AND (length(city) > 100 OR NOT list_contains({sql.STATUS_LIST}, precipitation)
                      OR greatest(abs(coalesce(temperature, 1000)), abs(wind_speed),
                                  round(abs(lat), 6), round(abs(lng), 6)) >= 1000))::INT AS rejected
    FROM (SELECT *, {_MEASURES} FROM fetches)
    UNION ALL SELECT * EXCLUDE (stored_readings), 0, 0 FROM ({LOST_READINGS_BY_CITY_SQL}))
SELECT city, sum(COLUMNS(* EXCLUDE (city)))::BIGINT FROM counts GROUP BY city"""


def forecasts_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline on the recorded responses and return the resulting reports."""
    snapshot = Snapshot(spark, folder)
    work_dir = work_folder(spark, "chain")
    location_paths = _export_locations_csv(snapshot, work_dir)
    responses_path = snapshot.location("forecast_responses")
    warehouse = end_to_end.forecasts_to_reports(
        spark, location_paths, responses_path, work_dir
    )
    return read_report_listing(warehouse, warehouse.cities())


FORECASTS_TO_REPORTS_SQL = f"""WITH stored AS (
    SELECT city AS city_id, strptime(updated_time, '%d/%m-%Y-%H:%M') AS recorded_at,
           temperature::DECIMAL(5,2) AS temperature_celsius, precipitation AS weather_status
    FROM ({PUBLISH_FORECASTS_SQL})
    WHERE length(city) <= 100 AND list_contains({sql.STATUS_LIST}, precipitation)
      AND abs(temperature) < 1000
      AND greatest(abs(wind_speed), round(abs(latitude), 6), round(abs(longitude), 6)) < 1000),
places AS (SELECT DISTINCT city_id AS id, city_id AS name FROM stored),
daily AS {sql.daily_reports_sql("stored")},
means AS {sql.monthly_means_sql("stored")},
extremes AS {sql.monthly_extremes_sql("daily", "places")}
{sql.report_listing_sql("places")}"""


def failure_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write failed fetches, invalid forecasts and rejected messages to a CSV log and return it."""
    snapshot = Snapshot(spark, folder)
    log_path = work_folder(spark, "failure-log")
    logbook.log_failures(snapshot.responses(), snapshot.messages(), log_path)
    return logbook.read_failures(spark, log_path)


FAILURES_WITHOUT_DETAILS_SQL = f"""WITH {_FIRST_VALUES},
failures AS (
    SELECT CASE WHEN http_status IS DISTINCT FROM 200 OR json_valid(body) IS NOT true
                THEN 'API Fetch Failed'
                WHEN reject_reason IS NOT NULL THEN 'API Data Invalid' END AS event,
           fetch_id AS source_id, r.fetched_at AS time
    FROM forecast_responses r LEFT JOIN firsts USING (response_id)
    QUALIFY attempt = max(attempt) OVER (PARTITION BY fetch_id)
    UNION ALL SELECT 'Message Rejected', seq, arrived_at
    FROM weather_messages JOIN ({VALIDATE_MESSAGES_SQL}) USING (seq)
    WHERE reject_reason IS NOT NULL)
SELECT event, source_id, strftime(time, '%d/%m-%Y-%H:%M:%S') AS logged_at
FROM failures WHERE event IS NOT NULL"""


def flatten_forecast_values(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the responses in long format, with a row per parameter and forecast hour."""
    return materialize(forecasts.flatten_values(Snapshot(spark, folder).responses()))


FLATTEN_FORECAST_VALUES_SQL = f"""WITH {_BODIES},
lists AS (
    SELECT response_id, location_id, doc, parameter,
           json_extract(doc, '/ranges/' || replace(replace(parameter, '~', '~0'), '/', '~1')
                             || '/values') AS numbers
    FROM (SELECT *, unnest(json_keys(doc, '$.ranges')) AS parameter FROM bodies)),
elements AS (SELECT *, unnest(range(json_array_length(numbers)::BIGINT))::INT AS step FROM lists)
SELECT response_id, parameter, step, location_id,
       try_strptime(doc ->> ('/domain/axes/t/values/' || step), '%Y-%m-%dT%H:%M:%SZ') AS valid_at,
       {sql.number("numbers", "'/' || step")} AS forecast_value
FROM elements"""


def forecast_revision_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the error between next-hour and same-hour temperature forecasts per location."""
    return forecasts.compute_revision_error(Snapshot(spark, folder).responses())


FORECAST_REVISION_ERROR_SQL = f"""WITH kept AS (
    SELECT location_id, step, date_trunc('hour', fetched_at) + to_hours(step) AS hour,
           arg_max(forecast_value, response_id) AS kelvin
    FROM ({FLATTEN_FORECAST_VALUES_SQL}) JOIN forecast_responses USING (response_id, location_id)
    WHERE parameter = 'temperature-0m' AND step < 2 AND forecast_value IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT location_id, abs(a.kelvin - b.kelvin) AS error
    FROM kept a JOIN kept b USING (location_id, hour) WHERE a.step = 0 AND b.step = 1)
SELECT location_id, count(*) AS pairs, avg(error) AS mean_abs_error,
       sqrt(avg(error * error)) AS rms_error, max(error) AS max_abs_error
FROM pairs GROUP BY ALL"""
