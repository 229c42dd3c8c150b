"""Queries that parse, validate and load the archived message topic in one batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.domain import PUBLISHED_STATUSES
from skyledger.jobs import load
from skyledger.jobs.quarantine import reprocess_status_rejections, route_messages
from skyledger.operators import cities, feed, messages
from skyledger.operators.readings import with_city
from skyledger.plans import sql_fragments as sql
from skyledger.plans.workspace import create_working_copy
from skyledger.schemas import FACT_COLUMNS, STORE_TABLES
from skyledger.sources.folders import materialize
from skyledger.sources.snapshot import Snapshot

ARCHIVE = "archive"


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse payloads into typed readings, using arrival time if there is no valid event time."""
    return messages.parse_messages(Snapshot(spark, folder).messages()).select(
        "seq",
        *messages.READING_COLUMNS,
        F.col("arrived_at").alias("ingested_at"),
        "time_imputed",
    )


PARSE_MESSAGES_SQL = f"""WITH {sql.PARSED_MESSAGES}
SELECT seq, city, latitude, longitude, recorded_at, temperature_celsius, wind_speed_ms,
       weather_status, arrived_at AS ingested_at, sent_at IS NULL AS time_imputed
FROM parsed"""


def validate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Route messages to the accepted and quarantine tables and return the union of both."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_working_copy(snapshot)
    route_messages(warehouse, snapshot.messages(), ARCHIVE)
    rejected = warehouse.quarantine.read().select("seq", "reject_reason")
    accepted = warehouse.accepted.read().select("seq", *messages.READING_COLUMNS)
    return rejected.unionByName(accepted, allowMissingColumns=True)


VALIDATE_MESSAGES_SQL = f"""WITH {sql.VALIDATED_MESSAGES}
SELECT seq, reject_reason, city, latitude, longitude, recorded_at, temperature_celsius,
       wind_speed_ms, weather_status
FROM accepted
UNION ALL BY NAME SELECT seq, reject_reason FROM judged WHERE reject_reason IS NOT NULL"""


def recover_quarantined_statuses(
    spark: SparkSession, folder: str, statuses: Sequence[str] = PUBLISHED_STATUSES
) -> DataFrame:
    """Return the readings recovered from quarantine once Sleet and Unknown are allowed."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_working_copy(snapshot)
    rejected = messages.get_rejected_messages(
        messages.judge_messages(snapshot.messages())
    )
    warehouse.quarantine.append(rejected.withColumn("load", F.lit(ARCHIVE)))
    reprocess_status_rejections(warehouse, statuses)
    return with_city(warehouse.readings(), warehouse.cities()).select(
        "seq", "city", *FACT_COLUMNS
    )


RECOVER_QUARANTINED_STATUSES_SQL = f"""WITH {sql.validated_messages_sql(str(list(PUBLISHED_STATUSES)))}
SELECT seq, city, recorded_at, temperature_celsius, wind_speed_ms, weather_status
FROM accepted WHERE weather_status IN ('Sleet', 'Unknown')"""


def register_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Register new cities from accepted messages and return all cities with message counts."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_working_copy(snapshot, "city")
    accepted = messages.accepted(messages.judge_messages(snapshot.messages()))
    first_occurrences = materialize(cities.get_first_city_occurrences(accepted))
    load.register_cities(warehouse, first_occurrences)
    return (
        warehouse.cities()
        .join(
            snapshot.cities().select("id", F.lit(False).alias("is_new")), "id", "left"
        )
        .join(first_occurrences.select("name", "messages"), "name", "left")
        .fillna({"is_new": True, "messages": 0})
    )


REGISTERED_CITIES_WITHOUT_IDS_SQL = f"""WITH {sql.VALIDATED_MESSAGES}
SELECT *, (SELECT count(*) FROM accepted WHERE city = name) AS messages FROM (
    SELECT name, country, latitude, longitude, false AS is_new FROM city
    UNION ALL (SELECT DISTINCT ON (city) city, 'Denmark', latitude, longitude, true FROM accepted
               WHERE city NOT IN (SELECT name FROM city) ORDER BY city, seq))"""


def coordinate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find message coordinates more than a kilometre from the stored city of the same name."""
    snapshot = Snapshot(spark, folder)
    accepted = messages.accepted(messages.judge_messages(snapshot.messages()))
    return cities.find_coordinate_conflicts(accepted, snapshot.cities())


COORDINATE_CONFLICTS_SQL = f"""WITH {sql.VALIDATED_MESSAGES}
SELECT id AS city_id, city, m.latitude, m.longitude, count(*) AS messages,
       max(recorded_at) AS last_recorded_at, {sql.distance_metres("c", "m")} AS distance_m
FROM accepted m JOIN city c ON name = city
WHERE m.latitude IS NOT NULL AND m.longitude IS NOT NULL AND coalesce(distance_m > 1000, true)
GROUP BY ALL"""


def load_messages_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk load the archive into a copy of the store and return the new readings with their IDs."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_working_copy(snapshot, *STORE_TABLES)
    load.load_messages(warehouse, snapshot.messages(), ARCHIVE)
    new_readings = with_city(warehouse.loaded_readings(), warehouse.cities())
    return new_readings.select(
        "seq", "weather_data_id", "link_id", "city", *FACT_COLUMNS
    )


LOADED_READINGS_WITHOUT_IDS_SQL = f"""WITH {sql.VALIDATED_MESSAGES}
SELECT seq, city, recorded_at, temperature_celsius, wind_speed_ms, weather_status FROM accepted"""


def feed_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted messages, rejected messages and imputed values per publisher and day."""
    return feed.compute_daily_quality(
        messages.judge_messages(Snapshot(spark, folder).messages())
    )


FEED_QUALITY_DAILY_SQL = f"""WITH {sql.VALIDATED_MESSAGES}
SELECT publisher_id, arrived_at::DATE AS arrival_date, count(*) AS messages,
       count(*) FILTER (passed) AS accepted,
       count(*) FILTER (reject_reason = 'bad_json') AS bad_json,
       count(*) FILTER (reject_reason IN ('no_city', 'city_too_long')) AS bad_city,
       count(*) FILTER (reject_reason = 'bad_status') AS bad_status,
       count(*) FILTER (reject_reason = 'overflow') AS overflow,
       count(*) FILTER (passed AND sent_at IS NULL) AS time_imputed,
       count(*) FILTER (passed AND temperature_celsius IS NULL) AS no_temperature,
       count(*) FILTER (passed AND temperature_celsius = -273) AS stand_in_temperature
FROM (SELECT *, reject_reason IS NULL AS passed FROM judged) GROUP BY 1, 2"""


def approx_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily median and tail latency between event time and arrival time."""
    return feed.compute_arrival_lag(
        messages.parse_messages(Snapshot(spark, folder).messages())
    )


ALL_ARRIVAL_LAGS_SQL = f"""WITH {sql.PARSED_MESSAGES}
SELECT arrived_at::DATE AS arrival_date,
       list(floor((epoch_us(arrived_at) - epoch_us(sent_at)) / 1e6)) AS lags
FROM parsed WHERE sent_at IS NOT NULL GROUP BY 1 ORDER BY 1"""
