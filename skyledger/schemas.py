"""Explicit schemas as DDL strings. The library never infers a schema from data.

Timestamps are timezone-naive and hold UTC values. A month is represented by its first day.
"""

from pyspark.sql.types import StructType

MEASURE_TYPE = "decimal(5,2)"
COORDINATE_TYPE = "decimal(9,6)"

# A topic record. `seq` is its offset and is unique within the topic.
ENVELOPE_SCHEMA = (
    "seq bigint, publisher_id bigint, arrived_at timestamp_ntz, value binary"
)

# The JSON payload in an envelope's `value`.
MESSAGE_SCHEMA = (
    "city string, latitude double, longitude double, temperature double, wind_speed double, "
    "precipitation string, updated_time string"
)
MESSAGE_FIELDS = (
    "city",
    "latitude",
    "longitude",
    "temperature",
    "wind_speed",
    "precipitation",
    "updated_time",
)

# The event time and measurements of a weather fact.
FACT_SCHEMA = (
    f"recorded_at timestamp_ntz, temperature_celsius {MEASURE_TYPE}, wind_speed_ms {MEASURE_TYPE}, "
    "weather_status string"
)
FACT_COLUMNS = ("recorded_at", "temperature_celsius", "wind_speed_ms", "weather_status")

# A failure log entry. `source_id` is a fetch ID or a message offset.
FAILURE_LOG_SCHEMA = "event string, source_id bigint, logged_at string, details string"

# An entry in a publisher's event log.
EVENT_LOG_SCHEMA = "timestamp string, event string, details string"

TABLE_SCHEMAS = {
    "locations": (
        "location_id bigint, publisher_id bigint, city string, lat string, lng string, "
        "admin_name string, population string"
    ),
    "forecast_responses": (
        "response_id bigint, fetch_id bigint, location_id bigint, attempt int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "weather_messages": ENVELOPE_SCHEMA,
    "city": (
        f"id bigint, name string, country string, latitude {COORDINATE_TYPE}, longitude {COORDINATE_TYPE}"
    ),
    "weather_data": f"id bigint, {FACT_SCHEMA}",
    "weather": "id bigint, city_id bigint, weather_data_id bigint",
    "daily_report": (
        f"city_id bigint, report_date date, min_temp {MEASURE_TYPE}, max_temp {MEASURE_TYPE}, "
        f"avg_temp {MEASURE_TYPE}"
    ),
    "monthly_avg_by_status": f"report_month date, weather_status string, avg_temp {MEASURE_TYPE}",
    "monthly_extremes": (
        f"report_month date, min_city_id bigint, min_temp {MEASURE_TYPE}, "
        f"min_recorded_at timestamp_ntz, max_city_id bigint, max_temp {MEASURE_TYPE}, "
        "max_recorded_at timestamp_ntz"
    ),
    "publisher_log": (
        "line_id bigint, publisher_id bigint, logged_at string, event string, details string"
    ),
    "page_requests": (
        "request_id bigint, requested_at timestamp_ntz, route string, date_arg string, "
        "city_id_arg string, year_arg string, month_arg string"
    ),
}

STORE_TABLES = ("city", "weather_data", "weather")

# Per table, maps each foreign key column to the table whose `id` it references.
FOREIGN_KEYS = {
    "weather": {"city_id": "city", "weather_data_id": "weather_data"},
    "daily_report": {"city_id": "city"},
    "monthly_extremes": {"min_city_id": "city", "max_city_id": "city"},
}

# The primary key of each report table; the first column is the reporting period.
REPORT_KEYS = {
    "daily_report": ("report_date", "city_id"),
    "monthly_avg_by_status": ("report_month", "weather_status"),
    "monthly_extremes": ("report_month",),
}
REPORT_TABLES = tuple(REPORT_KEYS)

PRIMARY_KEYS = dict.fromkeys(STORE_TABLES, ("id",)) | REPORT_KEYS


def column_names(table: str) -> list[str]:
    """Return the column names of a table in `TABLE_SCHEMAS`."""
    return StructType.fromDDL(TABLE_SCHEMAS[table]).names
