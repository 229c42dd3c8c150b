"""Common table expressions (CTEs) and SQL expression builders shared by the DuckDB queries."""

from skyledger.domain import STORED_STATUSES

STATUS_LIST = str(list(STORED_STATUSES))
ON_MAP = "latitude BETWEEN 54.45 AND 57.95 AND longitude BETWEEN 7.85 AND 15.25"
UNNEST_HOURS = "unnest(range(24))::INT AS hour"


def rounded_ratio(total: str, count: str) -> str:
    """Return SQL for `total / count`, rounded to two decimals, half away from zero."""
    hundredths = (
        f"(2 * abs(({total}) * 100)::BIGINT + ({count})) // (2 * nullif({count}, 0))"
    )
    return f"(sign({total}) * ({hundredths})::BIGINT * 0.01)::DECIMAL(5,2)"


def mean(measure: str) -> str:
    """Return SQL for the mean of a measure, rounded to two decimals using exact arithmetic."""
    return rounded_ratio(f"sum({measure})", f"count({measure})")


def iso_timestamp(timestamp: str) -> str:
    """Return SQL that formats a timestamp as ISO 8601, omitting microseconds when zero."""
    return f"replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def number(document: str, path: str) -> str:
    """Return SQL that extracts the JSON number at `path` as a double, or null for other types."""
    is_number = f"json_type({document}, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN json_extract_string({document}, {path})::DOUBLE END"


def distance_metres(left: str, right: str) -> str:
    """Return SQL for the haversine distance in metres between two table aliases' coordinates."""
    return f"""round(2 * 6371000 * asin(sqrt(
        pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
          * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2))))::BIGINT"""


def dominant_status_sql(source: str, group_keys: str) -> str:
    """Return a subquery that selects the most frequent status per group."""
    return f"""(
    SELECT {group_keys}, weather_status AS dominant_status FROM {source} GROUP BY {group_keys}, weather_status
    QUALIFY row_number() OVER (
        PARTITION BY {group_keys}
        ORDER BY count(*) DESC, list_position({STATUS_LIST}, weather_status) NULLS LAST,
                 weather_status NULLS LAST) = 1)"""


READINGS = """readings AS (
    SELECT w.id AS link_id, w.city_id, w.weather_data_id, c.name AS city, c.country, c.latitude,
           c.longitude, f.recorded_at, f.temperature_celsius, f.wind_speed_ms, f.weather_status,
           CASE WHEN f.temperature_celsius <> -273 THEN f.temperature_celsius END AS real_temp,
           f.recorded_at::DATE AS recorded_date,
           date_trunc('month', f.recorded_at)::DATE AS report_month,
           date_trunc('hour', f.recorded_at) AS hour_start,
           timezone('Europe/Copenhagen', timezone('UTC', f.recorded_at)) AS local_time
    FROM weather w
    JOIN weather_data f ON f.id = w.weather_data_id
    JOIN city c ON c.id = w.city_id)"""

HOURLY_MEANS = f"""{READINGS},
hourly AS (
    SELECT city_id, hour_start, {mean("real_temp")} AS avg_temp
    FROM readings WHERE real_temp IS NOT NULL GROUP BY ALL)"""

# The chart value for each city and local hour, with the timestamp it was taken from.
CURVE_SLOTS = f"""{READINGS},
moments AS (
    SELECT city_id, city, local_time, {mean("temperature_celsius")} AS avg_temp
    FROM readings GROUP BY ALL),
slots AS (
    SELECT city_id, local_time::DATE AS local_date, hour(local_time)::INT AS hour,
           max(local_time) AS last_time,
           arg_max(coalesce(avg_temp, 0), local_time)::DECIMAL(5,2) AS drawn
    FROM moments GROUP BY ALL)"""

PARSED_MESSAGES = f"""texts AS (
    SELECT *, try(decode(value)) AS text FROM weather_messages),
documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM texts),
fields AS (
    SELECT seq, publisher_id, arrived_at, doc, doc ->> '$.city' AS city,
           {number("doc", "'$.latitude'")} AS latitude,
           {number("doc", "'$.longitude'")} AS longitude,
           {number("doc", "'$.temperature'")} AS temperature_celsius,
           {number("doc", "'$.wind_speed'")} AS wind_speed_ms,
           doc ->> '$.precipitation' AS weather_status,
           ltrim(doc ->> '$.updated_time', ' ') AS updated_time
    FROM documents),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(updated_time, '\\d\\d?/\\d\\d?-\\d{{4}}-\\d\\d?:\\d\\d?')
                THEN try_strptime(updated_time, '%d/%m-%Y-%H:%M') END AS sent_at,
           coalesce(sent_at, arrived_at) AS recorded_at
    FROM fields)"""


def validated_messages_sql(allowed_statuses: str = STATUS_LIST) -> str:
    """Return the CTEs `judged` (all messages with any reject reason) and `accepted` (valid only)."""
    return f"""{PARSED_MESSAGES},
judged AS (
    SELECT p.* REPLACE (
               try_cast(latitude::TEXT AS DECIMAL(9,6)) AS latitude,
               try_cast(longitude::TEXT AS DECIMAL(9,6)) AS longitude,
               try_cast(temperature_celsius::TEXT AS DECIMAL(5,2)) AS temperature_celsius,
               try_cast(wind_speed_ms::TEXT AS DECIMAL(5,2)) AS wind_speed_ms),
           CASE WHEN doc IS NULL THEN 'bad_json'
                WHEN city IS NULL THEN 'no_city'
                WHEN length(city) > 100 THEN 'city_too_long'
                WHEN NOT list_contains({allowed_statuses}, weather_status) THEN 'bad_status'
                WHEN greatest(abs(p.latitude), abs(p.longitude)) >= 999.9999995
                  OR greatest(abs(p.temperature_celsius), abs(p.wind_speed_ms)) >= 999.995
                THEN 'overflow' END AS reject_reason
    FROM parsed p),
accepted AS (SELECT * FROM judged WHERE reject_reason IS NULL)"""


VALIDATED_MESSAGES = validated_messages_sql()

LOG_LINES = r"""lines AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(logged_at, '\d\d/\d\d-\d{4}-\d\d:\d\d:\d\d')
                THEN try_strptime(logged_at, '%d/%m-%Y-%H:%M:%S') END AS time
    FROM publisher_log)"""


def daily_reports_sql(source: str) -> str:
    """Return a subquery that aggregates the readings in `source` into daily report rows."""
    return f"""(
    SELECT recorded_at::DATE AS report_date, city_id, min(temperature_celsius) AS min_temp,
           max(temperature_celsius) AS max_temp, {mean("temperature_celsius")} AS avg_temp
    FROM {source} GROUP BY 1, 2)"""


def monthly_means_sql(source: str) -> str:
    """Return a subquery that averages the temperatures in `source` by month and status."""
    return f"""(
    SELECT date_trunc('month', recorded_at)::DATE AS report_month, weather_status,
           {mean("temperature_celsius")} AS avg_temp
    FROM {source} GROUP BY 1, 2
    HAVING weather_status IS NOT NULL AND count(temperature_celsius) > 0)"""


def monthly_extremes_sql(daily_reports: str, city_table: str = "city") -> str:
    """Return a subquery that selects each month's temperature extremes from `daily_reports`."""
    coldest_sql, warmest_sql = (
        f"""(
        SELECT DISTINCT ON (report_month) date_trunc('month', report_date)::DATE AS report_month,
               city_id AS {prefix}_city_id, name AS {prefix}_city, {prefix}_temp,
               report_date::TIMESTAMP AS {prefix}_recorded_at
        FROM {daily_reports} d JOIN {city_table} c ON c.id = d.city_id WHERE {prefix}_temp IS NOT NULL
        ORDER BY report_month, {prefix}_temp {direction}, report_date, name, city_id)"""
        for prefix, direction in (("min", "ASC"), ("max", "DESC"))
    )
    return f"(SELECT * FROM {coldest_sql} JOIN {warmest_sql} USING (report_month))"


def upsert_sql(target: str, source: str, merge_keys: str) -> str:
    """Return a subquery for the result of upserting `source` into `target`, with row `action`s."""
    return f"""(
    SELECT *, 'kept' AS action FROM {target} ANTI JOIN {source} USING ({merge_keys})
    UNION ALL BY NAME
    SELECT *, 'updated' AS action FROM {source} SEMI JOIN {target} USING ({merge_keys})
    UNION ALL BY NAME
    SELECT *, 'inserted' AS action FROM {source} ANTI JOIN {target} USING ({merge_keys}))"""


def report_listing_sql(city_table: str = "city") -> str:
    """Return the final SELECT that unions the `daily`, `means` and `extremes` CTEs."""
    return f"""
SELECT 'daily' AS report, report_date AS period, name AS subject, min_temp, max_temp, avg_temp,
       NULL::TIMESTAMP AS recorded_at
FROM daily JOIN {city_table} c ON c.id = city_id
UNION ALL SELECT 'status', report_month, weather_status, NULL, NULL, avg_temp, NULL FROM means
UNION ALL SELECT 'min', report_month, name, min_temp, NULL, NULL, min_recorded_at
FROM extremes JOIN {city_table} c ON c.id = min_city_id
UNION ALL SELECT 'max', report_month, name, NULL, max_temp, NULL, max_recorded_at
FROM extremes JOIN {city_table} c ON c.id = max_city_id"""


def refreshed_reports_sql(source: str, days_sql: str, city_table: str = "city") -> str:
    """Return the CTEs and SELECT that list the reports after refreshing the days in `days_sql`."""
    months_sql = f"(SELECT date_trunc('month', day) FROM ({days_sql}) touched(day))"
    daily_in_months_sql = (
        f"(FROM daily WHERE date_trunc('month', report_date) IN {months_sql})"
    )
    return f"""
new_daily AS {daily_reports_sql(f"{source} WHERE recorded_at::DATE IN ({days_sql})")},
new_means AS {monthly_means_sql(f"{source} WHERE date_trunc('month', recorded_at) IN {months_sql}")},
daily AS {upsert_sql("daily_report", "new_daily", "report_date, city_id")},
means AS {upsert_sql("monthly_avg_by_status", "new_means", "report_month, weather_status")},
new_extremes AS {monthly_extremes_sql(daily_in_months_sql, city_table)},
extremes AS {upsert_sql("monthly_extremes", "new_extremes", "report_month")}
{report_listing_sql(city_table)}"""


MONTHLY_REPORTS = """monthly AS (
    SELECT report_month, weather_status, avg_temp, cold.name AS min_city, min_temp, min_recorded_at,
           warm.name AS max_city, max_temp, max_recorded_at
    FROM monthly_avg_by_status
    LEFT JOIN monthly_extremes USING (report_month)
    LEFT JOIN city cold ON cold.id = min_city_id
    LEFT JOIN city warm ON warm.id = max_city_id)"""
