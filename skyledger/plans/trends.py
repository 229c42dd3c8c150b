"""Queries for weather time series and monthly aggregates."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import series, summaries
from skyledger.operators.hourly import compute_hourly_temperatures
from skyledger.plans import sql_fragments as sql
from skyledger.sources.warehouse import open_history


def interpolate_missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Build a regular hourly temperature series per city, interpolating gaps of up to six hours."""
    history = open_history(spark, folder)
    return series.interpolate_hours(
        compute_hourly_temperatures(history.readings(), history.cities())
    )


INTERPOLATE_MISSING_HOURS_SQL = f"""WITH {sql.HOURLY_MEANS},
grid AS (
    SELECT city_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS h
    FROM hourly GROUP BY city_id),
framed AS (
    SELECT g.city_id, h, a.avg_temp AS earlier, b.avg_temp AS later,
           date_diff('hour', a.hour_start, h) AS behind, date_diff('hour', h, b.hour_start) AS ahead
    FROM grid g
    ASOF JOIN hourly a ON a.city_id = g.city_id AND a.hour_start <= h
    ASOF JOIN hourly b ON b.city_id = g.city_id AND b.hour_start >= h)
SELECT city_id, h AS hour_start,
       CASE WHEN behind = 0 THEN earlier WHEN behind + ahead <= 7
            THEN {sql.rounded_ratio("earlier * ahead + later * behind", "behind + ahead")}
       END AS temperature,
       CASE WHEN behind = 0 THEN 'observed' WHEN behind + ahead <= 7 THEN 'interpolated'
            ELSE 'missing' END AS source
FROM framed"""


def rolling_temperature_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each city's daily mean to its previous 30 days and flag new highs and lows."""
    history = open_history(spark, folder)
    return series.compute_rolling_anomaly(
        history.table("daily_report"), history.cities()
    )


ROLLING_TEMPERATURE_ANOMALY_SQL = f"""WITH used AS (
    SELECT * FROM daily_report
    WHERE min_temp <> -273 AND max_temp IS NOT NULL AND avg_temp IS NOT NULL
      AND city_id IN (SELECT id FROM city))
SELECT d.city_id, d.report_date, d.avg_temp, count(b.avg_temp)::INT AS baseline_days,
       {sql.mean("b.avg_temp")} AS baseline_temp,
       (d.avg_temp - baseline_temp)::DECIMAL(6,2) AS anomaly,
       bool_and(d.max_temp > b.max_temp) AS new_high, bool_and(d.min_temp < b.min_temp) AS new_low
FROM used d
LEFT JOIN used b ON b.city_id = d.city_id AND d.report_date - b.report_date BETWEEN 1 AND 30
GROUP BY 1, 2, 3"""


def frost_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive frost days for each city."""
    history = open_history(spark, folder)
    return series.find_frost_spells(history.table("daily_report"), history.cities())


FROST_SPELLS_SQL = """WITH frost AS (
    SELECT *, report_date - 1 IS DISTINCT FROM
              lag(report_date) OVER (PARTITION BY city_id ORDER BY report_date) AS opens
    FROM daily_report WHERE min_temp < 0 AND min_temp <> -273 AND city_id IN (SELECT id FROM city)),
dated AS (
    SELECT *, max(report_date) FILTER (opens) OVER (PARTITION BY city_id ORDER BY report_date)
              AS start_date
    FROM frost)
SELECT city_id, start_date, max(report_date) AS end_date, count(*)::INT AS day_count,
       min(min_temp) AS lowest_temp
FROM dated GROUP BY ALL"""


def status_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each city's consecutive readings with the same precipitation status into episodes."""
    history = open_history(spark, folder)
    return series.status_episodes(history.readings(), history.cities())


STATUS_EPISODES_SQL = f"""WITH {sql.READINGS},
marked AS (
    SELECT *, row_number() OVER in_order AS place,
           coalesce(weather_status <> lag(weather_status) OVER in_order
                    OR recorded_at > lag(recorded_at) OVER in_order + INTERVAL 3 HOUR,
                    true) AS opens
    FROM readings WHERE weather_status IS NOT NULL
    WINDOW in_order AS (PARTITION BY city_id ORDER BY recorded_at, weather_data_id, link_id)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city_id ORDER BY place) AS episode
    FROM marked)
SELECT city_id, episode, weather_status, min(recorded_at) AS started_at,
       max(recorded_at) AS ended_at, count(*) AS readings, max(wind_speed_ms) AS max_wind,
       lead(weather_status) OVER (PARTITION BY city_id ORDER BY episode) AS next_status
FROM numbered GROUP BY city_id, episode, weather_status"""


def temperature_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a temperature cube over month, city and status, with all subtotals for drill-down."""
    history = open_history(spark, folder)
    return summaries.build_temperature_cube(history.readings(), history.cities())


TEMPERATURE_CUBE_SQL = f"""WITH {sql.READINGS}
SELECT grouping(report_month, city_id, weather_status)::INT AS rolled_up, report_month, city_id,
       weather_status, count(*) AS readings, min(temperature_celsius) AS min_temp,
       max(temperature_celsius) AS max_temp, {sql.mean("temperature_celsius")} AS avg_temp
FROM readings GROUP BY CUBE (report_month, city_id, weather_status) HAVING count(*) > 0"""


def monthly_city_ranking(
    spark: SparkSession, folder: str, places: int = 10
) -> DataFrame:
    """Rank each month's warmest, coldest and windiest cities, keeping the top `places` of each."""
    history = open_history(spark, folder)
    return summaries.rank_cities(history.readings(), history.cities(), places)


MONTHLY_CITY_RANKING_SQL = f"""WITH {sql.READINGS},
means AS (
    SELECT report_month, city_id, city, {sql.mean("real_temp")} AS temperature,
           {sql.mean("wind_speed_ms")} AS wind
    FROM readings GROUP BY ALL),
entries AS (
    SELECT *, 'warmest' AS board, temperature AS score, -temperature AS standing FROM means
    UNION ALL SELECT *, 'coldest', temperature, temperature FROM means
    UNION ALL SELECT *, 'windiest', wind, -wind FROM means)
SELECT report_month, board,
       row_number() OVER (PARTITION BY report_month, board ORDER BY standing, city, city_id)::INT
       AS place,
       city_id, city AS city_name, score
FROM entries WHERE score IS NOT NULL QUALIFY place <= 10"""


def approx_cities_per_status(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct city count for each precipitation status, per day and per month."""
    history = open_history(spark, folder)
    return summaries.estimate_cities_per_status(history.readings(), history.cities())


EXACT_CITIES_PER_STATUS_SQL = f"""WITH {sql.READINGS}
SELECT grain, period, weather_status, count(*) AS readings, count(DISTINCT city_id) AS cities
FROM (SELECT *, unnest(['day', 'month']) AS grain, unnest([recorded_date, report_month]) AS period
      FROM readings)
WHERE weather_status IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""


def approx_weather_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate temperature quantiles and upper-tail wind speed per city and month."""
    history = open_history(spark, folder)
    return summaries.estimate_weather_quantiles(history.readings(), history.cities())


ALL_MONTHLY_MEASURES_SQL = f"""WITH {sql.READINGS}
SELECT city_id, report_month, count(real_temp) AS temp_count, count(wind_speed_ms) AS wind_count,
       list(real_temp) AS temperatures, list(wind_speed_ms) AS winds
FROM readings GROUP BY 1, 2 ORDER BY 1, 2"""
