"""Queries that fit a model to the stored history and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.models.climate_zones import assign_zones
from skyledger.models.daily_cycle import fit_daily_cycles
from skyledger.models.suspect_readings import score_readings
from skyledger.models.temperature_ahead import predict_ahead
from skyledger.models.weather_status import predict_status
from skyledger.operators.hourly import compute_hourly_temperatures
from skyledger.plans import sql_fragments as sql
from skyledger.sources.warehouse import open_history

TRAINING_CUTOFF = date(2024, 11, 7)


def city_temperature_model(
    spark: SparkSession, folder: str, origin: date = date(2024, 10, 1)
) -> DataFrame:
    """Fit each city's baseline temperature at `origin`, its trend and its daily cycle."""
    history = open_history(spark, folder)
    return fit_daily_cycles(
        compute_hourly_temperatures(history.readings(), history.cities()), origin
    )


REAL_TEMPERATURES_SQL = f"""WITH {sql.READINGS}
SELECT city_id, hour_start, list(real_temp)
FROM readings WHERE real_temp IS NOT NULL GROUP BY ALL"""


def predict_temperature_ahead(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on the hours before `cutoff` and predict the rest with a six-hour horizon."""
    history = open_history(spark, folder)
    return predict_ahead(
        compute_hourly_temperatures(history.readings(), history.cities()), cutoff
    )


HOURS_TO_PREDICT_SQL = f"""WITH {sql.HOURLY_MEANS}
SELECT a.city_id, a.hour_start, a.avg_temp AS actual_temp, b.avg_temp AS earlier_temp
FROM hourly a JOIN hourly b ON a.city_id = b.city_id AND a.hour_start = b.hour_start + to_hours(6)
WHERE a.hour_start >= DATE '{TRAINING_CUTOFF}'"""


def predict_weather_status(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the status of readings from `cutoff` onwards and of earlier unlabelled readings."""
    history = open_history(spark, folder)
    return predict_status(history.readings(), history.cities(), cutoff)


READINGS_TO_PREDICT_SQL = f"""WITH {sql.READINGS}
SELECT link_id, city_id, recorded_at, weather_status FROM readings
WHERE recorded_at >= DATE '{TRAINING_CUTOFF}' OR weather_status IS NULL"""

TRAINING_STATUSES_SQL = f"""WITH {sql.READINGS}
SELECT mode(weather_status) AS commonest, list(DISTINCT weather_status) AS seen FROM readings
WHERE recorded_at < DATE '{TRAINING_CUTOFF}' AND weather_status IS NOT NULL"""


def climate_zones(spark: SparkSession, folder: str, zones: int = 4) -> DataFrame:
    """Cluster cities by relative warmth and daily temperature range."""
    history = open_history(spark, folder)
    return assign_zones(history.table("daily_report"), history.cities(), zones)


CLIMATE_FEATURES_SQL = """WITH used AS (
    SELECT *, avg(avg_temp) OVER (PARTITION BY report_date) AS overall
    FROM daily_report SEMI JOIN city ON id = city_id
    WHERE min_temp <> -273 AND max_temp IS NOT NULL AND avg_temp IS NOT NULL)
SELECT city_id, avg(avg_temp - overall) AS warmth, avg(max_temp - min_temp) AS daily_range
FROM used GROUP BY ALL"""


def score_suspect_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Score each reading by its deviation from the baseline for its city, hour and season."""
    history = open_history(spark, folder)
    return score_readings(history.readings(), history.cities())
