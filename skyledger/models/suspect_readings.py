"""Anomaly scores for readings, relative to the baseline for their city, hour and season.

The model is a product of three distributions, so the score is a sum of three surprisal terms:

- temperature is normally distributed around the mean for its city, calendar month and hour of day;
- wind speed is skewed, so its square root is modelled the same way;
- status follows the frequencies observed across all cities at similar temperature and wind speed.

A perfectly typical reading scores zero. A single measure with a z-score of 5 contributes 12.5.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.statuses import status_rank
from skyledger.operators.joins import find_missing_keys
from skyledger.operators.sizing import repartition_by_size
from skyledger.schemas import FACT_COLUMNS
from skyledger.sources.folders import materialize

SUSPECT_SCORE_THRESHOLD = 12.5


class MeasureLimits(NamedTuple):
    """A measure's valid range for training, and the lower bound on its standard deviation."""

    lowest: float
    highest: float
    least_spread: float


MEASURES = {
    "temperature": MeasureLimits(-90, 60, 1.0),
    "wind": MeasureLimits(0, 11, 0.2),
}

# Weight of the country-wide prior in each city's baseline, as a number of readings.
PRIOR_READINGS = 10

SEASON_COLUMNS = ["month", "hour"]
CONDITION_COLUMNS = ["temperature_band", "wind_band"]


def _bucketize(value: Column, min_bucket: int, max_bucket: int) -> Column:
    """Floor the value and clamp it to the bucket range; nulls map to `min_bucket - 1`."""
    clamped = F.least(F.greatest(F.floor(value), F.lit(min_bucket)), F.lit(max_bucket))
    return F.when(value.isNotNull(), clamped).otherwise(min_bucket - 1)


def _null_if_out_of_range(measure: str) -> Column:
    limits = MEASURES[measure]
    return F.when(F.col(measure).between(limits.lowest, limits.highest), F.col(measure))


def _materialize_known_city_readings(
    readings: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the readings of known cities, materialized so links and facts are joined only once.

    Unknown cities are usually few, so the anti join needs no shuffle regardless of the city count.
    """
    materialized = materialize(readings.select("link_id", "city_id", *FACT_COLUMNS))
    unknown_city_ids = materialize(
        find_missing_keys(materialized, cities.select(F.col("id").alias("city_id")))
    )
    return materialized.filter(F.col("city_id").isNotNull()).join(
        unknown_city_ids, "city_id", "left_anti"
    )


def _season_columns() -> dict[str, Column]:
    return {"month": F.month("recorded_at"), "hour": F.hour("recorded_at")}


def _with_features(readings: DataFrame) -> DataFrame:
    wind = F.col("wind_speed_ms").cast("double")
    return readings.withColumns(
        {
            **_season_columns(),
            "temperature": F.col("temperature_celsius").cast("double"),
            "wind": F.signum(wind) * F.sqrt(F.abs(wind)),
            "status": status_rank(F.col("weather_status")),
        }
    ).withColumns(
        {
            "temperature_band": _bucketize(
                _null_if_out_of_range("temperature") / 2, -5, 10
            ),
            "wind_band": _bucketize(_null_if_out_of_range("wind"), 0, 4),
        }
    )


def _with_seasonal_baselines(readings: DataFrame) -> DataFrame:
    """Add features, plus `<measure>_mean` and `<measure>_spread` per city, month and hour.

    Baselines with few readings shrink towards the country-wide prior, so that an outlier cannot
    define its own baseline.
    """
    # Summing a measure's powers 0, 1 and 2 gives its count, sum and sum of squares.
    power_sums = {
        f"{measure}_{power}": F.sum(
            F.zeroifnull(F.pow(_null_if_out_of_range(measure), power))
        )
        for measure in MEASURES
        for power in range(3)
    }
    country_aggs = (total.alias(f"all_{name}") for name, total in power_sums.items())
    # Safe to broadcast: at most 12 months x 24 hours.
    country_stats = F.broadcast(
        _with_features(readings).groupBy(SEASON_COLUMNS).agg(*country_aggs)
    )
    # Derive features after repartitioning, so the single shuffle carries only the stored columns.
    features = _with_features(
        repartition_by_size(readings, "city_id", *_season_columns().values())
    )
    city_season_window = Window.partitionBy("city_id", *SEASON_COLUMNS)
    with_city_stats = features.withColumns(
        {name: total.over(city_season_window) for name, total in power_sums.items()}
    )

    def smoothed_moment(measure: str, power: int) -> Column:
        prior = F.try_divide(f"all_{measure}_{power}", f"all_{measure}_0")
        total = F.col(f"{measure}_{power}") + PRIOR_READINGS * prior
        return total / (F.col(f"{measure}_0") + PRIOR_READINGS)

    baseline_columns = []
    for measure, limits in MEASURES.items():
        mean = smoothed_moment(measure, 1)
        variance = F.greatest(
            smoothed_moment(measure, 2) - mean * mean, F.lit(limits.least_spread**2)
        )
        baseline_columns += [
            mean.alias(f"{measure}_mean"),
            F.sqrt(variance).alias(f"{measure}_spread"),
        ]
    return with_city_stats.join(country_stats, SEASON_COLUMNS).select(
        "*", *baseline_columns
    )


def _compute_status_surprisal(features: DataFrame) -> DataFrame:
    """Compute each status's surprisal, `log(max count / count)`, per temperature and wind band."""
    with_status = features.filter(F.col("weather_status").isNotNull())
    max_count = F.max("count").over(Window.partitionBy(CONDITION_COLUMNS))
    surprisal = F.log(max_count / F.col("count")).alias("status_surprise")
    counts = with_status.groupBy(*CONDITION_COLUMNS, "status").count()
    return counts.select(*CONDITION_COLUMNS, "status", surprisal)


def score_readings(
    readings: DataFrame, cities: DataFrame, threshold: float = SUSPECT_SCORE_THRESHOLD
) -> DataFrame:
    """Return each reading of a known city with its z-scores, anomaly `score` and `suspect` flag.

    A null measure or status adds nothing to the score. The sentinel temperature is scored like
    any other value but is excluded from training.
    """
    known_readings = _materialize_known_city_readings(readings, cities)
    z_scores = {
        f"{name}_z": (F.col(name) - F.col(f"{name}_mean")) / F.col(f"{name}_spread")
        for name in MEASURES
    }
    score = F.zeroifnull("status_surprise")
    for name in z_scores:
        score += F.zeroifnull(F.col(name) * F.col(name) / 2)
    # Safe to broadcast: at most 17 temperature bands x 6 wind bands x 8 status categories.
    status_surprisal = F.broadcast(
        _compute_status_surprisal(_with_features(known_readings))
    )
    return (
        _with_seasonal_baselines(known_readings)
        .join(status_surprisal, [*CONDITION_COLUMNS, "status"], "left")
        .withColumns(z_scores)
        .select(
            "link_id",
            "city_id",
            "recorded_at",
            "temperature_celsius",
            "wind_speed_ms",
            "weather_status",
            F.col("temperature_mean").alias("normal_temp"),
            *z_scores,
            "status_surprise",
            score.alias("score"),
            (score >= threshold).alias("suspect"),
        )
    )
