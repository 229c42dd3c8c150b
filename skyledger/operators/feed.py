"""Data quality and latency metrics for the message feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.domain import MISSING_TEMPERATURE_SENTINEL
from skyledger.functions.times import seconds_between

# Accuracy for percentile_approx: the relative rank error is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 10_000
LAG_QUANTILES = {"p50_lag": 0.5, "p99_lag": 0.99, "p999_lag": 0.999}


def compute_daily_quality(validated: DataFrame) -> DataFrame:
    """Count accepted, rejected (by reason) and incomplete messages by publisher and arrival day."""
    reason = F.col("reject_reason")
    temperature = F.col("temperature_celsius")
    is_accepted = reason.isNull()
    conditions = {
        "accepted": is_accepted,
        "bad_json": reason == "bad_json",
        "bad_city": reason.isin("no_city", "city_too_long"),
        "bad_status": reason == "bad_status",
        "overflow": reason == "overflow",
        "time_imputed": is_accepted & F.col("time_imputed"),
        "no_temperature": is_accepted & temperature.isNull(),
        "stand_in_temperature": temperature == MISSING_TEMPERATURE_SENTINEL,
    }
    return validated.groupBy(
        "publisher_id", F.to_date("arrived_at").alias("arrival_date")
    ).agg(
        F.count("*").alias("messages"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def compute_arrival_lag(parsed: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of the arrival lag per day, in seconds.

    Messages with an imputed timestamp are excluded.
    """
    lag = seconds_between(F.col("recorded_at"), F.col("arrived_at"))
    quantiles = F.percentile_approx("lag", list(LAG_QUANTILES.values()), LAG_ACCURACY)
    return (
        parsed.filter(~F.col("time_imputed"))
        .withColumn("lag", lag)
        .groupBy(F.to_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("messages"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
            F.max("lag").alias("max_lag"),
        )
    )
