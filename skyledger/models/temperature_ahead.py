"""Short-term temperature forecasts based on each city's recent history."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import add_hours, epoch_hours
from skyledger.sources.folders import materialize

# A small ridge penalty keeps the normal equations solvable when a feature is constant.
RIDGE_PENALTY = 1e-3


def build_examples(hourly: DataFrame, hours_ahead: int) -> DataFrame:
    """Build an example for each city-hour that also has a mean temperature `hours_ahead` earlier.

    `signals` holds the features available at the earlier hour: the time of day, and the differences
    between its temperature and the means over several lookback windows. These cover recent hours,
    the last two days, and both ends of the same forecast interval one day earlier.
    """
    if not 1 <= hours_ahead <= 23:
        raise ValueError(f"hours_ahead must be 1 to 23, got {hours_ahead}")
    city_window = Window.partitionBy("city_id").orderBy("hour")
    current_temp = F.col("degrees")
    target_yesterday_offset = hours_ahead - 24
    lookback_ranges = [
        (-2, 0),
        (-7, -5),
        (-23, 0),
        (-47, -24),
        (-25, -23),
        (target_yesterday_offset - 1, target_yesterday_offset + 1),
    ]
    angle = F.col("hour") % 24 * (2 * math.pi / 24)
    features = [F.cos(angle), F.sin(angle)]
    features += [
        F.coalesce(
            F.avg(current_temp).over(city_window.rangeBetween(start, end))
            - current_temp,
            F.lit(0.0),
        )
        for start, end in lookback_ranges
    ]
    target_window = city_window.rangeBetween(hours_ahead, hours_ahead)
    return (
        hourly.withColumns(
            {
                "hour": epoch_hours(F.col("hour_start")),
                "degrees": F.col("avg_temp").cast("double"),
            }
        )
        .select(
            "city_id",
            add_hours(F.col("hour_start"), hours_ahead).alias("hour_start"),
            F.max("avg_temp").over(target_window).alias("actual_temp"),
            F.col("avg_temp").alias("earlier_temp"),
            F.array(features).cast("array<float>").alias("signals"),
        )
        .filter(F.col("actual_temp").isNotNull())
    )


def predict_ahead(hourly: DataFrame, cutoff: date, hours_ahead: int = 6) -> DataFrame:
    """Fit one linear model of temperature change before `cutoff` and predict from `cutoff` onward.

    Without training data, fall back to a persistence forecast (no change in temperature).
    """
    examples = materialize(build_examples(hourly, hours_ahead)).withColumns(
        {
            "features": array_to_vector(F.col("signals")),
            "label": (F.col("actual_temp") - F.col("earlier_temp")).cast("double"),
        }
    )
    before_cutoff = F.to_date("hour_start") < cutoff
    training = examples.filter(before_cutoff)
    holdout = examples.filter(~before_cutoff)
    if training.isEmpty():
        predictions = holdout.withColumn("prediction", F.lit(0.0))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
            .fit(training)
            .transform(holdout)
        )
    predicted_temp = (F.col("earlier_temp") + F.col("prediction")).alias(
        "predicted_temp"
    )
    return predictions.select(
        "city_id", "hour_start", "actual_temp", "earlier_temp", predicted_temp
    )
