"""A classifier that imputes a reading's precipitation status.

All features are low-cardinality integers, so Spark aggregates any number of readings to a count per
combination, and the decision tree is trained with those counts as sample weights.
"""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import nullify_temperature_sentinel
from skyledger.functions.times import epoch_hours
from skyledger.operators.joins import filter_known_cities
from skyledger.sources.folders import materialize

STEPS_PER_HOUR = 6

NUMERIC_FEATURES = ("temperature", "wind", "previous_age")
STATUS_FEATURES = ("previous_label", "country_label")

# Outside the range of every feature, so the tree can split on missing values.
MISSING_SENTINEL = -1000

# Minimum number of training readings per leaf.
MIN_LEAF_READINGS = 20

# Maximum number of classes that Spark's decision trees accept.
MAX_STATUSES = 100


def _discretize_readings(readings: DataFrame, statuses: list[str]) -> DataFrame:
    """Add the `hour` and time `step`, integer measures, and the status as a zero-based `label`."""
    hour = epoch_hours(F.col("recorded_at"))
    minute = F.minute("recorded_at")
    status_position = F.array_position(F.lit(statuses), F.col("weather_status"))
    return readings.withColumns(
        {
            "hour": hour,
            "step": hour * STEPS_PER_HOUR + F.floor(minute * STEPS_PER_HOUR / 60),
            "temperature": nullify_temperature_sentinel().cast("int"),
            "wind": F.col("wind_speed_ms").cast("int"),
            "label": F.nullifzero(status_position) - 1,
        }
    )


def _aggregate_city_steps(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate to one row per city and time step, with its `label` and lag features."""
    steps = readings.groupBy("city_id", "hour", "step").agg(
        F.max("label").alias("label"), F.max("temperature").alias("temperature")
    )
    city_window = Window.partitionBy("city_id").orderBy("step")
    preceding_window = city_window.rowsBetween(Window.unboundedPreceding, -1)
    last_labelled_step = F.max(F.when(F.col("label").isNotNull(), F.col("step"))).over(
        preceding_window
    )
    return filter_known_cities(steps, cities).select(
        "city_id",
        "hour",
        "step",
        "label",
        F.last("label", ignorenulls=True)
        .over(preceding_window)
        .alias("previous_label"),
        F.last("temperature", ignorenulls=True)
        .over(preceding_window)
        .alias("previous_temperature"),
        F.floor(F.log2(F.col("step") - last_labelled_step)).alias("previous_age"),
    )


def _previous_hour_country_labels(steps: DataFrame) -> DataFrame:
    """For each `hour`, return the most frequent label across all cities in the previous hour."""
    return (
        steps.groupBy((F.col("hour") + 1).alias("hour"), "label")
        .agg(F.count("label").alias("steps"))
        .groupBy("hour")
        .agg(F.max_by("label", F.struct("steps", "label")).alias("country_label"))
    )


def with_features(
    readings: DataFrame, cities: DataFrame, statuses: list[str]
) -> DataFrame:
    """Add each reading's features: its measures, and statuses from earlier time steps only."""
    discretized = _discretize_readings(readings, statuses)
    steps = materialize(_aggregate_city_steps(discretized, cities))
    return (
        discretized.join(steps.drop("hour", "label").hint("merge"), ["city_id", "step"])
        # Safe to broadcast: one row per calendar hour, regardless of the number of cities.
        .join(
            F.broadcast(_previous_hour_country_labels(steps)), "hour", "left"
        ).withColumn("temperature", F.coalesce("temperature", "previous_temperature"))
    )


def _assemble_feature_vector(statuses: list[str]) -> Column:
    labels = range(len(statuses))
    features = [F.coalesce(name, F.lit(MISSING_SENTINEL)) for name in NUMERIC_FEATURES]
    features += [
        F.col(name).eqNullSafe(label) for name in STATUS_FEATURES for label in labels
    ]
    return array_to_vector(F.array([feature.cast("double") for feature in features]))


def predict_status(
    readings: DataFrame, cities: DataFrame, cutoff: date, max_depth: int = 8
) -> DataFrame:
    """Predict the status of readings from `cutoff` onward, and of earlier ones with a null status.

    A decision tree is trained on all earlier readings with any non-null status. Raises
    `ValueError` if there are readings to predict but no training data.
    """
    output_columns = "link_id", "city_id", "recorded_at", "weather_status"
    is_training = (F.col("recorded_date") < cutoff) & F.col(
        "weather_status"
    ).isNotNull()
    training_statuses = (
        readings.filter(is_training).select("city_id", "weather_status").distinct()
    )
    training_statuses = (
        filter_known_cities(training_statuses, cities)
        .select("weather_status")
        .distinct()
    )
    statuses = sorted(status for (status,) in training_statuses.take(MAX_STATUSES + 1))
    if (
        not statuses
        and (known_readings := filter_known_cities(readings, cities)).isEmpty()
    ):
        return known_readings.select(
            *output_columns, F.col("weather_status").alias("predicted_status")
        )
    if not 1 <= len(statuses) <= MAX_STATUSES:
        raise ValueError(
            f"the readings before {cutoff} must have 1 to {MAX_STATUSES} statuses"
        )

    examples = with_features(readings, cities, statuses)
    features = _assemble_feature_vector(statuses)
    training_groups = examples.filter(is_training).groupBy(
        *NUMERIC_FEATURES, *STATUS_FEATURES, "label"
    )
    counts = materialize(training_groups.count())
    total_weight = counts.agg(F.sum("count")).first()[0]
    min_leaf_fraction = MIN_LEAF_READINGS / max(total_weight, 3 * MIN_LEAF_READINGS)
    tree = DecisionTreeClassifier(
        maxDepth=max_depth,
        maxBins=64,
        weightCol="count",
        minWeightFractionPerNode=min_leaf_fraction,
    )
    model = tree.setSeed(0).fit(counts.withColumn("features", features))
    predictions = model.transform(
        examples.filter(~is_training).withColumn("features", features)
    )
    status = F.get(F.lit(statuses), F.col("prediction").cast("int"))
    return predictions.select(*output_columns, status.alias("predicted_status"))
