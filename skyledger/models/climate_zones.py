"""Climate zones: cities clustered by relative warmth and daily temperature range."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import to_hundredths
from skyledger.operators.series import filter_complete_days
from skyledger.sources.folders import materialize

FEATURES = ("warmth", "daily_range")
MAX_ITERATIONS = 300


def build_climate_features(daily: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute each city's `warmth` and mean `daily_range`.

    `warmth` is the mean difference from the average temperature of all cities on the same day.
    """
    complete_days = filter_complete_days(daily, cities).select(
        "city_id",
        "report_date",
        to_hundredths(F.col("avg_temp")).alias("mean"),
        to_hundredths(F.col("max_temp") - F.col("min_temp")).alias("range"),
    )
    # Safe to broadcast: one row per calendar day, regardless of the number of cities.
    overall_means = F.broadcast(
        complete_days.groupBy("report_date").agg(F.avg("mean").alias("overall"))
    )
    return (
        complete_days.join(overall_means, "report_date")
        .groupBy("city_id")
        .agg(
            (F.avg(F.col("mean") - F.col("overall")) / 100).alias("warmth"),
            (F.avg("range") / 100).alias("daily_range"),
        )
    )


def assign_zones(
    daily: DataFrame, cities: DataFrame, num_zones: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each city a `zone` by k-means on standardised features, using the lowest-cost run."""
    features = materialize(build_climate_features(daily, cities))
    stats = features.agg(
        F.count("*").alias("cities"),
        *(F.avg(name).alias(f"{name}_mean") for name in FEATURES),
        *(F.stddev_pop(name).alias(f"{name}_spread") for name in FEATURES),
    ).first()
    if stats.cities < 2:
        return features.withColumn("zone", F.lit(0))

    scaled_features = [
        (F.col(name) - stats[f"{name}_mean"]) / (stats[f"{name}_spread"] or 1.0)
        for name in FEATURES
    ]
    points = features.withColumn("features", array_to_vector(F.array(scaled_features)))
    k_means = KMeans(k=num_zones, maxIter=MAX_ITERATIONS, predictionCol="zone")
    models = [k_means.setSeed(seed).fit(points) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
