"""Join helpers that prevent skewed keys from stalling a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.sizing import copartition_by_size


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a computed lookup with one row per join key.

    No broadcast hint is used. Adaptive query execution broadcasts `lookup` if its runtime size is
    small, and otherwise splits the skewed partitions of `df`. Splitting requires both inputs to
    come directly from a shuffle, which an aggregate on the join key would prevent; rebalancing
    `lookup` restores that.
    """
    return df.join(
        lookup.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def merge_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames with bounded partition sizes.

    Intended for inputs that grow with the history and have few rows per key.
    """
    left, right = copartition_by_size(left, right, *join_keys)
    # Both sides compress so well that Spark would underestimate their size and broadcast them.
    return left.join(right.hint("merge"), list(join_keys), how)


def find_missing_keys(
    df: DataFrame, known: DataFrame, crowded: bool = True
) -> DataFrame:
    """Return the distinct keys in `df` that are missing from `known`, whose columns form the key.

    Skewed keys (`crowded`) are deduplicated before the anti join, and other keys after it.
    """
    join_keys = known.columns
    if crowded:
        return df.select(join_keys).distinct().join(known, join_keys, "left_anti")
    return merge_join(df.select(join_keys), known, join_keys, "left_anti").distinct()


def filter_known_cities(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Keep the rows whose `city_id` is in the city table."""
    return df.join(cities.select(F.col("id").alias("city_id")), "city_id", "left_semi")


def filter_by_city_membership(
    df: DataFrame, cities: DataFrame, known: bool = True, crowded: bool = False
) -> DataFrame:
    """Keep the rows of known cities, or of unknown cities if `known` is false.

    Intended for inputs about as large as the readings. Once the cities exceed the broadcast
    threshold, Spark would sort the whole input by city. A shuffle hash join avoids that, and each
    task holds only its partition of the city ids in memory. Inputs that may be skewed by city
    (`crowded`) are not repartitioned explicitly, so Spark can still split skewed partitions.
    """
    city_ids = cities.select(F.col("id").alias("city_id"))
    if not crowded:
        df, city_ids = copartition_by_size(df, city_ids, "city_id")
    return df.join(
        city_ids.hint("shuffle_hash"), "city_id", "left_semi" if known else "left_anti"
    )


def with_city_name(
    df: DataFrame, cities: DataFrame, output_col: str = "city_name"
) -> DataFrame:
    """Add the name of each row's city, dropping rows with an unknown city."""
    city_names = cities.select(
        F.col("id").alias("city_id"), F.col("name").alias(output_col)
    )
    return df.join(city_names, "city_id")
