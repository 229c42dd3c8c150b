"""The city dimension: registering new cities and detecting coordinate conflicts and duplicates."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.domain import DEFAULT_COUNTRY
from skyledger.functions.geo import distance_m, is_within_map_bounds, geo_point
from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup_join
from skyledger.sources.folders import materialize


def get_first_city_occurrences(
    accepted: DataFrame, order_column: str = "seq"
) -> DataFrame:
    """Return each city name's message count, and its first message's `position` and coordinates."""
    return accepted.groupBy(F.col("city").alias("name")).agg(
        F.count("*").alias("messages"),
        F.min(order_column).alias("position"),
        F.min_by("latitude", order_column).alias("latitude"),
        F.min_by("longitude", order_column).alias("longitude"),
    )


def find_new_cities(
    occurrences: DataFrame, cities: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return the occurrences with no exact name match in `cities`, adding a `country` column."""
    new_cities = occurrences.join(cities.select("name"), "name", "left_anti")
    return new_cities.withColumn("country", F.lit(country))


def with_city_id(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Resolve `city` to `city_id`, dropping unmatched rows. Duplicate names use the lowest id."""
    city_ids = cities.groupBy(F.col("name").alias("city")).agg(
        F.min("id").alias("city_id")
    )
    return lookup_join(df, city_ids, "city")


def find_coordinate_conflicts(
    accepted: DataFrame, cities: DataFrame, max_distance_m: int = 1000
) -> DataFrame:
    """Find reported coordinates more than `max_distance_m` from the city's stored coordinates.

    A city keeps its first coordinates and is keyed by name alone, so incorrect initial coordinates,
    or two places sharing a name, would otherwise go undetected. `distance_m` is null if the stored
    city is missing a coordinate.
    """
    reported_locations = (
        accepted.dropna(subset=["latitude", "longitude"])
        .groupBy("city", "latitude", "longitude")
        .agg(
            F.count("*").alias("messages"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )
    stored_locations = cities.select("id", "name", geo_point()).toDF(
        "city_id", "city", "stored"
    )
    distance = F.col("distance_m")
    return (
        reported_locations.join(stored_locations, "city")
        .withColumn("distance_m", distance_m(F.col("stored"), geo_point()))
        .where(distance.isNull() | (distance > max_distance_m))
        .select("city_id", *reported_locations.columns, distance)
    )


def _normalise_name(name: Column) -> Column:
    """Normalise to Unicode NFC, trim and lowercase. Uses a UDF as Spark has no NFC function."""

    @F.pandas_udf("string")
    def to_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.lower(F.trim(to_nfc(name)))


def group_city_aliases(cities: DataFrame) -> DataFrame:
    """Group cities that share a normalised name or in-bounds coordinates, directly or transitively.

    Names and coordinates are the nodes of a graph in which each city is an edge, which avoids
    pairwise comparisons however many cities share a node. The lowest id in a group is canonical.
    """
    edges = materialize(
        cities.select(
            F.col("id").alias("city_id"),
            "name",
            F.concat(F.lit("name "), _normalise_name(F.col("name"))).alias("source"),
            F.when(
                is_within_map_bounds(),
                F.concat_ws(" ", F.lit("spot"), "latitude", "longitude"),
            ).alias("target"),
        )
    )
    components = connected_components(edges.where(F.col("target").isNotNull()))
    members = lookup_join(
        edges, components.withColumnRenamed("node", "source"), "source", "left"
    ).select("city_id", "name", F.coalesce("component", "source").alias("component"))
    groups = members.groupBy("component").agg(
        F.min("city_id").alias("canonical_id"),
        F.min_by("name", "city_id").alias("canonical_name"),
        F.count("*").alias("group_size"),
    )
    return lookup_join(members, groups, "component").drop("component")
