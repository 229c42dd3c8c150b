"""Exact k-nearest-neighbour search over cities, and the weather analyses built on it.

The search avoids an all-pairs comparison, even when cities are densely clustered:

1. Group cities with identical coordinates into a site. Only its lowest ids can be neighbours.
2. Use adjacent sites on a Z-order curve to get an upper bound on each site's search radius.
3. Search that radius on a grid with a similar cell size, so dense areas use fine grids and sparse
   areas use coarse ones.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.domain import EARTH_RADIUS_M, MAP_NORTH, MAP_SOUTH, MAP_WEST
from skyledger.functions.geo import distance_m, is_within_map_bounds, geo_point, z_order
from skyledger.functions.times import add_hours
from skyledger.operators.components import connected_components
from skyledger.operators.hourly import (
    compute_hourly_temperatures,
    filter_valid_temperatures,
)
from skyledger.operators.joins import filter_known_cities, lookup_join
from skyledger.operators.local_days import collect_hourly_values
from skyledger.sources.folders import materialize

NEIGHBOUR_COUNT = 5

# Planar projection in which the offset along either axis never exceeds the true distance. Longitude
# is scaled at the map's northern edge, less a margin for great-circle curvature. One unit roughly
# matches the precision of the stored coordinates.
UNITS_PER_METRE = 16
UNITS_PER_DEGREE_NORTH = math.radians(EARTH_RADIUS_M) * UNITS_PER_METRE
UNITS_PER_DEGREE_EAST = (
    0.99 * UNITS_PER_DEGREE_NORTH * math.cos(math.radians(MAP_NORTH))
)

# Fallback radius for sites with too few adjacent sites. It exceeds the map's diagonal.
MAX_SEARCH_RADIUS_M = 1_000_000


def _group_into_sites(city_locations: DataFrame, count: int) -> DataFrame:
    """Return one row per location with its lowest `ids`, a `site` id and projected `x` and `y`."""
    rank = F.row_number().over(
        Window.partitionBy("latitude", "longitude").orderBy("id")
    )
    latitude, longitude = (
        F.col(name).cast("double") for name in ("latitude", "longitude")
    )
    return (
        city_locations.withColumn("rank", rank)
        .filter(F.col("rank") <= count + 1)
        .groupBy("latitude", "longitude")
        .agg(F.min("id").alias("site"), F.collect_list("id").alias("ids"))
        .withColumns(
            {
                "spot": geo_point(),
                "x": F.floor((longitude - float(MAP_WEST)) * UNITS_PER_DEGREE_EAST),
                "y": F.floor((latitude - float(MAP_SOUTH)) * UNITS_PER_DEGREE_NORTH),
            }
        )
    )


def _with_search_radius(sites: DataFrame, count: int) -> DataFrame:
    """Add `farthest_m`, a distance covering `count` other sites, and the grid search parameters.

    `radius` is that distance in projected units, padded for rounding in distances and positions.
    `level` selects the grid whose cells are `2 ** level` units wide.
    """
    z_window = (
        Window.partitionBy("stretch").orderBy("z", "site").rowsBetween(-count, count)
    )
    distances = F.transform("beside", lambda point: distance_m(F.col("spot"), point))
    max_distance = F.coalesce(
        F.get(F.sort_array(distances), count), F.lit(MAX_SEARCH_RADIUS_M)
    )
    return (
        sites.withColumn("z", z_order(F.col("x"), F.col("y")))
        .repartitionByRange("z")
        .withColumn("stretch", F.spark_partition_id())
        .withColumn("beside", F.collect_list("spot").over(z_window))
        .select(*sites.columns, max_distance.alias("farthest_m"))
        .withColumn("radius", F.ceil((F.col("farthest_m") + 0.5) * UNITS_PER_METRE) + 1)
        .withColumn("level", F.ceil(F.log2("radius")).cast("int"))
    )


def _find_cities_within_radius(sites: DataFrame) -> DataFrame:
    """Return `neighbour_id` and `distance_m` for the candidate cities in each site's radius."""

    def cell_index(coordinate: Column) -> Column:
        return F.call_function("shiftright", coordinate, F.col("level"))

    def explode_search_cells(axis: str) -> Column:
        position, radius = F.col(axis), F.col("radius")
        return F.explode(
            F.sequence(cell_index(position - radius), cell_index(position + radius))
        )

    # Safe to collect: about twenty levels at most, one per power of two up to the map size.
    levels = [row.level for row in sites.select("level").distinct().collect()]
    search_cells = (
        sites.drop("ids")
        .withColumn("cell_x", explode_search_cells("x"))
        .withColumn("cell_y", explode_search_cells("y"))
    )
    targets = sites.withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    ).select(
        "level",
        cell_index(F.col("x")).alias("cell_x"),
        cell_index(F.col("y")).alias("cell_y"),
        F.col("spot").alias("target"),
        "ids",
    )
    return (
        targets.join(search_cells.hint("merge"), ["level", "cell_x", "cell_y"])
        .withColumn("distance_m", distance_m(F.col("spot"), F.col("target")))
        .filter(F.col("distance_m") <= F.col("farthest_m"))
        .select(
            "latitude",
            "longitude",
            "distance_m",
            F.explode("ids").alias("neighbour_id"),
        )
    )


def find_nearest_cities(cities: DataFrame, count: int = NEIGHBOUR_COUNT) -> DataFrame:
    """Return the `count` nearest neighbours of each city on the map. Ties go to the lower id."""
    city_locations = cities.filter(is_within_map_bounds()).select(
        "id", "latitude", "longitude"
    )
    sites = materialize(
        _with_search_radius(_group_into_sites(city_locations, count), count)
    )
    rank_window = Window.partitionBy("latitude", "longitude").orderBy(
        "distance_m", "neighbour_id"
    )
    candidates = (
        _find_cities_within_radius(sites)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= count + 1)
        .groupBy("latitude", "longitude")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "neighbour_id"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.filter(
        "nearest", lambda candidate: candidate["neighbour_id"] != F.col("id")
    )
    return (
        lookup_join(city_locations, candidates, ["latitude", "longitude"])
        .select(
            "id", F.posexplode(F.slice(neighbours, 1, count)).alias("index", "other")
        )
        .select(
            F.col("id").alias("city_id"),
            (F.col("index") + 1).alias("place"),
            "other.neighbour_id",
            "other.distance_m",
        )
    )


def find_neighbour_outliers(
    readings: DataFrame,
    cities: DataFrame,
    max_deviation: int = 5,
    min_neighbours: int = 3,
) -> DataFrame:
    """Find hourly city means that differ from the neighbours' median by over `max_deviation`.

    Hourly means are packed into one array per day before the join to shuffle far fewer rows.
    """
    hour = F.col("hour_start")
    city_days = (
        compute_hourly_temperatures(readings, cities)
        .groupBy("city_id", F.to_date(hour).alias("day"))
        .agg(collect_hourly_values(F.hour(hour), F.col("avg_temp")).alias("own"))
    )
    pairs = city_days.join(
        find_nearest_cities(cities).select("city_id", "neighbour_id"), "city_id"
    )
    neighbour_means = F.transform("around", lambda means: F.get(means, F.col("hour")))
    size = F.size("others")
    median_low, median_high = (
        F.get("others", F.shiftright(index, 1)) for index in (size - 1, size)
    )
    return (
        lookup_join(
            pairs,
            city_days.toDF("neighbour_id", "day", "theirs"),
            ["neighbour_id", "day"],
        )
        .groupBy("city_id", "day")
        .agg(F.first("own").alias("own"), F.collect_list("theirs").alias("around"))
        .select(
            "city_id", "day", "around", F.posexplode("own").alias("hour", "avg_temp")
        )
        .withColumn(
            "others", F.explode(F.array(F.sort_array(F.array_compact(neighbour_means))))
        )
        .select(
            "city_id",
            add_hours(F.col("day").cast("timestamp_ntz"), F.col("hour")).alias(
                "hour_start"
            ),
            "avg_temp",
            size.alias("neighbours"),
            ((median_low + median_high) * Decimal("0.5"))
            .cast("decimal(6,3)")
            .alias("neighbour_median"),
        )
        .withColumn("deviation", F.col("avg_temp") - F.col("neighbour_median"))
        .filter(
            (F.col("neighbours") >= min_neighbours)
            & (F.abs("deviation") > max_deviation)
        )
    )


def frost_regions(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Find connected components of neighbouring frost cities per UTC day, labelled by lowest id."""
    temperature = F.col("temperature_celsius")
    frost_days = (
        filter_valid_temperatures(readings)
        .filter(temperature < 0)
        .groupBy("city_id", F.col("recorded_date").alias("frost_date"))
        .agg(F.min(temperature).alias("lowest_temp"))
    )
    nodes = materialize(
        filter_known_cities(frost_days, cities.filter(is_within_map_bounds()))
    )
    frost_neighbours = nodes.select(
        "frost_date", F.col("city_id").alias("neighbour_id")
    )
    edges = (
        nodes.join(find_nearest_cities(cities), "city_id")
        .join(frost_neighbours, ["frost_date", "neighbour_id"], "left_semi")
        .withColumnsRenamed({"city_id": "source", "neighbour_id": "target"})
    )
    components = connected_components(edges, ["frost_date"]).withColumnRenamed(
        "node", "city_id"
    )
    return (
        nodes.join(components, ["frost_date", "city_id"], "left")
        .groupBy("frost_date", F.coalesce("component", "city_id").alias("component"))
        .agg(
            F.min("city_id").alias("region_id"),
            F.count("*").alias("cities"),
            F.min("lowest_temp").alias("lowest_temp"),
        )
        .drop("component")
    )
