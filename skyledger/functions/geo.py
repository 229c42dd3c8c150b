"""Geospatial expressions for map bounds, grid cells and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.domain import (
    CELLS_PER_DEGREE,
    EARTH_RADIUS_M,
    MAP_EAST,
    MAP_NORTH,
    MAP_SOUTH,
    MAP_WEST,
)


def is_within_map_bounds() -> Column:
    """Return whether a row's `latitude` and `longitude` are within the map bounds."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return latitude.between(MAP_SOUTH, MAP_NORTH) & longitude.between(
        MAP_WEST, MAP_EAST
    )


def is_outside_map_bounds() -> Column:
    """Return whether a row has both coordinates and is outside the map bounds."""
    return (
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~is_within_map_bounds()
    )


def grid_cell() -> list[Column]:
    """Compute `cell_row` and `cell_col` from a row's coordinates using exact decimal arithmetic."""
    return [
        F.floor((F.col("latitude") - MAP_SOUTH) * CELLS_PER_DEGREE)
        .cast("int")
        .alias("cell_row"),
        F.floor((F.col("longitude") - MAP_WEST) * CELLS_PER_DEGREE)
        .cast("int")
        .alias("cell_col"),
    ]


def geo_point() -> Column:
    """Return a row's `latitude` and `longitude` as a struct of doubles."""
    return F.struct(
        *(F.col(name).cast("double").alias(name) for name in ("latitude", "longitude"))
    )


def distance_m(origin: Column, destination: Column) -> Column:
    """Return the great-circle distance in whole metres, or null if any coordinate is null."""

    def haversine(field: str) -> Column:
        return F.pow(F.sin(F.radians(destination[field] - origin[field]) / 2), 2)

    cos_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    hav_angle = haversine("latitude") + cos_product * haversine("longitude")
    # Rounding can push the haversine just outside [0, 1] for antipodes and invalid latitudes.
    central_angle = 2 * F.atan2(F.sqrt(F.abs(hav_angle)), F.sqrt(F.abs(1 - hav_angle)))
    return F.floor(central_angle * EARTH_RADIUS_M + 0.5)


def z_order(x: Column, y: Column) -> Column:
    """Interleave the bits of two integers from 0 to 2**31, so nearby points sort together."""

    def spread_bits(value: Column) -> Column:
        return F.conv(F.bin(value), 4, 10).cast("bigint")

    return 2 * spread_bits(x) + spread_bits(y)
