"""Map layers on a grid of quarter-degree cells."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.domain import GRID_COLUMNS, GRID_ROWS, KELVIN_AT_ZERO_CELSIUS
from skyledger.functions.geo import grid_cell, is_within_map_bounds
from skyledger.functions.numbers import (
    merge_partial_means,
    partial_mean_aggregates,
    nullify_temperature_sentinel,
)
from skyledger.functions.times import hour_start
from skyledger.operators.hourly import filter_valid_temperatures
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

LAYER_SCHEMA = (
    "map_date date, cell_row int, cell_col int, observed boolean, temp_kelvin double"
)


def _city_cells(cities: DataFrame) -> DataFrame:
    return cities.select(F.col("id").alias("city_id"), *grid_cell())


def compute_hourly_grid(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute city and reading counts, mean valid temperature and max wind by cell and UTC hour."""
    hour = hour_start(F.col("recorded_at")).alias("hour_start")
    city_hours = readings.groupBy("city_id", hour).agg(
        F.count("*").alias("readings"),
        F.max("wind_speed_ms").alias("max_wind"),
        *partial_mean_aggregates(nullify_temperature_sentinel(), "temp"),
    )
    return (
        city_hours.join(_city_cells(cities.where(is_within_map_bounds())), "city_id")
        .groupBy("hour_start", "cell_row", "cell_col")
        .agg(
            F.count("*").alias("cities"),
            F.sum("readings").alias("readings"),
            merge_partial_means("temp").alias("avg_temp"),
            F.max("max_wind").alias("max_wind"),
        )
    )


def _line_laplacian(length: int) -> np.ndarray:
    adjacency = np.eye(length, k=1) + np.eye(length, k=-1)
    return np.diag(adjacency.sum(axis=1)) - adjacency


def _interpolate_layer(cells: pd.DataFrame) -> pd.DataFrame:
    """Fill one day's grid by Laplace interpolation: each missing cell is its neighbours' mean."""
    laplacian = np.kron(_line_laplacian(GRID_ROWS), np.eye(GRID_COLUMNS))
    laplacian += np.kron(np.eye(GRID_ROWS), _line_laplacian(GRID_COLUMNS))
    kelvin = np.full(GRID_ROWS * GRID_COLUMNS, np.nan)
    kelvin[cells["cell_row"] * GRID_COLUMNS + cells["cell_col"]] = cells["temp_kelvin"]
    missing = np.isnan(kelvin)
    boundary_term = laplacian[np.ix_(missing, ~missing)] @ kelvin[~missing]
    kelvin[missing] = np.linalg.solve(
        laplacian[np.ix_(missing, missing)], -boundary_term
    )
    rows, columns = np.divmod(np.arange(kelvin.size), GRID_COLUMNS)
    return pd.DataFrame(
        {
            "map_date": cells["map_date"].iloc[0],
            "cell_row": rows,
            "cell_col": columns,
            "observed": ~missing,
            "temp_kelvin": kelvin,
        }
    )


def interpolate_temperature_map(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Build one mean temperature layer per UTC day, interpolating unobserved cells.

    Spark reduces a day's readings to at most 420 observed cells; only those reach the solver.
    The last grid column extends slightly beyond the map bounds, and cities there are included.
    """
    city_days = (
        filter_valid_temperatures(readings)
        .groupBy("city_id", F.col("recorded_date").alias("map_date"))
        .agg(*partial_mean_aggregates(F.col("temperature_celsius"), "temp"))
    )
    celsius = F.sum("temp_total") / F.sum("temp_count") / 100
    row, column = F.col("cell_row"), F.col("cell_col")
    in_grid = row.between(0, GRID_ROWS - 1) & column.between(0, GRID_COLUMNS - 1)
    return (
        city_days.join(_city_cells(cities).where(in_grid), "city_id")
        .groupBy("map_date", "cell_row", "cell_col")
        .agg((celsius + KELVIN_AT_ZERO_CELSIUS).alias("temp_kelvin"))
        .groupBy("map_date")
        .applyInPandas(_interpolate_layer, LAYER_SCHEMA)
    )
