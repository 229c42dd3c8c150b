"""Tests comparing nearest neighbours, connected components and map layers with brute force."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from skyledger.domain import GRID_COLUMNS, GRID_ROWS
from skyledger.operators.components import connected_components
from skyledger.plans import places
from tests.builders import make_df
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql


def scattered(rng, count, latitude, longitude, max_offset):
    return [
        (
            latitude + rng.uniform(-max_offset, max_offset),
            longitude + rng.uniform(-max_offset, max_offset),
        )
        for _ in range(count)
    ]


def make_skewed_points():
    """Generate points: a third identical, dense clusters, a grid of tied distances and outliers."""
    rng = Random(3)
    grid = [
        (55 + row / 100, 9 + column / 100) for row in range(8) for column in range(8)
    ]
    dense_cluster = scattered(rng, 150, 56, 10, 0.0001)
    sparse_points = scattered(rng, 150, 56.2, 11, 1.7)
    near_duplicates = scattered(rng, 100, 57.9, 9, 0.00001)
    outliers = [(54.45, 15.25), (57.95, 7.85)]
    return (
        [(56, 10)] * 240
        + dense_cluster
        + near_duplicates
        + grid
        + sparse_points
        + outliers
    )


@pytest.mark.parametrize(
    "spots",
    [make_skewed_points(), [(54.45, 7.85), (57.95, 15.25), (57.95, 15.25)], [(55, 10)]],
    ids=len,
)
def test_nearest_cities_match_brute_force_search(
    spark, snapshot_of, as_if_large, spots
):
    ids = Random(4).sample(range(10_000), len(spots))
    rows = [
        (n, str(n), None, f"{lat:.6f}", f"{lon:.6f}")
        for n, (lat, lon) in zip(ids, spots)
    ]
    folder = snapshot_of(city=rows).folder
    assert_matches_sql(
        places.nearest_cities(spark, folder), folder, places.NEAREST_CITIES_SQL
    )


def test_connected_components_merge_chains_and_stars_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "3"})
    nodes = Random(5).sample(range(10_000), 402)
    chain = nodes[:200]
    star = nodes[200:400]
    pair = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        pair,
        pair[::-1],
    ]
    labels_df = connected_components(make_df(spark, "source int, target int", edges))
    nodes_by_label = defaultdict(list)
    for node, label in labels_df.collect():
        nodes_by_label[label].append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(
        map(sorted, [chain, star, pair])
    )


def test_city_aliases_are_grouped_transitively_by_name_and_coordinates(
    spark, snapshot_of
):
    rows = [
        (4, "Århus", None, 56, 10),
        (2, " A\u030aRHUS", None, 56.5, 10),
        (9, "Aarhus C", None, 56.5, 10),
        (1, "Lost", None, 0, 0),
        (3, "Also lost", None, 0, 0),
    ]
    groups_df = places.city_alias_groups(spark, snapshot_of(city=rows).folder)
    expected = [(4, 2, 3), (2, 2, 3), (9, 2, 3), (1, 1, 1), (3, 3, 1)]
    assert_same_rows(
        groups_df.select("city_id", "canonical_id", "group_size"), expected
    )


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_map_layers_keep_observed_cells_and_interpolate_missing_cells(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    cells = sorted(places.fill_temperature_map(spark, folder).collect())
    observed_cells = [(*cell[:3], cell.temp_kelvin) for cell in cells if cell.observed]
    assert_same_rows(observed_cells, run_sql(folder, places.OBSERVED_MAP_CELLS_SQL))

    shape = (len({cell[0] for cell in observed_cells}), GRID_ROWS, GRID_COLUMNS)
    kelvin = np.reshape([cell.temp_kelvin for cell in cells], shape)
    unobserved_mask = np.reshape([not cell.observed for cell in cells], shape)
    padded = np.pad(kelvin, [(0, 0), (1, 1), (1, 1)], mode="edge")
    neighbour_sum = (
        padded[:, :-2, 1:-1]
        + padded[:, 2:, 1:-1]
        + padded[:, 1:-1, :-2]
        + padded[:, 1:-1, 2:]
    )
    assert np.abs(neighbour_sum / 4 - kelvin)[unobserved_mask].max() < 1e-9
