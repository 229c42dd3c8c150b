"""Tests that approximate nearest neighbour search has high recall and returns exact scores."""

import math

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.dimension_scan import (
    split_column_blocks,
    scan_distances,
    l2_normalize,
)
from skyledger.llm.neighbours import (
    IndexSettings,
    build_index,
    measure_recall,
    nearest_neighbours,
    search,
)
from skyledger.llm.queries import nearest_embeddings, read_table
from tests.builders import make_df, collect_rows
from tests.llm.corpora import with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", rows)
    )


def compute_recall(results, rows: list[tuple], every: int) -> float:
    """Return recall@5 against brute force, asserting that scores and ranks are correct."""
    unit_vectors = dict(
        zip((row[0] for row in rows), l2_normalize(np.array([row[1] for row in rows])))
    )
    results, hits = results.orderBy("query_id", "rank").collect(), []
    for query_id in (vec_id for vec_id in unit_vectors if vec_id % every == 0):
        scores = {
            other: unit_vectors[query_id] @ unit_vectors[other]
            for other in unit_vectors
            if other != query_id
        }
        neighbours = [row for row in results if row.query_id == query_id]
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        exact_scores = sorted((scores[row.vec_id] for row in neighbours), reverse=True)
        assert [row.score for row in neighbours] == pytest.approx(
            exact_scores, abs=1e-14
        )
        ground_truth = sorted(scores, key=scores.get)[-5:]
        hits += [row.vec_id in ground_truth for row in neighbours]
    return np.mean(hits)


def test_scan_prunes_distant_candidates_before_last_block():
    rng = np.random.default_rng(0)
    query = rng.normal(size=(1, 128))
    near = query + 0.2 * rng.normal(size=(20, 128))
    far = rng.normal(size=(500, 128))
    query_blocks, index_blocks = (
        split_column_blocks(rows, np.eye(128))
        for rows in (query, np.vstack([near, far]))
    )
    # Omit the distant candidates from the last block, so the scan fails unless it prunes them.
    distances = scan_distances(
        query_blocks,
        [*index_blocks[:-1], index_blocks[-1][:20]],
        np.array([0.1]),
        caution=2.1,
    )[0]
    assert distances[:20] == pytest.approx(
        2 - 2 * l2_normalize(near) @ l2_normalize(query)[0], abs=1e-5
    )
    assert np.isinf(distances[20:]).all()


def test_recall_on_unclustered_vectors(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = collect_rows(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    assert compute_recall(nearest_embeddings(spark, folder), rows, every=50) >= 0.93


def test_clustered_vectors_need_few_probes(spark, as_if_large):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(31, 40))[np.arange(1500) % 31] + rng.normal(
        0, 0.4, (1500, 40)
    )
    rows = list(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    index = build_index(
        vectors_df, IndexSettings(sample_rows=600, values_per_part=1000)
    )
    assert index.list_sizes.sum() == 1500 and index.probes < len(index.centres) / 4
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    recall = compute_recall(search(index, queries_df, 5), rows, every=10)
    assert recall >= 0.93 and measure_recall(index, queries_df, 5) == pytest.approx(
        recall
    )


def test_recall_with_many_lists_and_few_samples_per_list(spark):
    points = l2_normalize(np.random.default_rng(3).normal(size=(256**2, 64)))
    table = pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)})
    vectors_df = spark.createDataFrame(table)
    index = build_index(vectors_df, IndexSettings(sample_rows=1024))
    assert len(index.centres) == 256 and index.list_sizes.sum() == len(points)
    query_ids = np.arange(0, len(points), 128)
    queries_df = spark.createDataFrame(table.take(query_ids))
    actual = set(collect_rows(search(index, queries_df, 5), "query_id", "vec_id"))
    ground_truth = {
        query_id: np.argsort(points @ points[query_id])[-6:-1] for query_id in query_ids
    }
    assert (
        np.mean(
            [
                (query_id, vec_id) in actual
                for query_id in query_ids
                for vec_id in ground_truth[query_id]
            ]
        )
        >= 0.97
    )


def test_probe_count_compensates_for_pruned_neighbours(spark):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(1000, 32)).tolist()))
    vectors_df = make_vectors_df(spark, rows)
    index = build_index(vectors_df, IndexSettings(target_recall=0.8, caution=0.0))
    assert (
        compute_recall(
            search(index, vectors_df.filter("vec_id % 4 = 0"), 5), rows, every=4
        )
        >= 0.78
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    points = np.random.default_rng(2).normal(size=(600, 20))
    points[::2] = points[0]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    queries_df = vectors_df.filter("vec_id IN (4, 400)")
    settings = IndexSettings(values_per_part=1000)
    actual_df = nearest_neighbours(vectors_df, queries_df, 3, settings).orderBy(
        "query_id", "rank"
    )
    assert [row.vec_id for row in actual_df.collect()] == [0, 2, 6, 0, 2, 4]


def test_excludes_invalid_vectors(spark):
    valid_rows = [
        (1, [1e200, 0.0]),
        (2, [1e-200, 1e-200]),
        (2, [1e-200, 1e-200]),
        (3, [-2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    actual_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3)")
    )
    assert sorted(collect_rows(actual_df)) == [
        (1, 1, 2, pytest.approx(0.5**0.5)),
        (1, 2, 3, -1.0),
    ]
    for rows in ([], valid_rows[:1]):
        empty_df = nearest_neighbours(
            make_vectors_df(spark, rows), make_vectors_df(spark, rows)
        )
        assert empty_df.isEmpty() and empty_df.dtypes == actual_df.dtypes
