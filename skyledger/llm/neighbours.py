"""Approximate nearest neighbour search by cosine similarity, using an IVF index with early pruning.

Every vector is stored in the inverted list of its nearest centroid. Lists are split into shards and
queries into blocks, both of bounded size, and a task scans one shard for one block of the queries
that probe it. A search has two phases: the nearest few lists give each query a score threshold,
which is then used to prune the remaining probed lists. The probe count is tuned against brute-force
search at build time, so recall holds whether or not the data is clustered. The validation queries
are held out from k-means training: a vector that influenced a centroid needs fewer probes than
other vectors do.

Vector DataFrames have the columns `vec_id` and `embedding`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.dimension_scan import (
    BlockedVectors,
    find_top_k_matches,
    split_column_blocks,
    fit_spherical_kmeans,
    l2_normalize,
)
from skyledger.llm.ragged import Ragged, lengths_to_offsets
from skyledger.session import register_module_by_value
from skyledger.sources.folders import materialize

register_module_by_value(__name__)

ROWS_PER_BATCH = 512
INITIAL_PROBE_FRACTION = 1 / 8
PROBE_GROWTH = 9 / 8
VECTOR_SCHEMA = "vec_id long, embedding array<double>"
MATCH_SCHEMA = "query_id long, vec_id long, score double, list long"
NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Centroids are fitted on at most `sample_rows` vectors, and `trial_queries` held-out vectors are
    used to tune the probe count. Shards and query blocks hold about `values_per_part` values.
    `caution` is the confidence margin of the test that prunes candidates.
    """

    sample_rows: int = 32_768
    max_lists: int = 4096
    trial_queries: int = 256
    trial_neighbours: int = 5
    target_recall: float = 0.98
    values_per_part: int = 1 << 17
    caution: float = 2.1
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: the `shards` table and the metadata needed to search it."""

    settings: IndexSettings
    rotation: np.ndarray
    centres: np.ndarray
    list_sizes: np.ndarray
    shards: DataFrame
    probes: int


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.nvl(F.abs(value) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists(vector, lambda value: value != 0)
    valid_df = vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("embedding")
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _compute_centroid_similarities(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            chunk = batch.slice(start, ROWS_PER_BATCH)
            yield chunk, l2_normalize(_to_matrix(chunk["embedding"])) @ centres.T


def _assign_to_centroids(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch, similarities in _compute_centroid_similarities(batches, centres):
        yield batch.append_column("list", pa.array(similarities.argmax(axis=1)))


def _count_partitions(
    num_rows: np.ndarray | int, dimension: int, settings: IndexSettings
) -> np.ndarray | int:
    return num_rows * dimension // settings.values_per_part + 1


def _build_shards(
    assigned_df: DataFrame, shard_counts: np.ndarray, rotation: np.ndarray
) -> DataFrame:
    def serialize_shard(group: pa.Table) -> pa.Table:
        embeddings = _to_matrix(group["embedding"].combine_chunks())
        serialized = {
            "ids": [group["vec_id"].to_numpy().tobytes()],
            "originals": [embeddings.tobytes()],
            "blocks": [
                [block.tobytes() for block in split_column_blocks(embeddings, rotation)]
            ],
        }
        return pa.table(
            {"list": group["list"][:1], "shard": group["shard"][:1], **serialized}
        )

    shard_id = F.pmod(F.xxhash64("vec_id"), _lookup_by_list(shard_counts))
    schema = "list long, shard long, ids binary, originals binary, blocks array<binary>"
    return (
        assigned_df.withColumn("shard", shard_id)
        .groupBy("list", "shard")
        .applyInArrow(serialize_shard, schema)
    )


def _lookup_by_list(values: np.ndarray) -> Column:
    """Return the element of a constant array indexed by each row's `list` column."""
    return F.from_json(F.lit(str(values.tolist())), "array<long>")[
        F.col("list").cast("int")
    ]


def _tune_probe_count(index: VectorIndex, validation_set: pa.Table) -> int:
    """Return the probe count `search` needs to reach the target recall on the validation queries.

    The number of lists that cover the target fraction of true neighbours is a lower bound. Because
    the scan may prune a true neighbour, the count is increased until the target is met or all lists
    are probed.
    """
    if len(index.centres) == 1 or not len(validation_set):
        return len(index.centres)
    settings = index.settings
    k = index.settings.trial_neighbours
    queries = index.shards.sparkSession.createDataFrame(validation_set)
    exact_df = materialize(_find_exact_neighbours(index, queries, k))
    similarities = (
        l2_normalize(_to_matrix(validation_set["embedding"].combine_chunks()))
        @ index.centres.T
    )
    scores_by_query = dict(zip(validation_set["vec_id"].to_pylist(), similarities))
    required_probes = [
        np.sum(scores_by_query[query_id] >= scores_by_query[query_id][list_id])
        for query_id, list_id in exact_df.select("query_id", "list").collect()
    ]
    probes = int(
        np.quantile(required_probes or [1], settings.target_recall, method="higher")
    )
    while probes < len(index.centres):
        approximate_df = search(replace(index, probes=probes), queries, k)
        if _compute_recall(approximate_df, exact_df) >= settings.target_recall:
            return probes
        probes = math.ceil(probes * PROBE_GROWTH)
    return len(index.centres)


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex | None:
    """Build an index of all valid vectors, or return None if there are none."""
    valid_df = materialize(_get_valid_vectors(vectors))
    size_counts_df = valid_df.groupBy(F.size("embedding").alias("size")).count()
    if not (most_common := size_counts_df.orderBy(F.desc("count"), "size").first()):
        return None
    dimension, num_rows = most_common
    valid_df = valid_df.filter(F.size("embedding") == dimension)

    sample_hash = F.xxhash64("vec_id", F.lit(settings.seed))
    sample_size = settings.sample_rows + settings.trial_queries
    sampled_df = valid_df.filter(F.pmod(sample_hash, F.lit(num_rows)) < sample_size)
    sample = sampled_df.orderBy(sample_hash, "vec_id").limit(sample_size).toArrow()
    num_held_out = min(settings.trial_queries, len(sample) // 2)
    validation_set = sample.slice(0, num_held_out)
    training_set = sample.slice(num_held_out, settings.sample_rows)
    points = l2_normalize(_to_matrix(training_set["embedding"].combine_chunks()))
    centres = fit_spherical_kmeans(
        points, min(math.isqrt(num_rows), settings.max_lists)
    )
    rotation = np.linalg.qr(
        np.random.default_rng(settings.seed).normal(size=(dimension,) * 2)
    )[0]

    schema = f"{VECTOR_SCHEMA}, list long"
    assigned_df = materialize(
        valid_df.mapInArrow(partial(_assign_to_centroids, centres=centres), schema)
    )
    counts_by_list = dict(assigned_df.groupBy("list").count().collect())
    list_sizes = np.array(
        [counts_by_list.get(list_id, 0) for list_id in range(len(centres))]
    )
    shards = materialize(
        _build_shards(
            assigned_df, _count_partitions(list_sizes, dimension, settings), rotation
        )
    )
    index = VectorIndex(
        settings, rotation, centres, list_sizes, shards, probes=len(centres)
    )
    return replace(index, probes=_tune_probe_count(index, validation_set))


def _route_batches(
    batches: Iterator[pa.RecordBatch],
    centres: np.ndarray,
    sizes: np.ndarray,
    probes: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    for batch, similarities in _compute_centroid_similarities(batches, centres):
        nearest = np.argsort(-similarities, axis=1, kind="stable")
        ranks = np.arange(len(centres))
        needs_more_candidates = np.cumsum(sizes[nearest], axis=1) - sizes[nearest] <= k
        in_first_phase = needs_more_candidates | (
            ranks < probes * INITIAL_PROBE_FRACTION
        )
        for name, mask in (
            ("first_lists", in_first_phase),
            ("later_lists", ~in_first_phase & (ranks < probes)),
        ):
            list_ids = Ragged(nearest[mask], lengths_to_offsets(mask.sum(axis=1)))
            batch = batch.append_column(name, list_ids.to_lists())
        yield batch


def _route_queries(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Assign each query a `block` and the lists to probe in each phase.

    The first phase covers more than `k` vectors.
    """
    dimension = len(index.rotation)
    route = partial(
        _route_batches,
        centres=index.centres,
        sizes=index.list_sizes,
        probes=index.probes,
        k=k,
    )
    schema = f"{VECTOR_SCHEMA}, first_lists array<long>, later_lists array<long>"
    valid_df = _get_valid_vectors(queries).filter(F.size("embedding") == dimension)
    routed_df = materialize(
        valid_df.mapInArrow(route, schema).withColumnRenamed("vec_id", "query_id")
    )
    num_blocks = _count_partitions(routed_df.count(), dimension, index.settings)
    block_id = F.pmod(F.xxhash64("query_id"), F.lit(num_blocks))
    return routed_df.withColumns({"block": block_id, "floor": F.lit(-math.inf)})


def _scan_tiles(
    batches: Iterator[pa.RecordBatch], rotation: np.ndarray, k: int, caution: float
) -> Iterator[pa.RecordBatch]:
    for tile in (row for batch in batches for row in batch.to_struct_array()):
        ids = np.frombuffer(tile["ids"].as_py(), np.int64)
        shard_vectors = np.frombuffer(tile["originals"].as_py()).reshape(len(ids), -1)
        blocks = [np.frombuffer(block, np.float32) for block in tile["blocks"].as_py()]
        shard = BlockedVectors(
            ids, shard_vectors, [block.reshape(len(ids), -1) for block in blocks]
        )
        query_ids, thresholds, embeddings = tile["queries"].values.flatten()
        query_vectors = _to_matrix(embeddings)
        queries = BlockedVectors(
            query_ids.to_numpy(),
            query_vectors,
            split_column_blocks(query_vectors, rotation),
        )
        for matches in find_top_k_matches(
            queries, thresholds.to_numpy(), shard, k, caution
        ):
            list_ids = np.full(len(matches[0]), tile["list"].as_py())
            yield pa.record_batch(
                [*matches, list_ids], ["query_id", "vec_id", "score", "list"]
            )


def _scan_lists(
    index: VectorIndex, routed_df: DataFrame, list_ids: Column | str, k: int
) -> DataFrame:
    """Return each query's top `k` matches per shard of the given lists, scoring at least `floor`."""
    settings = index.settings
    shard_count = _lookup_by_list(
        _count_partitions(index.list_sizes, len(index.rotation), settings)
    )
    tiles_df = (
        routed_df.withColumn("list", F.explode(list_ids))
        .groupBy("list", "block")
        .agg(
            F.collect_list(F.struct("query_id", "floor", "embedding")).alias("queries")
        )
        .withColumn("shard", F.explode(F.sequence(F.lit(0), shard_count - 1)))
        .join(index.shards, ["list", "shard"])
    )
    scan = partial(_scan_tiles, rotation=index.rotation, k=k, caution=settings.caution)
    return tiles_df.mapInArrow(scan, MATCH_SCHEMA)


def _scan_all_lists(index: VectorIndex, routed_df: DataFrame, k: int) -> DataFrame:
    return _scan_lists(
        index, routed_df, F.sequence(F.lit(0), F.lit(len(index.centres) - 1)), k
    )


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _find_exact_neighbours(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    return _select_top_k(
        _scan_all_lists(index, _route_queries(index, queries, k), k), k
    )


def _compute_recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    join_keys = ["query_id", "vec_id"]
    hits_df = exact_df.join(
        approximate_df.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return hits_df.agg(F.nvl(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def search(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Search the index for each query's top `k`, in the same format as `nearest_neighbours`."""
    routed_df = _route_queries(index, queries, k)
    first_phase_df = materialize(
        _select_top_k(_scan_lists(index, routed_df, "first_lists", k), k)
    )
    thresholds_df = first_phase_df.filter(F.col("rank") == k).select(
        "query_id", F.col("score").alias("floor")
    )
    second_phase_df = _scan_lists(
        index, routed_df.drop("floor").join(thresholds_df, "query_id"), "later_lists", k
    )
    top_k_df = _select_top_k(
        first_phase_df.drop("rank").unionByName(second_phase_df), k
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def measure_recall(index: VectorIndex, queries: DataFrame, k: int) -> float:
    """Return the recall@k of `search`, measured against an exhaustive scan of every list."""
    return _compute_recall(
        search(index, queries, k), _find_exact_neighbours(index, queries, k)
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    A query never matches its own id. The score is the cosine similarity of the original vectors in
    double precision; ties are broken by the smaller id. Rows with a null id are dropped, as are
    vectors that are null, empty or zero, contain a null or non-finite value, or do not have the most
    common dimension. Rows are deduplicated by id, keeping the smallest vector. Other columns are
    ignored, and an empty table gives an empty result.
    """
    index = build_index(vectors, replace(settings, trial_neighbours=k))
    if index is None:
        return vectors.sparkSession.createDataFrame([], NEIGHBOUR_SCHEMA)
    return search(index, queries, k)
