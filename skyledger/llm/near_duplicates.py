"""Cluster near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

Documents with identical shingle sets are first collapsed into one node. Nodes whose signatures
match in a band share a bucket, and an edge is added only after verification against the full sets.
Buckets are never expanded into all pairs or truncated:

1. Compare each member with its bucket's first member. This connects most duplicate clusters.
2. If a bucket still spans several components, compare members outside the largest one with all
   others, in tiles of bounded size. A parity bitmap prunes most pairs as provably too dissimilar.
3. Verify each member's top remaining candidates and merge the components. Repeat steps 2 and 3 with
   a growing candidate limit until every pair that could connect two components has been checked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from skyledger.llm.ragged import Ragged, lengths_to_offsets, slice_text_batches
from skyledger.llm.superminhash import (
    band_keys,
    choose_band_width,
    symmetric_difference_lower_bounds,
    parity_bitmap,
    shingle_set,
    compute_signatures,
    stack_bitmaps,
)
from skyledger.llm.union_find import union_find
from skyledger.operators.joins import lookup_join
from skyledger.session import register_module_by_value
from skyledger.sources.folders import materialize

register_module_by_value(__name__)

TEXT_BYTES_PER_BATCH = 8 << 20
FIRST_PARTNERS, PARTNER_GROWTH = 8, 32
PAIR_KEY = ["source", "target"]
CANDIDATE_PAIR_SCHEMA = pa.schema(
    {"source": pa.int64(), "target": pa.int64(), "open_bucket": pa.int64()}
)


@dataclass(frozen=True)
class Similarity:
    """Settings for matching documents whose shingle sets reach `percent` Jaccard similarity.

    `miss_chance` bounds the probability that a pair exactly at the threshold shares no band.
    `tile_side` is the typical number of members per tile side; it does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 1e-6
    tile_side: int = 1024


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[dict[str, pa.Array], list[np.ndarray]]]:
    """Yield the identifying columns and shingle sets for each slice of documents."""
    for batch in slice_text_batches(batches, TEXT_BYTES_PER_BATCH):
        sets = [
            shingle_set(text, shingle_words)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        sizes, digests = (
            pa.array(list(map(func, sets))) for func in (len, xxh3_128_digest)
        )
        yield {"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests}, sets


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], rule: Similarity
) -> Iterator[pa.RecordBatch]:
    band_width = choose_band_width(rule.percent / 100, rule.miss_chance)
    for columns, sets in _shingle_batches(batches, rule.shingle_words):
        keys = band_keys(compute_signatures(sets), band_width)
        buckets = Ragged(keys.ravel(), np.arange(len(sets) + 1) * keys.shape[1])
        yield pa.record_batch({**columns, "buckets": buckets.to_lists()})


def _build_shingle_set_batches(
    batches: Iterator[pa.RecordBatch], rule: Similarity
) -> Iterator[pa.RecordBatch]:
    for columns, sets in _shingle_batches(batches, rule.shingle_words):
        shingles = Ragged(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets(list(map(len, sets))),
        )
        bitmaps = pa.array(list(map(parity_bitmap, sets)))
        yield pa.record_batch(
            {**columns, "shingles": shingles.to_lists(), "bitmap": bitmaps}
        )


def _compute_sketches(texts: DataFrame, rule: Similarity) -> DataFrame:
    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    sketches = texts.mapInArrow(partial(_sketch_batches, rule=rule), schema)
    largest_sketch = F.max(F.struct("n_shingles", "digest", "buckets")).alias("sketch")
    return materialize(
        sketches.groupBy("doc_id").agg(largest_sketch).select("doc_id", "sketch.*")
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each `node` of every multi-node `bucket` with the bucket's `size` and `first` node."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    return materialize(lookup_join(entries, buckets.filter("size > 1"), "bucket"))


def _recompute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, rule: Similarity
) -> DataFrame:
    """Recompute shingle sets for the given nodes, which is cheaper than storing every set."""
    node_keys = materialize(nodes.select(F.col("node").alias("doc_id"), "digest"))
    sets = texts.join(node_keys, "doc_id", "left_semi").mapInArrow(
        partial(_build_shingle_set_batches, rule=rule),
        "doc_id long, n_shingles long, digest binary, shingles array<long>, bitmap binary",
    )
    deduped = sets.join(node_keys, ["doc_id", "digest"], "left_semi").dropDuplicates(
        ["doc_id", "digest"]
    )
    return materialize(deduped.withColumnRenamed("doc_id", "node"))


def _verify_pairs(pairs: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    for side in PAIR_KEY:
        pairs = pairs.join(
            sets.selectExpr(f"node AS {side}", f"shingles AS {side}_set"), side
        )
    intersection_size = F.size(F.array_intersect("source_set", "target_set")).cast(
        "long"
    )
    total_size = F.size("source_set").cast("long") + F.size("target_set")
    is_similar = (100 + rule.percent) * intersection_size >= rule.percent * total_size
    return materialize(pairs.filter(is_similar).select(*PAIR_KEY))


def _build_tiles(
    members: DataFrame, components: DataFrame, sets: DataFrame, tile_side: int
) -> DataFrame:
    """Hash-partition multi-component buckets into blocks and pair them into (`low`, `high`) tiles.

    Blocks of a bucket's largest component are numbered last and never paired with each other.
    """
    assignments = members.filter("size > 2").join(components, "node", "left")
    assignments = assignments.select(
        "bucket", "node", F.nvl("component", "node").alias("component")
    )
    unresolved_buckets = (
        assignments.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.ceil(F.max("count") / tile_side).alias("inner_blocks"),
            F.ceil((F.sum("count") - F.max("count")) / tile_side).alias("outer_blocks"),
        )
        .filter("outer_blocks > 0")
    )
    n_inner = F.col("inner_blocks")
    n_outer = F.col("outer_blocks")
    node_hash = F.xxhash64("node")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(in_largest, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return (
        lookup_join(assignments, unresolved_buckets, "bucket")
        .join(sets.select("node", "n_shingles", "bitmap"), "node")
        .withColumn("block", block)
        .withColumn("partner", F.explode(paired_blocks))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(
            "bucket",
            "low",
            "high",
            "block",
            "node",
            "component",
            "n_shingles",
            "bitmap",
        )
    )


def _select_tile_candidates(tile: pa.Table, percent: int, top_k: int) -> pa.Table:
    columns = ("node", "component", "n_shingles", "block", "low", "high")
    nodes, components, sizes, block, low, high = (
        tile[name].to_numpy() for name in columns
    )
    bitmaps = stack_bitmaps(tile["bitmap"].to_pylist())
    candidates = []
    others = np.flatnonzero(block == high)
    other_bitmaps = bitmaps[others]
    for member in np.flatnonzero(block == low):
        min_diffs = symmetric_difference_lower_bounds(bitmaps[member], other_bitmaps)
        slack = (100 - percent) * (sizes[member] + sizes[others]) - (
            100 + percent
        ) * min_diffs
        eligible = np.flatnonzero(
            (slack >= 0) & (components[others] != components[member])
        )
        ids = nodes[others[eligible]]
        open_bucket = tile["bucket"][0].as_py() if len(ids) > top_k else None
        for candidate_id in ids[np.lexsort((ids, -slack[eligible]))[:top_k]]:
            target, source = sorted((nodes[member], candidate_id))
            candidates.append(
                {"source": source, "target": target, "open_bucket": open_bucket}
            )
    return pa.Table.from_pylist(candidates, CANDIDATE_PAIR_SCHEMA)


def _generate_candidate_pairs(tiles: DataFrame, percent: int, top_k: int) -> DataFrame:
    """Return pairs to verify. `open_bucket` is set if a member has more than `top_k` candidates."""

    def select_candidates(tile: pa.Table) -> pa.Table:
        return _select_tile_candidates(tile, percent, top_k)

    by_tile = tiles.groupBy("bucket", "low", "high")
    return materialize(
        by_tile.applyInArrow(
            select_candidates, "source long, target long, open_bucket long"
        )
    )


def _find_duplicate_components(
    texts: DataFrame, nodes: DataFrame, rule: Similarity
) -> DataFrame:
    """Map each `node` that has an edge to the smallest id in its connected `component`."""
    members = _get_bucket_members(nodes)
    sets = _recompute_shingle_sets(
        texts, nodes.join(members, "node", "left_semi"), rule
    )
    initial_pairs = members.filter("node > first").select("node", "first")
    checked = materialize(initial_pairs.distinct().toDF(*PAIR_KEY))
    components = union_find(_verify_pairs(checked, sets, rule))
    top_k = FIRST_PARTNERS
    while True:
        tiles = _build_tiles(members, components, sets, rule.tile_side)
        candidates = _generate_candidate_pairs(tiles, rule.percent, top_k)
        pairs = candidates.select(*PAIR_KEY)
        edges = _verify_pairs(
            pairs.distinct().join(checked, PAIR_KEY, "left_anti"), sets, rule
        )
        if not edges.isEmpty():
            components = union_find(edges.union(components))
        open_buckets = candidates.selectExpr("open_bucket AS bucket").dropna()
        if open_buckets.isEmpty():
            return components
        members = materialize(members.join(open_buckets, "bucket", "left_semi"))
        checked = checked.union(pairs)
        top_k = top_k * PARTNER_GROWTH


def group_near_duplicates(
    documents: DataFrame, rule: Similarity = Similarity()
) -> DataFrame:
    """Return `n_shingles`, `component_id` and a `kept` flag for each `doc_id`.

    Each connected component is identified by its smallest id, and that document is kept. Texts that
    are null or have no words have no shingles and match nothing. Long texts are shingled in full,
    and the similarity threshold is inclusive. Among rows with the same id, the one with the most
    shingles is used; rows with a null id are dropped. Other columns are ignored. Empty input gives
    empty output.
    """
    texts = documents.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), "text"
    )
    sketches = _compute_sketches(texts, rule)
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.any_value("buckets").alias("buckets"))
    )
    assignments = nodes.join(
        _find_duplicate_components(texts, nodes, rule), "node", "left"
    )
    component_id = F.coalesce("component", "node", "doc_id")
    return sketches.join(
        assignments.select("digest", "node", "component"), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, rule: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per cluster, with all columns. For duplicate ids, keep the longest text."""
    retained_ids = materialize(
        group_near_duplicates(documents, rule).filter("kept").select("doc_id")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row")).join(
        retained_ids, "doc_id", "left_semi"
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(
        F.octet_length("row.text").desc(), F.xxhash64("row.text")
    )
    ranked = rows.withColumn("place", F.row_number().over(dedup_window))
    return ranked.filter("place = 1").select("row.*")
