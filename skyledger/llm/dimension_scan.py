"""NumPy kernels for nearest-neighbour search.

After a random rotation, the leading coordinates of a difference vector are a random sample of it.
A few of them estimate the distance, so a hypothesis test can prune candidates that are almost surely
too far (Gao and Long, "High-dimensional approximate nearest neighbor search", 2023). Vectors are
stored in column blocks, and each later block is read only for the pairs not yet pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from skyledger.session import register_module_by_value

register_module_by_value(__name__)

BLOCK_COLUMNS = 16
PAIRS_PER_BATCH = 1 << 17
# Scanned distances are float32. Candidates within this tolerance of a threshold are scored exactly.
ROUNDING_TOLERANCE = 1e-4


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so that squaring cannot overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    vectors = _rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise cosine similarity of two matrices."""
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    norm_products = np.sqrt((left * left).sum(axis=1)) * np.sqrt(
        (right * right).sum(axis=1)
    )
    return (left * right).sum(axis=1) / norm_products


def fit_spherical_kmeans(
    points: np.ndarray, max_clusters: int, iterations: int = 8
) -> np.ndarray:
    """Fit up to `max_clusters` centroids to unit vectors, seeded with the first distinct points."""
    centroids = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:max_clusters]
    ]
    for _ in range(iterations):
        sums = 1e-6 * centroids
        for batch in np.array_split(
            points, len(points) * len(centroids) // (1 << 22) + 1
        ):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = l2_normalize(sums)
    return centroids


def split_column_blocks(vectors: np.ndarray, rotation: np.ndarray) -> list[np.ndarray]:
    """Normalize and rotate the vectors, then split them into one matrix per column block."""
    rotated = l2_normalize(vectors) @ rotation
    split_indices = range(BLOCK_COLUMNS, len(rotation), BLOCK_COLUMNS)
    return [
        np.ascontiguousarray(block, np.float32)
        for block in np.hsplit(rotated, split_indices)
    ]


@dataclass(frozen=True)
class BlockedVectors:
    """Vector ids, the original vectors and their column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: list[np.ndarray]


def scan_distances(
    queries: list[np.ndarray],
    candidates: list[np.ndarray],
    thresholds: np.ndarray,
    caution: float,
) -> np.ndarray:
    """Return the query-by-candidate matrix of squared distances, with infinity for pruned pairs.

    After `d` of `D` columns, a pair is pruned if its partial distance exceeds the query's threshold
    times `d / D * (1 + caution / sqrt(d))**2`. The error rate decays exponentially in `caution**2`.
    """
    dims_scanned = np.cumsum([block.shape[1] for block in candidates])
    scales = np.minimum(
        dims_scanned / dims_scanned[-1] * (1 + caution / np.sqrt(dims_scanned)) ** 2, 1
    )
    thresholds = thresholds + ROUNDING_TOLERANCE

    query_block = queries[0]
    candidate_block = candidates[0]
    distances = (
        (query_block * query_block).sum(axis=1)[:, None]
        + (candidate_block * candidate_block).sum(axis=1)
        - 2 * query_block @ candidate_block.T
    )
    rows, columns = np.nonzero(distances <= thresholds[:, None] * scales[0])
    partial_distances = distances[rows, columns]
    for query_block, candidate_block, scale in zip(
        queries[1:], candidates[1:], scales[1:]
    ):
        differences = query_block.take(rows, axis=0) - candidate_block.take(
            columns, axis=0
        )
        partial_distances += np.einsum("ij,ij->i", differences, differences)
        unpruned = np.flatnonzero(partial_distances <= thresholds[rows] * scale)
        rows = rows[unpruned]
        columns = columns[unpruned]
        partial_distances = partial_distances[unpruned]
    distances.fill(np.inf)
    distances[rows, columns] = partial_distances
    return distances


def find_top_k_matches(
    queries: BlockedVectors,
    min_scores: np.ndarray,
    candidates: BlockedVectors,
    k: int,
    caution: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query ids, candidate ids and exact cosines: each query's top `k` meeting `min_scores`."""
    batch_size = PAIRS_PER_BATCH // len(candidates.ids) + 1
    for start in range(0, len(queries.ids), batch_size):
        batch = slice(start, start + batch_size)
        query_blocks = [block[batch] for block in queries.blocks]
        distances = scan_distances(
            query_blocks, candidates.blocks, 2 - 2 * min_scores[batch], caution
        )
        distances[queries.ids[batch, None] == candidates.ids] = np.inf
        kth = min(k, len(candidates.ids)) - 1
        cutoffs = (
            np.partition(distances, kth, axis=1)[:, kth, None] + ROUNDING_TOLERANCE
        )
        rows, columns = np.nonzero(np.isfinite(distances) & (distances <= cutoffs))
        scores = cosine_similarities(
            queries.originals[start + rows], candidates.originals[columns]
        )
        order = np.lexsort((candidates.ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        yield queries.ids[start + rows[top_k]], candidates.ids[columns[top_k]], scores[
            top_k
        ]
