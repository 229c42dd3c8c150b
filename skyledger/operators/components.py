"""Connected components by iterative graph contraction.

Each iteration finds the local components of every partition, then merges each node into its
lowest-ranked candidate root. Roots are ranked by a hash that is reseeded every iteration, so even a
long chain shrinks by a constant fraction each time and the number of iterations is logarithmic
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). No component has to
fit in a single task.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.session import register_module_by_value
from skyledger.sources.folders import materialize

register_module_by_value(__name__)

# Edges a task buffers per chunk. Components that span chunks are merged in later iterations.
EDGES_PER_SOLVE = 1_000_000


def _find_component_roots(
    node_count: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """For each node from 0 to `node_count - 1`, return the lowest node in its component."""
    roots = np.arange(node_count)
    while (roots[sources] != roots[targets]).any():
        endpoint_roots = roots[sources], roots[targets]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_local_components(edges: pd.DataFrame, scope: list[str]) -> pd.DataFrame:
    """Map each `node` in `edges` to its `root`, the lowest-ranked node in its local component."""
    columns = ["rank", *scope, "node"]
    endpoints = pd.concat(
        edges[[f"{endpoint}_rank", *scope, endpoint]].set_axis(columns, axis=1)
        for endpoint in ("source", "target")
    )
    node_indices = endpoints.groupby(columns).ngroup().to_numpy()
    nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]]
    roots = _find_component_roots(len(nodes), *np.split(node_indices, 2))
    return nodes[[*scope, "node"]].assign(root=nodes["node"].to_numpy()[roots])


def _find_partition_components(
    batches: Iterator[pd.DataFrame], scope: list[str]
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_SOLVE:
            yield _find_local_components(pd.concat(buffer), scope)
            buffer = []
    if buffer:
        yield _find_local_components(pd.concat(buffer), scope)


def connected_components(
    edges: DataFrame, scope: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Label every `node` of an undirected `source`-`target` edge list with its `component`.

    The label is one of the component's nodes. The `scope` columns partition the edges into
    independent graphs, such as one per day. Values must not be null.
    """
    scope = list(scope)
    node_keys = [*scope, "node"]
    parent_keys = [*scope, "parent"]
    ranks = {
        f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed))
        for endpoint in ("source", "target")
    }
    edges = edges.select(*scope, "source", "target")
    local_components = materialize(
        edges.hint("rebalance", *(scope or ["source"]))
        .withColumns(ranks)
        .mapInPandas(
            partial(_find_partition_components, scope=scope),
            edges.toDF(*node_keys, "root").schema,
        )
    )
    parents = local_components.groupBy(*node_keys).agg(
        F.min_by("root", F.xxhash64("root", F.lit(seed))).alias("parent"),
        (F.min("root") != F.max("root")).alias("has_other_roots"),
    )
    if parents.where("has_other_roots").isEmpty():
        return parents.select(*node_keys, F.col("parent").alias("component"))

    parents = materialize(parents.select(*node_keys, "parent"))
    with_source = lookup_join(
        local_components, parents.toDF(*node_keys, "source"), node_keys
    )
    with_endpoints = lookup_join(
        with_source, parents.toDF(*scope, "root", "target"), [*scope, "root"]
    )
    contracted_edges = with_endpoints.where(F.col("source") != F.col("target")).select(
        *scope, "source", "target"
    )
    parent_components = connected_components(
        contracted_edges.distinct(), scope, seed + 1
    )
    labelled = lookup_join(
        parents, parent_components.toDF(*parent_keys, "component"), parent_keys, "left"
    )
    return labelled.select(
        *node_keys, F.coalesce("component", "parent").alias("component")
    )
