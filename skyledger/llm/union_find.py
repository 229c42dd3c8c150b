"""Find connected components using union-find, with a bounded number of edges per task."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup_join
from skyledger.session import register_module_by_value
from skyledger.sources.folders import materialize

register_module_by_value(__name__)

FOREST_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})


def _build_local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the smallest node in its tree, using path halving."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(map(find, edge))
            parents[max_root] = min_root
    yield pa.record_batch(
        [list(parents), list(map(find, parents))], schema=FOREST_SCHEMA
    )


def union_find(edges_df: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Label each `node` in the (`source`, `target`) edges with the smallest id in its `component`.

    Trees from different partitions that share a node are merged afterwards, so no component has to
    fit in a single task.
    """
    num_partitions = edges_df.count() // links_per_task + 1
    partition_id = F.pmod(F.xxhash64("source", "target"), F.lit(num_partitions)).cast(
        "int"
    )
    partitioned_df = edges_df.select("source", "target").repartitionById(
        num_partitions, partition_id
    )
    forest_df = materialize(
        partitioned_df.mapInArrow(_build_local_forest, "node long, root long")
    )
    nodes_df = materialize(forest_df.groupBy("node").agg(F.min("root").alias("tree")))
    if nodes_df.count() == forest_df.count():
        return nodes_df.toDF("node", "component")

    root_edges_df = (
        forest_df.join(nodes_df, "node")
        .filter("root != tree")
        .select("root", "tree")
        .distinct()
    )
    components_df = materialize(
        connected_components(root_edges_df.toDF("source", "target"))
    ).toDF("tree", "of")
    labels_df = lookup_join(
        components_df,
        components_df.groupBy("of").agg(F.min("tree").alias("smallest")),
        "of",
    )
    component = F.coalesce("smallest", "tree").alias("component")
    return materialize(
        lookup_join(nodes_df, labels_df, "tree", "left").select("node", component)
    )
