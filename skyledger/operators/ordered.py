"""Running aggregates over ordered data that may be too large for one task.

A window partitioned by city sends all rows of a skewed city to a single task. This module instead
range-partitions the data into blocks of similar size, regardless of key distribution. Windows run
within each block, and one summary row per key and block propagates the result to later blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.session import shuffle_partitions
from skyledger.sources.folders import materialize

RunningAggregate = tuple[Callable[[str], Column], Column]


def assign_range_blocks(
    df: DataFrame, order: Sequence[str], folder: str | None = None
) -> DataFrame:
    """Range-partition by `order` and add the partition id as `block`. Tied rows share a block.

    Spark samples the range boundaries, so the result is materialized to keep them stable.
    """
    partitioned_df = df.repartitionByRange(*order)
    return materialize(
        partitioned_df.withColumn("block", F.spark_partition_id()), folder
    )


def repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Repartition by block id for windowing. Hashing could put several full blocks in one task."""
    return blocks.repartitionById(shuffle_partitions(blocks.sparkSession), "block")


def with_preceding_aggregates(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate
) -> DataFrame:
    """Add aggregates over all preceding rows with the same key, or null for a key's first row.

    `blocks` must come from `assign_range_blocks` on `keys` followed by `order`. Specify each new
    column as `name=(function, value)`, where the function is `min`, `max` or `sum`.
    """
    values_df = blocks.withColumns(
        {name: value for name, (_, value) in columns.items()}
    )

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding_window)
            for name, (agg_fn, _) in columns.items()
        }

    prefix_aggregates = (
        values_df.groupBy(*keys, "block")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in columns.items()))
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("block")))
        .withColumn("is_row", F.lit(False))
    )
    data_rows = values_df.withColumn("is_row", F.lit(True))
    return (
        repartition_by_block(
            data_rows.unionByName(prefix_aggregates, allowMissingColumns=True)
        )
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*keys, "block").orderBy("is_row", *order)
            )
        )
        .filter("is_row")
        .drop("is_row")
    )


def as_of_join(probes: DataFrame, records: DataFrame, join_key: str) -> DataFrame:
    """Add the `latest` record with the same key at or before each probe's time, or null if none.

    Both inputs need the join key, `time` and a unique `row_id`. `latest` is a struct of the
    record's time and remaining columns, which break ties in descending order. The inputs are
    unioned into one timeline to avoid generating probe-record pairs.
    """
    record = F.struct("time", *records.drop(join_key, "time", "row_id").columns).alias(
        "latest"
    )
    timeline = probes.withColumn("is_probe", F.lit(True)).unionByName(
        records.select(
            join_key, "time", "row_id", F.lit(False).alias("is_probe"), record
        ),
        allowMissingColumns=True,
    )
    order = ["time", "is_probe", "row_id"]
    blocks = assign_range_blocks(timeline, [join_key, *order])
    filled_df = with_preceding_aggregates(
        blocks, [join_key], order, latest=(F.max, F.col("latest"))
    )
    return filled_df.filter("is_probe").select(*probes.columns, "latest")
