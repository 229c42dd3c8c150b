"""Sequential id generation that follows a sort order and is deterministic across retries."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.folders import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
ROW_BITS = 33


@dataclass(frozen=True)
class Positions:
    """Row count and minimum and maximum position of a DataFrame."""

    count: int
    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, position_col: str) -> "Positions":
        """Compute the row count and the bounds of `position_col`."""
        bounds = (F.zeroifnull(agg_fn(position_col)) for agg_fn in (F.min, F.max))
        return cls(*df.agg(F.count("*"), *bounds).first())


def with_ids(
    df: DataFrame, order: Sequence[str], first_id: int, folder: str | None = None
) -> DataFrame:
    """Add a consecutive `id`, starting at `first_id` and ordered by the `order` columns.

    Rows are sorted and materialized once under `folder`, along with their index within each
    partition. Only the partition sizes are collected to the driver.
    """
    sorted_df = df.repartitionByRange(order[0]).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn("id", F.monotonically_increasing_id()), folder
    )
    partition_id = F.shiftright("id", ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=first_id
    )
    offset = F.lit(list(offsets)).cast("array<bigint>")[partition_id]
    return indexed_df.withColumn("id", offset + F.col("id") % 2**ROW_BITS)
