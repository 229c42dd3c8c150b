"""Repartitioning helpers that scale the partition count with the input row count.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition
count. IDs and measures compress so well that a single task can end up sorting or aggregating many
millions of rows. These helpers give a longer history more tasks instead of larger ones.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import accumulate
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources.folders import file_count_and_bytes

ROWS_PER_TASK = 1_500_000

# Approximate size of a link or fact row in Parquet.
NARROW_ROW_BYTES = 4


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.skyledger.rowsPerTask", str(ROWS_PER_TASK)))


def _task_count(*dfs: DataFrame) -> int | None:
    """Return the task count for all rows in the DataFrames' Parquet files, ignoring filters.

    Only the file footers are read. Returns None for small inputs and non-Parquet sources.
    """
    spark = dfs[0].sparkSession
    rows_per_task = _rows_per_task(spark)
    input_paths = {unquote(path) for df in dfs for path in df.inputFiles()}
    parquet_paths = [path for path in input_paths if path.endswith(".parquet")]
    cumulative_bytes = accumulate(
        file_count_and_bytes(spark, path)[1] for path in parquet_paths
    )
    if all(total <= rows_per_task * NARROW_ROW_BYTES for total in cumulative_bytes):
        return None
    reader = spark.read.schema(StructType()).option("recursiveFileLookup", True)
    # The reader treats paths as glob patterns, so escape the special characters.
    row_count = reader.parquet(
        *(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in parquet_paths)
    ).count()
    return max(ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism)


def repartition_by_size(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to limit the rows per task. Grouping by `keys` needs no further shuffle."""
    num_partitions = _task_count(df)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def copartition_by_size(
    left: DataFrame, right: DataFrame, *keys: str
) -> list[DataFrame]:
    """Co-partition two DataFrames on their join keys, sized as in `repartition_by_size`."""
    num_partitions = _task_count(left, right)
    return [
        df.repartition(num_partitions, *keys) if num_partitions else df
        for df in (left, right)
    ]


def partition_batches(
    spark: SparkSession, sizes: Mapping[str, int]
) -> Iterator[list[str]]:
    """Batch partitions by their row counts, targeting one task's worth of rows per core."""
    max_batch_rows = _rows_per_task(spark) * spark.sparkContext.defaultParallelism
    batch, batch_rows = [], 0
    for partition, size in sorted(sizes.items()):
        if batch and batch_rows + size > max_batch_rows:
            yield batch
            batch, batch_rows = [], 0
        batch.append(partition)
        batch_rows += size
    if batch:
        yield batch
