"""Appends, upserts and deletes on partitioned Parquet tables.

A change rewrites only the affected partitions, using Spark's dynamic partition overwrite. That is
not atomic, so the new data is first staged in a write-ahead journal inside the table, and the next
writer replays any journal left by a killed application. A table supports one writer at a time.
"""

import operator
import secrets
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.joins import find_missing_keys, lookup_join
from skyledger.operators.sizing import partition_batches
from skyledger.session import cached
from skyledger.sources.folders import (
    list_child_names,
    file_count_and_bytes,
    folder_until_done,
    make_folder,
    materialize,
    short_lived_folder,
)

# The folder name that Spark gives to a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

SMALL_FILE_BYTES = 16 * 1024 * 1024
JOURNAL_PREFIX = "_journal-"
SAVED_MARK = "saved-"
FINISHED_MARK = "finished"


@dataclass(frozen=True)
class Partitioning:
    """A partition column, its type and the SQL expression that derives it.

    Values are calendar dates or come from a short list, so cardinality is always low.
    """

    column: str
    data_type: str
    expression: str

    @classmethod
    def by_day(cls, source_column: str) -> "Partitioning":
        return cls("day", "date", f"CAST({source_column} AS date)")

    @classmethod
    def by_month(cls, source_column: str) -> "Partitioning":
        return cls("month", "date", f"trunc(CAST({source_column} AS date), 'month')")

    @classmethod
    def by_hash(cls, source_column: str, shards: int = 4) -> "Partitioning":
        return cls("shard", "int", f"pmod(hash({source_column}), {shards})")


@dataclass(frozen=True)
class ParquetTable:
    """A partitioned Parquet table with a declared schema, whose first column is never null.

    Spark overwrites a partition only when it writes a row to it, so an emptied partition gets an
    all-null placeholder row, which `read` filters out. Files are sorted by `sorted_by`, so that
    filters on those columns can skip most of each file.
    """

    spark: SparkSession
    path: str
    columns: str
    key: tuple[str, ...]
    partitioning: Partitioning
    sorted_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        """The declared columns, followed by the partition column."""
        partitioning = self.partitioning
        return StructType.fromDDL(
            f"{self.columns}, {partitioning.column} {partitioning.data_type}"
        )

    def partitions(self) -> set[str]:
        """Return the partition values that have a folder."""
        prefix = f"{self.partitioning.column}="
        names = list_child_names(self.spark, self.path)
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        return {
            row[0] for row in df.select(self._partition_name()).distinct().collect()
        }

    def filled(self, partitions: Iterable[object] | None = None) -> set[str]:
        """Return the non-empty partitions, optionally limited to `partitions`."""
        return set(self.rows_per_partition(self.read(partitions)))

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others.

        A table that was never written reads as empty.
        """
        existing = self.partitions()
        selected = (
            existing
            if partitions is None
            else existing & {str(value) for value in partitions}
        )
        if not selected:
            return self._null_rows([]).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(*map(self._folder, sorted(selected)))
        return df.filter(F.col(self.schema.names[0]).isNotNull())

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self.finish_rewrites()
        # Under the default attempt id, this write would also commit task output that a killed
        # application left behind in the table's staging folder.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)
        }
        writer = self._writer(self._rebalanced(self._conform(df)))
        writer.options(**attempt_options).mode("append").parquet(self.path)

    def append_missing(self, df: DataFrame) -> None:
        """Append rows whose key is not in the table, using null-safe equality. Idempotent.

        Reads only existing rows in the affected partitions and within each key column's range.
        """
        self.finish_rewrites()
        if not self.partitions():
            self.append(df)
            return
        with cached(df):
            bound_exprs = (
                agg(name).cast("string") for name in self.key for agg in (F.min, F.max)
            )
            partitions, *bounds = df.agg(
                F.collect_set(self._partition_name()), *bound_exprs
            ).first()
            stored_df = self.read(partitions).select(*self.key).alias("stored")
            for name, *key_range in zip(self.key, bounds[::2], bounds[1::2]):
                low, high = (
                    F.lit(bound).cast(self.schema[name].dataType) for bound in key_range
                )
                stored_df = stored_df.filter(
                    F.col(name).between(low, high) | F.col(name).isNull()
                )
            conditions = (
                F.col(f"new.{name}").eqNullSafe(F.col(f"stored.{name}"))
                for name in self.key
            )
            self.append(
                df.alias("new").join(
                    stored_df, reduce(operator.and_, conditions), "left_anti"
                )
            )

    def replace(self, df: DataFrame, emptied: Iterable[object] = ()) -> None:
        """Overwrite the partitions present in `df`, and truncate those in `emptied`.

        The write is not journaled, so use it only for data that can be recomputed from elsewhere.
        """
        self.finish_rewrites()
        self._swap_in(self._rebalanced(self._content(df, emptied)))

    def clear(self, partitions: Iterable[object] | None = None) -> None:
        """Truncate the given partitions, or the whole table by default."""
        if self.partitions() and (non_empty := self.filled(partitions)):
            self.replace(self.read([]), non_empty)

    def rewrite(
        self, df: DataFrame, emptied: Iterable[object] = (), rebalance: bool = True
    ) -> None:
        """Like `replace`, but journaled and crash-safe, for data derived from the table itself.

        Rows that still have their stored partitioning need no `rebalance`.
        """
        with folder_until_done(self.spark, f"{self.path}/{JOURNAL_PREFIX}") as journal:
            self._content(df, emptied).write.parquet(f"{journal}/rows")
            # The marker is deleted first, so a partially deleted journal is never replayed.
            with folder_until_done(self.spark, f"{journal}/{SAVED_MARK}"):
                self._apply(journal, rebalance)

    def finish_rewrites(self) -> None:
        """Replay any rewrite that was interrupted after its journal was saved."""
        for name in list_child_names(self.spark, self.path):
            journal = f"{self.path}/{name}"
            markers = (
                list_child_names(self.spark, journal)
                if name.startswith(JOURNAL_PREFIX)
                else set()
            )
            if FINISHED_MARK not in markers and any(
                marker.startswith(SAVED_MARK) for marker in markers
            ):
                self._apply(journal)
                make_folder(self.spark, f"{journal}/{FINISHED_MARK}")

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing those with the same key. Expects one row per key. Idempotent."""
        self.finish_rewrites()
        if not self.partitions():
            self.replace(df)
            return
        with cached(self._conform(df)) as updates_df:
            if partitions := self.partitions_of(updates_df):
                unchanged_df = self.read(partitions).join(
                    updates_df, list(self.key), "left_anti"
                )
                self.rewrite(unchanged_df.unionByName(updates_df))

    def delete_where(self, condition: Column) -> None:
        """Delete the rows for which the condition is true."""
        self._delete(lambda df: df.withColumn("doomed", condition))

    def delete_matching(self, keys_df: DataFrame) -> None:
        """Delete the rows that match a row of `keys_df` on all of its columns."""
        deletes_df = keys_df.distinct().withColumn("doomed", F.lit(True))
        self._delete(lambda df: lookup_join(df, deletes_df, keys_df.columns, "left"))

    def keep_matching(self, keys_df: DataFrame, crowded: bool = True) -> None:
        """Delete the rows with no match in `keys_df`. Set `crowded` if many rows may share a key.

        Unmatched keys are computed once, from the key columns alone, and materialized. Spark then
        knows their size, and shuffles full rows only if there are too many keys to broadcast.
        """
        self.finish_rewrites()
        null_checks = (F.col(name).isNull() for name in keys_df.columns)
        delete_flag = reduce(
            operator.or_, null_checks, F.col("absent").isNotNull()
        ).alias("doomed")
        with short_lived_folder(self.spark, "keys") as temp_dir:
            missing_df = find_missing_keys(self.read(), keys_df, crowded).withColumn(
                "absent", F.lit(True)
            )
            staged_df = materialize(missing_df.hint("rebalance"), temp_dir)
            self._delete(
                lambda df: df.join(staged_df, keys_df.columns, "left").select(
                    "*", delete_flag
                )
            )

    def scattered(self, max_small_files: int = 16) -> set[str]:
        """Return the partitions that have too many small files."""
        self.finish_rewrites()
        fragmented = set()
        for partition in self.partitions():
            file_count, total_bytes = file_count_and_bytes(
                self.spark, self._folder(partition)
            )
            if (
                file_count > max_small_files
                and total_bytes < file_count * SMALL_FILE_BYTES
            ):
                fragmented.add(partition)
        return fragmented

    def compact(self, max_small_files: int = 16) -> set[str]:
        """Compact the partitions that have too many small files, and return those partitions."""
        if fragmented := self.scattered(max_small_files):
            self.rewrite(self.read(fragmented))
        return fragmented

    def rows_per_partition(self, df: DataFrame) -> dict[str, int]:
        """Count the rows per partition of a DataFrame derived from `read`."""
        counts = df.groupBy(self.partitioning.column).count().collect()
        return {
            NULL_PARTITION if value is None else str(value): count
            for value, count in counts
        }

    def _delete(self, add_delete_flag: Callable[[DataFrame], DataFrame]) -> None:
        """Delete the rows where the `doomed` column added by `add_delete_flag` is true.

        The remaining rows are written back without a shuffle. Processing partitions in batches
        bounds both the journal size and the number of rows each write task sorts.
        """
        self.finish_rewrites()
        if delete_counts := self.rows_per_partition(
            add_delete_flag(self.read()).filter("doomed")
        ):
            total_counts = self.rows_per_partition(self.read(delete_counts))
            for batch in partition_batches(self.spark, total_counts):
                emptied = [
                    name for name in batch if delete_counts[name] == total_counts[name]
                ]
                remaining_df = add_delete_flag(self.read(batch)).filter(
                    "doomed IS NOT TRUE"
                )
                self.rewrite(remaining_df, emptied, rebalance=False)

    def _apply(self, journal: str, rebalance: bool = True) -> None:
        df = self.spark.read.schema(self.schema).parquet(f"{journal}/rows")
        self._swap_in(self._rebalanced(df) if rebalance else df)

    def _swap_in(self, df: DataFrame) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def _content(self, df: DataFrame, emptied: Iterable[object]) -> DataFrame:
        conformed_df, emptied = self._conform(df), [str(value) for value in emptied]
        return (
            conformed_df.unionByName(self._null_rows(emptied))
            if emptied
            else conformed_df
        )

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partitioning.column}={partition}"

    def _partition_name(self) -> Column:
        value = F.expr(self.partitioning.expression).cast("string")
        return F.coalesce(value, F.lit(NULL_PARTITION))

    def _conform(self, df: DataFrame) -> DataFrame:
        df = df.withColumn(
            self.partitioning.column, F.expr(self.partitioning.expression)
        )
        return df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _null_rows(self, partitions: list[str]) -> DataFrame:
        *fields, partition_field = self.schema
        names = F.explode(F.lit(partitions).cast("array<string>")).alias("name")
        value = F.when(F.col("name") != NULL_PARTITION, F.col("name")).cast(
            partition_field.dataType
        )
        nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
        single_row_df = self.spark.range(1, numPartitions=1)
        return single_row_df.select(names).select(
            *nulls, value.alias(partition_field.name)
        )

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that a small partition gets one file and a large one is split across tasks."""
        return df.hint("rebalance", self.partitioning.column)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        column = self.partitioning.column
        return df.sortWithinPartitions(column, *self.sorted_by).write.partitionBy(
            column
        )
