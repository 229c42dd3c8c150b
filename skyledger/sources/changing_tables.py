"""Merge-on-read tables that append changes, so write cost scales with the change, not the table.

Changes are merged at read time. A partition is compacted once it accumulates many files.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.tables import ParquetTable

MAX_REVISIONS = 64


class MergeOnReadTable:
    """A table that stores upserts as numbered revisions in `<path>_revisions` until compaction."""

    def __init__(self, base: ParquetTable):
        revision_schema = f"{base.columns}, revision bigint"
        self._base = base
        self._revisions = replace(
            base, path=f"{base.path}_revisions", columns=revision_schema
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Return the latest row for each key, optionally limited to the given partitions."""
        partitions = None if partitions is None else list(partitions)
        base_df = self._base.read(partitions)
        keys = list(self._base.key)
        if not self._revisions.partitions():
            return base_df
        updates_df = self._revisions.read(partitions)
        latest_row = F.max_by(F.struct(*base_df.columns), "revision").alias("row")
        latest_df = updates_df.groupBy(keys).agg(latest_row).select("row.*")
        return (
            base_df.join(updates_df, keys, "left_anti")
            .select(base_df.columns)
            .union(latest_df)
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Expects one row per key and is idempotent."""
        self.finish_rewrites()
        last_revision = 0
        if self._revisions.partitions():
            last_revision = (
                self._revisions.read().agg(F.max("revision")).first()[0] or 0
            )
        self._revisions.append(df.withColumn("revision", F.lit(last_revision + 1)))
        if last_revision >= MAX_REVISIONS:
            self.settled()

    def finish_rewrites(self) -> None:
        """Complete any interrupted rewrites."""
        self._revisions.finish_rewrites()
        self._base.finish_rewrites()

    def settled(self) -> ParquetTable:
        """Compact all revisions into the base table and return it for direct modification."""
        self.finish_rewrites()
        if self._revisions.partitions():
            if partitions := self._revisions.partitions_of(self._revisions.read()):
                # Deduplicate revisions first so an interrupted clear cannot expose a stale one.
                latest_df = self.read(partitions).join(
                    self._revisions.read(), list(self._base.key), "semi"
                )
                self._revisions.rewrite(latest_df.withColumn("revision", F.lit(1)))
                self._base.rewrite(self.read(partitions))
                self._revisions.clear(partitions)
        return self._base


@dataclass(frozen=True)
class SummaryTable:
    """An aggregate that a stream maintains by appending each micro-batch's partial aggregates.

    `parts` has the result columns plus `batch`, the ID of the batch that added the row. `merge`
    reduces any partial aggregates to the fewest equivalent rows with the result columns.
    """

    parts: ParquetTable
    merge: Callable[[DataFrame], DataFrame]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Return the merged aggregate, optionally limited to the given partitions."""
        return self.merge(self.parts.read(partitions))

    def add(self, df: DataFrame, batch_id: str) -> None:
        """Append a batch's partial aggregates, one per key. A replay adds only missing rows."""
        batch_keyed_table = replace(self.parts, key=(*self.parts.key, "batch"))
        batch_keyed_table.append_missing(df.withColumn("batch", F.lit(batch_id)))

    def compact(self, uncommitted_batch_id: str) -> None:
        """Compact partitions with many files, skipping the batch that may still be replayed."""
        is_uncommitted = F.col("batch").eqNullSafe(uncommitted_batch_id)
        for partition in self.parts.scattered():
            df = self.parts.read([partition])
            merged_df = self.merge(df.filter(~is_uncommitted))
            self.parts.rewrite(
                df.filter(is_uncommitted).unionByName(
                    merged_df, allowMissingColumns=True
                )
            )
