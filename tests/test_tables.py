"""Tests for appends, upserts and deletes on partitioned Parquet tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.sources.changing_tables import MergeOnReadTable, SummaryTable
from skyledger.sources.tables import ParquetTable, Partitioning
from tests.builders import list_data_files, make_df, collect_rows

SCHEMA = "id bigint, seen date, note string"
ROWS = [
    (1, "2024-01-01", "a"),
    (2, "2024-01-01", None),
    (3, "2024-01-02", "c"),
    (4, None, "d"),
]


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path), SCHEMA, ("id",), Partitioning.by_day("seen")
    )
    table.append(make_df(spark, SCHEMA, ROWS))
    return table


def read_sorted_rows(table, partitions=None):
    return sorted(collect_rows(table.read(partitions), "id", "seen", "note"))


def test_unwritten_table_is_empty(spark, tmp_path):
    table = ParquetTable(
        spark, f"{tmp_path}/new", SCHEMA, ("id",), Partitioning.by_day("seen")
    )
    assert table.read().columns == ["id", "seen", "note", "day"]
    assert read_sorted_rows(table) == []


def test_read_lists_only_files_in_requested_partitions(table):
    assert read_sorted_rows(table, ["2024-01-02", "2030-01-01"]) == [ROWS[2]]
    assert len(table.read(["2024-01-02"]).inputFiles()) == 1


def test_upsert_replaces_matching_keys_and_rewrites_only_affected_partitions(
    spark, table
):
    unaffected_files = list_data_files(f"{table.path}/day=2024-01-02")
    updates = [(1, "2024-01-01", None), (5, "2024-01-03", "e")]
    for _ in range(2):
        table.upsert(make_df(spark, SCHEMA, updates))
        assert read_sorted_rows(table) == [updates[0], *ROWS[1:], updates[1]]
    assert list_data_files(f"{table.path}/day=2024-01-02") == unaffected_files


def test_append_missing_uses_null_safe_key_equality(spark, table):
    nullable_key_table = ParquetTable(
        spark, table.path, SCHEMA, ("seen", "note"), table.partitioning
    )
    new_row = (9, "2024-01-02", None)
    nullable_key_table.append_missing(
        make_df(spark, SCHEMA, [(7, "2024-01-01", None), (8, None, "d"), new_row])
    )
    assert read_sorted_rows(table) == [*ROWS, new_row]


def test_delete_can_empty_a_partition_and_ignores_null_conditions(table):
    table.delete_where(F.col("note") >= "c")
    assert read_sorted_rows(table) == ROWS[:2]
    files_before = list_data_files(table.path)
    table.delete_where(F.col("note") >= "c")
    assert list_data_files(table.path) == files_before


def test_delete_uses_partition_pruning(table):
    # Deliberately corrupt another partition's file so the delete fails if it reads it.
    (other_partition_file,) = list_data_files(f"{table.path}/day=2024-01-02")
    other_partition_file.write_bytes(b"not Parquet")
    table.delete_where(F.expr("day = DATE '2024-01-01' AND note = 'a'"))
    assert read_sorted_rows(table, ["2024-01-01"]) == [ROWS[1]]


def test_delete_matching_handles_duplicate_keys(spark, table):
    table.delete_matching(make_df(spark, "id bigint", [(1,), (1,), (4,), (77,)]))
    assert read_sorted_rows(table) == ROWS[1:3]


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = F.when(F.col("id") == 3, F.raise_error("task fails")).otherwise(
        "changed"
    )
    with pytest.raises(PySparkException, match="task fails"):
        table.replace(table.read().withColumn("note", failing_expr))
    assert read_sorted_rows(table) == ROWS


def test_compaction_merges_files_and_keeps_rows(spark, table):
    new_rows = [(row_id, "2024-01-01", "x") for row_id in (5, 6)]
    for row in new_rows:
        table.append(make_df(spark, SCHEMA, [row]))
    assert table.compact(max_small_files=2) == {"2024-01-01"}
    assert len(list_data_files(table.path)) == 3
    assert read_sorted_rows(table) == ROWS + new_rows


def test_compaction_interrupted_during_swap_loses_no_data(spark, table, monkeypatch):
    def fail_during_swap(self, content):
        for file in list_data_files(f"{table.path}/day=2024-01-01"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "_swap_in", fail_during_swap)
        table.compact(max_small_files=0)
    new_rows = [(row_id, "2024-01-01", "x") for row_id in (5, 6)]
    for row in new_rows:
        table.append(make_df(spark, SCHEMA, [row]))
    assert read_sorted_rows(table) == ROWS + new_rows


def test_merge_on_read_upserts_are_visible_immediately_and_defer_rewrites(spark, table):
    merge_on_read_table = MergeOnReadTable(table)
    base_files = list_data_files(table.path)
    for note in ("first", "second"):
        merge_on_read_table.upsert(
            make_df(spark, SCHEMA, [(1, "2024-01-01", note), (5, "2024-01-03", note)])
        )
    expected = [(1, "2024-01-01", "second"), *ROWS[1:], (5, "2024-01-03", "second")]
    assert (
        read_sorted_rows(merge_on_read_table) == expected
        and list_data_files(table.path) == base_files
    )
    assert read_sorted_rows(merge_on_read_table.settled()) == expected
    table.delete_where(F.col("id") == 1)
    assert read_sorted_rows(merge_on_read_table) == expected[1:]


def test_batch_replayed_after_compaction_is_counted_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ParquetTable, "scattered", ParquetTable.partitions)
    schema = "id bigint, n bigint, batch string"
    partitioning = Partitioning.by_hash("id")
    partials_table = ParquetTable(spark, str(tmp_path), schema, ("id",), partitioning)
    summary_table = SummaryTable(
        partials_table, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    for batch_id in "abcc":
        summary_table.add(make_df(spark, "id bigint, n bigint", [(7, 1)]), batch_id)
        summary_table.compact(batch_id)
    assert (
        collect_rows(summary_table.read()) == [(7, 3)]
        and partials_table.read().count() == 2
    )
