"""Tests that query results are unaffected by partitioning and executor data loss."""

import pytest
from pyspark.sql import DataFrameWriter

from skyledger.llm import queries
from tests.comparing import assert_same_rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [queries.archived_pages, queries.packed_sequences, queries.near_duplicate_groups],
)
def test_executor_loss_does_not_affect_results(
    spark, small, configure, monkeypatch, query
):
    expected = query(spark, small).collect()
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(query(spark, small), expected)
