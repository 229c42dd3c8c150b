"""Tests that job results are unchanged when shuffle output and cached blocks are lost mid-run."""

from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from skyledger.plans.catalog import QUERIES, statement
from tests.comparing import assert_matches_sql


def simulate_executor_loss(spark: SparkSession) -> None:
    """Unregister all shuffle output and remove all cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keys()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["forecasts_to_reports", "stream_late_readings", "frost_regions"]
)
def test_executor_loss_after_every_write_does_not_change_results(
    spark, odd, monkeypatch, name
):
    original_write = DataFrameWriter.parquet
    write_lock = Lock()

    def write_with_executor_loss(*args, **kwargs):
        with write_lock:
            original_write(*args, **kwargs)
            simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    assert_matches_sql(QUERIES[name](spark, odd), odd, statement(name))
