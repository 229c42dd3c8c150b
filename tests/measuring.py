"""Helpers for collecting Spark stage metrics."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def count_shuffled_and_written_rows(
    spark: SparkSession, action: Callable[[], None]
) -> int:
    """Run an action and return the total shuffle-write and output records across its stages."""
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first():
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, [])
            .iterator()
        )

    baseline_stage_id = iter_stages_newest_first().next().stageId()
    action()
    stages, row_count = iter_stages_newest_first(), 0
    while (stage := stages.next()).stageId() > baseline_stage_id:
        row_count += stage.shuffleWriteRecords() + stage.outputRecords()
    return row_count
