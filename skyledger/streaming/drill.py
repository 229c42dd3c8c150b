"""A recovery drill that checks ingest recovers from a mid-batch failure on a given file system."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.topics import FolderTopic
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.batches import Batch, start_batches
from skyledger.streaming.ingest import make_ingest_handler, start_ingest

PLANNED_STOP_MESSAGE = "planned stop of the recovery drill"


def run_restart_drill(archive: DataFrame, root: str) -> Warehouse:
    """Ingest archived envelopes into a new warehouse under `root`, injecting a failure halfway.

    The first half is written to the store, and the stream fails before committing its checkpoint.
    Then the second half arrives and ingest restarts, replaying the uncommitted batch first.
    """
    spark = archive.sparkSession
    topic = FolderTopic(spark, f"{root}/topic")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    state = f"{root}/state"
    in_first_half = (
        F.col("seq") <= archive.agg(F.percentile_approx("seq", 0.5, 100)).first()[0]
    )

    def write_then_fail(batch: Batch) -> None:
        make_ingest_handler(warehouse)(batch)
        raise InterruptedError(PLANNED_STOP_MESSAGE)

    topic.append(archive.filter(in_first_half))
    try:
        start_batches(topic.read_stream(), write_then_fail, state).awaitTermination()
    except StreamingQueryException as exc:
        if PLANNED_STOP_MESSAGE not in str(exc):
            raise
    topic.append(archive.filter(~in_first_half))
    start_ingest(topic.read_stream(), warehouse, state).awaitTermination()
    return warehouse
