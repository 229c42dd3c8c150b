"""End-to-end pipeline: publish responses, ingest messages and refresh reports."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.sources.folders import list_child_names
from skyledger.sources.topics import FolderTopic
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.ingest import start_ingest
from skyledger.streaming.publisher import start_publisher


def forecasts_to_reports(
    spark: SparkSession, location_paths: Sequence[str], responses_path: str, root: str
) -> Warehouse:
    """Publish recorded responses, ingest the messages as a stream and refresh the reports.

    All output is written under `root`: `topic`, `event_log`, `state` and `warehouse`. Subsequent
    runs are incremental and read only new responses.
    """
    topic = FolderTopic(spark, f"{root}/topic")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    start_publisher(
        spark,
        location_paths,
        responses_path,
        topic,
        f"{root}/event_log",
        f"{root}/state/publisher",
    ).awaitTermination()
    if list_child_names(spark, topic.location):
        start_ingest(
            topic.read_stream(), warehouse, f"{root}/state/ingest", with_reports=True
        ).awaitTermination()
    return warehouse
