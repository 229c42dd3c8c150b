"""Streaming publisher that reads and publishes each recorded response once, as it arrives."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.jobs.publish import RESPONSES, publish_responses
from skyledger.session import repartition_for_parsing
from skyledger.sources.folders import stream_parquet
from skyledger.sources.text_files import read_location_lists
from skyledger.sources.topics import Topic
from skyledger.streaming.batches import Batch, start_batches


def start_publisher(
    spark: SparkSession,
    location_list_paths: Sequence[str],
    responses_path: str,
    topic: Topic,
    event_log_path: str,
    state: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes the responses the poller writes to a directory.

    Location lists are reloaded for every micro-batch, so they can be edited without a restart.
    """

    def process_batch(batch: Batch) -> None:
        location_lines = read_location_lists(spark, location_list_paths)
        publish_responses(batch.rows, location_lines, topic, event_log_path)

    responses_df = repartition_for_parsing(
        stream_parquet(spark, responses_path, RESPONSES)
    )
    return start_batches(responses_df, process_batch, state, interval)
