"""The bridge between the broker's raw payloads and the ingest topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.json_text import is_json, utf8_text
from skyledger.sources.topics import Topic
from skyledger.streaming.batches import start


def start_bridge(
    envelopes: DataFrame,
    target: Topic,
    dead_letters: Topic,
    state: str,
    interval: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Forward valid UTF-8 JSON payloads byte for byte, and route the rest to `dead_letters`.

    Each output is a separate stream with its own sink, so each resumes without data loss, and a
    problem with the dead-letter topic never blocks valid messages.
    """
    is_valid = is_json(utf8_text(F.col("value")))
    return (
        start(
            target.stream_writer(envelopes.filter(is_valid)),
            f"{state}/relayed",
            interval,
        ),
        start(
            dead_letters.stream_writer(envelopes.filter(~is_valid)),
            f"{state}/dropped",
            interval,
        ),
    )
