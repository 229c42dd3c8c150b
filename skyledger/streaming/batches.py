"""Helpers for starting streams and updating tables from their micro-batches.

Every stream takes a `state` folder, which holds its checkpoint and any other recovery state, and a
trigger `interval` such as `"1 minute"`. Without one, it processes the available data and stops.

Messages may arrive arbitrarily late, so a watermark could never evict anything from Spark's state
store. State is therefore kept in partitioned tables, to which a batch only appends.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.operators.messages import accepted, judge_messages
from skyledger.schemas import FACT_COLUMNS
from skyledger.session import repartition_for_parsing
from skyledger.sources.changing_tables import SummaryTable

# A stream is the only writer of its tables, so it also compacts the small files it produces.
BATCHES_PER_COMPACTION = 100


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a failure it is replayed with the same rows, number and name.

    Numbering restarts with a new state folder; names are globally unique.
    """

    rows: DataFrame
    number: int
    name: str

    @property
    def compacts(self) -> bool:
        """Whether this batch should compact the stream's tables."""
        return (self.number + 1) % BATCHES_PER_COMPACTION == 0


def get_accepted_readings(envelopes: DataFrame) -> DataFrame:
    """Return the readings that pass the store's validation, with `seq` and `city`."""
    validated_df = judge_messages(repartition_for_parsing(envelopes))
    return accepted(validated_df).select("seq", "city", *FACT_COLUMNS)


def start(writer: DataStreamWriter, state: str, interval: str | None) -> StreamingQuery:
    """Start a stream, resuming from its checkpoint if one exists."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{state}/position")
        .trigger(**trigger)
        .start()
    )


def start_batches(
    df: DataFrame,
    handler: Callable[[Batch], None],
    state: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls `handler` on each micro-batch."""

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(Batch(batch_df, batch_id, f"{query_id}-{batch_id}"))

    return start(df.writeStream.foreachBatch(dispatch_batch), state, interval)


def start_summary(
    envelopes: DataFrame,
    table: SummaryTable,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    state: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a stream that adds partial aggregates of each batch's accepted readings to a table."""

    def process_batch(batch: Batch) -> None:
        table.add(aggregate_batch(batch.rows), batch.name)
        if batch.compacts:
            table.compact(batch.name)

    return start_batches(
        get_accepted_readings(envelopes), process_batch, state, interval
    )
