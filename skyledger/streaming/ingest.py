"""Streaming ingest into the store, with optional incremental report updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.domain import STORED_STATUSES
from skyledger.jobs.load import load_messages
from skyledger.jobs.refresh import repair_reports
from skyledger.session import repartition_for_parsing
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.batches import Batch, start_batches


def make_ingest_handler(
    warehouse: Warehouse,
    with_reports: bool = False,
    statuses: Sequence[str] = STORED_STATUSES,
) -> Callable[[Batch], None]:
    """Return an idempotent handler that loads a batch of envelopes into the warehouse."""

    def process_batch(batch: Batch) -> None:
        load_result = load_messages(warehouse, batch.rows, batch.name, statuses)
        if with_reports:
            repair_reports(warehouse, load_result)
        if batch.compacts:
            warehouse.compact()

    return process_batch


def start_ingest(
    envelopes: DataFrame,
    warehouse: Warehouse,
    state: str,
    interval: str | None = None,
    with_reports: bool = False,
    statuses: Sequence[str] = STORED_STATUSES,
) -> StreamingQuery:
    """Start a stream that stores each accepted message exactly once and quarantines the rest.

    `with_reports` also updates the daily and monthly reports for every reading, however late.
    """
    handler = make_ingest_handler(warehouse, with_reports, statuses)
    return start_batches(repartition_for_parsing(envelopes), handler, state, interval)
