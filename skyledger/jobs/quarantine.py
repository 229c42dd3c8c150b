"""Route messages to the accepted or quarantine table, and reprocess quarantined messages."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.domain import PUBLISHED_STATUSES, STORED_STATUSES
from skyledger.jobs.load import load_messages
from skyledger.jobs.refresh import repair_reports
from skyledger.operators.messages import accepted, judge_messages, get_rejected_messages
from skyledger.session import cached, run_concurrently
from skyledger.sources.warehouse import Warehouse


def route_messages(
    warehouse: Warehouse,
    envelopes: DataFrame,
    load_name: str,
    statuses: Sequence[str] = STORED_STATUSES,
) -> None:
    """Write each message to either `accepted` or `quarantine`, without modifying the store.

    Idempotent for a given `load_name`.
    """
    lineage_columns = {"load": F.lit(load_name), "recovery": F.lit(None).cast("string")}
    with cached(
        judge_messages(envelopes, statuses).withColumns(lineage_columns)
    ) as validated:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.accepted.append_missing(accepted(validated)),
            lambda: warehouse.quarantine.append_missing(
                get_rejected_messages(validated)
            ),
        )


def reprocess_status_rejections(
    warehouse: Warehouse, statuses: Sequence[str] = PUBLISHED_STATUSES
) -> None:
    """Load quarantined messages that are valid under a wider status list, and update their reports.

    Only `bad_status` messages are read. Those that also fail another check stay quarantined. Each
    reading is first recorded in `accepted` with the name of its recovery load, and is removed from
    quarantine last, so an interruption at any point causes no data loss or duplicates.
    """
    reason = "bad_status"
    warehouse.finish_rewrites()
    quarantined = warehouse.quarantine.read([reason]).drop("reject_reason")
    with cached(judge_messages(quarantined, statuses)) as validated:
        if accepted(validated).isEmpty():
            return
        recovery_name = F.lit(f"recovery-{uuid.uuid4()}")
        warehouse.accepted.append_missing(
            accepted(validated).withColumn("recovery", recovery_name)
        )
        recoveries = (
            warehouse.accepted.read().select("load", "seq", "recovery").dropna()
        )
        pending = quarantined.join(recoveries, ["load", "seq"])
        # Process this run's recovery load and any left over from interrupted runs.
        for (load_name,) in pending.select("recovery").distinct().collect():
            messages = pending.filter(F.col("recovery") == load_name).drop(
                "load", "recovery"
            )
            repair_reports(
                warehouse, load_messages(warehouse, messages, load_name, statuses)
            )
        still_rejected = get_rejected_messages(validated).withColumn(
            "reject_reason", F.lit(reason)
        )
        warehouse.quarantine.rewrite(
            still_rejected, emptied=[reason] if still_rejected.isEmpty() else []
        )
