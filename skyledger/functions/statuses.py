"""Precipitation code lookup, status ranking and status counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.domain import PRECIPITATION_NAMES, STORED_STATUSES, UNKNOWN_PRECIPITATION

# Maps count column names to the statuses an accepted reading can have, in tie-break order.
STATUS_COUNTERS = {
    **{
        status.lower().replace(" ", "_") + "_count": status
        for status in STORED_STATUSES
    },
    "no_status_count": None,
}


def precipitation_name(code: Column) -> Column:
    """Look up the name of a code after truncating it toward zero. Nulls are preserved."""
    name = F.get(F.lit(list(PRECIPITATION_NAMES)), code.try_cast("int"))
    return F.when(code.isNotNull(), F.coalesce(name, F.lit(UNKNOWN_PRECIPITATION)))


def status_rank(status: Column) -> Column:
    """Return the tie-break rank: stored statuses first, then any other value, then null."""
    position = F.array_position(F.lit(list(STORED_STATUSES)), status)
    fallback = len(STORED_STATUSES) + 1
    return (
        F.when(position > 0, position)
        .when(status.isNotNull(), fallback)
        .otherwise(fallback + 1)
    )


def status_counters(status: Column) -> list[Column]:
    """Return one count aggregate for each entry in `STATUS_COUNTERS`."""
    return [
        F.count_if(status.eqNullSafe(value)).alias(name)
        for name, value in STATUS_COUNTERS.items()
    ]


def most_frequent_status() -> Column:
    """Return the status, possibly null, with the highest count among a row's `STATUS_COUNTERS`."""
    max_count = F.greatest(*STATUS_COUNTERS)
    return F.coalesce(
        *(
            F.when(F.col(name) == max_count, status)
            for name, status in STATUS_COUNTERS.items()
        )
    )
