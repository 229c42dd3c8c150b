"""Id range allocation for the cities, facts and links that a load inserts.

A range is reserved in the warehouse's `loads` table before any row is written. A load that fails
partway therefore keeps its ids, even if another load runs before it is retried.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.numbering import Positions
from skyledger.schemas import FOREIGN_KEYS, STORE_TABLES
from skyledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class IdRange:
    """A load's first id and, on a retry, the positions that the range was reserved for."""

    load: str
    first_id: int
    reserved_for: Positions | None = None


def _get_max_id(warehouse: Warehouse) -> int:
    """Return the highest primary or foreign key, so new ids never match a dangling reference."""
    id_dfs = []
    for table_name in {*STORE_TABLES, *FOREIGN_KEYS}:
        pk_columns = ["id"] if table_name in STORE_TABLES else []
        row_max = F.greatest(
            F.lit(0), *pk_columns, *FOREIGN_KEYS.get(table_name, ())
        ).alias("id")
        if warehouse.writable(table_name).partitions():
            id_dfs.append(warehouse.table(table_name).select(row_max))
    if not id_dfs:
        return 0
    return reduce(DataFrame.union, id_dfs).agg(F.max("id")).first()[0] or 0


def find_id_range(warehouse: Warehouse, load_name: str) -> IdRange:
    """Return the range already reserved for the load, or else the next available one."""
    reservation = F.struct("first_id", "messages", "first_seq", "last_seq")
    last_id, existing = (
        warehouse.loads.read()
        .agg(F.max("last_id"), F.max(F.when(F.col("load") == load_name, reservation)))
        .first()
    )
    if existing:
        first_id, *positions = existing
        return IdRange(load_name, first_id, Positions(*positions))
    return IdRange(load_name, (last_id or _get_max_id(warehouse)) + 1)


def reserve_id_range(
    warehouse: Warehouse,
    id_range: IdRange,
    positions: Positions,
    accepted_count: int = 0,
) -> None:
    """Reserve an id range for these positions, unless an earlier attempt already did."""
    if id_range.reserved_for == positions:
        return
    if id_range.reserved_for:
        raise ValueError(
            f"the load name {id_range.load!r} was already used for other messages"
        )
    reservation = {
        "load": id_range.load,
        "messages": positions.count,
        "accepted": accepted_count,
        "first_seq": positions.first,
        "last_seq": positions.last,
        "first_id": id_range.first_id,
        "last_id": id_range.first_id + positions.count - 1,
    }
    columns = [F.lit(value).alias(name) for name, value in reservation.items()]
    warehouse.loads.append(warehouse.spark.range(1, numPartitions=1).select(columns))
