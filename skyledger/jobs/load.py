"""Exactly-once loading of messages into the store."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.domain import DEFAULT_COUNTRY, STORED_STATUSES
from skyledger.jobs.id_ranges import find_id_range, reserve_id_range
from skyledger.operators.cities import (
    get_first_city_occurrences,
    find_new_cities,
    with_city_id,
)
from skyledger.operators.messages import (
    READING_COLUMNS,
    accepted,
    judge_messages,
    get_rejected_messages,
)
from skyledger.operators.numbering import Positions, with_ids
from skyledger.session import cached, run_concurrently
from skyledger.sources.folders import materialize, short_lived_folder
from skyledger.sources.tables import ParquetTable
from skyledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Summary of a load: total and accepted message counts, UTC days covered and first id."""

    messages: int
    accepted: int
    days: frozenset[date]
    first_id: int = 0


def _compute_load_stats(validated: DataFrame) -> tuple[LoadResult, Positions]:
    count, first_seq, last_seq, accepted_count, days = validated.agg(
        F.count("*"),
        F.min("seq"),
        F.max("seq"),
        F.count_if(F.col("reject_reason").isNull()),
        F.collect_set(F.to_date("recorded_at")),
    ).first()
    return LoadResult(count, accepted_count, frozenset(days)), Positions(
        count, first_seq, last_seq
    )


def _get_referenced_cities(warehouse: Warehouse, occurrences: DataFrame) -> DataFrame:
    """Return the stored cities that a load references, so small loads avoid shuffling the rest."""
    return warehouse.cities().join(occurrences, "name", "left_semi")


def load_messages(
    warehouse: Warehouse,
    envelopes: DataFrame,
    load_name: str,
    statuses: Sequence[str] = STORED_STATUSES,
    country: str = DEFAULT_COUNTRY,
) -> LoadResult:
    """Store one fact and one link per accepted message, and quarantine the rejected messages.

    `load_name` identifies this set of messages. Loads are idempotent: rerunning a completed or
    failed load adds only the missing rows. A message's fact and link share one id. A new city takes
    the id of the first accepted message that names it.
    """
    spark = warehouse.spark
    warehouse.finish_rewrites()
    with cached(judge_messages(envelopes, statuses)) as validated:
        (result, positions), id_range = run_concurrently(
            spark,
            lambda: _compute_load_stats(validated),
            lambda: find_id_range(warehouse, load_name),
        )
        logger.info(
            "load %s: %d messages, %d accepted",
            load_name,
            result.messages,
            result.accepted,
        )
        if not result.messages:
            return result

        reserve_id_range(warehouse, id_range, positions, result.accepted)
        append_rows = (
            ParquetTable.append_missing
            if id_range.reserved_for
            else ParquetTable.append
        )
        with short_lived_folder(spark, "load") as temp_dir:
            readings = accepted(validated).select("seq", *READING_COLUMNS)
            facts = with_ids(readings, readings.columns, id_range.first_id, temp_dir)
            occurrences = materialize(get_first_city_occurrences(facts, "id"), temp_dir)
            new_cities = find_new_cities(
                occurrences, _get_referenced_cities(warehouse, occurrences), country
            )
            run_concurrently(
                spark,
                lambda: append_rows(
                    warehouse.quarantine,
                    get_rejected_messages(validated).withColumn(
                        "load", F.lit(load_name)
                    ),
                ),
                lambda: append_rows(warehouse.weather_data, facts),
                lambda: warehouse.city.append(
                    new_cities.withColumnRenamed("position", "id")
                ),
            )
            # Write links last, so readers never see a link without its city and fact.
            links = with_city_id(facts, _get_referenced_cities(warehouse, occurrences))
            append_rows(
                warehouse.weather, links.withColumn("weather_data_id", F.col("id"))
            )
    return replace(result, first_id=id_range.first_id)


def register_cities(
    warehouse: Warehouse, occurrences: DataFrame, country: str = DEFAULT_COUNTRY
) -> int:
    """Insert new cities from `get_first_city_occurrences`, without readings; return the count."""
    with cached(
        find_new_cities(occurrences, warehouse.cities(), country)
    ) as new_cities:
        positions = Positions.of(new_cities, "position")
        if positions.count:
            id_range = find_id_range(warehouse, f"cities-{uuid.uuid4()}")
            reserve_id_range(warehouse, id_range, positions)
            warehouse.city.append(with_ids(new_cities, ["position"], id_range.first_id))
    return positions.count
