"""Cascading deletes and the integrity audit.

Child rows are deleted before the rows they reference. An interrupted delete therefore leaves no
dangling foreign keys, and rerunning it completes the work.
"""

import logging
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.operators.integrity import repeated_keys, violations
from skyledger.schemas import FOREIGN_KEYS
from skyledger.session import run_concurrently
from skyledger.sources.snapshot import HistorySource
from skyledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def delete_cities(warehouse: Warehouse, condition: Column) -> None:
    """Delete cities, cascading to the links, daily reports and extremes rows that reference them.

    Their facts and the monthly means are retained.
    """
    warehouse.finish_rewrites()
    city_ids = warehouse.city.read().filter(condition).select("id")

    def delete_dependents(table_name: str) -> None:
        for column, parent_table in FOREIGN_KEYS[table_name].items():
            if parent_table == "city":
                warehouse.writable(table_name).delete_matching(city_ids.toDF(column))

    run_concurrently(
        warehouse.spark, *(partial(delete_dependents, name) for name in FOREIGN_KEYS)
    )
    warehouse.city.delete_where(condition)
    warehouse.day_totals.clear()


def delete_facts(warehouse: Warehouse, condition: Column) -> None:
    """Delete facts and their links. Reports keep their values until they are refreshed."""
    warehouse.finish_rewrites()
    keys_to_delete = warehouse.weather_data.read().filter(condition).select("id", "day")
    warehouse.weather.delete_matching(
        keys_to_delete.withColumnRenamed("id", "weather_data_id")
    )
    warehouse.weather_data.delete_where(condition)
    warehouse.day_totals.clear()


def delete_dangling(warehouse: Warehouse) -> None:
    """Delete orphaned links and report rows, which reference a missing city or fact.

    Afterwards the tables satisfy the foreign key constraints of a relational database.
    """

    def delete_orphans(table_name: str) -> None:
        for column, parent_table in FOREIGN_KEYS[table_name].items():
            parent_ids = warehouse.table(parent_table).select(F.col("id").alias(column))
            warehouse.writable(table_name).keep_matching(
                parent_ids, crowded=parent_table == "city"
            )

    warehouse.finish_rewrites()
    run_concurrently(
        warehouse.spark, *(partial(delete_orphans, name) for name in FOREIGN_KEYS)
    )


def audit_integrity(history: HistorySource, output_dir: str) -> dict[str, int]:
    """Write `violations` and `repeated_keys` under a new directory; return and log their counts."""
    spark = history.spark
    checks = {"violations": violations, "repeated_keys": repeated_keys}

    def run_check(name: str) -> int:
        findings = checks[name](history.table)
        path = f"{output_dir}/{name}"
        findings.write.parquet(path)
        if count := spark.read.schema(findings.schema).parquet(path).count():
            logger.warning("the audit found %d %s, listed in %s", count, name, path)
        return count

    return dict(
        zip(
            checks,
            run_concurrently(spark, *(partial(run_check, name) for name in checks)),
        )
    )
