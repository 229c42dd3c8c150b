"""Close past months by finalizing their reports and moving their readings to an archive."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from skyledger.operators.reports import (
    build_daily_reports,
    day_totals,
    find_monthly_extremes,
    compute_status_means,
)
from skyledger.schemas import column_names
from skyledger.session import cached, run_concurrently
from skyledger.sources.folders import make_folder
from skyledger.sources.tables import NULL_PARTITION, ParquetTable
from skyledger.sources.warehouse import Warehouse

ARCHIVED_TABLES = ("weather", "weather_data")


def _get_partitions_before(table: ParquetTable, first_kept: date) -> set[str]:
    return {
        period
        for period in table.partitions() - {NULL_PARTITION}
        if period < str(first_kept)
    }


def _upsert_changes(
    warehouse: Warehouse, name: str, fresh: DataFrame, first_kept: date
) -> None:
    """Upsert only new or changed rows, so up-to-date months are not rewritten."""
    table = warehouse.writable(name)
    columns = column_names(name)
    existing = table.read(_get_partitions_before(table, first_kept)).select(columns)
    table.upsert(fresh.select(columns).subtract(existing))


def archive_months(
    warehouse: Warehouse, archive: Warehouse, year: int, month: int
) -> None:
    """Move all facts before the given month, and their links, to the matching archive tables.

    Rows are copied first, then reports are computed from the archive, and only then are the source
    partitions cleared, so the job is safe to rerun after an interruption at any point. The next run
    reports late-arriving readings for a closed month together with the archived ones; until then,
    the report jobs skip that month. Orphaned links have no date partition and are not archived.
    """
    first_kept = date(year, month, 1)
    if make_folder(archive.spark, archive.root) == make_folder(
        warehouse.spark, warehouse.root
    ):
        raise ValueError("the archive must lie apart from the warehouse")
    warehouse.finish_rewrites()

    def copy_partitions(name: str) -> set[str]:
        table = warehouse.writable(name)
        if days := table.filled(_get_partitions_before(table, first_kept)):
            archive.writable(name).append_missing(table.read(days))
        return days

    copied_days = run_concurrently(
        warehouse.spark, *(partial(copy_partitions, name) for name in ARCHIVED_TABLES)
    )
    months = {date.fromisoformat(day).replace(day=1) for day in copied_days[0]}
    archived_days = map(date.fromisoformat, archive.weather.partitions())
    readings = archive.readings(
        [day for day in archived_days if day.replace(day=1) in months]
    )

    cities = warehouse.cities()
    upsert = partial(_upsert_changes, warehouse, first_kept=first_kept)
    with cached(day_totals(readings, cities)) as totals:
        run_concurrently(
            warehouse.spark,
            lambda: upsert("daily_report", build_daily_reports(totals)),
            lambda: upsert("monthly_avg_by_status", compute_status_means(totals)),
        )
    daily = warehouse.writable("daily_report")
    upsert(
        "monthly_extremes",
        find_monthly_extremes(
            daily.read(_get_partitions_before(daily, first_kept)), cities
        ),
    )

    warehouse.close_months(months)
    for name, days in zip(ARCHIVED_TABLES, copied_days):
        warehouse.writable(name).clear(days)
    warehouse.day_totals.clear(copied_days[0])
