"""Idempotent jobs that refresh the three report tables.

Archived months are always skipped: the store holds only their late-arriving readings, and reports
built from those would overwrite the correct ones.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.domain import LOCAL_ZONE
from skyledger.jobs.load import LoadResult
from skyledger.operators.joins import filter_known_cities
from skyledger.operators.reports import (
    unpivot_extremes,
    build_daily_reports,
    day_totals,
    find_monthly_extremes,
    compute_link_totals,
    compute_status_means,
)
from skyledger.periods import days_of_month, local_date
from skyledger.session import cached, run_concurrently
from skyledger.sources.folders import materialize, short_lived_folder
from skyledger.sources.snapshot import HistorySource
from skyledger.sources.warehouse import Warehouse

BATCHES_PER_RECOUNT = 100


def _upsert_reports(
    warehouse: Warehouse,
    cities: DataFrame,
    daily: DataFrame,
    means: DataFrame,
    months: Collection[date] | None,
    only_widened: bool = False,
) -> None:
    """Upsert daily rows and means, then recompute the extremes of `months` from their daily rows.

    With `only_widened`, the stored extremes are assumed correct and the daily ranges can only have
    grown, so only the incoming rows are compared against them. Each month's extremes have their own
    partition, so overwriting it acts as an upsert.
    """

    def upsert_daily_and_extremes() -> None:
        # Incremental updates are appended as revisions; a full backfill is written in place.
        daily_table = (
            warehouse.daily_report if months else warehouse.daily_report.settled()
        )
        daily_table.upsert(daily)
        if only_widened:
            stored_extremes = unpivot_extremes(warehouse.monthly_extremes.read(months))
            candidates = daily.unionByName(stored_extremes, allowMissingColumns=True)
        else:
            candidates = daily_table.read(months)
        warehouse.monthly_extremes.replace(find_monthly_extremes(candidates, cities))

    run_concurrently(
        warehouse.spark,
        upsert_daily_and_extremes,
        lambda: warehouse.monthly_avg_by_status.upsert(means),
    )


def backfill_reports(history: HistorySource, warehouse: Warehouse) -> None:
    """Recompute the reports of every period that has readings, in one pass over the history."""
    warehouse.finish_rewrites()
    cities = history.cities()
    with cached(
        day_totals(warehouse.in_open_months(history.readings()), cities)
    ) as totals:
        _upsert_reports(
            warehouse,
            cities,
            build_daily_reports(totals),
            compute_status_means(totals),
            months=None,
        )


def refresh_current_reports(
    history: HistorySource,
    warehouse: Warehouse,
    run_time: datetime,
    time_zone: str = LOCAL_ZONE,
) -> None:
    """Run a scheduled refresh of today's daily reports and this month's means and extremes.

    The local date of `run_time` selects the periods, which are themselves UTC days and months.
    Nothing is written if the history has no readings.
    """
    warehouse.finish_rewrites()
    today = local_date(run_time, time_zone)
    cities = history.cities()
    month_days = days_of_month(today.year, today.month)
    if month_days[0] in warehouse.closed_months():
        return
    with cached(day_totals(history.readings(month_days), cities)) as totals:
        if (
            totals.isEmpty()
            and filter_known_cities(history.readings(), cities).isEmpty()
        ):
            return
        daily = build_daily_reports(totals.filter(F.col("report_date") == today))
        _upsert_reports(
            warehouse,
            cities,
            daily,
            compute_status_means(totals),
            months=month_days[:1],
        )


def _recompute_daily_totals(
    warehouse: Warehouse, days: set[date], reported_days: set[date]
) -> None:
    """Recompute the totals of `days` from readings. Links to unknown cities are only counted."""
    totals = compute_link_totals(warehouse.readings(days), F.col("recorded_date"))
    known_cities = warehouse.cities().select(F.col("id").alias("city_id"), F.col("id"))
    updates = {
        "city_id": F.col("id"),
        "reported": F.col("report_date").isin(sorted(reported_days)),
    }
    warehouse.day_totals.replace(
        totals.join(known_cities, "city_id", "left").withColumns(updates)
    )


def _update_daily_totals(
    warehouse: Warehouse,
    batch_totals: DataFrame,
    days: list[date],
    affected_days: set[date],
) -> set[date]:
    """Update the totals of `days`; return the `affected_days` that need a full report refresh.

    A day's totals are valid if their link count matches the store's. Otherwise the day is
    recomputed: its totals were never built, a batch was replayed or another job modified the day.
    Days whose totals are fragmented across many files are also recomputed.
    """
    totals_table = warehouse.day_totals
    links_table = warehouse.weather
    by_day = (
        totals_table.read(days)
        .unionByName(batch_totals, allowMissingColumns=True)
        .groupBy("report_date")
    )
    # Until a day has a temperature, its month's extremes may not have been written.
    is_reported = F.col("reported") & (F.col("temp_count") > 0)
    stored_counts, day_summaries, fragmented_days = run_concurrently(
        warehouse.spark,
        lambda: links_table.rows_per_partition(links_table.read(days)),
        lambda: by_day.agg(F.sum("links"), F.bool_or(is_reported)).collect(),
        lambda: totals_table.scattered(BATCHES_PER_RECOUNT),
    )
    aggregated_counts = {
        day: count for day, count, _ in day_summaries if str(day) not in fragmented_days
    }
    stale_days = {
        day for day in days if aggregated_counts.get(day) != stored_counts.get(str(day))
    }
    reported_days = {
        day for day, _, was_reported in day_summaries if was_reported
    } - stale_days
    if stale_days:
        totals_table.clear(day for day in stale_days if str(day) not in stored_counts)
        _recompute_daily_totals(warehouse, stale_days, affected_days)
    if valid_days := sorted(affected_days - stale_days):
        new_rows = batch_totals.filter(F.col("report_date").isin(valid_days))
        totals_table.append(new_rows.withColumn("reported", F.lit(True)))
    return affected_days - reported_days


def repair_reports(warehouse: Warehouse, load: LoadResult) -> None:
    """Upsert the daily reports for a load's UTC days, and the means and extremes for their months.

    The load's totals are added to the warehouse's running totals per day, city and status, which
    avoids rescanning earlier readings, even after a restart. The first load to affect a day upserts
    all of that day's cities; later loads upsert only the cities they contain.
    """
    months = {day.replace(day=1) for day in load.days} - warehouse.closed_months()
    if not months:
        return
    affected_days = {day for day in load.days if day.replace(day=1) in months}
    days = [day for month in months for day in days_of_month(month.year, month.month)]
    is_new = F.col("link_id").between(load.first_id, load.first_id + load.accepted - 1)
    new_totals = compute_link_totals(
        warehouse.readings(affected_days).filter(is_new), F.col("recorded_date")
    )
    with short_lived_folder(warehouse.spark, "totals") as temp_dir:
        batch_totals = materialize(new_totals, temp_dir)
        totals_table = warehouse.day_totals
        full_refresh_days = _update_daily_totals(
            warehouse, batch_totals, days, affected_days
        )
        changed_totals = totals_table.read(affected_days - full_refresh_days).join(
            batch_totals, ["report_date", "city_id"], "left_semi"
        )
        daily = build_daily_reports(
            totals_table.read(full_refresh_days)
            .unionByName(changed_totals)
            .dropna(subset="city_id")
        )
        means = compute_status_means(totals_table.read(days).dropna(subset="city_id"))
        _upsert_reports(
            warehouse,
            warehouse.cities(),
            daily,
            means,
            months,
            only_widened=not full_refresh_days,
        )
