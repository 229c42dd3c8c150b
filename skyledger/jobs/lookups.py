"""Read-only ad hoc queries against a snapshot, a warehouse or a database."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import local_days, reports
from skyledger.operators.readings import filter_by_city
from skyledger.periods import utc_days_for_local_day
from skyledger.sources.snapshot import HistorySource


def get_daily_temperature_curve(
    history: HistorySource, day: date, city_id: int | None = None
) -> DataFrame:
    """Return a local day's curve for one city or any: always 24 rows, null for missing hours."""
    readings = filter_by_city(history.readings(utc_days_for_local_day(day)), city_id)
    slots = local_days.compute_chart_slots(local_days.with_local_time(readings, day))
    curve = F.coalesce(F.first("curve"), local_days.empty_curve()).alias("curve")
    return local_days.explode_curves(
        local_days.build_any_city_curves(slots, history.cities()).agg(curve)
    )


def compute_report_statistics(
    history: HistorySource, day: date | None, month_days: list[date]
) -> DataFrame:
    """Compute the report job's statistics for a UTC day and a month's days, as one DataFrame.

    Either period may be omitted. Monthly extremes are derived from the stored daily reports.
    """
    cities = history.cities()
    stored_daily = history.table("daily_report")
    daily = reports.compute_daily_stats(history.readings([day] if day else []), cities)
    means = reports.compute_status_means(
        reports.compute_month_totals(history.readings(month_days), cities)
    )
    extremes = reports.find_monthly_extremes(
        stored_daily.filter(F.col("report_date").isin(month_days)), cities
    )
    return reports.union_reports(daily, means, extremes, cities)
