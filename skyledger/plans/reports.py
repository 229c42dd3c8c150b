"""Queries that compute, maintain and list the daily and monthly reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs.lookups import compute_report_statistics
from skyledger.jobs.refresh import backfill_reports, refresh_current_reports
from skyledger.operators import reports
from skyledger.operators.readings import filter_by_city
from skyledger.periods import resolve_month_days
from skyledger.plans import sql_fragments as sql
from skyledger.plans.readings import LONGEST_DAY
from skyledger.plans.workspace import read_report_listing, create_working_copy
from skyledger.schemas import REPORT_TABLES
from skyledger.sources.folders import materialize
from skyledger.sources.snapshot import HistorySource
from skyledger.sources.warehouse import open_history


def _resolve_optional_month(
    year: int | None, month: int | None, clock: datetime | None = None
) -> list[date] | None:
    return (
        None
        if year is None and month is None
        else resolve_month_days(year, month, clock)
    )


def daily_city_stats(
    spark: SparkSession,
    folder: str,
    day: date | None = None,
    city_id: int | None = None,
) -> DataFrame:
    """Compute min, max and mean temperature per city and UTC day, with optional filters."""
    history = open_history(spark, folder)
    return reports.compute_daily_stats(
        filter_by_city(history.readings(day and [day]), city_id), history.cities()
    )


DAILY_CITY_STATS_SQL = f"""WITH {sql.READINGS}
SELECT report_date, city_id, name AS city, min_temp, max_temp, avg_temp
FROM {sql.daily_reports_sql("readings")} JOIN city ON id = city_id"""


def monthly_status_means(
    spark: SparkSession, folder: str, year: int | None = None, month: int | None = None
) -> DataFrame:
    """Compute the mean temperature of all readings per month and status, for one or all months."""
    history = open_history(spark, folder)
    readings_df = history.readings(_resolve_optional_month(year, month))
    return reports.compute_status_means(
        reports.compute_month_totals(readings_df, history.cities())
    )


MONTHLY_STATUS_MEANS_SQL = (
    f"WITH {sql.READINGS} SELECT * FROM {sql.monthly_means_sql('readings')}"
)


def monthly_extreme_days(
    spark: SparkSession, folder: str, year: int | None = None, month: int | None = None
) -> DataFrame:
    """Find the coldest and warmest city-day in the stored daily reports, for one or every month."""
    history = open_history(spark, folder)
    daily_df = history.table("daily_report")
    if days := _resolve_optional_month(year, month):
        daily_df = daily_df.filter(F.col("report_date").between(days[0], days[-1]))
    return reports.find_monthly_extremes(daily_df, history.cities())


MONTHLY_EXTREME_DAYS_SQL = f"SELECT * FROM {sql.monthly_extremes_sql('daily_report')}"


def period_statistics(
    spark: SparkSession,
    folder: str,
    day: date | None = None,
    year: int | None = None,
    month: int | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Compute the report job's statistics for a UTC day, a month or both, without writing them.

    If only one of `year` and `month` is given, the other is taken from `clock`. If no period is
    given, default to 27 October 2024 and its month.
    """
    if day is None and year is None and month is None:
        day = LONGEST_DAY
        year = LONGEST_DAY.year
        month = LONGEST_DAY.month
    return compute_report_statistics(
        open_history(spark, folder),
        day,
        _resolve_optional_month(year, month, clock) or [],
    )


PERIOD_STATISTICS_SQL = f"""WITH {sql.READINGS},
daily AS {sql.daily_reports_sql("readings WHERE recorded_date = DATE '2024-10-27'")},
means AS {sql.monthly_means_sql("readings WHERE report_month = DATE '2024-10-01'")},
extremes AS (FROM {sql.monthly_extremes_sql("daily_report")} WHERE report_month = DATE '2024-10-01')
{sql.report_listing_sql()}"""


def _upsert_into_copy(
    history: HistorySource, name: str, updates_df: DataFrame
) -> DataFrame:
    table = create_working_copy(history, name).writable(name)
    materialized_df = materialize(updates_df)
    table.upsert(materialized_df)
    merged_df = table.read().drop(table.partitioning.column)
    return reports.label_upsert_actions(
        history.table(name), materialized_df, merged_df, list(table.key)
    )


def upsert_daily_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert recomputed daily reports into a working copy and label each row's action."""
    updates_df = daily_city_stats(spark, folder).drop("city")
    return _upsert_into_copy(open_history(spark, folder), "daily_report", updates_df)


UPSERT_DAILY_REPORTS_SQL = f"""WITH {sql.READINGS}, fresh AS {sql.daily_reports_sql("readings")}
SELECT report_date, city_id, min_temp, max_temp, avg_temp, action
FROM {sql.upsert_sql("daily_report", "fresh", "report_date, city_id")}"""


def upsert_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert recomputed monthly means into a working copy and label each row's action."""
    updates_df = monthly_status_means(spark, folder)
    return _upsert_into_copy(
        open_history(spark, folder), "monthly_avg_by_status", updates_df
    )


UPSERT_MONTHLY_MEANS_SQL = f"""WITH {sql.READINGS}, fresh AS {sql.monthly_means_sql("readings")}
SELECT * FROM {sql.upsert_sql("monthly_avg_by_status", "fresh", "report_month, weather_status")}"""


def upsert_monthly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert recomputed monthly extremes into a working copy and label each row's action."""
    updates_df = monthly_extreme_days(spark, folder)
    return _upsert_into_copy(
        open_history(spark, folder), "monthly_extremes", updates_df
    )


UPSERT_MONTHLY_EXTREMES_SQL = f"""WITH fresh AS {sql.monthly_extremes_sql("daily_report")}
SELECT * EXCLUDE (min_city, max_city)
FROM {sql.upsert_sql("monthly_extremes", "fresh", "report_month")}"""


def report_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all three report tables from scratch using the stored history."""
    history = open_history(spark, folder)
    warehouse = create_working_copy(history)
    backfill_reports(history, warehouse)
    return read_report_listing(warehouse, history.cities())


REPORT_BACKFILL_SQL = f"""WITH {sql.READINGS},
daily AS {sql.daily_reports_sql("readings")},
means AS {sql.monthly_means_sql("readings")},
extremes AS {sql.monthly_extremes_sql("daily")}
{sql.report_listing_sql()}"""


def report_refresh_cycle(
    spark: SparkSession, folder: str, clock: datetime = datetime(2024, 10, 8, 22, 30)
) -> DataFrame:
    """Return all three report tables after one scheduled refresh at the given UTC time."""
    history = open_history(spark, folder)
    warehouse = create_working_copy(history, *REPORT_TABLES)
    refresh_current_reports(history, warehouse, clock)
    return read_report_listing(warehouse, history.cities())


REPORT_REFRESH_CYCLE_SQL = f"""WITH {sql.READINGS},
{sql.refreshed_reports_sql("readings", "SELECT DISTINCT DATE '2024-10-09' FROM readings")}"""


def daily_reports_listing(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """List the stored daily reports with city names, newest first, optionally for one day."""
    history = open_history(spark, folder)
    return reports.list_daily_reports(
        history.table("daily_report"), history.cities(), day
    )


DAILY_REPORTS_LISTING_SQL = """
SELECT report_date, city_id, name AS city_name, min_temp, max_temp, avg_temp
FROM daily_report JOIN city ON id = city_id ORDER BY report_date DESC, city_name"""


def daily_reports_for_month(
    spark: SparkSession, folder: str, year: int = 2024, month: int = 9
) -> DataFrame:
    """List one month of stored daily reports with city names."""
    history = open_history(spark, folder)
    return reports.list_daily_reports_for_month(
        history.table("daily_report"), history.cities(), year, month
    )


DAILY_REPORTS_FOR_MONTH_SQL = """
SELECT report_date, city_id, name AS city, min_temp, max_temp, avg_temp
FROM daily_report JOIN city ON id = city_id
WHERE year(report_date) = 2024 AND month(report_date) = 9"""


def stale_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find daily reports that are missing or no longer match the stored readings."""
    recomputed_df = materialize(daily_city_stats(spark, folder).drop("city"))
    return reports.find_stale_reports(
        recomputed_df, open_history(spark, folder).table("daily_report")
    )


STALE_REPORT_AUDIT_SQL = f"""WITH {sql.READINGS}, fresh AS {sql.daily_reports_sql("readings")}
SELECT report_date, city_id,
       CASE WHEN s.city_id IS NULL THEN 'missing'
            WHEN f.city_id IS NULL THEN 'unbacked'
            WHEN s.min_temp IS DISTINCT FROM f.min_temp OR s.max_temp IS DISTINCT FROM f.max_temp
              OR s.avg_temp IS DISTINCT FROM f.avg_temp THEN 'different' END AS finding,
       s.min_temp AS stored_min, s.max_temp AS stored_max, s.avg_temp AS stored_avg,
       f.min_temp AS fresh_min, f.max_temp AS fresh_max, f.avg_temp AS fresh_avg
FROM daily_report s FULL JOIN fresh f USING (report_date, city_id)
WHERE finding IS NOT NULL AND report_date IN (SELECT recorded_date FROM readings)"""


def status_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's lowest and highest temperature, as shown on the status board."""
    history = open_history(spark, folder)
    return reports.get_monthly_temperature_ranges(
        history.table("monthly_avg_by_status"), history.table("monthly_extremes")
    )


STATUS_BOARD_SQL = f"""WITH {sql.MONTHLY_REPORTS}
SELECT report_month, min(min_temp) AS lowest_temp, max(max_temp) AS highest_temp
FROM monthly GROUP BY ALL"""
