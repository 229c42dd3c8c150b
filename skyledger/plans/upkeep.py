"""Queries that audit the store, and run deletes, merges and archival on working copies of it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.domain import MISSING_TEMPERATURE_SENTINEL
from skyledger.functions.geo import is_outside_map_bounds
from skyledger.jobs.aliases import merge_aliases
from skyledger.jobs.archive import archive_months
from skyledger.jobs.maintenance import (
    audit_integrity,
    delete_cities,
    delete_dangling,
    delete_facts,
)
from skyledger.operators.integrity import find_deleted_rows, count_deletions_per_day
from skyledger.operators.joins import with_city_name
from skyledger.operators.reports import DAILY_VALUES
from skyledger.plans import sql_fragments as sql
from skyledger.plans.places import CITY_ALIAS_GROUPS_SQL
from skyledger.plans.workspace import create_working_copy
from skyledger.schemas import FOREIGN_KEYS, REPORT_TABLES, STORE_TABLES
from skyledger.sources.folders import work_folder
from skyledger.sources.warehouse import Warehouse, open_history

CITY_DAY = ["city_id", "report_date"]


def check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Return dangling foreign keys and facts that do not have exactly one link.

    The audit also checks every unique key; duplicates are written to a separate table and logged.
    """
    output_dir = work_folder(spark, "audit")
    audit_integrity(open_history(spark, folder), output_dir)
    reader = spark.read.schema("rule string, row_id bigint, period date")
    return reader.parquet(f"{output_dir}/violations")


CHECK_INTEGRITY_SQL = """
SELECT 'link_without_city' AS rule, id AS row_id, NULL::DATE AS period FROM weather
WHERE city_id NOT IN (SELECT id FROM city)
UNION ALL SELECT 'link_without_fact', id, NULL FROM weather
WHERE weather_data_id NOT IN (SELECT id FROM weather_data)
UNION ALL SELECT 'fact_without_link', id, NULL FROM weather_data
WHERE id NOT IN (SELECT weather_data_id FROM weather)
UNION ALL SELECT 'fact_with_many_links', id, NULL FROM weather_data
WHERE id IN (SELECT weather_data_id FROM weather GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'daily_without_city', city_id, report_date FROM daily_report
WHERE city_id NOT IN (SELECT id FROM city)
UNION ALL SELECT DISTINCT 'extreme_without_city', city_id, report_month
FROM (SELECT report_month, unnest([min_city_id, max_city_id]) AS city_id FROM monthly_extremes)
WHERE city_id NOT IN (SELECT id FROM city)"""


def delete_cities_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade-delete cities outside the map bounds and return the deleted rows."""
    source = open_history(spark, folder)
    warehouse = create_working_copy(
        source, "city", "weather", "daily_report", "monthly_extremes"
    )
    delete_cities(warehouse, is_outside_map_bounds())
    return find_deleted_rows(source.table, warehouse.table)


DELETE_CITIES_CASCADE_SQL = f"""WITH gone AS (
    SELECT id FROM city
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT ({sql.ON_MAP}))
SELECT 'city' AS table_name, id AS row_id, NULL::DATE AS period FROM gone
UNION ALL SELECT 'weather', id, NULL FROM weather WHERE city_id IN (FROM gone)
UNION ALL SELECT 'daily_report', city_id, report_date FROM daily_report WHERE city_id IN (FROM gone)
UNION ALL SELECT 'monthly_extremes', NULL, report_month FROM monthly_extremes
WHERE min_city_id IN (FROM gone) OR max_city_id IN (FROM gone)"""


def delete_readings_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Delete sentinel temperatures and their links; count deleted and remaining rows per day."""
    source = open_history(spark, folder)
    warehouse = create_working_copy(source, "weather_data", "weather")
    delete_facts(
        warehouse, F.col("temperature_celsius") == MISSING_TEMPERATURE_SENTINEL
    )
    return count_deletions_per_day(source.table, warehouse.table)


DELETE_READINGS_CASCADE_SQL = """
SELECT recorded_at::DATE AS recorded_date,
       count(DISTINCT f.id) FILTER (gone) AS facts_removed,
       count(w.id) FILTER (gone) AS links_removed,
       count(DISTINCT f.id) FILTER (NOT gone) AS facts_left,
       count(w.id) FILTER (NOT gone) AS links_left
FROM (SELECT *, temperature_celsius IS NOT DISTINCT FROM -273 AS gone FROM weather_data) f
LEFT JOIN weather w ON w.weather_data_id = f.id GROUP BY 1"""


def delete_dangling_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delete rows that reference a missing city or fact and return the deleted rows."""
    source = open_history(spark, folder)
    warehouse = create_working_copy(source, "city", "weather_data", *FOREIGN_KEYS)
    delete_dangling(warehouse)
    return find_deleted_rows(source.table, warehouse.table)


DELETE_DANGLING_ROWS_SQL = """WITH known AS (SELECT id FROM city)
SELECT 'weather' AS table_name, id AS row_id, NULL::DATE AS period FROM weather
WHERE city_id NOT IN (FROM known) OR weather_data_id NOT IN (SELECT id FROM weather_data)
UNION ALL SELECT 'daily_report', city_id, report_date FROM daily_report
WHERE city_id NOT IN (FROM known)
UNION ALL SELECT 'monthly_extremes', NULL, report_month FROM monthly_extremes
WHERE min_city_id NOT IN (FROM known) OR max_city_id NOT IN (FROM known)"""


def _count_links_per_day(warehouse: Warehouse, name: str) -> DataFrame:
    return (
        warehouse.readings()
        .groupBy("city_id", "recorded_date")
        .count()
        .toDF(*CITY_DAY, name)
    )


def merge_city_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Merge aliases into canonical cities; return reading counts and reports per city and day."""
    warehouse = create_working_copy(open_history(spark, folder), "city", *FOREIGN_KEYS)
    merge_aliases(warehouse)
    counts_df = _count_links_per_day(warehouse, "readings")
    daily_df = counts_df.join(warehouse.table("daily_report"), CITY_DAY, "full")
    enriched_df = with_city_name(
        daily_df.fillna(0, "readings"), warehouse.cities(), "city"
    )
    return enriched_df.select(*CITY_DAY, "city", "readings", *DAILY_VALUES)


MERGE_CITY_ALIASES_SQL = f"""WITH {sql.READINGS}, places AS ({CITY_ALIAS_GROUPS_SQL}),
moved AS (
    SELECT canonical_id AS city_id, recorded_at, temperature_celsius, group_size
    FROM readings JOIN places USING (city_id)),
stored AS (
    SELECT report_date, canonical_id AS city_id,
           min(min_temp) AS min_temp, max(max_temp) AS max_temp,
           arg_min(avg_temp, d.city_id) AS avg_temp
    FROM daily_report d JOIN places USING (city_id) GROUP BY 1, 2),
fresh AS {sql.daily_reports_sql("moved WHERE group_size > 1")},
counts AS (SELECT city_id, recorded_at::DATE AS report_date, count(*) AS n FROM moved GROUP BY ALL)
SELECT city_id, report_date, name AS city, coalesce(n, 0) AS readings, min_temp, max_temp, avg_temp
FROM {sql.upsert_sql("stored", "fresh", "report_date, city_id")}
FULL JOIN counts USING (city_id, report_date) JOIN city ON id = city_id"""


def archive_closed_months(
    spark: SparkSession, folder: str, year: int = 2024, month: int = 11
) -> DataFrame:
    """Archive earlier months; return live and archived link counts and reports per city and day."""
    source = open_history(spark, folder)
    warehouse = create_working_copy(source, *STORE_TABLES, *REPORT_TABLES)
    archive = create_working_copy(source)
    archive_months(warehouse, archive, year, month)
    return (
        _count_links_per_day(warehouse, "live_links")
        .join(_count_links_per_day(archive, "archived_links"), CITY_DAY, "full")
        .join(warehouse.table("daily_report").drop("month"), CITY_DAY, "full")
        .fillna(0, ["live_links", "archived_links"])
    )


ARCHIVE_CLOSED_MONTHS_SQL = f"""WITH {sql.READINGS},
fresh AS {sql.daily_reports_sql("readings WHERE recorded_date < DATE '2024-11-01'")},
counts AS (
    SELECT city_id, recorded_at::DATE AS report_date,
           count(*) FILTER (recorded_at >= DATE '2024-11-01') AS live, count(*) - live AS archived
    FROM weather JOIN weather_data f ON f.id = weather_data_id GROUP BY 1, 2)
SELECT city_id, report_date, coalesce(live, 0) AS live_links,
       coalesce(archived, 0) AS archived_links, min_temp, max_temp, avg_temp
FROM {sql.upsert_sql("daily_report", "fresh", "report_date, city_id")}
FULL JOIN counts USING (city_id, report_date)"""
