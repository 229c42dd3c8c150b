"""Temporary warehouses for named queries that write data."""

from pyspark.sql import DataFrame

from skyledger.operators.reports import union_reports
from skyledger.schemas import REPORT_TABLES
from skyledger.sources.folders import work_folder
from skyledger.sources.snapshot import HistorySource
from skyledger.sources.warehouse import Warehouse


def create_working_copy(source: HistorySource, *tables: str) -> Warehouse:
    """Create a temporary warehouse seeded with copies of the given tables."""
    warehouse = Warehouse(source.spark, work_folder(source.spark, "warehouse"))
    warehouse.import_tables(source, tables)
    return warehouse


def read_report_listing(warehouse: Warehouse, cities_df: DataFrame) -> DataFrame:
    """Read the warehouse's three report tables and union them into one DataFrame."""
    return union_reports(*map(warehouse.table, REPORT_TABLES), cities_df)
