"""Tests for report refreshes, cascading deletes, alias merging, archiving and integrity audits."""

from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from skyledger.jobs.aliases import merge_aliases
from skyledger.jobs.archive import archive_months
from skyledger.jobs.load import load_messages
from skyledger.jobs.maintenance import audit_integrity, delete_cities, delete_facts
from skyledger.jobs.refresh import (
    backfill_reports,
    refresh_current_reports,
    repair_reports,
)
from skyledger.plans.reports import REPORT_BACKFILL_SQL, REPORT_REFRESH_CYCLE_SQL
from skyledger.plans.workspace import read_report_listing
from skyledger.schemas import REPORT_TABLES, STORE_TABLES
from skyledger.sources.snapshot import Snapshot
from skyledger.sources.tables import ParquetTable
from skyledger.sources.warehouse import Warehouse
from tests.builders import (
    cities,
    make_envelopes_df,
    list_data_files,
    make_message,
    collect_rows,
    make_store_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows

ALL_TABLES = STORE_TABLES + REPORT_TABLES
NOW = datetime(2024, 10, 8, 22, 30)

VALID_TABLES = {
    "city": cities("Kept", "Gone"),
    **make_store_tables(
        [
            (1, "2024-10-01 10:00", None, 1, "Rain"),
            (2, "2024-10-01 11:00", 4, 1, "Rain"),
            (2, "2024-10-02 11:00", -273, 1, "Rain"),
        ]
    ),
    "daily_report": [(1, "2024-10-01", 1, 2, 1.5), (2, "2024-09-01", 4, 4, 4)],
    "monthly_avg_by_status": [("2024-10-01", "Rain", 4)],
    "monthly_extremes": [
        (f"2024-{month}-01", min_city_id, 0, None, max_city_id, 9, None)
        for month, min_city_id, max_city_id in [
            ("08", 2, 1),
            ("09", 1, 2),
            ("10", 1, 1),
        ]
    ],
}


def get_row_counts(warehouse):
    return [warehouse.table(name).count() for name in ALL_TABLES]


def test_refresh_is_idempotent(spark, odd, warehouse):
    warehouse.import_tables(Snapshot(spark, odd), ALL_TABLES)
    for _ in range(2):
        refresh_current_reports(warehouse, warehouse, NOW)
    assert_matches_sql(
        read_report_listing(warehouse, warehouse.cities()),
        odd,
        REPORT_REFRESH_CYCLE_SQL,
    )


def test_backfill_completes_partially_written_reports(spark, odd, warehouse):
    history = Snapshot(spark, odd)
    refresh_current_reports(history, warehouse, NOW)
    backfill_reports(history, warehouse)
    assert_matches_sql(
        read_report_listing(warehouse, history.cities()), odd, REPORT_BACKFILL_SQL
    )


def test_refreshing_an_empty_store_writes_nothing(snapshot_of, warehouse, tmp_path):
    warehouse.import_tables(snapshot_of(**VALID_TABLES), ["city", *REPORT_TABLES])
    files_before = list_data_files(tmp_path)
    refresh_current_reports(warehouse, warehouse, NOW)
    assert list_data_files(tmp_path) == files_before


def test_delete_cities_preserves_facts_and_monthly_means(
    snapshot_of, warehouse, tmp_path
):
    warehouse.import_tables(snapshot_of(**VALID_TABLES), ALL_TABLES)
    delete_cities(warehouse, F.col("name") == "Gone")
    assert get_row_counts(warehouse) == [1, 3, 1, 1, 1, 1]
    files_before = list_data_files(tmp_path)
    delete_cities(warehouse, F.col("name") == "Gone")
    assert list_data_files(tmp_path) == files_before


def test_delete_facts_can_empty_a_day_partition(snapshot_of, warehouse, tmp_path):
    warehouse.import_tables(snapshot_of(**VALID_TABLES), STORE_TABLES)
    delete_facts(warehouse, F.col("temperature_celsius") == -273)
    for table in (warehouse.weather_data, warehouse.weather):
        assert collect_rows(table.read(), "day") == [("2024-10-01",)] * 2
    files_before = list_data_files(tmp_path)
    delete_facts(warehouse, F.col("temperature_celsius") == -273)
    assert list_data_files(tmp_path) == files_before


def test_audit_detects_duplicate_keys_in_otherwise_valid_tables(
    spark, snapshot_of, tmp_path
):
    tables_with_duplicates = {
        "city": cities("Kept", "Gone", "Kept"),
        "monthly_avg_by_status": [("2024-10-01", "Rain", 4), ("2024-10-01", "Rain", 5)],
    }
    counts = audit_integrity(
        snapshot_of(**VALID_TABLES | tables_with_duplicates), str(tmp_path)
    )
    assert counts == {"violations": 0, "repeated_keys": 2}
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/repeated_keys"),
        [
            ("city", '{"name":"Kept"}', 2),
            (
                "monthly_avg_by_status",
                '{"report_month":"2024-10-01","weather_status":"Rain"}',
                2,
            ),
        ],
    )


def test_merge_aliases_recovers_from_failure_and_removes_alias_references(
    snapshot_of, warehouse, tmp_path, monkeypatch
):
    warehouse.import_tables(
        snapshot_of(**VALID_TABLES | {"city": cities("Ry", " RY")}), ALL_TABLES
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "delete_matching", Mock(side_effect=OSError))
        merge_aliases(warehouse)
    merge_aliases(warehouse)
    assert get_row_counts(warehouse) == [1, 3, 3, 3, 1, 3]
    assert_same_rows(
        warehouse.table("weather").select("id", "city_id"), [(1, 1), (2, 1), (3, 1)]
    )
    daily_rows = collect_rows(
        warehouse.table("daily_report"), "report_date", "city_id", "avg_temp"
    )
    assert sorted(daily_rows) == [
        ("2024-09-01", 1, 4),
        ("2024-10-01", 1, 4),
        ("2024-10-02", 1, -273),
    ]
    extremes_df = warehouse.table("monthly_extremes")
    assert set(collect_rows(extremes_df, "min_city_id", "max_city_id")) == {(1, 1)}
    files_before = list_data_files(tmp_path)
    merge_aliases(warehouse)
    assert list_data_files(tmp_path) == files_before


def test_archive_recovers_from_partially_deleted_month(
    spark, snapshot_of, warehouse, tmp_path, monkeypatch
):
    temperature_by_day = {"2024-10-01": 2, "2024-10-31": 6, "2024-11-01": 9}
    tables = make_store_tables(
        (1, day, temperature, 1, "Rain")
        for day, temperature in temperature_by_day.items()
    )
    tables["weather"].append((4, 1, 404))
    warehouse.import_tables(snapshot_of(city=cities("A"), **tables), STORE_TABLES)
    archive = Warehouse(spark, f"{tmp_path}/archive")
    original_clear = ParquetTable.clear

    def clear_first_partition_then_fail(table, partitions):
        original_clear(table, [min(partitions)])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "clear", clear_first_partition_then_fail)
        archive_months(warehouse, archive, 2024, 11)
    archive_months(warehouse, archive, 2024, 11)
    assert (get_row_counts(warehouse), get_row_counts(archive)) == (
        [1, 1, 2, 2, 1, 1],
        [0, 2, 2, 0, 0, 0],
    )
    assert collect_rows(warehouse.table("monthly_avg_by_status"), "avg_temp") == [(4,)]
    files_before = list_data_files(tmp_path)
    archive_months(warehouse, archive, 2024, 11)
    assert list_data_files(tmp_path) == files_before
    with pytest.raises(ValueError, match="apart"):
        archive_months(warehouse, warehouse, 2024, 12)


def test_late_reading_does_not_overwrite_reports_for_archived_month(
    spark, snapshot_of, warehouse, tmp_path
):
    def get_avg_temps(table_name: str) -> list[float]:
        return [
            avg_temp
            for (avg_temp,) in sorted(
                collect_rows(warehouse.table(table_name), "avg_temp")
            )
        ]

    tables = make_store_tables([(1, "2024-10-27", 2, 1, "Rain")])
    warehouse.import_tables(snapshot_of(city=cities("A"), **tables), STORE_TABLES)
    archive = Warehouse(spark, f"{tmp_path}/archive")
    archive_months(warehouse, archive, 2024, 11)

    late_message = make_message("A", "27/10-2024-10:00", 8)
    on_time_message = make_message("A", "01/11-2024-10:00", 20)
    repair_reports(
        warehouse,
        load_messages(
            warehouse, make_envelopes_df(spark, late_message, on_time_message), "late"
        ),
    )
    assert get_avg_temps("daily_report") == [2, 20]
    refresh_current_reports(warehouse, warehouse, datetime(2024, 10, 27, 12))
    backfill_reports(warehouse, warehouse)
    assert (
        get_avg_temps("daily_report")
        == get_avg_temps("monthly_avg_by_status")
        == [2, 20]
    )

    archive_months(warehouse, archive, 2024, 11)
    assert (
        get_avg_temps("daily_report")
        == get_avg_temps("monthly_avg_by_status")
        == [5, 20]
    )
