"""Test each named query against its DuckDB SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from skyledger.plans.catalog import QUERIES, statement
from tests.comparing import assert_matches_sql

CASES = [
    (tables, name)
    for tables in ("small", "odd", "empty")
    for name in QUERIES
    if statement(name) or tables == "empty"
]

SORT_KEYS = {
    "daily_reports_listing": lambda row: (
        -row.report_date.toordinal(),
        row.city_name.encode(),
    ),
    "hourly_readings": lambda row: (row.city_name.encode(), row.recorded_hour),
    "local_time_means": lambda row: row.local_time,
    "weather_history": lambda row: row.recorded_at.max - row.recorded_at,
    "export_monthly_reports": lambda row: (row.report_month, row.weather_status),
}


def check(spark: SparkSession, folder: str, name: str, has_rows: bool) -> None:
    result_df = QUERIES[name](spark, folder)
    if statement(name):
        row_count = assert_matches_sql(result_df, folder, statement(name))
    else:
        row_count = result_df.count()
    assert bool(row_count) == has_rows


@pytest.fixture(scope="module")
def checks(request, spark, small, odd, empty):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    data_dirs = {"small": small, "odd": odd, "empty": empty}
    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_query_gives_the_stated_rows
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (dataset, name): pool.submit(
            check, spark.newSession(), data_dirs[dataset], name, dataset != "empty"
        )
        for dataset, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_gives_the_stated_rows(checks, tables, name):
    checks[tables, name].result()


@pytest.mark.parametrize("name", SORT_KEYS)
def test_query_results_are_sorted(spark, odd, name):
    keys = list(map(SORT_KEYS[name], QUERIES[name](spark, odd).collect()))
    assert len(set(keys)) > 1
    assert keys == sorted(keys)
