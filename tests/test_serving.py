"""Tests for serving page requests from a live warehouse and filtering queries by period."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from skyledger.jobs.lookups import get_daily_temperature_curve
from skyledger.operators.serving import GRAPH_ROUTE, LATEST_ROUTE, MONTHLY_ROUTE
from skyledger.plans import reports, web
from skyledger.plans.catalog import QUERIES
from skyledger.sources.snapshot import Snapshot
from tests.builders import (
    ARRIVAL_TIME,
    cities,
    make_envelope_rows,
    make_message,
    collect_rows,
    make_store_tables,
)
from tests.comparing import assert_same_rows

DAY = date(2024, 10, 27)


def test_requests_are_served_from_newly_ingested_data(spark, snapshot_of):
    request_params = [
        (GRAPH_ROUTE, "2024-10-27", "1", None, None),
        (LATEST_ROUTE, None, "1", None, None),
        (MONTHLY_ROUTE, None, None, "2024", "10"),
        (MONTHLY_ROUTE, None, None, "2024", "13"),
        ("/", None, None, None, None),
    ]
    tied_messages = [
        make_message("A", "27/10-2024-10:00", temperature) for temperature in (9, 5)
    ]
    snapshot = snapshot_of(
        city=cities("A"),
        **make_store_tables([(1, "2024-10-27 10:00", 1, 1, "Rain")]),
        weather_messages=make_envelope_rows(
            [*tied_messages, make_message("New", "01/10-2024-00:00", -7), b"{"]
        ),
        page_requests=[
            (request_id, ARRIVAL_TIME, *row)
            for request_id, row in enumerate(request_params)
        ],
    )
    graph, latest, monthly, invalid = sorted(
        collect_rows(web.serve_from_live_store(spark, snapshot.folder))
    )
    assert graph == (0, GRAPH_ROUTE, 200, [None] * 11 + [5] + [None] * 12, *[None] * 9)
    assert latest == (
        1,
        LATEST_ROUTE,
        200,
        None,
        "2024-10-27 10:00",
        5,
        3,
        "Rain",
        *[None] * 5,
    )
    assert monthly == (2, MONTHLY_ROUTE, 200, *[None] * 4, "Rain", 2, "New", -7, "A", 9)
    assert invalid == (3, MONTHLY_ROUTE, 400, *[None] * 10)


def test_graph_requests_scale_to_many_distinct_dates(spark, snapshot_of):
    days = [
        date.min,
        date.max,
        *(DAY + timedelta(offset) for offset in range(-50_000, 50_000)),
    ]
    snapshot = snapshot_of(
        city=cities("A"),
        **make_store_tables([(1, "2024-10-27 10:00", 1, 1, "Rain")]),
        page_requests=[
            (0, ARRIVAL_TIME, GRAPH_ROUTE, str(day), "1", None, None) for day in days
        ],
    )
    responses_df = web.serve_graph_requests(spark, snapshot.folder)
    assert len(responses_df._jdf.queryExecution().analyzed().toString()) < 100_000
    counts_df = responses_df.groupBy("http_status", F.col("temperatures")[11]).count()
    assert_same_rows(counts_df, [(200, 1, 1), (200, None, len(days) - 1)])


@pytest.mark.parametrize(
    ("name", "arguments", "condition"),
    [
        (
            "day_curves",
            {"day": DAY, "city_id": 1},
            f"local_date = '{DAY}' AND city_id = 1",
        ),
        ("any_city_day_curves", {"day": DAY}, f"local_date = '{DAY}'"),
        (
            "daily_city_stats",
            {"day": DAY, "city_id": 1},
            f"report_date = '{DAY}' AND city_id = 1",
        ),
        (
            "monthly_status_means",
            {"year": 2024, "month": 10},
            "report_month = '2024-10-01'",
        ),
        (
            "monthly_extreme_days",
            {"year": 2024, "month": 2},
            "report_month = '2024-02-01'",
        ),
    ],
)
def test_parameterized_query_matches_filtered_full_result(
    spark, small, name, arguments, condition
):
    expected = QUERIES[name](spark, small).filter(condition).collect()
    assert expected
    assert_same_rows(QUERIES[name](spark, small, **arguments), expected)


def test_day_without_readings_returns_24_null_hours(spark, empty):
    assert collect_rows(get_daily_temperature_curve(Snapshot(spark, empty), DAY)) == [
        (hour, None) for hour in range(24)
    ]


def test_period_statistics_defaults_to_current_local_year(spark, small):
    def get_report_periods(**kwargs):
        statistics_df = reports.period_statistics(spark, small, **kwargs)
        return set(collect_rows(statistics_df, "report", "period"))

    assert get_report_periods(day=DAY) == {("daily", "2024-10-27")}
    new_year = datetime(2023, 12, 31, 23, 30)
    assert get_report_periods(month=2, clock=new_year) == {
        ("min", "2024-02-01"),
        ("max", "2024-02-01"),
    }
    assert get_report_periods(year=1999) == set()
    with pytest.raises(ValueError, match="1 to 12"):
        get_report_periods(month=0)


def test_unknown_status_can_be_dominant_hourly_status(spark, snapshot_of):
    hourly_statuses = [
        ["Fog", "Fog", "Hail"],
        ["Fog", "Hail"],
        ["Fog", "Ash", None],
        ["Fog", None, None],
    ]
    readings = [
        (1, f"{DAY} 0{hour}:00", 0, 0, status)
        for hour, statuses in enumerate(hourly_statuses)
        for status in statuses
    ]
    folder = snapshot_of(city=cities("A"), **make_store_tables(readings)).folder
    for name in ("hourly_summary", "sql_table_functions"):
        rows = QUERIES[name](spark, folder, DAY).orderBy("recorded_hour").collect()
        assert [row.dominant_status for row in rows] == ["Fog", "Hail", "Ash", None]
