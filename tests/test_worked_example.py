"""Check hand-computed results for twelve messages spanning a DST change and a month boundary."""

from datetime import date

import pytest

from skyledger.jobs.load import load_messages
from skyledger.jobs.refresh import backfill_reports
from skyledger.plans import readings, reports, web
from skyledger.sources.warehouse import Warehouse
from skyledger.sql_functions import register_sql_functions
from tests.builders import make_envelopes_df, make_message, collect_rows

MESSAGES = [
    make_message("Aarhus", "26/10-2024-22:30", 8, wind_speed=3.0, precipitation="Rain"),
    make_message(
        "Aarhus",
        "27/10-2024-00:10",
        6,
        wind_speed=4.0,
        precipitation="Snow",
        latitude=0,
    ),
    make_message("Aarhus", "27/10-2024-00:40", 7, wind_speed=5.0, precipitation="Rain"),
    make_message("Aarhus", "27/10-2024-01:40", 2, wind_speed=6.5, precipitation="Snow"),
    make_message(
        "Køge",
        "27/10-2024-00:05",
        -1,
        wind_speed=0.0,
        precipitation="Hail",
        latitude=55.46,
    ),
    make_message("Køge", "27/10-2024-00:05", -1, wind_speed=0.0, precipitation="Hail"),
    make_message(
        "Køge", "27/10-2024-00:50", 3, wind_speed=1.0, precipitation="Drizzle"
    ),
    make_message("Odense", "27/10-2024-09:00", 4, precipitation="Sleet"),
    make_message("Køge", "27/10-2024-10:00", 1000),
    make_message(None, "27/10-2024-11:00", 4),
    make_message("Køge", "31/10-2024-23:30", 8, wind_speed=0.0, precipitation="Rain"),
    make_message("Aarhus", "garbage", 5, wind_speed=1.5, precipitation="Drizzle"),
]
AARHUS, KOEGE = 1, 5


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("example"))
    warehouse = Warehouse(spark, warehouse_dir)
    load_messages(warehouse, make_envelopes_df(spark, *MESSAGES), "example")
    backfill_reports(warehouse, warehouse)
    return warehouse_dir


@pytest.fixture(scope="module")
def sql(spark, root):
    register_sql_functions(Warehouse(spark, root))
    return lambda statement: collect_rows(spark.sql(statement))


def test_first_valid_message_registers_city(spark, root):
    city_rows = sorted(collect_rows(web.export_city_list(spark, root)))
    assert city_rows == [
        (AARHUS, "Aarhus", 56.15, 10.21),
        (KOEGE, "Køge", 55.46, 10.21),
    ]


def test_weather_history_is_sorted_newest_first(sql):
    rows = sql("SELECT recorded_at, country FROM get_weather_data()")
    assert len(rows) == 9 and rows == sorted(rows, reverse=True)
    assert rows[0] == ("2024-11-01 12:00", "Denmark")


@pytest.mark.parametrize("argument", ["", "NULL"])
def test_unfiltered_daily_reports_are_sorted_newest_first(sql, argument):
    assert sql(f"SELECT * EXCEPT (city_id) FROM get_daily_reports({argument})") == [
        ("2024-11-01", "Aarhus", 5, 5, 5),
        ("2024-10-31", "Køge", 8, 8, 8),
        ("2024-10-27", "Aarhus", 2, 7, 5),
        ("2024-10-27", "Køge", -1, 3, 0.33),
        ("2024-10-26", "Aarhus", 8, 8, 8),
    ]


def test_daily_reports_filter_by_day_or_month(spark, root, sql):
    assert sql("SELECT city_name FROM get_daily_reports(DATE '2024-10-31')") == [
        ("Køge",)
    ]
    reports_df = reports.daily_reports_listing(spark, root, date(2024, 10, 27))
    assert collect_rows(reports_df, "city_name") == [("Aarhus",), ("Køge",)]
    assert reports.daily_reports_for_month(spark, root, 2024, 10).count() == 4
    with pytest.raises(ValueError, match="1 to 12"):
        reports.daily_reports_for_month(spark, root, 2024, 13)


def test_monthly_report_breaks_max_temperature_ties_by_date(sql):
    extremes = ("Køge", -1, "2024-10-27 00:00", "Aarhus", 8, "2024-10-26 00:00")
    means = {"Drizzle": 3, "Hail": -1, "Rain": 7.67, "Snow": 4}
    assert sql("SELECT * FROM get_monthly_report(2024, 10)") == [
        ("2024-10-01", status, mean, *extremes) for status, mean in means.items()
    ]


def test_hourly_readings_filter_by_day_and_city(spark, root, sql):
    assert sql("SELECT count(*) FROM get_hourly_weather(DATE '2024-10-27', NULL)") == [
        (6,)
    ]
    assert sql(
        f"SELECT count(*) FROM get_hourly_weather(DATE '2024-10-27', {KOEGE})"
    ) == [(3,)]
    hourly_df = readings.hourly_readings(spark, root, date(2024, 10, 27), AARHUS)
    assert collect_rows(hourly_df, "recorded_hour") == [
        ("00:00:00",),
        ("00:00:00",),
        ("01:00:00",),
    ]


def test_hourly_summary_breaks_status_ties_by_predefined_order(spark, root, sql):
    assert sql("SELECT * FROM get_hourly_weather_avg(DATE '2024-10-27')") == [
        (AARHUS, "Aarhus", "00:00:00", 6.5, 4.5, "Rain"),
        (AARHUS, "Aarhus", "01:00:00", 2, 6.5, "Snow"),
        (KOEGE, "Køge", "00:00:00", 0.33, 0.33, "Hail"),
    ]
    assert readings.hourly_summary(spark, root, date(2024, 10, 27), AARHUS).count() == 2


@pytest.mark.parametrize(
    ("query", "drawn"),
    [
        (readings.day_curves, [(AARHUS, 0, 8), (AARHUS, 2, 4.5), (KOEGE, 2, 3)]),
        (
            readings.hourly_mean_curves,
            [(AARHUS, 0, 8), (AARHUS, 2, 5), (KOEGE, 2, 0.33)],
        ),
        (readings.any_city_day_curves, [(0, 8), (2, 3)]),
    ],
)
def test_curves_merge_repeated_dst_hour(spark, root, query, drawn):
    curves_df = (
        query(spark, root).filter("local_date = DATE '2024-10-27'").drop("local_date")
    )
    assert sorted(collect_rows(curves_df.dropna())) == drawn


def test_panels_show_local_time_and_zero_wind_speed(spark, root):
    panels = sorted(collect_rows(web.export_city_panels(spark, root).drop("city_id")))
    assert panels == [
        (
            "Aarhus",
            "5",
            "1.5 m/s",
            "Drizzle",
            "13:00 01/11-2024",
            [8, 0, 4.5] + [0] * 21,
        ),
        ("Køge", "8", "0 m/s", "Rain", "00:30 01/11-2024", [0, 0, 3] + [0] * 21),
    ]
