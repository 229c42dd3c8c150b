"""Physical plan tests: scan pruning, skew handling, no cross joins or single-partition stages."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.plans.catalog import QUERIES
from skyledger.schemas import STORE_TABLES
from skyledger.sources.snapshot import Snapshot
from skyledger.sql_functions import register_sql_functions
from tests.measuring import count_shuffled_and_written_rows

# Queries with no intermediate writes, so a single physical plan covers all of their work.
SINGLE_PLAN_QUERIES = """
    plan_forecast_requests normalise_forecasts_keep_nulls forecast_revision_error parse_messages
    feed_quality_daily approx_arrival_lag daily_city_stats monthly_status_means monthly_extreme_days
    daily_reports_listing status_board latest_readings hourly_summary day_curves any_city_day_curves
    local_day_stats country_day_curves period_statistics serve_latest_requests
    serve_monthly_requests lost_readings_by_city reading_gaps interpolate_missing_hours frost_spells
    rolling_temperature_anomaly temperature_cube monthly_city_ranking approx_cities_per_status
    approx_weather_quantiles map_grid_hourly city_temperature_model
""".split()


@pytest.fixture(autouse=True)
def full_detail(as_if_large, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def find_file_scans(df: DataFrame, table: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table}[./].*", get_physical_plan(df))


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_cross_join_forced_broadcast_single_partition_or_python_udf(
    spark, small, name
):
    plan = get_physical_plan(QUERIES[name](spark, small))
    assert not re.findall("Cartesian|Broadcast|SinglePartition|Python|Pandas", plan)


@pytest.mark.parametrize(
    "name", ["daily_city_stats", "latest_readings", "hourly_summary"]
)
def test_readings_are_partially_aggregated_before_shuffle_by_city(spark, small, name):
    plan_lines = get_physical_plan(QUERIES[name](spark, small)).splitlines()
    join_index = next(
        i for i, line in enumerate(plan_lines) if "Join [weather_data_id" in line
    )
    shuffle_index = max(
        i for i, line in enumerate(plan_lines[:join_index]) if "Exchange" in line
    )
    assert "partial_" in plan_lines[shuffle_index + 1]


def test_daily_city_stats_prunes_unused_columns(spark, small):
    (scan,) = find_file_scans(QUERIES["daily_city_stats"](spark, small), "weather_data")
    assert "wind_speed_ms" not in scan and "weather_status" not in scan


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        (
            "hourly_readings",
            "weather_data",
            "GreaterThanOrEqual(recorded_at,2024-10-27",
        ),
        ("hourly_readings", "weather", "GreaterThanOrEqual(weather_data_id,"),
        (
            "local_time_means",
            "weather_data",
            "GreaterThanOrEqual(recorded_at,2024-10-26",
        ),
        (
            "sql_table_functions",
            "weather_data",
            "GreaterThanOrEqual(recorded_at,2024-10-05",
        ),
        (
            "daily_reports_for_month",
            "daily_report",
            "LessThanOrEqual(report_date,2024-09-30)",
        ),
        ("serve_latest_requests", "page_requests", "EqualTo(route,"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small, name, table, pushed):
    scans = find_file_scans(QUERIES[name](spark, small), table)
    assert scans and all(pushed in scan for scan in scans)


def test_single_day_warehouse_query_uses_only_partition_pruned_link_scans(
    spark, odd, warehouse
):
    warehouse.import_tables(Snapshot(spark, odd), STORE_TABLES)
    (file,) = warehouse.readings([date(2024, 10, 5)]).inputFiles()
    assert "day=2024-10-05" in file
    register_sql_functions(warehouse)
    hourly_df = spark.sql("SELECT * FROM get_hourly_weather_avg(DATE '2024-10-05', 1)")
    assert find_file_scans(hourly_df, "weather_data") == []
    all_statuses_scan, other_statuses_scan = find_file_scans(hourly_df, "weather")
    assert "Not(In(weather_status" in other_statuses_scan
    for scan in (all_statuses_scan, other_statuses_scan):
        assert re.search(r"PartitionFilters: \[[^\]]*= 2024-10-05", scan)
        assert "EqualTo(city_id,1)" in scan


def test_sql_functions_filter_links_by_day_before_shuffle(spark, medium):
    snapshot = Snapshot(spark, medium)
    link_count = snapshot.table("weather").count()
    register_sql_functions(snapshot)
    hourly_count_df = spark.sql(
        "SELECT count(*) FROM get_hourly_weather(DATE '2024-10-05')"
    )
    assert (
        0
        < count_shuffled_and_written_rows(spark, hourly_count_df.collect)
        < link_count / 4
    )


def test_hourly_summary_shuffles_once_after_join(spark, small, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    snapshot = Snapshot(spark, small)
    summary_df = QUERIES["hourly_summary"](spark, small)
    join_input_count = (
        snapshot.table("weather").count() + snapshot.table("weather_data").count()
    )
    assert (
        count_shuffled_and_written_rows(spark, summary_df.collect)
        < 1.55 * join_input_count
    )


def test_graph_requests_broadcast_only_requested_dates(spark, small):
    plan = get_physical_plan(QUERIES["serve_graph_requests"](spark, small))
    assert not re.findall("Cartesian|SinglePartition|Python|Pandas", plan)
    assert set(re.findall(r"BroadcastExchange.*\n.*keys=\[(\w+)#\d+\]", plan)) == {
        "local_date"
    }
    assert all("local_date" in join for join in re.findall("Broadcast.*Join.*", plan))


def test_payloads_are_repartitioned_before_parsing_only_when_configured(
    spark, small, configure
):
    assert "Exchange" not in get_physical_plan(QUERIES["parse_messages"](spark, small))
    configure({"spark.skyledger.parseTasks": "3"})
    assert QUERIES["parse_messages"](spark, small).rdd.getNumPartitions() == 3


def test_joined_sql_functions_avoid_global_sort(spark, small):
    assert "rangepartitioning" not in get_physical_plan(
        QUERIES["sql_table_functions"](spark, small)
    )


def test_payload_is_parsed_once_for_all_validation_rules(spark, small):
    plan = get_physical_plan(QUERIES["feed_quality_daily"](spark, small))
    assert plan.count("from_json(StructField(document") == 1


def test_lookup_join_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    join_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 999).alias("key")
    skewed_df = spark.range(60_000, numPartitions=6).select(
        join_key, F.xxhash64("id").alias("noise")
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)
