"""Scalability tests: partition sizes stay bounded and shuffles stay minimal as history grows."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.jobs.maintenance import delete_dangling
from skyledger.operators.integrity import repeated_keys, violations
from skyledger.operators.readings import latest_readings
from skyledger.operators.sizing import repartition_by_size
from skyledger.plans.catalog import QUERIES, statement
from skyledger.schemas import STORE_TABLES
from tests.builders import cities, collect_rows, make_store_tables
from tests.comparing import assert_matches_sql
from tests.measuring import count_shuffled_and_written_rows

READINGS, ROWS_PER_TASK = 6000, 500
CITIES = cities(*(f"City {number}" for number in range(50)))


def make_hourly_store_tables() -> dict[str, list[tuple]]:
    """Build tables with one reading per city per hour for five days spanning the end of DST."""
    start = datetime(2024, 10, 25)
    return make_store_tables(
        (
            n % 50 + 1,
            start + timedelta(hours=n // 50, minutes=n % 7),
            n % 23,
            n % 11,
            "Rain",
        )
        for n in range(READINGS)
    )


@pytest.fixture(scope="module")
def history(snapshot_of):
    return snapshot_of(city=CITIES, **make_hourly_store_tables())


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(
        {
            "spark.skyledger.rowsPerTask": str(ROWS_PER_TASK),
            "spark.sql.shuffle.partitions": "2",
        }
    )


def get_max_partition_size(df: DataFrame) -> int:
    return max(df.rdd.glom().map(len).collect())


def test_link_to_fact_join_has_bounded_partitions(history):
    readings_df = history.readings()
    assert readings_df.count() == READINGS
    assert get_max_partition_size(readings_df) <= ROWS_PER_TASK


def test_repartition_by_size_handles_special_characters_in_path(spark, tmp_path):
    spark.range(READINGS, numPartitions=1).write.parquet(f"{tmp_path}/Køge [1] 100%")
    assert (
        get_max_partition_size(
            repartition_by_size(spark.read.parquet(f"{tmp_path}/*"), "id")
        )
        <= 1.2 * ROWS_PER_TASK
    )


def test_day_curves_have_bounded_partitions(spark, history):
    curves_df = QUERIES["day_curves"](spark, history.folder)
    assert_matches_sql(curves_df, history.folder, statement("day_curves"))
    assert (
        get_max_partition_size(curves_df.filter(F.col("avg_temp").isNotNull()))
        <= ROWS_PER_TASK
    )


def test_any_city_day_curves_rank_readings_in_bounded_partitions(
    spark, history, capsys
):
    curves_df = QUERIES["any_city_day_curves"](spark, history.folder)
    curves_df.explain()
    plan_before_window = capsys.readouterr().out.partition("Window [")[2]
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", plan_before_window
    )
    assert min(map(int, partition_counts)) >= READINGS / ROWS_PER_TASK
    assert_matches_sql(curves_df, history.folder, statement("any_city_day_curves"))


def test_any_city_day_curves_semi_join_slots_without_sorting(
    spark, history, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    curves_df = QUERIES["any_city_day_curves"](spark, history.folder)
    curves_df.explain()
    plan_after_window = capsys.readouterr().out.partition("Window [")[0]
    assert "LeftSemi" in plan_after_window and "Sort" not in plan_after_window
    assert_matches_sql(curves_df, history.folder, statement("any_city_day_curves"))


def test_latest_known_city_per_hour_handles_edge_case_timestamps_and_ids(
    spark, snapshot_of
):
    min_id = -(2**63)
    max_id = 2**63 - 1
    unknown_id = 7
    rows = [
        (max_id, "00:10:00.000002"),
        (min_id, "00:10:00.000001"),
        (max_id - 1, "01:10"),
        (max_id, "01:10"),
        (min_id, "02:10"),
        (max_id, "02:10"),
        (unknown_id, "02:20"),
        (None, "02:30"),
    ]
    snapshot = snapshot_of(
        city=[
            (city_id, f"City {city_id}", "Denmark", 56, 9)
            for city_id in (min_id, max_id - 1, max_id)
        ],
        **make_store_tables(
            (city_id, f"2024-10-06 {time}", n, 1, "Rain")
            for n, (city_id, time) in enumerate(rows)
        ),
    )
    curves_df = QUERIES["any_city_day_curves"](spark, snapshot.folder).dropna()
    assert sorted(collect_rows(curves_df, "recorded_hour", "avg_temp")) == [
        (2, 0),
        (3, 2),
        (4, 4),
    ]


def test_latest_readings_do_not_sort_full_history(history, warehouse, capsys):
    warehouse.import_tables(history, STORE_TABLES)
    latest_readings(warehouse.readings(), warehouse.cities()).explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    scan_stage = plan_above_scan.rpartition("Exchange")[2]
    assert "HashAggregate" in scan_stage and "Sort" not in scan_stage


def test_latest_readings_handle_edge_case_timestamps_and_ids(snapshot_of):
    min_id, max_id = -(2**63), 2**63 - 1
    rows = [
        (1, min_id, "9999-12-30 23:59:59.000002"),
        (1, max_id, "9999-12-30 23:59:59.000001"),
        (2, max_id - 1, "2024-10-06 02:10"),
        (2, max_id - 2, "2024-10-06 02:10"),
        (3, 1, "1901-01-01 00:00"),
        (3, 2, None),
        (4, 4, None),
        (4, 3, None),
        (5, 5, "2024-10-06 02:35"),
        (5, 6, "2024-10-06 02:10"),
    ]
    snapshot = snapshot_of(
        city=CITIES,
        weather=[(n, city_id, fact_id) for n, (city_id, fact_id, _) in enumerate(rows)],
        weather_data=[
            (fact_id, time, n, None, "Rain")
            for n, (_, fact_id, time) in enumerate(rows)
        ],
    )
    latest_df = latest_readings(snapshot.readings(), snapshot.cities())
    actual = collect_rows(
        latest_df, "city_id", "weather_data_id", "temperature_celsius"
    )
    assert sorted(actual) == [(*rows[n][:2], n) for n in range(0, len(rows), 2)]


def test_scoring_needs_only_one_join_and_one_extra_shuffle_of_history(
    spark, snapshot_of
):
    snapshot = snapshot_of(city=CITIES[1:], **make_hourly_store_tables())
    scored_rows = []

    def collect_scores() -> None:
        scored_rows.extend(
            QUERIES["score_suspect_readings"](spark, snapshot.folder).collect()
        )

    expected_count = snapshot.table("weather").filter("city_id > 1").count()
    assert count_shuffled_and_written_rows(spark, collect_scores) < 4.8 * READINGS
    assert len(scored_rows) == expected_count


def test_integrity_checks_have_bounded_partitions(snapshot_of):
    tables = make_hourly_store_tables()
    links = tables["weather"] * 2
    facts = tables["weather_data"][::2]
    snapshot = snapshot_of(city=CITIES, weather=links, weather_data=facts)
    for check, expected_count in [
        (violations, 1.5 * READINGS),
        (repeated_keys, READINGS),
    ]:
        result_df = check(snapshot.table)
        assert result_df.count() == expected_count
        assert get_max_partition_size(result_df) <= ROWS_PER_TASK


def test_integrity_check_does_not_sort_links_by_skewed_city_key(
    snapshot_of, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    city_ids = [999, None, 999, *[1] * READINGS]
    tables = make_store_tables(
        (city_id, "2024-10-06 02:10", 8, 3, "Rain") for city_id in city_ids
    )
    violations_df = violations(snapshot_of(city=CITIES * 2, **tables).table)
    violations_df.explain()
    plan = capsys.readouterr().out
    assert "Join [city_id" in plan and "Sort [city_id" not in plan
    assert sorted(collect_rows(violations_df)) == [
        ("link_without_city", n, None) for n in (1, 2, 3)
    ]


def test_deleting_dangling_links_shuffles_only_their_keys(snapshot_of, warehouse):
    tables = make_hourly_store_tables()
    unknown_city_links = [
        (-fact_id, 999, fact_id) for fact_id in range(10, READINGS, 600)
    ]
    tables["weather"] += [
        *unknown_city_links,
        (-1, None, 1),
        (-2, 1, None),
        (-3, 1, READINGS + 1),
    ]
    warehouse.import_tables(snapshot_of(city=CITIES, **tables), STORE_TABLES)
    # The limit covers shuffling link and fact IDs, plus writing the links to the journal and back.
    assert (
        count_shuffled_and_written_rows(
            warehouse.spark, lambda: delete_dangling(warehouse)
        )
        < 4.5 * READINGS
    )
    remaining_ids = sorted(row.id for row in warehouse.table("weather").collect())
    assert remaining_ids == list(range(1, READINGS + 1))
