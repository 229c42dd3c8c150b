"""Tests for loading messages into the store: IDs, cities, quarantine and idempotent reloads."""

from unittest.mock import Mock

import pytest

from skyledger.jobs.load import load_messages, register_cities
from skyledger.jobs.quarantine import reprocess_status_rejections, route_messages
from skyledger.operators.cities import get_first_city_occurrences
from skyledger.operators.integrity import repeated_keys, violations
from skyledger.operators.messages import accepted, judge_messages
from skyledger.operators.readings import with_city
from skyledger.plans import messages, streams
from skyledger.schemas import STORE_TABLES
from skyledger.sources.tables import ParquetTable
from tests.builders import (
    cities,
    make_envelopes_df,
    list_data_files,
    make_message,
    collect_rows,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql


def assert_increasing_above(ids, lower_bound):
    assert ids == sorted(set(ids))
    assert ids[0] > lower_bound


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_ingest_stores_every_accepted_message_with_its_city(spark, request, tables):
    folder = request.getfixturevalue(tables)
    ingested_df = streams.ingest_stream(spark, folder)
    assert_matches_sql(
        ingested_df.drop("city_id"), folder, streams.INGESTED_READINGS_WITHOUT_IDS_SQL
    )
    existing_ids = dict(run_sql(folder, "SELECT name, id FROM city"))
    ((max_city_id,),) = run_sql(folder, "SELECT max(city_id) FROM weather")
    pairs = set(collect_rows(ingested_df, "city", "city_id"))
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    for name, city_id in pairs:
        assert (
            city_id == existing_ids[name]
            if name in existing_ids
            else city_id > max_city_id
        )


def test_batch_load_assigns_increasing_ids_in_sequence_order(spark, odd):
    loaded_df = messages.load_messages_batch(spark, odd)
    expected_sql = messages.LOADED_READINGS_WITHOUT_IDS_SQL
    assert_matches_sql(loaded_df.drop("weather_data_id", "link_id"), odd, expected_sql)
    ((max_link_id, max_fact_id),) = run_sql(
        odd, "SELECT max(id), max(weather_data_id) FROM weather"
    )
    rows = sorted(loaded_df.collect())
    assert_increasing_above([row.link_id for row in rows], max_link_id)
    assert_increasing_above([row.weather_data_id for row in rows], max_fact_id)


def test_new_city_ids_follow_first_accepted_message_order(spark, odd):
    cities_df = messages.register_cities(spark, odd)
    assert_matches_sql(
        cities_df.drop("id"), odd, messages.REGISTERED_CITIES_WITHOUT_IDS_SQL
    )
    readings_desc = sorted(
        run_sql(odd, messages.LOADED_READINGS_WITHOUT_IDS_SQL), reverse=True
    )
    first_seq_by_city = {name: seq for seq, name, *_ in readings_desc}
    rows = cities_df.collect()
    new_cities = sorted(
        (row for row in rows if row.is_new), key=lambda row: first_seq_by_city[row.name]
    )
    assert_increasing_above(
        [row.id for row in new_cities], max(row.id for row in rows if not row.is_new)
    )


def test_register_cities_is_idempotent(spark, warehouse):
    occurrences_df = get_first_city_occurrences(
        accepted(
            judge_messages(make_envelopes_df(spark, make_message(), make_message("B")))
        )
    )
    assert [register_cities(warehouse, occurrences_df) for _ in range(2)] == [2, 0]


def test_new_ids_do_not_collide_with_dangling_foreign_keys(
    spark, warehouse, snapshot_of
):
    dangling_links = [(1, 2, 2), (2, 3, 40)]
    warehouse.import_tables(
        snapshot_of(city=cities("Old"), weather=dangling_links), STORE_TABLES
    )
    load_messages(
        warehouse,
        make_envelopes_df(spark, *(make_message(f"New {n}") for n in range(50))),
        "new",
    )
    assert with_city(warehouse.readings(), warehouse.cities()).count() == 50


@pytest.mark.parametrize("failing", ["city", "weather"])
def test_retry_completes_partially_failed_load(spark, warehouse, monkeypatch, failing):
    batch_df = make_envelopes_df(
        spark,
        make_message("A"),
        b"{",
        make_message("B", "01/01-2020-00:00"),
        make_message("A"),
    )
    original_append = ParquetTable.append

    def append_with_failure(table, df):
        if table is getattr(warehouse, failing):
            original_append(table, df.limit(1))
            raise OSError("disk gone")
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk gone"):
        patch.setattr(ParquetTable, "append", append_with_failure)
        load_messages(warehouse, batch_df, "first")
    load_messages(warehouse, make_envelopes_df(spark, make_message("B")), "in between")
    load_result = load_messages(warehouse, batch_df, "first")

    assert (load_result.messages, load_result.accepted, len(load_result.days)) == (
        4,
        3,
        2,
    )
    city_counts_df = (
        with_city(warehouse.readings(), warehouse.cities()).groupBy("city").count()
    )
    assert_same_rows(city_counts_df, [("A", 2), ("B", 2)])
    assert collect_rows(warehouse.quarantine.read(), "value", "reject_reason") == [
        (b"{", "bad_json")
    ]
    assert (
        violations(warehouse.table).isEmpty()
        and repeated_keys(warehouse.table).isEmpty()
    )
    with pytest.raises(ValueError, match="already used"):
        load_messages(warehouse, batch_df.limit(2), "first")


def test_sparse_sequence_numbers_do_not_exhaust_ids(spark, warehouse):
    batch_df = make_envelopes_df(spark, make_message("A"), None, make_message("B"))
    batch_df = batch_df.withColumn("seq", batch_df.seq * 2**60)
    for load_id in ("first", "first", "second"):
        load_messages(warehouse, batch_df, load_id)
    ids_df = warehouse.readings().select("link_id", "city_id")
    assert_same_rows(ids_df, [(1, 1), (2, 2), (4, 1), (5, 2)])


def test_empty_load_writes_nothing(spark, warehouse, tmp_path):
    assert load_messages(warehouse, make_envelopes_df(spark), "none").messages == 0
    assert list(tmp_path.iterdir()) == []


def test_reprocessing_moves_only_newly_valid_messages_and_is_idempotent(
    spark, warehouse, tmp_path
):
    sleet_message, overflow_message = (
        make_message(temperature=value, precipitation="Sleet") for value in (1, 1000)
    )
    batch_df = make_envelopes_df(
        spark,
        make_message(),
        sleet_message,
        overflow_message,
        make_message(precipitation="sleet"),
        None,
    )
    route_messages(warehouse, batch_df, "archive")
    reprocess_status_rejections(warehouse)
    files = list_data_files(tmp_path)
    reprocess_status_rejections(warehouse)
    assert list_data_files(tmp_path) == files
    assert_same_rows(warehouse.accepted.read().select("seq"), [(1,), (2,)])
    assert_same_rows(warehouse.quarantine.read().select("seq"), [(3,), (4,), (5,)])


def test_reprocessed_readings_are_stored_and_reported_exactly_once_after_failure(
    spark, warehouse, monkeypatch
):
    def load_sleet_message(load_id, temperature):
        sleet_message = make_message(temperature=temperature, precipitation="Sleet")
        load_messages(warehouse, make_envelopes_df(spark, sleet_message), load_id)

    load_sleet_message("first", -1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            "skyledger.jobs.quarantine.repair_reports", Mock(side_effect=OSError)
        )
        reprocess_status_rejections(warehouse)
    load_sleet_message("second", 2)
    reprocess_status_rejections(warehouse)
    assert warehouse.readings().count() == 2 and warehouse.quarantine.read().isEmpty()
    assert collect_rows(warehouse.table("daily_report"), "min_temp", "max_temp") == [
        (-1, 2)
    ]
    monthly_means_df = warehouse.table("monthly_avg_by_status")
    assert collect_rows(monthly_means_df, "weather_status", "avg_temp") == [
        ("Sleet", 0.5)
    ]
