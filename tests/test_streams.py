"""Test that streams recover from failures and that batch boundaries do not affect their output."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.jobs.load import load_messages
from skyledger.operators.integrity import repeated_keys
from skyledger.plans import streams
from skyledger.plans.sql_fragments import VALIDATED_MESSAGES
from skyledger.plans.workspace import read_report_listing
from skyledger.schemas import REPORT_TABLES, STORE_TABLES
from skyledger.sources.snapshot import Snapshot
from skyledger.sources.topics import FolderTopic
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import alerts, sessions, views
from skyledger.streaming.bridge import start_bridge
from skyledger.streaming.ingest import start_ingest
from tests.builders import (
    make_envelopes_df,
    list_data_files,
    make_message,
    collect_rows,
)
from tests.comparing import assert_matches_sql, open_tables, run_sql
from tests.measuring import count_shuffled_and_written_rows

STREAMING_TABLES = {
    "hourly_summary": (views.start_hourly_summary, views.hourly_summary_table),
    "sliding_wind": (views.start_sliding_wind, views.sliding_wind_table),
    "latest_conditions": (views.start_latest_conditions, views.latest_conditions_table),
    "drop_repeats": (views.start_distinct_readings, views.distinct_readings_table),
    "city_sessions": (sessions.start_sessions, sessions.sessions_table),
    "late_readings": (alerts.start_late_readings, alerts.late_readings_table),
    "monthly_records": (alerts.start_monthly_records, alerts.monthly_records_table),
}


def start_reports(rows: DataFrame, path: str, state: str):
    return start_ingest(
        rows, Warehouse(rows.sparkSession, path), state, with_reports=True
    )


def delete_last_commit(state: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the batch commits."""
    for commits_dir in state.rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, f"{tmp_path}/topic")


@pytest.fixture
def feed_roughly(spark, odd, topic, tmp_path):
    """Return a function that streams edge-case messages in three batches, replaying the second."""
    messages_df = Snapshot(spark, odd).table("weather_messages")
    state = tmp_path / "state"

    def feed_batches(run_stream: Callable[[DataFrame, str], None]) -> None:
        for batch_index, seq_range in enumerate(
            [(0, 300), (301, 1500), (1501, 10_000)]
        ):
            topic.append(messages_df.filter(F.col("seq").between(*seq_range)))
            run_stream(topic.read_stream(), str(state))
            if batch_index == 1:
                delete_last_commit(state)

    return feed_batches


@pytest.mark.parametrize("name", STREAMING_TABLES)
def test_streaming_table_matches_batch_result(spark, odd, tmp_path, feed_roughly, name):
    start_stream, open_table = STREAMING_TABLES[name]
    path = f"{tmp_path}/table"
    options = {"history": Snapshot(spark, odd)} if name == "monthly_records" else {}
    feed_roughly(
        lambda rows, state: start_stream(
            rows, path, state, **options
        ).awaitTermination()
    )
    reference_sql = getattr(streams, f"STREAM_{name.upper()}_SQL")
    columns = open_tables(odd).sql(reference_sql).columns
    assert_matches_sql(
        open_table(spark, path).read().select(*columns), odd, reference_sql
    )


def test_ingest_writes_exactly_once_and_updates_reports(
    spark, odd, warehouse, topic, tmp_path, feed_roughly
):
    def run_ingest(rows, state):
        start_ingest(rows, warehouse, state, with_reports=True).awaitTermination()

    warehouse.import_tables(Snapshot(spark, odd), STORE_TABLES + REPORT_TABLES)
    feed_roughly(run_ingest)
    reports_df = read_report_listing(warehouse, warehouse.cities())
    assert_matches_sql(reports_df, odd, streams.INGEST_WITH_REPORTS_STREAM_SQL)
    validation_counts_sql = (
        "SELECT count(*) - count(reject_reason), count(reject_reason) FROM judged"
    )
    counts = warehouse.loaded_readings().count(), warehouse.quarantine.read().count()
    assert [counts] == run_sql(
        odd, f"WITH {VALIDATED_MESSAGES} {validation_counts_sql}"
    )
    assert repeated_keys(warehouse.table).isEmpty()

    files_before = list_data_files(tmp_path)
    run_ingest(topic.read_stream(), f"{tmp_path}/state")
    assert list_data_files(tmp_path) == files_before


def test_running_ingest_updates_monthly_reports_for_late_reading(
    spark, warehouse, tmp_path
):
    topic = FolderTopic(spark, f"{tmp_path}/topic", files_per_batch=1)
    readings = [
        ("30/10-2024-10:00", 10),
        ("02/11-2024-10:00", 0),
        ("01/10-2024-10:00", -5),
    ]
    for seq, (event_time, temperature) in enumerate(readings):
        topic.append(
            make_envelopes_df(
                spark, make_message("A", event_time, temperature), first_seq=seq
            )
        )
    query = start_ingest(
        topic.read_stream(), warehouse, f"{tmp_path}/state", with_reports=True
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    monthly_means = collect_rows(
        warehouse.table("monthly_avg_by_status"), "report_month", "avg_temp"
    )
    assert sorted(monthly_means) == [("2024-10-01", 2.5), ("2024-11-01", 0)]
    october_df = warehouse.monthly_extremes.read(["2024-10-01"])
    assert collect_rows(october_df, "min_temp", "max_temp") == [(-5, 10)]


def test_reports_include_data_loaded_between_micro_batches(
    spark, warehouse, topic, tmp_path
):
    def ingest_reading(seq, city, temperature):
        topic.append(
            make_envelopes_df(
                spark, make_message(city, temperature=temperature), first_seq=seq
            )
        )
        start_reports(
            topic.read_stream(), warehouse.root, f"{tmp_path}/state"
        ).awaitTermination()
        reports_df = read_report_listing(warehouse, warehouse.cities()).orderBy(
            "report", "subject"
        )
        return collect_rows(
            reports_df, "subject", F.coalesce("avg_temp", "min_temp", "max_temp")
        )

    ingest_reading(1, "A", 0)
    assert ingest_reading(2, "B", 6) == [
        ("A", 0),
        ("B", 6),
        ("B", 6),
        ("A", 0),
        ("Rain", 3),
    ]
    load_messages(
        warehouse,
        make_envelopes_df(spark, make_message("B", temperature=-4)),
        "in between",
    )
    assert ingest_reading(3, "A", 2) == [
        ("A", 1),
        ("B", 1),
        ("B", 6),
        ("B", -4),
        ("Rain", 1),
    ]


def test_bridge_routes_each_payload_to_exactly_one_topic(
    spark, odd, tmp_path, feed_roughly
):
    target_topic, dead_letter_topic = (
        FolderTopic(spark, f"{tmp_path}/{name}") for name in ("target", "dropped")
    )

    def run_bridge(rows, state):
        for query in start_bridge(rows, target_topic, dead_letter_topic, state):
            query.awaitTermination()

    feed_roughly(run_bridge)
    relayed_df = target_topic.read().select(
        "seq", F.col("value").cast("string").alias("payload")
    )
    assert_matches_sql(relayed_df, odd, streams.BRIDGE_RELAY_STREAM_SQL)
    assert_matches_sql(
        target_topic.read().union(dead_letter_topic.read()),
        odd,
        "FROM weather_messages",
    )


def test_late_message_merges_sessions_across_month_boundary(spark, topic, tmp_path):
    table = sessions.sessions_table(spark, f"{tmp_path}/table")

    def process_batch(first_seq, *payloads):
        topic.append(make_envelopes_df(spark, *payloads, first_seq=first_seq))
        query = sessions.start_sessions(
            topic.read_stream(), table.parts.path, f"{tmp_path}/state"
        )
        query.awaitTermination()
        return sorted(collect_rows(table.read(), "started_at", "last_at", "readings"))

    assert (
        len(
            process_batch(
                1,
                make_message(time="31/10-2024-23:00"),
                make_message(time="01/11-2024-01:00"),
            )
        )
        == 2
    )
    assert len(process_batch(3, None)) == 2
    merged_sessions = process_batch(4, make_message(time="31/10-2024-23:01"))
    assert merged_sessions == [("2024-10-31 23:00", "2024-11-01 01:00", 3)]


def test_out_of_order_message_is_recorded_without_alert(spark, topic, tmp_path):
    path = f"{tmp_path}/table"
    for seq, event_time in [(2, "27/10-2024-10:00"), (1, "27/10-2024-01:00")]:
        topic.append(
            make_envelopes_df(spark, make_message(time=event_time), first_seq=seq)
        )
        query = alerts.start_late_readings(
            topic.read_stream(), path, f"{tmp_path}/state"
        )
        query.awaitTermination()
    assert alerts.late_readings_table(spark, path).read().isEmpty()
    assert collect_rows(
        alerts.out_of_order_table(spark, path).read(), "seq", "last_seq"
    ) == [(1, 2)]


@pytest.mark.parametrize(
    "start", [start_reports, *(start for start, _ in STREAMING_TABLES.values())]
)
def test_single_city_batch_shuffles_and_writes_few_rows_with_large_state(
    spark, topic, tmp_path, start
):
    def process_batch(first_seq, *payloads):
        topic.append(make_envelopes_df(spark, *payloads, first_seq=first_seq))
        start(
            topic.read_stream(), f"{tmp_path}/table", f"{tmp_path}/state"
        ).awaitTermination()

    process_batch(
        1,
        *(
            make_message(f"City {n % 1000}", f"{n // 1000 + 1}/10-2024-08:00")
            for n in range(3000)
        ),
    )
    late_message = make_message("City 7", "2/10-2024-08:30", temperature=-20)
    assert (
        0
        < count_shuffled_and_written_rows(
            spark, lambda: process_batch(5000, late_message)
        )
        < 150
    )
