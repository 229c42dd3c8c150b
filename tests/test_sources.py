"""Tests for CSV and JSON I/O, topics and working directories."""

from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import AnalysisException, PySparkException

from skyledger.schemas import STORE_TABLES
from skyledger.sources import folders, text_files
from skyledger.sources.snapshot import Snapshot
from skyledger.sources.topics import (
    FolderTopic,
    KafkaTopic,
    kafka_envelopes,
    open_topic,
)
from skyledger.sources.warehouse import Warehouse, open_history
from skyledger.streaming.batches import start
from tests.builders import make_envelopes_df, list_data_files, make_df, collect_rows
from tests.comparing import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'a, "b"',
    "two\nlines",
    "a\r\nb",
    "back\\",
    '\\"',
    "#æ🌧",
]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    schema = "id bigint, text string"
    text_files.write_csv(make_df(spark, schema, rows).coalesce(1), f"{tmp_path}/csv")
    assert_same_rows(text_files.read_csv(spark, f"{tmp_path}/csv", schema), rows)


def test_json_records_include_explicit_nulls(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    schema = "id bigint, text string"
    text_files.write_json(make_df(spark, schema, rows), f"{tmp_path}/json")
    assert_same_rows(
        text_files.read_json_records(spark, f"{tmp_path}/json", schema), rows
    )
    assert any(
        '"text":null' in file.read_text("utf-8") for file in list_data_files(tmp_path)
    )


def test_location_lists_are_read_by_column_name_as_latin_1(spark, tmp_path):
    csv_by_path = {
        tmp_path
        / "a.csv": "city,lat,lng,country\nKøge,55.46,12.18,DK\nKøge,55.46,12.18,DK\n",
        tmp_path / "b.csv": 'lng,city,lat\r\n10.2,"Århus, C",56.1\r\n',
    }
    for path, text in csv_by_path.items():
        path.write_bytes(text.encode("latin-1"))
    locations_df = text_files.read_location_lists(spark, list(map(str, csv_by_path)))
    expected = [("Køge", "55.46", "12.18")] * 2 + [("Århus, C", "56.1", "10.2")]
    assert_same_rows(locations_df.drop("location_id"), expected)
    assert locations_df.select("location_id").distinct().count() == 3


def test_folder_topic_deduplicates_overlapping_appends(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    topic.append(make_envelopes_df(spark, b"1", b"2"))
    topic.append(make_envelopes_df(spark, b"2", b"3", first_seq=2))
    assert_same_rows(
        topic.read().select("seq", "value"), [(1, b"1"), (2, b"2"), (3, b"3")]
    )


def test_append_rejects_duplicate_seq_from_different_publisher(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    topic.append(make_envelopes_df(spark, b"1"))
    with pytest.raises(PySparkException, match="position 1 is already taken"):
        topic.append(make_envelopes_df(spark, b"2", b"3").replace(1, 2, "publisher_id"))
    assert topic.read().count() == 1


def test_append_rejects_duplicate_seq_with_different_payload(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    topic.append(make_envelopes_df(spark, b"1"))
    with pytest.raises(PySparkException, match="position 1 is already taken"):
        topic.append(make_envelopes_df(spark, b"2"))


def test_folder_topic_rejects_mixed_batch_and_streaming_writes(spark, tmp_path):
    source, target = (
        FolderTopic(spark, f"{tmp_path}/{name}") for name in ("source", "target")
    )
    source.append(make_envelopes_df(spark, b"1"))
    start(
        target.stream_writer(source.read_stream()), f"{tmp_path}/state", None
    ).awaitTermination()
    with pytest.raises(ValueError, match="is a stream's sink"):
        target.append(make_envelopes_df(spark, b"2", first_seq=2))
    with pytest.raises(ValueError, match="holds appended files"):
        source.stream_writer(target.read_stream())


def test_kafka_sequence_numbers_are_unique_and_preserve_partition_order(spark):
    records_df = spark.sql(
        "SELECT *, TIMESTAMP '2024-10-06 02:15:00Z' AS timestamp, X'31' AS value "
        "FROM VALUES (0, 0L), (1, 0L), (0, 1L), (1, 9000000000L) records(partition, offset)"
    )
    rows = collect_rows(kafka_envelopes(records_df))
    sequence_numbers = [row[0] for row in rows]
    assert sequence_numbers == sorted(set(sequence_numbers))
    assert rows[1][1:] == (1, "2024-10-06 02:15", b"1")


def test_kafka_source_is_rate_limited_and_sink_omits_key():
    mock_spark, mock_df = Mock(), Mock()
    topic = KafkaTopic(
        mock_spark, "one.invalid:9092", "weather", messages_per_batch=500
    )
    with patch("skyledger.sources.topics.kafka_envelopes"):
        topic.read_stream()
    options = mock_spark.readStream.format("kafka").options.call_args.kwargs
    assert (options["subscribe"], options["startingOffsets"]) == ("weather", "latest")
    assert options["maxOffsetsPerTrigger"] == "500"
    topic.stream_writer(mock_df)
    mock_df.select.assert_called_once_with("value")


def test_open_topic_parses_uris(spark):
    kafka_topic = KafkaTopic(
        spark, "one.invalid:9092,two.invalid:9092", "weather", "latest", 500
    )
    assert (
        open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/weather", 500)
        == kafka_topic
    )
    assert open_topic(spark, "hdfs:///topics/a") == FolderTopic(
        spark, "hdfs:///topics/a"
    )
    with pytest.raises(ValueError, match="expected kafka"):
        open_topic(spark, "kafka://one.invalid:9092")


def test_open_history_detects_snapshot_or_warehouse(spark, odd, warehouse, tmp_path):
    warehouse.import_tables(Snapshot(spark, odd), ["city"])
    assert isinstance(open_history(spark, odd), Snapshot)
    assert isinstance(open_history(spark, f"{tmp_path}/warehouse"), Warehouse)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        open_history(spark, f"{tmp_path}/misspelt").cities()


def test_imported_warehouse_readings_match_source(spark, odd, warehouse):
    snapshot = Snapshot(spark, odd)
    warehouse.import_tables(snapshot, STORE_TABLES)
    expected_df = snapshot.readings()
    assert_same_rows(warehouse.readings().select(expected_df.columns), expected_df)
    with pytest.raises(ValueError, match="already holds city"):
        warehouse.import_tables(snapshot, STORE_TABLES)


def test_materialize_writes_to_configured_shared_directory(spark):
    shared_dir = folders.shared_folder(spark)
    assert shared_dir == spark.conf.get("spark.checkpoint.dir", shared_dir)
    (file,) = folders.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert (
        Path(shared_dir.removeprefix("file:"))
        in Path(file.removeprefix("file://")).parents
    )


def test_cluster_without_shared_directory_raises_error():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.shared_folder(mock_spark)
