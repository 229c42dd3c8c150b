"""Tests for polling the forecast service and converting its responses to messages."""

import io
import json
from datetime import datetime
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest

from skyledger.jobs import logbook, publish
from skyledger.jobs.end_to_end import forecasts_to_reports
from skyledger.operators.forecasts import validate_responses, normalise
from skyledger.plans import forecasts
from skyledger.schemas import EVENT_LOG_SCHEMA, MESSAGE_FIELDS
from skyledger.sources import forecast_service
from skyledger.sources.forecast_service import HttpTransport, RetryPolicy, attempts
from skyledger.sources.text_files import LATIN_1, read_csv
from skyledger.sources.topics import FolderTopic
from tests.builders import make_forecast_body, make_df, collect_rows
from tests.comparing import assert_same_rows, run_sql

LOCATIONS_SCHEMA = "location_id bigint, city string, lat string, lng string"


def responses(spark, *bodies, first_id=1):
    indexed_bodies = enumerate(bodies, first_id)
    rows = [
        (row_id, row_id, 1, 1, "2024-12-05 12:00:59", 200, body)
        for row_id, body in indexed_bodies
    ]
    return make_df(spark, publish.RESPONSES, rows)


@pytest.mark.parametrize(
    ("missing_as_zero", "missing"),
    [(True, (-273, 0, "Drizzle")), (False, (None, None, None))],
)
def test_normalise_handles_valid_missing_and_invalid_values(
    spark, missing_as_zero, missing
):
    expected = {
        make_forecast_body([283.4], [4.45], [1]): (10, 4.5, "Rain", None),
        make_forecast_body([275.65, "x"], [0.15], [2.9]): (2, 0.1, "Sleet", None),
        make_forecast_body([274.65], [0.25], [8]): (2, 0.2, "Unknown", None),
        make_forecast_body([None], None, [None]): (*missing, None),
        "{}": (*missing, None),
        make_forecast_body(wind=[]): (None, None, None, "bad_values"),
        make_forecast_body(code=["1"]): (None, None, None, "bad_values"),
        make_forecast_body(kelvin=280): (None, None, None, "bad_values"),
        "[]": (None, None, None, "bad_body"),
        '{},"x":1': (None, None, None, "bad_body"),
    }
    normalised_df = normalise(
        validate_responses(responses(spark, *expected)), missing_as_zero
    )
    actual = collect_rows(
        normalised_df, "temperature", "wind_speed", "precipitation", "reject_reason"
    )
    assert actual == list(expected.values())


def test_message_has_seven_fields_and_is_published_and_logged_once(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    log_path = f"{tmp_path}/log"
    locations_df = make_df(spark, LOCATIONS_SCHEMA, [(1, "Køge", "55.46", "12.18")])
    for _ in range(2):
        publish.publish_responses(
            responses(spark, make_forecast_body(), "[]", "<"),
            locations_df,
            topic,
            log_path,
        )
    ((payload,),) = collect_rows(topic.read(), "value")
    expected_values = ("Køge", 55.46, 12.18, 10, 4.5, "Rain", "05/12-2024-12:00")
    assert json.loads(payload) == dict(zip(MESSAGE_FIELDS, expected_values))
    assert b'"temperature":10,' in payload
    assert collect_rows(logbook.count_lost_readings(spark, log_path)) == [
        ("Køge", 1, 1, 0, 0)
    ]


def test_reading_publisher_log_preserves_duplicate_lines(spark, tmp_path):
    log_path = tmp_path / "log.csv"
    line = '05/12-2024-12:00:00,API Fetch Failed,"Ry: ""no"",\nway"\r\n'
    log_path.write_text(
        f"timestamp,event,details\r\n{line}{line},Queue Full,Dropping data for Ry\r\n"
    )
    assert collect_rows(logbook.count_lost_readings(spark, str(log_path))) == [
        ("Ry", 2, 0, 1, 0)
    ]
    summary_df = logbook.summarise_logs(spark, str(log_path), f"{tmp_path}/unreadable")
    assert collect_rows(summary_df, "event", "line_count") == [("API Fetch Failed", 2)]


def test_append_events_reads_only_affected_day_partitions(spark, tmp_path):
    # The header is deliberately invalid, so the job would fail if it read this file.
    (tmp_path / "day=2024-12-04").mkdir()
    (tmp_path / "day=2024-12-04/old.csv").write_text("wrong,header\n1,2\n")
    for _ in range(2):
        event_df = make_df(
            spark, EVENT_LOG_SCHEMA, [("05/12-2024-12:00:00", "Shutdown", "")]
        )
        logbook.append_events(event_df, str(tmp_path))
    assert logbook.read_events(spark, f"{tmp_path}/day=2024-12-05").count() == 1


def test_invalid_locations_are_quarantined_with_reject_reason(spark, tmp_path):
    locations_path = tmp_path / "list.csv"
    locations_path.write_text(
        'city,lat,lng\nGood,55,10\n,55,10\nComma,"55,4",10\nBlank,55,n/a\n'
    )
    valid_df = publish.load_locations(spark, [str(locations_path)], f"{tmp_path}/aside")
    assert collect_rows(valid_df, "city", "lat", "lng") == [("Good", 55, 10)]
    reasons_df = read_csv(spark, f"{tmp_path}/aside", None, LATIN_1).select(
        "reject_reason"
    )
    assert_same_rows(reasons_df, [("no_city",), ("bad_latitude",), ("bad_longitude",)])


def test_retries_back_off_and_stop_after_five(monkeypatch):
    backoff_delays = []
    monkeypatch.setattr(forecast_service, "time", Mock(sleep=backoff_delays.append))
    transport = Mock(side_effect=[TimeoutError(), *[(503, "busy")] * 9])
    statuses = [status for _, _, status, _ in attempts({}, transport, RetryPolicy())]
    assert statuses == [None, 503, 503, 503, 503, 503]
    assert backoff_delays == [1, 2, 4, 8, 16]
    transport.assert_called_with({}, 10)


def test_http_transport_adds_api_key_and_returns_error_responses(monkeypatch):
    http_error = HTTPError("", 429, "", None, io.BytesIO(b"slow down"))
    monkeypatch.setattr(
        forecast_service.request, "urlopen", Mock(side_effect=http_error)
    )
    # The URL and API key are dummy values.
    transport = HttpTransport("https://forecast.invalid/position", "made-up")
    assert transport({"coords": "POINT(1.0 2.0)"}, 3) == (429, "slow down")
    url = (
        "https://forecast.invalid/position?coords=POINT%281.0%202.0%29&api-key=made-up"
    )
    forecast_service.request.urlopen.assert_called_once_with(url, timeout=3)
    assert "made-up" not in repr(transport)


def test_polling_records_every_call_and_skips_failed_cities(spark, tmp_path):
    body = make_forecast_body()

    def fake_transport(query, timeout):
        assert query["datetime"] == "2024-12-31T23:00:00Z/2025-01-01T00:00:00Z"
        return int(query["coords"].removeprefix("POINT(")[:3]), body

    locations = [
        (7, "Fine", "55", "200"),
        (-(2**62), "Down", "55", "503"),
        (2**62, "No", "55", "404"),
    ]
    locations_df = make_df(
        spark, LOCATIONS_SCHEMA, [*locations, (9, "Unusable", "n/a", "200")]
    )
    responses_path = f"{tmp_path}/responses"
    log_path = f"{tmp_path}/log"
    poll_time = datetime(2024, 12, 31, 23, 45)
    policy = RetryPolicy(backoff_seconds=0)
    for _ in range(2):
        publish.poll_service(
            locations_df,
            poll_time,
            fake_transport,
            responses_path,
            log_path,
            policy,
            connections=2,
        )
    responses_df = spark.read.parquet(responses_path)
    assert_same_rows(
        responses_df.groupBy("http_status").count(), [(200, 2), (404, 2), (503, 12)]
    )
    assert responses_df.select("response_id").distinct().count() == 16
    assert responses_df.select("fetch_id").distinct().count() == 6
    assert logbook.read_events(spark, log_path).count() == 4


def test_pipeline_rerun_loads_only_new_responses(spark, tmp_path):
    locations_path = tmp_path / "list.csv"
    responses_path = f"{tmp_path}/responses"
    locations_path.write_text("location_id,city,lat,lng\n1,Aarhus,56.15,10.21\n")
    for response_id, kelvin in enumerate([283.15, 294.15], 1):
        responses(
            spark, make_forecast_body([kelvin]), first_id=response_id
        ).write.parquet(responses_path, "append")
        warehouse = forecasts_to_reports(
            spark, [str(locations_path)], responses_path, f"{tmp_path}/chain"
        )
    report = collect_rows(
        warehouse.table("daily_report"), "min_temp", "max_temp", "avg_temp"
    )
    assert report == [(10, 21, 15.5)]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_audit_log_lists_every_failure(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = run_sql(folder, forecasts.FAILURES_WITHOUT_DETAILS_SQL)
    log_rows = forecasts.failure_audit_log(spark, folder).collect()
    assert_same_rows([row[:3] for row in log_rows], expected)
    assert all(row.details for row in log_rows)
