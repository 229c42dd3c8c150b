"""Tests for message parsing and the store's validation rules."""

import pytest

from skyledger.domain import PUBLISHED_STATUSES
from skyledger.functions.json_text import is_json
from skyledger.operators.messages import (
    judge_messages,
    parse_messages,
    get_rejected_messages,
)
from tests.builders import ARRIVAL_TIME, make_envelopes_df, make_message, collect_rows

# The invalid payloads are synthetic test data.
PAYLOADS_BY_REJECT_REASON = {
    None: [
        make_message(),
        make_message(city=""),
        make_message(city="\U0001f327" * 100),
        make_message(temperature=-273, precipitation=None),
        make_message(temperature=999.994, latitude=-999.9999994),
        make_message(temperature="1e9", time="garbage"),
        b'{"city": "Aarhus"}',
    ],
    "bad_json": [
        None,
        b"",
        b"{bad",
        b"\xff",
        make_message()[:-1],
        '{"city": "ø"}'.encode("latin-1"),
    ],
    "no_city": [
        b"42",
        b"null",
        b'[{"city": "x"}]',
        make_message(city=None, precipitation="Sleet"),
    ],
    "city_too_long": [make_message(city="x" * 101, precipitation="Sleet")],
    "bad_status": [
        make_message(precipitation=status, temperature=1e9)
        for status in ("Sleet", "rain", "")
    ],
    "overflow": [
        make_message(temperature=-999.995),
        make_message(wind_speed=10**400),
        make_message(latitude=1e3),
    ],
}


@pytest.mark.parametrize("reason", PAYLOADS_BY_REJECT_REASON)
def test_reject_reason_is_first_failed_rule(spark, reason):
    validated_df = judge_messages(
        make_envelopes_df(spark, *PAYLOADS_BY_REJECT_REASON[reason])
    )
    assert collect_rows(validated_df, "reject_reason") == [(reason,)] * len(
        PAYLOADS_BY_REJECT_REASON[reason]
    )


def test_numbers_are_rounded_as_exact_decimals(spark):
    payload = make_message(temperature=-2.675, wind_speed=1.005, latitude=55.1234565)
    validated_df = judge_messages(make_envelopes_df(spark, payload))
    actual = collect_rows(
        validated_df, "temperature_celsius", "wind_speed_ms", "latitude"
    )
    assert actual == [(-2.68, 1.01, 55.123457)]


def test_rounding_uses_digits_beyond_double_precision(spark):
    payload = b'{"city": "A", "temperature": 2.67499999999999999, "wind_speed": 999.99499999999999}'
    validated_df = judge_messages(make_envelopes_df(spark, payload))
    assert collect_rows(validated_df, "temperature_celsius", "wind_speed_ms") == [
        (2.67, 999.99)
    ]


def test_json_with_trailing_content_is_invalid(spark):
    suffixes = (b',"x":1', b',"complete":true}junk', b"],[1", b",2", b"}", b',"x')
    payloads = [b'{"city":"A"}' + suffix for suffix in suffixes] + [
        b'1,"document":{"city":"B"}'
    ]
    batch_df = make_envelopes_df(spark, *payloads)
    assert set(collect_rows(judge_messages(batch_df), "reject_reason")) == {
        ("bad_json",)
    }
    assert set(collect_rows(parse_messages(batch_df), "city")) == {(None,)}
    assert batch_df.filter(is_json(batch_df.value.cast("string"))).isEmpty()


def test_type_mismatch_does_not_affect_other_fields(spark):
    parsed_df = parse_messages(
        make_envelopes_df(
            spark, make_message(city=17, temperature="3.5", latitude="NaN")
        )
    )
    fields = collect_rows(
        parsed_df, "city", "temperature_celsius", "latitude", "wind_speed_ms"
    )
    assert fields == [("17", None, None, 3)]


def test_invalid_timestamp_falls_back_to_arrival_time(spark):
    parsed_df = parse_messages(
        make_envelopes_df(spark, make_message(), make_message(time="31/11-2024-10:00"))
    )
    times = collect_rows(parsed_df, "recorded_at", "time_imputed")
    assert times == [("2024-10-27 00:10", False), (ARRIVAL_TIME, True)]


def test_extended_status_list_accepts_more_and_rejected_rows_keep_payload(spark):
    payloads = [
        make_message(precipitation=status) for status in ("Sleet", "Unknown", "sleet")
    ]
    validated_df = judge_messages(
        make_envelopes_df(spark, *payloads), PUBLISHED_STATUSES
    )
    assert collect_rows(get_rejected_messages(validated_df), "seq", "value") == [
        (3, payloads[2])
    ]
