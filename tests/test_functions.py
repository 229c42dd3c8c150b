"""Test column expressions against Python reference implementations."""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from random import Random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from skyledger.functions import arguments, geo, numbers, statuses, times
from skyledger.functions.json_text import is_json, read_json, utf8_text
from skyledger.periods import days_of_month, local_date, utc_days_for_local_day
from tests.builders import make_df, make_message, collect_rows


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function and maps each input to its result."""

    def evaluate(column_fn, data_type, values):
        df = make_df(spark, f"value {data_type}", [(value,) for value in values])
        results = df.select(column_fn(F.col("value"))).collect()
        return {value: row[0] for value, row in zip(values, results)}

    return evaluate


def test_round_to_tenth_matches_python_round(apply):
    rng = Random(1)
    values = [step / 20 for step in range(-400, 2000)] + [1e300, 2.0**49 + 0.25, 5e-324]
    values += [rng.uniform(0, 10) * 10 ** rng.randint(-2, 12) for _ in range(2000)]
    assert apply(numbers.round_to_tenth, "double", values) == {
        v: round(v, 1) for v in values
    }


def test_means_are_rounded_once_and_half_away_from_zero(spark):
    pairs = [(total, count) for total in range(-30, 31) for count in range(1, 9)]
    pairs += [(49_999, 100_000), (-49_999, 100_000), (99_999 * 10**13, 10**13)]
    mean_col = numbers.mean_from_hundredths(F.col("total"), F.col("count"))
    actual = (
        make_df(spark, "total bigint, count bigint", [*pairs, (None, 0)])
        .select(mean_col)
        .collect()
    )
    expected = [
        (Decimal(total) / count).quantize(1, ROUND_HALF_UP) / 100
        for total, count in pairs
    ]
    assert [row[0] for row in actual] == [*expected, None]


@pytest.mark.parametrize(
    ("function", "kind", "expected"),
    [
        (
            numbers.plain_decimal,
            "string",
            {" +055.40 ": 55.4, "-3": -3.0}
            | dict.fromkeys(["55,4", "55.", ".5", "1e3", "NaN", "5\n", "", None]),
        ),
        (
            numbers.shortest_decimal,
            "string",
            {"10.2100": "10.21", " +012 ": "12.0", "-00.50": "-0.5", "100.00": "100.0"},
        ),
        (
            numbers.display_number,
            "decimal(5,2)",
            {8: "8", 0: "0", 100: "100", -0.5: "-0.5", 4.05: "4.05", None: None},
        ),
        (
            statuses.precipitation_name,
            "double",
            {1.9: "Rain", 2: "Sleet", -0.5: "Drizzle", 7.99: "Hail", None: None}
            | dict.fromkeys([8, -1, 1e30], "Unknown"),
        ),
        (
            times.parse_wire_time,
            "string",
            dict.fromkeys(
                ["05/01-2024-09:07", " 5/1-2024-9:7"], datetime(2024, 1, 5, 9, 7)
            )
            | dict.fromkeys(
                ["31/02-2024-10:00", "05/11-2024-24:00", "05/11-2024-09:07:01"]
            )
            | dict.fromkeys(
                ["05/11-24-09:07", "05/11-2024-09:07 ", "01/01-0000-00:00", "", None]
            ),
        ),
        (
            times.parse_log_time,
            "string",
            {"29/02-2024-23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
            | dict.fromkeys(
                ["29/02-2023-10:00:00", "5/11-2024-09:07:01", "05/11-2024-09:07:60"]
            ),
        ),
        (
            times.parse_iso_time,
            "string",
            dict.fromkeys(
                [
                    "2024-10-06T02:15:00Z",
                    "2024-10-06T04:15:00+02:00",
                    "2024-10-06T02:15:00",
                ],
                datetime(2024, 10, 6, 2, 15),
            )
            | dict.fromkeys(["2024-13-01T00:00:00Z", "soon", None]),
        ),
        (
            times.format_iso_time,
            "timestamp_ntz",
            {
                "2024-10-06 02:15": "2024-10-06T02:15:00",
                "2024-10-06 02:15:01.25": "2024-10-06T02:15:01.250000",
            },
        ),
        (
            times.format_wire_time,
            "timestamp_ntz",
            {"2024-10-06 02:15:59.9": "06/10-2024-02:15"},
        ),
        (
            times.format_log_time,
            "timestamp_ntz",
            {"2024-10-06 02:15:59.9": "06/10-2024-02:15:59"},
        ),
        (
            times.hour_start,
            "timestamp_ntz",
            {"2024-10-06 02:15": datetime(2024, 10, 6, 2)},
        ),
        (
            times.hours_in_local_day,
            "date",
            {"2024-03-31": 23, "2024-06-01": 24, "2024-10-27": 25},
        ),
        (
            arguments.integer_value,
            "string",
            {" +007 ": 7, "-3": -3, "0" * 40 + "1": 1}
            | dict.fromkeys(["9" * 30, "1.0", "1_0", "\u0661", "1\n", "", None]),
        ),
        (
            arguments.date_value,
            "string",
            {"2024-02-29": date(2024, 2, 29)}
            | dict.fromkeys(
                ["2023-02-29", "2024-2-9", " 2024-02-09", "0000-01-01", "2024", None]
            ),
        ),
        (
            utf8_text,
            "binary",
            {"Køge".encode(): "Køge", "Køge".encode("latin-1"): None},
        ),
    ],
    ids=lambda argument: getattr(argument, "__name__", ""),
)
def test_column_function_returns_expected_values(apply, function, kind, expected):
    assert apply(function, kind, list(expected)) == expected


@pytest.mark.parametrize("zone", ["Europe/Copenhagen", "America/St_Johns"])
def test_local_time_handles_dst_transitions(apply, zone):
    step = timedelta(minutes=59, seconds=59.999999)
    timestamps = [datetime(2024, 3, 1) + i * step for i in range(6200)]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 500_000))
    assert apply(
        lambda ts_col: times.local_time(ts_col, zone), "timestamp_ntz", timestamps
    ) == {
        ts: ts.replace(tzinfo=timezone.utc)
        .astimezone(ZoneInfo(zone))
        .replace(tzinfo=None)
        for ts in timestamps
    }


def test_elapsed_seconds_are_rounded_down(apply):
    noon = F.lit("2024-01-01 12:00").cast("timestamp_ntz")
    expected = {
        "2024-01-01 12:00:01.9": 1,
        "2024-01-01 11:59:59.9": -1,
        "2024-01-01 12:00": 0,
    }
    actual = apply(
        lambda end: times.seconds_between(noon, end), "timestamp_ntz", list(expected)
    )
    assert actual == expected


def is_parseable(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_is_json_matches_python_for_brace_enclosed_fragments(apply):
    fragments = ["", "{", "}", "[", '"', "\\", ",", '"ø":', "1", '"complete":true']
    texts = sorted(
        {f"{{{''.join(contents)}}}" for contents in product(fragments, repeat=4)}
    )
    assert apply(is_json, "string", texts) == {
        text: is_parseable(text) for text in texts
    }


def test_is_json_matches_python_for_truncated_messages(apply):
    message = make_message(extra=[{"complete": True}, 'a"b\\']).decode()
    texts = [message[:end] for end in range(len(message) + 1)] + [
        message[start:] for start in range(40)
    ]
    texts += [
        "null",
        "42",
        '"x"',
        " [] ",
        "{'a': 1}",
        "{a: 1}",
        "01",
        "{} {}",
        "{}x",
        "[1,]",
    ]
    assert apply(is_json, "string", texts) == {
        text: is_parseable(text) for text in texts
    }


def test_json_type_mismatch_preserves_other_fields(spark):
    texts = [
        '{"a": "x", "b": 2}',
        '{"a": {"b": 9}, "b": 2}',
        '{"a": 1}',
        "[1]",
        '{"a": 1',
    ]
    df = make_df(spark, "text string", [(text,) for text in texts])
    parsed_df = df.select(read_json(F.col("text"), "a double, b double"))
    assert collect_rows(
        parsed_df, "document.a", "document.b", "is_json", "fits_schema"
    ) == [
        (None, 2, True, False),
        (None, 2, True, False),
        (1, None, True, True),
        (None, None, True, False),
        (None, None, False, False),
    ]


def test_map_bounds_are_inclusive_and_grid_cells_are_exact(spark):
    coordinates = [
        (54.45, 7.85),
        (54.7, 8.099999),
        (57.95, 15.25),
        (57.950001, 10),
        (None, 99),
    ]
    df = make_df(spark, "latitude decimal(9,6), longitude decimal(9,6)", coordinates)
    cells_df = df.filter(geo.is_within_map_bounds()).select(geo.grid_cell())
    assert collect_rows(cells_df) == [(0, 0), (1, 0), (14, 29)]
    assert collect_rows(df.filter(geo.is_outside_map_bounds())) == [(57.950001, 10)]


def test_local_day_starts_before_utc_day():
    assert local_date(datetime(2024, 10, 8, 22, 30)) == date(2024, 10, 9)
    assert utc_days_for_local_day(date(2024, 10, 27)) == {
        date(2024, 10, 26),
        date(2024, 10, 27),
    }
    assert utc_days_for_local_day(date(2024, 10, 27), "UTC") == {date(2024, 10, 27)}


@pytest.mark.parametrize("month", [0, 13])
def test_rejects_out_of_range_months(month):
    with pytest.raises(ValueError, match="1 to 12"):
        days_of_month(2024, month)
