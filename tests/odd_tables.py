"""Synthetic tables of a few hundred rows each, dominated by edge cases.

The data is skewed, with over a third of the rows belonging to one city. It includes duplicate
timestamps, both DST transitions, orphaned foreign keys and frequent nulls in every nullable column.
The corrupted text values are also synthetic.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from skyledger.domain import STORED_STATUSES
from skyledger.operators.logs import (
    CONNECT_ATTEMPT,
    CONNECTED,
    CONNECTION_LOSS_EVENTS,
    LOSS_EVENTS,
)
from skyledger.operators.serving import GRAPH_ROUTE, LATEST_ROUTE, MONTHLY_ROUTE
from tests.builders import make_forecast_body, make_message

CITIES = [
    (1, "Århus", "Denmark", 56.15, 10.21),
    (2, "A\u030arhus ", None, 56.16, 10.2),
    (3, "århus", "Denmark", None, None),
    (4, 'Køge, "Nord"', "Denmark", 56.16, 10.2),
    (5, "", "Denmark", 54.45, 7.85),
    (6, "x" * 100, "Denmark", 57.95, 15.25),
    (7, "Null Island", "Denmark", 0, 0),
    (8, "Line\nbreak RC=1", "Denmark", 55.2, None),
    (9, "Silent", "Denmark", 56.2, 10.1),
    (0, "Zero", "Denmark", 56.15, 10.21),
    (-3, "Below", "Denmark", 55.7, 12.6),
    (10, "Off the map, in the grid", "Denmark", 55.1, 15.3),
    (2**40, "Far \U0001f327", "Denmark", 56.14, 10.22),
]
CITY_IDS = [1] * 7 + [2, 3, 4, 5, 6, 7, 8, 10, 0, -3, 2**40, 99]
CITY_NAMES = (
    ["Århus"] * 8 + [city[1] for city in CITIES] + ["Newtown", "newtown", " Newtown"]
)
DAYS = [
    "2024-03-31",
    "2024-09-30",
    "2024-10-05",
    "2024-10-09",
    "2024-10-27",
    "2024-11-07",
]
MINUTE_OFFSETS = [
    -121,
    -60,
    -1,
    0,
    0,
    30,
    59,
    60,
    90,
    150,
    180,
    330,
    331,
    780,
    1319,
    1380,
    1439,
]
TEMPERATURES = [None, -273, -12, -1, -0.01, 0, 0.01, 0.5, 8, 8, 19.99]
WINDS = [None, 0, 0.01, 4.5, 10, 999.99]
STATUSES = [None, None, "Rain", "Rain", "Snow", *STORED_STATUSES]


def _generate_timestamp(rng: Random) -> datetime:
    seconds = rng.choice([0] * 8 + [0.25, 59.999999])
    offset = timedelta(minutes=rng.choice(MINUTE_OFFSETS), seconds=seconds)
    return datetime.fromisoformat(rng.choice(DAYS)) + offset


def _generate_store_tables(rng: Random) -> dict[str, list[tuple]]:
    statuses = [*STATUSES, "Sleet", "Ash"]
    facts = [
        (
            fact_id,
            _generate_timestamp(rng),
            *map(rng.choice, (TEMPERATURES, WINDS, statuses)),
        )
        for fact_id in rng.sample(range(1600), 1500)
    ]
    linked_fact_ids = [
        *range(1400),
        *rng.choices(range(1700), k=150),
        *[facts[0][0]] * 60,
    ]
    links = [
        (link_id, rng.choice(CITY_IDS), fact_id)
        for link_id, fact_id in enumerate(linked_fact_ids)
    ]
    return {"city": CITIES, "weather_data": facts, "weather": links}


def _generate_report_tables(rng: Random) -> dict[str, list[tuple]]:
    days = [date(2024, 8, 25) + timedelta(days=offset) for offset in range(50)]
    return {
        "daily_report": [
            (city_id, day, *rng.choices(TEMPERATURES, k=3))
            for city_id in dict.fromkeys(CITY_IDS)
            for day in days
            if rng.random() < 0.8
        ]
        + [(1, "2023-09-10", None, 3, None), (1, "2023-12-31", -1, 1, 0)]
        + [(1, "2024-01-01", -2, 1, 0)],
        "monthly_avg_by_status": [
            (f"2024-{month:02}-01", status, rng.randint(-5, 15))
            for month in (7, 8, 9, 10)
            for status in ("Rain", "Sleet", "Snow")
        ],
        "monthly_extremes": [
            ("2024-06-01", 7, 1, "2024-06-02", 1, 30, "2024-06-03"),
            ("2024-08-01", 99, None, None, 99, 25.5, "2024-08-03 00:00:00.5"),
            ("2024-09-01", 98, -273, "2024-09-01", 7, None, None),
            ("2024-10-01", 4, -90, "2024-10-01", 99, 90, "2024-10-02"),
        ],
    }


def _generate_payload(rng: Random) -> bytes | None:
    if rng.random() < 0.1:
        latin1_payload = '{"city": "Køge"}'.encode("latin-1")
        schema_mismatches = [
            b"null",
            b"42",
            b'"text"',
            b"{}",
            b'[{"city": "x"}]',
            b'{"City": "x"}',
        ]
        return rng.choice(
            [
                None,
                b"",
                b" ",
                b"{'city': 'x'}",
                make_message()[:-9],
                latin1_payload,
                *schema_mismatches,
            ]
        )
    invalid_timestamps = [
        None,
        "",
        "31/11-2024-10:00",
        "05/11-2024-24:00",
        "2024-11-05T09:07",
        20241105,
    ]
    timestamps = [f"{_generate_timestamp(rng):%d/%m-%Y-%H:%M}"] * 40 + [
        " 5/10-2024-9:7",
        *invalid_timestamps,
    ]
    return make_message(
        rng.choice([*CITY_NAMES, *CITY_NAMES, None, 17, "x" * 101]),
        rng.choice(timestamps),
        rng.choice(
            [*TEMPERATURES, *TEMPERATURES, 2.675, -2.675, 999.994, 999.995, "3.5", [1]]
        ),
        wind_speed=rng.choice([*WINDS, *WINDS, 1.005, True, 1e300]),
        precipitation=rng.choice([*STATUSES, *STATUSES, "Sleet", "Unknown", "rain", 1]),
        latitude=rng.choice([None, 55.1234565, 56.15, 56.15, "56"]),
        extra={"city": "Decoy"},
    )


def _generate_forecast_tables(rng: Random) -> dict[str, list[tuple]]:
    def generate_body() -> str | None:
        if rng.random() < 0.2:
            schema_mismatches = [
                "{}",
                '{"ranges": 5}',
                '{"ranges": {"temperature-0m": [1]}}',
                "[]",
                "null",
            ]
            unknown_range_body = json.dumps(
                {"ranges": {"a/b": {"values": [1, "2", None]}}}
            )
            return rng.choice(
                [
                    None,
                    "",
                    "<html>",
                    make_forecast_body()[:-5],
                    unknown_range_body,
                    *schema_mismatches,
                ]
            )
        hours = ["2024-12-05T12:00:00Z", "2024-12-05T13:00:00Z"]
        return make_forecast_body(
            rng.choice(
                [[273.65, 280], [274.65, 271.5], [283.4, None], [None, 275], None, []]
            ),
            rng.choice(
                [[0.15], [0.25], [4.45, "x"], [7], [None], ["x"], 5, {"values": [1]}]
            ),
            rng.choice([[None], [1], [1.9], [2], [7], [8], [-0.5]]),
            rng.choice(
                [hours, hours, ["soon"], [{}, hours[1]], None, "now", {"ranges": {}}]
            ),
        )

    locations = [
        ("Århus", "56.1500", " 10.21 "),
        ("Århus", "+55", "012"),
        (' Køge, "Nord"\n', "-55.46", "12.18"),
        ("Łódź", "51.7", "19.4"),
        ("x" * 101, "55", "10"),
        ("Comma", "55,4", "10.4"),
        ("Unit", "55.4", "10.4 E"),
        ("", "55", "10"),
        (None, None, "n/a"),
    ]
    responses = [
        (
            fetch_id,
            location_id,
            attempt,
            _generate_timestamp(rng),
            rng.choice([200] * 7 + [None, 500, 503, 404]),
            generate_body(),
        )
        for fetch_id, location_id in enumerate(
            rng.choices([0] * 5 + list(range(11)), k=250)
        )
        for attempt in range(1, rng.choice([2, 2, 3, 9]))
    ]
    responses += [
        (250, 0, attempt, _generate_timestamp(rng), 503, None)
        for attempt in range(1, 9)
    ]
    rng.shuffle(responses)
    return {
        "locations": [
            (location_id, 1, *location, None, "")
            for location_id, location in enumerate(locations)
        ],
        "forecast_responses": [
            (response_id, *response) for response_id, response in enumerate(responses)
        ],
    }


def _generate_log_rows(rng: Random) -> list[tuple]:
    events = [
        None,
        "",
        *[CONNECTED, CONNECT_ATTEMPT] * 4,
        *CONNECTION_LOSS_EVENTS,
        *LOSS_EVENTS,
    ]
    templates = [
        "{}: timed out: twice",
        '{}: a, "b"\r\nc',
        "{} RC=4",
        "Dropping data for {}",
        "{}",
    ]
    rows = [
        (
            line_number,
            rng.choice([1, 1, 1, 2, 3]),
            rng.choice(
                [f"{_generate_timestamp(rng):%d/%m-%Y-%H:%M:%S}"] * 12
                + [None, "5/10-2024-09:07:00"]
            ),
            rng.choice(events),
            rng.choice(
                [None]
                + [template.format(rng.choice(CITY_NAMES)) for template in templates]
            ),
        )
        for line_number in range(600)
    ]
    return rows + rows[100:200]


def _generate_request_rows(rng: Random) -> list[tuple]:
    invalid_integers = [None, "", " ", "1.0", "x", "\u0661", "1\n", "9" * 30]
    edge_case_dates = [
        None,
        "2024-02-30",
        "2024-1-5",
        "20241005",
        "0001-01-01",
        "9999-12-31",
    ]
    return [
        (
            request_id,
            _generate_timestamp(rng),
            rng.choice([GRAPH_ROUTE, LATEST_ROUTE, MONTHLY_ROUTE, "/"]),
            rng.choice([*DAYS, *DAYS, *edge_case_dates]),
            rng.choice([*map(str, CITY_IDS), " +01 ", "9", None, *invalid_integers]),
            rng.choice(["2024"] * 12 + [" +2024", "-1", *invalid_integers]),
            rng.choice(
                ["6", "7", "8", "09", "10"] * 3 + ["0", "13", *invalid_integers]
            ),
        )
        for request_id in range(600)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return generated edge-case rows keyed by table name."""
    rng = Random(seed)
    messages = [
        (
            3 * seq,
            rng.choice([1, 1, 2]),
            _generate_timestamp(rng),
            _generate_payload(rng),
        )
        for seq in range(900)
    ]
    return {
        **_generate_store_tables(rng),
        **_generate_report_tables(rng),
        **_generate_forecast_tables(rng),
        "weather_messages": messages
        + [(seq + 5000, *rest) for seq, *rest in messages[:60]],
        "publisher_log": _generate_log_rows(rng),
        "page_requests": _generate_request_rows(rng),
    }
