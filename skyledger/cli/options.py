"""`argparse` settings for the arguments shared by subcommands."""

from datetime import date, datetime

from skyledger.plans.catalog import QUERIES
from skyledger.streaming import alerts, sessions, views

LIVE_TABLES = {
    "hourly-summary": views.start_hourly_summary,
    "sliding-wind": views.start_sliding_wind,
    "latest-conditions": views.start_latest_conditions,
    "distinct-readings": views.start_distinct_readings,
    "sessions": sessions.start_sessions,
    "late-readings": alerts.start_late_readings,
    "monthly-records": alerts.start_monthly_records,
}

TOPIC_HELP = "a folder, or kafka://<servers>/<topic>"

# Options that have no default are required by the commands that take them.
OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "see the `queries` command",
    },
    "statement": {"help": "a Spark SQL statement"},
    "kind": {"choices": sorted(LIVE_TABLES)},
    "--tables": {"help": "folder of exported tables, or the root of a warehouse"},
    "--warehouse": {"help": "root folder of the writable tables"},
    "--locations": {"nargs": "+", "help": "Latin-1 CSV lists with city, lat and lng"},
    "--responses": {"help": "Parquet folder of recorded service calls"},
    "--endpoint": {"help": "URL of the forecast service's position query"},
    "--log": {"help": "the publisher's CSV log of timestamp, event and details"},
    "--source": {"help": f"topic to read: {TOPIC_HELP}"},
    "--target": {"help": f"topic to write: {TOPIC_HELP}"},
    "--dead-letters": {"help": f"topic for dropped payloads: {TOPIC_HELP}"},
    "--state": {"help": "folder in which the stream saves its position"},
    "--output": {"help": "folder to write to"},
    "--archive": {"help": "root folder of the archived facts and links"},
    "--where": {"help": "SQL condition on the rows to delete"},
    "--load-name": {"help": "names these messages; repeating a load adds nothing"},
    "--days": {"nargs": "+", "type": date.fromisoformat, "help": "UTC dates"},
    "--save": {
        "default": None,
        "help": "write the result to this folder instead of showing it",
    },
    "--interval": {
        "default": None,
        "help": "such as '1 minute'; if absent, catch up and stop",
    },
    "--batch-size": {
        "default": None,
        "type": int,
        "help": "Kafka messages or files per batch",
    },
    "--clock": {
        "default": None,
        "type": datetime.fromisoformat,
        "help": "UTC time to run as of",
    },
    "--day": {
        "default": None,
        "type": date.fromisoformat,
        "help": "a date as YYYY-MM-DD",
    },
    "--city-id": {"default": None, "type": int, "help": "one city instead of all"},
    "--year": {"default": None, "type": int},
    "--month": {"default": None, "type": int, "help": "1 to 12"},
    "--requests": {"default": None, "help": "Parquet files of page requests to answer"},
    "--statuses": {"default": None, "nargs": "+", "help": "the statuses to accept"},
    "--history": {
        "default": None,
        "help": "tables whose readings monthly-records starts from",
    },
    "--with-reports": {
        "default": False,
        "action": "store_true",
        "help": "also repair reports",
    },
}
