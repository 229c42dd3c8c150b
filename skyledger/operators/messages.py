"""Encoding, parsing and validation of weather reading messages.

All transformations are row-wise, support batch and streaming input, and never fail on a payload.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.domain import MAX_CITY_NAME_LENGTH, STORED_STATUSES
from skyledger.functions.json_text import json_decimal, read_json, utf8_text
from skyledger.functions.times import format_log_time, parse_wire_time
from skyledger.schemas import FACT_COLUMNS, MESSAGE_SCHEMA, MESSAGE_FIELDS

READING_COLUMNS = ("city", "latitude", "longitude", *FACT_COLUMNS)

# Maps each decimal column to its message field and stored scale.
DECIMAL_COLUMNS = {
    "latitude": ("latitude", 6),
    "longitude": ("longitude", 6),
    "temperature_celsius": ("temperature", 2),
    "wind_speed_ms": ("wind_speed", 2),
}
INTEGER_DIGITS = 3


def encode_messages(
    df: DataFrame, seq_col: str, arrived_at_col: str, publisher_id: int = 0
) -> DataFrame:
    """Serialise each row's seven message fields as UTF-8 JSON and wrap them in an envelope.

    `seq_col` and `arrived_at_col` name the columns holding the sequence number and arrival time.
    """
    payload = F.to_json(F.struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"})
    return df.select(
        F.col(seq_col).alias("seq"),
        F.lit(publisher_id).cast("bigint").alias("publisher_id"),
        F.col(arrived_at_col).alias("arrived_at"),
        payload.cast("binary").alias("value"),
    )


def decode_messages(envelopes: DataFrame) -> DataFrame:
    """Add `is_json` and the seven message fields (null unless the payload is a JSON object)."""
    documents = envelopes.select(
        "*", read_json(utf8_text(F.col("value")), MESSAGE_SCHEMA)
    )
    return documents.select(*envelopes.columns, "is_json", "document.*")


def parse_messages(envelopes: DataFrame) -> DataFrame:
    """Add the unrounded reading columns to each envelope.

    A message without a valid timestamp falls back to its arrival time and is marked `time_imputed`.
    """
    sent_at = parse_wire_time(F.col("updated_time"))
    return decode_messages(envelopes).select(
        *envelopes.columns,
        "is_json",
        "city",
        "latitude",
        "longitude",
        F.coalesce(sent_at, "arrived_at").alias("recorded_at"),
        F.col("temperature").alias("temperature_celsius"),
        F.col("wind_speed").alias("wind_speed_ms"),
        F.col("precipitation").alias("weather_status"),
        sent_at.isNull().alias("time_imputed"),
    )


def _to_stored_decimal(name: str) -> Column:
    """Round a number as written in the payload to its stored decimal type, or null on overflow.

    A double lacks the precision to resolve an apparent rounding tie, so those values are reparsed
    from the JSON as decimals.
    """
    field, scale = DECIMAL_COLUMNS[name]
    decimal_type = f"decimal({INTEGER_DIGITS + scale},{scale})"
    scaled = F.col(name) * 10**scale
    is_near_tie = F.abs(scaled - F.rint(scaled)).between(0.4999, 0.5)
    exact_value = json_decimal(F.col("value").cast("string"), field, decimal_type)
    return F.when(is_near_tie, exact_value).otherwise(
        F.col(name).try_cast(decimal_type)
    )


def _reject_reason(allowed_statuses: Sequence[str]) -> Column:
    overflows = [
        F.isnotnull(name) & F.isnull(f"stored_{name}") for name in DECIMAL_COLUMNS
    ]
    return (
        F.when(~F.col("is_json"), "bad_json")
        .when(F.col("city").isNull(), "no_city")
        .when(F.length("city") > MAX_CITY_NAME_LENGTH, "city_too_long")
        .when(~F.col("weather_status").isin(list(allowed_statuses)), "bad_status")
        .when(F.greatest(*overflows), "overflow")
    )


def judge_messages(
    envelopes: DataFrame, allowed_statuses: Sequence[str] = STORED_STATUSES
) -> DataFrame:
    """Validate each envelope and add `reject_reason`, which is null for accepted messages.

    Accepted rows contain the reading as it will be stored and a null payload. Rejected rows keep
    their payload and have null reading columns.
    """
    is_accepted = F.col("reject_reason").isNull()
    stored_columns = {name: F.col(name) for name in READING_COLUMNS}
    stored_columns |= {name: F.col(f"stored_{name}") for name in DECIMAL_COLUMNS}
    rounded_columns = {
        f"stored_{name}": _to_stored_decimal(name) for name in DECIMAL_COLUMNS
    }
    return (
        parse_messages(envelopes)
        .withColumns(rounded_columns)
        .withColumn("reject_reason", _reject_reason(allowed_statuses))
        .withColumns(
            {name: F.when(is_accepted, value) for name, value in stored_columns.items()}
        )
        .withColumn("value", F.when(~is_accepted, F.col("value")))
        .drop("is_json", *rounded_columns)
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the messages that passed validation."""
    return validated.filter(F.col("reject_reason").isNull()).drop(
        "reject_reason", "value"
    )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their payload and `reject_reason`."""
    return validated.filter(F.col("reject_reason").isNotNull()).drop(
        *READING_COLUMNS, "time_imputed"
    )


def build_rejection_log(validated: DataFrame) -> DataFrame:
    """Build a failure log line for each rejected message."""
    payload = F.make_valid_utf8(F.col("value").cast("string"))
    return get_rejected_messages(validated).select(
        F.lit("Message Rejected").alias("event"),
        F.col("seq").alias("source_id"),
        format_log_time(F.col("arrived_at")).alias("logged_at"),
        F.concat_ws(": ", "reject_reason", payload).alias("details"),
    )
