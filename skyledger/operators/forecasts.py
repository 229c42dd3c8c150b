"""Validation, normalisation, retry handling and analysis of forecast API responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.domain import (
    FORECAST_PARAMETERS,
    KELVIN_AT_ZERO_CELSIUS,
    MAX_RETRIES,
    RETRYABLE_HTTP_STATUSES,
    TEMPERATURE_PARAMETER,
)
from skyledger.functions.json_text import is_json, is_missing, json_number, read_json
from skyledger.functions.numbers import round_to_tenth
from skyledger.functions.statuses import precipitation_name
from skyledger.functions.times import (
    format_log_time,
    format_wire_time,
    epoch_hours,
    parse_iso_time,
)

HTTP_OK = 200

# Parse elements as variants so that one value of the wrong type does not null the whole array.
PUBLISHED_BODY_SCHEMA = "ranges struct<{}>".format(
    ", ".join(f"`{name}` struct<values array<variant>>" for name in FORECAST_PARAMETERS)
)
FULL_BODY_SCHEMA = "domain struct<axes struct<t struct<values array<string>>>>, ranges map<string, variant>"

PARAMETER_BY_COLUMN = dict(zip(("kelvin", "wind", "code"), FORECAST_PARAMETERS))


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Keep responses with HTTP status 200, regardless of the body."""
    return responses.filter(F.col("http_status") == HTTP_OK)


def _parameter_values(parameter: str) -> Column:
    return F.col("document")["ranges"][parameter]["values"]


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each body's first `kelvin`, `wind` and `code` (null if missing) and a `reject_reason`.

    `reject_reason` is `bad_body` if the body is not a JSON object, and `bad_values` if a parameter
    does not match the schema, is an empty array or starts with a value that is neither null nor
    numeric. Only rejected responses keep their body.
    """
    first_values = {
        name: F.get(_parameter_values(parameter), 0)
        for name, parameter in PARAMETER_BY_COLUMN.items()
    }
    error_conditions = [~F.col("fits_schema")]
    error_conditions += [
        F.array_size(_parameter_values(parameter)) == 0
        for parameter in FORECAST_PARAMETERS
    ]
    error_conditions += [
        F.col(name).isNull() & ~is_missing(value)
        for name, value in first_values.items()
    ]
    reason = F.when(F.col("document").isNull(), "bad_body").when(
        F.greatest(*error_conditions), "bad_values"
    )
    return (
        responses.select("*", read_json(F.col("body"), PUBLISHED_BODY_SCHEMA))
        .withColumns({name: json_number(value) for name, value in first_values.items()})
        .withColumn("reject_reason", reason)
        .withColumn("body", F.when(F.col("reject_reason").isNotNull(), F.col("body")))
        .drop("document", "fits_schema")
    )


def normalise(validated: DataFrame, missing_as_zero: bool) -> DataFrame:
    """Add `temperature` (whole degrees C), `wind_speed` (one decimal) and `precipitation` (a name).

    Publishers default missing values to zero, which yields -273 degrees, no wind and Drizzle.
    If `missing_as_zero` is false, missing values stay null. Rejected responses always get nulls.
    """

    def clean_value(name: str) -> Column:
        value = F.coalesce(name, F.lit(0.0)) if missing_as_zero else F.col(name)
        return F.when(F.col("reject_reason").isNull(), value)

    return validated.withColumns(
        {name: clean_value(name) for name in PARAMETER_BY_COLUMN}
    ).withColumns(
        {
            "temperature": F.rint(F.col("kelvin") - KELVIN_AT_ZERO_CELSIUS),
            "wind_speed": round_to_tenth(F.col("wind")),
            "precipitation": precipitation_name(F.col("code")),
        }
    )


def build_message_fields(validated: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the publisher's message fields for each valid response with a valid location."""
    valid_responses = filter_successful_responses(validated).filter(
        F.col("reject_reason").isNull()
    )
    renamed_locations = locations.withColumnsRenamed(
        {"lat": "latitude", "lng": "longitude"}
    )
    # Serialise as a JSON integer. A fill value that overflows stays numeric so ingest rejects it.
    degrees = F.col("temperature")
    degrees_variant = F.coalesce(
        degrees.try_cast("bigint").cast("variant"), degrees.cast("variant")
    )
    return (
        normalise(valid_responses, missing_as_zero=True)
        .join(renamed_locations, "location_id")
        .withColumns(
            {
                "temperature": degrees_variant,
                "updated_time": format_wire_time(F.col("fetched_at")),
            }
        )
    )


def get_last_attempts(responses: DataFrame) -> DataFrame:
    """Return the highest-numbered attempt of each fetch."""
    attempt = F.struct(*(name for name in responses.columns if name != "fetch_id"))
    last_attempt = F.max_by(attempt, F.struct("attempt", "response_id")).alias("call")
    return responses.groupBy("fetch_id").agg(last_attempt).select("fetch_id", "call.*")


def _find_failed_fetches(validated: DataFrame) -> DataFrame:
    """Return each fetch's last attempt if it failed or had invalid data, with `event` and `cause`.

    Attempts are classified before grouping, so valid bodies are never shuffled.
    """
    status = F.col("http_status")
    is_failed = ~status.eqNullSafe(HTTP_OK) | ~F.col("is_json")
    is_invalid = F.col("reject_reason").isNotNull()
    cause = (
        F.when(status.isNull(), "no answer")
        .when(status != HTTP_OK, F.concat(F.lit("HTTP status "), status.cast("string")))
        .when(is_failed, "body is not JSON")
        .when(is_invalid, F.concat_ws(" in ", "reject_reason", "body"))
    )
    attempts = validated.select(
        "fetch_id",
        "attempt",
        "response_id",
        "location_id",
        "fetched_at",
        F.when(is_failed, "API Fetch Failed")
        .when(is_invalid, "API Data Invalid")
        .alias("event"),
        cause.alias("cause"),
    )
    failures = get_last_attempts(attempts).filter(F.col("event").isNotNull())
    return failures.withColumn("logged_at", format_log_time(F.col("fetched_at")))


def build_fetch_failure_log(validated: DataFrame) -> DataFrame:
    """Build an audit log line for each fetch whose last attempt failed or returned invalid data."""
    details = F.format_string(
        "location %s, attempt %s: %s", "location_id", "attempt", "cause"
    )
    return _find_failed_fetches(validated).select(
        "event",
        F.col("fetch_id").alias("source_id"),
        "logged_at",
        details.alias("details"),
    )


def build_fetch_failure_events(validated: DataFrame, locations: DataFrame) -> DataFrame:
    """Build publisher log events for failed fetches of known locations, prefixed with the city."""
    details = F.format_string("%s: %s (fetch %s)", "city", "cause", "fetch_id")
    failures = _find_failed_fetches(validated).join(locations, "location_id")
    return failures.select(
        F.col("logged_at").alias("timestamp"), "event", details.alias("details")
    )


def apply_retry_policy(
    responses: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Return each fetch's final attempt under the retry policy, with `calls` and `outcome`.

    The final attempt is the first non-retryable one, or else the last one the policy allows.
    Spark applies the rank filter before the shuffle, so a fetch with excessive retries shuffles
    only a few rows.
    """
    status = F.col("http_status")
    is_retryable = status.isNull() | status.isin(list(RETRYABLE_HTTP_STATUSES))
    window = Window.partitionBy("fetch_id")
    first_non_retryable = F.min(F.when(~is_retryable, F.col("calls"))).over(window)
    outcome = (
        F.when(is_retryable, "gave_up")
        .when(status != HTTP_OK, "refused")
        .when(is_json(F.col("body")), "ok")
        .otherwise("bad_body")
    )
    return (
        responses.withColumn(
            "calls", F.row_number().over(window.orderBy("attempt", "response_id"))
        )
        .filter(F.col("calls") <= max_retries + 1)
        .withColumn(
            "deciding", F.coalesce(first_non_retryable, F.max("calls").over(window))
        )
        .filter(F.col("calls") == F.col("deciding"))
        .select(*responses.columns, "calls", outcome.alias("outcome"))
    )


def flatten_values(responses: DataFrame) -> DataFrame:
    """Explode each successful response into one raw value per parameter and forecast hour."""
    values = F.try_variant_get("range", "$.values", "array<variant>")
    return (
        filter_successful_responses(responses)
        .select(
            "response_id", "location_id", read_json(F.col("body"), FULL_BODY_SCHEMA)
        )
        .withColumn(
            "times", F.transform("document.domain.axes.t.values", parse_iso_time)
        )
        .select("*", F.explode("document.ranges").alias("parameter", "range"))
        .select("*", F.posexplode(values).alias("step", "element"))
        .select(
            "response_id",
            "parameter",
            "step",
            "location_id",
            F.get("times", F.col("step")).alias("valid_at"),
            json_number(F.col("element")).alias("forecast_value"),
        )
    )


def compute_revision_error(responses: DataFrame) -> DataFrame:
    """Compute per-location errors of hour-ahead temperature forecasts against same-hour values.

    If an hour has several responses, the one with the highest id is used. Errors are in kelvin.
    """
    first_two_hours = F.slice(_parameter_values(TEMPERATURE_PARAMETER), 1, 2)
    values = (
        filter_successful_responses(responses)
        .select("*", read_json(F.col("body"), PUBLISHED_BODY_SCHEMA))
        .select("*", F.posexplode(first_two_hours).alias("ahead", "element"))
        .select(
            "location_id",
            "response_id",
            "ahead",
            (epoch_hours(F.col("fetched_at")) + F.col("ahead")).alias("hour"),
            json_number(F.col("element")).alias("kelvin"),
        )
    )

    def latest_forecast(lead_hours: int) -> Column:
        is_candidate = (F.col("ahead") == lead_hours) & F.col("kelvin").isNotNull()
        return F.max_by("kelvin", F.when(is_candidate, F.col("response_id")))

    error = F.col("error")
    return (
        values.groupBy("location_id", "hour")
        .agg(F.abs(latest_forecast(1) - latest_forecast(0)).alias("error"))
        .filter(error.isNotNull())
        .groupBy("location_id")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(error).alias("mean_abs_error"),
            F.sqrt(F.avg(error * error)).alias("rms_error"),
            F.max(error).alias("max_abs_error"),
        )
    )
