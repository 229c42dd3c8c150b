"""Publisher jobs: load location lists, poll the forecast service and publish messages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs.logbook import append_events, append_failures
from skyledger.operators.forecasts import (
    apply_retry_policy,
    build_fetch_failure_events,
    build_fetch_failure_log,
    validate_responses,
    build_message_fields,
)
from skyledger.operators.locations import (
    plan_requests,
    get_rejected_locations,
    get_valid_locations,
)
from skyledger.operators.messages import encode_messages
from skyledger.operators.numbering import with_ids
from skyledger.schemas import TABLE_SCHEMAS
from skyledger.session import cached, run_concurrently, repartition_for_parsing
from skyledger.sources.folders import list_child_names, materialize
from skyledger.sources.forecast_service import RetryPolicy, Transport, call_service
from skyledger.sources.text_files import read_location_lists, write_location_list
from skyledger.sources.topics import Topic

RESPONSES = TABLE_SCHEMAS["forecast_responses"]


def load_locations(
    spark: SparkSession, location_paths: Sequence[str], rejects_path: str
) -> DataFrame:
    """Return the valid locations from CSV lists and write rejected lines to `rejects_path`."""
    raw_locations = read_location_lists(spark, location_paths)
    write_location_list(get_rejected_locations(raw_locations), rejects_path)
    return get_valid_locations(raw_locations)


def record_fetch_outcomes(
    responses: DataFrame, output_path: str, failure_log: str
) -> DataFrame:
    """Apply the retry policy to every fetch and return the outcomes.

    The final response of each successful fetch is appended to `output_path`, ready to be published.
    Failed fetches are logged and skipped.
    """
    outcomes = materialize(apply_retry_policy(responses))
    is_success = F.col("outcome") == "ok"
    failures = build_fetch_failure_log(validate_responses(outcomes.filter(~is_success)))
    run_concurrently(
        responses.sparkSession,
        lambda: outcomes.filter(is_success)
        .select(responses.columns)
        .write.parquet(output_path, "append"),
        lambda: append_failures(failures, failure_log),
    )
    return outcomes


def _get_max_call_id(spark: SparkSession, responses_path: str) -> int:
    if not list_child_names(spark, responses_path):
        return 0
    responses = spark.read.schema(RESPONSES).parquet(responses_path)
    return responses.agg(F.max(F.greatest("response_id", "fetch_id"))).first()[0] or 0


def poll_service(
    raw_locations: DataFrame,
    run_time: datetime,
    transport: Transport,
    responses_path: str,
    event_log: str,
    policy: RetryPolicy = RetryPolicy(),
    connections: int = 8,
) -> DataFrame:
    """Fetch each valid location's forecast for the hour of `run_time`; return one row per call.

    All calls are appended to `responses_path` with ids above the existing ones. Fetches that
    ultimately fail are logged and do not fail the job.
    """
    requests = with_ids(plan_requests(raw_locations, run_time), ["location_id"], 0)
    # A fetch shares the id of its first attempt; the following ids are reserved for its retries.
    first_id = _get_max_call_id(raw_locations.sparkSession, responses_path) + 1
    fetches = requests.withColumn(
        "fetch_id", first_id + F.col("id") * (policy.retries + 1)
    )
    responses = materialize(
        call_service(fetches, transport, policy, connections)
    ).select((F.col("fetch_id") + F.col("attempt") - 1).alias("response_id"), "*")
    responses.write.parquet(responses_path, "append")
    append_events(
        build_fetch_failure_events(
            validate_responses(responses), get_valid_locations(raw_locations)
        ),
        event_log,
    )
    return responses


def publish_responses(
    responses: DataFrame,
    raw_locations: DataFrame,
    topic: Topic,
    event_log: str,
    publisher_id: int = 0,
) -> None:
    """Publish one message per valid response for a valid location, and log failed fetches."""
    with cached(validate_responses(responses)) as validated:
        locations = get_valid_locations(raw_locations)
        fields = build_message_fields(validated, locations)
        envelopes = encode_messages(fields, "response_id", "fetched_at", publisher_id)
        run_concurrently(
            responses.sparkSession,
            lambda: topic.append(envelopes),
            lambda: append_events(
                build_fetch_failure_events(validated, locations), event_log
            ),
        )


def publish_forecasts(
    spark: SparkSession,
    location_paths: Sequence[str],
    responses_path: str,
    topic: Topic,
    event_log: str,
) -> None:
    """Publish all archived responses for the locations in the given CSV lists."""
    raw_locations = read_location_lists(spark, location_paths)
    responses = repartition_for_parsing(
        spark.read.schema(RESPONSES).parquet(responses_path)
    )
    publish_responses(responses, raw_locations, topic, event_log)
