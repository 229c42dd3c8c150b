"""Calls to the forecast service, made from the executors."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from urllib import request
from urllib.error import HTTPError
from urllib.parse import quote, urlencode

import pandas as pd
from pyspark.sql import DataFrame

from skyledger.domain import MAX_RETRIES, RETRYABLE_HTTP_STATUSES
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

# Takes the query arguments and a timeout in seconds, and returns the HTTP status and the body.
# It raises OSError or HTTPException when there is no answer.
Transport = Callable[[Mapping[str, str], float], tuple[int, str]]

# The service's query arguments, and the columns of a planned request that hold them.
QUERY_ARGUMENTS = {
    "coords": "coords",
    "crs": "crs",
    "parameter-name": "parameter_name",
    "datetime": "datetime_range",
}

CALLS = (
    "fetch_id bigint, location_id bigint, attempt int, fetched_at timestamp_ntz, http_status int, "
    "body string"
)


@dataclass(frozen=True)
class HttpTransport:
    """GET requests to a position endpoint. The key is added here and never enters a table."""

    endpoint: str
    api_key: str | None = field(default=None, repr=False)

    def __call__(self, query: Mapping[str, str], timeout: float) -> tuple[int, str]:
        arguments = {**query, "api-key": self.api_key} if self.api_key else query
        url = f"{self.endpoint}?{urlencode(arguments, quote_via=quote)}"
        try:
            answer = request.urlopen(url, timeout=timeout)
        except HTTPError as refusal:
            answer = refusal
        with answer:
            return answer.status, answer.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class RetryPolicy:
    """How often to try again, how long to wait for an answer, and a first pause that doubles."""

    retries: int = MAX_RETRIES
    timeout_seconds: float = 10.0
    backoff_seconds: float = 1.0


def attempts(
    query: Mapping[str, str], transport: Transport, policy: RetryPolicy
) -> Iterator[tuple[int, datetime, int | None, str | None]]:
    """Fetch one forecast, yielding the number, UTC time, status and body of every call."""
    for retry in range(policy.retries + 1):
        if retry:
            time.sleep(policy.backoff_seconds * 2 ** (retry - 1))
        try:
            status, body = transport(query, policy.timeout_seconds)
        except (OSError, HTTPException):
            status = body = None
        yield retry + 1, datetime.now(timezone.utc).replace(tzinfo=None), status, body
        if status is not None and status not in RETRYABLE_HTTP_STATUSES:
            return


def call_service(
    requests: DataFrame, transport: Transport, policy: RetryPolicy, connections: int
) -> DataFrame:
    """One row per call made for the planned `requests`, each of which has a `fetch_id`.

    At most `connections` calls are open at a time. Every action on the result calls the service
    again, so write it before using it.
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            calls = []
            for planned in batch.to_dict("records"):
                query = {
                    name: planned[column] for name, column in QUERY_ARGUMENTS.items()
                }
                fetch = planned["fetch_id"], planned["location_id"]
                calls += [fetch + made for made in attempts(query, transport, policy)]
            yield pd.DataFrame(calls)

    return requests.repartition(connections, "fetch_id").mapInPandas(call, CALLS)
