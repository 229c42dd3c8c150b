"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.plans import (
    forecasts,
    logs,
    messages,
    places,
    predictions,
    readings,
    reports,
    streams,
    trends,
    upkeep,
    web,
)

QUERY_MODULES = (
    forecasts,
    messages,
    streams,
    reports,
    readings,
    web,
    upkeep,
    logs,
    trends,
    places,
    predictions,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def statement(query_name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has none."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )
