"""Subcommand handlers. Each handler's docstring is its help text."""

import inspect
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.cli.options import LIVE_TABLES
from skyledger.domain import PUBLISHED_STATUSES, STORED_STATUSES
from skyledger.jobs import (
    exports,
    logbook,
    lookups,
    maintenance,
    page_database,
    publish,
    refresh,
)
from skyledger.jobs.aliases import merge_aliases
from skyledger.jobs.archive import archive_months
from skyledger.jobs.end_to_end import forecasts_to_reports
from skyledger.jobs.load import load_messages
from skyledger.jobs.quarantine import reprocess_status_rejections
from skyledger.periods import resolve_month_days, local_date
from skyledger.plans.catalog import QUERIES
from skyledger.schemas import REPORT_TABLES, STORE_TABLES
from skyledger.sources.database import Database
from skyledger.sources.forecast_service import HttpTransport
from skyledger.sources.text_files import read_location_lists
from skyledger.sources.topics import open_topic
from skyledger.sources.warehouse import Warehouse, open_history
from skyledger.sql_functions import register_sql_functions
from skyledger.streaming.bridge import start_bridge
from skyledger.streaming.ingest import start_ingest
from skyledger.streaming.publisher import start_publisher

Command = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[str, tuple[Command, list[str]]] = {}

QUERY_PARAMETERS = ("day", "city_id", "year", "month", "clock", "requests")


def register_command(name: str, options: str = "") -> Callable[[Command], Command]:
    """Register a function as the subcommand `name`, with the given shared options."""

    def decorator(handler: Command) -> Command:
        COMMANDS[name] = handler, options.split()
        return handler

    return decorator


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _get_database(spark: SparkSession) -> Database:
    """Return the database at DATABASE_URL, which is not a CLI option as it may hold a password."""
    return Database(spark, os.environ["DATABASE_URL"])


def _read_source_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(spark, args.source, args.batch_size).read_stream()


def _get_provided_options(
    args: Namespace, names: Sequence[str], function: Callable, label: str
) -> dict:
    """Return the named options that were provided. Exit if `function` does not accept one."""
    provided = {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }
    for name in provided.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(f"{label} does not take --{name.replace('_', '-')}")
    return provided


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(24, truncate=False)


@register_command("poll", "--locations --endpoint --responses --log --clock")
def _poll(spark: SparkSession, args: Namespace) -> None:
    """Fetch this hour's forecast for every location, using the key in FORECAST_API_KEY."""
    transport = HttpTransport(args.endpoint, os.environ.get("FORECAST_API_KEY"))
    locations = read_location_lists(spark, args.locations)
    publish.poll_service(
        locations, args.clock or _now(), transport, args.responses, args.log
    )


@register_command(
    "publish", "--locations --responses --target --log --state --interval"
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish newly recorded responses as reading messages."""
    topic = open_topic(spark, args.target)
    start_publisher(
        spark,
        args.locations,
        args.responses,
        topic,
        args.log,
        args.state,
        args.interval,
    ).awaitTermination()


@register_command(
    "bridge", "--source --target --dead-letters --state --interval --batch-size"
)
def _bridge(spark: SparkSession, args: Namespace) -> None:
    """Forward valid UTF-8 JSON payloads from one topic to another."""
    payloads = _read_source_stream(spark, args)
    target = open_topic(spark, args.target)
    dead_letters = open_topic(spark, args.dead_letters)
    for query in start_bridge(
        payloads, target, dead_letters, args.state, args.interval
    ):
        query.awaitTermination()


@register_command("import", "--tables --warehouse")
def _import(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from exported store and report tables."""
    source = open_history(spark, args.tables)
    Warehouse(spark, args.warehouse).import_tables(source, STORE_TABLES + REPORT_TABLES)


@register_command(
    "ingest",
    "--source --warehouse --state --interval --batch-size --with-reports --statuses",
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into the store."""
    start_ingest(
        _read_source_stream(spark, args),
        Warehouse(spark, args.warehouse),
        args.state,
        args.interval,
        args.with_reports,
        args.statuses or STORED_STATUSES,
    ).awaitTermination()


@register_command("load", "--source --warehouse --load-name --statuses")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Batch-load an entire topic into the store."""
    warehouse = Warehouse(spark, args.warehouse)
    messages = open_topic(spark, args.source).read()
    load_messages(warehouse, messages, args.load_name, args.statuses or STORED_STATUSES)


@register_command("chain", "--locations --responses --output")
def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Run the publish, ingest and report stages in sequence."""
    forecasts_to_reports(spark, args.locations, args.responses, args.output)


@register_command(
    "keep", "kind --source --output --state --interval --batch-size --history"
)
def _update_live_table(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table up to date from a topic."""
    start_query = LIVE_TABLES[args.kind]
    paths = _get_provided_options(args, ["history"], start_query, args.kind)
    options = {name: open_history(spark, path) for name, path in paths.items()}
    messages = _read_source_stream(spark, args)
    start_query(
        messages, args.output, args.state, args.interval, **options
    ).awaitTermination()


@register_command("refresh", "--warehouse --clock")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Upsert today's daily reports and this month's means and extremes."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.refresh_current_reports(warehouse, warehouse, args.clock or _now())


@register_command("backfill", "--warehouse")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute reports for the entire history."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.backfill_reports(warehouse, warehouse)


@register_command("export", "--tables --output --day")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export JSON for the web page: cities, panels with today's chart, and monthly reports."""
    history = open_history(spark, args.tables)
    day = args.day or local_date(_now())
    exports.export_city_list(history, f"{args.output}/cities")
    exports.export_city_panels(history, day, f"{args.output}/panels")
    exports.export_monthly_reports(history, f"{args.output}/monthly_reports")


@register_command("replay", "--tables --target")
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Republish every stored reading to a topic."""
    exports.replay_history(
        open_history(spark, args.tables), open_topic(spark, args.target)
    )


@register_command("recover", "--warehouse --statuses")
def _recover(spark: SparkSession, args: Namespace) -> None:
    """Load quarantined readings that are valid under a wider status list, and update reports."""
    reprocess_status_rejections(
        Warehouse(spark, args.warehouse), args.statuses or PUBLISHED_STATUSES
    )


@register_command("delete-cities", "--warehouse --where")
def _delete_cities(spark: SparkSession, args: Namespace) -> None:
    """Delete cities, cascading to their links and report rows."""
    maintenance.delete_cities(Warehouse(spark, args.warehouse), F.expr(args.where))


@register_command("delete-facts", "--warehouse --where")
def _delete_facts(spark: SparkSession, args: Namespace) -> None:
    """Delete facts, cascading to their links."""
    maintenance.delete_facts(Warehouse(spark, args.warehouse), F.expr(args.where))


@register_command("delete-dangling", "--warehouse")
def _delete_dangling(spark: SparkSession, args: Namespace) -> None:
    """Delete links and report rows that reference a missing city or fact."""
    maintenance.delete_dangling(Warehouse(spark, args.warehouse))


@register_command("merge-aliases", "--warehouse")
def _merge_aliases(spark: SparkSession, args: Namespace) -> None:
    """Merge duplicate cities stored under different names."""
    merge_aliases(Warehouse(spark, args.warehouse))


@register_command("archive", "--warehouse --archive --year --month")
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Finalize reports and archive readings for all months before the given or current one."""
    cutoff = resolve_month_days(args.year, args.month)[0]
    warehouse = Warehouse(spark, args.warehouse)
    archive_months(warehouse, Warehouse(spark, args.archive), cutoff.year, cutoff.month)


@register_command("audit", "--tables --output")
def _audit(spark: SparkSession, args: Namespace) -> None:
    """List dangling references and duplicate keys."""
    maintenance.audit_integrity(open_history(spark, args.tables), args.output)


@register_command("compact", "--warehouse")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files."""
    Warehouse(spark, args.warehouse).compact()


@register_command("import-database", "--warehouse")
def _import_database(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from the database at the JDBC URL in DATABASE_URL."""
    Warehouse(spark, args.warehouse).import_tables(
        _get_database(spark), STORE_TABLES + REPORT_TABLES
    )


@register_command("mirror-database", "--warehouse --days")
def _mirror_database(spark: SparkSession, args: Namespace) -> None:
    """Copy readings and reports for the given days to the database at DATABASE_URL."""
    page_database.mirror_days(
        Warehouse(spark, args.warehouse), _get_database(spark), args.days
    )


@register_command("refresh-database", "--clock")
def _refresh_database(spark: SparkSession, args: Namespace) -> None:
    """Recompute this month's reports from the readings in the database at DATABASE_URL."""
    page_database.refresh_database_reports(_get_database(spark), args.clock or _now())


@register_command("curve", "--tables --day --city-id --save")
def _temperature_curve(spark: SparkSession, args: Namespace) -> None:
    """Output the 24-hour temperature curve for a local day (default: today) and optional city."""
    history = open_history(spark, args.tables)
    day = args.day or local_date(_now())
    _save_or_show(lookups.get_daily_temperature_curve(history, day, args.city_id), args)


@register_command("losses", "--log --save")
def _count_lost_readings(spark: SparkSession, args: Namespace) -> None:
    """Count lost readings per city from a publisher's log."""
    _save_or_show(logbook.count_lost_readings(spark, args.log), args)


@register_command("sql", "statement --tables --save")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement that may call the stored table functions."""
    register_sql_functions(open_history(spark, args.tables))
    _save_or_show(spark.sql(args.statement), args)


@register_command(
    "query", "name --tables --save --day --city-id --year --month --clock --requests"
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query with the provided parameters."""
    query = QUERIES[args.name]
    _save_or_show(
        query(
            spark,
            args.tables,
            **_get_provided_options(args, QUERY_PARAMETERS, query, args.name),
        ),
        args,
    )


@register_command("queries")
def _list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")
