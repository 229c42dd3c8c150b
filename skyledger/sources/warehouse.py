"""The writable tables: the store, the reports and their supporting metadata."""

from collections.abc import Collection, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.readings import join_links_to_facts, with_facts
from skyledger.schemas import (
    COORDINATE_TYPE,
    ENVELOPE_SCHEMA,
    FACT_SCHEMA,
    MEASURE_TYPE,
    PRIMARY_KEYS,
    TABLE_SCHEMAS,
    column_names,
)
from skyledger.session import run_concurrently
from skyledger.sources.changing_tables import MergeOnReadTable
from skyledger.sources.folders import list_child_names, make_folder
from skyledger.sources.snapshot import HistorySource, Snapshot
from skyledger.sources.tables import NULL_PARTITION, ParquetTable, Partitioning

LINKS_SCHEMA = f"{TABLE_SCHEMAS['weather']}, {FACT_SCHEMA}, seq bigint"
ACCEPTED_SCHEMA = (
    f"load string, seq bigint, city string, latitude {COORDINATE_TYPE}, longitude {COORDINATE_TYPE}, "
    f"{FACT_SCHEMA}, recovery string"
)
DAILY_TOTALS_SCHEMA = (
    f"report_date date, city_id bigint, weather_status string, min_temp {MEASURE_TYPE}, "
    f"max_temp {MEASURE_TYPE}, temp_total bigint, temp_count bigint, links bigint, reported boolean"
)
QUARANTINE_SCHEMA = f"load string, {ENVELOPE_SCHEMA}"
LOADS_SCHEMA = (
    "load string, messages bigint, accepted bigint, first_seq bigint, last_seq bigint, "
    "first_id bigint, last_id bigint"
)


class Warehouse:
    """All tables under one root folder, each in a subfolder named after the table.

    Facts and links are partitioned by the fact's UTC day. Facts are immutable, so they are
    denormalized into the links, and readings take one scan instead of the store's largest join.
    A link's `seq` is the sequence number of its source message, and is null for imported rows.

    The supporting tables are `quarantine` (rejected messages with their payloads), `accepted`
    (valid readings that were set aside or recovered), `loads` (the counts and the id range of
    every load), `day_totals` (aggregates the stream uses to update reports incrementally) and
    `closed_months` (an empty marker folder for each month whose readings were archived).
    """

    def __init__(self, spark: SparkSession, root: str):
        def make_table(name: str, *args, **kwargs) -> ParquetTable:
            return ParquetTable(spark, f"{root.rstrip('/')}/{name}", *args, **kwargs)

        def make_declared_table(name: str, partitioning: Partitioning) -> ParquetTable:
            return make_table(
                name, TABLE_SCHEMAS[name], PRIMARY_KEYS[name], partitioning
            )

        by_day = Partitioning.by_day("recorded_at")
        by_month = Partitioning.by_month("report_month")
        by_reason = Partitioning("reject_reason", "string", "reject_reason")

        self.spark, self.root = spark, root
        self.city = make_declared_table("city", Partitioning.by_hash("name"))
        self.weather_data = make_declared_table("weather_data", by_day)
        self.weather = make_table(
            "weather", LINKS_SCHEMA, ("id",), by_day, sorted_by=("city_id",)
        )
        self.daily_report = MergeOnReadTable(
            make_declared_table("daily_report", Partitioning.by_month("report_date"))
        )
        self.monthly_avg_by_status = make_declared_table(
            "monthly_avg_by_status", by_month
        )
        self.monthly_extremes = make_declared_table("monthly_extremes", by_month)
        self.accepted = make_table("accepted", ACCEPTED_SCHEMA, ("load", "seq"), by_day)
        self.quarantine = make_table(
            "quarantine", QUARANTINE_SCHEMA, ("load", "seq"), by_reason
        )
        self.loads = make_table(
            "loads", LOADS_SCHEMA, ("load",), Partitioning.by_hash("load", shards=1)
        )
        self.day_totals = make_table(
            "day_totals", DAILY_TOTALS_SCHEMA, (), Partitioning.by_day("report_date")
        )

    def writable(self, name: str) -> ParquetTable:
        """Return the named table for writing, merging any pending revisions first."""
        table = getattr(self, name)
        return table.settled() if isinstance(table, MergeOnReadTable) else table

    def table(self, name: str) -> DataFrame:
        return getattr(self, name).read()

    def cities(self) -> DataFrame:
        return self.city.read().drop("shard")

    def readings(self, days: Collection[date] | None = None) -> DataFrame:
        partitions = self.weather.partitions() - {NULL_PARTITION}
        selected = (
            day for day in partitions if days is None or date.fromisoformat(day) in days
        )
        links = self.weather.read(selected)
        return links.withColumnsRenamed({"id": "link_id", "day": "recorded_date"})

    def loaded_readings(self) -> DataFrame:
        """Return the readings loaded from messages, with `seq`, by joining to the fact table."""
        links = self.weather.read().filter(F.col("seq").isNotNull())
        first_id = self.loads.read().agg(F.min("first_id")).first()[0]
        facts = self.weather_data.read().filter(F.col("id") >= first_id)
        return join_links_to_facts(links.select(*column_names("weather"), "seq"), facts)

    def closed_months(self) -> set[date]:
        """Return the months whose reports cannot be recomputed from the remaining readings."""
        return set(
            map(
                date.fromisoformat,
                list_child_names(self.spark, f"{self.root}/closed_months"),
            )
        )

    def close_months(self, months: Iterable[date]) -> None:
        """Mark months as closed before their readings are archived."""
        for month in months:
            make_folder(self.spark, f"{self.root}/closed_months/{month}")

    def in_open_months(self, readings: DataFrame) -> DataFrame:
        """Filter readings to the open months, whose reports may still be recomputed."""
        month = F.trunc("recorded_date", "month")
        return readings.filter(~month.isin(sorted(self.closed_months())))

    def import_tables(self, source: HistorySource, names: Iterable[str]) -> None:
        """Copy tables from a snapshot or database into a new warehouse, including orphaned rows."""

        def copy_table(name: str) -> None:
            df = source.table(name).select(column_names(name))
            if name == "weather":
                df = with_facts(df, source.table("weather_data"), "left")
            self.writable(name).replace(df.withColumn("seq", F.lit(None)))

        names = list(names)
        if existing_tables := [
            name for name in names if self.writable(name).partitions()
        ]:
            raise ValueError(
                f"the warehouse already holds {', '.join(existing_tables)}"
            )
        run_concurrently(self.spark, *(partial(copy_table, name) for name in names))

    def compact(self, max_small_files: int = 16) -> None:
        """Compact the small files and merge the revisions produced by frequent writes."""
        append_tables = (
            self.weather_data,
            self.weather,
            self.accepted,
            self.quarantine,
        )
        for table in (*append_tables, self.city, self.loads):
            table.compact(max_small_files)
        self.daily_report.settled()

    def finish_rewrites(self) -> None:
        """Replay interrupted rewrites in all tables. Call this before a read-modify-write job."""
        for table in vars(self).values():
            if isinstance(table, (ParquetTable, MergeOnReadTable)):
                table.finish_rewrites()


def open_history(spark: SparkSession, folder: str) -> HistorySource:
    """Open the store and reports in a folder, which holds either a snapshot or a warehouse."""
    names = list_child_names(spark, folder)
    is_warehouse = "city" in names and "city.parquet" not in names
    return Warehouse(spark, folder) if is_warehouse else Snapshot(spark, folder)
