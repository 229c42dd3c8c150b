"""Read-only access to a directory of exported tables, each stored as `<table>.parquet`."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.readings import join_links_to_facts
from skyledger.schemas import TABLE_SCHEMAS
from skyledger.session import repartition_for_parsing
from skyledger.sources.topics import FolderTopic


class HistorySource(Protocol):
    """Read interface for the store and report tables of a snapshot, warehouse or database."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        """Read a store or report table by name."""

    def cities(self) -> DataFrame:
        """Read the city table."""

    def readings(self, days: Collection[date] | None = None) -> DataFrame:
        """Return facts joined to their links, optionally filtered to the given UTC dates."""


@dataclass(frozen=True)
class Snapshot:
    """Tables that were exported independently, so referential integrity is not guaranteed."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        """Return the path to a table's Parquet file or directory."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.location(name))

    def cities(self) -> DataFrame:
        return self.table("city")

    def readings(self, days: Collection[date] | None = None) -> DataFrame:
        return join_links_to_facts(
            self.table("weather"), self.table("weather_data"), days
        )

    def messages(self) -> DataFrame:
        """Read the archived topic, repartitioned for parsing if configured."""
        return repartition_for_parsing(self.table("weather_messages"))

    def message_stream(self) -> DataFrame:
        """Read the archived topic as a streaming DataFrame."""
        return FolderTopic(self.spark, self.location("weather_messages")).read_stream()

    def responses(self) -> DataFrame:
        """Read the recorded forecast responses, repartitioned for parsing if configured."""
        return repartition_for_parsing(self.table("forecast_responses"))
