"""Merge duplicate cities stored under different names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.cities import group_city_aliases
from skyledger.operators.reports import build_daily_reports, day_totals
from skyledger.session import run_concurrently
from skyledger.sources.folders import materialize
from skyledger.sources.tables import ParquetTable
from skyledger.sources.warehouse import Warehouse


def _remap_alias_ids(
    table: ParquetTable, columns: Sequence[str], aliases: DataFrame
) -> None:
    """Replace alias ids with canonical ids, rewriting only the affected partitions."""
    for column in columns:
        id_mapping = aliases.withColumnRenamed("city_id", column)
        if partitions := table.partitions_of(
            table.read().join(id_mapping, column, "left_semi")
        ):
            joined = table.read(partitions).join(id_mapping, column, "left")
            table.rewrite(joined.withColumn(column, F.coalesce("canonical_id", column)))


def _merge_daily_reports(warehouse: Warehouse, members: DataFrame) -> None:
    """Write one row per alias group and day, from its readings if any, else from member reports."""
    table = warehouse.writable("daily_report")
    canonical_id = F.col("canonical_id")
    readings = warehouse.in_open_months(warehouse.readings())
    totals = day_totals(readings, warehouse.cities()).join(members, "city_id")
    recomputed = build_daily_reports(totals.withColumn("city_id", canonical_id))
    city_id_with_mean = F.when(F.col("avg_temp").isNotNull(), F.col("city_id"))
    fallback = (
        table.read()
        .join(members, "city_id")
        .groupBy("report_date", canonical_id)
        .agg(
            F.min("min_temp"),
            F.max("max_temp"),
            F.min_by("avg_temp", city_id_with_mean),
        )
        .toDF(*recomputed.columns)
    )
    merged = materialize(
        recomputed.union(fallback.join(recomputed, list(table.key), "left_anti"))
    )
    unaffected = table.read(table.partitions_of(merged)).join(
        members, "city_id", "left_anti"
    )
    table.rewrite(unaffected.select(merged.columns).union(merged))


def merge_aliases(warehouse: Warehouse) -> None:
    """Reassign all readings and reports to the lowest id in each `group_city_aliases` group.

    Alias cities are deleted last, so an interrupted run can be completed by rerunning it.
    """
    warehouse.finish_rewrites()
    groups = group_city_aliases(warehouse.cities()).filter("group_size > 1")
    members = materialize(groups.select("city_id", "canonical_id"))
    if members.isEmpty():
        return
    aliases = members.filter("city_id != canonical_id")
    warehouse.day_totals.clear()
    _merge_daily_reports(warehouse, members)
    run_concurrently(
        warehouse.spark,
        lambda: _remap_alias_ids(warehouse.weather, ["city_id"], aliases),
        lambda: _remap_alias_ids(
            warehouse.monthly_extremes, ["min_city_id", "max_city_id"], aliases
        ),
    )
    warehouse.city.delete_matching(aliases.select(F.col("city_id").alias("id")))
