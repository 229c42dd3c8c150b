"""Checks for the unique and foreign key constraints that Parquet does not enforce."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import merge_join, filter_by_city_membership
from skyledger.operators.sizing import repartition_by_size, copartition_by_size
from skyledger.schemas import PRIMARY_KEYS

# Loads a table by name, e.g. `Snapshot.table` or `Warehouse.table`.
TableLoader = Callable[[str], DataFrame]

UNIQUE_KEYS = (*PRIMARY_KEYS.items(), ("city", ("name",)))

# The id and period columns that identify a row in the deleted-rows report.
ROW_KEY_COLUMNS = {
    "city": ("id", None),
    "weather": ("id", None),
    "daily_report": ("city_id", "report_date"),
    "monthly_extremes": (None, "report_month"),
}


def _row_key_columns(id_col: str | None, period_col: str | None = None) -> list[Column]:
    return [
        (F.col(id_col) if id_col else F.lit(None)).cast("bigint").alias("row_id"),
        (F.col(period_col) if period_col else F.lit(None)).cast("date").alias("period"),
    ]


def _with_link_count(facts: DataFrame, links: DataFrame) -> DataFrame:
    """Add the `count` of each fact's links, null if it has none.

    Nearly every fact has one link, so partial aggregation before the shuffle would waste memory.
    """
    facts, linked_ids = copartition_by_size(
        facts, links.select(F.col("weather_data_id").alias("id")), "id"
    )
    return facts.join(linked_ids.groupBy("id").count().hint("merge"), "id", "left")


def _find_fact_violations(links: DataFrame, facts: DataFrame) -> DataFrame:
    """Find facts that do not have exactly one link."""
    count = F.col("count")
    rule = F.when(count.isNull(), "fact_without_link").when(
        count > 1, "fact_with_many_links"
    )
    link_counts = _with_link_count(facts.select("id"), links)
    return link_counts.filter(rule.isNotNull()).select(
        rule.alias("rule"), *_row_key_columns("id")
    )


def violations(table: TableLoader) -> DataFrame:
    """Return one row per dangling foreign key and per fact that does not have exactly one link."""

    def label_violations(
        df: DataFrame, rule: str, id_col: str, period_col: str | None = None
    ) -> DataFrame:
        return df.select(
            F.lit(rule).alias("rule"), *_row_key_columns(id_col, period_col)
        )

    def filter_unknown_cities(df: DataFrame) -> DataFrame:
        return filter_by_city_membership(df, table("city"), known=False, crowded=True)

    links = table("weather")
    facts = table("weather_data")
    fact_ids = facts.select(F.col("id").alias("weather_data_id"))
    links_without_fact = merge_join(links, fact_ids, ["weather_data_id"], "left_anti")
    extreme_city_ids = F.explode(
        F.array_distinct(F.array("min_city_id", "max_city_id"))
    )
    extremes = table("monthly_extremes").withColumn("city_id", extreme_city_ids)
    violation_dfs = [
        label_violations(filter_unknown_cities(links), "link_without_city", "id"),
        label_violations(links_without_fact, "link_without_fact", "id"),
        _find_fact_violations(links, facts),
        label_violations(
            filter_unknown_cities(table("daily_report")),
            "daily_without_city",
            "city_id",
            "report_date",
        ),
        label_violations(
            filter_unknown_cities(extremes),
            "extreme_without_city",
            "city_id",
            "report_month",
        ),
    ]
    return reduce(DataFrame.unionByName, violation_dfs)


def repeated_keys(table: TableLoader) -> DataFrame:
    """Return one row per duplicated unique key value, with the key serialised as JSON."""
    duplicate_dfs = [
        repartition_by_size(table(name), *key)
        .groupBy(*key)
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
        .select(
            F.lit(name).alias("table_name"),
            F.to_json(F.struct(*key)).alias("key"),
            "rows",
        )
        for name, key in UNIQUE_KEYS
    ]
    return reduce(DataFrame.unionByName, duplicate_dfs)


def find_deleted_rows(before: TableLoader, after: TableLoader) -> DataFrame:
    """Find the cities, links, daily reports and extremes that are in `before` but not `after`."""

    def find_deletions(
        name: str, id_col: str | None, period_col: str | None
    ) -> DataFrame:
        key = [column for column in (id_col, period_col) if column]
        deleted = merge_join(before(name), after(name).select(key), key, "left_anti")
        return deleted.select(
            F.lit(name).alias("table_name"), *_row_key_columns(id_col, period_col)
        )

    return reduce(
        DataFrame.unionByName,
        (find_deletions(name, *key) for name, key in ROW_KEY_COLUMNS.items()),
    )


def _count_rows_per_day(table: TableLoader, suffix: str) -> DataFrame:
    return (
        _with_link_count(table("weather_data"), table("weather"))
        .groupBy(F.to_date("recorded_at").alias("recorded_date"))
        .agg(
            F.count("*").alias(f"facts_{suffix}"),
            F.sum("count").alias(f"links_{suffix}"),
        )
    )


def count_deletions_per_day(before: TableLoader, after: TableLoader) -> DataFrame:
    """Count the deleted and remaining facts and links for each UTC day that had facts."""
    removed_counts = (
        (F.col(f"{kind}_before") - F.col(f"{kind}_left")).alias(f"{kind}_removed")
        for kind in ("facts", "links")
    )
    return (
        _count_rows_per_day(before, "before")
        .join(_count_rows_per_day(after, "left"), "recorded_date", "left")
        .fillna(0)
        .select("recorded_date", *removed_counts, "facts_left", "links_left")
    )
