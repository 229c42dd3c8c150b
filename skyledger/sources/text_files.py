"""CSV and JSON readers and writers, configured to round-trip text losslessly."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV is not splittable, so each file must be small enough for a single task.
CSV_LINES_PER_FILE = 100_000

LOCATION_COLUMNS = ("city", "lat", "lng")


def write_csv(
    df: DataFrame,
    path: str,
    encoding: str = UTF_8,
    append: bool = False,
    folder_by: str | None = None,
) -> None:
    """Write CSV with a header. The path must not exist unless `append` is set.

    If `folder_by` is given, the output is partitioned by that column, which the files omit.
    """
    writer = df.write.options(**CSV_DIALECT, maxRecordsPerFile=CSV_LINES_PER_FILE)
    if folder_by:
        writer = writer.partitionBy(folder_by)
    writer.csv(path, mode="append" if append else "errorifexists", encoding=encoding)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | None,
    encoding: str = UTF_8,
) -> DataFrame:
    """Read CSV files with headers recursively. Without a schema, all columns are strings.

    A mismatched header fails the read rather than shifting columns. A quoted empty field is read
    as an empty string, and an unquoted one as null.
    """
    reader = spark.read.options(**CSV_DIALECT, multiLine=True, enforceSchema=False)
    reader = reader.option("recursiveFileLookup", True)
    return reader.csv(path, schema=schema, encoding=encoding, nullValue="\0")


def write_location_list(locations: DataFrame, path: str) -> None:
    """Write a location list as Latin-1 CSV with a header. Non-Latin-1 characters become `?`."""
    string_columns = [
        field.name for field in locations.schema if field.dataType == StringType()
    ]
    sanitized = {
        name: F.regexp_replace(name, r"[^\x00-\xFF]", "?") for name in string_columns
    }
    write_csv(locations.withColumns(sanitized), path, LATIN_1)


def read_location_lists(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read `location_id`, `city`, `lat` and `lng` by header name from Latin-1 CSV.

    Each path may have a different column order and extra columns. If a list has no `location_id`,
    ids are derived deterministically from row content, so they are stable across reads.
    """
    dfs = [_with_location_ids(read_csv(spark, path, None, LATIN_1)) for path in paths]
    return reduce(DataFrame.unionByName, dfs)


def _with_location_ids(df: DataFrame) -> DataFrame:
    if "location_id" in df.columns:
        return df.select(F.col("location_id").try_cast("bigint"), *LOCATION_COLUMNS)
    duplicate_index = F.explode(F.sequence(F.lit(1), "count")).alias("copy")
    numbered_df = (
        df.groupBy(*LOCATION_COLUMNS).count().select(*LOCATION_COLUMNS, duplicate_index)
    )
    location_id = F.xxhash64(*LOCATION_COLUMNS, "copy").alias("location_id")
    return numbered_df.select(location_id, *LOCATION_COLUMNS)


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON record per line, with explicit nulls. The path must not exist."""
    df.write.json(path, ignoreNullFields=False)


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON records, failing on any record that does not match the schema."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")
