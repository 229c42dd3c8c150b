"""Directory helpers for any Hadoop file system, and scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import is_local


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_child_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a directory's direct children, or an empty set if it does not exist."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return set()
    return {child.getPath().getName() for child in file_system.listStatus(path)}


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    file_system, path = _resolve_path(spark, folder)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def file_count_and_bytes(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under a directory and their total size in bytes."""
    file_system, path = _resolve_path(spark, folder)
    summary = file_system.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single archive file as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    file_system, path = _resolve_path(spark, location)
    if file_system.isFile(path):
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    return reader.parquet(location)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the shared directory. It is deleted on application exit."""
    folder = f"{shared_folder(spark).rstrip('/')}/skyledger-{label}-{uuid.uuid4().hex}"
    file_system, path = _resolve_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def short_lived_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch directory that is deleted on context exit, for long-running streams."""
    folder = work_folder(spark, label)
    try:
        yield folder
    finally:
        file_system, path = _resolve_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


@contextmanager
def folder_until_done(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new directory that is deleted on success and kept for a later run on failure."""
    folder = make_folder(spark, f"{prefix}{uuid.uuid4().hex}")
    yield folder
    file_system, path = _resolve_path(spark, folder)
    file_system.delete(path, True)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to snapshot its rows and truncate lineage."""
    spark = df.sparkSession
    output_path = f"{folder or work_folder(spark, 'rows')}/{uuid.uuid4().hex}"
    df.write.parquet(output_path)
    return spark.read.schema(df.schema).parquet(output_path)
