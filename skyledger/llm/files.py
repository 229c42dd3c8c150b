"""Direct binary file I/O from Spark tasks, on any file system supported by Arrow."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from skyledger.session import register_module_by_value
from skyledger.sources.folders import list_child_names, make_folder

register_module_by_value(__name__)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raise `FileExistsError` if it is not empty."""
    if list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return quote(make_folder(spark, folder), safe="/:@")


def list_files(spark: SparkSession, location: str, pattern: str = "*") -> DataFrame:
    """List each matching file's URI (`path`) and `size` without reading it, partitioned by size."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    files = reader.option("recursiveFileLookup", True).load(location)
    return files.selectExpr(
        "_metadata.file_path AS path", "_metadata.file_size AS size"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = FileSystem.from_uri(quote(uri, safe="/:@%"))
    return file_system.open_input_file(path)


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `name` on success.

    A failed task leaves no partial output visible to readers, and its retry writes the same file.
    """
    file_system, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")
