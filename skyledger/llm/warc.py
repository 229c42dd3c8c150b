"""WARC archives: a writer that deduplicates payloads, and a reader that tolerates corruption.

The reader validates each record's gzip checksum, header, length and digest. After a failed check it
searches for the next gzip member or version line that starts a valid record, and reports the skipped
bytes as a gap. Files are streamed, one record in memory at a time. Small files share a task, and
large files are split across several tasks.
"""

import base64
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.files import create_output_folder, list_files, new_file, open_file
from skyledger.llm.warc_records import Gap, Record, encode_record, salvage, sha1_base32
from skyledger.operators.joins import lookup_join
from skyledger.session import register_module_by_value
from skyledger.sources.folders import materialize

register_module_by_value(__name__)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
TYPICAL_HEADER_BYTES = 400
BATCH_BYTES = 4 << 20

SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "gap_reason": pa.string(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by `write_archives`; null for other ids."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    fields = {
        "WARC-Type": "response" if page["original_id"] is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}:{digest}:{date}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original_id"] is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<urn:page:{page['original_id']}:{digest}:{date}>"
        fields["Payload-Length"] = page["size"]
    return encode_record(
        fields, HTTP_HEAD % page["size"] + (page["payload"] or b""), compress
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for file_index, file_pages in groupby(pages, itemgetter("file")):
        name = f"pages-{file_index:06d}.warc" + ".gz" * compress
        with new_file(folder, name) as file:
            sizes = [
                file.write(_encode_page_record(page, date, compress))
                for page in file_pages
            ]
        yield pa.record_batch(
            {"name": [name], "records": [len(sizes)], "bytes": [sum(sizes)]}
        )


def _find_duplicate_pages(fingerprints: DataFrame) -> DataFrame:
    """Return duplicate pages, with `original_id` set to the lowest id sharing their payload."""
    content_keys = ["sha1", "second_hash", "size"]
    originals = (
        fingerprints.groupBy(*content_keys)
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = lookup_join(fingerprints, originals, content_keys).where(
        "page_id > original_id"
    )
    return duplicates.select("page_id", "sha1", "original_id").distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    file_bytes: int = 32 << 20,
    compress: bool = True,
) -> DataFrame:
    """Write a record per row (`page_id`, `url`, `html`) into a new folder; return the file list.

    Payloads are deduplicated: the lowest page id is written as a response record, and duplicates
    as revisit records that refer to it. Files hold about `file_bytes` before compression. Null html
    becomes an empty payload, a null url becomes `about:blank`, and a row with a null id is always a
    response. Repeated rows are all written, other columns are ignored, and empty input produces an
    empty folder.
    """
    output_folder = create_output_folder(pages.sparkSession, folder)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"sha1": F.sha1("payload"), "size": F.length("payload")}
    )
    fingerprints = materialize(
        hashed_pages.select(
            "page_id", "sha1", "size", F.xxhash64("payload").alias("second_hash")
        )
    )
    estimated_bytes = (
        fingerprints.agg(F.sum(F.col("size") + TYPICAL_HEADER_BYTES)).first()[0] or 0
    )
    num_files = estimated_bytes // file_bytes + 1
    records = hashed_pages.join(
        materialize(_find_duplicate_pages(fingerprints)), ["page_id", "sha1"], "left"
    ).withColumns(
        {
            "payload": F.when(F.isnull("original_id"), F.col("payload")),
            "file": F.pmod(F.xxhash64("page_id", "url", "sha1"), F.lit(num_files)).cast(
                "int"
            ),
        }
    )
    write_partition = partial(
        _write_files, folder=output_folder, date=date, compress=compress
    )
    sorted_records = records.repartitionById(num_files, "file").sortWithinPartitions(
        "file", "page_id"
    )
    return materialize(
        sorted_records.mapInArrow(
            write_partition, "name string, records long, bytes long"
        )
    )


def _to_scan_row(path: str, entry: Record | Gap) -> dict:
    location = {"path": path, "start": entry.start, "end": entry.end}
    if isinstance(entry, Gap):
        return {**location, "gap_reason": entry.reason}
    return {
        **location,
        "record_type": entry.fields["warc-type"],
        "fields": entry.fields,
        "payload_digest": sha1_base32(entry.payload),
        "payload": entry.payload,
    }


def _plan_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    """Divide files into byte-range splits.

    Each file's first split keeps the listing's partitioning; the rest are repartitioned, with one
    task per split.
    """
    split_size = F.lit(split_bytes).cast("long")
    start_offsets = F.explode(
        F.sequence(split_size, F.col("size") - 1, split_size)
    ).alias("start")
    remaining_splits = files.where(F.col("size") > split_size).select(
        "path", start_offsets
    )
    first_splits = files.select("path", F.lit(0).alias("start"))
    splits = first_splits.union(
        remaining_splits.repartition(max(remaining_splits.count(), 1))
    )
    return splits.withColumn("end", F.col("start") + split_size)


def _scan_splits(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, start, end in (
        split.values() for batch in batches for split in batch.to_pylist()
    ):
        with io.BufferedReader(open_file(path), BATCH_BYTES) as file:
            for entry in salvage(file, max_bytes, range(start, end)):
                rows.append(_to_scan_row(path, entry))
                buffered_bytes += TYPICAL_HEADER_BYTES + len(
                    rows[-1].get("payload", b"")
                )
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, SCAN_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, SCAN_SCHEMA)


def scan_archives(
    spark: SparkSession,
    location: str,
    max_record_bytes: int = 256 << 20,
    split_bytes: int = 2 << 30,
) -> DataFrame:
    """Scan plain or gzipped archives at `location`; return one row per valid record or gap.

    Each row has a `path` and the byte offsets `start` and `end`. A gap has a `gap_reason`. A record
    has its `record_type`, header `fields`, `payload` (without HTTP header) and that payload's
    base32 SHA-1. A record over `max_record_bytes` is reported as a gap with the reason `too_long`.
    Empty files and folders produce no rows.

    Each split covers at most `split_bytes` of one file. Reading starts about `max_record_bytes`
    before the split to find a record boundary. Only files gzipped as a whole are not splittable.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be at least 1")
    splits = _plan_splits(list_files(spark, location), split_bytes)
    scan_partition = partial(_scan_splits, max_bytes=max_record_bytes)
    return splits.mapInArrow(scan_partition, from_arrow_schema(SCAN_SCHEMA))


def salvage_archives(
    spark: SparkSession, location: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Scan archives once into a new Parquet table; return the valid records and the gap log."""
    scan_results = scan_archives(spark, location).withColumn(
        "quarantined", F.isnotnull("gap_reason")
    )
    scan_results.write.partitionBy("quarantined").parquet(output_path)
    saved_results = spark.read.schema(scan_results.schema).parquet(output_path)
    records = saved_results.where("NOT quarantined").drop("quarantined", "gap_reason")
    return records, saved_results.where("quarantined").select(
        "path", "start", "end", "gap_reason"
    )


def build_page_index(scan_results: DataFrame) -> DataFrame:
    """List the archived pages with the size and digest of their full payloads.

    For response records, both are computed from the payload. Revisit records have no payload, so
    the values come from their headers.
    """
    fields = F.col("fields")
    is_revisit = F.col("record_type") == "revisit"
    declared_size = fields["payload-length"].try_cast("long")
    declared_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    return scan_results.where(F.col("record_type").isin("response", "revisit")).select(
        extract_page_id(fields["warc-record-id"]).alias("page_id"),
        F.when(is_revisit, declared_size)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.nvl(F.when(is_revisit, declared_digest), "payload_digest").alias(
            "payload_digest"
        ),
        "record_type",
        extract_page_id(fields["warc-refers-to"]).alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
    )
