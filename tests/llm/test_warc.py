"""Test WARC round trips and recovery of all intact records from corrupted archives."""

import gzip
import io
from datetime import datetime, timezone
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.warc import (
    build_page_index,
    salvage_archives,
    scan_archives,
    write_archives,
)
from skyledger.llm.warc_records import Gap, Record, encode_record, salvage, sha1_base32
from tests.builders import make_df, collect_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
PAYLOADS = [generate_text(seed, 40).encode() for seed in range(5)]


def record(payload: bytes, compress: bool) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2024-01-01",
    }
    return encode_record(headers, payload, compress)


def scan_warc(data: bytes, max_bytes: int = 1 << 20) -> tuple[list[bytes], list[Gap]]:
    items = list(salvage(io.BytesIO(data), max_bytes))
    payloads = [item.payload for item in items if isinstance(item, Record)]
    return payloads, [item for item in items if isinstance(item, Gap)]


# All corruption in these tests is synthetic.
@pytest.mark.parametrize(
    ("compress", "spoil", "reason"),
    [
        (True, lambda data: data[:-8] + bytes(4) + data[-4:], "bad_gzip"),
        (True, lambda data: data[: len(data) // 2], "bad_gzip"),
        (
            True,
            lambda data: b"noise \x1f\x8b\x08 WARC/1.1\r\n" * 900,
            "no_record_start",
        ),
        (False, lambda data: data[:-9] + b"X" + data[-8:], "bad_digest"),
        (False, lambda data: data[:-30], "bad_length"),
        (False, lambda data: data[:25], "truncated"),
        (False, lambda data: data.replace(b"Length: ", b"Length: x"), "bad_header"),
        (False, lambda data: data.replace(b"Length: ", b"Length: 99999"), "too_long"),
    ],
)
def test_gap_spans_exactly_the_corrupted_record(compress, spoil, reason):
    records = [record(payload, compress) for payload in PAYLOADS]
    records[1] = spoil(records[1])
    payloads, gaps = scan_warc(b"".join(records))
    assert payloads == PAYLOADS[:1] + PAYLOADS[2:]
    assert gaps == [Gap(len(records[0]), len(records[0] + records[1]), reason)]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.booleans(), min_size=5, max_size=5), st.data())
def test_salvage_recovers_intact_records_and_accounts_for_every_byte(
    compress_flags, data
):
    records = list(map(record, PAYLOADS, compress_flags))
    archive = b"".join(records)
    start = data.draw(st.integers(0, len(archive)))
    end = start + data.draw(st.integers(0, 500))
    corrupted = archive[:start] + data.draw(st.binary(max_size=40)) + archive[end:]
    spans = pairwise(accumulate(map(len, records), initial=0))
    intact_payloads = {
        p
        for p, (span_start, span_end) in zip(PAYLOADS, spans)
        if span_end <= start or span_start >= end
    }
    assert intact_payloads <= set(scan_warc(corrupted)[0]) <= set(PAYLOADS)
    items = list(salvage(io.BytesIO(corrupted), 1 << 20))
    assert [0, *(item.end for item in items)] == [
        *(item.start for item in items),
        len(corrupted),
    ]


def scan_in_splits(data: bytes, max_bytes: int, split_bytes: int) -> list[Record | Gap]:
    splits = (
        range(start, start + split_bytes) for start in range(0, len(data), split_bytes)
    )
    return [
        item for split in splits for item in salvage(io.BytesIO(data), max_bytes, split)
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.booleans(), min_size=18, max_size=18), st.integers(40, 3000), st.data()
)
def test_split_scan_matches_sequential_scan(compress_flags, split_bytes, data):
    nested_records = record(b"inner", False) + record(b"inner", True) * 2
    archive = b"".join(map(record, [*PAYLOADS, nested_records] * 3, compress_flags))
    start = data.draw(st.integers(0, len(archive)))
    noise = data.draw(st.binary(max_size=30)) * data.draw(st.integers(0, 150))
    corrupted = (
        archive[:start] + noise + archive[start + data.draw(st.integers(0, 500)) :]
    )
    assert scan_in_splits(corrupted, 800, split_bytes) == list(
        salvage(io.BytesIO(corrupted), 800)
    )


def test_single_member_gzip_archive_is_read_by_one_split():
    # Compression level 0 stores records verbatim in the gzip member, so any split could find them.
    archive = gzip.compress(
        b"".join(record(payload, False) for payload in PAYLOADS * 3), 0
    )
    assert [item.payload for item in scan_in_splits(archive, 600, 500)] == PAYLOADS * 3


def test_large_file_is_read_by_multiple_tasks(spark, tmp_path):
    records = [record(generate_text(seed, 40).encode(), True) for seed in range(60)]
    records[20] = b"made-up noise " * 700
    (tmp_path / "large.warc.gz").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    scan_df = scan_archives(
        spark, str(tmp_path), max_record_bytes=1000, split_bytes=4000
    )
    rows = scan_df.selectExpr(
        "start", "end", "gap_reason", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in rows) == list(
        pairwise(accumulate(map(len, records), initial=0))
    )
    assert [row.end - row.start for row in rows if row.gap_reason] == [len(records[20])]
    assert len({row.task for row in rows}) > 4


def test_records_nested_in_payload_are_not_parsed():
    nested_records = record(b"inner", False) + record(b"inner", True)
    assert scan_warc(record(nested_records, False)) == ([nested_records], [])


@pytest.mark.parametrize("max_bytes", [600, 1 << 20])
def test_reads_single_member_gzip_archive(max_bytes):
    archive = gzip.compress(b"".join(record(payload, False) for payload in PAYLOADS))
    assert scan_warc(archive, max_bytes) == (PAYLOADS, [])


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_with_duplicate_payloads_as_revisits(
    spark, tmp_path, compress
):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n"
    long_html = generate_text(1, 200_000)
    html_by_id = {
        7: warc_like_html,
        3: warc_like_html,
        9: warc_like_html,
        -1: None,
        4: "",
        5: long_html,
        None: warc_like_html,
    }
    original_ids = {7: 3, 9: 3, 4: -1}
    urls = {3: None, 7: "https://example.org/a b\r\nWARC-Type: forged"}
    rows = [
        (page_id, urls.get(page_id, "https://example.org/"), html_by_id[page_id])
        for page_id in [*html_by_id, 9]
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    archive_dir = f"{tmp_path}/ärchives 1"
    assert (
        write_archives(
            pages_df, archive_dir, file_bytes=300_000, compress=compress
        ).count()
        > 1
    )

    def make_expected_row(page_id, _, html):
        payload = (html or "").encode()
        record_type = "revisit" if page_id in original_ids else "response"
        return (
            page_id,
            len(payload),
            sha1_base32(payload),
            record_type,
            original_ids.get(page_id),
        )

    index_df = build_page_index(scan_archives(spark, archive_dir)).drop("url")
    assert dict(index_df.dtypes)["payload_bytes"] == "bigint"
    assert_same_rows(index_df, [make_expected_row(*row) for row in rows])
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_salvage_archives_outputs_records_and_gaps(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, None, generate_text(page_id)) for page_id in range(4)],
    )
    write_archives(
        pages_df, f"{tmp_path}/good", datetime(2024, 1, 1, tzinfo=timezone.utc)
    )
    (archive_path,) = (tmp_path / "good").iterdir()
    truncated_path = tmp_path / "cut-off.warc.gz"
    truncated_path.write_bytes(archive_path.read_bytes()[10:-10])
    records_df, gaps_df = salvage_archives(
        spark, str(truncated_path), f"{tmp_path}/out"
    )
    assert sorted(collect_rows(records_df, "payload")) == sorted(
        (generate_text(n).encode(),) for n in (1, 2)
    )
    reasons = collect_rows(gaps_df.orderBy("start"), "gap_reason")
    assert reasons == [("no_record_start",), ("truncated",)]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path)).isEmpty()
    assert build_page_index(scan_archives(spark, str(tmp_path))).isEmpty()
