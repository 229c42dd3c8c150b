"""Test that packing matches reference best-fit bin packing and shards preserve every token."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.byte_pairs import SPLIT_PATTERN, BytePairEncoder
from skyledger.llm.files import get_tokenizer_path
from skyledger.llm.packing import pack_best_fit, read_packed, write_packed
from tests.llm.corpora import make_edge_case_rows, make_documents_df, generate_text

SEQUENCE_LENGTH = 64


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder.load(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_selects_fullest_bin_with_capacity(sizes):
    bin_usage = {}
    for size, bin_index, start in zip(sizes, *pack_best_fit(sizes, 16)):
        best_fit_usage = max(
            (used for used in bin_usage.values() if used + size <= 16), default=0
        )
        assert start == bin_usage.get(bin_index, 0) == best_fit_usage
        bin_usage[bin_index] = start + size


def test_shards_preserve_all_document_tokens(spark, encoder, tmp_path):
    boundary_rows = [
        (100 + delta, " a" * (SEQUENCE_LENGTH + delta)) for delta in (-1, 0)
    ]
    rows = (
        make_edge_case_rows()
        + boundary_rows
        + [(200 + n, generate_text(n, n % 40)) for n in range(300)]
    )
    rows.append((99, "one\t\t \xa0long\r word\t" * 3 + "a\t\tb\t" * 300))
    shards = write_packed(
        make_documents_df(spark, rows), encoder, str(tmp_path), SEQUENCE_LENGTH, 80_000
    ).collect()
    assert len(shards) > 1
    assert sum(s.tokens for s in shards) > 0.98 * SEQUENCE_LENGTH * sum(
        s.sequences for s in shards
    )

    reference_encoder = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={}
    )
    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        ids = (*reference_encoder.encode_ordinary(text or ""), encoder.end_id)
        for start in range(0, len(ids), SEQUENCE_LENGTH):
            expected[
                -1 if doc_id is None else doc_id,
                start,
                ids[start : start + SEQUENCE_LENGTH],
            ] += 1
    for row in read_packed(spark, str(tmp_path)).collect():
        assert row.cu_seqlens == [*row.position_resets, row.n_tokens]
        assert row.input_ids[row.n_tokens :] == [encoder.end_id] * (
            SEQUENCE_LENGTH - row.n_tokens
        )
        for doc_id, offset, span in zip(
            row.doc_ids, row.doc_offsets, pairwise(row.cu_seqlens)
        ):
            actual[doc_id, offset, tuple(row.input_ids[slice(*span)])] += 1
    assert actual == expected


def test_encodes_very_long_whitespace_run(encoder):
    ids = encoder.encode(pa.array([" " * 1_200_000 + "x"])).values.tolist()
    assert ids == [encoder.ranks[b" "]] * 1_199_999 + [encoder.ranks[b" x"]]


def test_shard_files_store_matrices_packed_longest_first(spark, encoder, tmp_path):
    rows = [(4, " a"), (1, " a" * 4), (3, " a" * 2), (2, " a" * 2), (5, None)]
    write_packed(
        make_documents_df(spark, rows), encoder, str(tmp_path), sequence_length=8
    )
    layout = np.load(tmp_path / "shard-000000.layout.npz")
    ids = np.load(tmp_path / "shard-000000.ids.npy", mmap_mode="r")
    assert (ids.shape, ids.dtype) == ((2, 8), np.uint16)
    assert layout["doc_ids"].tolist() == [1, 2, 3, 4, 5]
    assert layout["segment_ends"].tolist() == [5, 8, 3, 5, 6]
    assert layout["position_ids"].tolist() == [
        [0, 1, 2, 3, 4, 0, 1, 2],
        [0, 1, 2, 0, 1, 0, 0, 0],
    ]


def test_empty_input_produces_no_sequences(spark, encoder, tmp_path):
    assert write_packed(make_documents_df(spark, []), encoder, str(tmp_path)).isEmpty()
    assert read_packed(spark, str(tmp_path)).isEmpty()
