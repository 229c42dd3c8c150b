"""Test that transducer token counts match the reference tokenizer for any chunk boundaries."""

import operator
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.files import get_tokenizer_path
from skyledger.llm.token_counts import (
    TEXT_BOUNDARY,
    compose,
    count_tokens,
    prefix_scan,
    compute_state_maps,
)
from skyledger.llm.transducer import CountingTransducer, load_merge_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, make_documents_df

FRAGMENTS = [
    *"'' \n\n\t\r\xa0　strevlmd19.<|>é日🙂",
    "  ",
    "the",
    "ing",
    "<|endoftext|>",
    "<|end",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text()


@pytest.fixture(scope="module")
def table():
    return load_merge_table(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def machine(table):
    return CountingTransducer(table, max_transitions=500)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_composed_state_maps_match_reference_token_count(
    machine, library_count, chunks
):
    state_maps = [
        TEXT_BOUNDARY,
        *compute_state_maps(machine, pa.array(chunks)),
        TEXT_BOUNDARY,
    ]
    *_, composed_map = prefix_scan(state_maps, partial(compose, machine))
    assert (
        composed_map.emitted
        == machine.count("".join(chunks))
        == library_count("".join(chunks))
    )


@pytest.mark.parametrize("size", range(10))
def test_prefix_scan_returns_all_prefixes_in_order(size):
    letters = list("abcdefghij"[:size])
    assert list(prefix_scan(letters, operator.add)) == list(accumulate(letters))


@pytest.mark.parametrize("chunk_chars", [7, 16_384])
def test_counts_tokens_for_every_row(spark, table, library_count, chunk_chars):
    rows = [
        *make_edge_case_rows(5000),
        (90, " a" * 1024),
        (91, " a" * 1025),
        (92, "x🙂" * 20_000),
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows), table, chunk_chars=chunk_chars
    )
    expected_counts = [
        (doc_id, len((text or "").encode()), library_count(text or ""))
        for doc_id, text in rows
    ]
    assert_same_rows(
        counts_df.drop("running_tokens"),
        [(*row, row[2] > 1024) for row in expected_counts],
    )


def test_empty_input_produces_no_rows(spark, table):
    assert count_tokens(make_documents_df(spark, []), table).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_merge_table(get_tokenizer_path("word_bpe_49k.json"))
