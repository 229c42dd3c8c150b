"""Test that unigram segmentation matches SentencePiece and decodes back to the input text."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from skyledger.llm.double_array import DoubleArrayTrie
from skyledger.llm.files import get_tokenizer_path
from skyledger.llm.queries import PIECE_MODEL
from skyledger.llm.unigram import (
    decode_documents,
    encode_documents,
    load_model,
    log_scores,
)
from tests.builders import make_df, collect_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    LANGUAGES,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def model():
    return load_model(get_tokenizer_path(PIECE_MODEL))


@settings(deadline=None, derandomize=True, database=None)
@given(st.sets(st.text("ab\0ÿ", min_size=1, max_size=4)), st.text("ab\0ÿ", max_size=20))
def test_trie_finds_all_matches_at_every_offset(keys, text):
    key_ids = {key.encode(): key_id for key_id, key in enumerate(keys)}
    data = text.encode()
    offsets = np.arange(len(data) + 1)
    trie = DoubleArrayTrie.build(key_ids)
    matches = trie.matches(
        np.frombuffer(data, np.uint8), offsets[:-1], offsets == len(data)
    )
    assert sorted(match for level in matches for match in zip(*level)) == sorted(
        (start, start + len(key), key_id)
        for key, key_id in key_ids.items()
        for start in offsets
        if data.startswith(key, start)
    )


@pytest.mark.parametrize("tidies_spaces", [False, True])
def test_unigram_ids_match_sentencepiece(tmp_path, tidies_spaces):
    proto = ModelProto.FromString(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())
    # Multiples of 1/64 sum exactly even in SentencePiece's float32, and often produce ties.
    for piece, score in zip(proto.pieces, log_scores(proto)):
        piece.score = round(score * 64) / 64
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.normalizer_spec.remove_extra_whitespaces = tidies_spaces
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())

    reference_model = SentencePieceProcessor(model_file=str(path))
    unigram_model = load_model(str(path))
    texts = [text for text in EDGE_CASE_TEXTS if text and "▁" not in text]
    texts += [
        generate_text(seed, 200, lang) for seed in range(20) for lang in LANGUAGES
    ]
    ids = unigram_model.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == reference_model.encode(texts)
    assert unigram_model.decode(ids).to_pylist() == reference_model.decode(
        reference_model.encode(texts)
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text(" ▁\nab"), min_size=1, max_size=4))
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode(model.encode(pa.array(texts))).to_pylist() == texts


def test_all_documents_round_trip(spark, model):
    rows = [*make_edge_case_rows(), (99, "\U00010348"), (98, "ab" * 20_000)]
    encoded_df = encode_documents(make_documents_df(spark, rows), model)
    assert_same_rows(
        decode_documents(encoded_df, model),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    rows_by_id = {row.doc_id: row for row in encoded_df.collect()}
    assert all(
        row.round_trip and row.n_pieces == len(row.piece_ids)
        for row in rows_by_id.values()
    )
    assert (
        rows_by_id[0].n_pieces,
        rows_by_id[99].n_pieces,
        rows_by_id[99].n_byte_pieces,
    ) == (0, 5, 4)


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    (word_id,), lead_byte_id = model.encode(pa.array(["the"])).values.tolist(), int(
        model.byte_ids[0xE2]
    )
    id_lists = [None, [], [1, word_id, word_id, 2], [lead_byte_id], [None, -5, 10**6]]
    encoded_df = make_df(
        spark, "doc_id bigint, piece_ids array<int>", enumerate(id_lists)
    )
    expected_texts = ["", "", "the the", "�", " ⁇ " * 3]
    assert sorted(collect_rows(decode_documents(encoded_df, model))) == list(
        enumerate(expected_texts)
    )


def test_empty_input_produces_no_rows(spark, model):
    assert decode_documents(
        encode_documents(make_documents_df(spark, []), model), model
    ).isEmpty()
