"""SentencePiece encoding and decoding with the unigram model (Kudo, "Subword regularization", 2018).

A text is segmented into the pieces with the highest total log score. A double-array trie finds the
candidate pieces at every position and the Viterbi algorithm picks the best path, vectorized over
the distinct words of a batch. Out-of-vocabulary characters fall back to their UTF-8 bytes.

The vocabulary's whitespace marker is stored in the trie as a plain space. A literal marker in the
input therefore falls back to bytes and is preserved in a round trip.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from skyledger.llm.double_array import DoubleArrayTrie
from skyledger.llm.ragged import (
    Ragged,
    distinct_words,
    lengths_to_offsets,
    split_by_weight,
    slice_text_batches,
)
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

SPACE_MARKER = "▁"
SPACE = ord(" ")
UNKNOWN_PENALTY = 10.0
TEXT_BYTES_PER_BATCH = 2 << 20
LATTICE_BYTES = 1 << 17
IDS_PER_BATCH = 1 << 20


def log_scores(model: ModelProto) -> np.ndarray:
    """Return the log score of each piece.

    Unigram models store the scores. BPE models only rank their pieces by id, so log probabilities
    are derived from those ranks using Zipf's law.
    """
    if model.trainer_spec.model_type == TrainerSpec.UNIGRAM:
        return np.array([piece.score for piece in model.pieces])
    ranks = np.cumsum([piece.type == piece.NORMAL for piece in model.pieces]).clip(1)
    return (
        -np.log(ranks * np.sum(1 / np.unique(ranks))).astype(np.float32).astype(float)
    )


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary prepared for encoding. `surfaces` holds the bytes that each id decodes to."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: Ragged
    starts_with_marker: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    adds_space: bool
    word_separators: bytes
    normalizer: SentencePieceProcessor | None

    def _normalized(self, texts: pa.Array) -> Ragged:
        if self.normalizer:
            normalized = map(self.normalizer.normalize, texts.fill_null("").to_pylist())
            return Ragged.of_bytes(
                pa.array([text.replace(SPACE_MARKER, " ") for text in normalized])
            )
        raw = Ragged.of_bytes(texts)
        needs_prefix = (raw.lengths > 0) & self.adds_space
        data = np.insert(raw.values, raw.offsets[:-1][needs_prefix], SPACE)
        return Ragged(data, raw.offsets + lengths_to_offsets(needs_prefix))

    def _lattice(self, words: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of each matched piece and each out-of-vocabulary character."""
        data = words.values
        is_word_boundary = np.zeros(len(data) + 1, bool)
        is_word_boundary[words.offsets] = True
        starts = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        unmatched_ends = np.zeros(len(data), np.int32)
        unmatched_ends[starts] = np.append(starts[1:], len(data))
        edges = list(self.trie.matches(data, starts, is_word_boundary))
        for start, end, _ in edges:
            unmatched_ends[start[unmatched_ends[start] == end]] = 0
        unknown_starts = np.flatnonzero(unmatched_ends).astype(np.int32)
        edges.append(
            (
                unknown_starts,
                unmatched_ends[unknown_starts],
                np.full_like(unknown_starts, self.unknown_id),
            )
        )
        return tuple(map(np.concatenate, zip(*edges)))

    def _viterbi(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offsets and ids of the best path's pieces. Ties favor the longer last piece.

        The lattice splits into independent segments at positions that no piece spans. Step `n`
        extends the paths at the `n`th byte of all segments at once.
        """
        size = len(words.values)
        starts, ends, ids = self._lattice(words)
        max_ends = np.zeros(size + 1, np.int32)
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) == np.arange(size + 1)
        boundaries = np.flatnonzero(is_boundary)
        offset_in_segment = np.arange(size) - np.repeat(
            boundaries[:-1], np.diff(boundaries)
        )
        steps = offset_in_segment.astype(np.min_scalar_type(offset_in_segment.max()))[
            starts
        ]
        order = np.argsort(steps, kind="stable")

        best_scores = np.full(size + 1, -np.inf)
        backpointers = np.zeros(size + 1, np.int64)
        for step, (low, high) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(steps)))
        ):
            edges = order[low:high]
            scores = self.scores[ids[edges]] + (
                best_scores[starts[edges]] if step else 0.0
            )
            targets = ends[edges]
            improved = np.flatnonzero(scores > best_scores[targets])
            best_scores[targets[improved]], backpointers[targets[improved]] = (
                scores[improved],
                edges[improved],
            )

        on_path = np.zeros(size + 1, bool)
        positions = boundaries[1:]
        while len(positions):
            on_path[positions] = True
            positions = starts[backpointers[positions]]
            positions = positions[~is_boundary[positions]]
        return np.flatnonzero(on_path), ids[backpointers[on_path]]

    def _encode_words(self, words: Ragged) -> Ragged:
        ends, ids = self._viterbi(words)
        word_offsets = np.searchsorted(ends, words.offsets, "right")
        if not len(self.byte_ids):
            return Ragged(ids, word_offsets)
        sizes = np.diff(ends, prepend=0)
        is_unknown = ids == self.unknown_id
        repeats = np.where(is_unknown, sizes, 1)
        ids = np.repeat(ids, repeats)
        ids[ids == self.unknown_id] = self.byte_ids[
            words.values[np.repeat(is_unknown, sizes)]
        ]
        return Ragged(ids, lengths_to_offsets(repeats)[word_offsets])

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as piece ids. Without byte fallback, unknown characters map to `unknown_id`."""
        words, word_ids = distinct_words(self._normalized(texts), self.word_separators)
        spans = split_by_weight(pc.binary_length(words).to_numpy(), LATTICE_BYTES)
        chunks = [
            self._encode_words(Ragged.of_bytes(words[start:end])).to_lists()
            for start, end in spans
        ]
        encoded_words = Ragged.of_lists(
            pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()
        )
        return encoded_words.take(word_ids.values).joined(word_ids.offsets)

    def decode(self, rows: Ragged) -> pa.Array:
        """Decode each row of ids to text, stripping the prefix space added during encoding."""
        is_valid = (rows.values >= 0) & (rows.values < len(self.surfaces))
        ids = np.where(is_valid, rows.values, self.unknown_id)
        pieces = self.surfaces.take(ids)
        texts = pieces.joined(rows.offsets)
        has_prefix = (texts.lengths > 0) & self.adds_space
        first_nonempty = (
            np.searchsorted(pieces.offsets, texts.offsets[:-1][has_prefix], "right") - 1
        )
        has_prefix[has_prefix] = self.starts_with_marker[ids[first_nonempty]]
        raw = zip(texts.to_binary().to_pylist(), has_prefix.tolist())
        return pa.array(
            [text[skip:].decode(errors="replace") for text, skip in raw], pa.string()
        )


def load_model(path: str) -> UnigramModel:
    """Load a SentencePiece `.model` file. The result is serialized to executors in the task closure."""
    model = ModelProto.FromString(Path(path).read_bytes())
    surfaces, trie_entries, byte_ids = [], {}, {}
    for piece_id, piece in enumerate(model.pieces):
        surface = piece.piece.replace(SPACE_MARKER, " ").encode()
        if piece.type == piece.BYTE:
            surface = bytes.fromhex(piece.piece[3:5])
            byte_ids[surface] = piece_id
        elif piece.type == piece.UNKNOWN:
            surface = model.trainer_spec.unk_surface.encode()
            unknown_id = piece_id
        elif piece.type == piece.CONTROL:
            surface = b""
        elif piece.type != piece.UNUSED:
            trie_entries[surface] = piece_id
        surfaces.append(surface)
    scores = log_scores(model)
    scores[unknown_id] = scores.min() - UNKNOWN_PENALTY
    normalizer_spec = model.normalizer_spec
    needs_normalizer = (
        normalizer_spec.precompiled_charsmap or normalizer_spec.remove_extra_whitespaces
    )
    return UnigramModel(
        trie=DoubleArrayTrie.build(trie_entries),
        scores=scores,
        surfaces=Ragged.of_bytes(pa.array(surfaces)),
        starts_with_marker=np.array(
            [piece.piece[0] == SPACE_MARKER for piece in model.pieces]
        ),
        byte_ids=np.array(
            [piece_id for _, piece_id in sorted(byte_ids.items())], np.int32
        ),
        unknown_id=unknown_id,
        adds_space=normalizer_spec.add_dummy_prefix,
        word_separators=(
            b"" if any(b" " in key.lstrip(b" ") for key in trie_entries) else b" "
        ),
        normalizer=(
            SentencePieceProcessor(model_file=path) if needs_normalizer else None
        ),
    )


def _encode(
    batches: Iterator[pa.RecordBatch], model: UnigramModel
) -> Iterator[pa.RecordBatch]:
    is_byte = np.isin(np.arange(len(model.scores)), model.byte_ids)
    for batch in slice_text_batches(batches, TEXT_BYTES_PER_BATCH):
        ids = model.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "piece_ids": ids.to_lists(),
                "n_pieces": ids.lengths,
                "n_byte_pieces": Ragged(is_byte[ids.values], ids.offsets).sums(),
                "round_trip": pc.equal(model.decode(ids), batch["text"].fill_null("")),
            }
        )


def _decode(
    batches: Iterator[pa.RecordBatch], model: UnigramModel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch["piece_ids"]).fill_null(0).to_numpy()
        for start, end in split_by_weight(sizes, IDS_PER_BATCH):
            ids = Ragged.of_lists(batch["piece_ids"][start:end], model.unknown_id)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][start:end], "text": model.decode(ids)}
            )


def encode_documents(documents_df: DataFrame, model: UnigramModel) -> DataFrame:
    """Encode each (`doc_id`, `text`) row as `piece_ids`, without a shuffle.

    `n_byte_pieces` counts the fallback bytes, and `round_trip` flags whether the ids decode to the
    original text. Null or empty text has no pieces, and long text is not truncated. Every input row
    produces an output row, including duplicates and rows with a null id. Other columns are ignored,
    and empty input returns an empty result.
    """
    return documents_df.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_encode, model=model),
        "doc_id long, piece_ids array<int>, n_pieces long, n_byte_pieces long, round_trip boolean",
    )


def decode_documents(encoded_df: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode each (`doc_id`, `piece_ids`) row to `text`.

    Null lists and control pieces decode to empty strings, null or out-of-range ids decode as the
    unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids_df = encoded_df.select(F.col("doc_id").cast("long"), "piece_ids")
    return ids_df.mapInArrow(partial(_decode, model=model), "doc_id long, text string")
