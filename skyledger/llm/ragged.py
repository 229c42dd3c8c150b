"""Ragged arrays, stored as flat values plus row offsets, for vectorised processing inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.session import register_module_by_value

register_module_by_value(__name__)

# All Unicode whitespace characters are below U+3001.
_SPACES = [
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]`; offsets span all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build from the bytes of an Arrow string or binary array. Nulls become empty rows."""
        binary = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = binary.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array, fill_value: int = 0) -> "Ragged":
        """Build from a list array. Null lists become empty rows; null elements become `fill_value`."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().fill_null(fill_value).to_numpy(),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index in the given order. Indices may repeat."""
        lengths = self.lengths[row_indices]
        offsets = lengths_to_offsets(lengths)
        value_indices = np.repeat(self.offsets[row_indices] - offsets[:-1], lengths)
        value_indices += np.arange(offsets[-1])
        return Ragged(self.values[value_indices], offsets)

    def joined(self, boundaries: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive `boundaries` into one row."""
        return Ragged(self.values, self.offsets[boundaries])

    def sums(self) -> np.ndarray:
        """Return the sum of each row of integers."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into ranges of total weight at most `limit`, excluding their last element."""
    starts = np.unique(lengths_to_offsets(weights)[:-1] // limit, return_index=True)[1]
    return pairwise([*starts.tolist(), len(weights)])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in split_by_weight(sizes, max_bytes):
            yield batch.slice(start, end - start)


def distinct_words(texts: Ragged, separators: bytes) -> tuple[pa.Array, Ragged]:
    """Dictionary-encode UTF-8 texts by word; return the distinct words and each text's indices.

    A word starts at each separator that follows a non-whitespace character, so it keeps its leading
    whitespace and concatenating the words restores the text. This lets tokenizers process each
    distinct word only once.
    """
    data = texts.values
    is_word_start = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_word_start[:-1] |= data == separator
    separator_indices = np.flatnonzero(is_word_start)
    ends_in_space = np.zeros((256, 256), bool)
    for space in _SPACES:
        ends_in_space[space[-2] if len(space) > 1 else slice(None), space[-1]] = True
    preceding_bytes = (
        data.take(separator_indices - lag, mode="clip") for lag in (2, 1)
    )
    is_word_start[separator_indices[ends_in_space[tuple(preceding_bytes)]]] = False
    is_word_start[texts.offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    encoded = Ragged(data, word_offsets).to_binary().dictionary_encode()
    indices = encoded.indices.to_numpy()
    return encoded.dictionary, Ragged(
        indices, np.searchsorted(word_offsets, texts.offsets)
    )
