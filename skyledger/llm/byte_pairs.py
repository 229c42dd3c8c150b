"""Byte-level BPE tokenization for the operators that store token ids."""

import base64
from array import array
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from skyledger.llm.ragged import Ragged, distinct_words, lengths_to_offsets
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

# The pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pattern's lookahead overflows tiktoken's stack on very long whitespace runs. Long words are
# therefore pre-split at the pattern's own boundaries, and trailing whitespace is matched separately.
LONG_WORD_THRESHOLD = 1000
BEFORE_LAST_SPACE = r"(?=\s\S)"
FINAL_SPACES = r"\s++$"


@dataclass
class BytePairEncoder:
    """A BPE encoder over ranked byte strings. The id after the last rank marks end of document."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "BytePairEncoder":
        """Load a `.tiktoken` rank file. The ranks are shipped to executors in the task closure."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def end_id(self) -> int:
        """The end-of-document token id, which is also the highest id."""
        return max(self.ranks.values()) + 1

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        pattern = f"{FINAL_SPACES}|{SPLIT_PATTERN}"
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def _ids_of(self, word: str) -> list[int]:
        if len(word) < LONG_WORD_THRESHOLD:
            return self._encoding.encode_ordinary(word)
        chunks = map(
            self._encoding.encode_ordinary, regex.split(BEFORE_LAST_SPACE, word)
        )
        return [token_id for chunk in chunks for token_id in chunk]

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids, using the smallest unsigned dtype that fits `end_id`."""
        words, word_indices = distinct_words(Ragged.of_bytes(texts), b" \n")
        token_ids, lengths = array("I"), array("I")
        for word_tokens in map(self._ids_of, words.cast(pa.string()).to_numpy(False)):
            token_ids.extend(word_tokens)
            lengths.append(len(word_tokens))
        tokens_by_word = Ragged(
            np.array(token_ids, np.min_scalar_type(self.end_id)),
            lengths_to_offsets(lengths),
        )
        return tokens_by_word.take(word_indices.values).joined(word_indices.offsets)
