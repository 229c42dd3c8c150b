"""A byte-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

Three transducers run in cascade. The first extracts special tokens, the second splits the text into
words using the byte-level pre-tokenizer rules, and the third merges each word's bytes. Each buffers
the small amount of input that is still ambiguous, and that buffer is its state. Their product has
too many states to enumerate, so transitions are compiled lazily and cached.

BPE needs only bounded lookahead (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023),
so the number of states is finite.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

from tokenizers.pre_tokenizers import ByteLevel

from skyledger.session import register_module_by_value

register_module_by_value(__name__)

# Suffixes that the pre-tokenizer treats as separate words.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
NO_WORD, LETTERS, DIGITS, OTHERS, SPACES, APOSTROPHE = range(6)
WORD_BOUNDARY = None
START_STATE = 0
NO_MERGE = 1 << 62
# Transition table entries pack a state in the high bits and a code point (key) or count (value) below.
LOW_BITS = 21
LOW_MASK = (1 << LOW_BITS) - 1

SplitterState = tuple[int, str]
BETWEEN_WORDS: SplitterState = (NO_WORD, "")


@dataclass(frozen=True)
class MergeTable:
    """A tokenizer's BPE merge ranks, keyed by pair of byte strings, and its special tokens."""

    ranks: dict[tuple[bytes, bytes], int]
    specials: tuple[str, ...]


def load_merge_table(path: str) -> MergeTable:
    """Load a `tokenizer.json`. Raise ValueError unless it describes plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    special_tokens = tuple(token["content"] for token in added_tokens)
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(token.split() != [token] for token in special_tokens)
        or any(
            inner in outer
            for inner in special_tokens
            for outer in special_tokens
            if inner != outer
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores visible Latin-1 bytes as is and maps the rest to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, 256))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = (
        tuple(part.translate(unicode_to_byte).encode("latin-1") for part in pair)
        for pair in pairs
    )
    return MergeTable({pair: rank for rank, pair in enumerate(merges)}, special_tokens)


class WordSplitter:
    """The pre-tokenizer as a transducer. It outputs its input with word boundaries inserted.

    A state is the current word's character class plus the buffered characters: either the last of a
    run of spaces, which may belong to the next word, or the prefix of a possible contraction.
    """

    def __init__(self):
        self._kinds: dict[str, int] = {}

    def _kind(self, char: str) -> int:
        # The definition of a letter varies by Unicode version, so probe the tokenizer's own regex.
        if char not in self._kinds:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            probes = {"a": LETTERS, "1": DIGITS, "!": OTHERS}
            matching_kinds = (
                kind
                for probe, kind in probes.items()
                if len(pre_tokenize(probe + char)) == 1
            )
            self._kinds[char] = next(matching_kinds, SPACES)
        return self._kinds[char]

    def _step(self, state: SplitterState, char: str) -> tuple[SplitterState, list]:
        (word_kind, buffer), char_kind = state, self._kind(char)
        if word_kind == APOSTROPHE:
            if buffer + char in CONTRACTIONS:
                return BETWEEN_WORDS, [buffer + char, WORD_BOUNDARY]
            if any(suffix.startswith(buffer + char) for suffix in CONTRACTIONS):
                return (APOSTROPHE, buffer + char), []
            return self.read((OTHERS, ""), buffer + char)
        if word_kind == SPACES:
            if char_kind == SPACES:
                return (SPACES, char), [buffer]
            if buffer == " ":
                return (char_kind, ""), [WORD_BOUNDARY, buffer, char]
            state, output = self._step(BETWEEN_WORDS, char)
            return state, [WORD_BOUNDARY, buffer, *output]
        if word_kind == char_kind:
            return state, [char]
        if char_kind == SPACES or char == "'":
            return (SPACES if char_kind == SPACES else APOSTROPHE, char), [
                WORD_BOUNDARY
            ]
        return (char_kind, ""), [WORD_BOUNDARY, char]

    def read(self, state: SplitterState, text: str) -> tuple[SplitterState, list]:
        """Consume `text` and return the new state and the output produced."""
        output = []
        for char in text:
            state, step_output = self._step(state, char)
            output += step_output
        return state, output

    def finish(self, state: SplitterState, text: str) -> list:
        """Consume `text` as the end of the input, flush the buffer and return the output."""
        (word_kind, buffer), output = self.read(state, text)
        return output + (
            ["'", WORD_BOUNDARY, buffer[1:], WORD_BOUNDARY]
            if word_kind == APOSTROPHE
            else [buffer, WORD_BOUNDARY]
        )


class ByteMerger:
    """BPE as a transducer. A state is the bytes of the current word whose tokens are not yet final."""

    def __init__(self, ranks: dict[tuple[bytes, bytes], int]):
        self._ranks = ranks
        tokens = (left + right for left, right in ranks)
        self._token_starts = {
            token[:size] for token in tokens for size in range(1, len(token))
        }
        self._known_ends: dict[bytes, int] = {}

    def forget(self) -> None:
        """Clear the token boundary cache."""
        self._known_ends.clear()

    def _merge(self, word: bytes) -> list[bytes]:
        parts = [word[i : i + 1] for i in range(len(word))]
        get_rank = self._ranks.get
        ranks = [get_rank(pair, NO_MERGE) for pair in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) != NO_MERGE:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((parts[i - 1], parts[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((parts[i], parts[i + 1]), NO_MERGE)
        return parts

    def _token_ends(self, word: bytes) -> int:
        """Return a bitmask marking the last byte of each token in a complete word."""
        if (end_mask := self._known_ends.get(word)) is None:
            end_mask = sum(
                1 << end - 1 for end in accumulate(map(len, self._merge(word)))
            )
            self._known_ends[word] = end_mask
        return end_mask

    def read(
        self, pending: bytes, splitter_output: Sequence[str | None]
    ) -> tuple[bytes, int]:
        """Consume splitter output and return the new state and the number of finalized tokens.

        For any continuation of the word, there is a token boundary either after the pending bytes
        or before a suffix of them that is a token prefix. The bytes before that boundary tokenize
        as they would on their own, so the token ends common to all these candidates are final.
        """
        token_count = 0
        for text in splitter_output:
            if text is WORD_BOUNDARY:
                token_count = token_count + self._token_ends(pending).bit_count()
                pending = b""
            else:
                pending += text.encode()
        finalized_mask = self._token_ends(pending)
        for i in range(len(pending)):
            if pending[i:] in self._token_starts:
                finalized_mask &= self._token_ends(pending[:i])
        return (
            pending[finalized_mask.bit_length() :],
            token_count + finalized_mask.bit_count(),
        )


class CountingTransducer:
    """The cascade as a single transducer over characters. States are integer ids from `START_STATE`."""

    def __init__(self, merge_table: MergeTable, max_transitions: int = 600_000):
        self._specials = merge_table.specials
        self._max_transitions = max_transitions
        self._special_starts = {""} | {
            s[:size] for s in merge_table.specials for size in range(len(s))
        }
        self._splitter = WordSplitter()
        self._merger = ByteMerger(merge_table.ranks)
        self._start_afresh()

    def _start_afresh(self) -> None:
        self._states = [("", *BETWEEN_WORDS, b"")]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._transitions: dict[int, int] = {}
        self._final_counts: dict[int, int] = {}
        self._merger.forget()

    def bound_memory(self) -> None:
        """Clear the caches if the transition limit is exceeded. This invalidates existing state ids."""
        if len(self._transitions) > self._max_transitions:
            self._start_afresh()

    def _compile(self, state: int, char: str) -> int:
        special_buffer, word_kind, splitter_buffer, pending = self._states[
            state >> LOW_BITS
        ]
        flushed = ""
        special_buffer = special_buffer + char
        while (
            special_buffer not in self._special_starts
            and special_buffer not in self._specials
        ):
            flushed = flushed + special_buffer[0]
            special_buffer = special_buffer[1:]
        if special_buffer in self._specials:
            _, token_count = self._merger.read(
                pending, self._splitter.finish((word_kind, splitter_buffer), flushed)
            )
            return START_STATE | token_count + 1
        splitter_state, splitter_output = self._splitter.read(
            (word_kind, splitter_buffer), flushed
        )
        pending, token_count = self._merger.read(pending, splitter_output)
        next_state = (special_buffer, *splitter_state, pending)
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states) << LOW_BITS
            self._states.append(next_state)
        return self._numbers[next_state] | token_count

    def run(self, state: int, text: str) -> tuple[int, int]:
        """Consume `text` and return the new state and the number of tokens emitted."""
        transitions, token_count = self._transitions, 0
        for char in text:
            key = state | ord(char)
            try:
                transition = transitions[key]
            except KeyError:
                transition = transitions[key] = self._compile(state, char)
            step_count = transition & LOW_MASK
            state = transition - step_count
            token_count = token_count + step_count
        return state, token_count

    def final_count(self, state: int) -> int:
        """Return the number of tokens left to flush if the input ends in `state`."""
        if state not in self._final_counts:
            special_buffer, word_kind, splitter_buffer, pending = self._states[
                state >> LOW_BITS
            ]
            splitter_output = self._splitter.finish(
                (word_kind, splitter_buffer), special_buffer
            )
            self._final_counts[state] = self._merger.read(pending, splitter_output)[1]
        return self._final_counts[state]

    def count(self, text: str) -> int:
        """Count the tokens in a complete text."""
        self.bound_memory()
        state, token_count = self.run(START_STATE, text)
        return token_count + self.final_count(state)
