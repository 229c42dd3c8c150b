"""Shingle sets and their sketches, computed with NumPy on the executors.

In SuperMinHash (Ertl, 2017), each element generates a random permutation of the signature slots and
a candidate value between `j` and `j + 1` for the slot at rank `j`. As in MinHash, the probability
that two sets match in a slot equals their Jaccard similarity, but the slots are negatively
correlated, which lowers the variance. Once all slots are filled, higher ranks cannot change them.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

from skyledger.llm.ragged import split_by_weight
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

NUM_SLOTS = 256
EMPTY_SLOT = np.iinfo(np.int64).max
ELEMENTS_AT_ONCE = 1 << 14
PARITY_BITS_PER_SHINGLE = 4
# The increment and the multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIX = 0xBF58476D1CE4E5B9
SECOND_MIX = 0x94D049BB133111EB
SLOT_SEEDS = np.arange(1, NUM_SLOTS + 1, dtype=np.uint64) * np.uint64(GOLDEN)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * np.uint64(FIRST_MIX)
    values = (values ^ values >> 27) * np.uint64(SECOND_MIX)
    return values ^ values >> 31


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the `width`-word shingles in a UTF-8 text.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A text with at least one
    but fewer than `width` words produces a single shingle.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = max(min(width, len(words)), 1)
    shingles = hashes[: len(words) - width + 1]
    for offset in range(1, width):
        shingles = (
            shingles * np.uint64(GOLDEN) + hashes[offset : offset + len(shingles)]
        )
    shingles.sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    return shingles[is_first_occurrence]


def _compute_signature_batch(sets: list[np.ndarray]) -> np.ndarray:
    """Compute signatures for a batch of sets.

    Each iteration runs one Fisher-Yates step for every element of the sets that still have empty slots.
    """
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    permutations = np.tile(np.arange(NUM_SLOTS, dtype=np.uint8), len(elements))
    cursors = np.arange(len(elements)) * NUM_SLOTS
    signatures = np.full((len(sets), NUM_SLOTS), EMPTY_SLOT)
    for rank, seed in enumerate(SLOT_SEEDS):
        random_bits = _mix_bits(elements + seed).view(np.int64)
        swap_indices = cursors + (
            (random_bits >> 40 & 0xFFFFFF) * (NUM_SLOTS - rank) >> 24
        )
        slots, permutations[swap_indices] = (
            permutations[swap_indices],
            permutations[cursors],
        )
        np.minimum.at(
            signatures.ravel(),
            set_ids * NUM_SLOTS + slots,
            rank << 40 | random_bits & (1 << 40) - 1,
        )
        is_active = (signatures.max(axis=1) == EMPTY_SLOT)[set_ids]
        if not is_active.any():
            break
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        cursors = cursors[is_active] + 1
    return signatures


def compute_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return one signature row of `NUM_SLOTS` values per set.

    Large sets are split into chunks, whose signatures are merged by element-wise minimum. Chunks of
    similar size finish at similar ranks, so they are batched together.
    """
    chunk_starts = [
        (row, offset)
        for row, s in enumerate(sets)
        for offset in range(0, len(s), ELEMENTS_AT_ONCE)
    ]
    chunks = [
        (row, sets[row][offset : offset + ELEMENTS_AT_ONCE])
        for row, offset in chunk_starts
    ]
    chunks.sort(key=lambda chunk: len(chunk[1]))
    signatures = np.full((len(sets), NUM_SLOTS), EMPTY_SLOT)
    for start, end in split_by_weight(
        [len(chunk) + 16 for _, chunk in chunks], ELEMENTS_AT_ONCE
    ):
        rows, batch = zip(*chunks[start:end])
        for row, signature in zip(rows, _compute_signature_batch(batch)):
            np.minimum(signatures[row], signature, out=signatures[row])
    return signatures


def choose_band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the widest LSH band whose false negative rate at `similarity` is at most `max_miss_rate`."""
    widths = range(1, NUM_SLOTS + 1)
    return max(
        (n for n in widths if (1 - similarity**n) ** (NUM_SLOTS // n) <= max_miss_rate),
        default=1,
    )


def band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of each signature. The hash also depends on the band's position."""
    num_bands = NUM_SLOTS // width
    slot_hashes = _mix_bits(signatures.view(np.uint64) + SLOT_SEEDS)[
        :, : num_bands * width
    ]
    return (
        slot_hashes.reshape(len(signatures), num_bands, width)
        .sum(axis=2)
        .view(np.int64)
    )


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap with one bit per hash bucket, set if the bucket has an odd number of shingles."""
    num_bits = max(1 << (PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length(), 512)
    counts = np.bincount(
        _mix_bits(shingles).view(np.int64) & num_bits - 1, minlength=num_bits
    )
    return np.packbits(counts & 1).tobytes()


def stack_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """Stack parity bitmaps into a matrix, XOR-folding longer ones to the width of the shortest."""
    width = min(map(len, bitmaps)) // 8
    reshaped_bitmaps = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, width) for bitmap in bitmaps
    )
    return np.array([np.bitwise_xor.reduce(segments) for segments in reshaped_bitmaps])


def symmetric_difference_lower_bounds(
    bitmap: np.ndarray, other_bitmaps: np.ndarray
) -> np.ndarray:
    """Return a guaranteed lower bound on each pair's symmetric difference size (Sandes et al., 2020)."""
    return np.bitwise_count(bitmap ^ other_bitmaps).sum(axis=1, dtype=np.int64)
