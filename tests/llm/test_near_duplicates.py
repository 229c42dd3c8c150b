"""Tests for SuperMinHash signatures, and for near-duplicate groups against all-pairs comparison."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from skyledger.llm.near_duplicates import Similarity, group_near_duplicates
from skyledger.llm.queries import near_duplicate_groups, read_table
from skyledger.llm.superminhash import (
    NUM_SLOTS,
    symmetric_difference_lower_bounds,
    parity_bitmap,
    compute_signatures,
    stack_bitmaps,
)
from skyledger.llm.union_find import union_find
from tests.builders import make_df, collect_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def brute_force_duplicate_groups(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles[n]), min(group), n == min(group))
        for n, group in groups.items()
    ]


def make_random_hashes(seed: int, size: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=size, dtype=np.uint64)


def test_early_termination_returns_minimum_over_all_permutations(monkeypatch):
    monkeypatch.setattr("skyledger.llm.superminhash.ELEMENTS_AT_ONCE", 500)
    hashes = make_random_hashes(1, 700)
    singleton_sigs = compute_signatures(np.split(hashes, 700))
    assert (np.sort(singleton_sigs >> 40) == np.arange(NUM_SLOTS)).all()
    subset_sig, full_sig = compute_signatures([hashes[:3], hashes])
    assert (subset_sig == singleton_sigs[:3].min(axis=0)).all() and (
        full_sig == singleton_sigs.min(axis=0)
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = [make_random_hashes(seed, 100) for seed in range(400)]
    left, right = (
        compute_signatures([s[subset] for s in unions])
        for subset in (slice(75), slice(25, 100))
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / NUM_SLOTS


def test_bitmaps_give_lower_bound_on_symmetric_difference():
    hashes = make_random_hashes(2, 3000)
    sizes = np.array([500, 501, 520, 560, 3000])
    bitmaps = stack_bitmaps([parity_bitmap(hashes[:size]) for size in sizes])
    bounds = symmetric_difference_lower_bounds(bitmaps[0], bitmaps)
    assert (bounds <= sizes - 500).all() and bounds[3] > 50


def test_groups_match_brute_force_on_sample_data(spark, small):
    rows = collect_rows(read_table(spark, small), "doc_id", "text")
    assert_same_rows(
        near_duplicate_groups(spark, small), brute_force_duplicate_groups(rows, 3, 85)
    )


def test_union_find_merges_components_across_tasks(spark):
    chains = [
        Random(remainder).sample(range(remainder, 300, 3), 100)
        for remainder in range(3)
    ]
    edges_df = make_df(
        spark,
        "source long, target long",
        (pair for chain in chains for pair in pairwise(chain)),
    )
    assert_same_rows(
        union_find(edges_df, links_per_task=40), [(n, n % 3) for n in range(300)]
    )


def test_skewed_buckets_do_not_drop_matches(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("skyledger.llm.near_duplicates.FIRST_PARTNERS", 1)
    rng = Random(4)
    base_words = generate_text(4, 200).split()

    def mutate_words(words: list[str], num_edits: int) -> list[str]:
        replacements = {
            rng.randrange(len(words)): str(rng.random()) for _ in range(num_edits)
        }
        return [replacements.get(i, word) for i, word in enumerate(words)]

    # Skew the buckets with variants just below the similarity threshold, then attach chains of
    # near-duplicates to some of them.
    variants = [mutate_words(base_words, 4) for _ in range(80)]
    for _ in range(60):
        variants.append(mutate_words(rng.choice(variants[40:]), 4))
    rows = list(enumerate(map(" ".join, variants + variants[-1:] * 70)))
    actual_df = group_near_duplicates(
        make_documents_df(spark, rows), Similarity(3, 85, tile_side=16)
    )
    expected = brute_force_duplicate_groups(rows, 3, 85)
    assert 40 < sum(is_canonical for *_, is_canonical in expected) <= 80
    assert_same_rows(actual_df, expected)


def test_handles_edge_case_texts_and_pairs_at_threshold(spark):
    long_text = generate_text(0, 20_000)
    numbers = [str(number) for number in range(30)]
    texts = EDGE_CASE_TEXTS * 2 + [
        long_text,
        long_text + " more",
        "A  b",
        "a\tB",
        "É x",
        "é x",
        "a b c",
    ]
    texts += [
        " ".join(numbers[start:end])
        for start, end in ((0, 14), (0, 12), (15, 28), (15, 26))
    ]
    rows = list(enumerate(texts, -3))
    invalid_id_rows = [rows[5], (rows[-1][0], "fewer shingles"), (None, long_text)]
    actual_df = group_near_duplicates(make_documents_df(spark, rows + invalid_id_rows))
    assert_same_rows(actual_df, brute_force_duplicate_groups(rows, 5, 80))


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).isEmpty()
