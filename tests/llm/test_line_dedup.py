"""Tests for the suffix array and line deduplication against brute-force references."""

from bisect import bisect_left
from os.path import commonprefix
from random import Random

import pytest

from skyledger.llm.line_dedup import dedup_lines, drop_repeated_lines
from skyledger.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.builders import make_df, collect_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, make_documents_df, generate_text


def reference_line_dedup(
    texts: list[str], min_lines: int, min_chars: int
) -> list[tuple]:
    seen, results = set(), []
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                span = tuple(lines[start:end])
                if span in seen and (
                    len(span) >= min_lines or len("".join(span)) >= min_chars
                ):
                    duplicate_indices.update(range(start, end))
                seen.add(span)
        remaining_lines = (
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        results.append(("\n".join(remaining_lines), len(duplicate_indices)))
    return results


def test_suffix_ranks_and_lcp_array_match_naive_sort(spark):
    strings = ["banana", "bandana", "ana", "aaaaaaa", "banana", "nab"]
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    offsets = [start for string in strings for start in range(len(string))]
    sorted_suffixes = sorted(suffixes)
    symbols = [
        (position, offset, len(suffix), bisect_left(sorted_suffixes, suffix[0]))
        for position, (offset, suffix) in enumerate(zip(offsets, suffixes))
    ]
    suffix_array = build_suffix_array(
        make_df(spark, "position long, before int, length int, rank long", symbols)
    )
    ranks = [bisect_left(sorted_suffixes, suffix) for suffix in suffixes]
    assert sorted(collect_rows(suffix_array.suffixes, "position", "rank")) == list(
        enumerate(ranks)
    )

    distinct_suffixes = sorted(set(suffixes))
    lcps = [
        len(commonprefix(pair))
        for pair in zip(["", *distinct_suffixes], distinct_suffixes)
    ]
    actual = collect_rows(build_lcp_array(suffix_array).orderBy("rank"), "first", "lcp")
    assert actual == list(zip(map(suffixes.index, distinct_suffixes), lcps))


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 8), (6, 11)])
def test_dedup_matches_brute_force(spark, as_if_large, min_lines, min_chars):
    rng = Random(min_lines)
    lines = ["a", "b", "c", "dd", "eee", "fffff", "g" * 9]

    def generate_line() -> str:
        return rng.choice(lines) if rng.random() < 0.93 else str(rng.random())

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 14)))
        for _ in range(150)
    ]
    texts += [texts[3]] * 70 + ["\n".join("ab" * 8)]
    actual_df = dedup_lines(
        make_documents_df(spark, enumerate(texts)), min_lines, min_chars
    ).orderBy("doc_id")
    expected = reference_line_dedup(texts, min_lines, min_chars)
    assert collect_rows(actual_df, "text", "n_removed_lines") == expected


def test_removes_duplicate_passages_and_preserves_edge_case_rows(spark):
    passage = generate_text(7, 60, words_per_line=60)
    unchanged = [
        *make_edge_case_rows(),
        (50, f"Hello.\n{passage}"),
        (None, passage),
        (51, "Hello."),
    ]
    padded = f"\nOwn start.\n\n  {passage}\r\n \nOwn end.\n"
    rows = [*unchanged, (52, padded), (52, padded), (53, f"Hello.\n{passage}")]
    expected = [(*row, 0, []) for row in unchanged] + [(53, "", 2, [(0, 2)])]
    expected += [(52, "\nOwn start.\n\nOwn end.\n", 1, [(2, 3)])] * 2
    assert_same_rows(
        collect_rows(dedup_lines(make_documents_df(spark, rows))), expected
    )


def test_removes_short_lines_with_high_document_frequency(spark):
    # These lines are synthetic test data.
    common_line = "Share this page."
    rare_line = "So it was said."
    rows = [(n, f"Own {n}.\n{common_line}\nEnd {n}.\nYes.") for n in range(7)]
    rows += [
        (7, f"{common_line}\n{rare_line}"),
        (8, f"{common_line}\n{rare_line}\n {common_line}"),
        (9, common_line),
    ]
    expected = [rows[0], *((n, f"Own {n}.\nEnd {n}.\nYes.") for n in range(1, 7))]
    expected += [(7, rare_line), (8, rare_line)]
    # Duplicate rows and repeats within a text leave the rare line's document frequency at 9.
    rare_line_rows = [
        (n, f"{rare_line}\nOwn {n}.\n{rare_line}") for n in range(20, 27)
    ] * 2
    documents_df = make_documents_df(spark, rows + rare_line_rows)
    assert_same_rows(
        collect_rows(drop_repeated_lines(documents_df), "doc_id", "text"),
        expected + rare_line_rows,
    )
    modified_df = dedup_lines(documents_df).filter("n_removed_lines > 0")
    removed_counts = dict(collect_rows(modified_df, "doc_id", "n_removed_lines"))
    assert removed_counts == {**dict.fromkeys(range(1, 10), 1), 8: 2}


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()
