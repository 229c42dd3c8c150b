"""Test that quality metrics match a Python reference and only low-quality text is dropped."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.llm.columns import WORD_PATTERN
from skyledger.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
)
from skyledger.llm.queries import quality_verdicts, read_table
from tests.builders import collect_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    LANGUAGES,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
)


def compute_base_counts(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    symbol_count, duplicate_line_count = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        failed,
    )


def test_base_counts_match_python_reference(spark):
    rng, fragments = Random(3), [
        "a ",
        "b ",
        "a\n",
        "\n",
        " \n",
        "<#> ",
        "🙂\x0b",
        "É\r\n",
    ]
    rows = [
        (100 + n, "".join(rng.choices(fragments[: 2 + n % 7], k=n))) for n in range(120)
    ]
    threshold_text = "a b c d e x a b c d e " + " ".join(map(str, range(39)))
    rows += [*make_edge_case_rows(), (98, threshold_text), (99, threshold_text[:-3])]
    quality_df = evaluate_quality(make_documents_df(spark, rows))
    expected = [(doc_id, *compute_base_counts(text or "")) for doc_id, text in rows]
    assert_same_rows(quality_df.select(quality_df.columns[:7]), expected)
    assert quality_df.filter("kept AND base_failed OR kept IS NULL").isEmpty()


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.3, 0.7], [0.3, 0.7]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select([jensen_shannon_distance(*map(F.lit, pair)) for pair in pairs])
        .first()
    )
    assert list(distances) == pytest.approx(
        [1, 0, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_drops_low_quality_and_keeps_prose_regardless_of_language_label(spark):
    clean_samples = [
        (generate_text(n, 12 + 15 * n, lang), lang)
        for lang in LANGUAGES
        for n in range(25)
    ]
    clean_samples += [
        (generate_text(70, 400, "de"), label) for label in ("en", None, "unheard-of")
    ]
    # The low-quality texts are synthetic.
    words = generate_text(80, 600).split()
    low_quality_texts = [
        " ".join(words).upper(),
        " | ".join(words),
        " ".join(str(i * 7919) for i in range(300)),
        " ".join(word for word in words if len(word) > 4),
    ]
    samples = (
        clean_samples + [(text, "en") for text in low_quality_texts] + [(None, "en")]
    )
    docs_df = make_documents_df(
        spark, [(doc_id, *row, None) for doc_id, row in enumerate(samples)]
    )
    results = evaluate_quality(docs_df).orderBy("doc_id").collect()
    assert [row.base_failed for row in results] == [False] * (len(samples) - 1) + [True]
    assert {
        row.nearest_lang for row in results[len(clean_samples) - 3 : len(clean_samples)]
    } == {"de"}
    assert_same_rows(
        drop_low_quality(docs_df), docs_df.filter(F.col("doc_id") < len(clean_samples))
    )


def test_short_texts_are_filtered_by_character_statistics(spark):
    clean_texts = [generate_text(n, 200) for n in range(20)] + [
        generate_text(n, n) for n in range(10, 40)
    ]
    # The low-quality texts are synthetic.
    low_quality_texts = ["%%% ".join(generate_text(n, n).split()) for n in (10, 27, 39)]
    low_quality_texts += [generate_text(n, n).upper() for n in (10, 27, 39)]
    quality_df = evaluate_quality(
        make_documents_df(spark, enumerate(clean_texts + low_quality_texts))
    ).orderBy("doc_id")
    expected = [(False, True)] * len(clean_texts) + [(False, False)] * len(
        low_quality_texts
    )
    assert collect_rows(quality_df, "base_failed", "kept") == expected


def test_quality_filter_agrees_with_held_out_labels(spark, medium):
    labelled_df = quality_verdicts(spark, medium).join(
        read_table(spark, medium, "labels"), "doc_id"
    )
    retention_df = (
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    retention_by_label = dict(retention_df.collect())
    assert retention_by_label[1] >= 0.99 and retention_by_label[0] <= 0.15


def test_falls_back_to_base_rules_without_references(spark):
    quality_df = evaluate_quality(
        make_documents_df(
            spark, [(1, generate_text(1), None, None), (2, "short", None, None)]
        )
    )
    results = collect_rows(quality_df.orderBy("doc_id"), "kept", "divergence")
    assert results == [(True, None), (False, None)]
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()
