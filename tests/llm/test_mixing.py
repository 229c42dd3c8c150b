"""Tests that raked probabilities and the resulting sample match all target marginals."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.mixing import Mixture, mix, profile_documents
from tests.builders import make_df, collect_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, topic string, n_tokens bigint"
)
WEIGHTS = {
    "source": {"0": 0.5, "1": 0.3, "2": 0.2},
    "lang": {"0": 0.6, "1": 0.4},
    "topic": {"0": 0.5, "1": 0.5},
}


def test_probabilities_match_reference_raking_and_sample_meets_targets(
    spark, as_if_large
):
    def make_skewed_column(seed: int, cardinality: int):
        return F.least(
            *(F.pmod(F.hash("id", F.lit(s)), F.lit(cardinality)) for s in (0, seed))
        )

    columns = (
        make_skewed_column(1, 3),
        make_skewed_column(2, 2),
        make_skewed_column(3, 2),
        50 + F.col("id") % 100,
    )
    documents_df = (
        spark.range(60_000).select("id", *columns).toDF("doc_id", *WEIGHTS, "n_tokens")
    )
    config = Mixture(weights=WEIGHTS, fraction=0.1, tolerance=1e-6, cells_per_task=4)
    mixed_pdf = mix(with_conflicting_columns(documents_df), config).toPandas()

    cells = mixed_pdf.groupby(list(WEIGHTS))
    token_counts = cells.n_tokens.sum().to_numpy().reshape(3, 2, 2)
    fitted = token_counts.astype(float)
    for _, (axis, shares) in product(range(100), enumerate(WEIGHTS.values())):
        view = np.moveaxis(fitted, axis, -1)
        view *= (
            0.1
            * token_counts.sum()
            * np.array([*shares.values()])
            / view.sum(axis=(0, 1))
        )
    assert cells.probability.max().tolist() == pytest.approx(
        (fitted / token_counts).ravel(), rel=1e-4
    )
    for dimension, shares in WEIGHTS.items():
        sampled_shares = mixed_pdf[mixed_pdf.sampled].groupby(
            dimension
        ).n_tokens.sum() / (0.1 * token_counts.sum())
        assert sampled_shares.tolist() == pytest.approx([*shares.values()], abs=0.03)


def test_caps_scarce_source_and_redistributes_shortfall(spark):
    sizes = {"big": 1000, "medium": 800, "scarce": 100, "unwanted": 100, None: None}
    documents_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(0, source, "en", None, size) for source, size in sizes.items()],
    )
    config = Mixture(
        ("source",), {"source": {"big": 1, "medium": 1, "scarce": 1, "absent": 1}}
    )
    actual = dict(collect_rows(mix(documents_df, config), "source", "probability"))
    expected = {
        "big": 0.455,
        "medium": 455 / 800,
        "scarce": 0.9,
        "unwanted": 0,
        None: 0.5,
    }
    assert actual == pytest.approx(expected)


def test_reports_target_error_for_conflicting_targets(spark):
    documents_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, "0", "0", "0", 100), (2, "1", "1", "1", 100)]
    )
    mixed_rows = mix(documents_df, Mixture(weights=WEIGHTS, max_sweeps=3)).collect()
    assert all(row.target_error > 0.1 and 0 < row.probability < 1 for row in mixed_rows)


def test_assigns_topic_with_most_keyword_matches(spark):
    texts = ["Rain, more rain; low price.", "snow sale", "training", None]
    actual = collect_rows(
        profile_documents(make_documents_df(spark, enumerate(texts))),
        "topic",
        "n_tokens",
    )
    assert actual == [("weather", 5), ("commerce", 2), ("general", 1), ("general", 0)]


def test_assigns_probability_to_every_edge_case_row(spark):
    labels = [("en", "web"), (None, "web"), ("en", None), (None, None)]
    rows = [(*row, *label) for row in make_edge_case_rows() for label in labels]
    mixed_rows = mix(profile_documents(make_documents_df(spark, rows))).collect()
    assert [row.probability for row in mixed_rows] == [0.5] * len(rows)
    assert len({(row.doc_id, row.sampled) for row in mixed_rows}) == len(
        {row[0] for row in rows}
    )
    assert mix(profile_documents(make_documents_df(spark, []))).isEmpty()
