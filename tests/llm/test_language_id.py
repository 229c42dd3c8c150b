"""Tests for GRU gradients and language identification on unseen texts."""

from zlib import crc32

import numpy as np
import pytest

from skyledger.llm.gru import (
    PADDING,
    GRUWeights,
    compute_gradients,
    predict_probabilities,
    init_network,
)
from skyledger.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from skyledger.llm.queries import document_languages, read_table
from tests.builders import collect_rows
from tests.llm.corpora import (
    LANGUAGES,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
)

SHORT_TRAINING = TrainingConfig(steps=120)
LABELLED_ROWS = [
    (None, generate_text(seed, 60, lang), lang, None)
    for lang in LANGUAGES
    for seed in range(15)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, generate_text(1), None, None),
        (2, None, "xx", None),
        (3, "123", "yy", None),
    ]
    return fit_language_model(
        make_documents_df(spark, LABELLED_ROWS + invalid_rows), SHORT_TRAINING
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = GRUWeights(*map(np.float64, init_network(3, 2, rng)))
    windows = rng.integers(4, size=(6, 3))
    labels = np.array([0, 1, 1])
    windows[4:, 1] = PADDING

    def compute_loss(perturbed_network: GRUWeights) -> float:
        label_probs = predict_probabilities(perturbed_network, windows)[
            :, labels, range(3)
        ]
        return -np.log(label_probs[windows != PADDING]).mean()

    for name, gradient in compute_gradients(network, windows, labels)._asdict().items():
        step, weights = 1e-7 * rng.normal(size=gradient.shape), getattr(network, name)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-4, abs=0
        )


def test_padding_does_not_affect_predictions():
    network = init_network(4, 3, np.random.default_rng(2))
    window = np.arange(5)[:, None]
    padded = np.vstack([window, np.full((9, 1), PADDING)])
    unpadded_probs = predict_probabilities(network, window)
    assert predict_probabilities(network, padded)[:5] == pytest.approx(
        unpadded_probs, abs=1e-6
    )


def test_identifies_language_of_held_out_documents(spark, medium):
    rows = (
        document_languages(spark, medium)
        .join(read_table(spark, medium), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


def test_reports_dominant_language_and_byte_shares_for_mixed_text(spark, model):
    german_text = generate_text(50, 3000, "de")
    spanish_text = generate_text(50, 9000, "es")
    documents_df = make_documents_df(
        spark, [(1, f"{german_text}\n{spanish_text}", "de", "de")]
    )
    (prediction,) = identify_languages(documents_df, model).collect()
    assert prediction.lang_pred == "es"
    german_share = len(german_text.encode()) / len(
        (german_text + spanish_text).encode()
    )
    assert prediction.byte_shares == pytest.approx(
        {"de": german_share, "en": 0, "es": 1 - german_share}, abs=0.03
    )


def test_language_is_undetermined_only_for_texts_without_letters(spark, model):
    assert model.languages == ("de", "en", "es")
    rows = make_edge_case_rows()
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for (_, text), row in zip(rows, predictions):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in model.languages and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_training_is_independent_of_row_order(spark, model):
    reordered_model = fit_language_model(
        make_documents_df(spark, LABELLED_ROWS[::-1]), SHORT_TRAINING
    )
    assert all(map(np.array_equal, reordered_model.network, model.network))


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), empty_model).isEmpty()
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "text")]), empty_model
    )
    assert collect_rows(predictions_df, "lang_pred", "score") == [("und", 0)]
