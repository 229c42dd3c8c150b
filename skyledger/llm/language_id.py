"""Language identification using a bidirectional GRU over UTF-8 bytes.

The network is trained on a bounded sample of labelled documents. Inference covers each full text in
consecutive windows and produces per-byte language probabilities. These are mean-pooled into
document probabilities, while the per-byte labels indicate how much a document mixes languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.gru import (
    PADDING,
    GRUWeights,
    predict_probabilities,
    init_network,
    train,
)
from skyledger.llm.ragged import Ragged, lengths_to_offsets
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW_BYTES = 128
WINDOWS_PER_BATCH = 1024
PREDICTION_SCHEMA = (
    "doc_id long, lang_pred string, score double,"
    " probabilities map<string, double>, byte_shares map<string, double>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The first three fields limit the size of the training sample."""

    max_languages: int = 200
    documents_per_language: int = 1000
    excerpt_chars: int = 384
    units: int = 8
    steps: int = 400
    windows_per_step: int = 64
    learning_rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language for each label index."""

    languages: tuple[str, ...]
    network: GRUWeights


def _extract_windows(
    texts: Ragged, rows: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return one padded column of bytes per row, beginning at its byte offset in `starts`."""
    positions = texts.offsets[rows] + starts + np.arange(length)[:, None]
    symbols = texts.values.take(positions, mode="clip").astype(np.int16)
    symbols[positions >= texts.offsets[rows + 1]] = PADDING
    return symbols


def _sample_excerpts(
    labelled: DataFrame, config: TrainingConfig
) -> list[tuple[str, str]]:
    """Sample excerpts at pseudorandom offsets in each language's lowest-hashing distinct texts."""
    valid = labelled.filter(F.isnotnull("lang") & F.col("text").rlike(LETTER_PATTERN))
    counts = dict(valid.groupBy("lang").count().take(config.max_languages + 1))
    if len(counts) > config.max_languages:
        raise ValueError(f"`lang` has more than {config.max_languages} values")
    if not counts:
        return []

    # Prefilter to about three times the sample size, so ranking cost is independent of corpus size.
    fractions = [3 * config.documents_per_language / count for count in counts.values()]
    fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[F.col("lang")]
    text_hash = F.shiftrightunsigned(F.xxhash64("text", F.lit(config.seed)), 1)
    max_start = F.greatest(F.length("text") - config.excerpt_chars, F.lit(0))
    start = (text_hash % (max_start + 1) + 1).cast("int")
    excerpts = valid.filter(text_hash / 2.0**63 <= fraction).select(
        "lang",
        text_hash.alias("draw"),
        F.substring("text", start, config.excerpt_chars).alias("text"),
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = excerpts.distinct().withColumn("rank", rank)
    sampled = ranked.filter(F.col("rank") <= config.documents_per_language)
    return sorted(map(tuple, sampled.select("lang", "text").collect()))


def _generate_training_batches(
    texts: Ragged, counts: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random windows, sampling languages uniformly. Lengths vary to cover short texts too."""
    language_offsets = lengths_to_offsets(counts)
    while True:
        length = WINDOW_BYTES >> rng.integers(4)
        labels = rng.integers(len(counts), size=batch_size)
        rows = language_offsets[labels] + rng.integers(counts[labels])
        starts = rng.integers(np.maximum(texts.lengths[rows] - length, 0) + 1)
        yield _extract_windows(texts, rows, starts, length), labels


def fit_language_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on rows with a non-null `lang` and at least one letter in `text`.

    The result is independent of row order. With no valid rows, the model only predicts `und`.
    """
    sample = _sample_excerpts(labelled, config)
    rng = np.random.default_rng(config.seed)
    if not sample:
        return LanguageModel((UNDETERMINED,), init_network(config.units, 1, rng))
    labels, excerpts = zip(*sample)
    languages, counts = np.unique(labels, return_counts=True)
    network = init_network(config.units, len(languages), rng)
    texts = Ragged.of_bytes(pa.array(excerpts))
    batches = _generate_training_batches(texts, counts, config.windows_per_step, rng)
    train(network, batches, config.steps, config.learning_rate)
    return LanguageModel(tuple(languages.tolist()), network)


def predict_pooled_scores(
    model: LanguageModel, texts: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean byte probability and the share of bytes assigned, per text and language."""
    window_counts = -(-texts.lengths // WINDOW_BYTES)
    rows = np.repeat(np.arange(len(texts)), window_counts)
    starts = (
        np.arange(len(rows)) - lengths_to_offsets(window_counts)[rows]
    ) * WINDOW_BYTES
    pooled = np.zeros((2, len(texts), len(model.languages)))
    for batch_start in range(0, len(rows), WINDOWS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
        windows = _extract_windows(
            texts, rows[batch_slice], starts[batch_slice], WINDOW_BYTES
        )
        probs = predict_probabilities(model.network, windows)
        is_top_label = (probs == probs.max(axis=1, keepdims=True)) & (probs > 0)
        np.add.at(pooled[0], rows[batch_slice], probs.sum(axis=0).T)
        np.add.at(
            pooled[1], rows[batch_slice], is_top_label.sum(axis=0, dtype=np.int16).T
        )
    return tuple(pooled / pooled.sum(axis=2, keepdims=True).clip(1e-9))


def _predict(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    languages = np.array(model.languages)

    def to_language_map(values: np.ndarray) -> pa.Array:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * len(languages)
        return pa.MapArray.from_arrays(
            offsets, np.tile(languages, len(values)), values.ravel()
        )

    for batch in batches:
        mean_probs, byte_shares = predict_pooled_scores(
            model, Ragged.of_bytes(batch["text"])
        )
        has_letter = pc.match_substring_regex(batch["text"], LETTER_PATTERN).fill_null(
            False
        )
        predicted = np.where(
            has_letter, languages[mean_probs.argmax(axis=1)], UNDETERMINED
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": predicted,
                "score": np.where(
                    predicted == UNDETERMINED, 0.0, mean_probs.max(axis=1)
                ),
                "probabilities": to_language_map(mean_probs),
                "byte_shares": to_language_map(byte_shares),
            }
        )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the most likely language (`lang_pred`) and its `score` per (`doc_id`, `text`) row.

    `probabilities` maps every language to its probability, and `byte_shares` to its share of bytes.
    Predictions use only the text, without truncation. Texts that are null or contain no letters get
    `und` with score 0; ties are broken alphabetically. Every row gets a result, including
    duplicates and rows with a null id. Other columns are ignored. Empty input gives empty output.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(partial(_predict, model=model), PREDICTION_SCHEMA)
