"""Pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage is a function of `(spark, docs, sf_dir)` that processes the previous stage's full output.
Results are materialized as Parquet in the shared folder between stages, so losing an executor never
recomputes an earlier stage. All stages but the last preserve their input columns, including extra
ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.files import get_tokenizer_path
from skyledger.llm.line_dedup import drop_repeated_lines
from skyledger.llm.mixing import sample_mixture
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.quality import drop_low_quality
from skyledger.llm.queries import PIECE_MODEL, read_table
from skyledger.llm.unigram import encode_documents, load_model
from skyledger.sources.folders import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or matches no corpus language."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and drop documents with only duplicate lines.

    `n_chars` is recomputed from the new text. Null texts, empty texts and duplicate rows are kept.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, from each cluster sharing 80% of its five-word shingles.

    Texts without words are not clustered and are kept. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the distribution of sources, languages and topics.

    A null source or language is its own category. Duplicate rows are kept or dropped together.
    """
    return sample_mixture(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as piece ids (none for null or empty text) and check that they decode."""
    return encode_documents(docs, load_model(get_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
