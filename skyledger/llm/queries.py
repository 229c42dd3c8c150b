"""Queries that run this package's operators on a folder of tables with production parameters.

Each query takes `(spark, folder)` and returns a DataFrame. The input folder is never modified.
Queries that produce files write them to a work folder and return the data read back from them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    token_counts,
    unigram,
    warc,
)
from skyledger.llm.byte_pairs import BytePairEncoder
from skyledger.llm.files import get_tokenizer_path
from skyledger.llm.transducer import load_merge_table
from skyledger.sources.folders import work_folder

PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the table `<name>.parquet` from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and index the records the fault-tolerant reader recovers."""
    archive_folder = work_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_folder)
    return warc.build_page_index(warc.scan_archives(spark, archive_folder))


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into binary shards of 2,048-token sequences and read them back."""
    shard_folder = work_folder(spark, "shards")
    encoder = BytePairEncoder.load(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizers)
    )
    packing.write_packed(read_table(spark, folder), encoder, shard_folder)
    return packing.read_packed(spark, shard_folder)


def sentence_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    model = unigram.load_model(get_tokenizer_path(PIECE_MODEL, tokenizers))
    return unigram.encode_documents(read_table(spark, folder), model)


def document_token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds 1,024 tokens."""
    merge_table = load_merge_table(get_tokenizer_path("byte_bpe_50k.json", tokenizers))
    return token_counts.count_tokens(read_table(spark, folder), merge_table)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics, distances from the nearest language and `kept` flag."""
    return quality.evaluate_quality(read_table(spark, folder))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return line_dedup.dedup_lines(read_table(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share 85% of their three-word shingles."""
    config = near_duplicates.Similarity(shingle_words=3, percent=85)
    return near_duplicates.group_near_duplicates(read_table(spark, folder), config)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling probability and draw for a rebalanced 50% corpus sample."""
    return mixing.mix(mixing.profile_documents(read_table(spark, folder)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third are marked `held_out` and excluded from training."""
    documents = read_table(spark, folder)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit_language_model(documents.filter(~is_held_out))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )
