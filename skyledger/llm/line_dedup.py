"""Deduplicate runs of lines within and across documents, keeping the first occurrence.

Each document is encoded as a sequence of line ids, and a corpus-wide suffix array finds repeated
runs. A unique line cannot be part of a repeated run, so only the segments between unique lines are
sorted. Only built-in Spark functions are used.

Lines are trimmed before comparison. Blank lines are not compared and are attached to the preceding
line. Occurrences are ordered by `doc_id`, then by position in the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.columns import WHITE_SPACE, WORD_PATTERN, let, array_sum
from skyledger.llm.suffix_array import (
    find_repeated_runs,
    rank_repeated,
    build_suffix_array,
)
from skyledger.operators.joins import lookup_join
from skyledger.sources.folders import materialize

BREAK_BEFORE_TEXT_PATTERN = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\x20\x09-\x0D])"
MULTI_WORD_PATTERN = r"[^\x20\x09-\x0D][\x20\x09-\x0D]++[^\x20\x09-\x0D]"
DOCUMENT_KEY = ["doc_id", "text_hash"]


def _explode_lines(documents: DataFrame) -> DataFrame:
    texts = documents.filter(F.isnotnull("doc_id")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )
    lines = texts.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", BREAK_BEFORE_TEXT_PATTERN))
    )
    content = F.btrim("col", F.lit(WHITE_SPACE))
    return lines.filter(F.col("col").rlike(WORD_PATTERN)).select(
        *DOCUMENT_KEY,
        F.col("pos").alias("line"),
        F.unhex(F.md5(content)).alias("digest"),
        F.length(content).alias("chars"),
        F.col("col").rlike(MULTI_WORD_PATTERN).alias("several_words"),
    )


def _index_repeated_lines(
    repeated_lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Index repeated lines in corpus order. `needed` is the shortest removable run from a line."""
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    segment_window = Window.partitionBy(*DOCUMENT_KEY, "stretch")
    qualifying_lengths = (
        F.when(
            F.sum("chars").over(document_window.rowsBetween(0, length - 1))
            >= min_chars,
            length,
        )
        for length in range(1, min_lines)
    )
    return (
        repeated_lines.repartitionByRange(*DOCUMENT_KEY)
        .distinct()
        .withColumn("needed", F.coalesce(*qualifying_lengths, F.lit(min_lines)))
        .withColumn("stretch", F.col("line") - F.row_number().over(document_window))
        .withColumn("before", F.col("line") - F.min("line").over(segment_window))
        .withColumn("length", F.max("line").over(segment_window) - F.col("line") + 1)
        .sortWithinPartitions(*DOCUMENT_KEY, "line")
        .withColumn("position", F.monotonically_increasing_id())
    )


def _find_frequent_short_lines(
    indexed_lines: DataFrame, min_documents: int
) -> DataFrame:
    """Find later occurrences of short multi-word lines shared by at least `min_documents` texts."""
    short_lines = indexed_lines.filter("needed > 1 AND several_words")
    frequent_lines = (
        short_lines.groupBy("rank")
        .agg(
            F.count_distinct(*DOCUMENT_KEY).alias("documents"),
            F.min("position").alias("first"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    duplicates = lookup_join(short_lines, frequent_lines, "rank").filter(
        "position > first"
    )
    return duplicates.select(*DOCUMENT_KEY, "line", F.lit(1).alias("run_length"))


def _find_duplicate_runs(
    documents: DataFrame, min_lines: int, min_chars: int, min_documents: int
) -> DataFrame:
    """Return the `starts` and `ends` of merged duplicate runs for each text that has any."""
    repeated_lines = materialize(
        rank_repeated(materialize(_explode_lines(documents)), "digest")
    )
    indexed_lines = materialize(
        _index_repeated_lines(repeated_lines, min_lines, min_chars)
    )
    duplicates = indexed_lines.join(
        find_repeated_runs(build_suffix_array(indexed_lines), min_lines), "position"
    )
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    preceding_window = document_window.rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        duplicates.filter("run_length >= needed")
        .select(*DOCUMENT_KEY, "line", "run_length")
        .unionByName(_find_frequent_short_lines(indexed_lines, min_documents))
        .withColumn("end", F.col("line") + F.col("run_length"))
        .withColumn("reach", F.max("end").over(preceding_window))
    )
    is_run_start = F.nvl(F.col("line") > F.col("reach"), F.lit(True))

    def collect_at_run_starts(column: str) -> Column:
        return F.sort_array(F.collect_list(F.when(is_run_start, F.col(column))))

    ends = F.array_append(collect_at_run_starts("reach"), F.max("end"))
    merged = runs.groupBy(*DOCUMENT_KEY).agg(
        collect_at_run_starts("line").alias("starts"), ends.alias("ends")
    )
    return materialize(merged)


def _join_remaining_lines(lines: Column) -> Column:
    retained_slices = F.zip_with(
        F.array_prepend("ends", 0),
        F.array_append("starts", F.size(lines)),
        lambda start, end: F.slice(lines, start + 1, end - start),
    )
    return F.array_join(F.flatten(retained_slices), "\n")


def _remove_duplicate_runs(
    documents: DataFrame, min_lines: int, min_chars: int, min_documents: int
) -> DataFrame:
    """Return each input `row` with its duplicate runs, if any, and its deduplicated `text`."""
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    rows = documents.select("doc_id", F.xxhash64("text"), F.struct("*")).toDF(
        *DOCUMENT_KEY, "row"
    )
    text = F.col("row.text")
    deduped_text = let(F.split(text, BREAK_BEFORE_TEXT_PATTERN), _join_remaining_lines)
    runs = _find_duplicate_runs(documents, min_lines, min_chars, min_documents)
    return rows.join(runs, DOCUMENT_KEY, "left").withColumn(
        "text", F.when(F.isnull("starts"), text).otherwise(deduped_text)
    )


def dedup_lines(
    documents: DataFrame,
    min_lines: int = 3,
    min_chars: int = 50,
    min_documents: int = 10,
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `n_removed_lines` and `removed_runs`.

    A line is removed if it belongs to a run that also starts at an earlier position and has at
    least `min_lines` lines or `min_chars` characters. Later occurrences of a shorter line are also
    removed if it has two or more words and appears in at least `min_documents` texts. This
    preserves single words and short phrases that a few texts share by chance. Runs are reported as
    zero-based, end-exclusive line ranges, not counting blank lines.

    Null texts, empty texts and rows with a null id pass through unchanged. Long texts are processed
    in full. Duplicate rows count once and get the same result; different texts with the same id are
    ordered by hash. Other columns are ignored. Empty input gives empty output.
    """
    runs = F.zip_with(
        "starts", "ends", lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    runs = F.nvl(runs, F.array())
    return _remove_duplicate_runs(
        documents, min_lines, min_chars, min_documents
    ).select(
        "doc_id",
        "text",
        array_sum(F.transform(runs, lambda run: run["end"] - run["start"])).alias(
            "n_removed_lines"
        ),
        runs.alias("removed_runs"),
    )


def drop_repeated_lines(
    documents: DataFrame,
    min_lines: int = 3,
    min_chars: int = 50,
    min_documents: int = 10,
) -> DataFrame:
    """Deduplicate like `dedup_lines`, keeping all columns and dropping rows that lose all lines."""
    deduped = _remove_duplicate_runs(documents, min_lines, min_chars, min_documents)
    retained = deduped.filter(F.isnull("starts") | F.col("text").rlike(WORD_PATTERN))
    return retained.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
