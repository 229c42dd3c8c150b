"""Quality filters that reject documents whose text statistics match no language in the corpus.

Each document gets two histograms: one over character classes, and one over a language's most common
words plus an out-of-vocabulary bin. A language's reference profile is the mean histogram of its
documents that pass basic checks. A document is scored by its Jensen-Shannon distance from the
nearest reference, so a wrong or missing `lang` does not penalize it. Only built-in Spark functions
are used.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.columns import (
    WORD_PATTERN,
    let,
    array_sum,
    with_columns_evaluated_once,
    split_words,
)
from skyledger.sources.folders import materialize

SYMBOLS = "#*$%&|<>"
NON_UPPERCASE_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# These classes are counted and stripped from the text in order. The histogram has three more bins
# after them: other characters, non-uppercase letters and whitespace.
RARE_CHAR_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", SYMBOLS, "!?", r"\p{P}")
CLASS_BINS = len(RARE_CHAR_CLASSES) + 3
REPEAT_WINDOW = 5
# Reference profiles are embedded in the query plan as literals, so their number is limited.
MAX_LANGUAGES = 500
REFERENCE_SCHEMA = (
    "array<struct<lang: string, words: array<string>,"
    " class_shares: array<double>, word_shares: array<double>>>"
)


@dataclass(frozen=True)
class DistanceLimit:
    """The maximum distance allowed between a histogram and its reference, from 0 to 1.

    Short texts have more sampling noise, so those with fewer than `min_words` words are not checked.
    For longer texts, the squared limit grows by `noise_allowance` times the expected divergence of a
    random sample whose size is the word count.
    """

    distance: float
    min_words: int
    noise_allowance: float

    def share_used(self, distance: Column, num_bins: Column) -> Column:
        """Return `distance` divided by the limit for the row's `n_words`; 0 if it has too few."""
        sampling_noise = (num_bins - 1) / (8 * math.log(2) * F.col("n_words"))
        limit = F.sqrt(self.distance**2 + self.noise_allowance * sampling_noise)
        return F.when(
            F.col("n_words") >= max(self.min_words, 1), distance / limit
        ).otherwise(0.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and both histograms, and settings for reference profiles.

    Even a few words have enough characters to populate the character class histogram, so it is
    checked at any length. Its noise allowance keeps short, clean texts from being rejected.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    class_limit: DistanceLimit = DistanceLimit(0.17, min_words=1, noise_allowance=0.6)
    word_limit: DistanceLimit = DistanceLimit(0.28, min_words=50, noise_allowance=1.25)
    common_words: int = 24
    min_reference_documents: int = 3


def _may_have_repeated_ngrams(tokens: Column) -> Column:
    """Return false if all word 4-gram hashes are distinct, which rules out repeats in most texts."""

    def combine_hashes(hashes: Column, span: int) -> Column:
        next_hashes = F.slice(hashes, span + 1, F.size(hashes))
        return F.zip_with(
            hashes, next_hashes, lambda a, b: a.bitwiseXOR(F.shiftleft(b, span))
        )

    word_hashes = F.transform(tokens, lambda word: F.xxhash64(word))
    fourgram_hashes = let(
        let(word_hashes, lambda unigrams: combine_hashes(unigrams, 1)),
        lambda bigrams: combine_hashes(bigrams, 2),
    )
    # The last three hashes are null and count as one distinct value.
    return F.size(F.array_distinct(fourgram_hashes)) < F.size(tokens) - 2


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram of `REPEAT_WINDOW` words that occurs more than once."""
    starts = F.sequence(F.lit(0), F.size(tokens) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeat_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(ordered, index + offset)["words"] for offset in (-1, 1)
            )
            return (entry["words"] == prev_ngram) | (entry["words"] == next_ngram)

        return F.sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(repeat_starts, index - 1), F.lit(REPEAT_WINDOW)
            )

        return array_sum(F.transform(repeat_starts, count_newly_covered))

    exact_count = let(
        let(F.sort_array(F.transform(starts, build_ngram_entry)), find_repeat_starts),
        count_covered_words,
    )
    return F.when(
        (F.size(tokens) > REPEAT_WINDOW) & _may_have_repeated_ngrams(tokens),
        exact_count,
    ).otherwise(0)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def _count_char_classes(characters: Column, classes: tuple[str, ...]) -> Column:
    """Count the characters in each class, then the remainder. Each pass strips what it matched."""
    if not classes:
        return F.array(F.length(characters))

    def prepend_count(remaining: Column) -> Column:
        return F.array_prepend(
            _count_char_classes(remaining, classes[1:]),
            F.length(characters) - F.length(remaining),
        )

    return let(F.regexp_replace(characters, f"[{classes[0]}]+", ""), prepend_count)


def _count_rare_char_classes(text: Column) -> Column:
    # Strip plain ASCII first: it matches far faster than Unicode properties and dominates most texts.
    rare_chars = F.regexp_replace(
        F.regexp_replace(text, "[a-z ]+", ""), rf"[\s{NON_UPPERCASE_LETTERS}]+", ""
    )
    return let(
        rare_chars,
        lambda characters: _count_char_classes(characters, RARE_CHAR_CLASSES),
    )


def _count_sorted_values(ordered: Column) -> Column:
    """Return a map from each distinct element of a sorted array to its count."""
    indices = F.transform(ordered, lambda _, index: index)
    run_ends = F.filter(
        indices, lambda index: ~ordered[index].eqNullSafe(F.get(ordered, index + 1))
    )

    def build_count_map(ends: Column) -> Column:
        run_lengths = F.transform(
            ends, lambda end, index: end - F.nvl(F.get(ends, index - 1), F.lit(-1))
        )
        return F.map_from_arrays(
            F.transform(ends, lambda end: ordered[end]), run_lengths
        )

    return let(run_ends, build_count_map)


def common_words(documents: DataFrame, rules: QualityRules) -> dict[str, list[str]]:
    """Return the top words by document frequency for each `lang`, breaking ties alphabetically."""
    words_df = documents.filter(F.isnotnull("lang")).select(
        "lang", F.explode(F.array_distinct(split_words(F.col("text")))).alias("word")
    )
    doc_counts_df = words_df.groupBy("lang", "word").count()
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    vocabularies = (
        doc_counts_df.filter(F.col("count") >= rules.min_reference_documents)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= rules.common_words)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("word")))
        .take(MAX_LANGUAGES + 1)
    )
    if len(vocabularies) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    return dict(sorted(vocabularies))


def _compute_text_metrics(
    df: DataFrame, vocabulary: set[str], rules: QualityRules
) -> DataFrame:
    """Replace `text` with the metrics the rules need, in one pass without a shuffle."""
    text = F.col("text")
    texts_df = df.withColumn("text", F.nvl(text, F.lit("")))

    def compute_word_metrics(tokens: Column) -> Column:
        vocabulary_tokens = F.filter(tokens, lambda word: word.isin(sorted(vocabulary)))
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.concat_ws("", tokens)).cast("long").alias("word_chars"),
            _count_repeated_words(tokens).alias("n_repeat_words"),
            let(F.sort_array(vocabulary_tokens), _count_sorted_values).alias(
                "word_counts"
            ),
        )

    metrics_df = texts_df.select(
        *texts_df.drop("text").columns,
        F.inline(F.array(let(split_words(text), compute_word_metrics))),
        F.length(text).alias("n_chars"),
        _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
        _count_rare_char_classes(text).cast("array<long>").alias("rarer_counts"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return metrics_df.withColumns(
        {
            "n_symbols": F.col("rarer_counts")[RARE_CHAR_CLASSES.index(SYMBOLS)],
            "base_failed": (F.col("n_words") < rules.min_words) | is_repetitive,
        }
    )


def _char_class_frequencies() -> Column:
    non_uppercase_count = F.col("word_chars") - array_sum(F.col("rarer_counts"))
    bins = F.concat(
        "rarer_counts",
        F.array(non_uppercase_count, F.col("n_chars") - F.col("word_chars")),
    )
    return F.transform(bins, lambda count: F.try_divide(count, "n_chars"))


def _word_frequencies(vocabulary: Column) -> Column:
    word_counts = F.transform(
        vocabulary, lambda word: F.zeroifnull(F.col("word_counts")[word])
    )
    bins = let(
        word_counts,
        lambda counts: F.concat(counts, F.array(F.col("n_words") - array_sum(counts))),
    )
    return F.transform(bins, lambda count: F.try_divide(count, "n_words"))


def _build_reference_profiles(
    metrics_df: DataFrame, vocabularies: dict[str, list[str]], min_documents: int
) -> Column:
    """Build a constant array of each language's vocabulary and mean histograms.

    Eligible documents are weighted equally. Frequencies are summed as decimals, so the sum is exact
    regardless of row order.
    """
    words_by_language = F.from_json(
        F.lit(json.dumps(vocabularies)), "map<string, array<string>>"
    )
    vocabulary = words_by_language[F.col("lang")]
    eligible_df = metrics_df.filter(
        "NOT base_failed AND n_words > 0 AND 10 * n_symbols <= n_words"
    )
    frequencies_df = eligible_df.filter(vocabulary.isNotNull()).select(
        "lang",
        F.posexplode(
            F.concat(_char_class_frequencies(), _word_frequencies(vocabulary))
        ),
    )
    means_df = (
        frequencies_df.groupBy("lang", "pos")
        .agg(
            F.avg(F.col("col").cast("decimal(12,9)")).alias("share"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") >= min_documents)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "share")))["share"])
    )
    references = [
        {
            "lang": lang,
            "words": vocabularies[lang],
            "class_shares": mean[:CLASS_BINS],
            "word_shares": mean[CLASS_BINS:],
        }
        for lang, mean in sorted(means_df.collect())
    ]
    return F.from_json(F.lit(json.dumps(references, default=float)), REFERENCE_SCHEMA)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between probability arrays that each sum to 1."""

    def entropy_term(probability: Column) -> Column:
        return F.coalesce(-probability * F.ln(probability), F.lit(0.0))

    def divergence_term(p: Column, q: Column) -> Column:
        return entropy_term(p + q) - entropy_term(p) - entropy_term(q)

    divergence = 1 + array_sum(F.zip_with(left, right, divergence_term), "double") / (
        2 * math.log(2)
    )
    return F.sqrt(F.greatest(F.round(divergence, 12), F.lit(0.0)))


def _compare_to_reference(reference: Column, rules: QualityRules) -> Column:
    """Return a struct of a document's distances from a reference profile.

    The first field, `divergence`, is the larger of the two distance-to-limit ratios.
    """
    class_frequencies = reference["class_shares"]
    word_frequencies = reference["word_shares"]
    distances = F.array(
        jensen_shannon_distance(F.col("class_shares"), class_frequencies),
        jensen_shannon_distance(
            _word_frequencies(reference["words"]), word_frequencies
        ),
    )

    def build_result(distance_pair: Column) -> Column:
        max_ratio = F.greatest(
            rules.class_limit.share_used(distance_pair[0], F.size(class_frequencies)),
            rules.word_limit.share_used(distance_pair[1], F.size(word_frequencies)),
        )
        return F.struct(
            max_ratio.alias("divergence"),
            distance_pair[1].alias("word_distance"),
            distance_pair[0].alias("class_distance"),
            reference["lang"].alias("nearest_lang"),
        )

    return let(distances, build_result)


def _apply_quality_rules(
    df: DataFrame, passthrough_column: str, rules: QualityRules
) -> DataFrame:
    vocabularies = common_words(df, rules)
    metrics_df = materialize(
        _compute_text_metrics(df, set().union(*vocabularies.values()), rules)
    )
    references = _build_reference_profiles(
        metrics_df, vocabularies, rules.min_reference_documents
    )
    nearest = F.array_min(
        F.transform(
            references, lambda reference: _compare_to_reference(reference, rules)
        )
    )
    nearest = F.when(F.col("n_words") > 0, nearest)
    exceeds_limit = F.nvl(F.col("nearest.divergence") > 1, F.lit(False))
    frequencies_df = with_columns_evaluated_once(
        metrics_df, class_shares=_char_class_frequencies()
    )
    return with_columns_evaluated_once(frequencies_df, nearest=nearest).select(
        *(
            passthrough_column,
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "base_failed",
        (~F.col("base_failed") & ~exceeds_limit).alias("kept"),
        "nearest.*",
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute text metrics, distances and a `kept` flag for each row (`doc_id`, `text`, `lang`).

    `base_failed` flags documents with too few words, or too many words in repeated 5-grams; a null
    or empty text has no words and fails. Any other document is kept unless its `divergence`, the
    distance-to-limit ratio, exceeds 1 for every reference. Ties for `nearest_lang` are broken by
    name. If the corpus is too small to build a reference, distances are null and only the base rules
    apply.

    Texts are never truncated. Every row gets a result, including duplicates and rows with a null id.
    Other columns are ignored, and an empty table gives an empty result.
    """
    return _apply_quality_rules(
        documents.select("doc_id", "lang", "text"), "doc_id", rules
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all their columns.

    Each row is carried as a struct alongside its metrics, avoiding a join that would shuffle text.
    """
    wrapped_df = documents.select(F.struct("*").alias("row"), "lang", "text")
    return _apply_quality_rules(wrapped_df, "row", rules).filter("kept").select("row.*")
