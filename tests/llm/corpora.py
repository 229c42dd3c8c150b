"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

LANGUAGES = {
    "en": ("the of and to in is that it", "th ing er wh sh ly ea ou nd"),
    "de": ("der die und den von zu das mit", "sch ung keit ä ü ö pf tz ein"),
    "es": ("de la que el y los se por", "ción ñ ll rr ado mente ó ja os"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "  two  spaces\tand a tab \n",
    "it's we'll they're 'r 'tis ''s don't'",
    "a\xa0 b  c　 \x85d\x1c e",
    "日本語のテキスト、句読点。 🙂🙂 é é \U00010348",
    "x<|endoftext|> <|endoftext|>y <|endo <<|endoftext|><|endoftext|",
    "▁marker▁ <s> </s> <unk> <0x41>",
    "12345 3.14 ١٢٣ \x00\r\n\r\n",
    "a" * 300 + " " * 70 + "=" * 200,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "line",
    "rank",
    "count",
    "position",
    "kept",
    "tokens",
    "terms",
    "text_hash",
    "digest",
    "cell",
    "topic",
    "n_tokens",
    "probability",
    "payload",
    "size",
    "file",
    "score",
    "list",
    "place",
)


def generate_text(
    seed: int, num_words: int = 120, lang: str = "en", words_per_line: int = 15
) -> str:
    rng, (stopwords, syllables) = Random(f"{seed} {lang}"), map(
        str.split, LANGUAGES[lang]
    )

    def generate_word() -> str:
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return rng.choice(stopwords) if rng.random() < 0.35 else rare_word

    line_sizes = (
        min(words_per_line, num_words - start)
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(
        " ".join(generate_word() for _ in range(size)).capitalize() + "."
        for size in line_sizes
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (id, text) or (id, text, lang, source), adding conflicting columns."""
    padded_rows = ((*row, "en", "web")[:4] for row in rows)
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows_with_length).coalesce(3)
    )


def make_edge_case_rows(long_text_words: int = 20_000) -> list[tuple]:
    """Build edge-case rows, including a long text, a duplicate row, and duplicate and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, long_text_words)]))
    return [
        *rows,
        rows[4],
        (5, "Another text under a used id."),
        (None, "A text without an id."),
    ]
