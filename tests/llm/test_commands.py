"""Tests for CLI argument parsing and operator chaining."""

import pytest

from skyledger.llm.commands import Commands, parse_arguments
from skyledger.llm.files import get_tokenizer_path
from skyledger.llm.queries import PIECE_MODEL
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, generate_text


def test_mix_encode_decode_round_trip(spark, tmp_path):
    def run_command(command: str, source: str, target: str, *options: str) -> None:
        path_args = (
            "--input",
            f"{tmp_path}/{source}",
            "--output",
            f"{tmp_path}/{target}",
        )
        args = parse_arguments([command, *path_args, *options])
        args.run(Commands(spark, args))

    rows = [
        (doc_id, generate_text(doc_id), "en", ["web", "books"][doc_id % 2])
        for doc_id in range(8)
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/all")
    run_command("mix", "all", "books", "--fraction", "1", "--weight", "source:books=1")
    run_command(
        "encode", "books", "ids", "--vocabulary", get_tokenizer_path(PIECE_MODEL)
    )
    run_command(
        "decode", "ids", "texts", "--vocabulary", get_tokenizer_path(PIECE_MODEL)
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/texts"), [row[:2] for row in rows[1::2]]
    )


@pytest.mark.parametrize(
    "words", ["encode", "mix --weight colour:red=1", "filter --percent 90"]
)
def test_rejects_missing_and_unsupported_options(words):
    with pytest.raises(SystemExit):
        parse_arguments([*words.split(), "--input", "in", "--output", "out"])
