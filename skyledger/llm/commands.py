"""Corpus preparation, one subcommand per operator.

Each reads `--input`, a Parquet table unless stated otherwise, and creates the directory `--output`.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.byte_pairs import BytePairEncoder
from skyledger.llm.language_id import fit_language_model, identify_languages
from skyledger.llm.line_dedup import drop_repeated_lines
from skyledger.llm.mixing import Mixture, sample_mixture
from skyledger.llm.near_duplicates import Similarity, drop_near_duplicates
from skyledger.llm.neighbours import nearest_neighbours
from skyledger.llm.packing import write_packed
from skyledger.llm.quality import drop_low_quality
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.transducer import load_merge_table
from skyledger.llm.unigram import decode_documents, encode_documents, load_model
from skyledger.llm.warc import salvage_archives, write_archives
from skyledger.session import build_session


def _weight(text: str) -> tuple[str, str, float]:
    key, _, weight = text.rpartition("=")
    dimension, _, value = key.partition(":")
    if dimension not in Mixture.dimensions:
        raise argparse.ArgumentTypeError(
            f"the dimensions are {', '.join(Mixture.dimensions)}"
        )
    return dimension, value, float(weight)


OPTIONS = {
    "--input": {"help": "what to read"},
    "--output": {"help": "a folder that does not exist yet"},
    "--vocabulary": {"help": "the tokenizer's file"},
    "--labelled": {"help": "a table of `text` and `lang` to learn from"},
    "--queries": {"help": "a table of the vectors to search for"},
    "--neighbours": {
        "type": int,
        "default": 5,
        "help": "how many to find for each query",
    },
    "--shingle-words": {"type": int, "default": Similarity.shingle_words},
    "--percent": {
        "type": int,
        "default": Similarity.percent,
        "help": "the similarity that links",
    },
    "--fraction": {
        "type": float,
        "default": Mixture.fraction,
        "help": "of all tokens, to draw",
    },
    "--weight": {
        "type": _weight,
        "action": "append",
        "default": [],
        "metavar": "DIMENSION:VALUE=WEIGHT",
        "help": "such as source:books=3; other values of that dimension then need one too",
    },
    "--sequence-length": {"type": int, "default": 2048, "help": "in tokens"},
}


class Commands:
    """Subcommand handlers, bound to a Spark session and the parsed arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.given = spark, args

    def _read(self) -> DataFrame:
        return self.spark.read.parquet(self.given.input)

    def _write(self, df: DataFrame) -> None:
        df.write.parquet(self.given.output)

    def archive(self) -> None:
        """Write pages to WARC archives, deduplicating payloads."""
        write_archives(self._read(), self.given.output)

    def salvage(self) -> None:
        """Read possibly corrupt WARC archives into a table of their records and gaps."""
        records, gaps = salvage_archives(
            self.spark, self.given.input, self.given.output
        )
        print(f"{records.count()} records, {gaps.count()} gaps")

    def filter(self) -> None:
        """Keep the documents that pass the quality rules."""
        self._write(drop_low_quality(self._read()))

    def languages(self) -> None:
        """Train a model on labelled texts and identify each document's language."""
        model = fit_language_model(self.spark.read.parquet(self.given.labelled))
        self._write(identify_languages(self._read(), model))

    def dedup_lines(self) -> None:
        """Deduplicate repeated runs of lines, keeping the first occurrence."""
        self._write(drop_repeated_lines(self._read()))

    def dedup(self) -> None:
        """Keep one document from each cluster of near-duplicates."""
        config = Similarity(self.given.shingle_words, self.given.percent)
        self._write(drop_near_duplicates(self._read(), config))

    def search(self) -> None:
        """Find the nearest neighbours of each query vector."""
        queries = self.spark.read.parquet(self.given.queries)
        self._write(nearest_neighbours(self._read(), queries, self.given.neighbours))

    def mix(self) -> None:
        """Sample documents to match target proportions of source, language and topic."""
        weights: dict[str, dict[str, float]] = {}
        for dimension, value, weight in self.given.weight:
            weights.setdefault(dimension, {})[value] = weight
        config = Mixture(weights=weights, fraction=self.given.fraction)
        self._write(sample_mixture(self._read(), config))

    def count(self) -> None:
        """Count each document's tokens using a byte-level BPE `.json` vocabulary."""
        self._write(count_tokens(self._read(), load_merge_table(self.given.vocabulary)))

    def encode(self) -> None:
        """Encode texts as token ids using a SentencePiece `.model`."""
        self._write(encode_documents(self._read(), load_model(self.given.vocabulary)))

    def decode(self) -> None:
        """Decode token ids into texts using a SentencePiece `.model`."""
        self._write(decode_documents(self._read(), load_model(self.given.vocabulary)))

    def pack(self) -> None:
        """Tokenize with a `.tiktoken` vocabulary and write shards of packed sequences."""
        encoder = BytePairEncoder.load(self.given.vocabulary)
        write_packed(
            self._read(), encoder, self.given.output, self.given.sequence_length
        )


COMMAND_OPTIONS = {
    Commands.archive: (),
    Commands.salvage: (),
    Commands.filter: (),
    Commands.languages: ("--labelled",),
    Commands.dedup_lines: (),
    Commands.dedup: ("--shingle-words", "--percent"),
    Commands.search: ("--queries", "--neighbours"),
    Commands.mix: ("--fraction", "--weight"),
    Commands.count: ("--vocabulary",),
    Commands.encode: ("--vocabulary",),
    Commands.decode: ("--vocabulary",),
    Commands.pack: ("--vocabulary", "--sequence-length"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. The result's `run` is the selected `Commands` method."""
    parser = argparse.ArgumentParser(
        prog="python -m skyledger.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMAND_OPTIONS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("--input", "--output", *options):
            settings = OPTIONS[option]
            subparser.add_argument(
                option, required="default" not in settings, **settings
            )
    return parser.parse_args(argv)


def main() -> None:
    """Parse the command line and run the selected subcommand."""
    args = parse_arguments()
    args.run(Commands(build_session(), args))
