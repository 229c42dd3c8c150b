"""Command-line interface with one subcommand per job. Paths may be on any Hadoop file system."""

import argparse
import logging
from collections.abc import Sequence

from skyledger.cli.commands import COMMANDS
from skyledger.cli.options import OPTIONS
from skyledger.session import build_session


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. The result's `run(spark, args)` executes the subcommand."""
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            settings = OPTIONS[option]
            if option.startswith("--"):
                settings = {**settings, "required": "default" not in settings}
            subparser.add_argument(option, **settings)
    return parser.parse_args(argv)


def main() -> None:
    """Run the subcommand given on the command line."""
    args = parse_arguments()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    args.run(build_session(), args)
