"""Command-line interface: one subcommand per job, plus ``query`` to run ``starsift.queries``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starsift.cli.commands import COMMANDS
from starsift.cli.options import OPTIONS, Given
from starsift.queries.catalog import all_queries
from starsift.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsift", description="Review analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, (options, defaults) in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        subparser.set_defaults(run=handler, **defaults)
    subparsers.add_parser("list", help="Name every query and what it returns.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        queries = all_queries().items()
        print(
            "\n".join(
                f"{name:<30} {query.__doc__.splitlines()[0]}" for name, query in queries
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    args.run(Given(SparkSession.getActiveSession() or build_session(), args))
