"""Run a corpus operator on a full table: ``python -m starsift.llm QUERY --tables FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starsift.llm import queries
from starsift.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="starsift.llm", description="Corpus operators on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--tables", required=True, help="a folder of <table>.parquet"
            )
            subparser.add_argument(
                "--save", help="write the result here instead of showing it"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(SparkSession.getActiveSession() or build_session(), args.tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
