"""Apply a corpus operator to a folder of Parquet tables, and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from marketloom.llm import queries
from marketloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("marketloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and query is not queries.read:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="folder of Parquet tables"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
