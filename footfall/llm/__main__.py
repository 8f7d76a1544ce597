"""Run a corpus query on the tables in a data directory and write the result to a new Parquet directory."""

import argparse
import inspect
from collections.abc import Sequence

from footfall.cli import session
from footfall.llm import queries

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("footfall.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True)
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with documents.parquet and the other tables",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for the result, which must not exist",
        )
    args = parser.parse_args(argv)
    QUERIES[args.query](session(f"footfall {args.query}"), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
