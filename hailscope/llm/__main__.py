"""Run a corpus query over a directory of tables and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from hailscope.llm.queries import QUERIES
from hailscope.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m hailscope.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="the input tables"
        )
        subparser.add_argument(
            "--output", required=True, metavar="FOLDER", help="a new folder"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
