"""Run one corpus query over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser

from ticketmill.llm import queries
from ticketmill.session import build_session


def main() -> None:
    """Run the CLI, with one subcommand per public function in :mod:`ticketmill.llm.queries`."""
    parser = ArgumentParser(prog="python -m ticketmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument("data", help="the folder of corpus tables")
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args()
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
