"""Run one operator over a corpus and write its result as Parquet."""

import inspect
from argparse import ArgumentParser

from chainsift.llm import queries
from chainsift.session import build_session


def main() -> None:
    parser = ArgumentParser(f"python -m {__package__}", description=__doc__)
    commands = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            command = commands.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            command.add_argument("corpus", help="folder of the tables")
            command.add_argument("result", help="new folder for the result")
            command.set_defaults(query=query)
    args = parser.parse_args()
    args.query(build_session(), args.corpus).write.parquet(args.result)


if __name__ == "__main__":
    main()
