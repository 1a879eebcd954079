"""Run one corpus query from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from slotcast.llm import queries
from slotcast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "slotcast.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, _is_query):
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "result_dir", help="new folder to save the result in as Parquet"
        )
        subparser.add_argument("--master", help="Spark master, such as local[*]")
    options = parser.parse_args(argv)
    options.query(build_session(options.master), options.data_dir).write.parquet(
        options.result_dir
    )


def _is_query(member: object) -> bool:
    is_module_function = (
        inspect.isfunction(member) and member.__module__ == queries.__name__
    )
    return is_module_function and list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "data_dir",
    ]


if __name__ == "__main__":
    main()
