"""The command line of the corpus operators: ``python -m tripmart.llm <query> <corpus folder> <output folder>``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tripmart.llm import queries
from tripmart.llm.tables import read_table
from tripmart.llm.training_order import write_training_order
from tripmart.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="tripmart.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("corpus", help="the folder with the input tables")
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    query = QUERIES[args.query]
    if query is queries.training_order:
        write_training_order(read_table(spark, args.corpus, "documents"), args.output)
    else:
        query(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
