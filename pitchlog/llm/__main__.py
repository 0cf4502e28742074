"""``python -m pitchlog.llm QUERY DATA OUTPUT``: run a corpus query on a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pitchlog.catalog import get_module_queries
from pitchlog.llm import queries
from pitchlog.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m pitchlog.llm",
        description="Prepare text for training language models.",
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in get_module_queries(queries).items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data", help="folder that holds the input tables")
        subparser.add_argument("output", help="new folder to write the result to")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
