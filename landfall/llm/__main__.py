"""``python -m landfall.llm``: apply one corpus operator to an input folder and save its result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from landfall.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query in the active Spark session, creating a session if needed."""
    parser = ArgumentParser(prog="landfall.llm", description="Jobs on a text corpus.")
    subcommands = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subcommand = subcommands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subcommand.add_argument(
            "--input",
            required=True,
            help="folder with one <table>.parquet per input table",
        )
        subcommand.add_argument(
            "--save", required=True, help="new folder to write the result to as Parquet"
        )
        subcommand.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(
        f"landfall {args.query.__name__}"
    ).getOrCreate()
    args.query(spark, args.input).write.parquet(args.save)


if __name__ == "__main__":
    main()
