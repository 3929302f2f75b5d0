"""Run a corpus query and write its result: ``python -m tickweave.llm <query> --data <folder> --output <folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickweave.llm.queries import QUERIES
from tickweave.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result to Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="tickweave.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "query", choices=queries_by_name, metavar="QUERY", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of documents.parquet and conversations.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"tickweave-{arguments.query}"
    )
    queries_by_name[arguments.query](spark, arguments.data).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
