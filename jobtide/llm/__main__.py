"""Command-line entry point that runs one of the ``queries`` on a directory of tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from jobtide.llm import queries
from jobtide.session import build_session

_QUERIES = (
    queries.page_main_text,
    queries.archive_round_trip,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.near_duplicate_documents,
    queries.repeated_passages,
    queries.near_duplicate_embeddings,
    queries.nearest_vectors,
    queries.source_mixture,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "jobtide.llm", description="Prepare training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    args = parser.parse_args(argv)
    result_df = args.query(build_session(args.master), args.input)
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
