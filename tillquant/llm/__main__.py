"""Command-line interface for the corpus queries: ``python -m tillquant.llm <query> --data DATA``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillquant.llm import queries
from tillquant.session import build_session
from tillquant.sources.storage import scratch_scope

QUERIES = (
    queries.page_texts,
    queries.document_languages,
    queries.toxicity_scores,
    queries.similar_documents,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.secret_spans,
    queries.source_mix,
    queries.chat_sequences,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillquant.llm", description="Apply a corpus operator to a whole table."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with the input tables, each as <name>.parquet",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result; without it the first rows are shown",
        )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch_scope(spark):
        result = args.query(spark, args.data)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


if __name__ == "__main__":
    main()
