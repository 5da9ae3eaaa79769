"""Command-line interface: ``python -m tillquant <command>``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tillquant.cli import feeds, models, portfolios, queries, quotas
from tillquant.jobs.feeds import DeliveryError
from tillquant.model.registry import ModelNotFoundError
from tillquant.session import build_session
from tillquant.sources.storage import scratch_scope

log = logging.getLogger("tillquant")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillquant", description="Shop, model, portfolio and quota jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for group in (feeds, models, portfolios, quotas, queries):
        group.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a check fails, or 2 on an execution error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        with scratch_scope(spark):
            return args.run(spark, args) or 0
    except (AnalysisException, DeliveryError, ModelNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 2
