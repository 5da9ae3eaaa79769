"""Command for running a predefined query."""

import inspect
from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from tillquant.cli.options import DATA_OPTION, CommandGroup
from tillquant.plans import (
    evaluation,
    feeds,
    models,
    quotas,
    rebalancing,
    returns,
    shoppers,
)
from tillquant.sources.tables import write_table

commands = CommandGroup()


def _query_names(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for module in (shoppers, feeds, models, evaluation, returns, rebalancing, quotas):
        for name, plan in inspect.getmembers(module, inspect.isfunction):
            if plan.__module__ == module.__name__ and not name.startswith("_"):
                query_parser = subparsers.add_parser(
                    name, help=plan.__doc__.replace("%", "%%"), description=plan.__doc__
                )
                query_parser.set_defaults(plan=plan)
                DATA_OPTION(query_parser)
                query_parser.add_argument(
                    "--output",
                    help="folder for the result table; without it the first rows are shown",
                )


@commands.add(_query_names)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query with the default settings; 'query --help' lists the available queries."""
    result_df = args.plan(spark, args.data)
    if args.output:
        write_table(result_df, f"{args.output}/{args.plan.__name__}")
    else:
        result_df.show()
