"""Commands for request quotas."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from tillquant.cli.options import (
    DATA_OPTION,
    OUTPUT_OPTION,
    CommandGroup,
    settings_from_args,
    target_from_args,
    option,
    stream_options,
)
from tillquant.operators.quota import Quota, limit_per_caller
from tillquant.operators.shared_quota import BoundaryRule, limit_shared
from tillquant.operators.strategies import replay_strategies
from tillquant.sources.tables import read_table, stream_table, write_table
from tillquant.streaming import quota as streams

commands = CommandGroup()

QUOTA = (
    option(
        "--max-requests",
        "requests allowed per window",
        type=int,
        default=Quota.max_requests,
    ),
    option(
        "--window-seconds", "length of a window", type=int, default=Quota.window_seconds
    ),
)


def _add_quota_scope_options(parser: ArgumentParser) -> None:
    scope_group = parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--per-caller",
        action="store_true",
        help="give each caller a quota, with half-open windows",
    )
    scope_group.add_argument(
        "--boundary",
        type=BoundaryRule,
        choices=list(BoundaryRule),
        default=BoundaryRule.LINGERING,
        help="rule of a shared quota",
    )


@commands.add(DATA_OPTION, OUTPUT_OPTION, *QUOTA, _add_quota_scope_options)
def rate_limit(spark: SparkSession, args: Namespace) -> None:
    """Replay the request log through a fixed-window rate limiter and write each allow/deny decision."""
    requests_df = read_table(spark, args.data, "api_requests")
    quota = settings_from_args(Quota, args)
    decisions_df = (
        limit_per_caller(requests_df, quota)
        if args.per_caller
        else limit_shared(requests_df, quota, args.boundary)
    )
    write_table(decisions_df, f"{args.output}/verdicts")


@commands.add(DATA_OPTION, OUTPUT_OPTION, *QUOTA)
def compare_limiters(spark: SparkSession, args: Namespace) -> None:
    """Replay the request log through fixed and sliding windows and token and leaky buckets, and write the decisions."""
    decisions_df = replay_strategies(
        read_table(spark, args.data, "api_requests"), settings_from_args(Quota, args)
    )
    write_table(decisions_df, f"{args.output}/strategy_verdicts")


@commands.add(DATA_OPTION, stream_options, *QUOTA)
def enforce_quota(spark: SparkSession, args: Namespace) -> None:
    """Allow or deny requests as they arrive, using a per-caller quota."""
    requests_df = stream_table(spark, args.data, "api_requests")
    streams.enforce_quota(
        requests_df, target_from_args(args), settings_from_args(Quota, args)
    ).wait()


@commands.add(DATA_OPTION, stream_options, *QUOTA)
def track_usage(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of quota usage and denied requests per caller and window."""
    requests_df = stream_table(spark, args.data, "api_requests")
    streams.track_usage(
        requests_df, target_from_args(args), settings_from_args(Quota, args)
    ).wait()
