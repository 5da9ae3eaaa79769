"""Commands for risk reports and rebalancing."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillquant.cli.options import (
    DATA_OPTION,
    OUTPUT_OPTION,
    CommandGroup,
    settings_from_args,
    option,
)
from tillquant.jobs import portfolios as jobs
from tillquant.operators.alignment import HistorySettings
from tillquant.operators.optimise import WeightBounds
from tillquant.operators.risk import RiskSettings
from tillquant.sources.tables import SCHEMAS, read_table

commands = CommandGroup()

WEIGHTS = option(
    "--weights", "Parquet table to use in place of the data folder's portfolio_holdings"
)
RISK = (
    option("--benchmark", "symbol of the benchmark", default=RiskSettings.benchmark),
    option(
        "--horizons",
        "months over which returns are reported",
        type=int,
        nargs="+",
        default=RiskSettings.horizons,
    ),
    option(
        "--months",
        "months behind the risk figures",
        type=int,
        default=RiskSettings.months,
    ),
    option(
        "--risk-free",
        "yearly risk-free rate",
        type=float,
        default=RiskSettings.risk_free,
    ),
)
OPTIMISER = (
    option(
        "--start",
        "first date of the prices",
        type=date.fromisoformat,
        default=HistorySettings.start,
    ),
    option(
        "--end",
        "last date of the prices",
        type=date.fromisoformat,
        default=HistorySettings.end,
    ),
    option(
        "--lag",
        "trading days that a log return spans",
        type=int,
        default=HistorySettings.lag,
    ),
    option(
        "--observations",
        "log returns behind a covariance",
        type=int,
        default=HistorySettings.observations,
    ),
    option(
        "--min-weight",
        "lowest weight of a member",
        dest="low",
        type=float,
        default=WeightBounds.low,
    ),
    option(
        "--max-weight",
        "highest weight of a member",
        dest="high",
        type=float,
        default=WeightBounds.high,
    ),
)


@commands.add(DATA_OPTION, OUTPUT_OPTION, *RISK)
def asset_risk(spark: SparkSession, args: Namespace) -> None:
    """Write the return and risk report for every symbol."""
    jobs.report_asset_risk(
        read_table(spark, args.data, "daily_prices"),
        args.output,
        settings_from_args(RiskSettings, args),
    )


@commands.add(DATA_OPTION, WEIGHTS, OUTPUT_OPTION, *RISK)
def portfolio_risk(spark: SparkSession, args: Namespace) -> None:
    """Write the return and risk report for every allocation."""
    jobs.report_portfolio_risk(
        *_read_inputs(spark, args), args.output, settings_from_args(RiskSettings, args)
    )


@commands.add(DATA_OPTION, WEIGHTS, OUTPUT_OPTION, *OPTIMISER, *RISK)
def rebalance(spark: SparkSession, args: Namespace) -> None:
    """Optimise each portfolio's weights within the bounds and compare it before and after rebalancing."""
    jobs.rebalance(*_read_inputs(spark, args), args.output, *_settings(args))


@commands.add(DATA_OPTION, WEIGHTS, OUTPUT_OPTION, *OPTIMISER, *RISK)
def review(spark: SparkSession, args: Namespace) -> None:
    """Compute risk metrics before and after rebalancing, and write all report and chart tables."""
    jobs.review(
        *_read_inputs(spark, args),
        read_table(spark, args.data, "frontier_picks"),
        args.output,
        *_settings(args)
    )


def _read_inputs(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    prices_df = read_table(spark, args.data, "daily_prices")
    if args.weights:
        return prices_df, spark.read.schema(SCHEMAS["portfolio_holdings"]).parquet(
            args.weights
        )
    return prices_df, read_table(spark, args.data, "portfolio_holdings")


def _settings(args: Namespace) -> tuple[HistorySettings, WeightBounds, RiskSettings]:
    return (
        settings_from_args(HistorySettings, args),
        settings_from_args(WeightBounds, args),
        settings_from_args(RiskSettings, args),
    )
