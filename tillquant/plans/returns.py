"""Queries for the monthly returns and risk metrics of assets and portfolios."""

from pyspark.sql import DataFrame, SparkSession

from tillquant.jobs import portfolios as jobs
from tillquant.operators import comovement, mixes, portfolios, prices, risk
from tillquant.sources.storage import checkpoint_dataframe, new_scratch_path
from tillquant.sources.tables import read_table


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns for each symbol."""
    return prices.monthly_returns(read_table(spark, data_dir, "daily_prices"))


def active_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's monthly returns relative to the benchmark."""
    return prices.active_returns(monthly_returns(spark, data_dir))


def asset_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each symbol's returns over its full history."""
    return prices.asset_moments(monthly_returns(spark, data_dir))


def asset_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trailing return and risk metrics for each symbol."""
    return jobs.report_asset_risk(
        read_table(spark, data_dir, "daily_prices"),
        new_scratch_path(spark, "asset-risk"),
    )


def rolling_asset_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 12-month metrics for each symbol at every month end."""
    return risk.rolling_asset_risk(monthly_returns(spark, data_dir))


def capm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol on the benchmark and report standard errors, significance tests and residuals."""
    return risk.capm_summary(_materialize_monthly_returns(spark, data_dir))


def portfolio_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns for each allocation."""
    return portfolios.portfolio_returns(
        _load_holdings(spark, data_dir), monthly_returns(spark, data_dir)
    )


def aligned_return_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each portfolio's asset returns with the benchmark returns by month."""
    return portfolios.return_panel(
        _load_holdings(spark, data_dir), monthly_returns(spark, data_dir)
    )


def portfolio_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trailing return and risk metrics for each allocation."""
    prices_df = read_table(spark, data_dir, "daily_prices")
    return jobs.report_portfolio_risk(
        prices_df,
        _load_holdings(spark, data_dir),
        new_scratch_path(spark, "portfolio-risk"),
    )


def rolling_portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 12-month metrics for each allocation at every month end."""
    return risk.rolling_portfolio_risk(
        _load_holdings(spark, data_dir), monthly_returns(spark, data_dir)
    )


def compare_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each portfolio's return, volatility and Sharpe ratio under its current and proposed weights."""
    return risk.compare_allocations(
        _load_holdings(spark, data_dir), _materialize_monthly_returns(spark, data_dir)
    )


def allocation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the weight change of each position between the current and proposed allocations."""
    return portfolios.allocation_changes(_load_holdings(spark, data_dir))


def portfolio_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-month correlation matrix for each allocation."""
    return comovement.portfolio_correlations(
        _load_holdings(spark, data_dir), _materialize_monthly_returns(spark, data_dir)
    )


def monthly_covariances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full-history covariance for each pair of symbols held in the same portfolio."""
    return comovement.holding_covariances(
        _load_holdings(spark, data_dir), monthly_returns(spark, data_dir)
    )


def top_sharpe_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three assets by Sharpe ratio in each allocation."""
    return risk.top_sharpe_assets(
        _load_holdings(spark, data_dir),
        risk.asset_risk(_materialize_monthly_returns(spark, data_dir)),
    )


def two_asset_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return and risk for 1,000 weight combinations of each selected asset pair."""
    return mixes.two_asset_frontier(
        read_table(spark, data_dir, "frontier_picks"), monthly_returns(spark, data_dir)
    )


def three_asset_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return and risk over the full weight grid of each selected asset triple."""
    return mixes.three_asset_frontier(
        read_table(spark, data_dir, "frontier_picks"), monthly_returns(spark, data_dir)
    )


def tangent_grid_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tangency portfolio on the weight grid for each asset selection with at least 12 common months."""
    picks_df = read_table(spark, data_dir, "frontier_picks")
    moments_df = mixes.compute_asset_moments(
        picks_df, monthly_returns(spark, data_dir), ["pick_id"], min_months=12
    )
    return mixes.tangent_points(moments_df, ["pick_id"])


def top_three_tangent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tangency portfolio of each allocation's top three assets by Sharpe ratio."""
    returns_df = _materialize_monthly_returns(spark, data_dir)
    top_assets_df = risk.top_sharpe_assets(
        _load_holdings(spark, data_dir), risk.asset_risk(returns_df)
    )
    return mixes.top_three_tangent(top_assets_df, returns_df)


def _load_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "portfolio_holdings")


def _materialize_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the monthly returns so that queries that reuse them scan the daily prices only once."""
    return checkpoint_dataframe(monthly_returns(spark, data_dir))
