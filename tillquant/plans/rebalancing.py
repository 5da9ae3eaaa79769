"""Queries that compute rebalanced portfolio weights from daily prices."""

from pyspark.sql import DataFrame, SparkSession

from tillquant.jobs import portfolios as jobs
from tillquant.operators import alignment, comovement, optimise, risk
from tillquant.operators.backtest import backtest
from tillquant.operators.prices import monthly_returns
from tillquant.sources.storage import checkpoint_dataframe, new_scratch_path
from tillquant.sources.tables import read_table


def load_held_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily prices for all held symbols over the default date range, and report symbols with no prices."""
    return jobs.load_held_prices(
        *_load_prices_and_holdings(spark, data_dir),
        new_scratch_path(spark, "held-prices")
    )


def price_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each portfolio's symbols with no prices and the number of trading dates its assets have in common."""
    return alignment.price_coverage(*_load_prices_and_holdings(spark, data_dir))


def common_date_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overlapping 25-day log returns for each portfolio's assets on their common trading dates."""
    return alignment.log_returns(*_load_prices_and_holdings(spark, data_dir))


def optimiser_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each portfolio's expected returns and covariance matrix."""
    return alignment.return_estimates(*_load_prices_and_holdings(spark, data_dir))


def min_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's minimum-variance weights for a target return of 0.1%."""
    solutions_df = optimise.min_variance(
        optimise.build_problems(*_load_prices_and_holdings(spark, data_dir))
    )
    return solutions_df.selectExpr(
        "portfolio_id", "member_symbols AS symbols", "feasible", "risk", "weights"
    )


def efficient_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's minimum risk at 100 target returns centred on zero, including infeasible targets."""
    frontier_df = optimise.symmetric_frontier(
        optimise.build_problems(*_load_prices_and_holdings(spark, data_dir))
    )
    return frontier_df.select(
        "portfolio_id", "point", "target_return", "feasible", "risk", "weights"
    )


def feasible_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's minimum risk at 100 target returns spanning its feasible range."""
    frontier_df = optimise.feasible_frontier(
        optimise.build_problems(*_load_prices_and_holdings(spark, data_dir))
    )
    return frontier_df.select(
        "portfolio_id", "point", "target_return", "risk", "weights"
    )


def max_sharpe_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's maximum Sharpe ratio weights, or the reason no solution exists."""
    return optimise.optimise_weights(*_load_prices_and_holdings(spark, data_dir))


def month_end_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's maximum Sharpe ratio weights as of every historical month end."""
    solutions_df = optimise.max_sharpe(
        optimise.build_monthly_problems(*_load_prices_and_holdings(spark, data_dir))
    )
    return solutions_df.select(
        "portfolio_id", "as_of", "status", "symbols", "weights", "ratio"
    )


def rebalancing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each portfolio's growth under monthly rebalancing against its current weights and the benchmark."""
    prices_df, holdings_df = _load_prices_and_holdings(spark, data_dir)
    solutions_df = checkpoint_dataframe(
        optimise.max_sharpe(optimise.build_monthly_problems(prices_df, holdings_df))
    )
    return backtest(
        solutions_df, holdings_df, checkpoint_dataframe(monthly_returns(prices_df))
    )


def rebalance_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rebalancing job and return each portfolio's new weights with its metrics before and after."""
    return jobs.rebalance(
        *_load_prices_and_holdings(spark, data_dir),
        new_scratch_path(spark, "rebalancing")
    )


def rebalanced_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full risk report for each portfolio using the optimised weights."""
    return risk.portfolio_risk(*_build_rebalanced_inputs(spark, data_dir)).drop(
        "allocation"
    )


def rebalanced_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix for each portfolio using the optimised weights."""
    return comovement.portfolio_correlations(
        *_build_rebalanced_inputs(spark, data_dir)
    ).drop("allocation")


def portfolio_review_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full portfolio review job and return a summary per portfolio."""
    picks_df = read_table(spark, data_dir, "frontier_picks")
    return jobs.review(
        *_load_prices_and_holdings(spark, data_dir),
        picks_df,
        new_scratch_path(spark, "review")
    )


def _build_rebalanced_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the optimised weights as holdings, along with the monthly returns used to evaluate them."""
    prices_df, holdings_df = _load_prices_and_holdings(spark, data_dir)
    new_holdings_df = jobs.weights_to_holdings(
        optimise.optimise_weights(prices_df, holdings_df)
    )
    return checkpoint_dataframe(new_holdings_df), checkpoint_dataframe(
        monthly_returns(prices_df)
    )


def _load_prices_and_holdings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "daily_prices"), read_table(
        spark, data_dir, "portfolio_holdings"
    )
