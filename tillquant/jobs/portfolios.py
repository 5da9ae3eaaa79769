"""Portfolio jobs: risk reports, rebalancing and the end-to-end review."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, substr

from tillquant.operators import alignment, comovement, mixes, optimise, portfolios, risk
from tillquant.operators.alignment import HistorySettings
from tillquant.operators.optimise import WeightBounds
from tillquant.operators.portfolios import CURRENT, PROPOSED
from tillquant.operators.prices import (
    asset_moments,
    load_prices,
    monthly_returns,
    find_unpriced_symbols,
)
from tillquant.operators.risk import RiskSettings
from tillquant.session import run_concurrently
from tillquant.sources.storage import checkpoint_dataframe
from tillquant.sources.tables import write_table

log = logging.getLogger(__name__)

REBALANCED = "rebalanced"

# During a review, a one-letter prefix prevents name collisions between the optimised and input allocations.
_GIVEN_MARK, _OPTIMISED_MARK = "g", "o"


def load_held_prices(
    prices: DataFrame,
    holdings: DataFrame,
    output: str,
    history: HistorySettings = HistorySettings(),
) -> DataFrame:
    """Load prices for held symbols in the date range, writing symbols with no prices to ``skipped_symbols``."""
    _report_skipped_symbols(
        prices.filter(col("trade_date").between(history.start, history.end)),
        holdings,
        output,
    )
    return load_prices(prices, holdings, history.start, history.end)


def report_asset_risk(
    prices: DataFrame, output: str, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Overwrite the ``asset_risk`` table in ``output`` with per-symbol risk metrics and return it."""
    returns = checkpoint_dataframe(monthly_returns(prices))
    return write_table(risk.asset_risk(returns, settings), f"{output}/asset_risk")


def report_portfolio_risk(
    prices: DataFrame,
    holdings: DataFrame,
    output: str,
    settings: RiskSettings = RiskSettings(),
) -> DataFrame:
    """Overwrite the ``portfolio_risk`` table in ``output`` with per-allocation risk metrics and return it."""
    returns = checkpoint_dataframe(monthly_returns(prices))
    return write_table(
        risk.portfolio_risk(holdings, returns, settings), f"{output}/portfolio_risk"
    )


def weights_to_holdings(
    solutions: DataFrame, allocation: str = REBALANCED
) -> DataFrame:
    """Explode the output of ``optimise_weights`` into holdings rows with the given allocation name."""
    positions = solutions.selectExpr(
        "portfolio_id", "inline(arrays_zip(symbols, weights)) AS (symbol, weight)"
    )
    return positions.select(
        "portfolio_id", lit(allocation).alias("allocation"), "symbol", "weight"
    )


def rebalance(
    prices: DataFrame,
    holdings: DataFrame,
    output: str,
    history: HistorySettings = HistorySettings(),
    bounds: WeightBounds = WeightBounds(),
    settings: RiskSettings = RiskSettings(),
    returns: DataFrame | None = None,
    problems: DataFrame | None = None,
) -> DataFrame:
    """Optimise each portfolio's weights within ``bounds`` and compare the current and proposed allocations.

    Overwrites the ``new_weights``, ``skipped_symbols`` and ``comparison`` tables in ``output`` and returns
    ``comparison``. A portfolio that cannot be solved keeps its row, with the reason in ``status``. Weights are
    optimised on multi-day log returns but evaluated on monthly returns, so the Sharpe ratio can decrease.

    Args:
        returns: The monthly returns of ``prices``, if already materialised.
        problems: The optimisation problems, if already materialised.
    """
    solutions, returns_df, _ = run_concurrently(
        prices.sparkSession,
        [
            lambda: checkpoint_dataframe(
                optimise.optimise_weights(prices, holdings, history, bounds, problems)
            ),
            lambda: (
                checkpoint_dataframe(monthly_returns(prices))
                if returns is None
                else returns
            ),
            lambda: _report_skipped_symbols(
                alignment.filter_valid_prices(prices, history), holdings, output
            ),
        ],
    )
    new_holdings = weights_to_holdings(solutions, PROPOSED)
    write_table(new_holdings.drop("allocation"), f"{output}/new_weights")

    allocations = (
        holdings.filter(col("allocation") == CURRENT)
        .select(*new_holdings.columns)
        .union(new_holdings)
    )
    comparison = solutions.join(
        risk.compare_allocations(allocations, returns_df, settings),
        "portfolio_id",
        "left",
    ).selectExpr(
        "portfolio_id",
        "status",
        "symbols",
        "weights",
        "ratio",
        *(
            f"{allocation}_{metric} AS {prefix}_{metric}"
            for allocation, prefix in ((CURRENT, "old"), (PROPOSED, "new"))
            for metric in ("return", "sigma", "sharpe")
        ),
    )
    return write_table(comparison, f"{output}/comparison")


def review(
    prices: DataFrame,
    holdings: DataFrame,
    picks: DataFrame,
    output: str,
    history: HistorySettings = HistorySettings(),
    bounds: WeightBounds = WeightBounds(),
    settings: RiskSettings = RiskSettings(),
) -> DataFrame:
    """Run the full review: rebalance, compute risk before and after, and write all report and chart tables.

    Allocation reports cover both the input allocations and the optimised one. The latter is named ``rebalanced``,
    and the ``optimised`` column distinguishes it from an input allocation of the same name. Returns the ``summary``
    table with each portfolio's price coverage, metrics before and after rebalancing, and required turnover.
    """
    spark = prices.sparkSession
    returns = write_table(monthly_returns(prices), f"{output}/monthly_returns")
    asset_metrics = write_table(
        risk.asset_risk(returns, settings), f"{output}/asset_risk"
    )
    calendars = checkpoint_dataframe(
        alignment.portfolio_calendars(prices, holdings, history)
    )
    raw_problems = optimise.build_problems(prices, holdings, history, bounds, calendars)
    problems = checkpoint_dataframe(raw_problems.drop("member_symbols"))
    comparison = rebalance(
        prices, holdings, output, history, bounds, settings, returns, problems
    )
    new_holdings = weights_to_holdings(comparison, _OPTIMISED_MARK + REBALANCED)
    input_holdings = holdings.select(*new_holdings.columns)
    prefixed_holdings = input_holdings.withColumn(
        "allocation", concat(lit(_GIVEN_MARK), "allocation")
    )
    allocations = checkpoint_dataframe(prefixed_holdings.union(new_holdings))
    current_and_proposed = input_holdings.filter(col("allocation") == CURRENT).union(
        weights_to_holdings(comparison, PROPOSED)
    )

    def build_frontier() -> DataFrame:
        points = optimise.feasible_frontier(problems, bounds=bounds)
        return points.select(
            "portfolio_id", "point", "target_return", "risk", "weights"
        )

    report_builders = {
        "efficient_frontier": build_frontier,
        "three_asset_mixes": lambda: mixes.three_asset_frontier(picks, returns),
        "top_three_mixes": lambda: mixes.top_three_tangent(
            risk.top_sharpe_assets(allocations, asset_metrics), returns
        ),
        "correlations": lambda: comovement.portfolio_correlations(
            allocations, returns, settings
        ),
        "portfolio_risk": lambda: risk.portfolio_risk(allocations, returns, settings),
        "price_coverage": lambda: alignment.price_coverage(
            prices, holdings, history, calendars
        ),
        "two_asset_mixes": lambda: mixes.two_asset_frontier(picks, returns),
        "capm": lambda: risk.capm_summary(returns, settings),
        "trades": lambda: portfolios.allocation_changes(current_and_proposed),
        "asset_moments": lambda: asset_moments(returns),
    }

    def write_report(name: str) -> DataFrame:
        log.info("Writing %s/%s", output, name)
        return write_table(
            _parse_allocation_prefix(report_builders[name]()), f"{output}/{name}"
        )

    reports = dict(
        zip(
            report_builders,
            run_concurrently(
                spark, [partial(write_report, name) for name in report_builders]
            ),
        )
    )

    turnover = (
        reports["trades"]
        .groupBy("portfolio_id")
        .agg(
            expr(
                "IF(count(weight_change) = count(*), sum(abs(weight_change)) / 2, NULL) AS turnover"
            )
        )
    )
    summary = (
        reports["price_coverage"]
        .selectExpr(
            "portfolio_id",
            "members",
            "size(skipped_symbols) AS skipped_symbols",
            "common_dates",
        )
        .join(comparison.drop("symbols", "weights"), "portfolio_id")
        .join(turnover, "portfolio_id", "left")
    )
    return write_table(summary, f"{output}/summary")


def _parse_allocation_prefix(report: DataFrame) -> DataFrame:
    if "allocation" not in report.columns:
        return report
    allocation = report["allocation"]
    return report.withColumns(
        {
            "optimised": allocation.startswith(_OPTIMISED_MARK),
            "allocation": substr(allocation, lit(2)),
        }
    )


def _report_skipped_symbols(
    prices: DataFrame, holdings: DataFrame, output: str
) -> None:
    path = f"{output}/skipped_symbols"
    skipped = write_table(find_unpriced_symbols(prices, holdings), path)
    log.info(
        "Skipping %d held symbols without prices, listed in %s", skipped.count(), path
    )
