"""Backtest monthly portfolio rebalancing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count_if,
    expr,
    last_day,
    product,
    when,
)

from tillquant.operators.portfolios import CURRENT, portfolio_returns
from tillquant.operators.prices import BENCHMARK
from tillquant.operators.skew import join_salted

_SERIES = ("rebalanced", "current", "benchmark")


def backtest(
    solutions: DataFrame,
    holdings: DataFrame,
    returns: DataFrame,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compare optimized weights, held for the month after ``as_of``, with the current weights and the benchmark.

    A portfolio return is null if any member's return is missing. To keep the three growth series comparable, they
    compound only over months in which all three returns are non-null. Transaction costs are ignored.

    Args:
        solutions: The output of ``max_sharpe`` for the monthly problems. Like ``returns``, it is read more than once
            and should be materialized.
    """
    keys = ["portfolio_id", "month_end"]
    # Safe to broadcast: one row per calendar month.
    benchmark_returns = returns.groupBy("month_end").agg(
        F.max(when(col("symbol") == benchmark, col("monthly_return"))).alias(
            "benchmark_return"
        )
    )
    allocations = solutions.filter("status = 'ok'").withColumn(
        "month_end", last_day(add_months("as_of", 1))
    )
    positions = allocations.selectExpr(
        *keys, "inline(arrays_zip(symbols, weights)) AS (symbol, weight)"
    )
    rebalanced_returns = (
        join_salted(
            positions,
            returns,
            ["symbol", "month_end"],
            spread_by=["portfolio_id"],
            how="left",
        )
        .groupBy(*keys)
        .agg(
            expr(
                "IF(count(monthly_return) = count(*), sum(weight * monthly_return), NULL) AS rebalanced_return"
            )
        )
    )
    current_returns = portfolio_returns(
        holdings.filter(col("allocation") == CURRENT), returns
    )
    combined = (
        allocations.join(broadcast(benchmark_returns), "month_end")
        .join(rebalanced_returns, keys)
        .join(
            current_returns.selectExpr(*keys, "portfolio_return AS current_return"),
            keys,
            "left",
        )
    )

    has_all_returns = expr(
        " AND ".join(f"{name}_return IS NOT NULL" for name in _SERIES)
    )
    cumulative_window = Window.partitionBy("portfolio_id").orderBy("month_end")
    growth_factors = {
        name: when(has_all_returns, 1 + col(f"{name}_return")).otherwise(1.0)
        for name in _SERIES
    }
    return combined.select(
        *keys,
        "as_of",
        "symbols",
        "weights",
        *(f"{name}_return" for name in _SERIES),
        count_if(has_all_returns).over(cumulative_window).alias("compared_months"),
        *(
            product(factor).over(cumulative_window).alias(f"{name}_growth")
            for name, factor in growth_factors.items()
        ),
    )
