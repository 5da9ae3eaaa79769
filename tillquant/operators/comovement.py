"""Correlation and covariance matrices of monthly returns.

A full matrix grows quadratically with the number of symbols, so only pairs held in the same portfolio are computed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit, sqrt, when

from tillquant.functions.statistics import mean_centre, dot
from tillquant.operators.portfolios import ALLOCATION_KEYS, distinct_portfolio_symbols
from tillquant.operators.prices import shared_months
from tillquant.operators.risk import RiskSettings, allocation_series, trailing_calendar
from tillquant.operators.skew import join_salted, matrix_cells
from tillquant.sources.storage import checkpoint_dataframe

PORTFOLIO_SERIES = "(portfolio)"


def portfolio_correlations(
    holdings: DataFrame, returns: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Compute trailing Pearson correlations among each allocation's symbols, the benchmark and the allocation itself.

    Each pair appears once, ordered by name. The correlation is null if either series is missing a month or is constant.
    """
    calendar = trailing_calendar(returns, settings.months, settings.benchmark)
    recent_returns = returns.join(calendar, "month_end", "left_semi")
    allocations = holdings.select(*ALLOCATION_KEYS).distinct()
    symbols = (
        holdings.select(*ALLOCATION_KEYS, "symbol")
        .filter(~col("symbol").isin(settings.benchmark, PORTFOLIO_SERIES))
        .union(allocations.withColumn("symbol", lit(settings.benchmark)))
    )
    assets = join_salted(
        symbols,
        _center_series(recent_returns, ["symbol"], settings.months),
        ["symbol"],
        ALLOCATION_KEYS,
        "left",
    )
    centered = _center_series(
        allocation_series(holdings, recent_returns), ALLOCATION_KEYS, settings.months
    )
    portfolios = allocations.join(centered, list(ALLOCATION_KEYS), "left").withColumn(
        "symbol", lit(PORTFOLIO_SERIES)
    )
    series = checkpoint_dataframe(
        assets.unionByName(portfolios).withColumnRenamed("symbol", "series")
    )

    cosine = dot(col("swings_a"), col("swings_b")) / expr("length_a * length_b")
    correlation = when(
        expr("length_a * length_b > 0"), greatest(least(cosine, lit(1.0)), lit(-1.0))
    )
    pairs = matrix_cells(series, ALLOCATION_KEYS, "series").filter(
        "series_a < series_b"
    )
    return pairs.select(
        *ALLOCATION_KEYS, "series_a", "series_b", correlation.alias("correlation")
    )


def holding_covariances(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute the sample covariance over all overlapping months for each distinct pair of symbols held together."""
    portfolio_pairs = matrix_cells(
        distinct_portfolio_symbols(holdings), ["portfolio_id"], "symbol"
    )
    distinct_pairs = checkpoint_dataframe(
        portfolio_pairs.select("symbol_a", "symbol_b").distinct()
    )
    return (
        shared_months(distinct_pairs, returns, "ab")
        .groupBy("symbol_a", "symbol_b")
        .agg(
            expr("count(return_a) AS shared_months"),
            expr("covar_samp(return_a, return_b) AS covariance"),
        )
    )


def _center_series(series: DataFrame, keys: Sequence[str], months: int) -> DataFrame:
    """Return the mean-centered monthly return vector and its L2 norm for each complete, non-constant series."""
    collected = series.groupBy(*keys).agg(
        expr(
            "sort_array(collect_list(struct(month_end, monthly_return))).monthly_return AS returns"
        ),
        expr(
            f"count(monthly_return) = {months} AND min(monthly_return) < max(monthly_return) AS usable"
        ),
    )
    centered = collected.filter("usable").select(
        *keys, mean_centre(col("returns")).alias("swings")
    )
    return centered.withColumn("length", sqrt(dot(col("swings"), col("swings"))))
