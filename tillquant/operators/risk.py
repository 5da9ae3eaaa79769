"""Return and risk metrics for assets and portfolios, computed from monthly returns.

Trailing metrics use the latest months in which any symbol has a return, so that they all cover the same period.
A metric is null if its series is missing one of those months or if it would divide by zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, try_divide, when

from tillquant.functions.statistics import (
    MONTHS_PER_YEAR,
    annualise_volatility,
    compound_return,
    two_sided_t_p_value,
)
from tillquant.functions.times import month_index
from tillquant.operators.portfolios import (
    ALLOCATION_KEYS,
    CURRENT,
    PROPOSED,
    portfolio_returns,
)
from tillquant.operators.prices import BENCHMARK, with_benchmark
from tillquant.operators.skew import top_n_per_group, join_salted


@dataclass(frozen=True)
class RiskSettings:
    """Configuration for the risk metrics.

    Attributes:
        benchmark: The benchmark symbol for tracking error, alpha and beta.
        horizons: The lookback periods, in months, for mean and compounded returns.
        months: The lookback period, in months, for all other metrics.
        risk_free: The annual risk-free rate used in the Sharpe and Treynor ratios.
    """

    benchmark: str = BENCHMARK
    horizons: Sequence[int] = (12, 18, 24)
    months: int = 12
    risk_free: float = 0.0001

    def __post_init__(self):
        if self.months < 3 or any(horizon < 1 for horizon in self.horizons):
            raise ValueError(
                "Risk needs at least three months, and a horizon at least one"
            )


# Aggregates that the metrics are derived from. The benchmark variance uses covar_samp so that a series identical to the
# benchmark goes through the same floating-point operations and has a beta of exactly 1.
_MOMENT_EXPRS = {
    "months": "count(monthly_return)",
    "paired_months": "count(monthly_return - benchmark_return)",
    "mean": "avg(monthly_return)",
    "deviation": "stddev_samp(monthly_return)",
    "active_deviation": "stddev_samp(monthly_return - benchmark_return)",
    "benchmark_mean": "avg(benchmark_return)",
    "benchmark_variance": "covar_samp(benchmark_return, benchmark_return)",
    "covariance": "covar_samp(monthly_return, benchmark_return)",
}


def trailing_calendar(
    returns: DataFrame, months: int, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return the latest months with any return, as ``age`` (0 is the newest), ``month_end`` and ``benchmark_return``.

    The result has at most ``months`` rows and carries a broadcast hint.
    """
    benchmark_col = F.max(
        when(col("symbol") == benchmark, col("monthly_return"))
    ).alias("benchmark_return")
    latest = (
        returns.groupBy("month_end")
        .agg(benchmark_col)
        .orderBy(desc("month_end"))
        .limit(months)
    )
    ordered = latest.selectExpr(
        "sort_array(collect_list(struct(month_end, benchmark_return)), false) AS months"
    )
    return broadcast(
        ordered.selectExpr("posexplode(months) AS (age, month)").select(
            "age", "month.*"
        )
    )


def risk_report(
    series: DataFrame, keys: Sequence[str], calendar: DataFrame, settings: RiskSettings
) -> DataFrame:
    """Compute all trailing metrics per key in one aggregation over ``month_end`` and ``monthly_return`` rows."""
    means = (
        f"IF(count_if(age < {h} AND monthly_return IS NOT NULL) = {h}, "
        f"avg(monthly_return) FILTER (WHERE age < {h}), NULL) AS mean_{h}"
        for h in settings.horizons
    )
    moments = (
        f"{moment} FILTER (WHERE age < {settings.months}) AS {name}"
        for name, moment in _MOMENT_EXPRS.items()
    )
    aggregated = (
        series.join(calendar, "month_end", "left")
        .groupBy(*keys)
        .agg(*map(expr, (*means, *moments)))
    )
    return aggregated.select(
        *keys,
        *(f"mean_{h}" for h in settings.horizons),
        *(
            compound_return(col(f"mean_{h}"), h).alias(f"return_{h}")
            for h in settings.horizons
        ),
        *(
            metric.alias(name)
            for name, metric in _risk_metric_columns(settings).items()
        ),
    )


def asset_risk(
    returns: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Compute per-symbol mean and compounded returns, volatility, tracking error, Sharpe, alpha, beta and Treynor."""
    return risk_report(
        returns, ["symbol"], _report_calendar(returns, settings), settings
    ).drop("annual_return")


def portfolio_risk(
    holdings: DataFrame, returns: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Compute the ``asset_risk`` metrics for every allocation, including those with no returns."""
    return _allocation_report(holdings, returns, settings).drop("annual_return")


def compare_allocations(
    holdings: DataFrame, returns: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Compare each portfolio's annual return, volatility and Sharpe ratio under its current and proposed weights."""
    report = _allocation_report(holdings, returns, replace(settings, horizons=()))
    metrics = (
        expr(
            f"max({metric}) FILTER (WHERE allocation = '{allocation}') AS {allocation}_{name}"
        )
        for allocation in (CURRENT, PROPOSED)
        for name, metric in {
            "return": "annual_return",
            "sigma": "sigma",
            "sharpe": "sharpe",
        }.items()
    )
    pivoted = report.groupBy("portfolio_id").agg(*metrics)
    return pivoted.withColumn("sharpe_change", expr("proposed_sharpe - current_sharpe"))


def top_sharpe_assets(
    holdings: DataFrame, asset_report: DataFrame, count: int = 3
) -> DataFrame:
    """Return each allocation's top ``count`` positively weighted symbols by ``sharpe`` in the asset report.

    Ratios are ranked at nine decimal places, so floating-point noise cannot reorder symbols with equal prices.
    """
    sharpe_ratios = asset_report.select("symbol", "sharpe").filter("sharpe IS NOT NULL")
    candidates = join_salted(
        holdings.filter("weight > 0"),
        sharpe_ratios,
        ["symbol"],
        spread_by=ALLOCATION_KEYS,
    )
    top_assets = top_n_per_group(
        candidates, ALLOCATION_KEYS, [F.round("sharpe", 9).desc(), "symbol"], count
    )
    return top_assets.select(*ALLOCATION_KEYS, "place", "symbol", "weight", "sharpe")


def rolling_asset_risk(
    returns: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Compute each symbol's rolling metrics for every window of ``settings.months`` consecutive monthly returns."""
    return _rolling_risk(returns, ["symbol"], returns, settings)


def rolling_portfolio_risk(
    holdings: DataFrame, returns: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Compute the ``rolling_asset_risk`` metrics for every allocation."""
    return _rolling_risk(
        allocation_series(holdings, returns), ALLOCATION_KEYS, returns, settings
    )


def capm_summary(
    returns: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Regress each symbol with complete returns on the benchmark (OLS), with test statistics and residual quartiles."""
    n = settings.months
    dof = n - 2
    fits = (
        returns.filter(col("symbol") != settings.benchmark)
        .join(trailing_calendar(returns, n, settings.benchmark), "month_end")
        .groupBy("symbol")
        .agg(
            *(expr(f"{moment} AS {name}") for name, moment in _MOMENT_EXPRS.items()),
            expr(
                "collect_list(struct(monthly_return AS y, benchmark_return AS x)) AS points"
            ),
        )
        .filter(f"paired_months = {n} AND benchmark_variance > 0")
        .withColumns(_risk_metric_columns(settings))
    )
    fit_stats = fits.selectExpr(
        "*",
        "sort_array(transform(points, point -> point.y - alpha - beta * point.x)) AS residuals",
        "aggregate(residuals, 0D, (total, residual) -> total + residual * residual) AS unexplained",
        f"sqrt(unexplained / {dof}) AS residual_se",
        f"residual_se / sqrt({n - 1} * benchmark_variance) AS beta_se",
        f"sqrt(pow(residual_se, 2) / {n} + pow(benchmark_mean * beta_se, 2)) AS alpha_se",
        "try_divide(alpha, alpha_se) AS alpha_t",
        "try_divide(beta, beta_se) AS beta_t",
        f"1 - try_divide(unexplained, {n - 1} * deviation * deviation) AS r_squared",
    )
    quartiles = {"min": 0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1}
    return fit_stats.select(
        "symbol",
        *(
            f"{term}{suffix}"
            for suffix in ("", "_se", "_t")
            for term in ("alpha", "beta")
        ),
        *(
            two_sided_t_p_value(col(f"{term}_t"), dof).alias(f"{term}_p")
            for term in ("alpha", "beta")
        ),
        "residual_se",
        "r_squared",
        expr(f"1 - (1 - r_squared) * {n - 1} / {dof} AS adj_r_squared"),
        expr("beta_t * beta_t AS f_stat"),
        *(
            _interpolate("residuals", (n - 1) * q).alias(f"residual_{name}")
            for name, q in quartiles.items()
        ),
    )


def allocation_series(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each allocation's returns, using the same ``month_end`` and ``monthly_return`` columns as for symbols."""
    return portfolio_returns(holdings, returns).selectExpr(
        *ALLOCATION_KEYS, "month_end", "portfolio_return AS monthly_return"
    )


def _report_calendar(returns: DataFrame, settings: RiskSettings) -> DataFrame:
    return trailing_calendar(
        returns, max([settings.months, *settings.horizons]), settings.benchmark
    )


def _allocation_report(
    holdings: DataFrame, returns: DataFrame, settings: RiskSettings
) -> DataFrame:
    calendar = _report_calendar(returns, settings)
    trailing_returns = allocation_series(
        holdings, returns.join(calendar, "month_end", "left_semi")
    )
    report = risk_report(trailing_returns, ALLOCATION_KEYS, calendar, settings)
    return (
        holdings.select(*ALLOCATION_KEYS)
        .distinct()
        .join(report, list(ALLOCATION_KEYS), "left")
    )


def _rolling_risk(
    series: DataFrame, keys: Sequence[str], returns: DataFrame, settings: RiskSettings
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy("month")
        .rangeBetween(1 - settings.months, Window.currentRow)
    )
    moments = (
        with_benchmark(
            series.filter("monthly_return IS NOT NULL"), returns, settings.benchmark
        )
        .withColumn("month", month_index(col("month_end")))
        .withColumns(
            {name: expr(moment).over(window) for name, moment in _MOMENT_EXPRS.items()}
        )
    )
    full_windows = moments.filter(col("months") == settings.months).withColumns(
        _risk_metric_columns(settings)
    )
    return full_windows.selectExpr(
        *keys,
        "month_end",
        f"annual_return AS return_{MONTHS_PER_YEAR}",
        "sigma",
        "sharpe",
        "tracking_error",
        "beta",
    )


def _risk_metric_columns(settings: RiskSettings) -> dict[str, Column]:
    """Build the risk metric expressions from the columns defined in ``_MOMENT_EXPRS``."""
    is_complete = col("months") == settings.months
    is_fully_paired = col("paired_months") == settings.months
    annual_return = when(is_complete, compound_return(col("mean"), MONTHS_PER_YEAR))
    excess_return = annual_return - settings.risk_free
    sigma = when(is_complete, annualise_volatility(col("deviation")))
    beta = when(is_fully_paired, expr("try_divide(covariance, benchmark_variance)"))
    return {
        "annual_return": annual_return,
        "sigma": sigma,
        "tracking_error": when(
            is_fully_paired, annualise_volatility(col("active_deviation"))
        ),
        "sharpe": try_divide(excess_return, sigma),
        "alpha": col("mean") - beta * col("benchmark_mean"),
        "beta": beta,
        "treynor": try_divide(excess_return, beta),
    }


def _interpolate(array_col: str, index: float) -> Column:
    lower, fraction = int(index), index % 1
    upper = lower + 1 if fraction else lower
    return expr(
        f"{array_col}[{lower}] + {fraction}D * ({array_col}[{upper}] - {array_col}[{lower}])"
    )
