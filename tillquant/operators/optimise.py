"""Mean-variance optimisation for many portfolios at once.

Spark aligns the prices and builds one small optimisation problem per portfolio and date: ``symbols`` sorted by name,
their ``expected_returns`` and their ``covariance`` matrix in row-major order. Tasks then solve the problems in Arrow
batches. The weight bounds limit the problem size: a minimum weight of 2% allows at most 50 members, and the returns of
larger portfolios are never collected. Each task yields its results in small chunks, so its memory use does not grow
with the number of problems it solves.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tillquant.functions import mean_variance
from tillquant.functions.statistics import dot
from tillquant.operators.alignment import (
    HistorySettings,
    estimation_calendars,
    log_return_arrays,
    portfolio_calendars,
)
from tillquant.session import set_default_arrow_batch_size

# Pickle the numerical routines by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(mean_variance)

_CELLS_PER_STACK = 50_000
# Results can be many times larger than their input, so chunks are sized by output values: about 2 MB per chunk.
_CELLS_PER_RUN = 250_000
_SUM_SLACK = 1e-12
# Upper bound on the residual risk of a perfect hedge due to floating-point error.
_NO_RISK = 1e-7


@dataclass(frozen=True)
class WeightBounds:
    """Minimum and maximum weight of any single member. A negative ``low`` permits short positions."""

    low: float = 0.02
    high: float = 0.3

    def __post_init__(self):
        if self.low > self.high:
            raise ValueError("The lowest weight cannot exceed the highest")

    def admit(self, member_count: Column) -> Column:
        """Return whether ``member_count`` weights within the bounds can sum to 1."""
        return (member_count * self.low <= 1 + _SUM_SLACK) & (
            member_count * self.high >= 1 - _SUM_SLACK
        )


def build_problems(
    prices: DataFrame,
    holdings: DataFrame,
    history: HistorySettings = HistorySettings(),
    bounds: WeightBounds = WeightBounds(),
    calendars: DataFrame | None = None,
) -> DataFrame:
    """Build the optimisation problem for each portfolio with enough history, as of its last common date.

    Expected returns are the log returns on that date. If the bounds are infeasible for the portfolio's member count,
    the row is kept and its problem arrays are null. Every row also has ``best_return`` (the highest return of any
    member) and ``member_symbols``, which are computed only if a downstream step uses them.

    Args:
        calendars: Precomputed result of ``portfolio_calendars``, if available.
    """
    calendars = (
        portfolio_calendars(prices, holdings, history)
        if calendars is None
        else calendars
    )
    summaries = {
        "best_return": "max(element_at(log_returns, -1))",
        "member_symbols": "sort_array(collect_list(symbol))",
    }
    return _build_month_end_problems(
        prices,
        holdings,
        estimation_calendars(calendars, history),
        history,
        bounds,
        summaries,
    )


def build_monthly_problems(
    prices: DataFrame,
    holdings: DataFrame,
    history: HistorySettings = HistorySettings(),
    bounds: WeightBounds = WeightBounds(),
) -> DataFrame:
    """Build each portfolio's problem as of its last common date in every month, without look-ahead."""
    calendars = estimation_calendars(
        portfolio_calendars(prices, holdings, history), history, latest_only=False
    )
    return _build_month_end_problems(
        prices, holdings, calendars, history, bounds, summaries={}
    )


def min_variance(
    problems: DataFrame, target: float = 0.001, bounds: WeightBounds = WeightBounds()
) -> DataFrame:
    """Add the minimum ``risk`` at exactly the target return and its ``weights``. Both are null unless ``feasible``."""
    return _solve_min_variance(problems, array(lit(float(target))), bounds).drop(
        "point"
    )


def symmetric_frontier(
    problems: DataFrame, num_points: int = 100, bounds: WeightBounds = WeightBounds()
) -> DataFrame:
    """Solve ``min_variance`` at evenly spaced targets from minus to plus the highest expected return of any member."""
    best_return = col("best_return")
    return _solve_min_variance(
        problems, _linspace(-best_return, best_return, num_points), bounds
    )


def feasible_frontier(
    problems: DataFrame, num_points: int = 100, bounds: WeightBounds = WeightBounds()
) -> DataFrame:
    """Solve ``min_variance`` at evenly spaced targets from the lowest to the highest return that the bounds allow."""
    solvable = _mask_infeasible(problems, bounds).where("covariance IS NOT NULL")
    with_return_range = solvable.withColumns(
        {
            "_lowest": _extreme_return(bounds, lowest=True),
            "_highest": _extreme_return(bounds, lowest=False),
        }
    )
    targets = _linspace(col("_lowest"), col("_highest"), num_points)
    return _solve_min_variance(with_return_range, targets, bounds).drop(
        "_lowest", "_highest", "feasible"
    )


def max_sharpe(problems: DataFrame, bounds: WeightBounds = WeightBounds()) -> DataFrame:
    """Find the ``weights`` that maximise the ``ratio`` of ``portfolio_return`` to ``risk`` for each problem.

    These columns and ``symbols`` are null unless ``status`` is ``ok``. The status is ``infeasible`` if the bounds
    cannot be met, and ``no_gain`` if there is no optimal ratio: either no weights give a positive return, or some give
    a positive return with zero risk.
    """
    low, high = bounds.low, bounds.high

    def solve(expected_returns, covariance):
        return mean_variance.max_sharpe_weights(
            expected_returns, covariance, low, high
        )[:, None]

    set_default_arrow_batch_size(problems.sparkSession)
    solution = _solver_udf(solve)("expected_returns", "covariance")
    solved = _mask_infeasible(problems, bounds).withColumn("solution", solution)
    with_metrics = solved.withColumns(
        {
            "weights": col("solution.weights"),
            "portfolio_return": dot(col("solution.weights"), col("expected_returns")),
            "risk": expr("solution.risks[0]"),
        }
    )
    status = f"""CASE WHEN covariance IS NULL THEN 'infeasible'
                      WHEN portfolio_return > 0 AND risk >= {_NO_RISK} THEN 'ok'
                      ELSE 'no_gain' END"""
    return with_metrics.withColumn("status", expr(status)).selectExpr(
        "portfolio_id",
        "as_of",
        "status",
        *(
            f"IF(status = 'ok', {name}, NULL) AS {name}"
            for name in ("symbols", "weights", "portfolio_return", "risk")
        ),
        "IF(status = 'ok', portfolio_return / risk, NULL) AS ratio",
    )


def optimise_weights(
    prices: DataFrame,
    holdings: DataFrame,
    history: HistorySettings = HistorySettings(),
    bounds: WeightBounds = WeightBounds(),
    problems: DataFrame | None = None,
) -> DataFrame:
    """Run ``max_sharpe`` for every portfolio as of its last common date, or set its status to ``short_history``.

    Args:
        problems: Precomputed result of ``build_problems``, if available.
    """
    problems = (
        build_problems(prices, holdings, history, bounds)
        if problems is None
        else problems
    )
    solved = max_sharpe(problems, bounds).drop("as_of")
    portfolios = holdings.select("portfolio_id").distinct()
    return portfolios.join(solved, "portfolio_id", "left").fillna(
        {"status": "short_history"}
    )


def _build_month_end_problems(
    prices: DataFrame,
    holdings: DataFrame,
    calendars: DataFrame,
    history: HistorySettings,
    bounds: WeightBounds,
    summaries: Mapping[str, str],
) -> DataFrame:
    """Build one problem for the last available day of each month in ``calendars`` that has enough prior history.

    Each portfolio's returns are collected once. ``ends`` holds each such day's index into them, and ``dates`` its date.
    """

    def month_end_sql(index: str) -> str:
        return f"last_day(date_from_unix_date(get(days, {index} + {history.lag})))"

    candidate_indices = (
        f"sequence({history.observations - 1}, size(days) - {history.lag + 1})"
    )
    with_month_ends = calendars.selectExpr(
        "*",
        f"filter({candidate_indices}, i -> {month_end_sql('i')} IS DISTINCT FROM {month_end_sql('i + 1')}) AS ends",
        f"transform(ends, i -> date_from_unix_date(days[i + {history.lag}])) AS dates",
    )
    is_feasible = bounds.admit(col("members"))
    assets = sort_array(
        collect_list(when(is_feasible, struct("symbol", "log_returns")))
    )
    collected = (
        log_return_arrays(prices, holdings, with_month_ends, history)
        .groupBy("portfolio_id", "members", "ends", "dates")
        .agg(
            when(is_feasible, assets).alias("assets"),
            *(expr(f"{summary} AS {name}") for name, summary in summaries.items()),
        )
    )
    set_default_arrow_batch_size(prices.sparkSession)
    matrices = _covariance_udf(history.observations)(
        expr("flatten(assets.log_returns)"), "members", "ends"
    )
    exploded = collected.withColumn("matrices", matrices).selectExpr(
        "*", "posexplode_outer(ends) AS (number, end)"
    )
    return exploded.selectExpr(
        "portfolio_id",
        "dates[number] AS as_of",
        "assets.symbol AS symbols",
        "transform(assets, asset -> asset.log_returns[end]) AS expected_returns",
        "slice(matrices, INT(number * members * members + 1), INT(members * members)) AS covariance",
        *summaries,
    )


def _mask_infeasible(problems: DataFrame, bounds: WeightBounds) -> DataFrame:
    """Set the covariance to null for problems that were built with other bounds and are infeasible under ``bounds``."""
    return problems.withColumn(
        "covariance", when(bounds.admit(F.size("expected_returns")), col("covariance"))
    )


def _solve_min_variance(
    problems: DataFrame, targets: Column, bounds: WeightBounds
) -> DataFrame:
    low, high = bounds.low, bounds.high

    def solve(expected_returns, covariance, target_returns):
        return mean_variance.min_variance_weights(
            expected_returns, covariance, target_returns, low, high
        )

    set_default_arrow_batch_size(problems.sparkSession)
    frontier_points = (
        _mask_infeasible(problems, bounds)
        .withColumn("targets", targets)
        .withColumn(
            "solution", _solver_udf(solve)("expected_returns", "covariance", "targets")
        )
        .selectExpr("*", "posexplode_outer(targets) AS (point, target_return)")
        .withColumn("risk", expr("nanvl(solution.risks[point], NULL)"))
    )
    weights_sql = "slice(solution.weights, point * size(expected_returns) + 1, size(expected_returns))"
    return frontier_points.selectExpr(
        *problems.columns,
        "point",
        "target_return",
        "risk IS NOT NULL AS feasible",
        "risk",
        f"IF(risk IS NOT NULL, {weights_sql}, NULL) AS weights",
    )


def _linspace(start: Column, stop: Column, num_points: int) -> Column:
    if num_points < 2:
        raise ValueError("A frontier needs at least two points")
    return transform(
        expr(f"sequence(0, {num_points - 1})"),
        lambda i: start + (stop - start) * i / (num_points - 1),
    )


def _extreme_return(bounds: WeightBounds, lowest: bool) -> Column:
    """Compute the lowest or highest feasible return by greedily allocating the weight left after the lower bounds."""
    sorted_returns = sort_array("expected_returns", asc=lowest)
    remaining = 1 - F.size("expected_returns") * bounds.low
    headroom = bounds.high - bounds.low
    extra_weights = transform(
        sorted_returns,
        lambda _, i: greatest(least(remaining - i * headroom, lit(headroom)), lit(0.0)),
    )
    return dot(
        sorted_returns, transform(extra_weights, lambda weight: weight + bounds.low)
    )


def _covariance_udf(observations: int) -> Callable[..., Column]:
    """Build a UDF that maps a portfolio's returns, concatenated by member, to one covariance matrix per window end."""

    def compute_matrices(flat_returns, member_count, window_ends):
        if flat_returns is None:
            return None
        return mean_variance.rolling_covariances(
            flat_returns.reshape(member_count, -1), window_ends, observations
        ).ravel()

    @arrow_udf("array<double>")
    def estimate_covariances(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            returns, member_counts, ends = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            for indices in mean_variance.chunk_indices_by_size(
                member_counts**2 * list(map(len, ends)), _CELLS_PER_RUN
            ):
                covariances = list(
                    map(
                        compute_matrices,
                        returns[indices],
                        member_counts[indices],
                        ends[indices],
                    )
                )
                yield pa.array(covariances, pa.list_(pa.float64()), from_pandas=True)

    return estimate_covariances


def _solver_udf(solve: Callable[..., np.ndarray]) -> Callable[..., Column]:
    """Build a UDF that runs ``solve`` on stacked same-size problems, giving one portfolio per problem or per target."""

    def solve_chunk(sizes: np.ndarray, columns: list[np.ndarray]) -> pa.Array:
        weights = [None] * len(sizes)
        risks = [None] * len(sizes)
        for size in np.unique(sizes[sizes > 0]):
            same_size_indices = np.flatnonzero(sizes == size)
            stack_size = max(1, _CELLS_PER_STACK // size**2)
            for indices in np.split(
                same_size_indices, range(stack_size, len(same_size_indices), stack_size)
            ):
                expected_returns, flat_covariance, *targets = (
                    np.stack(column[indices]) for column in columns
                )
                covariance = flat_covariance.reshape(-1, size, size)
                solutions = solve(expected_returns, covariance, *targets)
                for index, solution, risk in zip(
                    indices, solutions, mean_variance.risks(solutions, covariance)
                ):
                    weights[index], risks[index] = solution.ravel(), risk
        fields = [
            pa.array(values, pa.list_(pa.float64()), from_pandas=True)
            for values in (weights, risks)
        ]
        return pa.StructArray.from_arrays(fields, ["weights", "risks"])

    @arrow_udf("weights array<double>, risks array<double>")
    def solve_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = [column.to_numpy(zero_copy_only=False) for column in batch]
            sizes = np.array(
                [
                    0 if matrix is None else len(means)
                    for means, matrix in zip(*columns[:2])
                ]
            )
            target_counts = batch[2].value_lengths().to_numpy() if len(batch) > 2 else 1
            for indices in mean_variance.chunk_indices_by_size(
                (sizes + 1) * target_counts, _CELLS_PER_RUN
            ):
                yield solve_chunk(
                    sizes[indices], [column[indices] for column in columns]
                )

    return solve_batches
