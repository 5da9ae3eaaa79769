"""Return and risk of every long-only mix of two or three assets, on an evenly spaced weight grid.

A pick is a row with ``symbol_x``, ``symbol_y`` and ``symbol_z`` (null for a pair). Its means and covariances are
estimated once, and the grid is generated from them within each task, so grid points are never shuffled.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillquant.operators.portfolios import ALLOCATION_KEYS
from tillquant.operators.prices import shared_months
from tillquant.operators.skew import join_salted, spread
from tillquant.sources.storage import checkpoint_dataframe

GRID_STEPS = 1_000
SYMBOLS = ("symbol_x", "symbol_y", "symbol_z")

# The return-to-risk ratio is not meaningful below this risk.
MIN_RISK = 1e-6

# Penalty per grid step when comparing ratios, so that ties within floating-point error resolve to the lowest step.
_TIE_BREAK_EPSILON = 1e-13

_MOMENTS = {
    **{f"mean_{a}": f"avg(return_{a})" for a in "xyz"},
    **{
        f"cov_{a}{b}": f"covar_samp(return_{a}, return_{b})"
        for a, b in combinations_with_replacement("xyz", 2)
    },
}


def compute_asset_moments(
    picks: DataFrame, returns: DataFrame, keys: Sequence[str], min_months: int = 2
) -> DataFrame:
    """Compute each pick's means and sample covariances over its overlapping months, requiring at least ``min_months``."""
    triples = picks.withColumns(
        {
            "is_pair": expr("symbol_z IS NULL"),
            "symbol_z": expr("coalesce(symbol_z, symbol_y)"),
        }
    )
    moments = (
        shared_months(triples, returns, "xyz")
        .groupBy(*keys, "is_pair")
        .agg(
            expr("count(return_x) AS months"),
            *(expr(f"{moment} AS {name}") for name, moment in _MOMENTS.items()),
        )
    )
    return moments.filter(col("months") >= min_months).drop("months")


def two_asset_frontier(
    picks: DataFrame, returns: DataFrame, steps: int = GRID_STEPS
) -> DataFrame:
    """Compute expected return and risk for ``steps`` mixes of each pick's first two symbols."""
    max_step = steps - 1
    moments = compute_asset_moments(
        picks.withColumn("symbol_z", lit(None).cast("string")), returns, ["pick_id"]
    )
    grid = _lines(spread(moments, "pick_id"), max_step).selectExpr(
        "*", f"{max_step} - step_x AS step_y"
    )
    return grid.selectExpr(
        "pick_id",
        "step_x",
        f"step_x / {max_step} AS weight_x",
        *_return_and_risk_exprs(max_step),
    )


def three_asset_frontier(
    picks: DataFrame, returns: DataFrame, steps: int = GRID_STEPS
) -> DataFrame:
    """Compute expected return, risk and ``tilt`` (weight of x minus weight of z) over each triple's weight simplex."""
    max_step = steps - 1
    moments = compute_asset_moments(
        picks.filter("symbol_z IS NOT NULL"), returns, ["pick_id"]
    )
    grid_lines = spread(_lines(moments, max_step), "pick_id", "step_x")
    grid = grid_lines.withColumn(
        "step_y", expr(f"explode(sequence(0, {max_step} - step_x))")
    )
    tilt_sql = f"(step_x - ({max_step} - step_x - step_y)) / {max_step} AS tilt"
    return grid.selectExpr(
        "pick_id", "step_x", "step_y", *_return_and_risk_exprs(max_step), tilt_sql
    )


def tangent_points(
    moments: DataFrame, keys: Sequence[str], steps: int = GRID_STEPS
) -> DataFrame:
    """Find the grid point with the highest ratio of expected return to risk for each row of ``compute_asset_moments``.

    The result is exact even though only a few candidates are evaluated on each grid line of constant ``step_x``. The
    best line is selected with a plain numeric aggregate, and its best point is then recomputed.
    """
    max_step = steps - 1
    grid_lines, ratios = _with_candidate_steps(
        _lines(spread(moments, *keys), max_step), max_step
    )
    best_line = grid_lines.groupBy(*keys).agg(
        *(
            expr(f"any_value({column}) AS {column}")
            for column in moments.columns
            if column not in keys
        ),
        expr(
            f"max_by(step_x, greatest({', '.join(ratios.values())}) - {_TIE_BREAK_EPSILON} * step_x) AS step_x"
        ),
    )
    candidates, ratios = _with_candidate_steps(
        best_line.filter("step_x IS NOT NULL"), max_step
    )
    ratio_structs = (
        f"named_struct('ratio', {ratio} - {_TIE_BREAK_EPSILON} * {y}, 'y', INT({y}))"
        for y, ratio in ratios.items()
    )
    return candidates.selectExpr(
        *keys,
        "step_x",
        f"greatest({', '.join(ratio_structs)}).y AS step_y",
        f"{max_step} - step_x - step_y AS step_z",
        *_return_and_risk_exprs(max_step),
        "expected_return / risk AS ratio",
    )


def top_three_tangent(
    top_assets: DataFrame, returns: DataFrame, steps: int = GRID_STEPS
) -> DataFrame:
    """Find the tangency portfolio of each allocation's top three assets. Each distinct triple is solved only once."""
    pivot_exprs = (
        expr(f"max(IF(place = {rank}, symbol, NULL)) AS {name}")
        for rank, name in enumerate(SYMBOLS, 1)
    )
    triples = checkpoint_dataframe(
        top_assets.groupBy(*ALLOCATION_KEYS)
        .agg(*pivot_exprs)
        .filter("symbol_z IS NOT NULL")
    )
    tangents = tangent_points(
        compute_asset_moments(triples.select(*SYMBOLS).distinct(), returns, SYMBOLS),
        SYMBOLS,
        steps,
    )
    mixes = join_salted(
        triples, tangents, SYMBOLS, spread_by=ALLOCATION_KEYS, how="left"
    )
    return mixes.select(
        *ALLOCATION_KEYS, *SYMBOLS, "step_x", "step_y", "step_z", "ratio"
    )


def _lines(moments: DataFrame, max_step: int) -> DataFrame:
    if max_step < 1:
        raise ValueError("A grid needs at least two steps")
    return moments.withColumn("step_x", expr(f"explode(sequence(0, {max_step}))"))


def _return_and_risk_exprs(max_step: int) -> list[str]:
    step_sql = {"x": "step_x", "y": "step_y", "z": f"({max_step} - step_x - step_y)"}
    return_sql = " + ".join(f"mean_{a} * {step_sql[a]}" for a in "xyz")
    variance_sql = " + ".join(
        f"{1 if a == b else 2} * cov_{a}{b} * {step_sql[a]} * {step_sql[b]}"
        for a, b in combinations_with_replacement("xyz", 2)
    )
    return [
        f"({return_sql}) / {max_step} AS expected_return",
        f"sqrt(greatest({variance_sql}, 0)) / {max_step} AS risk",
    ]


def _with_candidate_steps(
    grid_lines: DataFrame, max_step: int
) -> tuple[DataFrame, dict[str, str]]:
    """Add the candidate ``step_y`` values that may maximise a grid line's ratio, and return the SQL for each ratio.

    In grid-step units, a line has return ``r0 + r1 * y`` and variance ``v0 + 2 * v1 * y + v2 * y * y``. The
    return-to-risk ratio has at most one stationary point, so its maximum lies at an endpoint of the line, next to that
    point, or next to the interval where risk is below ``MIN_RISK``.
    """
    min_variance = f"{(MIN_RISK * max_step) ** 2:e}"
    coefficients = grid_lines.selectExpr(
        "*",
        f"{max_step} - step_x AS rest",
        "step_x * mean_x + rest * mean_z AS r0",
        "mean_y - mean_z AS r1",
        "step_x * (step_x * cov_xx + 2 * rest * cov_xz) + rest * (rest * cov_zz) AS v0",
        "step_x * (cov_xy - cov_xz) + rest * (cov_yz - cov_zz) AS v1",
        "cov_yy - 2 * cov_yz + cov_zz AS v2",
        "try_divide(r0 * v1 - r1 * v0, r1 * v1 - r0 * v2) AS turn",
        f"sqrt(greatest(v1 * v1 - v2 * (v0 - {min_variance}), 0)) AS reach",
    )
    candidates = {
        "line_start": "0D",
        "line_end": "DOUBLE(rest)",
        "before_turn": "rint(turn - 0.5D)",
        "after_turn": "rint(turn - 0.5D) + 1",
        "before_calm": "rint(try_divide(-v1 - reach, v2) - 0.5D)",
        "after_calm": "rint(try_divide(-v1 + reach, v2) + 0.5D)",
    }
    clamped_steps = (
        f"least(greatest({y}, IF(is_pair, rest, 0)), rest) AS {name}"
        for name, y in candidates.items()
    )
    variances = (f"v0 + {y} * (2 * v1 + {y} * v2) AS v_{y}" for y in candidates)
    ratios = {
        y: f"IF(v_{y} >= {min_variance}, (r0 + r1 * {y}) / sqrt(v_{y}), NULL)"
        for y in candidates
    }
    return (
        coefficients.selectExpr("*", *clamped_steps).selectExpr("*", *variances),
        ratios,
    )
