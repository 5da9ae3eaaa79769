"""Vectorised NumPy routines that the weight optimisers run on executors, over batches of small, equal-sized problems.

With bounded weights that sum to 1, the minimum-variance portfolio is piecewise linear in the target return (Markowitz,
"The optimization of a quadratic function subject to linear constraints", 1956). The corner portfolios are computed once
per problem; the weights for any target return, and for the maximum Sharpe ratio, then follow in closed form.

Arrays are indexed by problem on the first axis and by asset on the last.
"""

import numpy as np

# Ridge term, relative to the mean variance. Makes the solution unique when assets are risk-free or duplicated.
_RIDGE = 1e-10
_NOISE = 1e-13
_TARGET_SLACK = 1e-10
# Iterations per asset after which a path is assumed to be cycling among bounds that it hits simultaneously.
_PATIENCE_PER_ASSET = 50


def chunk_indices_by_size(sizes: np.ndarray, limit: int) -> list[np.ndarray]:
    """Split row indices into contiguous chunks whose sizes, excluding the first row, sum to less than ``limit``."""
    return np.split(
        np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    )


def rolling_covariances(
    returns: np.ndarray, end_indices: np.ndarray, window_size: int
) -> np.ndarray:
    """Return sample covariances of the rows of ``returns`` over the ``window_size`` columns ending at each index."""
    windows = np.lib.stride_tricks.sliding_window_view(returns, window_size, axis=1)[
        :, end_indices - window_size + 1
    ].swapaxes(0, 1)
    deviations = windows - windows.mean(axis=2, keepdims=True)
    return deviations @ deviations.swapaxes(1, 2) / (window_size - 1)


def risks(weights: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """Return the volatility (standard deviation) of each portfolio in each problem."""
    return np.sqrt(np.maximum(_bilinear_form(weights, covariance, weights), 0))


def min_variance_weights(
    expected_returns: np.ndarray,
    covariance: np.ndarray,
    target_returns: np.ndarray,
    low: float,
    high: float,
) -> np.ndarray:
    """Return the minimum-variance weights for each of a problem's target returns, or NaN for an infeasible target."""
    lower_branch, upper_branch = _corner_portfolios(
        expected_returns, covariance, low, high, directions=(-1, 1)
    )
    corners = np.concatenate([lower_branch[:, ::-1], upper_branch], axis=1)
    corner_returns = np.maximum.accumulate(
        np.einsum("pca,pa->pc", corners, expected_returns), axis=1
    )
    upper_idx = np.clip(
        (corner_returns[:, None, :] < target_returns[:, :, None]).sum(axis=2),
        1,
        corners.shape[1] - 1,
    )
    problem_idx = np.arange(len(corners))[:, None]
    start_return = corner_returns[problem_idx, upper_idx - 1]
    step_return = np.diff(corner_returns, axis=1)[problem_idx, upper_idx - 1]
    fraction = _clipped_ratio(target_returns - start_return, step_return)[..., None]
    weights = (
        corners[problem_idx, upper_idx - 1] * (1 - fraction)
        + corners[problem_idx, upper_idx] * fraction
    )
    min_return = _min_feasible_return(expected_returns, low, high)
    max_return = -_min_feasible_return(-expected_returns, low, high)
    is_feasible = (target_returns >= min_return[:, None] - _TARGET_SLACK) & (
        target_returns <= max_return[:, None] + _TARGET_SLACK
    )
    return np.where(is_feasible[..., None], weights, np.nan)


def max_sharpe_weights(
    expected_returns: np.ndarray, covariance: np.ndarray, low: float, high: float
) -> np.ndarray:
    """Return each problem's maximum Sharpe ratio (return over risk) weights, assuming a positive ratio is feasible.

    A positive return with zero volatility is treated as an infinite ratio.
    """
    (corners,) = _corner_portfolios(
        expected_returns, covariance, low, high, directions=(1,)
    )
    start = corners[:, :-1]
    step = np.diff(corners, axis=1)
    start_return, step_return = (
        np.einsum("pca,pa->pc", weights, expected_returns) for weights in (start, step)
    )
    cross_term = _bilinear_form(start, covariance, step)
    optimal_fraction = _clipped_ratio(
        start_return * cross_term
        - step_return * _bilinear_form(start, covariance, start),
        step_return * cross_term
        - start_return * _bilinear_form(step, covariance, step),
    )
    candidates = np.concatenate(
        [corners, start + optimal_fraction[..., None] * step], axis=1
    )
    volatility = risks(candidates, covariance)
    candidate_returns = np.einsum("pca,pa->pc", candidates, expected_returns)
    sharpe = np.divide(
        candidate_returns,
        volatility,
        out=np.where(candidate_returns > _TARGET_SLACK, np.inf, -np.inf),
        where=volatility != 0,
    )
    return candidates[np.arange(len(candidates)), sharpe.argmax(axis=1)]


def _min_feasible_return(expected_returns, low, high):
    """Compute the lowest feasible return: start all weights at ``low``, then fill the lowest-return assets first."""
    num_assets = expected_returns.shape[1]
    return np.sort(expected_returns) @ (
        low
        + np.clip(
            1 - num_assets * low - np.arange(num_assets) * (high - low), 0, high - low
        )
    )


def _corner_portfolios(expected_returns, covariance, low, high, directions):
    """Return the corner portfolios from the minimum-variance one towards the lowest (-1) or highest (1) return."""
    num_assets = expected_returns.shape[1]
    mean_variance = np.trace(covariance, axis1=1, axis2=2)[:, None, None] / num_assets
    hessian = covariance / np.where(
        mean_variance > 0, mean_variance, 1
    ) + _RIDGE * np.eye(num_assets)
    return_scale = np.abs(expected_returns).max(axis=1, keepdims=True)
    scaled_returns = expected_returns / np.where(return_scale > 0, return_scale, 1)

    # Equal weights are optimal when the linear term cancels their marginal risk. Shrink it to 0 for minimum variance.
    equal_weights = np.full(expected_returns.shape, 1 / num_assets)
    marginal_risk = np.einsum("pab,pb->pa", hessian, equal_weights)
    path, active_set = _trace_critical_line(
        hessian,
        equal_weights,
        np.zeros(equal_weights.shape),
        marginal_risk,
        -marginal_risk,
        1.0,
        low,
        high,
    )
    return [
        _trace_critical_line(
            hessian,
            path[:, -1],
            active_set,
            np.zeros(equal_weights.shape),
            sign * scaled_returns,
            np.inf,
            low,
            high,
        )[0]
        for sign in directions
    ]


def _trace_critical_line(
    hessian, weights, active_set, linear_term, linear_rate, max_step, low, high
):
    """Trace the minimiser of ``w'Hw / 2 - linear_term'w`` as the linear term changes by ``linear_rate`` per unit step.

    ``active_set`` is -1 or 1 for a weight fixed at its lower or upper bound, and 0 for a free one. The weights move
    linearly until a free weight hits a bound or an active bound's Lagrange multiplier reaches zero. Returns the weights
    at each such breakpoint, and the final ``active_set``.

    Every path is traced to completion. To prevent cycling, each time the iteration count doubles past the threshold,
    a tiny random perturbation breaks ties and the tolerance grows, so slower approaches to a bound count as round-off.
    """
    weights = weights.copy()
    active_set = active_set.copy()
    linear_term = linear_term.copy()
    remaining_step = np.full(len(weights), max_step)
    pending_idx = np.arange(len(weights))
    path = [weights.copy()]
    cycle_threshold = _PATIENCE_PER_ASSET * weights.shape[1]
    tolerance = _NOISE
    while pending_idx.size:
        if len(path) > cycle_threshold:
            cycle_threshold = 2 * len(path)
            tolerance = 2 * tolerance
            linear_term[pending_idx] += (
                active_set[pending_idx]
                * tolerance
                * np.random.default_rng(cycle_threshold).random(weights.shape[1])
            )
        batch_hessian = hessian[pending_idx]
        batch_weights = weights[pending_idx]
        bound_sign = active_set[pending_idx]
        is_free = bound_sign == 0
        rows = np.arange(len(pending_idx))
        # The weights have a fixed sum, so only differences between assets matter. Use the first free asset as reference.
        ref_idx = rows[:, None], is_free.argmax(axis=1)[:, None]
        relative_rate = linear_rate[pending_idx] - linear_rate[pending_idx][ref_idx]
        direction = _solve_free_weights(batch_hessian, is_free, relative_rate)
        gradient = (
            np.einsum("pab,pb->pa", batch_hessian, batch_weights)
            - linear_term[pending_idx]
        )
        gradient_rate = (
            np.einsum("pab,pb->pa", batch_hessian, direction) - relative_rate
        )

        slack = np.where(
            is_free,
            np.where(direction > 0, high - batch_weights, batch_weights - low),
            bound_sign * (gradient[ref_idx] - gradient),
        )
        approach_rate = np.where(
            is_free,
            np.abs(direction),
            bound_sign * (gradient_rate - gradient_rate[ref_idx]),
        )
        is_approaching = approach_rate > tolerance * (
            1 + np.abs(direction).max(axis=1, keepdims=True)
        )
        step_limits = np.divide(
            np.maximum(slack, 0),
            approach_rate,
            out=np.full_like(approach_rate, np.inf),
            where=is_approaching,
        )
        blocking_asset = step_limits.argmin(axis=1)
        hits_breakpoint = (
            step_limits[rows, blocking_asset] < remaining_step[pending_idx]
        )
        step_size = np.nan_to_num(
            np.minimum(step_limits[rows, blocking_asset], remaining_step[pending_idx]),
            posinf=0,
        )

        weights[pending_idx] = np.clip(
            batch_weights + step_size[:, None] * direction, low, high
        )
        linear_term[pending_idx] += step_size[:, None] * relative_rate
        remaining_step[pending_idx] -= step_size
        path.append(weights.copy())
        pending_idx = pending_idx[hits_breakpoint]
        active_set[pending_idx, blocking_asset[hits_breakpoint]] = np.sign(
            direction[rows, blocking_asset]
        )[hits_breakpoint]
    return np.stack(path, axis=1), active_set


def _solve_free_weights(hessian, is_free, linear_rate):
    """Solve the KKT system for the free weights' rate of change, holding their sum and all other weights fixed."""
    num_problems, num_assets = is_free.shape
    kkt_matrix = np.zeros((num_problems, num_assets + 1, num_assets + 1))
    kkt_matrix[:, :num_assets, :num_assets] = np.where(
        is_free[:, :, None] & is_free[:, None, :], hessian, np.eye(num_assets)
    )
    kkt_matrix[:, :num_assets, num_assets] = kkt_matrix[:, num_assets, :num_assets] = (
        is_free
    )
    rhs = np.pad(linear_rate * is_free, ((0, 0), (0, 1)))
    return np.linalg.solve(kkt_matrix, rhs[..., None])[:, :num_assets, 0] * is_free


def _bilinear_form(left, matrix, right):
    return ((left @ matrix) * right).sum(axis=-1)


def _clipped_ratio(numerator, denominator):
    return np.clip(
        np.divide(
            numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
        ),
        0,
        1,
    )
