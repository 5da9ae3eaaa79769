"""Verify the optimisers with optimality certificates: convexity bounds the gap to the true optimum."""

from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, index_by_key, run_duckdb, to_records
from tillquant.functions import mean_variance
from tillquant.jobs.portfolios import review
from tillquant.operators import alignment, optimise
from tillquant.plans import rebalancing, rebalancing_sql, returns_sql
from tillquant.sources.tables import read_table

LOW, HIGH = 0.02, 0.3


def min_weighted_cost(costs, low=LOW, high=HIGH):
    """Return the minimum weighted sum of the costs along the last axis, subject to the weight bounds."""
    num_assets = costs.shape[-1]
    weights = low + np.clip(
        1 - num_assets * low - np.arange(num_assets) * (high - low), 0, high - low
    )
    return np.sort(costs, axis=-1) @ weights


def assert_feasible_weights(weights, low=LOW, high=HIGH):
    assert np.allclose(weights.sum(axis=-1), 1, rtol=0, atol=1e-9)
    assert low - 1e-12 <= weights.min() and weights.max() <= high + 1e-12


def assert_min_variance(
    weights, targets, expected_returns, covariance, low=LOW, high=HIGH
):
    """Assert, by Lagrangian duality, that volatility is within 1e-8 of the feasible minimum for each target return."""
    assert_feasible_weights(weights, low, high)
    assert np.allclose(weights @ expected_returns, targets, rtol=0, atol=1e-9)
    gradient = weights @ covariance
    variance = np.maximum((gradient * weights).sum(axis=1), 0)

    def dual_objective(x):
        multiplier = np.sinh(x)
        return (
            min_weighted_cost(
                gradient - multiplier[:, None] * expected_returns, low, high
            )
            + multiplier * targets
        )

    left = np.full(len(targets), -10.0)
    right = np.full(len(targets), 10.0)
    for _ in range(110):
        third = (right - left) / 3
        is_increasing = dual_objective(left + third) < dual_objective(right - third)
        left = np.where(is_increasing, left + third, left)
        right = np.where(is_increasing, right, right - third)
    assert np.all(
        np.sqrt(variance) - np.sqrt(np.maximum(2 * dual_objective(left) - variance, 0))
        < 1e-8
    )
    return np.sqrt(variance)


def assert_max_sharpe(weights, expected_returns, covariance, low=LOW, high=HIGH):
    """Assert that no feasible direction improves the Sharpe ratio, which implies a global maximum if it is positive."""
    assert_feasible_weights(weights, low, high)
    portfolio_return = weights @ expected_returns
    variance = weights @ covariance @ weights
    gradient = (
        expected_returns - portfolio_return / variance * covariance @ weights
    ) / np.sqrt(variance)
    assert portfolio_return > 0 and -min_weighted_cost(-gradient, low, high) < 1e-7
    return portfolio_return / np.sqrt(variance)


def make_edge_case_returns(rng, kind, num_assets):
    returns = (
        rng.normal(size=(num_assets, 126)) * np.exp(rng.normal(-3, 1, (num_assets, 1)))
        + rng.normal(size=126) * 0.03
    )
    if "copies" in kind:
        returns[1:3] = returns[0]
    if "riskless" in kind:
        returns[-1] = 0
    if "tied" in kind:
        returns[:, -1] = np.round(returns[:, -1] * 20) / 20
    return returns


@pytest.mark.parametrize(
    "kind", ["plain", "copies", "riskless", "tied", "tied riskless copies"]
)
@pytest.mark.parametrize(
    "assets, low", [(4, LOW), (6, -0.2), (8, LOW), (8, 0.0), (22, LOW), (50, LOW)]
)
@pytest.mark.parametrize("patience", [0, 50])
def test_solutions_are_optimal_on_degenerate_problems(
    monkeypatch, kind, assets, low, patience
):
    monkeypatch.setattr(mean_variance, "_PATIENCE_PER_ASSET", patience)
    rng = np.random.default_rng(assets)
    histories = [make_edge_case_returns(rng, kind, assets) for _ in range(15)]
    expected_returns = np.array([h[:, -1] for h in histories])
    covariance = np.array([np.cov(h) for h in histories])
    targets = np.linspace(
        min_weighted_cost(expected_returns, low),
        -min_weighted_cost(-expected_returns, low),
        9,
        axis=1,
    )
    frontiers = mean_variance.min_variance_weights(
        expected_returns, covariance, targets, low, HIGH
    )
    tangency_weights = mean_variance.max_sharpe_weights(
        expected_returns, covariance, low, HIGH
    )
    for i in range(len(histories)):
        assert_min_variance(
            frontiers[i], targets[i], expected_returns[i], covariance[i], low
        )
        if targets[i, -1] > 1e-12:
            assert_max_sharpe(
                tangency_weights[i], expected_returns[i], covariance[i], low
            )


def test_max_sharpe_statuses_for_edge_cases(spark):
    identity = np.eye(4).ravel().tolist()
    hedged_loadings = [0.1, -0.11, 0.2, -0.2]
    rows = [
        (1, None, list("abcd"), [0.1, 0.1, 0.1, 0.0], identity),
        (2, None, list("abcd"), [-0.1, -0.1, -0.1, 0.2], identity),
        (3, None, list("abcd"), [0.0] * 4, [0.0] * 16),
        (4, None, None, None, None),
        (5, None, list("ab"), [0.1, 0.2], [1.0, 0.0, 0.0, 1.0]),
        (
            6,
            None,
            list("abcd"),
            [0.1, 0.2, 0.1, 0.1],
            np.outer(hedged_loadings, hedged_loadings).ravel().tolist(),
        ),
    ]
    schema = """portfolio_id long, as_of date, symbols array<string>, expected_returns array<double>,
                covariance array<double>"""
    solutions = index_by_key(
        optimise.max_sharpe(spark.createDataFrame(rows, schema)), "portfolio_id"
    )
    statuses = [solutions[row[0]]["status"] for row in rows]
    assert statuses == [
        "ok",
        "no_gain",
        "no_gain",
        "infeasible",
        "infeasible",
        "no_gain",
    ]
    assert solutions[1]["weights"] == pytest.approx([0.3, 0.3, 0.3, 0.1])


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def problems(folder):
    """Compute symbols, expected returns and covariance per portfolio and month end using DuckDB and pandas."""
    by_portfolio = defaultdict(dict)
    for portfolio_id, rows in (
        run_duckdb(folder, rebalancing_sql.COMMON_DATE_LOG_RETURNS)
        .to_pandas()
        .groupby("portfolio_id")
    ):
        panel = rows.pivot(
            index="trade_date", columns="symbol", values="log_return"
        ).sort_index()
        for as_of in {(day.year, day.month): day for day in panel.index[125:]}.values():
            window = panel.loc[:as_of].tail(126)
            by_portfolio[portfolio_id][as_of] = (
                list(panel.columns),
                window.iloc[-1].to_numpy(),
                window.cov().to_numpy(),
            )
    return dict(by_portfolio)


@pytest.fixture(scope="module")
def latest(problems):
    return {
        portfolio_id: by_date[max(by_date)]
        for portfolio_id, by_date in problems.items()
    }


def assert_frontier_points(points, targets, problem):
    symbols, expected_returns, covariance = problem
    feasible = (targets >= min_weighted_cost(expected_returns) - 1e-12) & (
        targets <= 1e-12 - min_weighted_cost(-expected_returns)
    )
    feasible &= 4 <= len(symbols) <= 50
    assert [point.get("feasible", True) for point in points] == feasible.tolist()
    assert all(
        point["risk"] is None and point["weights"] is None
        for point, ok in zip(points, feasible)
        if not ok
    )
    feasible_points = [point for point, ok in zip(points, feasible) if ok]
    if feasible_points:
        risks = assert_min_variance(
            np.array([p["weights"] for p in feasible_points]),
            targets[feasible],
            expected_returns,
            covariance,
        )
        assert [point["risk"] for point in feasible_points] == pytest.approx(risks)


def assert_max_sharpe_row(row, problem):
    symbols, expected_returns, covariance = problem
    status = (
        "infeasible"
        if not 4 <= len(symbols) <= 50
        else "ok" if min_weighted_cost(-expected_returns) < 0 else "no_gain"
    )
    assert row["status"] == status
    if status == "ok":
        assert row["symbols"] == symbols
        assert row["ratio"] == pytest.approx(
            assert_max_sharpe(np.array(row["weights"]), expected_returns, covariance)
        )
    else:
        assert (row["symbols"], row["weights"], row["ratio"]) == (None, None, None)


def test_min_variance_weights(spark, folder, latest):
    rows = index_by_key(rebalancing.min_variance_weights(spark, folder), "portfolio_id")
    assert rows.keys() == latest.keys()
    for portfolio_id, problem in latest.items():
        assert rows[portfolio_id]["symbols"] == problem[0]
        assert_frontier_points([rows[portfolio_id]], np.array([0.001]), problem)


@pytest.mark.parametrize("symmetric", [True, False])
def test_frontiers(spark, folder, latest, symmetric):
    query = (
        rebalancing.efficient_frontier if symmetric else rebalancing.feasible_frontier
    )
    rows = index_by_key(query(spark, folder), "portfolio_id", "point")
    eligible_problems = {
        key: problem
        for key, problem in latest.items()
        if symmetric or 4 <= len(problem[0]) <= 50
    }
    assert len(rows) == 100 * len(eligible_problems)
    for portfolio_id, problem in eligible_problems.items():
        expected_returns, points = problem[1], [
            rows[portfolio_id, point] for point in range(100)
        ]
        target_range = (
            (-expected_returns.max(), expected_returns.max())
            if symmetric
            else (
                min_weighted_cost(expected_returns),
                -min_weighted_cost(-expected_returns),
            )
        )
        assert [point["target_return"] for point in points] == pytest.approx(
            np.linspace(*target_range, 100)
        )
        assert_frontier_points(points, np.linspace(*target_range, 100), problem)


def test_max_sharpe_weights(spark, folder, latest):
    rows = index_by_key(rebalancing.max_sharpe_weights(spark, folder), "portfolio_id")
    assert (
        len(rows)
        == run_duckdb(
            folder, "SELECT DISTINCT portfolio_id FROM portfolio_holdings"
        ).num_rows
    )
    assert {
        portfolio_id
        for portfolio_id, row in rows.items()
        if row["status"] != "short_history"
    } == latest.keys()
    for portfolio_id, problem in latest.items():
        assert_max_sharpe_row(rows[portfolio_id], problem)


def test_month_end_rebalancing_has_no_lookahead_bias(spark, folder, problems):
    rows = index_by_key(
        rebalancing.month_end_rebalancing(spark, folder), "portfolio_id", "as_of"
    )
    assert rows.keys() == {
        (portfolio_id, as_of)
        for portfolio_id, by_date in problems.items()
        for as_of in by_date
    }
    for (portfolio_id, as_of), row in rows.items():
        assert_max_sharpe_row(row, problems[portfolio_id][as_of])


def test_backtest_compounds_only_months_common_to_all_three_series(spark, folder):
    return_rows = to_records(run_duckdb(folder, returns_sql.MONTHLY_RETURNS))
    monthly_returns = {
        (row["symbol"], row["month_end"]): row["monthly_return"] for row in return_rows
    }
    portfolio_returns = index_by_key(
        run_duckdb(folder, returns_sql.PORTFOLIO_MONTHLY_RETURNS),
        "portfolio_id",
        "allocation",
        "month_end",
    )
    month_ends = {month.year * 12 + month.month: month for _, month in monthly_returns}
    solutions = to_records(
        rebalancing.month_end_rebalancing(spark, folder).where("status = 'ok'")
    )
    holdings = {
        (
            row["portfolio_id"],
            month_ends.get(row["as_of"].year * 12 + row["as_of"].month + 1),
        ): row
        for row in solutions
    }
    rows = index_by_key(
        rebalancing.rebalancing_backtest(spark, folder), "portfolio_id", "month_end"
    )
    assert rows.keys() == {key for key in holdings if key[1]}

    compared_returns = defaultdict(list)
    for (portfolio_id, month), row in sorted(rows.items()):
        assert row["weights"] == pytest.approx(holdings[portfolio_id, month]["weights"])
        asset_returns = [
            monthly_returns.get((symbol, month)) for symbol in row["symbols"]
        ]
        expected = {
            "rebalanced": (
                None if None in asset_returns else np.dot(asset_returns, row["weights"])
            ),
            "current": portfolio_returns.get((portfolio_id, "current", month), {}).get(
                "portfolio_return"
            ),
            "benchmark": monthly_returns.get(("BENCH", month)),
        }
        compared_returns[portfolio_id] += [expected] * (None not in expected.values())
        assert row["compared_months"] == len(compared_returns[portfolio_id])
        for name, value in expected.items():
            assert row[f"{name}_return"] == pytest.approx(value)
            assert row[f"{name}_growth"] == pytest.approx(
                np.prod([1 + period[name] for period in compared_returns[portfolio_id]])
            )


def test_rebalancing_metrics_match_returned_weights(spark, folder, latest):
    comparison_df = rebalancing.rebalance_portfolios(spark, folder)
    for row in to_records(comparison_df.where("status != 'short_history'")):
        assert_max_sharpe_row(row, latest[row["portfolio_id"]])
    holdings_sql = """
        SELECT * REPLACE (replace(allocation, 'proposed', 'other') AS allocation) FROM portfolio_holdings
        UNION ALL SELECT portfolio_id, 'proposed', unnest(symbols), unnest(weights) FROM comparison"""
    holdings = run_duckdb(folder, holdings_sql, comparison=comparison_df.toArrow())
    expected = run_duckdb(
        folder, returns_sql.COMPARE_ALLOCATIONS, portfolio_holdings=holdings
    ).drop_columns("sharpe_change")
    assert_same_rows(
        comparison_df.drop("status", "symbols", "weights", "ratio").toDF(
            *expected.column_names
        ),
        expected,
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (rebalancing.rebalanced_risk_report, returns_sql.PORTFOLIO_RISK_REPORT),
        (rebalancing.rebalanced_correlations, returns_sql.PORTFOLIO_CORRELATIONS),
    ],
    ids=["risk", "correlations"],
)
def test_rebalanced_reports_use_optimised_weights(spark, odd_dir, query, sql):
    holdings_sql = "SELECT portfolio_id, 'new' AS allocation, unnest(symbols) AS symbol, unnest(weights) AS weight FROM best"
    holdings = run_duckdb(
        odd_dir,
        holdings_sql,
        best=rebalancing.max_sharpe_weights(spark, odd_dir).toArrow(),
    )
    assert_same_rows(
        query(spark, odd_dir),
        run_duckdb(odd_dir, sql, portfolio_holdings=holdings).drop_columns(
            "allocation"
        ),
    )


@pytest.fixture(scope="module")
def reviewed(spark, odd_dir, tmp_path_factory):
    """Run a review and return its holdings, summary, output directory and `portfolio_calendars` call count."""
    prices_df = read_table(spark, odd_dir, "daily_prices")
    picks_df = read_table(spark, odd_dir, "frontier_picks")
    holdings_df = read_table(spark, odd_dir, "portfolio_holdings").replace(
        "proposed", "rebalanced", "allocation"
    )
    output_dir = tmp_path_factory.mktemp("review")
    calendars_spy = mock.Mock(wraps=alignment.portfolio_calendars)
    with pytest.MonkeyPatch.context() as patch:
        for module in (alignment, optimise):
            patch.setattr(module, "portfolio_calendars", calendars_spy)
        return (
            holdings_df,
            review(prices_df, holdings_df, picks_df.limit(0), str(output_dir)),
            output_dir,
            calendars_spy.call_count,
        )


def test_review_preserves_input_allocation_on_name_collision(spark, reviewed):
    holdings_df, summary_df, output_dir, _ = reviewed
    report_df = spark.read.parquet(str(output_dir / "portfolio_risk")).select(
        "portfolio_id", "allocation", "optimised"
    )
    input_df = holdings_df.selectExpr(
        "portfolio_id", "allocation", "false AS optimised"
    ).distinct()
    optimised_df = summary_df.where("status = 'ok'").selectExpr(
        "portfolio_id", "'rebalanced'", "true"
    )
    assert_same_rows(report_df, input_df.union(optimised_df))


def test_review_builds_calendars_once(reviewed):
    *_, call_count = reviewed
    assert call_count == 1


def test_solver_udf_splits_large_batch_into_small_chunks(spark):
    def solve(expected_returns, covariance, targets):
        return mean_variance.min_variance_weights(
            expected_returns, covariance, targets, LOW, HIGH
        )

    rng = np.random.default_rng(0)
    means = [rng.normal(size=4 + i % 3) for i in range(3_000)]
    covariances = [
        np.eye(len(mean)).ravel() if i % 7 else None for i, mean in enumerate(means)
    ]
    targets = [
        np.linspace(min_weighted_cost(mean), -min_weighted_cost(-mean), 100)
        for mean in means
    ]
    batch = tuple(map(pa.array, (means, covariances, targets)))
    chunks = list(optimise._solver_udf(solve).func(iter([batch])))
    assert len(chunks) > 1 and max(chunk.nbytes for chunk in chunks) < 2.1e6
    for mean, covariance, target_returns, solution in zip(
        means, covariances, targets, pa.concat_arrays(chunks), strict=True
    ):
        assert solution["weights"].is_valid == (covariance is not None)
        if covariance is not None:
            assert np.allclose(
                solution["weights"].values.to_numpy().reshape(100, -1) @ mean,
                target_returns,
                rtol=0,
                atol=1e-9,
            )


def test_covariance_udf_splits_large_batch_into_small_chunks(spark):
    returns = np.random.default_rng(0).normal(size=(300, 50, 4))
    batch = (
        pa.array([history.ravel() for history in returns]),
        pa.array([50] * 300),
        pa.array([[3]] * 300),
    )
    chunks = list(optimise._covariance_udf(4).func(iter([batch])))
    assert len(chunks) > 1 and max(chunk.nbytes for chunk in chunks) < 2.1e6
    assert np.allclose(
        pa.concat_arrays(chunks).flatten().to_numpy(),
        np.ravel([np.cov(history) for history in returns]),
    )
