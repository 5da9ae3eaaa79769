"""Check the grid searches against a brute-force search, since they skip most grid points."""

import numpy as np
import pytest

from tests.support import index_by_key, run_duckdb, to_records
from tillquant.operators import mixes
from tillquant.plans import returns, returns_sql
from tillquant.sources.tables import SCHEMAS

LAST_GRID_STEP = 999


@pytest.fixture(scope="module")
def grid():
    x, x_plus_y = np.triu_indices(LAST_GRID_STEP + 1)
    return (
        np.stack([x, x_plus_y - x, LAST_GRID_STEP - x_plus_y], axis=1) / LAST_GRID_STEP
    )


def load_return_panel(input_dir):
    monthly_pdf = run_duckdb(input_dir, returns_sql.MONTHLY_RETURNS).to_pandas()
    return monthly_pdf.pivot(
        index="month_end", columns="symbol", values="monthly_return"
    )


def sharpe_ratios(weights, aligned_returns):
    volatility = np.sqrt(
        np.maximum(((weights @ np.cov(aligned_returns.T)) * weights).sum(axis=1), 0)
    )
    return np.where(
        volatility >= 1e-6,
        weights @ aligned_returns.mean(axis=0) / np.maximum(volatility, 1e-6),
        -np.inf,
    )


def assert_tangency_portfolio(row, pick, panel, grid, min_months):
    x, y, z = (pick[name] for name in mixes.SYMBOLS)
    aligned_returns = panel.reindex(columns=[x, y, z or y]).dropna().to_numpy()
    max_sharpe = (
        sharpe_ratios(grid if z else grid[grid[:, 2] == 0], aligned_returns).max()
        if len(aligned_returns) >= min_months
        else -np.inf
    )
    if max_sharpe == -np.inf:
        assert row is None or row["ratio"] is None
        return
    steps = np.array([[row["step_x"], row["step_y"], row["step_z"]]])
    assert (
        steps.min() >= 0 and steps.sum() == LAST_GRID_STEP and (z or row["step_z"] == 0)
    )
    assert [
        row["ratio"],
        sharpe_ratios(steps / LAST_GRID_STEP, aligned_returns)[0],
    ] == pytest.approx([max_sharpe, max_sharpe], rel=1e-7, abs=1e-9), pick


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_tangent_grid_point_matches_brute_force(spark, request, grid, tables):
    input_dir = request.getfixturevalue(tables)
    actual = index_by_key(returns.tangent_grid_point(spark, input_dir), "pick_id")
    panel = load_return_panel(input_dir)
    for pick in to_records(run_duckdb(input_dir, "FROM frontier_picks")):
        assert_tangency_portfolio(
            actual.get(pick["pick_id"]), pick, panel, grid, min_months=12
        )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_top_three_tangent_matches_brute_force(spark, request, grid, tables):
    input_dir = request.getfixturevalue(tables)
    sql = f"""SELECT portfolio_id, allocation, list(symbol ORDER BY place) AS symbols
              FROM ({returns_sql.TOP_SHARPE_ASSETS}) GROUP BY 1, 2 HAVING count(*) = 3"""
    top_assets = index_by_key(run_duckdb(input_dir, sql), "portfolio_id", "allocation")
    panel = load_return_panel(input_dir)
    actual = index_by_key(
        returns.top_three_tangent(spark, input_dir), "portfolio_id", "allocation"
    )
    assert actual.keys() == top_assets.keys()
    for key, row in actual.items():
        assert [row[name] for name in mixes.SYMBOLS] == top_assets[key]["symbols"]
        assert_tangency_portfolio(row, row, panel, grid, min_months=2)


def test_tangent_points_with_hedged_risk_free_negative_return_and_duplicate_assets(
    spark, odd_dir, grid
):
    panel = load_return_panel(odd_dir)[
        ["A", "B", "FLAT", "DOWN0", "DOWN1", "DOWN2"]
    ].copy()
    panel["CALM"] = 0.002 + panel["A"] * 1e-4
    panel["HEDGE"] = 0.003 - panel["A"] * 2e-4
    panel["STEADY"] = 0.004
    monthly_df = spark.createDataFrame(
        panel.melt(value_name="monthly_return", ignore_index=False).reset_index()
    )
    cases = [
        "A A A",
        "A B B",
        "FLAT FLAT FLAT",
        "DOWN0 DOWN1 DOWN2",
        "FLAT DOWN0 FLAT",
        "STEADY CALM B",
    ]
    cases += ["B CALM HEDGE", "CALM HEDGE B", "B HEDGE STEADY", "CALM HEDGE", "A A"]
    rows = [
        (pick_id, *(symbols.split() + [None])[:3])
        for pick_id, symbols in enumerate(cases)
    ]
    picks_df = spark.createDataFrame(rows, SCHEMAS["frontier_picks"])
    actual = index_by_key(
        mixes.tangent_points(
            mixes.compute_asset_moments(picks_df, monthly_df, ["pick_id"]), ["pick_id"]
        ),
        "pick_id",
    )
    for pick in to_records(picks_df):
        assert_tangency_portfolio(
            actual.get(pick["pick_id"]), pick, panel, grid, min_months=2
        )
    assert cases.index("FLAT FLAT FLAT") not in actual
    assert [
        actual[cases.index("A A A")][step] for step in ("step_x", "step_y", "step_z")
    ] == [0, 0, LAST_GRID_STEP]
