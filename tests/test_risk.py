from datetime import date

import numpy as np
import pytest

from tests.support import assert_same_rows, index_by_key, run_duckdb
from tillquant.jobs.portfolios import review
from tillquant.operators import alignment, prices, risk, skew
from tillquant.plans import rebalancing, rebalancing_sql, returns, returns_sql
from tillquant.sources.tables import SCHEMAS, read_table


def test_monthly_returns_start_from_open_price_and_span_gaps(spark):
    rows = [
        ("A", date(2024, 1, 2), 100.0, 101.0),
        ("A", date(2024, 1, 30), 1.0, 110.0),
        ("A", date(2024, 1, 31), 1.0, 0.0),
        ("A", date(2024, 2, 15), 1.0, None),
        ("A", date(2024, 3, 5), 1.0, 55.0),
        ("B", date(2024, 2, 1), None, 10.0),
        ("B", date(2024, 2, 2), 5.0, 12.0),
    ]
    monthly = prices.monthly_returns(
        spark.createDataFrame(rows * 2, SCHEMAS["daily_prices"])
    ).collect()
    expected = {
        ("A", date(2024, 1, 31)): 0.1,
        ("A", date(2024, 3, 31)): -0.5,
        ("B", date(2024, 2, 29)): 0.2,
    }
    assert {
        (row.symbol, row.month_end): row.monthly_return for row in monthly
    } == pytest.approx(expected)


def test_risk_metrics_respect_custom_settings(spark, odd_dir):
    monthly = returns.monthly_returns(spark, odd_dir)
    panel = (
        monthly.toArrow()
        .to_pandas()
        .pivot(index="month_end", columns="symbol", values="monthly_return")
    )
    asset_returns = panel["A"].tail(7).to_numpy()
    market_returns = panel["B"].tail(7).to_numpy()
    (beta, alpha), covariance = np.polyfit(market_returns, asset_returns, 1, cov=True)
    excess_return = (1 + asset_returns.mean()) ** 12 - 1 - 0.03
    sigma = asset_returns.std(ddof=1) * 12**0.5
    settings = risk.RiskSettings(benchmark="B", horizons=(3,), months=7, risk_free=0.03)
    assert index_by_key(risk.asset_risk(monthly, settings), "symbol")[
        "A"
    ] == pytest.approx(
        {
            "symbol": "A",
            "mean_3": asset_returns[-3:].mean(),
            "return_3": (1 + asset_returns[-3:].mean()) ** 3 - 1,
            "sigma": sigma,
            "tracking_error": (asset_returns - market_returns).std(ddof=1) * 12**0.5,
            "sharpe": excess_return / sigma,
            "alpha": alpha,
            "beta": beta,
            "treynor": excess_return / beta,
        }
    )
    fit = index_by_key(risk.capm_summary(monthly, settings), "symbol")["A"]
    assert [fit["beta_se"], fit["alpha_se"]] == pytest.approx(
        np.sqrt(np.diag(covariance))
    )
    assert fit["residual_q1"] == pytest.approx(
        np.quantile(asset_returns - alpha - beta * market_returns, 0.25)
    )


def test_zero_denominators_return_null(spark, odd_dir):
    assets = index_by_key(returns.asset_risk_report(spark, odd_dir), "symbol")
    assert [
        assets["FLAT"][name] for name in ("sigma", "beta", "sharpe", "treynor")
    ] == [0, 0, None, None]
    assert assets["GAPPY"]["mean_12"] is None and "EMPTY" not in assets
    fit = index_by_key(returns.capm_summary(spark, odd_dir), "symbol")["TRACKER"]
    assert [
        fit[name] for name in ("beta", "residual_se", "r_squared", "beta_t", "beta_p")
    ] == [1, 0, 1, None, None]


def test_log_return_lag_counts_only_common_dates(spark):
    closes = {
        "A": {1: 1.0, 2: 2.0, 3: 4.0, 4: 8.0, 5: 16.0},
        "B": {1: 1.0, 3: 1.0, 4: 3.0, 5: 1.0},
    }
    rows = [
        (symbol, date(1969, 12, day), None, close)
        for symbol in closes
        for day, close in closes[symbol].items()
    ]
    holdings = spark.createDataFrame(
        [(1, "A"), (1, "B"), (1, "UNKNOWN")], "portfolio_id long, symbol string"
    )
    history = alignment.HistorySettings(date(1969, 12, 1), date(1969, 12, 4), lag=2)
    actual = alignment.log_returns(
        spark.createDataFrame(rows, SCHEMAS["daily_prices"]), holdings, history
    ).collect()
    assert {
        (row.symbol, row.trade_date.day): row.log_return for row in actual
    } == pytest.approx({("A", 4): np.log(8), ("B", 4): np.log(3)})


@pytest.mark.parametrize(
    "query, sql",
    [
        (returns.portfolio_correlations, returns_sql.PORTFOLIO_CORRELATIONS),
        (returns.monthly_covariances, returns_sql.MONTHLY_COVARIANCES),
        (rebalancing.optimiser_inputs, rebalancing_sql.OPTIMISER_INPUTS),
    ],
    ids=["correlations", "covariances", "optimiser_inputs"],
)
def test_key_salting_and_matrix_tiling_preserve_results(
    spark, monkeypatch, odd_dir, query, sql
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(skew, "TILE_SIZE", 3)
    assert_same_rows(query(spark, odd_dir), run_duckdb(odd_dir, sql))


def test_review_includes_metrics_for_rebalanced_weights(spark, odd_dir, tmp_path):
    tables = (
        read_table(spark, odd_dir, name)
        for name in ("daily_prices", "portfolio_holdings", "frontier_picks")
    )
    summary = index_by_key(review(*tables, str(tmp_path)), "portfolio_id")

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    assert {row["status"] for row in summary.values()} == {
        "ok",
        "no_gain",
        "infeasible",
        "short_history",
    }
    assert all(
        (row["turnover"] is not None) == (row["status"] == "ok")
        for row in summary.values()
    )
    rebalanced = (
        read_output("portfolio_risk").where("allocation = 'rebalanced'").collect()
    )
    expected_sharpe = {
        portfolio_id: row["new_sharpe"]
        for portfolio_id, row in summary.items()
        if row["status"] == "ok"
    }
    assert {row.portfolio_id: row.sharpe for row in rebalanced} == pytest.approx(
        expected_sharpe
    )
    assert {row.symbol for row in read_output("skipped_symbols").collect()} == {
        "MISSING",
        "EMPTY",
    }
    assert read_output("new_weights").columns == ["portfolio_id", "symbol", "weight"]
    assert_same_rows(read_output("capm"), run_duckdb(odd_dir, returns_sql.CAPM_SUMMARY))
    assert_same_rows(
        read_output("two_asset_mixes"),
        run_duckdb(odd_dir, returns_sql.TWO_ASSET_FRONTIER),
    )
    original_df = read_output("correlations").where("allocation != 'rebalanced'")
    assert_same_rows(
        original_df,
        run_duckdb(
            odd_dir,
            f"SELECT *, false AS optimised FROM ({returns_sql.PORTFOLIO_CORRELATIONS})",
        ),
    )
