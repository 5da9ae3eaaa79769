"""Check the physical plan properties that queries rely on to scale to large datasets."""

import re

import pytest

from tillquant.operators.quota import Quota
from tillquant.operators.shared_quota import limit_shared
from tillquant.plans import evaluation, feeds, quotas, rebalancing, returns, shoppers
from tillquant.session import session_settings
from tillquant.sources.tables import read_table


@pytest.fixture
def plan(spark, tiny_dir, capsys):
    """Return a function that captures a query's physical plan, with auto-broadcast disabled to mimic large inputs."""

    def explain(query):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with session_settings(spark, settings):
            query(spark, tiny_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        shoppers.user_features,
        shoppers.product_features,
        shoppers.daily_referral_funnel,
        feeds.session_value_frequencies,
        evaluation.threshold_sweep,
        evaluation.approx_roc_auc,
        quotas.rate_limit_per_caller,
        quotas.boundary_burst_audit,
        returns.rolling_portfolio_risk,
        returns.three_asset_frontier,
        returns.tangent_grid_point,
        rebalancing.common_date_log_returns,
        rebalancing.optimiser_inputs,
    ],
)
def test_no_cross_join_single_partition_or_python_udf(plan, query):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan(query)
    )


def test_user_features_avoid_collecting_groups_and_shuffle_only_for_aggregations(plan):
    plan_text = plan(shoppers.user_features)
    assert not re.search(r"\bWindow\b|collect_|Expand|event_time|event_id", plan_text)
    lines = plan_text.splitlines()
    exchange_children = [
        child for line, child in zip(lines, lines[1:]) if "Exchange" in line
    ]
    assert 0 < len(exchange_children) <= 5 and all(
        "Aggregate" in line for line in exchange_children
    )


def test_date_filter_is_pushed_down_to_price_scan(plan):
    scans = [
        line
        for line in plan(rebalancing.max_sharpe_weights).splitlines()
        if "daily_prices" in line
    ]
    assert len(scans) == 2
    assert all(
        "GreaterThanOrEqual(trade_date,2016-08-22)" in scan and "open_price" not in scan
        for scan in scans
    )


def test_optimiser_uses_arrow_udfs_and_collects_only_solvable_portfolios(plan):
    plan_text = plan(rebalancing.max_sharpe_weights)
    assert (
        plan_text.count("ArrowEvalPython") == 2 and "BatchEvalPython" not in plan_text
    )
    assert "collect_list(symbol" not in plan_text


def test_quota_ranking_applies_window_group_limit_before_shuffle(plan):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial", plan(quotas.rate_limit_per_caller)
    )
    assert re.search(r"WindowGroupLimit .*, 6, Partial", plan(quotas.rate_limit_replay))


def test_large_quota_is_ranked_within_salted_partitions_first(plan):
    plan_text = plan(
        lambda spark, input_dir: limit_shared(
            read_table(spark, input_dir, "api_requests"), Quota(5_000)
        )
    )
    assert re.search(
        r"Filter \(place#\d+ <= 5001\)(\n.*){3}hashpartitioning\(second#\w+, _w0",
        plan_text,
    )


@pytest.mark.parametrize(
    "query, scans",
    [
        (quotas.rate_limit_replay, 2),
        (quotas.rate_limit_shared_quota, 2),
        (quotas.rate_limit_window_usage, 1),
    ],
)
def test_shared_limiter_scans_request_log_at_most_twice_after_initial_count(
    plan, query, scans
):
    assert plan(query).count("api_requests") == scans


def test_rule_filters_do_not_reparse_json(plan):
    assert plan(feeds.stage_counts).count("from_json") <= 2
