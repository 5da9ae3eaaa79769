from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.odd_tables import DOMAINS, make_gold_tick, make_session_event
from tests.support import assert_same_rows, index_by_key, run_duckdb, to_records
from tillquant.feeds import SESSIONS, TICKS
from tillquant.jobs.feeds import quarantine
from tillquant.operators import profiling
from tillquant.operators.ticks import quote_spread
from tillquant.operators.validation import failed_rules, session_rules, tick_rules
from tillquant.plans import feeds, shoppers
from tillquant.sources.tables import read_table


def reasons(spark, feed, rules, events):
    return [
        row[0]
        for row in spark.createDataFrame(events, feed.schema)
        .select(failed_rules(rules))
        .collect()
    ]


def test_each_session_rule_rejects_invalid_and_null_values(spark):
    invalid_values = {
        "event_time": "2024-07-18 00:00:00Z",
        "event_id": "EVT_1",
        "user_id": "guest",
        "event_type": "Search",
        "product_id": "1",
        "product_category": "Books ",
        "product_price": 1300.0,
        "quantity": 0,
        "device": "",
        "os": "ios",
        "browser": "Lynx",
        "referral_source": "podcast",
        "page_duration_sec": 601,
        "cart_total": -0.01,
        "discount_pct": 7,
    }
    cases = [*invalid_values.items(), *((column, None) for column in SESSIONS.columns)]
    events = [
        make_session_event(),
        *(make_session_event(**{column: value}) for column, value in cases),
    ]
    assert reasons(spark, SESSIONS, session_rules(DOMAINS["session"]), events) == [
        [],
        *([c] for c, _ in cases),
    ]


def test_quote_rules_use_strict_ordering_and_inclusive_spread_bounds(spark):
    cases = [
        ({"bid": 1999.7, "ask": 2000.3}, []),
        ({"bid": 1998.7, "ask": 2001.3}, []),
        ({"bid": 1998.7, "ask": 2001.31}, ["spread"]),
        ({"bid": 2000.0, "ask": 2001.0}, ["quote_order"]),
        ({"ask": None}, ["quote_order", "spread"]),
        ({"volume": 0, "currency": "EUR"}, ["volume", "currency"]),
    ]
    ticks = [make_gold_tick(**overrides) for overrides, _ in cases]
    assert reasons(spark, TICKS, tick_rules(DOMAINS["tick"]), ticks) == [
        expected for _, expected in cases
    ]


def test_quarantine_is_idempotent_and_preserves_all_rows(spark, odd_dir, tmp_path):
    events_df = read_table(spark, odd_dir, "session_events")
    for _ in range(2):
        quarantined_df = quarantine(
            events_df, session_rules(DOMAINS["session"]), str(tmp_path)
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "clean")).union(
            quarantined_df.drop("failed_rules")
        ),
        events_df,
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    keys = ("product_category", "event_type")
    sql = """SELECT product_category, event_type, count(*) AS total_events, count(DISTINCT user_id) AS approx_users,
                    count(DISTINCT product_id) AS approx_products FROM session_events GROUP BY 1, 2"""
    exact = index_by_key(run_duckdb(input_dir, sql), *keys)
    estimated = index_by_key(shoppers.approx_distinct_counts(spark, input_dir), *keys)
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        approx_counts = {
            name: pytest.approx(row[name], rel=0.05)
            for name in ("approx_users", "approx_products")
        }
        assert estimated[key] == {**row, **approx_counts}


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_heavy_hitters_match_exact_counts(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    events = to_records(
        run_duckdb(input_dir, "SELECT user_id, product_id FROM session_events")
    )
    counts = Counter(
        (field, value)
        for event in events
        for field, value in event.items()
        if value is not None
    )
    expected = {
        (*key, count, len(events))
        for key, count in counts.items()
        if count >= 0.004 * len(events)
    }
    assert (
        set(map(tuple, shoppers.approx_heavy_keys(spark, input_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("is_heavy", ["id % 200 = 0", "id < 500", "id >= 99500"])
def test_heavy_hitter_is_found_regardless_of_row_order(spark, is_heavy):
    keys_df = spark.range(100_000, numPartitions=7).selectExpr(
        f"IF({is_heavy}, -1, id) AS key"
    )
    assert list(
        map(tuple, profiling.find_heavy_hitters(keys_df, ["key"]).collect())
    ) == [("key", "-1", 500, 100_000)]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_approx_spread_quantiles_are_within_rank_error(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    keys = ("market", "trade_type")
    sql = """SELECT market, trade_type, list_sort(list(round(ask - bid, 2))) AS spreads FROM gold_ticks
             WHERE ask - bid IS NOT NULL GROUP BY 1, 2"""
    exact = index_by_key(run_duckdb(input_dir, sql), *keys)
    estimated = index_by_key(feeds.approx_spread_quantiles(spark, input_dir), *keys)
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        spreads = exact[key]["spreads"]
        assert row["ticks"] == len(spreads)
        for percentile in (50, 90, 99):
            min_rank = bisect_left(spreads, row[f"p{percentile}"]) + 1
            max_rank = bisect_right(spreads, row[f"p{percentile}"])
            tolerance = 0.001 * len(spreads) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= len(spreads) * percentile / 100
                <= max_rank + tolerance
            )


def test_quote_spread_centres_quotes_exactly_at_any_magnitude(spark):
    quotes = [
        (2000.0, 1999.99, 2000.0),
        (1.0049996, 1.0, 1.0),
        (1e22, 0.0, 2e22),
        (1e22, 2.0, 1.0),
    ]
    ticks = [
        make_gold_tick(price=price, bid=bid, ask=ask) for price, bid, ask in quotes
    ]
    centred_quotes = [
        tuple(row)[3:]
        for row in quote_spread(spark.createDataFrame(ticks, TICKS.schema)).collect()
    ]
    assert centred_quotes == [
        (2000.0, 2000.01, 0.01, True),
        (1.0, 1.0, 0.0, False),
        (0.0, 2e22, 2e22, False),
        (None,) * 4,
    ]
