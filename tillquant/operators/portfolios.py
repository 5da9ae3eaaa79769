"""Portfolio returns and allocations.

Holdings have one row per ``portfolio_id``, ``allocation`` and ``symbol``, with a ``weight``. A few funds appear in most
portfolios, so joins on the symbol are salted to mitigate skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillquant.operators.prices import BENCHMARK
from tillquant.operators.skew import join_salted

ALLOCATION_KEYS = ("portfolio_id", "allocation")
CURRENT, PROPOSED = "current", "proposed"


def distinct_portfolio_symbols(holdings: DataFrame) -> DataFrame:
    """Return each portfolio's distinct symbols across all its allocations, regardless of weight."""
    return holdings.select("portfolio_id", "symbol").distinct()


def portfolio_returns(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each allocation's return for every month in which any member has one, using the weights as given.

    The return is null unless all members, including those with weight 0, have both a weight and a return.
    """
    member_counts = holdings.groupBy(*ALLOCATION_KEYS).agg(expr("count(*) AS members"))
    monthly_totals = (
        _explode_member_returns(holdings, returns, ALLOCATION_KEYS)
        .groupBy(*ALLOCATION_KEYS, "month_end")
        .agg(
            expr("count(*) AS priced_members"),
            expr("count(weight) AS weighted_members"),
            expr("sum(weight * monthly_return) AS total"),
        )
    )
    return monthly_totals.join(member_counts, list(ALLOCATION_KEYS)).selectExpr(
        *ALLOCATION_KEYS,
        "month_end",
        "members",
        "priced_members",
        "IF(weighted_members = members, total, NULL) AS portfolio_return",
    )


def return_panel(
    holdings: DataFrame, returns: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Build one row per portfolio and month with its symbols' returns and the benchmark's. Missing returns stay null.

    A month is included if the benchmark or any of the symbols has a return for it.
    """
    held_symbols = distinct_portfolio_symbols(holdings)
    symbol_lists = held_symbols.groupBy("portfolio_id").agg(
        expr("sort_array(collect_list(symbol)) AS symbols")
    )
    benchmarks = holdings.select(
        "portfolio_id", lit(benchmark).alias("symbol")
    ).distinct()
    all_symbols = held_symbols.withColumn("listed", lit(True)).union(
        benchmarks.withColumn("listed", lit(False))
    )
    monthly_returns = (
        _explode_member_returns(all_symbols, returns, ["portfolio_id"])
        .groupBy("portfolio_id", "month_end")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(symbol, monthly_return)) FILTER (WHERE listed)) AS known"
            ),
            expr("max(monthly_return) FILTER (WHERE NOT listed) AS benchmark_return"),
        )
    )
    null_map_sql = "map_from_arrays(symbols, array_repeat(DOUBLE(NULL), size(symbols)))"
    entries_sql = f"sort_array(map_entries(map_zip_with({null_map_sql}, known, (symbol, gap, value) -> value)))"
    return monthly_returns.join(symbol_lists, "portfolio_id").selectExpr(
        "portfolio_id",
        "month_end",
        "symbols",
        f"{entries_sql}.value AS asset_returns",
        "benchmark_return",
    )


def allocation_changes(holdings: DataFrame) -> DataFrame:
    """Compare each symbol's current and proposed weight and classify the change. An absent symbol has weight 0.

    Portfolios missing either allocation are excluded.
    """
    allocations = (CURRENT, PROPOSED)
    holdings = holdings.filter(col("allocation").isin(*allocations))
    weights = holdings.groupBy("portfolio_id", "symbol").agg(
        *(
            expr(
                f"IF(any(allocation = '{name}'), max(weight) FILTER (WHERE allocation = '{name}'), 0D)"
            ).alias(f"{name}_weight")
            for name in allocations
        )
    )
    has_both = expr(
        f"any(allocation = '{CURRENT}') AND any(allocation = '{PROPOSED}') AS has_both"
    )
    comparable_ids = (
        holdings.groupBy("portfolio_id")
        .agg(has_both)
        .filter("has_both")
        .select("portfolio_id")
    )
    return join_salted(
        weights,
        comparable_ids,
        ["portfolio_id"],
        spread_by=["symbol"],
        sized_like=holdings,
    ).selectExpr(
        "*",
        "proposed_weight - current_weight AS weight_change",
        """CASE WHEN current_weight IS NULL OR proposed_weight IS NULL THEN 'unknown'
                WHEN current_weight = proposed_weight THEN 'unchanged'
                WHEN current_weight = 0 THEN 'added'
                WHEN proposed_weight = 0 THEN 'dropped'
                WHEN proposed_weight > current_weight THEN 'raised'
                ELSE 'lowered' END AS move""",
    )


def _explode_member_returns(
    members: DataFrame, returns: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per member and month in which its symbol has a return, partitioned for aggregation by ``keys``.

    Return histories are shuffled as arrays and exploded only after each key's members are co-located, so most of the
    aggregation needs no further shuffle. The rebalance hint co-locates them and splits keys too large for one task.
    """
    histories = returns.groupBy("symbol").agg(
        expr("collect_list(struct(month_end, monthly_return)) AS history")
    )
    joined = join_salted(members, histories, ["symbol"], spread_by=keys)
    return joined.hint("rebalance", *keys).selectExpr(
        *members.columns, "inline(history)"
    )
