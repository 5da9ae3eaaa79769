"""Convert daily prices to monthly returns, and pack them into per-symbol arrays for joins with portfolios.

Prices have ``symbol``, ``trade_date``, ``open_price`` and ``close_price``; rows with the same symbol and date are
duplicates. After deduplication a symbol has at most one row per day, so its history safely fits in a window or array.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    lag,
    sort_array,
    struct,
)

from tillquant.functions.times import month_index
from tillquant.operators.skew import join_salted

BENCHMARK = "BENCH"


def load_prices(
    prices: DataFrame, symbols: DataFrame, start: date, end: date
) -> DataFrame:
    """Filter prices to the given symbols and inclusive date range, deduplicated by symbol and date."""
    in_range = prices.filter(col("trade_date").between(start, end)).dropDuplicates(
        ["symbol", "trade_date"]
    )
    return in_range.join(symbols.select("symbol").distinct(), "symbol")


def find_unpriced_symbols(prices: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the distinct requested symbols that have no rows in ``prices``."""
    priced_symbols = prices.select("symbol").distinct()
    return (
        symbols.select("symbol").distinct().join(priced_symbols, "symbol", "left_anti")
    )


def monthly_returns(prices: DataFrame) -> DataFrame:
    """Compute the simple return for each symbol and calendar month with a positive close, keyed by ``month_end``.

    The base price is the last close of the previous available month, so a return spans any missing months. A symbol's
    first return uses its first open instead, or its first close if that open is null or not positive.
    """
    monthly = (
        prices.filter("close_price > 0")
        .groupBy("symbol", F.expr("last_day(trade_date) AS month_end"))
        .agg(
            F.expr("max_by(close_price, trade_date) AS last_close"),
            F.expr(
                "min_by(IF(open_price > 0, open_price, close_price), trade_date) AS first_price"
            ),
        )
    )
    base = coalesce(
        lag("last_close").over(Window.partitionBy("symbol").orderBy("month_end")),
        "first_price",
    )
    return monthly.select(
        "symbol",
        "month_end",
        "last_close",
        (col("last_close") / base - 1).alias("monthly_return"),
    )


def with_benchmark(
    series: DataFrame, returns: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Add ``benchmark_return`` by joining on ``month_end``. The broadcast side has only one row per calendar month."""
    lookup = returns.filter(col("symbol") == benchmark).selectExpr(
        "month_end", "monthly_return AS benchmark_return"
    )
    return series.join(broadcast(lookup), "month_end", "left").select(
        *series.columns, "benchmark_return"
    )


def active_returns(returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Pair each monthly return with that month's benchmark return and add the difference as ``active_return``."""
    paired = with_benchmark(
        returns.select("symbol", "month_end", "monthly_return"), returns, benchmark
    )
    return paired.withColumn(
        "active_return", F.expr("monthly_return - benchmark_return")
    )


def asset_moments(returns: DataFrame) -> DataFrame:
    """Compute each symbol's month count and range, mean return and sample standard deviation (not annualised)."""
    return returns.groupBy("symbol").agg(
        F.expr("count(*) AS months"),
        F.expr("min(month_end) AS first_month"),
        F.expr("max(month_end) AS last_month"),
        F.expr("avg(monthly_return) AS mean_return"),
        F.expr("stddev_samp(monthly_return) AS sd_return"),
    )


def pack_series(df: DataFrame, position: Column, value_col: str) -> DataFrame:
    """Pack each symbol's values into a dense array, with the value at an integer position in ``series[position - start]``.

    Gaps are filled with nulls and duplicates are removed. A single join then attaches a symbol's whole history, and
    looking up a date is an array access instead of another join.
    """
    point = struct(position.alias("position"), col(value_col).alias("value"))
    points = df.groupBy("symbol").agg(sort_array(collect_set(point)).alias("points"))
    padding = "array_repeat(DOUBLE(NULL), zeroifnull(point.position - get(points, i - 1).position - 1))"
    return points.selectExpr(
        "symbol",
        "points[0].position AS start",
        f"flatten(transform(points, (point, i) -> concat({padding}, array(point.value)))) AS series",
    )


def shared_months(df: DataFrame, returns: DataFrame, suffixes: str) -> DataFrame:
    """Explode each row into one row per month in which all of its symbols have a return.

    For each letter in ``suffixes``, ``df`` must have a ``symbol_<letter>`` column and gains ``return_<letter>``. A row
    whose symbols have no month in common is kept once, with null returns.
    """
    packed = pack_series(returns, month_index(col("month_end")), "monthly_return")
    joined = df
    for suffix in suffixes:
        history = packed.toDF(*(f"{column}_{suffix}" for column in packed.columns))
        joined = join_salted(
            joined,
            history,
            [f"symbol_{suffix}"],
            df.columns,
            "left",
            df,
            costly=suffix == suffixes[-1],
        )
    return_exprs = {
        suffix: f"get(series_{suffix}, month - start_{suffix})" for suffix in suffixes
    }
    month_range = f"sequence(start_{suffixes[0]}, start_{suffixes[0]} + size(series_{suffixes[0]}) - 1)"
    all_present = " AND ".join(f"{expr} IS NOT NULL" for expr in return_exprs.values())
    exploded = joined.withColumn(
        "month", F.expr(f"explode_outer(filter({month_range}, month -> {all_present}))")
    )
    return exploded.selectExpr(
        *df.columns,
        *(f"{expr} AS return_{suffix}" for suffix, expr in return_exprs.items()),
    )
