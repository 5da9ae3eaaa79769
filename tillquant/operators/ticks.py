"""Quotes, spreads and daily prices from gold ticks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    percentile_approx,
    struct,
    when,
)

from tillquant.functions.rounding import exact
from tillquant.functions.times import parse_iso_timestamp, utc_date
from tillquant.operators.validation import Rules, passes_rules

QUOTE_KEYS = ("market", "trade_type")


def with_timestamp_rule(rules: Rules) -> Rules:
    """Add a ``real_time`` rule that requires ``event_time`` to parse as a valid timestamp, not just match the format."""
    return {**rules, "real_time": parse_iso_timestamp(col("event_time")).isNotNull()}


def quote_spread(ticks: DataFrame) -> DataFrame:
    """Centre each tick's spread on its price, and flag ticks whose bid or ask differs from the centred quote.

    Incomplete or crossed quotes yield nulls. Amounts that overflow the decimal type have no fractional cents to
    preserve, so they are used without conversion.
    """

    def centre_quote(price: Column, bid: Column, ask: Column) -> Column:
        half_spread = when(bid <= ask, (ask - bid) * expr("0.5BD"))
        quoted_bid = F.round(price - half_spread, 2)
        quoted_ask = F.round(price + half_spread, 2)
        quote = struct(
            quoted_bid.cast("double").alias("quoted_bid"),
            quoted_ask.cast("double").alias("quoted_ask"),
            (quoted_ask - quoted_bid).cast("double").alias("spread"),
            ((quoted_bid != bid) | (quoted_ask != ask)).alias("off_centre"),
        )
        return when(quoted_bid.isNotNull(), quote)

    price_cols = ("price", "bid", "ask")
    with_decimals = ticks.withColumns(
        {f"_{name}": exact(col(name)) for name in price_cols}
    )
    quote = coalesce(
        centre_quote(*(col(f"_{name}") for name in price_cols)),
        centre_quote(*map(col, price_cols)),
    )
    return with_decimals.withColumn("_quote", quote).select(
        "event_time", "market", "price", "_quote.*"
    )


def daily_tick_prices(ticks: DataFrame, rules: Rules) -> DataFrame:
    """Compute open, close, volume and return per market and UTC day from deduplicated valid ticks.

    Ticks with the same timestamp are ordered by price. A market's first return is measured from that day's open.
    """
    valid_ticks = (
        ticks.filter(passes_rules(rules))
        .distinct()
        .withColumn("instant", parse_iso_timestamp(col("event_time")))
    )
    daily_prices = valid_ticks.groupBy(
        "market", utc_date(col("instant")).alias("trade_date")
    ).agg(
        expr("min(struct(instant, price)).price AS open_price"),
        expr("max(struct(instant, price)).price AS close_price"),
        expr("count(instant) AS ticks"),
        expr("sum(volume) AS total_volume"),
    )
    previous_close = lag("close_price").over(
        Window.partitionBy("market").orderBy("trade_date")
    )
    daily_return = col("close_price") / coalesce(previous_close, "open_price") - 1
    return daily_prices.filter("ticks > 0").withColumn("daily_return", daily_return)


def latest_quotes(ticks: DataFrame) -> DataFrame:
    """Return the latest tick per market and trade type, breaking ties by highest partition and offset.

    Event times must be valid ISO timestamps so that they sort chronologically as strings. The result can be unioned
    with new ticks and passed back in for incremental updates.
    """
    latest_expr = "max(struct(event_time, msg_partition, msg_offset, price, bid, ask, volume)) AS newest"
    return (
        ticks.groupBy(*QUOTE_KEYS)
        .agg(expr(latest_expr))
        .select(*QUOTE_KEYS, "newest.*")
    )


def spread_quantiles(
    ticks: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate bid-ask spread percentiles per market and trade type, with rank error of at most ``1 / accuracy``."""
    spreads = ticks.filter("bid IS NOT NULL AND ask IS NOT NULL").withColumn(
        "spread", expr("round(ask - bid, 2)")
    )
    estimates = percentile_approx(
        "spread", [percentile / 100 for percentile in percentiles], accuracy
    )
    aggregated = spreads.groupBy(*QUOTE_KEYS).agg(
        expr("count(*) AS ticks"), estimates.alias("estimates")
    )
    return aggregated.selectExpr(
        *QUOTE_KEYS,
        "ticks",
        *(f"estimates[{i}] AS p{p}" for i, p in enumerate(percentiles)),
    )
