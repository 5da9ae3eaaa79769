"""Align each portfolio's assets on their common trading dates and compute multi-day log returns.

Joining holdings to daily prices would shuffle one row per portfolio, symbol and day. Instead, each symbol's trading
days are encoded as bitmasks and intersected per portfolio with a bitwise aggregate, and its closing prices are packed
into a single array. Both are bounded by the length of the date range.

A portfolio's members are its symbols with a positive close in the range. All other symbols are skipped.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_date

from tillquant.functions.statistics import mean_centre, dot
from tillquant.operators.portfolios import distinct_portfolio_symbols
from tillquant.operators.prices import pack_series, find_unpriced_symbols
from tillquant.operators.skew import join_salted, matrix_cells, spread
from tillquant.sources.storage import checkpoint_dataframe

# Log return of a packed series from the common date at index ``earlier`` to ``day``.
_LOG_RETURN = "ln(series[day - start] / series[days[earlier] - start])"


@dataclass(frozen=True)
class HistorySettings:
    """Settings for the price history used to optimize weights.

    Attributes:
        start: The first date of the range.
        end: The last date of the range.
        lag: The number of common dates that a log return spans. Successive returns overlap.
        observations: The number of most recent returns used to estimate covariance.
    """

    start: date = date(2016, 8, 22)
    end: date = date(2024, 7, 13)
    lag: int = 25
    observations: int = 126

    def __post_init__(self):
        if self.start > self.end or self.lag < 1 or self.observations < 2:
            raise ValueError(
                "A history needs a start before its end, a positive lag and at least two observations"
            )

    @property
    def dates_needed(self) -> int:
        return self.lag + self.observations


def filter_valid_prices(
    prices: DataFrame, history: HistorySettings = HistorySettings()
) -> DataFrame:
    """Return the rows in the date range that have a positive close."""
    return prices.filter(col("trade_date").between(history.start, history.end)).filter(
        "close_price > 0"
    )


def portfolio_calendars(
    prices: DataFrame, holdings: DataFrame, history: HistorySettings = HistorySettings()
) -> DataFrame:
    """Return the trading calendar of each portfolio that has ``members``.

    ``any_dates`` and ``common_dates`` count the dates on which any member and all members traded, respectively.
    ``days`` lists the common dates in ascending order, as days since the Unix epoch.
    """
    mask_words = (
        filter_valid_prices(prices, history)
        .selectExpr("symbol", "unix_date(trade_date) AS day")
        .groupBy("symbol", expr("day - pmod(day, 64) AS first_day"))
        .agg(expr("bit_or(shiftleft(1L, pmod(day, 64))) AS bits"))
    )
    # Append an empty sentinel word with a null day to every mask, so that the highest word count is the member count.
    sentinel_sql = "struct(INT(NULL) AS first_day, 0L AS bits)"
    masks = mask_words.groupBy("symbol").agg(
        expr(
            f"array_append(collect_list(struct(first_day, bits)), {sentinel_sql}) AS mask"
        )
    )
    portfolio_words = (
        join_salted(
            distinct_portfolio_symbols(holdings),
            masks,
            ["symbol"],
            spread_by=["portfolio_id"],
            sized_like=holdings,
        )
        .selectExpr("portfolio_id", "inline(mask)")
        .groupBy("portfolio_id", "first_day")
        .agg(
            expr("count(*) AS sharers"),
            expr("bit_and(bits) AS all_bits"),
            expr("bit_or(bits) AS any_bits"),
        )
    )
    by_portfolio = spread(portfolio_words, "portfolio_id").groupBy("portfolio_id")
    portfolios = by_portfolio.agg(
        expr("max(sharers) AS members"),
        expr("sum(bit_count(any_bits)) AS any_dates"),
        expr("sort_array(collect_list(struct(first_day, sharers, all_bits))) AS words"),
    )
    common_words_sql = (
        "filter(words, word -> word.sharers = members AND word.all_bits != 0)"
    )
    days_sql = "filter(sequence(word.first_day, word.first_day + 63), (day, bit) -> getbit(word.all_bits, bit) = 1)"
    return portfolios.selectExpr(
        "portfolio_id",
        "members",
        "any_dates",
        f"aggregate({common_words_sql}, 0L, (total, word) -> total + bit_count(word.all_bits)) AS common_dates",
        f"flatten(transform({common_words_sql}, word -> {days_sql})) AS days",
    )


def estimation_calendars(
    calendars: DataFrame,
    history: HistorySettings = HistorySettings(),
    latest_only: bool = True,
) -> DataFrame:
    """Return ``members`` and ``days`` for calendars with enough history, by default only the latest days required."""
    min_dates = history.dates_needed
    days_sql = (
        f"slice(days, -{min_dates}, {min_dates}) AS days" if latest_only else "days"
    )
    return calendars.filter(f"common_dates >= {min_dates}").selectExpr(
        "portfolio_id", "members", days_sql
    )


def price_coverage(
    prices: DataFrame,
    holdings: DataFrame,
    history: HistorySettings = HistorySettings(),
    calendars: DataFrame | None = None,
) -> DataFrame:
    """Report each portfolio's skipped symbols, date counts before and after alignment, and whether enough dates remain.

    Args:
        calendars: The output of ``portfolio_calendars``, if already materialized.
    """
    calendars = (
        portfolio_calendars(prices, holdings, history)
        if calendars is None
        else calendars
    )
    unpriced = find_unpriced_symbols(
        filter_valid_prices(prices, history), holdings
    ).withColumn("skipped", col("symbol"))
    skipped_symbols = (
        join_salted(
            holdings, unpriced, ["symbol"], spread_by=["portfolio_id"], how="left"
        )
        .groupBy("portfolio_id")
        .agg(expr("sort_array(collect_set(skipped)) AS skipped_symbols"))
    )
    calendar_stats = calendars.selectExpr(
        "portfolio_id",
        "members",
        "any_dates",
        "common_dates",
        "array_max(days) AS last_day",
    )
    return skipped_symbols.join(calendar_stats, "portfolio_id", "left").selectExpr(
        "portfolio_id",
        "zeroifnull(members) AS members",
        "skipped_symbols",
        "zeroifnull(any_dates) AS any_dates",
        "zeroifnull(common_dates) AS common_dates",
        "date_from_unix_date(last_day) AS last_common_date",
        f"zeroifnull(common_dates) >= {history.dates_needed} AS enough_history",
    )


def log_returns(
    prices: DataFrame, holdings: DataFrame, history: HistorySettings = HistorySettings()
) -> DataFrame:
    """Return one log return per portfolio, member and common date, skipping the first ``history.lag`` common dates."""
    members = _join_member_closes(
        prices, holdings, portfolio_calendars(prices, holdings, history), history
    )
    member_days = members.selectExpr(
        "*", f"posexplode(slice(days, {history.lag + 1}, size(days))) AS (earlier, day)"
    )
    return member_days.selectExpr(
        "portfolio_id",
        "symbol",
        "date_from_unix_date(day) AS trade_date",
        f"{_LOG_RETURN} AS log_return",
    )


def log_return_arrays(
    prices: DataFrame,
    holdings: DataFrame,
    calendars: DataFrame,
    history: HistorySettings,
) -> DataFrame:
    """Expand ``calendars`` to one row per member, adding its ``symbol`` and its ``log_returns`` over those days."""
    return _join_member_closes(prices, holdings, calendars, history).selectExpr(
        *calendars.columns,
        "symbol",
        f"transform(slice(days, {history.lag + 1}, size(days)), (day, earlier) -> {_LOG_RETURN}) AS log_returns",
    )


def return_estimates(
    prices: DataFrame, holdings: DataFrame, history: HistorySettings = HistorySettings()
) -> DataFrame:
    """Return each portfolio's covariance matrix in long format, with the expected return of ``symbol_a``.

    The expected return is the most recent log return. Portfolios with insufficient history are excluded.
    """
    calendars = estimation_calendars(
        portfolio_calendars(prices, holdings, history), history
    )
    members = log_return_arrays(prices, holdings, calendars, history).select(
        "portfolio_id",
        expr("date_from_unix_date(element_at(days, -1)) AS as_of"),
        "symbol",
        expr("element_at(log_returns, -1) AS latest"),
        mean_centre(col("log_returns")).alias("swings"),
    )
    cells = matrix_cells(
        checkpoint_dataframe(members), ["portfolio_id", "as_of"], "symbol"
    )
    upper_triangle = cells.withColumn(
        "covariance", dot(col("swings_a"), col("swings_b")) / (history.observations - 1)
    )
    full_matrix = upper_triangle.withColumn(
        "mirrored",
        expr("explode(IF(symbol_a = symbol_b, array(false), array(false, true)))"),
    )
    return full_matrix.selectExpr(
        "portfolio_id",
        "IF(mirrored, symbol_b, symbol_a) AS symbol_a",
        "IF(mirrored, symbol_a, symbol_b) AS symbol_b",
        "as_of",
        "IF(mirrored, latest_b, latest_a) AS expected_return",
        "covariance",
    )


def _join_member_closes(
    prices: DataFrame,
    holdings: DataFrame,
    calendars: DataFrame,
    history: HistorySettings,
) -> DataFrame:
    """Return one row per member, with its portfolio's calendar and its packed closing prices."""
    closes = pack_series(
        filter_valid_prices(prices, history), unix_date("trade_date"), "close_price"
    )
    portfolio_symbols = distinct_portfolio_symbols(holdings)
    with_calendars = join_salted(
        portfolio_symbols,
        calendars,
        ["portfolio_id"],
        spread_by=["symbol"],
        sized_like=holdings,
    )
    return join_salted(
        with_calendars,
        closes,
        ["symbol"],
        spread_by=["portfolio_id"],
        sized_like=holdings,
        costly=True,
    )
