"""DuckDB reference SQL for the portfolio optimiser inputs. Expects views named after the source tables."""

_DATE_RANGE_FILTER = "trade_date BETWEEN DATE '2016-08-22' AND DATE '2024-07-13'"

LOAD_HELD_PRICES = f"""
SELECT DISTINCT symbol, trade_date, open_price, close_price FROM daily_prices
WHERE {_DATE_RANGE_FILTER} AND symbol IN (SELECT symbol FROM portfolio_holdings)
"""

_BASE_CTES = f"""
WITH closes AS (
    SELECT DISTINCT symbol, trade_date, close_price FROM daily_prices WHERE {_DATE_RANGE_FILTER} AND close_price > 0
),
listed AS (
    SELECT DISTINCT portfolio_id, symbol, symbol IN (SELECT symbol FROM closes) AS priced FROM portfolio_holdings
),
sizes AS (
    SELECT portfolio_id, count(*) FILTER (priced) AS members,
           coalesce(list(symbol ORDER BY symbol) FILTER (NOT priced), []) AS skipped_symbols
    FROM listed GROUP BY portfolio_id
),
held AS (
    SELECT portfolio_id, symbol, trade_date, close_price,
           count(*) OVER (PARTITION BY portfolio_id, trade_date) = members AS common
    FROM listed JOIN closes USING (symbol) JOIN sizes USING (portfolio_id)
)"""

PRICE_COVERAGE_CHECK = f"""{_BASE_CTES}
SELECT portfolio_id, members, skipped_symbols, count(DISTINCT trade_date) AS any_dates,
       count(DISTINCT trade_date) FILTER (common) AS common_dates, max(trade_date) FILTER (common) AS last_common_date,
       common_dates >= 151 AS enough_history
FROM sizes LEFT JOIN held USING (portfolio_id) GROUP BY portfolio_id, members, skipped_symbols
"""

COMMON_DATE_LOG_RETURNS = f"""{_BASE_CTES}
SELECT portfolio_id, symbol, trade_date,
       ln(close_price / lag(close_price, 25) OVER (PARTITION BY portfolio_id, symbol ORDER BY trade_date)) AS log_return
FROM held WHERE common QUALIFY log_return IS NOT NULL
"""

OPTIMISER_INPUTS = f"""
WITH latest AS (
    FROM ({COMMON_DATE_LOG_RETURNS})
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, symbol ORDER BY trade_date DESC) <= 126
)
SELECT portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b, max(trade_date) AS as_of,
       arg_max(a.log_return, trade_date) AS expected_return, covar_samp(a.log_return, b.log_return) AS covariance
FROM latest a JOIN latest b USING (portfolio_id, trade_date) GROUP BY 1, 2, 3 HAVING count(*) = 126
"""
