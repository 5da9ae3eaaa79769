"""DuckDB reference SQL for the return and risk queries. Expects views named after the source tables."""

MONTHLY_RETURNS = """
WITH months AS (
    SELECT symbol, last_day(trade_date) AS month_end, last(close_price ORDER BY trade_date) AS last_close,
           first(IF(open_price > 0, open_price, close_price) ORDER BY trade_date) AS opening
    FROM daily_prices WHERE close_price > 0 GROUP BY 1, 2
)
SELECT symbol, month_end, last_close,
       last_close / lag(last_close, 1, opening) OVER (PARTITION BY symbol ORDER BY month_end) - 1 AS monthly_return
FROM months
"""

_ALLOCATION_KEYS = "portfolio_id, allocation"

_BASE_CTES = f"""
WITH monthly AS MATERIALIZED (SELECT symbol, month_end, monthly_return AS r FROM ({MONTHLY_RETURNS})),
calendar AS (
    SELECT month_end, max(r) FILTER (symbol = 'BENCH') AS b, row_number() OVER (ORDER BY month_end DESC) AS age
    FROM monthly GROUP BY month_end
),
listed AS (SELECT DISTINCT portfolio_id, symbol FROM portfolio_holdings),
combined AS (
    SELECT {_ALLOCATION_KEYS}, month_end, members, count(*) AS priced_members,
           CASE WHEN count(weight * r) = members THEN sum(weight * r) END AS r
    FROM (SELECT *, count(*) OVER (PARTITION BY {_ALLOCATION_KEYS}) AS members FROM portfolio_holdings)
    JOIN monthly USING (symbol) GROUP BY {_ALLOCATION_KEYS}, month_end, members
)"""

ACTIVE_RETURNS = f"""{_BASE_CTES}
SELECT symbol, month_end, r AS monthly_return, b AS benchmark_return, r - b AS active_return
FROM monthly JOIN calendar USING (month_end)
"""

ASSET_MOMENTS = f"""{_BASE_CTES}
SELECT symbol, count(*) AS months, min(month_end) AS first_month, max(month_end) AS last_month, avg(r) AS mean_return,
       stddev_samp(r) AS sd_return
FROM monthly GROUP BY symbol
"""

PORTFOLIO_MONTHLY_RETURNS = (
    f"{_BASE_CTES} SELECT * EXCLUDE (r), r AS portfolio_return FROM combined"
)


def _trailing_aggregate_sql(
    months: int, aggregate: str, required_expr: str = "r"
) -> str:
    lookback_filter = f"FILTER (age <= {months})"
    return f"CASE WHEN count({required_expr}) {lookback_filter} = {months} THEN {aggregate} {lookback_filter} END"


def _risk_report_sql(keys: str, source_sql: str) -> str:
    return f"""(
    SELECT {keys}, {", ".join(f"{_trailing_aggregate_sql(h, 'avg(r)')} AS mean_{h}" for h in (12, 18, 24))},
           {", ".join(f"pow(1 + mean_{h}, {h}) - 1 AS return_{h}" for h in (12, 18, 24))},
           {_trailing_aggregate_sql(12, "stddev_samp(r)")} * sqrt(12) AS sigma,
           {_trailing_aggregate_sql(12, "stddev_samp(r - b)", "r - b")} * sqrt(12) AS tracking_error,
           (return_12 - 0.0001) / nullif(sigma, 0) AS sharpe,
           nullif({_trailing_aggregate_sql(12, "regr_intercept(r, b)", "r - b")}, 'NaN'::DOUBLE) AS alpha,
           nullif({_trailing_aggregate_sql(12, "regr_slope(r, b)", "r - b")}, 'NaN'::DOUBLE) AS beta,
           (return_12 - 0.0001) / nullif(beta, 0) AS treynor
    FROM {source_sql} GROUP BY {keys})"""


_ASSET_REPORT_SQL = _risk_report_sql(
    "symbol", "monthly JOIN calendar USING (month_end)"
)
ASSET_RISK_REPORT = f"{_BASE_CTES} FROM {_ASSET_REPORT_SQL}"

PORTFOLIO_RISK_REPORT = f"""{_BASE_CTES}
FROM (SELECT DISTINCT {_ALLOCATION_KEYS} FROM portfolio_holdings)
LEFT JOIN {_risk_report_sql(_ALLOCATION_KEYS, "combined JOIN calendar USING (month_end)")} USING ({_ALLOCATION_KEYS})
"""

_ALLOCATION_PIVOT_COLUMNS = ", ".join(
    f"max({metric}) FILTER (allocation = '{allocation}') AS {allocation}_{metric.removesuffix('_12')}"
    for allocation in ("current", "proposed")
    for metric in ("return_12", "sigma", "sharpe")
)
COMPARE_ALLOCATIONS = f"""
SELECT portfolio_id, {_ALLOCATION_PIVOT_COLUMNS}, proposed_sharpe - current_sharpe AS sharpe_change
FROM ({PORTFOLIO_RISK_REPORT}) GROUP BY portfolio_id
"""


def _build_rolling_risk_query(keys: str, returns_table: str) -> str:
    windowed_sql = f"""(
        SELECT *, last_day(month_end + to_months(age - 1)) AS as_of
        FROM (
            SELECT {keys}, month_end, r, b, unnest(range(1, 13))::INT AS age
            FROM {returns_table} JOIN calendar USING (month_end)
        ))"""
    return f"""{_BASE_CTES}
    SELECT {keys}, as_of AS month_end, return_12, sigma, sharpe, tracking_error, beta
    FROM {_risk_report_sql(f"{keys}, as_of", windowed_sql)} WHERE return_12 IS NOT NULL"""


ROLLING_ASSET_RISK = _build_rolling_risk_query("symbol", "monthly")
ROLLING_PORTFOLIO_RISK = _build_rolling_risk_query(_ALLOCATION_KEYS, "combined")

TOP_SHARPE_ASSETS = f"""{_BASE_CTES}
SELECT {_ALLOCATION_KEYS},
       (row_number() OVER (PARTITION BY {_ALLOCATION_KEYS} ORDER BY round(sharpe, 9) DESC, symbol))::INT AS place,
       symbol, weight, sharpe
FROM portfolio_holdings JOIN {_ASSET_REPORT_SQL} USING (symbol) WHERE weight > 0 AND sharpe IS NOT NULL QUALIFY place <= 3
"""


def _t_test_p_value_sql(t_stat: str) -> str:
    """Build a polynomial SQL expression for the two-sided Student's t-test p-value with 10 degrees of freedom."""
    x = f"(abs({t_stat}) / sqrt(10 + {t_stat} * {t_stat}))"
    return f"1 - (315 * {x} - 420 * {x} ^ 3 + 378 * {x} ^ 5 - 180 * {x} ^ 7 + 35 * {x} ^ 9) / 128"


CAPM_SUMMARY = f"""{_BASE_CTES},
points AS (FROM monthly JOIN calendar USING (month_end) WHERE age <= 12 AND symbol != 'BENCH'),
fits AS (
    SELECT symbol, covar_pop(r, b) / covar_pop(b, b) AS beta, avg(r) - beta * avg(b) AS alpha
    FROM points GROUP BY symbol HAVING count(b) = 12 AND min(b) < max(b)
),
sums AS (
    SELECT symbol, alpha, beta, sum((r - alpha - beta * b) ^ 2) AS sse, 12 * var_pop(b) AS sxx, 12 * var_pop(r) AS syy,
           sqrt(sse / 10 * avg(b * b) / sxx) AS alpha_se, sqrt(sse / 10 / sxx) AS beta_se,
           alpha / nullif(alpha_se, 0) AS alpha_t, beta / nullif(beta_se, 0) AS beta_t,
           quantile_cont(r - alpha - beta * b, [0, 0.25, 0.5, 0.75, 1]) AS q
    FROM points JOIN fits USING (symbol) GROUP BY symbol, alpha, beta
)
SELECT symbol, alpha, beta, alpha_se, beta_se, alpha_t, beta_t,
       {_t_test_p_value_sql("alpha_t")} AS alpha_p, {_t_test_p_value_sql("beta_t")} AS beta_p, sqrt(sse / 10) AS residual_se,
       1 - sse / nullif(syy, 0) AS r_squared, 1 - 1.1 * (1 - r_squared) AS adj_r_squared, beta_t ^ 2 AS f_stat,
       q[1] AS residual_min, q[2] AS residual_q1, q[3] AS residual_median, q[4] AS residual_q3, q[5] AS residual_max
FROM sums
"""

ALIGNED_RETURN_PANEL = f"""{_BASE_CTES},
months AS (
    SELECT portfolio_id, month_end FROM listed JOIN monthly USING (symbol)
    UNION SELECT portfolio_id, month_end FROM listed JOIN calendar ON b IS NOT NULL
)
SELECT portfolio_id, month_end, list(symbol ORDER BY symbol) AS symbols, list(r ORDER BY symbol) AS asset_returns,
       b AS benchmark_return
FROM months JOIN calendar USING (month_end) JOIN listed USING (portfolio_id) LEFT JOIN monthly USING (symbol, month_end)
GROUP BY portfolio_id, month_end, b
"""

ALLOCATION_CHANGES = """
WITH old AS (FROM portfolio_holdings WHERE allocation = 'current'),
new AS (FROM portfolio_holdings WHERE allocation = 'proposed')
SELECT portfolio_id, symbol, IF(old.allocation IS NULL, 0, old.weight) AS current_weight,
       IF(new.allocation IS NULL, 0, new.weight) AS proposed_weight, proposed_weight - current_weight AS weight_change,
       CASE WHEN weight_change IS NULL THEN 'unknown' WHEN weight_change = 0 THEN 'unchanged'
            WHEN current_weight = 0 THEN 'added' WHEN proposed_weight = 0 THEN 'dropped'
            WHEN weight_change > 0 THEN 'raised' ELSE 'lowered' END AS move
FROM old FULL JOIN new USING (portfolio_id, symbol)
WHERE portfolio_id IN (SELECT portfolio_id FROM old INTERSECT SELECT portfolio_id FROM new)
"""

PORTFOLIO_CORRELATIONS = f"""{_BASE_CTES},
names AS (SELECT DISTINCT {_ALLOCATION_KEYS}, unnest([symbol, 'BENCH', '(portfolio)']) AS symbol FROM portfolio_holdings),
series AS (
    SELECT {_ALLOCATION_KEYS}, symbol, month_end, IF(symbol = '(portfolio)', combined.r, monthly.r) AS r
    FROM names JOIN calendar ON age <= 12
    LEFT JOIN monthly USING (symbol, month_end) LEFT JOIN combined USING ({_ALLOCATION_KEYS}, month_end)
)
SELECT {_ALLOCATION_KEYS}, a.symbol AS series_a, b.symbol AS series_b,
       CASE WHEN count(a.r + b.r) = 12 THEN nullif(corr(a.r, b.r), 'NaN'::DOUBLE) END AS correlation
FROM series a JOIN series b USING ({_ALLOCATION_KEYS}, month_end) WHERE a.symbol < b.symbol GROUP BY 1, 2, 3, 4
"""

MONTHLY_COVARIANCES = f"""{_BASE_CTES},
pairs AS (
    SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM listed a JOIN listed b USING (portfolio_id) WHERE a.symbol <= b.symbol
)
SELECT symbol_a, symbol_b, count(a.r + b.r) AS shared_months, covar_samp(a.r, b.r) AS covariance
FROM pairs LEFT JOIN monthly a ON a.symbol = symbol_a
LEFT JOIN monthly b ON b.symbol = symbol_b AND b.month_end = a.month_end
GROUP BY 1, 2
"""

TWO_ASSET_FRONTIER = f"""{_BASE_CTES},
mixes AS (
    SELECT pick_id, x.r AS x, y.r AS y, unnest(range(1000))::INT AS step_x
    FROM frontier_picks JOIN monthly x ON x.symbol = symbol_x
    JOIN monthly y ON y.symbol = symbol_y AND y.month_end = x.month_end
)
SELECT pick_id, step_x, step_x / 999 AS weight_x, avg((step_x * x + (999 - step_x) * y) / 999) AS expected_return,
       stddev_samp((step_x * x + (999 - step_x) * y) / 999) AS risk
FROM mixes GROUP BY pick_id, step_x HAVING count(*) >= 2
"""

THREE_ASSET_FRONTIER = f"""{_BASE_CTES},
lines AS (
    SELECT pick_id, x.r AS x, y.r AS y, z.r AS z, unnest(range(1000))::INT AS step_x
    FROM frontier_picks JOIN monthly x ON x.symbol = symbol_x
    JOIN monthly y ON y.symbol = symbol_y AND y.month_end = x.month_end
    JOIN monthly z ON z.symbol = symbol_z AND z.month_end = x.month_end
),
mixes AS (
    SELECT *, (step_x * x + step_y * y + (999 - step_x - step_y) * z) / 999 AS r
    FROM (SELECT *, unnest(range(1000 - step_x))::INT AS step_y FROM lines)
)
SELECT pick_id, step_x, step_y, avg(r) AS expected_return, stddev_samp(r) AS risk,
       (2 * step_x + step_y - 999) / 999 AS tilt
FROM mixes GROUP BY pick_id, step_x, step_y HAVING count(*) >= 2
"""
