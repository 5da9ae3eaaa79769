"""DuckDB reference SQL for the feed queries, run against views named after the source tables."""

from tillquant.feeds import SESSIONS, TICKS, Feed

SESSION_COLUMNS = ", ".join(SESSIONS.columns)

# The event time as a UTC timestamp, or null if it does not round-trip to the original string.
_PARSED_EVENT_TIME = "try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ')"
EVENT_TIMESTAMP = f"(CASE WHEN strftime({_PARSED_EVENT_TIME}, '%Y-%m-%dT%H:%M:%S.%gZ') = event_time THEN {_PARSED_EVENT_TIME} END)"


def _decode_sql(table: str, feed: Feed) -> str:
    accepted_json_types = {
        "int": "'BIGINT', 'UBIGINT'",
        "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
        "boolean": "'BOOLEAN'",
    }

    def extract_field_sql(column: str, data_type: str) -> str:
        path = "'$.timestamp'" if column == "event_time" else f"'$.{column}'"
        raw_value = f"json_extract_string(doc, {path})"
        if data_type == "string":
            return f"{raw_value} AS {column}"
        return f"CASE WHEN json_type(doc, {path}) IN ({accepted_json_types[data_type]}) THEN TRY_CAST({raw_value} AS {data_type}) END AS {column}"

    fields = ", ".join(extract_field_sql(*item) for item in feed.types.items())
    return f"""
    SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_ts)) AS msg_ts, doc IS NOT NULL AS readable, {fields}
    FROM (
        SELECT *, TRY(decode(msg_value)) AS text, IF(TRY(json_type(text)) = 'OBJECT', text, NULL) AS doc FROM {table}
    )"""


CONSUME_SESSION_TOPIC = _decode_sql("session_messages", SESSIONS)
CONSUME_TICK_TOPIC = _decode_sql("tick_messages", TICKS)

STREAM_DROP_REDELIVERIES = (
    f"SELECT DISTINCT {SESSION_COLUMNS} FROM ({CONSUME_SESSION_TOPIC}) WHERE readable"
)


def _preview_sql(decoded_sql: str) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY msg_ts, msg_partition, msg_offset))::INT AS place, * EXCLUDE (readable)
    FROM ({decoded_sql}) QUALIFY place <= 10"""


FIRST_EVENTS_PREVIEW = _preview_sql(CONSUME_SESSION_TOPIC)
FIRST_TICKS_PREVIEW = _preview_sql(CONSUME_TICK_TOPIC)


def _in_domain_sql(feed_name: str, field: str) -> str:
    return f"{field}::TEXT IN (SELECT field_value FROM field_domains WHERE feed = '{feed_name}' AND field_name = '{field}')"


_SESSION_RULES = {
    "event_time": "event_time LIKE '%T%Z'",
    "event_id": "starts_with(event_id, 'evt_')",
    "user_id": "starts_with(user_id, 'user_')",
    "event_type": _in_domain_sql("session", "event_type"),
    "product_id": "starts_with(product_id, 'prod_')",
    "product_category": _in_domain_sql("session", "product_category"),
    "product_price": "product_price BETWEEN 4.99 AND 1299.99",
    "quantity": "quantity BETWEEN 1 AND 5",
    **{
        field: _in_domain_sql("session", field)
        for field in ("device", "os", "browser", "referral_source")
    },
    "page_duration_sec": "page_duration_sec BETWEEN 3 AND 600",
    "is_member": "is_member IS NOT NULL",
    "cart_total": "cart_total BETWEEN 0 AND 2499.99",
    "discount_pct": _in_domain_sql("session", "discount_pct"),
}
_TICK_RULES = {
    "event_time": "event_time LIKE '%T%Z'",
    "symbol": "symbol = 'XAU/USD'",
    "price": "price BETWEEN 1825 AND 2494",
    "quote_order": "bid < price AND price < ask",
    "spread": "round(ask - bid, 2) BETWEEN 0.6 AND 2.6",
    "volume": "volume > 0",
    "change_pct": "change_pct BETWEEN -1.85 AND 1.85",
    "market": _in_domain_sql("tick", "market"),
    "currency": "currency = 'USD'",
    "trade_type": _in_domain_sql("tick", "trade_type"),
}


def _failed_rules_sql(source: str, rules: dict[str, str]) -> str:
    failures = ", ".join(
        f"CASE WHEN {rule} THEN NULL ELSE '{name}' END" for name, rule in rules.items()
    )
    return f"SELECT *, list_filter([{failures}], lambda name: name IS NOT NULL) AS failed_rules FROM {source}"


def _rule_summary_sql(
    flagged_sql: str, rules: dict[str, str], group_expr: str = ""
) -> str:
    violation_conditions = {
        **{name: f"list_contains(failed_rules, '{name}')" for name in rules},
        "all": "len(failed_rules) > 0",
    }
    rule_queries = (
        f"SELECT {group_expr} '{name}' AS rule, count(*) AS checked, count(*) FILTER ({condition}) AS violations "
        f"FROM flagged {'GROUP BY 1' if group_expr else ''}"
        for name, condition in violation_conditions.items()
    )
    return f"""
    WITH flagged AS MATERIALIZED ({flagged_sql})
    SELECT *, violations = 0 AS passed FROM ({" UNION ALL ".join(rule_queries)})"""


FLAGGED_SESSIONS = _failed_rules_sql("session_events", _SESSION_RULES)
_FLAGGED_TICKS = _failed_rules_sql("gold_ticks", _TICK_RULES)
_FLAGGED_SESSION_TOPIC = _failed_rules_sql(f"({CONSUME_SESSION_TOPIC})", _SESSION_RULES)

SESSION_FEED_CHECK = _rule_summary_sql(FLAGGED_SESSIONS, _SESSION_RULES)
TICK_FEED_CHECK = _rule_summary_sql(_FLAGGED_TICKS, _TICK_RULES)
STREAM_SESSION_RULE_COUNTS = _rule_summary_sql(
    _FLAGGED_SESSION_TOPIC, _SESSION_RULES, "date_trunc('hour', msg_ts) AS hour_start,"
)

QUARANTINE_SESSION_EVENTS = (
    f"SELECT * FROM ({FLAGGED_SESSIONS}) WHERE len(failed_rules) > 0"
)
QUARANTINE_GOLD_TICKS = f"SELECT * FROM ({_FLAGGED_TICKS}) WHERE len(failed_rules) > 0"

_STAGE_SOURCES = {
    "consumed": "FROM flagged",
    "readable": "FROM flagged WHERE readable",
    "valid": "FROM flagged WHERE len(failed_rules) = 0",
    "deduplicated": f"SELECT DISTINCT {SESSION_COLUMNS} FROM flagged WHERE len(failed_rules) = 0",
    "features": "SELECT DISTINCT user_id FROM flagged",
}
STAGE_COUNTS = f"WITH flagged AS MATERIALIZED ({_FLAGGED_SESSION_TOPIC}) " + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS row_count, count(DISTINCT user_id) AS users,
               count(*) - count(user_id) AS null_user_rows FROM ({source_sql})"""
    for stage, source_sql in _STAGE_SOURCES.items()
)


def _frequencies_sql(table: str, *fields: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{field}' AS field_name, {field} AS field_value, count(*) AS row_count,
                   100 * count(*) / (SELECT count(*) FROM {table}) AS pct,
                   (row_number() OVER (ORDER BY count(*) DESC, {field} NULLS LAST))::INT AS place
            FROM {table} GROUP BY {field}"""
        for field in fields
    )


SESSION_VALUE_FREQUENCIES = _frequencies_sql(
    "session_events", "event_type", "product_category", "device"
)
TICK_VALUE_FREQUENCIES = _frequencies_sql("gold_ticks", "market", "trade_type")

DAILY_MIX_DRIFT = f"""
WITH dated AS (SELECT {EVENT_TIMESTAMP}::DATE AS event_date, to_json(e) AS doc FROM session_events e)
SELECT event_date, field_name, field_value,
       count(*) FILTER (json_extract_string(doc, field_name) = field_value) AS row_count,
       100 * row_count / count(*) AS observed_pct, expected_pct, observed_pct - expected_pct AS drift
FROM dated JOIN field_domains ON feed = 'session' AND event_date IS NOT NULL
GROUP BY event_date, field_name, field_value, expected_pct
"""


def _throughput_sql(decoded_sql: str, *fields: str) -> str:
    return f"""
    WITH messages AS (SELECT *, time_bucket(INTERVAL 5 SECOND, msg_ts) + INTERVAL 5 SECOND AS ends FROM ({decoded_sql}))
    SELECT strftime(ends, '%Y-%m-%dT%H:%M:%S.%gZ') AS window_end,
           count(*) OVER (PARTITION BY ends) AS messages,
           count(*) OVER (ORDER BY ends) AS running_messages,
           running_messages / ((epoch_us(ends) - epoch_us(min(msg_ts) OVER ())) / 1e6) AS running_rate,
           {", ".join(f"{field} AS latest_{field}" for field in fields)}
    FROM messages
    QUALIFY row_number() OVER (PARTITION BY ends ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1"""


SESSION_THROUGHPUT = _throughput_sql(
    CONSUME_SESSION_TOPIC, "event_type", "user_id", "product_price", "product_category"
)
TICK_THROUGHPUT = _throughput_sql(CONSUME_TICK_TOPIC, "price", "market")

TICK_QUOTE_SPREAD = """
WITH quoted AS (
    SELECT *, CASE WHEN bid <= ask THEN (ask::DECIMAL(24, 6) - bid::DECIMAL(24, 6)) * 0.5 END AS half,
           round(price::DECIMAL(24, 6) - half, 2) AS below, round(price::DECIMAL(24, 6) + half, 2) AS above
    FROM gold_ticks
)
SELECT event_time, market, price, below::DOUBLE AS quoted_bid, above::DOUBLE AS quoted_ask,
       (above - below)::DOUBLE AS spread, quoted_bid != bid OR quoted_ask != ask AS off_centre
FROM quoted
"""

TICK_DAILY_PRICES = f"""
WITH used AS (SELECT DISTINCT *, {EVENT_TIMESTAMP}::DATE AS trade_date FROM ({_FLAGGED_TICKS}) WHERE len(failed_rules) = 0),
days AS (
    SELECT market, trade_date, first(price ORDER BY event_time, price) AS open_price,
           last(price ORDER BY event_time, price) AS close_price, count(*) AS ticks, sum(volume)::BIGINT AS total_volume
    FROM used WHERE trade_date IS NOT NULL GROUP BY market, trade_date
)
SELECT *, close_price / lag(close_price, 1, open_price) OVER (PARTITION BY market ORDER BY trade_date) - 1
          AS daily_return
FROM days
"""

STREAM_LATEST_QUOTES = f"""
SELECT market, trade_type, event_time, price, bid, ask, volume
FROM ({_failed_rules_sql(f"({CONSUME_TICK_TOPIC})", _TICK_RULES)})
WHERE len(failed_rules) = 0 AND {EVENT_TIMESTAMP} IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market, trade_type ORDER BY event_time DESC, msg_partition DESC, msg_offset DESC
) = 1
"""
