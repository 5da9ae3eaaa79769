"""DuckDB SQL for the expected results of the shopper queries. Views have the same names as the source tables."""

from tillquant.plans.feeds_sql import (
    CONSUME_SESSION_TOPIC,
    FLAGGED_SESSIONS,
    EVENT_TIMESTAMP,
    SESSION_COLUMNS,
)


def _event_counts_sql(event_types: str) -> str:
    return ", ".join(
        f"count(*) FILTER (event_type = '{event_type}') AS {event_type}_count"
        for event_type in event_types.split()
    )


def _rounded_mean_sql(column: str) -> str:
    scaled_sum = f"sum(({column}::DECIMAL(24, 6) * 1000000)::HUGEINT)"
    return f"sign({scaled_sum}) * ((abs({scaled_sum}) + 5000 * count({column})) // (10000 * count({column}))) / 100"


def _rounded_ratio_sql(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} = 0 THEN 0 ELSE ((20000 * {numerator} + {denominator}) // (2 * {denominator})) / 10000 END"


def _mode_sql(key: str, column: str, alias: str) -> str:
    return f"""(
        SELECT {key}, {column} AS {alias} FROM activity GROUP BY {key}, {column}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {column} NULLS LAST) = 1
    )"""


_CART_RATIO = (
    f"{_rounded_ratio_sql('add_to_cart_count', 'total_events')} AS add_to_cart_ratio"
)
_FUNNEL_RATIOS = f"{_CART_RATIO}, {_rounded_ratio_sql('add_to_cart_count', 'search_count')} AS search_to_cart_ratio"


def _build_user_features_query(events_query: str) -> str:
    return f"""
    WITH activity AS ({events_query})
    SELECT * FROM (
        SELECT user_id, count(*) AS total_events,
               {_event_counts_sql("page_view search product_click add_to_cart remove_from_cart purchase")},
               {_event_counts_sql("apply_coupon write_review")},
               count(DISTINCT product_id) AS unique_products, count(DISTINCT product_category) AS unique_categories,
               {_rounded_mean_sql("product_price")} AS avg_product_price,
               round(max(product_price)::DECIMAL(24, 6), 2)::DOUBLE AS max_product_price,
               {_rounded_mean_sql("page_duration_sec")} AS avg_page_duration_sec,
               sum(page_duration_sec)::BIGINT AS total_page_duration_sec,
               {_rounded_mean_sql("quantity")} AS avg_quantity,
               round(max(cart_total)::DECIMAL(24, 6), 2)::DOUBLE AS max_cart_total,
               {_rounded_mean_sql("cart_total")} AS avg_cart_total,
               (count(*) FILTER (discount_pct > 0) > 0)::INT AS has_discount, max(discount_pct) AS max_discount_pct,
               (sum(is_member::INT) / count(*) >= 0.5)::INT AS is_member,
               {_FUNNEL_RATIOS}, (purchase_count > 0)::INT AS did_purchase
        FROM activity GROUP BY user_id
    )
    LEFT JOIN {_mode_sql("user_id", "device", "primary_device")} USING (user_id)
    LEFT JOIN {_mode_sql("user_id", "browser", "primary_browser")} USING (user_id)
    LEFT JOIN {_mode_sql("user_id", "referral_source", "primary_referral")} USING (user_id)
    LEFT JOIN {_mode_sql("user_id", "os", "primary_os")} USING (user_id)"""


USER_FEATURES = _build_user_features_query("FROM session_events")
FEATURE_CSV_RELOAD = USER_FEATURES
TOPIC_FEATURE_EXPORT = _build_user_features_query(CONSUME_SESSION_TOPIC)
CLEAN_USER_FEATURES = _build_user_features_query(
    f"SELECT DISTINCT * FROM ({FLAGGED_SESSIONS}) WHERE len(failed_rules) = 0"
)
STREAM_FEATURE_UPSERT = _build_user_features_query(
    f"SELECT {SESSION_COLUMNS} FROM session_events UNION ALL SELECT {SESSION_COLUMNS} FROM ({CONSUME_SESSION_TOPIC})"
)

PRODUCT_FEATURES = f"""
WITH activity AS (FROM session_events)
SELECT * FROM (
    SELECT product_id, count(*) AS total_events, {_event_counts_sql("search add_to_cart purchase")},
           count(DISTINCT user_id) AS unique_users, {_rounded_mean_sql("product_price")} AS avg_product_price, {_FUNNEL_RATIOS}
    FROM activity GROUP BY product_id
)
JOIN {_mode_sql("product_id", "referral_source", "primary_referral")} USING (product_id)
"""

DAILY_REFERRAL_FUNNEL = f"""
SELECT {EVENT_TIMESTAMP}::DATE AS event_date, referral_source, count(*) AS total_events,
       {_event_counts_sql("search add_to_cart purchase")}, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers, {_FUNNEL_RATIOS}
FROM session_events GROUP BY 1, 2
"""

SHOP_VISITS = f"""
WITH timed AS (
    SELECT *, {EVENT_TIMESTAMP} AS instant FROM session_events WHERE user_id IS NOT NULL AND {EVENT_TIMESTAMP} IS NOT NULL
), paused AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY user_id ORDER BY instant) AS pause FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY instant) AS visit_number
    FROM paused
)
SELECT user_id, visit_number, min(instant) AS visit_start, max(instant) AS visit_end, count(*) AS total_events,
       {_event_counts_sql("search add_to_cart purchase")}, count(DISTINCT product_id) AS unique_products,
       add_to_cart_count > 0 AND purchase_count = 0 AS abandoned_cart
FROM numbered GROUP BY user_id, visit_number
"""

STREAM_HOURLY_FUNNEL = f"""
SELECT date_trunc('hour', {EVENT_TIMESTAMP}) AS hour_start, product_category, count(*) AS total_events,
       {_event_counts_sql("page_view search add_to_cart purchase")}, {_CART_RATIO}
FROM ({CONSUME_SESSION_TOPIC}) WHERE {EVENT_TIMESTAMP} IS NOT NULL GROUP BY 1, 2
"""
