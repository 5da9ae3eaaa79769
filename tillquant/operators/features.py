"""Behavioural features from shop events: per user, per product, per day and referral source, and per hour.

Every feature is derived from counts, sums and maxima that are partially aggregated before the shuffle. Values are never
collected into a set or list per key, so a user with a large share of the events needs no more memory than any other.
The aggregates are also mergeable, which lets the streaming job update the user table incrementally.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_sum, when, zeroifnull

from tillquant.feeds import EXPECTED_SHOP_VALUES
from tillquant.functions.evaluation import with_column_evaluated_once
from tillquant.functions.rounding import (
    money_mean,
    money_partial_aggregates,
    rounded_ratio,
)
from tillquant.functions.times import (
    SECONDS_PER_HOUR,
    parse_iso_timestamp,
    utc_date,
    window_start,
)
from tillquant.operators.value_counts import (
    FrequentValues,
    ValueCounter,
    summarise_rare_values,
)

# Event types that get their own count column, in column order.
EVENT_TYPES = (
    "page_view",
    "search",
    "product_click",
    "add_to_cart",
    "remove_from_cart",
    "purchase",
    "apply_coupon",
    "write_review",
)
FUNNEL_STEPS = ("search", "add_to_cart", "purchase")

# Maps each event field to the feature column that holds the user's most frequent value.
PRIMARY_FEATURES = {
    "device": "primary_device",
    "browser": "primary_browser",
    "referral_source": "primary_referral",
    "os": "primary_os",
}

LABEL = "did_purchase"

# Column names and types of the user feature table, in order.
USER_FEATURE_TYPES = {
    "user_id": "string",
    "total_events": "bigint",
    **{f"{event_type}_count": "bigint" for event_type in EVENT_TYPES},
    "unique_products": "bigint",
    "unique_categories": "bigint",
    "avg_product_price": "double",
    "max_product_price": "double",
    "avg_page_duration_sec": "double",
    "total_page_duration_sec": "bigint",
    "avg_quantity": "double",
    "max_cart_total": "double",
    "avg_cart_total": "double",
    "has_discount": "int",
    "max_discount_pct": "int",
    "is_member": "int",
    "add_to_cart_ratio": "double",
    "search_to_cart_ratio": "double",
    LABEL: "int",
    **{name: "string" for name in PRIMARY_FEATURES.values()},
}
USER_FEATURE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in USER_FEATURE_TYPES.items()
)

# Non-null composite user key. Aggregates grouped by it can be joined on their existing partitioning.
USER_KEY = ["user_key", "anonymous"]

COUNTED_FIELDS = ("product_category", *PRIMARY_FEATURES)

_MONEY_FIELDS = ("product_price", "cart_total")
_INTEGER_FIELDS = ("page_duration_sec", "quantity")


def event_count_columns(event_types: Iterable[str]) -> list[Column]:
    """Return aggregates for ``total_events`` and one ``<type>_count`` per type. Other types count only in the total."""
    counts = (
        expr(f"count_if(event_type = '{event_type}') AS {event_type}_count")
        for event_type in event_types
    )
    return [expr("count(*) AS total_events"), *counts]


def funnel_ratios() -> dict[str, Column]:
    """Return cart additions per event and per search (0 if there are no searches), based on ``event_count_columns``."""
    return {
        "add_to_cart_ratio": rounded_ratio("add_to_cart_count", "total_events", 4),
        "search_to_cart_ratio": zeroifnull(
            rounded_ratio("add_to_cart_count", "search_count", 4)
        ),
    }


def with_user_key(events: DataFrame) -> DataFrame:
    """Add the ``USER_KEY`` columns."""
    return events.selectExpr(
        "*", "coalesce(user_id, '') AS user_key", "user_id IS NULL AS anonymous"
    )


def aggregate_user_totals(keyed_events: DataFrame, counter: ValueCounter) -> DataFrame:
    """Aggregate events into one row of counts, sums and maxima per ``USER_KEY``."""
    return keyed_events.groupBy(*USER_KEY).agg(
        *event_count_columns(EVENT_TYPES),
        *counter.usual_counts(COUNTED_FIELDS),
        *(
            agg_expr
            for field in _MONEY_FIELDS
            for agg_expr in money_partial_aggregates(field)
        ),
        *(expr(f"count({field}) AS given_{field}") for field in _INTEGER_FIELDS),
        *(expr(f"sum({field}) AS total_{field}") for field in _INTEGER_FIELDS),
        *(
            expr(f"max({field}) AS max_{field}")
            for field in (*_MONEY_FIELDS, "discount_pct")
        ),
        expr("sum(INT(is_member)) AS member_events"),
    )


def merge_user_aggregates(aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates from disjoint sets of events into one row per user."""
    merge_funcs = {"max": F.max, "best": F.min, "decimals": try_sum}
    value_columns = [name for name in aggregates.columns if name not in USER_KEY]
    merge_exprs = (
        merge_funcs.get(name.split("_")[0], F.sum)(name).alias(name)
        for name in value_columns
    )
    return aggregates.groupBy(*USER_KEY).agg(*merge_exprs)


def build_features_from_aggregates(
    aggregates: DataFrame, counter: ValueCounter
) -> DataFrame:
    """Build the user feature table from ``aggregate_user_totals``, the rare-value summary and ``unique_products``."""
    derived_columns = {
        "user_id": expr("IF(anonymous, NULL, user_key)"),
        "unique_categories": counter.distinct_count("product_category"),
        **{f"avg_{field}": money_mean(field) for field in _MONEY_FIELDS},
        **{f"max_{field}": expr(f"round(max_{field}, 2)") for field in _MONEY_FIELDS},
        **{
            f"avg_{field}": rounded_ratio(f"total_{field}", f"given_{field}", 2)
            for field in _INTEGER_FIELDS
        },
        "has_discount": expr("IF(max_discount_pct > 0, 1, 0)"),
        "is_member": expr("INT(2 * member_events >= total_events)"),
        **funnel_ratios(),
        LABEL: expr("IF(purchase_count > 0, 1, 0)"),
        # Anonymous events come from many different people, so their most frequent values are not meaningful.
        **{
            name: when(expr("NOT anonymous"), counter.commonest(field))
            for field, name in PRIMARY_FEATURES.items()
        },
    }
    return aggregates.withColumns(derived_columns).selectExpr(*USER_FEATURE_TYPES)


def user_features(
    events: DataFrame, frequent_values: FrequentValues = EXPECTED_SHOP_VALUES
) -> DataFrame:
    """Return one labelled row of behavioural features per user. Anonymous events are grouped into a single row.

    ``events`` is scanned three times for different columns, so materialise it first if it is expensive to compute.

    Args:
        frequent_values: The expected values of each string field. They affect performance only, not the result.
    """
    keyed_events = with_user_key(events)
    counter = ValueCounter(frequent_values)
    rare_summary = summarise_rare_values(
        counter.rare_counts(keyed_events, USER_KEY, COUNTED_FIELDS),
        USER_KEY,
        COUNTED_FIELDS,
    )
    product_counts = keyed_events.groupBy(*USER_KEY).agg(
        expr("count(DISTINCT product_id) AS unique_products")
    )
    aggregates = (
        aggregate_user_totals(keyed_events, counter)
        .join(rare_summary, USER_KEY, "left")
        .join(product_counts, USER_KEY, "left")
    )
    return build_features_from_aggregates(aggregates, counter)


def product_features(
    events: DataFrame, frequent_values: FrequentValues = EXPECTED_SHOP_VALUES
) -> DataFrame:
    """Compute each product's search, cart and purchase funnel, distinct users, mean price and top referral source."""
    events = events.filter("product_id IS NOT NULL")
    counter = ValueCounter(frequent_values)
    keys, fields = ["product_id"], ["referral_source"]
    totals = events.groupBy(*keys).agg(
        *event_count_columns(FUNNEL_STEPS),
        *money_partial_aggregates("product_price"),
        *counter.usual_counts(fields),
    )
    user_counts = events.groupBy(*keys).agg(
        expr("count(DISTINCT user_id) AS unique_users")
    )
    rare_summary = summarise_rare_values(
        counter.rare_counts(events, keys, fields), keys, fields
    )
    aggregates = totals.join(user_counts, keys, "left").join(rare_summary, keys, "left")
    return aggregates.select(
        *keys,
        "total_events",
        *(f"{step}_count" for step in FUNNEL_STEPS),
        "unique_users",
        money_mean("product_price").alias("avg_product_price"),
        *(ratio.alias(name) for name, ratio in funnel_ratios().items()),
        counter.commonest("referral_source").alias("primary_referral"),
    )


def daily_referral_funnel(events: DataFrame) -> DataFrame:
    """Compute the funnel and exact user and buyer counts per day and referral source. Invalid times get a null date."""
    keys = ["event_date", "referral_source"]
    dated_events = events.withColumn(
        "event_date", utc_date(parse_iso_timestamp(col("event_time")))
    )
    per_user = dated_events.groupBy(*keys, "user_id").agg(
        *event_count_columns(FUNNEL_STEPS)
    )
    funnel = per_user.groupBy(*keys).agg(
        *(
            expr(f"sum({column}) AS {column}")
            for column in per_user.drop(*keys, "user_id").columns
        ),
        expr("count(user_id) AS users"),
        expr("count(user_id) FILTER (WHERE purchase_count > 0) AS buyers"),
    )
    return funnel.withColumns(funnel_ratios())


def hourly_funnel(events: DataFrame) -> DataFrame:
    """Compute the funnel per event-time hour and category, in batch or streaming. Invalid timestamps are dropped."""
    parsed = with_column_evaluated_once(
        events, "_instant", parse_iso_timestamp(col("event_time"))
    )
    hourly = parsed.withColumn(
        "hour_start", window_start(col("_instant"), SECONDS_PER_HOUR)
    )
    counts = hourly.groupBy("hour_start", "product_category").agg(
        *event_count_columns(("page_view", *FUNNEL_STEPS))
    )
    return counts.filter("hour_start IS NOT NULL").withColumn(
        "add_to_cart_ratio", funnel_ratios()["add_to_cart_ratio"]
    )
