"""Sessionization of shop events, which have no session ID, into visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillquant.functions.evaluation import with_column_evaluated_once
from tillquant.functions.times import parse_iso_timestamp
from tillquant.operators.features import FUNNEL_STEPS, event_count_columns
from tillquant.operators.spells import sessionize


def sessionize_visits(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Return each user's visits, numbered chronologically, with start, end, funnel counts and a cart abandonment flag.

    A visit ends after more than ``gap_minutes`` of inactivity. Events without a user ID or valid timestamp are dropped.
    """
    timestamped = with_column_evaluated_once(
        events.filter("user_id IS NOT NULL"),
        "instant",
        parse_iso_timestamp(col("event_time")),
    )
    timestamped = timestamped.filter("instant IS NOT NULL").select(
        "user_id", "instant", "event_type", "product_id"
    )
    sessionized = sessionize(
        timestamped,
        "user_id",
        "instant",
        60 * gap_minutes,
        spread_by=["instant", "product_id"],
    )

    count_cols = ["total_events", *(f"{step}_count" for step in FUNNEL_STEPS)]
    by_product = sessionized.groupBy(
        "user_id", col("spell").alias("visit_number"), "product_id"
    ).agg(
        expr("min(instant) AS first"),
        expr("max(instant) AS last"),
        *event_count_columns(FUNNEL_STEPS),
    )
    visits = by_product.groupBy("user_id", "visit_number").agg(
        expr("min(first) AS visit_start"),
        expr("max(last) AS visit_end"),
        *(F.sum(name).alias(name) for name in count_cols),
        expr("count(product_id) AS unique_products"),
    )
    return visits.withColumn(
        "abandoned_cart", expr("add_to_cart_count > 0 AND purchase_count = 0")
    )
