"""Queries that analyse shopper behaviour."""

from pyspark.sql import DataFrame, SparkSession

from tillquant.feeds import SESSIONS
from tillquant.jobs import features as jobs
from tillquant.operators import features, profiling, visits
from tillquant.operators.validation import build_feed_rules
from tillquant.sources.files import read_csv, write_csv
from tillquant.sources.storage import new_scratch_path
from tillquant.sources.tables import read_table
from tillquant.sources.topics import open_archived_topic
from tillquant.streaming.features import maintain_user_features
from tillquant.streaming.feeds import watch_funnel
from tillquant.streaming.runner import StreamTarget


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behavioural features and the purchase label for each user in the event archive."""
    return features.user_features(read_table(spark, data_dir, "session_events"))


def clean_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user features from valid, deduplicated events."""
    rules = build_feed_rules(read_table(spark, data_dir, "field_domains"), SESSIONS)
    return jobs.build_clean_user_features(
        read_table(spark, data_dir, "session_events"), rules
    )


def topic_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user features from the entire sessions topic and export them to CSV."""
    return jobs.export_topic_features(
        spark,
        open_archived_topic(data_dir, SESSIONS),
        new_scratch_path(spark, "topic-features"),
    )


def feature_csv_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the user features through CSV to reproduce the training input."""
    path = new_scratch_path(spark, "feature-csv")
    write_csv(user_features(spark, data_dir), path)
    return read_csv(spark, path, features.USER_FEATURE_SCHEMA)


def stream_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the feature table from the archive, upsert updates from the sessions topic, and return the result."""
    archive_df = read_table(spark, data_dir, "session_events")
    topic = open_archived_topic(data_dir, SESSIONS)
    target = StreamTarget(new_scratch_path(spark, "live-features"))
    return maintain_user_features(
        archive_df, topic.follow(spark), target, backlog=topic.read(spark).count()
    ).result()


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel features for each product."""
    return features.product_features(read_table(spark, data_dir, "session_events"))


def daily_referral_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, carts, purchases, users and buyers per day and referral source."""
    return features.daily_referral_funnel(read_table(spark, data_dir, "session_events"))


def shop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout, reporting funnel and abandoned cart metrics."""
    return visits.sessionize_visits(read_table(spark, data_dir, "session_events"))


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate funnel metrics per hour and category from the sessions topic."""
    messages_df = open_archived_topic(data_dir, SESSIONS).follow(spark)
    return watch_funnel(
        messages_df, StreamTarget(new_scratch_path(spark, "hourly-funnel"))
    ).result()


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and product counts per category and event type."""
    return profiling.approx_distinct_counts(
        read_table(spark, data_dir, "session_events"),
        ["product_category", "event_type"],
        {"user_id": "approx_users", "product_id": "approx_products"},
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and products that account for a significant share of all events."""
    return profiling.find_heavy_hitters(
        read_table(spark, data_dir, "session_events"), ["user_id", "product_id"]
    )
