"""Jobs that build the user feature table."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tillquant.feeds import SESSIONS
from tillquant.operators.features import USER_FEATURE_SCHEMA, user_features
from tillquant.operators.validation import Rules, passes_rules
from tillquant.sources.files import read_csv, write_csv
from tillquant.sources.messages import decode_events
from tillquant.sources.storage import new_scratch_path, scratch_scope
from tillquant.sources.tables import write_table
from tillquant.sources.topics import Topic

log = logging.getLogger(__name__)

# Event fields that no feature depends on.
_UNUSED_FIELDS = ("event_time", "event_id")


def snapshot_events(spark: SparkSession, topic: Topic) -> DataFrame:
    """Decode and materialise the whole shop topic once, so all downstream actions read the same snapshot."""
    events_df = (
        decode_events(topic.read(spark), SESSIONS)
        .select(*SESSIONS.columns)
        .drop(*_UNUSED_FIELDS)
    )
    return write_table(events_df, new_scratch_path(spark, "topic-events"))


def export_topic_features(
    spark: SparkSession, topic: Topic, output_path: str, single_file: bool = False
) -> DataFrame:
    """Build user features from the whole topic, overwrite the CSV at ``output_path``, and return its rows."""
    observation = Observation()
    with scratch_scope(spark):
        events_df = snapshot_events(spark, topic)
        log.info("Consumed %d events from %s", events_df.count(), topic)
        write_csv(
            user_features(events_df).observe(observation, expr("count(*) AS users")),
            output_path,
            single_file,
        )
    log.info("Wrote %d users to %s", observation.get["users"], output_path)
    return read_csv(spark, output_path, USER_FEATURE_SCHEMA)


def build_clean_user_features(events_df: DataFrame, rules: Rules) -> DataFrame:
    """Build user features from valid events after dropping exact duplicates. Logs how many rows each step removed."""
    deduplicated_df = (
        events_df.filter(passes_rules(rules))
        .groupBy(*SESSIONS.columns)
        .agg(expr("count(*) AS copies"))
    )
    result_path = new_scratch_path(events_df.sparkSession, "clean-features")
    with scratch_scope(events_df.sparkSession):
        clean_df = write_table(
            deduplicated_df.drop(*_UNUSED_FIELDS),
            new_scratch_path(events_df.sparkSession, "clean-events"),
        )
        input_count = events_df.count()
        valid_count, distinct_count = clean_df.selectExpr(
            "zeroifnull(sum(copies))", "count(*)"
        ).first()
        log.info(
            "Read %d events: %d invalid, %d repeated, %d kept",
            input_count,
            input_count - valid_count,
            valid_count - distinct_count,
            distinct_count,
        )
        return write_table(user_features(clean_df), result_path)
