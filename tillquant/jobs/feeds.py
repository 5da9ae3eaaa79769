"""Jobs that publish, validate, quarantine and batch-load events."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tillquant.feeds import Feed
from tillquant.operators.validation import (
    Rules,
    check_rules,
    failed_rules,
    passes_rules,
)
from tillquant.session import repartition_if_underparallelized
from tillquant.sources.files import read_jsonl
from tillquant.sources.messages import encode_events
from tillquant.sources.storage import checkpoint_dataframe, scratch_scope
from tillquant.sources.tables import materialize, write_tables
from tillquant.sources.topics import Topic

log = logging.getLogger(__name__)


class DeliveryError(RuntimeError):
    """Raised when one or more messages could not be delivered to the topic."""


def publish(
    events_df: DataFrame, feed: Feed, topic: Topic, header_columns: Sequence[str] = ()
) -> int:
    """Publish each event as a keyed JSON message, with ``header_columns`` as headers, and return the message count."""
    observation = Observation()
    publish_messages(
        encode_events(
            repartition_if_underparallelized(events_df), feed, header_columns
        ).observe(observation, expr("count(*) AS messages")),
        topic,
    )
    log.info("Sent %d messages to %s, none failed", observation.get["messages"], topic)
    return observation.get["messages"]


def publish_messages(
    messages_df: DataFrame, topic: Topic, idempotency_key: str = ""
) -> None:
    """Append messages to a topic, raising ``DeliveryError`` if any cannot be delivered."""
    try:
        topic.append(messages_df, idempotency_key)
    except (Py4JJavaError, PySparkException) as error:
        raise DeliveryError(
            f"Could not deliver all messages to {topic}: {error}"
        ) from error


def validate_feed(events_df: DataFrame, rules: Rules) -> DataFrame:
    """Log PASS or FAIL for each rule and overall, and return the validation results."""
    results_df = checkpoint_dataframe(check_rules(events_df, rules))
    for result in results_df.collect():
        status = "PASS" if result.passed else "FAIL"
        log.info(
            "%s %s: broken by %d of %d rows",
            status,
            result.rule,
            result.violations,
            result.checked,
        )
    return results_df


def quarantine(events_df: DataFrame, rules: Rules, output_dir: str) -> DataFrame:
    """Overwrite the ``clean`` and ``quarantine`` tables in ``output_dir``, and return the quarantine table.

    Together they contain every event unchanged. Quarantined rows also list the rules they violate in ``failed_rules``.
    """
    is_valid = passes_rules(rules)
    invalid_df = events_df.filter(~is_valid).withColumn(
        "failed_rules", failed_rules(rules)
    )
    return write_tables(
        output_dir, clean=events_df.filter(is_valid), quarantine=invalid_df
    )["quarantine"]


def load_jsonl(
    spark: SparkSession, source_path: str, feed: Feed, output_dir: str
) -> DataFrame:
    """Load JSON Lines files into the ``events`` table and return it. Malformed lines go to ``bad_lines``."""
    lines_df = read_jsonl(spark, source_path, feed)
    with scratch_scope(spark):
        parsed_df = materialize(
            lines_df.withColumn("line", expr("IF(readable, NULL, line)")),
            "parsed-lines",
        )
        events_df = parsed_df.filter("readable").select(*feed.columns)
        bad_lines_df = parsed_df.filter("NOT readable").select("line")
        return write_tables(output_dir, events=events_df, bad_lines=bad_lines_df)[
            "events"
        ]
