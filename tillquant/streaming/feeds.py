"""Streaming jobs for the shop and tick topics.

There is no watermark, so late messages are never dropped. State is stored on disk: one small row per time window for
the aggregations, and one digest per distinct event for ``land_once``.
"""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tillquant.feeds import SESSIONS, TICKS, Feed
from tillquant.functions.times import SECONDS_PER_HOUR, window_start
from tillquant.jobs.feeds import publish_messages
from tillquant.operators.features import hourly_funnel
from tillquant.operators.skew import top_n_per_group
from tillquant.operators.throughput import arrival_windows, throughput_report
from tillquant.operators.ticks import QUOTE_KEYS, latest_quotes, with_timestamp_rule
from tillquant.operators.validation import Rules, check_rules, failed_rules
from tillquant.session import repartition_if_underparallelized
from tillquant.sources.messages import POSITION_COLUMNS, decode_events, encode_events
from tillquant.sources.storage import StoragePath
from tillquant.sources.topics import Topic
from tillquant.streaming.duplicates import deduplicate_keys
from tillquant.streaming.runner import StreamJob, StreamTarget, share_stream_scan
from tillquant.streaming.sinks import AppendTable, KeyedTable, cached

log = logging.getLogger(__name__)


def forward(
    events: DataFrame,
    feed: Feed,
    topic: Topic,
    target: StreamTarget,
    headers: Sequence[str] = (),
) -> StreamJob:
    """Publish a stream of events as keyed JSON messages, and track the total number sent in ``sent.json``.

    A delivery failure stops the job, and the next run retries that batch. Delivery is exactly-once for a
    ``FolderTopic``, which skips batches it has already committed, and at-least-once for Kafka.
    """
    spark = events.sparkSession
    progress_file = StoragePath(spark, target.path("sent.json"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = (
            json.loads(progress_file.read_text())
            if progress_file.exists()
            else {"batch": -1, "messages": 0}
        )
        if batch_id <= progress["batch"]:
            return
        # Batch IDs are only unique within a checkpoint, and the query ID is stable for that checkpoint's lifetime.
        idempotency_key = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        )
        publish_messages(
            encode_events(repartition_if_underparallelized(batch_df), feed, headers),
            topic,
            idempotency_key,
        )
        progress = {
            "batch": batch_id,
            "messages": progress["messages"] + batch_df.count(),
        }
        with progress_file.published(replace=True) as staging_file:
            staging_file.write_text(json.dumps(progress))
        log.info(
            "Sent %d messages to %s so far, none failed", progress["messages"], topic
        )

    return target.each_batch(events, process_batch, lambda: topic.read(spark))


def consume(messages: DataFrame, feed: Feed, target: StreamTarget) -> StreamJob:
    """Decode every message and append it to the ``events`` table with its partition, offset and timestamp."""
    decoded = decode_events(messages, feed).select(
        *POSITION_COLUMNS, "readable", *feed.columns
    )
    return target.append(decoded, "events")


def land_once(messages: DataFrame, feed: Feed, target: StreamTarget) -> StreamJob:
    """Append deduplicated events to ``events`` and malformed messages to ``quarantine``.

    IDs are not unique, so two messages are duplicates only if all their fields match.
    """
    spark = messages.sparkSession
    decoded = decode_events(messages, feed)
    # JSON labels each value and omits nulls, so equal strings imply equal events. Adding 0 normalizes -0.0 to 0.0.
    normalized = decoded.withColumns(
        {name: col(name) + 0 for name, dtype in feed.types.items() if dtype == "double"}
    )
    derived_columns = {
        "digest": expr(f"unhex(sha2(to_json(struct({', '.join(feed.columns)})), 256))"),
        "unreadable": expr(
            f"IF(readable, NULL, struct({', '.join(messages.columns)}))"
        ),
    }
    records = share_stream_scan(
        normalized.withColumns(derived_columns), [*feed.columns, *derived_columns]
    )
    events_table = AppendTable(
        spark, target.path("events"), decoded.select(*feed.columns).schema
    )
    quarantine_table = AppendTable(spark, target.path("quarantine"), messages.schema)

    def process_batch(
        batch_df: DataFrame, new_digests: DataFrame, batch_id: int
    ) -> None:
        # Duplicates are identical, so keep any one per digest. This leaves the events partitioned and sorted for the join.
        deduplicated = top_n_per_group(
            batch_df.filter("unreadable IS NULL").drop("unreadable"),
            ["digest"],
            ["digest"],
            1,
        )
        events_table.append(deduplicated.join(new_digests, "digest"), batch_id)
        quarantine_table.append(
            batch_df.filter("unreadable IS NOT NULL").select("unreadable.*"), batch_id
        )

    return target.each_batch_with_state(
        records,
        deduplicate_keys(records.filter("unreadable IS NULL"), "digest"),
        process_batch,
        events_table.read,
    )


def watch_rules(
    messages: DataFrame, feed: Feed, rules: Rules, target: StreamTarget
) -> StreamJob:
    """Upsert violation counts and pass/fail status into ``rule_counts``, per rule and hour of broker time."""
    hourly_events = decode_events(messages, feed).withColumn(
        "hour_start", window_start(col("msg_ts"), SECONDS_PER_HOUR)
    )
    rule_results = check_rules(hourly_events, rules, ["hour_start"])
    return target.upsert(rule_results, "rule_counts", ["hour_start", "rule"])


def watch_funnel(messages: DataFrame, target: StreamTarget) -> StreamJob:
    """Upsert view, search, add-to-cart and purchase counts into ``hourly_funnel``, per category and event-time hour."""
    events = decode_events(
        messages, SESSIONS.only("event_time", "event_type", "product_category")
    )
    funnel = hourly_funnel(events)
    return target.upsert(funnel, "hourly_funnel", ["hour_start", "product_category"])


def watch_throughput(
    messages: DataFrame, feed: Feed, target: StreamTarget, window_seconds: int = 5
) -> StreamJob:
    """Upsert one row per broker-time window into ``arrivals``. Reading the job returns a report with running rates.

    A late message changes the running totals of all later windows, so those are computed at read time.
    """
    windows = arrival_windows(messages, window_seconds)
    job = target.upsert(windows, "arrivals", ["window_end"])
    return StreamJob(job.query, lambda: throughput_report(job.read(), feed))


def track_quotes(messages: DataFrame, rules: Rules, target: StreamTarget) -> StreamJob:
    """Upsert the latest valid tick per market and trade type into ``quotes``; invalid messages go to ``quarantine``."""
    spark = messages.sparkSession
    reasons = when(col("readable"), failed_rules(with_timestamp_rule(rules))).otherwise(
        lit(["unreadable"])
    )
    validated = decode_events(messages, TICKS).withColumn("reasons", reasons)
    quotes_table = KeyedTable(
        spark, target.path("quotes"), latest_quotes(validated).schema, QUOTE_KEYS
    )
    rejected = validated.select(*messages.columns, "reasons")
    quarantine_table = AppendTable(spark, target.path("quarantine"), rejected.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_ticks = batch_df.filter("size(reasons) = 0").select(
                *quotes_table.schema.names
            )
            quotes_table.upsert(
                latest_quotes(valid_ticks.unionByName(quotes_table.read())), batch_id
            )
            quarantine_table.append(batch_df.filter("size(reasons) > 0"), batch_id)

    return target.each_batch(
        validated, process_batch, lambda: quotes_table.read().drop(*POSITION_COLUMNS)
    )
