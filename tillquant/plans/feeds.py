"""Queries that publish, consume, validate and profile the session and tick feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillquant.feeds import SESSIONS, TICKS, Feed
from tillquant.jobs import feeds as jobs
from tillquant.operators import profiling, ticks
from tillquant.operators.validation import Rules, load_feed_domains, build_feed_rules
from tillquant.sources.messages import POSITION_COLUMNS, decode_events
from tillquant.sources.storage import StoragePath, new_scratch_path
from tillquant.sources.tables import read_table, stream_table
from tillquant.sources.topics import FolderTopic, open_archived_topic
from tillquant.streaming import feeds as streams
from tillquant.streaming.runner import StreamTarget

_AS_TEXT = ("STRING(msg_key) AS msg_key", "STRING(msg_value) AS msg_value")


def publish_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived session events to a topic and read the messages back."""
    return _round_trip_through_topic(
        read_table(spark, data_dir, "session_events"),
        SESSIONS,
        "event_id",
        "event_time",
    )


def stream_publish_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the session events to a topic and read the messages back."""
    headers = ("event_id", "event_time")
    topic = _create_topic(spark, SESSIONS, headers)
    job = streams.forward(
        stream_table(spark, data_dir, "session_events"),
        SESSIONS,
        topic,
        _create_stream_target(spark),
        headers,
    )
    return job.result().selectExpr("msg_partition", "msg_offset", *_AS_TEXT, *headers)


def publish_gold_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived ticks to a topic and read the messages back."""
    return _round_trip_through_topic(
        read_table(spark, data_dir, "gold_ticks"), TICKS, "event_time", "price"
    )


def consume_session_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every message from the session topic into a table with typed columns."""
    return streams.consume(
        open_archived_topic(data_dir, SESSIONS).follow(spark),
        SESSIONS,
        _create_stream_target(spark),
    ).result()


def consume_tick_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every message from the tick topic into a table with typed columns."""
    return streams.consume(
        open_archived_topic(data_dir, TICKS).follow(spark),
        TICKS,
        _create_stream_target(spark),
    ).result()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the session topic, deduplicating redelivered events."""
    return streams.land_once(
        open_archived_topic(data_dir, SESSIONS).follow(spark),
        SESSIONS,
        _create_stream_target(spark),
    ).result()


def first_events_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the first ten messages of the session topic."""
    return _decode_first_messages(
        read_table(spark, data_dir, "session_messages"), SESSIONS
    )


def first_ticks_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the first ten messages of the tick topic."""
    return _decode_first_messages(read_table(spark, data_dir, "tick_messages"), TICKS)


def session_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archived session events and return per-rule and overall results."""
    return jobs.validate_feed(
        read_table(spark, data_dir, "session_events"), _rules(spark, data_dir, SESSIONS)
    )


def tick_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archived ticks and return per-rule and overall results."""
    return jobs.validate_feed(
        read_table(spark, data_dir, "gold_ticks"), _rules(spark, data_dir, TICKS)
    )


def quarantine_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid session events and return them with the rules they failed."""
    events = read_table(spark, data_dir, "session_events")
    return jobs.quarantine(
        events, _rules(spark, data_dir, SESSIONS), new_scratch_path(spark, "quarantine")
    )


def quarantine_gold_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid ticks and return them with the rules they failed."""
    events = read_table(spark, data_dir, "gold_ticks")
    return jobs.quarantine(
        events, _rules(spark, data_dir, TICKS), new_scratch_path(spark, "quarantine")
    )


def stream_session_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count violations per rule and hour from the session topic."""
    messages = open_archived_topic(data_dir, SESSIONS).follow(spark)
    return streams.watch_rules(
        messages,
        SESSIONS,
        _rules(spark, data_dir, SESSIONS),
        _create_stream_target(spark),
    ).result()


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and users at each pipeline stage from the session topic to the feature table."""
    decoded = decode_events(
        open_archived_topic(data_dir, SESSIONS).read(spark), SESSIONS
    )
    return profiling.stage_counts(decoded, _rules(spark, data_dir, SESSIONS))


def session_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each event type, product category and device in the session events."""
    events = read_table(spark, data_dir, "session_events")
    return profiling.frequency_table(
        events, ["event_type", "product_category", "device"]
    )


def tick_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each market and trade type in the ticks."""
    return profiling.frequency_table(
        read_table(spark, data_dir, "gold_ticks"), ["market", "trade_type"]
    )


def daily_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift between the observed and expected value distributions of session events."""
    domains = load_feed_domains(read_table(spark, data_dir, "field_domains"), SESSIONS)
    return profiling.daily_distribution_drift(
        read_table(spark, data_dir, "session_events"), domains
    )


def session_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session topic messages per five-second window, with the running rate and the latest event."""
    messages = stream_table(spark, data_dir, "session_messages")
    return streams.watch_throughput(
        messages, SESSIONS, _create_stream_target(spark)
    ).result()


def tick_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tick topic messages per five-second window, with the running rate and the latest price."""
    messages = stream_table(spark, data_dir, "tick_messages")
    return streams.watch_throughput(
        messages, TICKS, _create_stream_target(spark)
    ).result()


def tick_quote_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre each tick's quote on its price, and flag ticks whose original quote is off centre."""
    return ticks.quote_spread(read_table(spark, data_dir, "gold_ticks"))


def tick_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily open, close, volume and return of gold per market."""
    return ticks.daily_tick_prices(
        read_table(spark, data_dir, "gold_ticks"), _rules(spark, data_dir, TICKS)
    )


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the spread per market and trade type."""
    return ticks.spread_quantiles(read_table(spark, data_dir, "gold_ticks"))


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the latest valid quote per market and trade type from the tick topic."""
    messages = open_archived_topic(data_dir, TICKS).follow(spark)
    return streams.track_quotes(
        messages, _rules(spark, data_dir, TICKS), _create_stream_target(spark)
    ).result()


def _rules(spark: SparkSession, data_dir: str, feed: Feed) -> Rules:
    return build_feed_rules(read_table(spark, data_dir, "field_domains"), feed)


def _create_stream_target(spark: SparkSession) -> StreamTarget:
    return StreamTarget(new_scratch_path(spark, "feed-stream"))


def _create_topic(
    spark: SparkSession, feed: Feed, headers: tuple[str, ...]
) -> FolderTopic:
    topic_dir = StoragePath(spark, new_scratch_path(spark, f"{feed.name}-topic"))
    topic_dir.make()
    return FolderTopic(
        str(topic_dir), headers=tuple(f"{name} {feed.types[name]}" for name in headers)
    )


def _round_trip_through_topic(
    events: DataFrame, feed: Feed, *headers: str
) -> DataFrame:
    topic = _create_topic(events.sparkSession, feed, headers)
    jobs.publish(events, feed, topic, headers)
    return topic.read(events.sparkSession).selectExpr(
        *_AS_TEXT, "msg_partition", *headers
    )


def _decode_first_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    first_messages = profiling.preview(
        messages, ["msg_ts", "msg_partition", "msg_offset"], 10
    )
    return decode_events(first_messages, feed).select(
        "place", *POSITION_COLUMNS, *feed.columns
    )
