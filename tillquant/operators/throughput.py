"""Message throughput metrics for a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_micros

from tillquant.feeds import Feed
from tillquant.functions.times import (
    MICROS_PER_SECOND,
    iso_timestamp,
    utc_date,
    window_start,
)
from tillquant.operators.running import (
    running_min,
    running_sum,
    with_running_aggregates,
)
from tillquant.sources.messages import decode_events


def arrival_windows(messages: DataFrame, window_seconds: int = 5) -> DataFrame:
    """Return the message count, first timestamp and latest payload per tumbling window of broker time.

    Supports both batch and streaming DataFrames.
    """
    window_end = window_start(col("msg_ts"), window_seconds) + expr(
        f"INTERVAL {window_seconds} SECONDS"
    )
    return messages.groupBy(window_end.alias("window_end")).agg(
        expr("count(*) AS messages"),
        expr("min(msg_ts) AS first_ts"),
        expr(
            "max_by(msg_value, struct(msg_ts, msg_partition, msg_offset)) AS msg_value"
        ),
    )


def throughput_report(windows: DataFrame, feed: Feed) -> DataFrame:
    """Extend ``arrival_windows`` with the running count, running rate per second and latest ``feed.headline`` values.

    Only the latest message in each window is decoded.
    """
    cumulative = with_running_aggregates(
        windows,
        {
            "running_messages": running_sum(col("messages")),
            "started": running_min(col("first_ts")),
        },
        order=["window_end"],
        block=utc_date(col("window_end")),
    )
    elapsed_seconds = (
        unix_micros("window_end") - unix_micros("started")
    ) / MICROS_PER_SECOND
    return decode_events(cumulative, feed.only(*feed.headline)).select(
        iso_timestamp(col("window_end")).alias("window_end"),
        "messages",
        "running_messages",
        (col("running_messages") / elapsed_seconds).alias("running_rate"),
        *(col(field).alias(f"latest_{field}") for field in feed.headline),
    )
