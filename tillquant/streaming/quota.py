"""Per-caller request quotas on a stream of requests. The state is one counter per caller and window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tillquant.operators.quota import (
    CALLER_WINDOW,
    Quota,
    apply_quota,
    window_usage,
    with_windows,
)
from tillquant.streaming.runner import StreamJob, StreamTarget
from tillquant.streaming.sinks import AppendTable

_DECISION_SCHEMA = (
    "request_id bigint, caller string, window_start timestamp, allowed boolean"
)


def enforce_quota(
    requests: DataFrame, target: StreamTarget, quota: Quota = Quota()
) -> StreamJob:
    """Append a final allow/deny decision per request to ``decisions``. Late ones use their window's remaining quota."""
    decisions = AppendTable(
        requests.sparkSession,
        target.path("decisions"),
        StructType.fromDDL(_DECISION_SCHEMA),
    )

    def process_batch(
        batch_df: DataFrame, running_counts: DataFrame, batch_id: int
    ) -> None:
        counts_minus_batch = running_counts.unionByName(
            batch_df.select(*CALLER_WINDOW, lit(-1).alias("count"))
        )
        prior_usage = (
            counts_minus_batch.groupBy(*CALLER_WINDOW)
            .agg(expr("sum(count) AS used"))
            .filter("used > 0")
        )
        decisions.append(
            apply_quota(batch_df, CALLER_WINDOW, quota, prior_usage), batch_id
        )

    windowed = with_windows(requests, quota)
    return target.each_batch_with_state(
        windowed,
        windowed.groupBy(*CALLER_WINDOW).count(),
        process_batch,
        decisions.read,
    )


def track_usage(
    requests: DataFrame, target: StreamTarget, quota: Quota = Quota()
) -> StreamJob:
    """Upsert request counts, quota used and denials per caller and window into ``quota_usage``."""
    usage = window_usage(with_windows(requests, quota), CALLER_WINDOW, quota)
    return target.upsert(usage, "quota_usage", CALLER_WINDOW)
