"""Rate limiting queries. The default quota is five requests per ten seconds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillquant.functions.evaluation import with_column_evaluated_once
from tillquant.functions.times import parse_iso_timestamp
from tillquant.operators import quota, shared_quota
from tillquant.operators.strategies import replay_strategies
from tillquant.sources.storage import new_scratch_path
from tillquant.sources.tables import read_table, stream_table
from tillquant.streaming.quota import enforce_quota, track_usage
from tillquant.streaming.runner import StreamTarget


def rate_limit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or deny each request under a shared quota whose windows include their end second."""
    decisions_df = shared_quota.limit_shared(
        read_table(spark, data_dir, "api_requests")
    )
    return decisions_df.select("request_id", "window_start", "allowed")


def rate_limit_shared_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a shared quota with half-open windows and flag decisions that differ from ``rate_limit_replay``."""
    decisions_df = shared_quota.compare_boundaries(
        read_table(spark, data_dir, "api_requests")
    )
    return decisions_df.selectExpr(
        "request_id",
        "window_start",
        "allowed",
        "differs_when_lingering AS differs_from_replay",
    )


def rate_limit_window_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quota usage and first denial timestamp for each window of the shared rate limiter."""
    return shared_quota.shared_window_log(read_table(spark, data_dir, "api_requests"))


def rate_limit_per_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or deny each request under a per-caller quota."""
    decisions_df = quota.limit_per_caller(read_table(spark, data_dir, "api_requests"))
    return decisions_df.select("request_id", "caller", "window_start", "allowed")


def limiter_strategy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay requests through per-caller fixed window, sliding window, token bucket and leaky bucket limiters."""
    return replay_strategies(read_table(spark, data_dir, "api_requests"))


def stream_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the per-caller quota to the request stream and return the decisions."""
    requests_df = stream_table(spark, data_dir, "api_requests")
    return enforce_quota(
        requests_df, StreamTarget(new_scratch_path(spark, "rate-limit"))
    ).result()


def stream_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track quota usage and denied requests per caller and window from the request stream."""
    requests_df = stream_table(spark, data_dir, "api_requests")
    return track_usage(
        requests_df, StreamTarget(new_scratch_path(spark, "quota-usage"))
    ).result()


def boundary_burst_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each caller's peak number of allowed requests in a sliding ten-second window."""
    return quota.boundary_bursts(read_table(spark, data_dir, "api_requests"))


def quota_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that quotas of 1, 5 and 20 requests per 1, 10 and 60 seconds would have denied."""
    quota_grid = [
        quota.Quota(max_requests, seconds)
        for max_requests in (1, 5, 20)
        for seconds in (1, 10, 60)
    ]
    return quota.sweep_quotas(read_table(spark, data_dir, "api_requests"), quota_grid)


def throttled_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose event rate exceeds the quota."""
    events_df = read_table(spark, data_dir, "session_events").selectExpr(
        "user_id AS caller", "event_time"
    )
    requests_df = with_column_evaluated_once(
        events_df, "request_ts", parse_iso_timestamp(col("event_time"))
    )
    column_mapping = {
        "caller": "user_id",
        "requests": "total_events",
        "peak_requests": "peak_events",
    }
    return quota.throttled_callers(requests_df.dropna()).withColumnsRenamed(
        column_mapping
    )
