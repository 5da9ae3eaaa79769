"""Fixed-window rate limiting over a request log with ``request_id``, ``caller`` and ``request_ts``.

Windows are aligned to the Unix epoch. Requests are allowed in order of timestamp and then unique id until the window's
quota is exhausted; denied requests consume no quota. Anonymous callers share one quota.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    unix_micros,
)

from tillquant.functions.rounding import floor_div
from tillquant.functions.times import (
    MICROS_PER_SECOND,
    tumbling_window_index,
    window_start,
)
from tillquant.operators.skew import top_n_per_group, join_null_safe

CALLER_WINDOW = ("caller", "window_start")
ARRIVAL_ORDER = ("request_ts", "request_id")

_WINDOWS_PER_BLOCK = 1024


@dataclass(frozen=True)
class Quota:
    """A rate limit of ``max_requests`` per window of ``window_seconds``."""

    max_requests: int = 5
    window_seconds: int = 10

    def __post_init__(self):
        if self.max_requests < 1 or self.window_seconds < 1:
            raise ValueError("A quota needs at least one request and one second")


def with_windows(requests: DataFrame, quota: Quota = Quota()) -> DataFrame:
    """Add the ``window_start`` of each request's half-open ``[start, end)`` window."""
    return requests.withColumn(
        "window_start", window_start(col("request_ts"), quota.window_seconds)
    )


def apply_quota(
    windowed: DataFrame,
    keys: Sequence[str],
    quota: Quota,
    prior_usage: DataFrame | None = None,
) -> DataFrame:
    """Add an ``allowed`` flag to each request, where ``keys`` identify the window it counts against.

    Only the first ``quota.max_requests`` requests of each window are ranked, and the result is joined back on request
    id. A traffic spike in a single window is therefore never sorted or shuffled as one group.

    Args:
        prior_usage: The key columns and a ``used`` count, for windows that have already consumed part of their quota.
    """
    admitted = top_n_per_group(
        windowed.select(*keys, *ARRIVAL_ORDER), keys, ARRIVAL_ORDER, quota.max_requests
    )
    if prior_usage is not None:
        admitted = join_null_safe(admitted, prior_usage, keys, "left")
        admitted = admitted.filter(f"place + zeroifnull(used) <= {quota.max_requests}")
    joined = windowed.join(admitted.select("request_id", "place"), "request_id", "left")
    return joined.withColumn("allowed", expr("place IS NOT NULL")).drop("place")


def limit_per_caller(requests: DataFrame, quota: Quota = Quota()) -> DataFrame:
    """Apply the quota to each caller separately, adding ``window_start`` and ``allowed``."""
    return apply_quota(with_windows(requests, quota), CALLER_WINDOW, quota)


def usage_columns(quota: Quota) -> list[Column]:
    """Build ``window_end``, ``requests``, ``used`` and ``denied`` from a window's start and ``requests`` count."""
    return [
        expr(f"window_start + INTERVAL {quota.window_seconds} SECONDS AS window_end"),
        col("requests"),
        expr(f"least(requests, {quota.max_requests}) AS used"),
        expr(f"greatest(requests - {quota.max_requests}, 0) AS denied"),
    ]


def window_usage(
    windowed: DataFrame, keys: Sequence[str], quota: Quota = Quota()
) -> DataFrame:
    """Compute the ``usage_columns`` for each window of a batch or streaming DataFrame."""
    return (
        windowed.groupBy(*keys)
        .agg(expr("count(*) AS requests"))
        .select(*keys, *usage_columns(quota))
    )


def boundary_bursts(requests: DataFrame, quota: Quota = Quota()) -> DataFrame:
    """Measure how far each caller's allowed requests exceed the quota over a sliding window.

    A request's load is the number of its caller's allowed requests in the sliding window that ends at it. Near a fixed
    window boundary this can reach twice the quota. Loads are computed per time block, with each block's last window
    replicated into the next block, so that no task holds a caller's whole history.
    """
    allowed = top_n_per_group(
        with_windows(requests, quota), CALLER_WINDOW, ARRIVAL_ORDER, quota.max_requests
    )
    slot = tumbling_window_index(col("request_ts"), quota.window_seconds)
    source_block = floor_div(slot, _WINDOWS_PER_BLOCK)
    overlap_block = floor_div(slot + 1, _WINDOWS_PER_BLOCK)
    sliding_window = (
        Window.partitionBy("caller", "block")
        .orderBy(unix_micros("request_ts"))
        .rangeBetween(1 - quota.window_seconds * MICROS_PER_SECOND, Window.currentRow)
    )
    loads = (
        allowed.withColumn("block", explode(sequence(source_block, overlap_block)))
        .withColumn("load", count("*").over(sliding_window))
        .filter(col("block") == source_block)
    )
    per_load = loads.groupBy("caller", "load").agg(
        expr("count(*) AS requests"), expr("min(request_ts) AS first")
    )
    return per_load.groupBy("caller").agg(
        expr("sum(requests) AS allowed_requests"),
        expr("max(load) AS peak_load"),
        expr("max_by(first, load) AS peak_ts"),
        expr(f"sum(IF(load > {quota.max_requests}, requests, 0)) AS over_quota"),
    )


def sweep_quotas(requests: DataFrame, quotas: Sequence[Quota]) -> DataFrame:
    """Count the allowed requests, denied requests and throttled callers under each per-caller quota in one scan."""
    window_lengths = sorted({quota.window_seconds for quota in quotas})
    per_second = requests.groupBy(
        "caller", tumbling_window_index(col("request_ts"), 1).alias("second")
    ).count()
    per_window = (
        per_second.withColumn("length", explode(lit(window_lengths)))
        .groupBy("caller", "length", expr("second - pmod(second, length)"))
        .agg(expr("sum(count) AS requests"))
    )
    per_caller = per_window.groupBy("caller").agg(
        expr(f"sum(requests) FILTER (WHERE length = {window_lengths[0]}) AS requests"),
        *(
            expr(
                f"sum(greatest(requests - {q.max_requests}, 0)) FILTER (WHERE length = {q.window_seconds}) AS d{i}"
            )
            for i, q in enumerate(quotas)
        ),
    )
    quota_summaries = (
        expr(
            f"struct({q.max_requests} AS max_requests, {q.window_seconds} AS window_seconds, "
            f"zeroifnull(sum(requests - d{i})) AS allowed, zeroifnull(sum(d{i})) AS denied, "
            f"count_if(d{i} > 0) AS callers_denied)"
        )
        for i, q in enumerate(quotas)
    )
    return per_caller.agg(array(*quota_summaries).alias("settings")).selectExpr(
        "inline(settings)"
    )


def throttled_callers(requests: DataFrame, quota: Quota = Quota()) -> DataFrame:
    """Return the callers that exceed their quota at least once, with how often and by how much."""
    per_caller = (
        window_usage(with_windows(requests, quota), CALLER_WINDOW, quota)
        .groupBy("caller")
        .agg(
            expr("sum(requests) AS requests"),
            expr("sum(denied) AS denied"),
            expr("count_if(denied > 0) AS windows_over"),
            expr("max(requests) AS peak_requests"),
        )
    )
    return per_caller.filter("denied > 0")
