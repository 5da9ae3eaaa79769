"""Fixed-window rate limiting with one global quota shared by all callers.

Most decisions follow from per-second request counts, a table whose size is bounded by the time range. Requests are
ranked only in the second in which a window's quota is exhausted. The log is therefore scanned at most three times: to
count requests, to find each window's first denied request, and to compare every request against it.
"""

from collections.abc import Sequence
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    when,
)

from tillquant.functions.rounding import floor_div
from tillquant.functions.times import tumbling_window_index
from tillquant.operators.quota import ARRIVAL_ORDER, Quota, usage_columns
from tillquant.operators.running import running_max, with_running_aggregates
from tillquant.operators.skew import broadcast_if_small, top_n_per_group, join_salted
from tillquant.sources.storage import checkpoint_dataframe

_WINDOWS_PER_BLOCK = 1024


class BoundaryRule(str, Enum):
    """The rule for assigning the second on a window boundary to a window."""

    # Windows include their start but not their end.
    HALF_OPEN = "half_open"
    # An active window also includes the second that starts at its end time.
    LINGERING = "lingering"

    def __str__(self) -> str:
        return self.value


def limit_shared(
    requests: DataFrame,
    quota: Quota = Quota(),
    boundary: BoundaryRule = BoundaryRule.LINGERING,
) -> DataFrame:
    """Apply one quota across all callers, adding ``window_start`` and ``allowed``."""
    return _with_decisions(requests, quota, [boundary]).select(
        *requests.columns, f"{boundary}.*"
    )


def compare_boundaries(requests: DataFrame, quota: Quota = Quota()) -> DataFrame:
    """Apply the shared quota with ``HALF_OPEN`` windows and flag requests that ``LINGERING`` would decide differently."""
    differs = col(f"{BoundaryRule.HALF_OPEN}.allowed") != col(
        f"{BoundaryRule.LINGERING}.allowed"
    )
    decisions = _with_decisions(requests, quota, list(BoundaryRule))
    return decisions.select(
        *requests.columns,
        f"{BoundaryRule.HALF_OPEN}.*",
        differs.alias("differs_when_lingering"),
    )


def shared_window_log(
    requests: DataFrame,
    quota: Quota = Quota(),
    boundary: BoundaryRule = BoundaryRule.LINGERING,
) -> DataFrame:
    """Return each opened window's bounds, request count, quota used, denial count and first denial timestamp."""
    per_second = _assign_seconds_to_windows(
        requests, _counts_by_second(requests), quota, [boundary]
    )
    per_window = per_second.groupBy("window_start").agg(
        expr("sum(count) AS requests"),
        expr("min(first_denied.request_ts) AS first_denied_ts"),
    )
    return per_window.select("window_start", *usage_columns(quota), "first_denied_ts")


def _with_decisions(
    requests: DataFrame, quota: Quota, boundaries: Sequence[BoundaryRule]
) -> DataFrame:
    """Add one struct column per boundary rule, named after the rule, with ``window_start`` and ``allowed``."""

    def pivot_state(boundary: BoundaryRule) -> Column:
        state = when(
            col("boundary") == str(boundary),
            struct("window_start", "before", "first_denied"),
        )
        return F.max(state).alias(str(boundary))

    def build_decision(boundary: BoundaryRule) -> Column:
        state = col(str(boundary))
        allowed = coalesce(
            struct(*ARRIVAL_ORDER) < state["first_denied"],
            state["before"] < quota.max_requests,
        )
        return struct(
            state["window_start"].alias("window_start"), allowed.alias("allowed")
        )

    counts = _counts_by_second(requests)
    per_second = (
        _assign_seconds_to_windows(requests, counts, quota, boundaries)
        .groupBy("second")
        .agg(*map(pivot_state, boundaries))
    )
    joined = join_salted(
        _with_second(requests),
        per_second,
        ["second"],
        spread_by=["request_id"],
        key_counts=counts,
    )
    return joined.withColumns(
        {str(boundary): build_decision(boundary) for boundary in boundaries}
    )


def _with_second(requests: DataFrame) -> DataFrame:
    return requests.withColumn("second", tumbling_window_index(col("request_ts"), 1))


def _counts_by_second(requests: DataFrame) -> DataFrame:
    return checkpoint_dataframe(_with_second(requests).groupBy("second").count())


def _assign_seconds_to_windows(
    requests: DataFrame,
    counts: DataFrame,
    quota: Quota,
    boundaries: Sequence[BoundaryRule],
) -> DataFrame:
    """Assign each second to a window under each rule, with the window's count of earlier requests as ``before``.

    ``first_denied`` is set only for the second that contains the window's first denied request.
    """
    windowed = reduce(
        DataFrame.union,
        (_with_window(counts, quota.window_seconds, rule) for rule in boundaries),
    )
    prior_count = F.sum("count").over(
        Window.partitionBy("boundary", "window_start").orderBy("second")
    ) - col("count")
    per_second = checkpoint_dataframe(windowed.withColumn("before", prior_count))

    cutoffs = per_second.withColumn(
        "place", quota.max_requests + 1 - col("before")
    ).filter("place BETWEEN 1 AND count")
    candidates = _with_second(requests).join(
        broadcast_if_small(cutoffs.select("second")), "second", "left_semi"
    )
    ranked = top_n_per_group(
        candidates.select("second", *ARRIVAL_ORDER),
        ["second"],
        ARRIVAL_ORDER,
        quota.max_requests + 1,
    )
    first_denials = ranked.join(cutoffs, ["second", "place"])
    first_denials = first_denials.select(
        "boundary", "second", struct(*ARRIVAL_ORDER).alias("first_denied")
    )
    return per_second.join(first_denials, ["boundary", "second"], "left")


def _with_window(
    counts: DataFrame, window_seconds: int, boundary: BoundaryRule
) -> DataFrame:
    """Add the rule as ``boundary`` and the ``window_start`` that it assigns to each second."""
    slotted = counts.withColumns(
        {
            "slot": floor_div(col("second"), window_seconds),
            "on_edge": pmod("second", window_seconds) == 0,
        }
    )
    if boundary == BoundaryRule.LINGERING:
        slotted = slotted.join(_slots_after_window_open(slotted), "slot", "left")
        slotted = slotted.withColumn(
            "slot", expr("IF(on_edge AND after_opened, slot - 1, slot)")
        )
    start = timestamp_seconds(col("slot") * window_seconds).alias("window_start")
    return slotted.select(*counts.columns, lit(str(boundary)).alias("boundary"), start)


def _slots_after_window_open(slotted: DataFrame) -> DataFrame:
    """Return the time slots that directly follow a slot in which the ``LINGERING`` rule opened a window.

    The rule opens a window only for a request outside the active one, but this needs no sequential replay. A non-empty
    slot always opens a window if it has a request after its first second or follows an empty slot. After such an anchor
    slot, consecutive slots with requests only in their first second alternate between being skipped and opening one.
    """
    non_empty = slotted.groupBy("slot").agg(expr("bool_and(on_edge) AS edge_only"))
    slots = non_empty.join(
        non_empty.selectExpr("slot + 1 AS slot", "edge_only AS previous"),
        "slot",
        "left",
    )
    with_anchor = with_running_aggregates(
        slots,
        {
            "last_certain": running_max(
                expr("IF(NOT edge_only OR previous IS NULL, slot, NULL)")
            )
        },
        order=["slot"],
        block=floor_div(col("slot"), _WINDOWS_PER_BLOCK),
    )
    return with_anchor.filter("(slot - last_certain) % 2 = 0").selectExpr(
        "slot + 1 AS slot", "true AS after_opened"
    )
