"""Replay a request log through per-caller rate limiters: fixed window, sliding window, token bucket and leaky bucket."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillquant.functions import limiters
from tillquant.functions.times import MICROS_PER_SECOND
from tillquant.operators.quota import ARRIVAL_ORDER, Quota
from tillquant.operators.spells import sessionize

# Pickle the limiters by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(limiters)

_REPLAYED_SCHEMA = (
    "request_id bigint, caller string, fixed bigint, sliding bigint, bucket bigint"
)


def replay_strategies(requests: DataFrame, quota: Quota = Quota()) -> DataFrame:
    """Return whether the fixed window, sliding window and token bucket allow each request, plus its ``release_ts``.

    The leaky bucket admits the same requests as the token bucket and releases them at a constant rate.

    For the sliding window and the buckets, each decision depends on the previous one. However, an inactivity gap of one
    window resets the state of every limiter, so each caller's requests are sessionized and each session is replayed
    independently. A session streams through its task in constant memory.
    """
    limit = quota.max_requests
    window_micros = quota.window_seconds * MICROS_PER_SECOND
    limiter_classes = {
        "fixed": limiters.FixedWindowLimiter,
        "sliding": limiters.SlidingWindowLimiter,
        "bucket": limiters.BucketLimiter,
    }

    def replay_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active_limiters = {}
        for batch in batches:
            arrival_times, release_times = batch["micros"].to_numpy().tolist(), {
                name: [None] * len(batch) for name in limiter_classes
            }
            # The first segment, which may be empty, continues the last session of the previous batch.
            bounds = [
                0,
                *pc.indices_nonzero(batch["opens_spell"]).to_pylist(),
                len(batch),
            ]
            for segment_index, (start, stop) in enumerate(pairwise(bounds)):
                if segment_index:
                    active_limiters = {
                        name: limiter_cls(limit, window_micros)
                        for name, limiter_cls in limiter_classes.items()
                    }
                for name, limiter in active_limiters.items():
                    for row_index, release_time in limiter.admitted(
                        arrival_times, start, stop
                    ):
                        release_times[name][row_index] = release_time
            results = {
                name: pa.array(values, pa.int64())
                for name, values in release_times.items()
            }
            yield pa.record_batch(
                {
                    "request_id": batch["request_id"],
                    "caller": batch["caller"],
                    **results,
                }
            )

    sessionized = sessionize(
        requests, "caller", "request_ts", quota.window_seconds, spread_by=["request_id"]
    )
    row_number = F.row_number().over(
        Window.partitionBy("caller", "spell").orderBy(*ARRIVAL_ORDER)
    )
    ordered = sessionized.withColumn(
        "opens_spell", row_number == 1
    ).sortWithinPartitions("caller", "spell", *ARRIVAL_ORDER)
    projected = ordered.selectExpr(
        "request_id", "caller", "unix_micros(request_ts) AS micros", "opens_spell"
    )
    replayed = projected.mapInArrow(replay_partition, _REPLAYED_SCHEMA)
    return replayed.selectExpr(
        "request_id",
        "caller",
        "fixed IS NOT NULL AS fixed_allowed",
        "sliding IS NOT NULL AS sliding_allowed",
        "bucket IS NOT NULL AS token_allowed",
        "timestamp_micros(bucket) AS release_ts",
    )
