import math
import random
from fractions import Fraction
from itertools import groupby

import pytest

from tests.odd_tables import at
from tests.support import assert_same_rows, index_by_key, run_duckdb, to_records
from tillquant.operators import quota, shared_quota
from tillquant.operators.quota import Quota
from tillquant.operators.shared_quota import BoundaryRule, limit_shared
from tillquant.operators.strategies import replay_strategies
from tillquant.plans import quotas_sql
from tillquant.session import session_settings
from tillquant.sources.tables import SCHEMAS, read_table


def make_requests(spark, seconds):
    return spark.createDataFrame(
        [(n, "x", at(second)) for n, second in enumerate(seconds)],
        SCHEMAS["api_requests"],
    )


def verdicts(decisions_df):
    return "".join(
        "A" if row.allowed else "D"
        for row in decisions_df.orderBy("request_id").collect()
    )


@pytest.mark.parametrize(
    "limit, seconds, plain, lingering",
    [
        (5, [1 + n / 100 for n in range(10)], "AAAAADDDDD", "AAAAADDDDD"),
        (2, [1, 2, 3, 10, 10, 11, 12, 13], "AADAADDD", "AADDDAAD"),
        (1, [0, 10, 20, 30], "AAAA", "ADAD"),
        (1, [1, 30, 31], "AAD", "AAD"),
    ],
)
def test_rate_limiters_return_expected_decisions(
    spark, limit, seconds, plain, lingering
):
    requests = make_requests(spark, seconds)
    assert verdicts(quota.limit_per_caller(requests, Quota(limit))) == plain
    assert verdicts(limit_shared(requests, Quota(limit))) == lingering


@pytest.mark.parametrize("boundary", list(BoundaryRule))
@pytest.mark.parametrize("length", [1, 2, 10])
def test_shared_limiter_matches_sequential_reference(
    spark, monkeypatch, length, boundary
):
    monkeypatch.setattr(shared_quota, "_WINDOWS_PER_BLOCK", 5)
    rng = random.Random(length)
    offsets = [0] * 12 + [0.5, 1, length - 0.001]
    seconds = sorted(
        length * rng.randint(0, 250) + rng.choice(offsets) for _ in range(700)
    )
    decisions = index_by_key(
        limit_shared(
            make_requests(spark, seconds).repartition(4), Quota(2, length), boundary
        ),
        "request_id",
    )

    window_starts = []
    for second in map(int, seconds):
        in_current_window = window_starts and second < window_starts[-1] + length + (
            boundary == BoundaryRule.LINGERING
        )
        window_starts.append(
            window_starts[-1] if in_current_window else second // length * length
        )
    expected = [
        (at(start), window_starts[:i].count(start) < 2)
        for i, start in enumerate(window_starts)
    ]
    assert [
        (row["window_start"], row["allowed"]) for _, row in sorted(decisions.items())
    ] == expected


def test_large_quota_is_exact_for_one_second_burst(spark):
    burst_df = spark.range(30_000).selectExpr(
        "id AS request_id", "timestamp_millis(3000 + id DIV 100) AS request_ts"
    )
    allowed_df = limit_shared(burst_df, Quota(5_000)).filter("allowed")
    assert tuple(allowed_df.selectExpr("count(*)", "max(request_id)").first()) == (
        5_000,
        4_999,
    )


def reference_rate_limit_decisions(timestamps, limit, window):
    """Yield the fixed-window, sliding-window and token-bucket decisions and the release time for each request.

    The requests belong to a single caller. All times are in microseconds.
    """
    fixed, sliding, tokens, last_ts, release_ts = (
        [],
        [],
        Fraction(limit),
        timestamps[0],
        -math.inf,
    )
    for ts in timestamps:
        fixed = [prev_ts for prev_ts in fixed if prev_ts // window == ts // window]
        sliding = [prev_ts for prev_ts in sliding if ts - prev_ts < window]
        tokens = min(limit, tokens + Fraction((ts - last_ts) * limit, window))
        last_ts = ts
        allowed = len(fixed) < limit, len(sliding) < limit, tokens >= 1
        fixed, sliding, tokens = (
            fixed + [ts] * allowed[0],
            sliding + [ts] * allowed[1],
            tokens - allowed[2],
        )
        release_ts = (
            max(ts, release_ts + Fraction(window, limit)) if allowed[2] else release_ts
        )
        yield *allowed, math.ceil(release_ts) if allowed[2] else None


@pytest.mark.parametrize(
    "tables, setting",
    [
        ("data_dir", Quota()),
        ("odd_dir", Quota()),
        ("odd_dir", Quota(3, 7)),
        ("empty_dir", Quota()),
    ],
)
def test_all_strategies_match_sequential_reference(spark, request, tables, setting):
    input_dir = request.getfixturevalue(tables)
    expected = {}
    request_log = run_duckdb(
        input_dir,
        "SELECT caller, epoch_us(request_ts) AS time, request_id FROM api_requests ORDER BY ALL",
    )
    for _, rows in groupby(to_records(request_log), lambda row: row["caller"]):
        ids, timestamps = zip(*((row["request_id"], row["time"]) for row in rows))
        expected.update(
            zip(
                ids,
                reference_rate_limit_decisions(
                    timestamps, setting.max_requests, setting.window_seconds * 1_000_000
                ),
            )
        )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        decisions_df = replay_strategies(
            read_table(spark, input_dir, "api_requests"), setting
        )
        rows = decisions_df.selectExpr(
            "* EXCEPT (caller, release_ts)", "unix_micros(release_ts)"
        ).collect()
    assert len(rows) == len(expected) and {row[0]: row[1:] for row in rows} == expected


def test_bursts_are_counted_across_block_boundaries(spark, monkeypatch, odd_dir):
    monkeypatch.setattr(quota, "_WINDOWS_PER_BLOCK", 1)
    bursts = quota.boundary_bursts(read_table(spark, odd_dir, "api_requests"))
    assert_same_rows(bursts, run_duckdb(odd_dir, quotas_sql.BOUNDARY_BURST_AUDIT))


def test_burst_at_window_boundary_allows_twice_the_quota(spark):
    burst = quota.boundary_bursts(make_requests(spark, [9.9] * 8 + [10.1] * 8)).first()
    assert (burst.allowed_requests, burst.peak_load, burst.over_quota) == (10, 10, 5)


@pytest.mark.parametrize("setting", [(0, 10), (5, 0)])
def test_quota_rejects_zero_limit_or_window(setting):
    with pytest.raises(ValueError):
        Quota(*setting)
