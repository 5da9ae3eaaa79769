"""DuckDB reference SQL for the quota queries. Expects views named after the source tables."""

from tillquant.plans.feeds_sql import EVENT_TIMESTAMP

_REQUESTS = """(
    SELECT request_id, caller, make_timestamp(epoch_us(request_ts)) AS ts,
           epoch(date_trunc('second', ts))::BIGINT AS second, time_bucket(INTERVAL 10 SECOND, ts) AS window_start
    FROM api_requests
)"""

# Replay the shared rate limiter second by second to collect the start time of each window it opens.
_WINDOWED_REQUESTS = f"""(
    WITH replay AS (
        SELECT list_reduce(
            list(DISTINCT [second] ORDER BY [second]),
            lambda opened, now: IF(now[1] > opened[-1] + 10, list_append(opened, now[1] - now[1] % 10), opened),
            [min(second) - min(second) % 10]
        ) AS opened
        FROM {_REQUESTS}
    ), windows AS (SELECT unnest(opened) + 10 AS ends FROM replay)
    SELECT request_id, ts, make_timestamp((ends - 10) * 1000000) AS window_start,
           row_number() OVER (PARTITION BY ends ORDER BY ts, request_id) AS place
    FROM {_REQUESTS} ASOF JOIN windows ON second <= ends
)"""

_USAGE_COLUMNS = """window_start + INTERVAL 10 SECOND AS window_end, count(*) AS requests, least(requests, 5) AS used,
            requests - used AS denied"""

RATE_LIMIT_REPLAY = (
    f"SELECT request_id, window_start, place <= 5 AS allowed FROM {_WINDOWED_REQUESTS}"
)

RATE_LIMIT_SHARED_QUOTA = f"""
SELECT request_id, plain.window_start, plain.allowed, plain.allowed != replay.allowed AS differs_from_replay
FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY ts, request_id) <= 5 AS allowed FROM {_REQUESTS}
) plain JOIN ({RATE_LIMIT_REPLAY}) replay USING (request_id)
"""

RATE_LIMIT_WINDOW_USAGE = f"""
SELECT window_start, {_USAGE_COLUMNS}, min(ts) FILTER (place > 5) AS first_denied_ts FROM {_WINDOWED_REQUESTS} GROUP BY window_start
"""

RATE_LIMIT_PER_CALLER = f"""
SELECT request_id, caller, window_start,
       row_number() OVER (PARTITION BY caller, window_start ORDER BY ts, request_id) <= 5 AS allowed
FROM {_REQUESTS}
"""

STREAM_RATE_LIMIT = RATE_LIMIT_PER_CALLER

STREAM_QUOTA_USAGE = f"SELECT caller, window_start, {_USAGE_COLUMNS} FROM {_REQUESTS} GROUP BY caller, window_start"

BOUNDARY_BURST_AUDIT = f"""
WITH granted AS (FROM {_REQUESTS} SEMI JOIN (FROM ({RATE_LIMIT_PER_CALLER}) WHERE allowed) USING (request_id)),
loads AS (
    SELECT a.caller, a.ts, count(*) AS load
    FROM granted a JOIN granted b
      ON a.caller IS NOT DISTINCT FROM b.caller AND b.ts > a.ts - INTERVAL 10 SECOND AND b.ts <= a.ts
    GROUP BY a.request_id, a.caller, a.ts
)
SELECT caller, count(*) AS allowed_requests, max(load) AS peak_load, first(ts ORDER BY load DESC, ts) AS peak_ts,
       count(*) FILTER (load > 5) AS over_quota
FROM loads GROUP BY caller
"""

QUOTA_SETTING_SWEEP = " UNION ALL ".join(
    f"""SELECT {limit} AS max_requests, {seconds} AS window_seconds,
               coalesce(sum(least(n, {limit})), 0)::BIGINT AS allowed,
               coalesce(sum(greatest(n - {limit}, 0)), 0)::BIGINT AS denied,
               count(DISTINCT [caller]) FILTER (n > {limit}) AS callers_denied
        FROM (SELECT caller, count(*) AS n FROM {_REQUESTS} GROUP BY caller, second // {seconds})"""
    for limit in (1, 5, 20)
    for seconds in (1, 10, 60)
)

THROTTLED_USER_ACTIVITY = f"""
WITH windows AS (
    SELECT user_id, count(*) AS n FROM session_events WHERE user_id IS NOT NULL AND {EVENT_TIMESTAMP} IS NOT NULL
    GROUP BY user_id, time_bucket(INTERVAL 10 SECOND, {EVENT_TIMESTAMP})
)
SELECT user_id, sum(n)::BIGINT AS total_events, sum(greatest(n - 5, 0))::BIGINT AS denied,
       count(*) FILTER (n > 5) AS windows_over, max(n) AS peak_events
FROM windows GROUP BY user_id HAVING max(n) > 5
"""
