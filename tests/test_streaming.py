"""Test that streaming jobs match batch results with out-of-order input, multiple micro-batches, restarts and crashes."""

import json
import random
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tests.odd_tables import (
    DOMAINS,
    serialize_event,
    at,
    format_iso_timestamp,
    make_session_event,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    run_duckdb,
    to_records,
    write_rows,
)
from tillquant.feeds import SESSIONS, TICKS
from tillquant.model.calls import answer_calls
from tillquant.model.classifier import BoostingParams, PurchaseModel
from tillquant.operators.validation import session_rules, tick_rules
from tillquant.plans import (
    evaluation_sql,
    feeds_sql,
    quotas_sql,
    shoppers,
    shoppers_sql,
)
from tillquant.session import session_settings
from tillquant.sources.messages import decode_events
from tillquant.sources.storage import checkpoint_dataframe
from tillquant.sources.tables import SCHEMAS, read_table, stream_parquet, stream_table
from tillquant.sources.topics import FolderTopic
from tillquant.streaming import feeds, models, quota, runner, sinks
from tillquant.streaming.features import maintain_user_features
from tillquant.streaming.runner import StreamTarget
from tillquant.streaming.sinks import KeyedTable


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new input file and runs the job until all available data is processed."""

    def run(table, start_job, rows):
        write_rows(
            str(tmp_path / "in" / f"{len(list(tmp_path.glob('in/*')))}.parquet"),
            table,
            rows,
        )
        stream = stream_parquet(
            spark, str(tmp_path / "in"), SCHEMAS[table], files_per_batch=1
        )
        job = start_job(stream, StreamTarget(str(tmp_path / "out")))
        job.wait()
        return job

    return run


@pytest.fixture
def replay(deliver, odd_rows, monkeypatch):
    """Return a helper that streams a table in three files, stopping the job after the first and crashing it on the second.

    The crash occurs after the output is written but before Spark commits the micro-batch, so that batch runs twice.
    """

    def run(table, start_job, order=None, dying_query=0):
        rows = odd_rows[table]
        rows = (
            sorted(rows, key=order)
            if order
            else random.Random(5).sample(rows, len(rows))
        )
        chunk_size, writers = len(rows) // 3, []

        def failing_foreach_batch(writer, process_batch):
            def process_then_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise RuntimeError("planned crash")

            writers.append(writer)
            return original_foreach_batch(
                writer,
                process_then_fail if len(writers) > dying_query else process_batch,
            )

        original_foreach_batch = DataStreamWriter.foreachBatch
        deliver(table, start_job, rows[:chunk_size])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="planned crash"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            deliver(table, start_job, rows[chunk_size : 2 * chunk_size])
        return deliver(table, start_job, rows[2 * chunk_size :]).read()

    return run


def count_parquet_rows(directory):
    return sum(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))


def test_consume_is_idempotent_on_batch_retry(deliver, odd_rows, odd_dir, tmp_path):
    def start_job(stream, target):
        return feeds.consume(stream, TICKS, target)

    deliver("tick_messages", start_job, odd_rows["tick_messages"][:100])
    # Simulate a crash between writing the batch and committing it to the checkpoint.
    for commit_file in (tmp_path / "out" / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    job = deliver("tick_messages", start_job, odd_rows["tick_messages"][100:])
    assert [progress.batchId for progress in job.query.recentProgress] == [0, 1]
    assert_same_rows(job.read(), run_duckdb(odd_dir, feeds_sql.CONSUME_TICK_TOPIC))


def test_forward_recovers_from_crash_after_append(
    spark, deliver, odd_rows, odd_dir, tmp_path, monkeypatch
):
    rows = odd_rows["session_events"]
    topic = FolderTopic(str(tmp_path / "topic"))
    original_append = FolderTopic.append

    def start_job(stream, target):
        return feeds.forward(stream, SESSIONS, topic, target)

    def append_then_fail(*args):
        original_append(*args)
        raise RuntimeError("planned crash")

    first_batch = to_records(
        deliver("session_events", start_job, rows[:200]).read().orderBy("msg_offset")
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned crash"
    ):
        patch.setattr(FolderTopic, "append", append_then_fail)
        deliver("session_events", start_job, rows[200:400])
    messages = deliver("session_events", start_job, rows[400:]).read()

    events = decode_events(messages, SESSIONS).select(*SESSIONS.columns)
    assert_same_rows(events, read_table(spark, odd_dir, "session_events"), tolerance=0)
    assert [row for _, row in sorted(index_by_key(messages, "msg_offset").items())][
        :200
    ] == first_batch
    assert json.loads((tmp_path / "out" / "sent.json").read_text()) == {
        "batch": 2,
        "messages": len(rows),
    }


def test_sequential_producers_both_append_to_folder_topic(
    spark, odd_dir, odd_rows, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    for name in ("one", "other"):
        target = StreamTarget(str(tmp_path / name))
        feeds.forward(
            stream_table(spark, odd_dir, "gold_ticks"), TICKS, topic, target
        ).wait()
    assert len(index_by_key(topic.read(spark), "msg_offset")) == 2 * len(
        odd_rows["gold_ticks"]
    )


@pytest.mark.parametrize(
    "table, start, sql",
    [
        pytest.param(
            "session_messages",
            lambda stream, target: feeds.watch_rules(
                stream, SESSIONS, session_rules(DOMAINS["session"]), target
            ),
            feeds_sql.STREAM_SESSION_RULE_COUNTS,
            id="rules",
        ),
        pytest.param(
            "session_messages",
            lambda stream, target: feeds.watch_throughput(stream, SESSIONS, target),
            feeds_sql.SESSION_THROUGHPUT,
            id="throughput",
        ),
        pytest.param(
            "session_messages",
            feeds.watch_funnel,
            shoppers_sql.STREAM_HOURLY_FUNNEL,
            id="funnel",
        ),
        pytest.param(
            "api_requests", quota.track_usage, quotas_sql.STREAM_QUOTA_USAGE, id="usage"
        ),
        pytest.param(
            "outcome_log",
            models.track_accuracy,
            evaluation_sql.STREAM_DAILY_MODEL_METRICS,
            id="accuracy",
        ),
    ],
)
def test_stream_matches_batch(replay, odd_dir, table, start, sql):
    assert_same_rows(replay(table, start), run_duckdb(odd_dir, sql))


@pytest.mark.parametrize("dying_query", [0, 1])
def test_features_are_correct_after_either_query_crashes(
    spark, replay, odd_dir, monkeypatch, dying_query
):
    monkeypatch.setattr(sinks, "SEGMENTS_PER_MERGE", 2 + dying_query)
    start_job = partial(
        maintain_user_features, read_table(spark, odd_dir, "session_events")
    )
    features_df = replay("session_messages", start_job, dying_query=dying_query)
    assert_same_rows(
        features_df, run_duckdb(odd_dir, shoppers_sql.STREAM_FEATURE_UPSERT)
    )


def test_single_message_updates_only_one_user(spark, odd_dir, tmp_path):
    (tmp_path / "in").mkdir()
    messages = stream_parquet(spark, str(tmp_path / "in"), SCHEMAS["session_messages"])
    output_dir = tmp_path / "out"
    archive = read_table(spark, odd_dir, "session_events")
    job = maintain_user_features(
        archive, messages, StreamTarget(str(output_dir), "1 second")
    )
    try:
        for rows in ([], [_make_message(1, at(0))]):
            count_before = count_parquet_rows(output_dir / "user_features")
            write_rows(str(tmp_path / "draft.parquet"), "session_messages", rows)
            (tmp_path / "draft.parquet").rename(
                tmp_path / "in" / f"{len(rows)}.parquet"
            )
            job.feeder.processAllAvailable()
            job.query.processAllAvailable()
    finally:
        job.stop()
    assert count_parquet_rows(output_dir / "user_features") == count_before + 1
    for query in (job.feeder, job.query):
        last_progress = [
            progress for progress in query.recentProgress if progress.numInputRows
        ][-1]
        (state,) = last_progress.stateOperators
        assert (
            last_progress.numInputRows <= 2
            and state.numRowsUpdated == 1 < state.numRowsTotal
        )


def test_initial_run_upserts_only_users_with_messages(spark, deliver, tmp_path):
    # All events and messages here, including the malformed ones, are synthetic.
    archived_events = [
        make_session_event(user_id=user)
        for user in ("quiet", "quiet", "", "busy", None)
    ]
    payloads = [
        serialize_event(make_session_event(user_id=user))
        for user in ("busy", "busy", "new")
    ] + [None, b"", b"{", b"{}"]
    messages = [
        (offset, at(0), None, value, 0) for offset, value in enumerate(payloads)
    ]
    input_dir = str(tmp_path / "data")
    for name, rows in (
        ("session_events", archived_events),
        ("session_messages", messages),
    ):
        write_rows(f"{input_dir}/{name}.parquet", name, rows)
    archive = read_table(spark, input_dir, "session_events")
    job = deliver(
        "session_messages", partial(maintain_user_features, archive), messages
    )

    assert_same_rows(
        job.read(), run_duckdb(input_dir, shoppers_sql.STREAM_FEATURE_UPSERT)
    )
    snapshot_df, changes_df = (
        spark.read.parquet(str(path))
        for path in sorted(tmp_path.glob("out/user_features/segment=*"))
    )
    assert_same_rows(
        snapshot_df.drop("batch"), run_duckdb(input_dir, shoppers_sql.USER_FEATURES)
    )
    assert index_by_key(changes_df, "user_id").keys() == {"busy", "new", None}
    assert [
        progress.stateOperators[0].numRowsUpdated
        for progress in job.query.recentProgress
    ] == [3]


def test_large_archive_increases_state_partitions_and_is_not_reread_on_restart(
    spark, deliver, odd_dir, odd_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "ROWS_PER_TASK", len(odd_rows["session_events"]) / 9.5)
    archive = read_table(spark, odd_dir, "session_events")
    messages = odd_rows["session_messages"]
    failing_archive = archive.filter("assert_true(length(user_id) < 0) IS NULL")
    deliver("session_messages", partial(maintain_user_features, archive), messages[::2])
    features_df = deliver(
        "session_messages",
        partial(maintain_user_features, failing_archive),
        messages[1::2],
    ).read()
    assert_same_rows(
        features_df, run_duckdb(odd_dir, shoppers_sql.STREAM_FEATURE_UPSERT)
    )
    for query_dir in ("out", "out/tallying"):
        assert len(list(tmp_path.glob(f"{query_dir}/checkpoint/state/0/[0-9]*"))) == 10
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_features_bootstrap_from_empty_archive(spark, odd_dir, empty_dir, tmp_path):
    archive = read_table(spark, empty_dir, "session_events")
    messages = stream_table(spark, odd_dir, "session_messages")
    features_df = maintain_user_features(
        archive, messages, StreamTarget(str(tmp_path))
    ).result()
    assert_same_rows(
        features_df, run_duckdb(odd_dir, shoppers_sql.TOPIC_FEATURE_EXPORT)
    )


def test_deduplicates_events_and_quarantines_unreadable_messages(
    spark, replay, odd_dir, tmp_path
):
    events = replay(
        "session_messages",
        lambda stream, target: feeds.land_once(stream, SESSIONS, target),
    )
    assert_same_rows(events, run_duckdb(odd_dir, feeds_sql.STREAM_DROP_REDELIVERIES))
    unreadable_sql = f"""FROM session_messages SEMI JOIN (FROM ({feeds_sql.CONSUME_SESSION_TOPIC}) WHERE NOT readable)
                     USING (msg_partition, msg_offset)"""
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_same_rows(quarantine.drop("batch"), run_duckdb(odd_dir, unreadable_sql))


def test_deduplication_state_stores_only_hashes_of_readable_events(
    spark, deliver, tmp_path
):
    rows = [
        _make_message(1, at(0)),
        (2, *_make_message(1, at(0))[1:]),
        (3, at(0), None, b"no JSON", 0),
    ]
    deliver(
        "session_messages",
        lambda stream, target: feeds.land_once(stream, SESSIONS, target),
        rows,
    )
    (state,) = (
        spark.read.format("statestore")
        .load(str(tmp_path / "out" / "checkpoint"))
        .collect()
    )
    assert [len(field) for field in state.key] == [32] and len(state.value) == 2


def test_deduplication_reads_input_once_and_distinguishes_near_duplicates(
    spark, deliver, tmp_path
):
    # All messages here, including the malformed ones, are synthetic.
    duplicates = [
        b'{"event_id": "a", "cart_total": -0.0}',
        b'{"cart_total": 0, "event_id": "a", "os": null}',
    ] * 20
    edge_cases = [
        b'{"event_id": "a"}',
        b'{"event_id": "", "cart_total": -0.0}',
        b"{}",
        b'{"extra": 1}',
    ]
    malformed = [None, b"", b"{", b"{"]
    rows = [
        (offset, at(0), None, value, 0)
        for offset, value in enumerate(malformed + duplicates + edge_cases)
    ]
    job = deliver(
        "session_messages",
        lambda stream, target: feeds.land_once(stream, SESSIONS, target),
        rows,
    )
    event_counts = Counter(
        map(tuple, job.read().selectExpr("event_id", "STRING(cart_total)").collect())
    )
    assert event_counts == Counter(
        [("a", "0.0"), ("a", None), ("", "0.0"), (None, None)]
    )
    quarantine = index_by_key(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")), "msg_offset"
    )
    assert {offset: row["msg_value"] for offset, row in quarantine.items()} == dict(
        enumerate(malformed)
    )
    assert [progress.numInputRows for progress in job.query.recentProgress] == [
        len(rows)
    ]


def test_identical_messages_are_partitioned_evenly(spark):
    duplicates_df = spark.range(8_000).selectExpr(
        "0 AS msg_partition", "id AS msg_offset", "'same' AS msg_value"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = (
            runner.share_stream_scan(duplicates_df, ["msg_value"])
            .rdd.glom()
            .map(len)
            .collect()
        )
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1_200


def test_late_ticks_do_not_overwrite_newer_quotes(spark, replay, odd_dir, tmp_path):
    rules = tick_rules(DOMAINS["tick"])
    quotes = replay(
        "tick_messages",
        lambda stream, target: feeds.track_quotes(stream, rules, target),
    )
    assert_same_rows(quotes, run_duckdb(odd_dir, feeds_sql.STREAM_LATEST_QUOTES))
    rejected = index_by_key(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")),
        "msg_partition",
        "msg_offset",
    )
    assert {("unreadable",), ("spread",)} < {
        tuple(row["reasons"]) for row in rejected.values()
    }
    assert all(row["reasons"] for row in rejected.values())


@pytest.mark.parametrize(
    "table, start, sql",
    [
        pytest.param(
            "api_requests", quota.track_usage, quotas_sql.STREAM_QUOTA_USAGE, id="usage"
        ),
        pytest.param(
            "session_messages",
            lambda stream, target: feeds.land_once(stream, SESSIONS, target),
            feeds_sql.STREAM_DROP_REDELIVERIES,
            id="land_once",
        ),
        pytest.param(
            "tick_messages",
            lambda stream, target: feeds.track_quotes(
                stream, tick_rules(DOMAINS["tick"]), target
            ),
            feeds_sql.STREAM_LATEST_QUOTES,
            id="quotes",
        ),
    ],
)
def test_batch_is_recomputed_deterministically_after_cache_loss(
    spark, replay, odd_dir, monkeypatch, table, start, sql
):
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    assert_same_rows(replay(table, start), run_duckdb(odd_dir, sql))


def test_time_ordered_requests_match_batch_decisions(replay, odd_dir):
    decisions = replay(
        "api_requests", quota.enforce_quota, order=lambda row: (row[2], row[0])
    )
    assert_same_rows(decisions, run_duckdb(odd_dir, quotas_sql.RATE_LIMIT_PER_CALLER))


def test_out_of_order_requests_match_batch_quota_usage(replay, odd_dir, odd_rows):
    decisions = index_by_key(replay("api_requests", quota.enforce_quota), "request_id")
    allowed_counts = Counter(
        (r["caller"], r["window_start"].replace(tzinfo=None))
        for r in decisions.values()
        if r["allowed"]
    )
    usage = to_records(run_duckdb(odd_dir, quotas_sql.STREAM_QUOTA_USAGE))
    assert len(decisions) == len(odd_rows["api_requests"])
    assert allowed_counts == {
        (row["caller"], row["window_start"]): row["used"] for row in usage
    }


def test_each_scoring_request_gets_exactly_one_response(spark, replay, odd_dir):
    model = PurchaseModel.fit(
        checkpoint_dataframe(shoppers.user_features(spark, odd_dir)),
        BoostingParams(trees=2, depth=2),
    )
    responses = replay(
        "scoring_requests",
        lambda stream, target: models.serve_predictions(stream, model, target),
    )
    assert_same_rows(
        responses, answer_calls(read_table(spark, odd_dir, "scoring_requests"), model)
    )


def _make_message(number, instant):
    return (
        number,
        instant,
        None,
        serialize_event(
            make_session_event(
                event_time=format_iso_timestamp(instant), event_id=f"evt_{number}"
            )
        ),
        0,
    )


@pytest.mark.parametrize(
    "table, row, start, counted",
    [
        (
            "api_requests",
            lambda number, instant: (number, "x", instant),
            quota.track_usage,
            "sum(requests)",
        ),
        (
            "outcome_log",
            lambda number, instant: (number, 1, None, instant, 0.9, 1),
            models.track_accuracy,
            "sum(tp)",
        ),
        ("session_messages", _make_message, feeds.watch_funnel, "sum(total_events)"),
        (
            "session_messages",
            _make_message,
            lambda s, target: feeds.watch_throughput(s, SESSIONS, target),
            "sum(messages)",
        ),
        (
            "session_messages",
            _make_message,
            lambda s, target: feeds.land_once(s, SESSIONS, target),
            "count(*)",
        ),
    ],
    ids=["usage", "accuracy", "funnel", "throughput", "land_once"],
)
def test_late_rows_are_not_dropped(deliver, table, row, start, counted):
    far_future_seconds = 75 * 365 * 86_400
    deliver(
        table,
        start,
        [row(1, at(3_598)), row(2, at(3_600)), row(3, at(far_future_seconds))],
    )
    job = deliver(table, start, [row(4, at(3_599)), row(5, at(-86_400))])
    assert job.read().selectExpr(counted).first()[0] == 5


@pytest.mark.parametrize(
    "start, table",
    [(quota.enforce_quota, "decisions"), (quota.track_usage, "quota_usage")],
)
def test_state_updates_and_output_rows_per_batch_stay_constant_within_an_hour(
    spark, tmp_path, start, table
):
    for batch_id in range(6):
        rows = [
            (10 * batch_id + caller, str(caller), at(10 * batch_id))
            for caller in range(10)
        ]
        write_rows(str(tmp_path / "in" / f"{batch_id}.parquet"), "api_requests", rows)
    stream = stream_parquet(
        spark, str(tmp_path / "in"), SCHEMAS["api_requests"], files_per_batch=1
    )
    job = start(stream, StreamTarget(str(tmp_path / "out")))
    job.wait()
    assert [
        progress.stateOperators[0].numRowsUpdated
        for progress in job.query.recentProgress
    ] == [10] * 6
    assert [
        count_parquet_rows(partition_dir)
        for partition_dir in (tmp_path / "out" / table).glob("*=*")
    ] == [10] * 6


@pytest.fixture
def open_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "SEGMENTS_PER_MERGE", 2)
    return partial(
        KeyedTable,
        spark,
        str(tmp_path),
        StructType.fromDDL("name string, value int"),
        ["name"],
    )


def upsert(spark, table, batch_id, name):
    table.upsert(
        spark.sql("SELECT STRING(?) AS name, ? AS value", [name, batch_id]), batch_id
    )


def test_compaction_keeps_latest_rows_without_breaking_in_flight_reads(
    spark, open_table, tmp_path
):
    table, expected = open_table(), {}
    for batch_id, name in enumerate(["a", None, "b", None, "a", "c"]):
        snapshot_df = table.read()
        upsert(spark, table, batch_id, name)
        assert dict(snapshot_df.collect()) == expected
        expected[name] = batch_id
    upsert(spark, table, 5, "a batch that is run again")
    assert dict(table.read().collect()) == expected
    segments = {
        segment_dir.name.removeprefix("segment=")
        for segment_dir in tmp_path.glob("segment=*")
    }
    assert segments == {"0_3_2", "4_5_1", "4_4_0", "5_5_0"}


def test_segments_from_previous_run_are_listed_as_superseded_but_not_deleted(
    spark, open_table, tmp_path
):
    upsert(spark, open_table(), 0, "a")
    table = open_table()
    for batch_id in (1, 2, 3):
        upsert(spark, table, batch_id, "a")
    assert dict(table.read().collect()) == {"a": 3}
    assert (
        f"{tmp_path}/segment=0_0_0" in table.superseded()
        and not (tmp_path / "segment=1_1_0").exists()
    )


def test_keyed_table_limits_rows_per_file(spark, tmp_path):
    df = spark.range(0, 250_000, 1, 1).selectExpr("id", "0 AS value")
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"])
    table.upsert(df, 0)
    table.upsert(df.filter("id % 5 = 0").selectExpr("id", "1 AS value"), 1)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("segment=*/*.parquet")
        )
        <= 100_000
    )
    assert tuple(table.read().selectExpr("count(*)", "sum(value)").first()) == (
        250_000,
        50_000,
    )
