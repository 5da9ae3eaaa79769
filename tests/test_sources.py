import json
import os
import random
from collections import Counter, defaultdict
from unittest.mock import MagicMock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.odd_tables import EDGE_CASE_STRINGS, serialize_event, make_session_event
from tests.support import assert_same_rows, to_records, write_rows
from tillquant.feeds import SESSIONS, TICKS
from tillquant.jobs.feeds import DeliveryError, load_jsonl, publish
from tillquant.plans.feeds import (
    publish_gold_ticks,
    publish_session_events,
    stream_publish_session_events,
)
from tillquant.session import session_settings, repartition_if_underparallelized
from tillquant.sources.files import read_csv, write_csv
from tillquant.sources.messages import decode_events
from tillquant.sources.storage import new_scratch_path, get_shared_dir
from tillquant.sources.tables import read_table, stream_table
from tillquant.sources.topics import FolderTopic, KafkaTopic, open_topic
from tillquant.streaming.feeds import consume, forward
from tillquant.streaming.runner import StreamTarget


def decode(spark, *values):
    return to_records(
        decode_events(
            spark.createDataFrame([(value,) for value in values], "msg_value binary"),
            SESSIONS,
        )
    )


def test_payload_is_unreadable_unless_single_valid_json_object(spark):
    # Synthetic payloads, intentionally malformed.
    malformed = [
        None,
        b"",
        b'[{"os": "iOS"}]',
        b'{"os": "iOS"',
        b'{"os": "iOS",}',
        b'{"os": "iOS"} x',
        b'{"os": "iOS"}, {}',
        b'{"os": "iOS"}]',
        b"{'os': 'iOS'}",
        b'{"os": "iOS", "cart_total": NaN}',
        b'{"os": "raw\nbreak"}',
        b'{"os": "iOS", "device": "\xc3"}',
        b'{"os": "iOS", "extra": "\\q"}',
    ]
    for row in decode(spark, *malformed):
        assert row["readable"] is False, row["msg_value"]
        assert all(row[column] is None for column in SESSIONS.columns)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = [
        ("quantity", '"2"', None),
        ("quantity", "1.5", None),
        ("quantity", "2147483648", None),
        ("quantity", "true", None),
        ("quantity", "-2147483648", -(2**31)),
        ("cart_total", "12", 12.0),
        ("cart_total", "1.25e2", 125.0),
        ("cart_total", "0.30000000000000004", 0.1 + 0.2),
        ("cart_total", '"NaN"', None),
        ("cart_total", "1e999", None),
        ("cart_total", '{"a": 1}', None),
        ("is_member", "1", None),
        ("is_member", '"true"', None),
        ("product_id", "40417", "40417"),
        ("product_id", "[1,true]", "[1,true]"),
        ("product_id", '" Padded "', " Padded "),
    ]
    messages = [
        f'{{"{field}": {text}, "os": "iOS", "DEVICE": "x"}}'.encode()
        for field, text, _ in cases
    ]
    for (field, text, expected), row in zip(cases, decode(spark, *messages)):
        assert (row["readable"], row[field], row["os"], row["device"]) == (
            True,
            expected,
            "iOS",
            None,
        ), text


def test_decoding_fuzzed_messages_matches_strict_json_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    # Synthetic payloads: valid messages with a few bytes randomly mutated.
    rng, messages = random.Random(2), []
    for _ in range(4_000):
        message = bytearray(
            serialize_event(
                make_session_event(**rng.choice([{}, {"debug": {"os": ["}", 1]}}]))
            )
        )
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice(
                [0, len(message) - 1, len(message), *rng.sample(range(len(message)), 9)]
            )
            message[pos : pos + rng.randint(0, 3)] = rng.choices(
                b'{}[]",:\\ \n09.-ex\xff', k=rng.randint(0, 2)
            )
        messages.append(bytes(message))

    accepted_types = {"int": (int,), "double": (int, float), "boolean": (bool,)}
    for row in decode(spark, *messages):
        try:
            event = json.loads(
                row["msg_value"].decode(), parse_constant=reject_constant
            )
        except ValueError:
            event = None
        assert row["readable"] == isinstance(event, dict), row["msg_value"]
        for column, dtype in SESSIONS.types.items() if row["readable"] else ():
            json_value = event.get("timestamp" if column == "event_time" else column)
            if dtype in accepted_types:
                assert row[column] == (
                    json_value if type(json_value) in accepted_types[dtype] else None
                ), row["msg_value"]
            elif json_value is None or isinstance(json_value, str):
                assert row[column] == json_value, row["msg_value"]


@pytest.mark.parametrize(
    "query, feed",
    [
        (publish_session_events, SESSIONS),
        (stream_publish_session_events, SESSIONS),
        (publish_gold_ticks, TICKS),
    ],
)
def test_published_messages_round_trip_to_archive_rows(
    spark, odd_dir, odd_rows, query, feed
):
    parsed_events = Counter()
    partitions_by_key = defaultdict(set)
    for message in to_records(query(spark, odd_dir)):
        event = json.loads(message["msg_value"])
        event["event_time"] = event.pop("timestamp", None)
        assert message["msg_key"] == event.get(feed.key)
        assert all(
            message[field] == event.get(field)
            for field in message.keys() & set(feed.columns)
        )
        parsed_events[tuple(map(event.get, feed.columns))] += 1
        partitions_by_key[message["msg_key"]].add(message["msg_partition"])
    assert parsed_events == Counter(
        tuple(event.values()) for event in odd_rows[feed.archive]
    )
    assert all(
        len(partitions) == 1 and partitions < {0, 1, 2}
        for partitions in partitions_by_key.values()
    )


def test_folder_topic_assigns_unique_offsets_across_appends(spark, odd_dir, tmp_path):
    ticks = read_table(spark, odd_dir, "gold_ticks")
    topic = FolderTopic(str(tmp_path / "topic"))
    sent_counts = [
        publish(batch_df, TICKS, topic)
        for batch_df in (ticks.limit(0), ticks, ticks.repartition(3))
    ]
    assert sent_counts == [0, ticks.count(), ticks.count()]
    assert topic.read(spark).select("msg_offset").distinct().count() == sum(sent_counts)


def test_consumer_started_on_empty_folder_topic_receives_new_messages(
    spark, odd_dir, tmp_path
):
    (tmp_path / "topic").mkdir()
    ticks = read_table(spark, odd_dir, "gold_ticks")
    topic = FolderTopic(str(tmp_path / "topic"))
    job = consume(
        topic.follow(spark),
        TICKS,
        StreamTarget(str(tmp_path / "out"), interval="1 second"),
    )
    try:
        publish(ticks, TICKS, topic)
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert_same_rows(job.result().select(*TICKS.columns), ticks, tolerance=0)


def test_failed_publish_raises_delivery_error(spark, odd_dir, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(DeliveryError):
        publish(
            read_table(spark, odd_dir, "gold_ticks"),
            TICKS,
            FolderTopic(str(tmp_path / "file" / "topic")),
        )


def test_kafka_topic_reads_earliest_to_latest_and_compresses_writes():
    topic = open_topic("shop", "broker.invalid:9092")
    session = MagicMock()
    messages = MagicMock()
    assert topic == KafkaTopic("broker.invalid:9092", "shop")
    session.sparkContext.defaultParallelism = 64
    topic.read(session)
    topic.follow(session)
    topic.append(messages)
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
    }
    source_options = {
        **common_options,
        "subscribe": "shop",
        "startingOffsets": "earliest",
        "minPartitions": 64,
    }
    session.read.load.assert_called_once_with(**source_options, endingOffsets="latest")
    session.readStream.load.assert_called_once_with(**source_options)
    sink_options = {
        **common_options,
        "topic": "shop",
        "kafka.compression.type": "lz4",
        "kafka.linger.ms": 5,
    }
    messages.selectExpr().write.save.assert_called_once_with(**sink_options)


def assert_csv_round_trip(spark, output_dir, texts):
    rows = [(text, i, text) for i, text in enumerate(texts)]
    schema = "first string, number int, last string"
    write_csv(spark.createDataFrame(rows, schema), str(output_dir))
    assert Counter(
        map(tuple, read_csv(spark, str(output_dir), schema).collect())
    ) == Counter(rows)


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    quoting = ['"', '""', "\\", '\\"']
    control = ["a\r\nb", "a\rb", "\n", "\r", "\t", "\0", "\0x", "﻿x"]
    assert_csv_round_trip(
        spark,
        tmp_path,
        [*EDGE_CASE_STRINGS, *quoting, *control, "first", "#x", "x" * 50_000],
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text('",\\\r\n #a é', max_size=6), min_size=100, max_size=200
    )
)
def test_csv_round_trips_arbitrary_special_characters(spark, tmp_path_factory, texts):
    assert_csv_round_trip(spark, tmp_path_factory.mktemp("csv"), texts)


def test_single_file_csv_overwrites_target_and_leaves_no_temp_files(spark, tmp_path):
    target = tmp_path / "users.csv"
    for row_count in (0, 50, 3):
        write_csv(
            spark.range(row_count).selectExpr("id", "id / 2 AS half"),
            str(target),
            single_file=True,
        )
        assert len(target.read_text().splitlines()) == row_count + 1
    assert os.listdir(tmp_path) == ["users.csv"]
    assert read_csv(spark, str(target)).dtypes == [("id", "int"), ("half", "double")]


def test_load_jsonl_quarantines_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    valid = [
        serialize_event(make_session_event()),
        serialize_event(make_session_event()),
        b"{}",
    ]
    malformed = [b"[]", b'{"cut', b"timed out"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.jsonl").write_bytes(
        b"\r\n".join([valid[0], b"", malformed[0], b" \t"])
    )
    (tmp_path / "in" / "b.jsonl").write_bytes(b"\n".join([*malformed[1:], *valid[1:]]))
    events = to_records(
        load_jsonl(spark, str(tmp_path / "in"), SESSIONS, str(tmp_path / "out"))
    )
    assert sorted(events, key=str) == [
        make_session_event(),
        make_session_event(),
        dict.fromkeys(SESSIONS.columns),
    ]
    assert {
        row.line.encode()
        for row in spark.read.parquet(str(tmp_path / "out" / "bad_lines")).collect()
    } == set(malformed)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in new_scratch_path(spark, "x")
        != new_scratch_path(spark, "x")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    session = MagicMock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_folder_topic_append_does_not_buffer_messages_in_memory(spark, tmp_path):
    sc = spark.sparkContext
    topic = FolderTopic(str(tmp_path / "topic"))
    messages = spark.range(0, 3_000, 1, 2).selectExpr(
        "BINARY(STRING(id)) AS msg_key", "BINARY('{}') AS msg_value"
    )
    sc.setLocalProperty("spark.jobGroup.id", "append")
    try:
        topic.append(messages)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("append")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert [
        store.lastStageAttempt(stage_id).peakExecutionMemory() for stage_id in stage_ids
    ] == [0]
    stored = to_records(topic.read(spark))
    assert sorted(int(row["msg_key"]) for row in stored) == list(range(3_000))
    assert {row["msg_partition"] for row in stored} == {0, 1, 2}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_stream_with_enough_partitions_is_published_without_shuffle(
    spark, tmp_path, monkeypatch
):
    sc = spark.sparkContext
    topic = FolderTopic(str(tmp_path / "topic"))
    monkeypatch.setattr(type(sc), "defaultParallelism", 12)
    users = [f"user_{i:02}" for i in range(11)]
    for user in users:
        write_rows(
            f"{tmp_path}/session_events.parquet/{user}.parquet",
            "session_events",
            [make_session_event(user_id=user)],
        )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "12"}):
        events = stream_table(spark, str(tmp_path), "session_events")
        job = forward(events, SESSIONS, topic, StreamTarget(str(tmp_path / "job")))
        job.wait()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job.query.runId))
    stages = [
        store.lastStageAttempt(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    ]
    # Round-robin repartitioning sorts rows first, so avoiding the sort means reading and writing in the same stage.
    write_stages = [stage for stage in stages if stage.outputRecords()]
    assert [
        (stage.outputRecords(), stage.shuffleReadRecords()) for stage in write_stages
    ] == [(11, 0)]
    assert sorted(row["msg_key"].decode() for row in to_records(job.read())) == users


@pytest.mark.parametrize(
    "tasks, expected", [(1, 12), (6, 12), (7, 7), (11, 11), (30, 30)]
)
def test_repartitions_only_if_at_least_half_the_cores_would_be_idle(
    spark, monkeypatch, tasks, expected
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    assert (
        repartition_if_underparallelized(
            spark.range(0, 100, 1, tasks)
        ).rdd.getNumPartitions()
        == expected
    )
