import csv
import logging

import pytest

from tests.odd_tables import DOMAINS, at, format_iso_timestamp, make_session_event
from tests.support import assert_same_rows, index_by_key
from tillquant.feeds import SESSIONS
from tillquant.jobs.features import build_clean_user_features, export_topic_features
from tillquant.operators.features import USER_FEATURE_TYPES, user_features
from tillquant.operators.validation import session_rules
from tillquant.operators.visits import sessionize_visits
from tillquant.sources.tables import read_table, table_path
from tillquant.sources.topics import FolderTopic


def compute_features_by_user(spark, field, values_by_user):
    events = [
        make_session_event(user_id=user, **{field: value})
        for user, values in values_by_user.items()
        for value in values
    ]
    return index_by_key(
        user_features(spark.createDataFrame(events, SESSIONS.schema)), "user_id"
    )


def test_funnel_ratios_and_label(spark):
    features = compute_features_by_user(
        spark,
        "event_type",
        {
            "buyer": ["search"] * 7
            + ["add_to_cart"] * 10
            + ["purchase"]
            + ["wishlist"] * 30,
            "browser": ["add_to_cart", "PURCHASE", None],
        },
    )
    columns = (
        "total_events",
        "add_to_cart_ratio",
        "search_to_cart_ratio",
        "did_purchase",
    )
    assert [features["buyer"][name] for name in columns] == [48, 0.2083, 1.4286, 1]
    assert [features["browser"][name] for name in columns] == [3, 0.3333, 0.0, 0]


def test_mode_counts_nulls_and_breaks_ties_by_smallest_string(spark):
    devices = {
        "tie": ["b", "Z", None],
        "silent": [None, None, "a"],
        "wide": ["🌿", "Ｏ"],
        None: ["a"],
    }
    primary_devices = {
        user: row["primary_device"]
        for user, row in compute_features_by_user(spark, "device", devices).items()
    }
    assert primary_devices == {"tie": "Z", "silent": None, "wide": "Ｏ", None: None}


@pytest.mark.parametrize(
    "usual", [{}, {"device": ["mobile", "it's \\ odd", ""], "os": ["iOS"]}]
)
def test_features_are_independent_of_frequent_value_hints(spark, odd_dir, usual):
    events_df = read_table(spark, odd_dir, "session_events")
    assert_same_rows(
        user_features(events_df, usual), user_features(events_df), tolerance=0
    )


def test_is_member_requires_at_least_half_of_all_events(spark):
    flags = {"half": [True, False], "outvoted": [True, None, None], "unknown": [None]}
    membership = {
        user: row["is_member"]
        for user, row in compute_features_by_user(spark, "is_member", flags).items()
    }
    assert membership == {"half": 1, "outvoted": 0, "unknown": None}


def test_avg_price_is_exact_and_handles_extreme_values(spark):
    prices = {
        "up": [1.0, 1.01],
        "down": [-1.0, -1.01, None],
        "none": [None],
        "large": [9e15] * 2,
        "huge": [1e300, 0.0],
    }
    avg_prices = {
        user: row["avg_product_price"]
        for user, row in compute_features_by_user(
            spark, "product_price", prices
        ).items()
    }
    assert avg_prices == {
        "up": 1.01,
        "down": -1.01,
        "none": None,
        "large": 9e15,
        "huge": 5e299,
    }


def test_avg_price_avoids_double_rounding_at_any_magnitude(spark):
    prices = {
        "billion": [1000000000.01, 0.06],
        "fine": [1.0049996],
        "finest": [-1.0049999999999997],
        "cancelling": [1e15, -1e15, 0.015],
        "overflowing": [1.7e308] * 2,
    }
    avg_prices = {
        user: row["avg_product_price"]
        for user, row in compute_features_by_user(
            spark, "product_price", prices
        ).items()
    }
    assert avg_prices == {
        "billion": 500000000.04,
        "fine": 1.0,
        "finest": -1.0,
        "cancelling": 0.01,
        "overflowing": 1.7e308,
    }


def test_features_match_declared_schema_and_are_independent_of_partitioning(
    spark, odd_dir
):
    events_df = read_table(spark, odd_dir, "session_events")
    assert user_features(events_df).dtypes == list(USER_FEATURE_TYPES.items())
    assert_same_rows(
        user_features(events_df.repartition(13)), user_features(events_df), tolerance=0
    )


def test_sessionization_splits_only_on_gaps_over_30_minutes(spark):
    event_specs = [
        (0, "add_to_cart"),
        (1_800, "purchase"),
        (3_600.001, "add_to_cart"),
        (3_600.001, None),
        (5_400, "search"),
    ]
    events = [
        make_session_event(
            event_time=format_iso_timestamp(at(offset)), event_type=event_type
        )
        for offset, event_type in event_specs
    ]
    visits_df = sessionize_visits(
        spark.createDataFrame(events, SESSIONS.schema)
    ).orderBy("visit_number")
    assert [
        (row.visit_number, row.total_events, row.abandoned_cart)
        for row in visits_df.collect()
    ] == [
        (1, 2, False),
        (2, 3, True),
    ]


def test_cleaning_logs_row_counts_per_step(spark, caplog):
    events = [
        make_session_event(),
        make_session_event(),
        make_session_event(quantity=2),
        make_session_event(device="toaster"),
    ]
    with caplog.at_level(logging.INFO, "tillquant"):
        features_df = build_clean_user_features(
            spark.createDataFrame(events, SESSIONS.schema),
            session_rules(DOMAINS["session"]),
        )
    assert "Read 4 events: 1 invalid, 1 repeated, 2 kept" in caplog.text
    assert features_df.first().total_events == 2


def test_export_writes_standard_csv(spark, odd_dir, odd_rows, tmp_path, caplog):
    topic = FolderTopic(table_path(odd_dir, "session_messages"))
    output_path = tmp_path / "features.csv"
    with caplog.at_level(logging.INFO, "tillquant"):
        features_df = export_topic_features(
            spark, topic, str(output_path), single_file=True
        )
    with output_path.open(newline="") as file:
        rows = list(csv.DictReader(file))
    message_count = len(odd_rows["session_messages"])
    assert list(rows[0]) == list(USER_FEATURE_TYPES)
    assert sum(int(row["total_events"]) for row in rows) == message_count
    assert len(rows) == features_df.count()
    assert (
        f"Consumed {message_count} events" in caplog.text
        and f"Wrote {len(rows)} users" in caplog.text
    )
