import random
from itertools import accumulate, combinations_with_replacement

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.support import assert_same_rows
from tillquant.operators import skew
from tillquant.operators.running import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from tillquant.session import session_settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_hot_keys", [1, 100])
def test_salted_join_matches_unsalted_join_and_splits_hot_key(
    spark, monkeypatch, how, max_hot_keys
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    skewed_df = spark.range(6_000).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN 0 WHEN id > 30 THEN id % 70 END AS key"
    )
    lookup_df = spark.range(100).selectExpr("id % 50 AS key", "id AS value")
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        salted_df = skew.join_salted(skewed_df, lookup_df, ["key"], ["id"], how)
        assert_same_rows(salted_df, skewed_df.join(lookup_df, "key", how))
        assert (
            largest_partition_share(salted_df)
            < 0.25
            < 0.6
            < largest_partition_share(skewed_df.join(lookup_df, "key", how))
        )


def test_matrix_cells_appear_exactly_once_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(skew, "TILE_SIZE", 4)
    groups = {"large": range(41), "exact": range(8), "single": range(1)}
    members = spark.createDataFrame(
        [(g, n) for g, member_ids in groups.items() for n in member_ids],
        "g string, n int",
    )
    cells = skew.matrix_cells(members, ["g"], "n")
    expected = [
        (g, *pair)
        for g, member_ids in groups.items()
        for pair in combinations_with_replacement(member_ids, 2)
    ]
    assert sorted(map(tuple, cells.collect())) == sorted(expected)
    assert largest_partition_share(cells) < 0.4


@pytest.mark.parametrize("block", [None, "place DIV 7"])
def test_running_aggregates_match_sequential_scan(spark, block):
    rng = random.Random(1)
    groups = {
        key: [rng.randint(-9, 9) for _ in range(size)]
        for key, size in {"a": 300, "b": 1, None: 20}.items()
    }
    rows = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, place int, value int"
    )
    aggregates = {"total": running_sum(col("value")), "peak": running_max(col("value"))}
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        result = (
            with_running_aggregates(
                df, aggregates, ["place"], ["key"], block and expr(block)
            )
            .orderBy("place")
            .collect()
        )
    for key, values in groups.items():
        group_rows = [row for row in result if row.key == key]
        assert [row.total for row in group_rows] == list(accumulate(values))
        assert [row.peak for row in group_rows] == list(accumulate(values, max))
        assert {(row.total_all, row.peak_all) for row in group_rows} == {
            (sum(values), max(values))
        }


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(skew.collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 5 rows"):
        skew.collect_bounded(spark.range(6), 5, "rows")
