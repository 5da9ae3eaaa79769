import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, table
from tests.support import to_records
from tillquant.llm import vector_search
from tillquant.llm.ball_tree import LEAF_SIZE, NO_SCORE, BallTree, SearchHits
from tillquant.llm.vector_search import quantize, top_inner_products

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


@pytest.mark.parametrize(
    "shard_size, block_size, k", [(10_000, 1_000, 5), (300, 15, 5), (100, 1_000, 2_000)]
)
def test_search_matches_brute_force_for_any_sharding(
    spark, monkeypatch, shard_size, block_size, k
):
    monkeypatch.setattr(vector_search, "SHARD_VALUES", 4 * shard_size)
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", 4 * block_size)
    rng = random.Random(21)
    valid_rows = [
        (i, [2, 1, 0] if i % 3 == 0 else [rng.randint(-3, 3) for _ in range(3)])
        for i in range(800)
    ]
    valid_rows += [
        (-20, [0, 0, 0]),
        (-40, []),
        (-60, [1, 1, 1, 9]),
        (-80, [2**31 + 1, 3]),
        (-81, [2**31 - 1, -1]),
    ]
    invalid_rows = [
        (None, [1, 2, 3]),
        (820, None),
        (840, [1, None, 3]),
        (860, [2**62]),
        valid_rows[20],
        (20, [9, 9, 9]),
    ]
    vectors_df = table(spark, valid_rows + invalid_rows, VECTORS_SCHEMA)
    expected = brute_force.reference_top_k_inner_products(
        [row for row in valid_rows if row[0] % 20 == 0], valid_rows, k
    )
    assert_rows_equal(
        top_inner_products(vectors_df.filter("vec_id % 20 = 0"), vectors_df, k),
        expected,
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    single_row_df = table(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert (
        to_records(top_inner_products(single_row_df, empty_df))
        == to_records(top_inner_products(empty_df, single_row_df))
        == []
    )


def test_quantize_floors_and_returns_null_for_non_finite_or_overflowing_values(spark):
    embeddings_df = table(
        spark,
        [([0.5, -0.001, math.nan, math.inf, None, 1e30],)],
        "embedding array<float>",
    )
    assert embeddings_df.select(quantize(col("embedding"), 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_bounds_prune_clustered_vectors_and_score_threshold_prunes_further():
    rng = np.random.default_rng(22)
    centroids = rng.integers(-1_000, 1_000, (16, 8))
    vectors = centroids.repeat(1_024, axis=0) + rng.integers(-20, 20, (16_384, 8))
    queries = vectors[::256]
    query_ids = np.full(64, -1)
    tree = BallTree(np.arange(len(vectors)), vectors)

    _, scores = tree.search(
        query_ids, queries, SearchHits(query_ids, np.full(64, NO_SCORE)), 10
    )
    baseline_pairs = tree.scored_pairs
    assert (scores == -np.sort(-queries @ vectors.T)[:, :10]).all()
    assert baseline_pairs < len(queries) * len(vectors) / 2

    _, scores = tree.search(
        query_ids, queries, SearchHits(query_ids, 2 * scores[:, 0]), 10
    )
    assert (
        scores == NO_SCORE
    ).all() and tree.scored_pairs - baseline_pairs < baseline_pairs / 4


def test_duplicate_vectors_are_pruned_by_id_tiebreak():
    tree = BallTree(2 * np.arange(10_000), np.tile([3, -1, 2], (10_000, 1)))
    query = np.array([[1, 1, 1]])
    hits = tree.search(
        np.array([0]), query, SearchHits(np.array([7]), np.array([4])), 5
    )
    assert (
        hits.ids[hits.scores == 4].tolist() == [2, 4, 6]
        and tree.scored_pairs <= LEAF_SIZE
    )
