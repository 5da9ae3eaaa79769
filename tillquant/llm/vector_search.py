"""Exact top-k inner product search, using one ball tree per vector shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task searches one shard for
one block. In the first pass, each block searches a single shard. Each query's k-th hit then serves as the initial
pruning threshold for the remaining shards, which return only candidates that can still enter the top k.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillquant.llm.ball_tree import NO_SCORE, BallTree, SearchHits
from tillquant.llm.batches import expand_counts, iter_group_slices, map_group_batches
from tillquant.operators.skew import top_n_per_group
from tillquant.sources.tables import materialize

# Maximum number of vector components per shard and per block. Shards are replicated per block and blocks per shard, so
# equal sizes minimize the shuffle.
SHARD_VALUES = BLOCK_VALUES = 2**21

_QUERIES_AT_ONCE = 2_048
# Small inputs are split into smaller shards, down to this many vectors, so that every core gets one.
_SMALLEST_SHARD = 2_048
# Inner products of vectors with a squared norm below this limit fit in 64 bits.
_MAX_SQUARED_LENGTH = 9e18


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if it is null, non-finite or overflows 64 bits."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 20
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; see ``quantize``. A query never matches the
    vector with its own id. Ranks start at 1 and ties are broken by the smaller id. A query returns fewer than ``k``
    rows only if there are fewer candidates.

    Rows are dropped if the id, the vector or any component is null, or if the norm is so large that a score could
    overflow 64 bits. Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are
    zero-padded. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = materialize(_clean_vectors(vectors), "vectors")
    queries = materialize(_clean_vectors(queries), "queries")
    n_shards, n_blocks = _choose_grid_size(vectors, queries)
    vectors = vectors.withColumn("shard", pmod(xxhash64("vec_id"), lit(n_shards)))
    queries = queries.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)))
    replicated_vectors = vectors.withColumn("block", _explode_range(n_blocks))
    is_first_pass = col("shard") == col("block") % n_shards

    def search(query_df: DataFrame, task_filter: Column) -> DataFrame:
        combined = query_df.withColumn("shard", _explode_range(n_shards)).unionByName(
            replicated_vectors, allowMissingColumns=True
        )
        tasks = combined.filter(task_filter).selectExpr(
            f"block * {n_shards} + shard AS task", "vec_id", "vector", "kth.*"
        )
        return map_group_batches(
            tasks,
            "task",
            partial(_search_shards, k=k),
            "query_id bigint, vec_id bigint, score bigint",
        )

    no_threshold = struct(
        lit(0).cast("long").alias("kth_id"), lit(int(NO_SCORE)).alias("kth_score")
    )
    hits = materialize(
        search(queries.withColumn("kth", no_threshold), is_first_pass), "first-hits"
    )
    if n_shards > 1:
        kth_hits = _rank_top_k(hits, k).filter(col("rank") == k)
        thresholds = kth_hits.selectExpr(
            "query_id AS vec_id", "struct(vec_id AS kth_id, score AS kth_score) AS kth"
        )
        bounded_queries = queries.join(thresholds, "vec_id", "left").withColumn(
            "kth", coalesce("kth", no_threshold)
        )
        hits = hits.union(search(bounded_queries, ~is_first_pass))
    return _rank_top_k(hits, k)


def _choose_grid_size(vectors: DataFrame, queries: DataFrame) -> tuple[int, int]:
    """Return the number of vector shards and the number of query blocks."""
    combined = vectors.selectExpr("vector", "false AS asks").union(
        queries.selectExpr("vector", "true")
    )
    n_vectors, n_queries, dimension = combined.selectExpr(
        "count_if(NOT asks)", "count_if(asks)", "greatest(max(size(vector)), 1)"
    ).first()
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_vectors * dimension / SHARD_VALUES),
        min(n_cores, n_vectors // _SMALLEST_SHARD),
        1,
    )
    return n_shards, max(math.ceil(n_queries * dimension / BLOCK_VALUES), 1)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    top_hits = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _clean_vectors(table: DataFrame) -> DataFrame:
    typed_df = table.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _search_shards(batch: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    """Run each task's queries against its shard. Rows with a null ``kth_score`` form the shard; the rest are queries."""
    for task_slice in iter_group_slices(batch["task"]):
        task = batch[task_slice]
        shard = task.filter(task["kth_score"].is_null())
        block = task.filter(task["kth_score"].is_valid())
        if not (len(shard) and len(block)):
            continue
        dimension = max(task["vector"].value_lengths().to_numpy().max(), 1)
        tree = BallTree(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], dimension)
        )
        for start in range(0, len(block), _QUERIES_AT_ONCE):
            queries = block[start : start + _QUERIES_AT_ONCE]
            query_ids, *thresholds = (
                queries[name].to_numpy() for name in ("vec_id", "kth_id", "kth_score")
            )
            result = tree.search(
                query_ids,
                _to_matrix(queries["vector"], dimension),
                SearchHits(*thresholds),
                k,
            )
            hits = {
                "query_id": np.repeat(query_ids, k),
                "vec_id": result.ids.ravel(),
                "score": result.scores.ravel(),
            }
            yield pa.record_batch(hits).filter(hits["score"] != NO_SCORE)


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimension), np.int64)
    matrix[expand_counts(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    return matrix
