"""Utilities for handling data skew, where one key accounts for a large share of a table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

ROWS_PER_SALT = 1_000
MAX_HOT_KEYS = 10_000
TILE_SIZE = 128
MAX_BROADCAST_ROWS = 200_000

_EVERY_SALT = "explode(sequence(0, coalesce(_salts, 1) - 1))"


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` above ``limit`` rows instead of exhausting driver memory."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit:,} {description}, but there are more"
        )
    return rows


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table has at most ``MAX_BROADCAST_ROWS`` rows; otherwise joins shuffle it.

    This triggers a count and ignores row width, so the table should be materialised and narrow.
    """
    return broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across the whole cluster ahead of a step that is expensive per row.

    Adaptive query execution sizes tasks by input bytes, and would coalesce a few small but expensive rows into one task.
    """
    return df.repartition(_task_count(df), *columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        lambda a, b: a & b,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    sized_like: DataFrame | None = None,
    costly: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``rows`` in proportion to their row counts.

    Only the hot keys are replicated in ``lookup``. Spark's skew join optimisation does not help here, because it skips
    joins whose other side comes directly from an aggregation.

    Args:
        spread_by: Columns of ``rows`` that vary within a key. Their hash is the salt, so retries are deterministic.
        sized_like: A DataFrame with about the same key counts as ``rows`` that is cheaper to scan.
        costly: Whether expensive per-row work follows. If so, ``spread`` repartitions both sides regardless of size.
        key_counts: Precomputed row counts, as the key columns and ``count``.
    """
    if key_counts is None:
        key_counts = (rows if sized_like is None else sized_like).groupBy(*keys).count()
    hot_keys = _find_hot_keys(key_counts, keys, ROWS_PER_SALT)
    join_keys = [*keys, "_salt"]
    salted = rows.join(hot_keys, list(keys), "left").selectExpr(
        *rows.columns, f"{_salt_expr(spread_by)} AS _salt"
    )
    replicated = lookup.join(hot_keys, list(keys), "left").selectExpr(
        *lookup.columns, f"{_EVERY_SALT} AS _salt"
    )
    if costly:
        salted = spread(salted, *join_keys)
        replicated = spread(replicated, *join_keys).hint("merge")
    return salted.join(replicated, join_keys, how).drop("_salt")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``place``.

    A large group is never fully sorted. For small counts, Spark applies the limit in each task before the shuffle. For
    larger counts, the group is first salted across all tasks, each of which keeps its local top rows.
    """

    def rank_and_limit(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return rows.withColumn("place", row_number).filter(col("place") <= count)

    if count > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df, *keys, pmod(xxhash64(*df.columns), lit(4 * _task_count(df)))
        )
    return rank_and_limit(df, *keys)


def matrix_cells(members: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Self-join each group to produce the upper triangle of its pairwise matrix, including the diagonal.

    Each non-key column appears twice, suffixed ``_a`` and ``_b``, with ``<name>_a <= <name>_b``. A large matrix is split
    into square tiles that are joined separately, so that no single task holds a large group or builds all of its pairs.
    """
    with_salts = members.join(
        _find_hot_keys(members.groupBy(*keys).count(), keys, TILE_SIZE),
        list(keys),
        "left",
    )
    value_cols = [column for column in members.columns if column not in keys]
    salt = _salt_expr([name])
    left = with_salts.selectExpr(
        *keys,
        f"{salt} AS _row",
        f"{_EVERY_SALT} AS _column",
        *(f"{c} AS {c}_a" for c in value_cols),
    )
    right = with_salts.selectExpr(
        *keys,
        f"{_EVERY_SALT} AS _row",
        f"{salt} AS _column",
        *(f"{c} AS {c}_b" for c in value_cols),
    )
    tile_keys = [*keys, "_row", "_column"]
    cells = spread(left, *tile_keys).join(
        spread(right, *tile_keys).hint("merge"), tile_keys
    )
    return cells.filter(f"{name}_a <= {name}_b").drop("_row", "_column")


def _find_hot_keys(
    counts: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return the hot keys, with the number of salt buckets for each as ``_salts``.

    The result is capped at ``MAX_HOT_KEYS`` to bound the broadcast. Any key dropped by the cap holds less than
    ``1 / MAX_HOT_KEYS`` of the rows, and is still processed in full, without salting.
    """
    large_keys = counts.filter(f"count > {rows_per_salt}")
    num_salts = (
        f"least(ceil(count / {rows_per_salt}), {4 * _task_count(counts)}) AS _salts"
    )
    return broadcast(
        large_keys.orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(*keys, num_salts)
    )


def _salt_expr(columns: Sequence[str]) -> str:
    return f"pmod(xxhash64({', '.join(columns)}), coalesce(_salts, 1))"


def _task_count(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
