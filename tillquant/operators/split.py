"""Exact, deterministic train/test split stratified by label."""

import math
from collections.abc import Hashable, Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, when

from tillquant.functions.draws import uniform
from tillquant.operators.running import running_sum, with_running_aggregates
from tillquant.operators.skew import collect_bounded

MAX_LABELS = 1_000

_ROWS_PER_BLOCK = 100_000


def label_counts(df: DataFrame, label_col: str) -> dict[Hashable, int]:
    """Return the row count per label, ordered by label."""
    return dict(
        collect_bounded(
            df.groupBy(label_col).count().orderBy(label_col),
            MAX_LABELS,
            "different labels",
        )
    )


def allocate_test_counts(
    counts: Mapping[Hashable, int], test_size: float
) -> dict[Hashable, int]:
    """Allocate ``ceil(total_rows * test_size)`` test rows across labels using the largest remainder method."""
    if not 0 < test_size < 1:
        raise ValueError("The test size must lie between 0 and 1")
    total_rows = sum(counts.values())
    test_rows = math.ceil(total_rows * Fraction(str(test_size)))
    test_counts = {
        label: count * test_rows // total_rows for label, count in counts.items()
    }
    by_remainder = sorted(
        counts, key=lambda label: counts[label] * test_rows % total_rows, reverse=True
    )
    for label in by_remainder[: test_rows - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def stratified_split(
    df: DataFrame, label_col: str, key: str, test_size: float = 0.1, seed: int = 42
) -> DataFrame:
    """Add a ``split`` column that assigns each row to ``train`` or ``test``.

    Within each label, rows are ranked by a pseudorandom value derived from their unique ``key``, and the lowest values
    go to the test set. The assignment depends only on the keys and the seed, not on row order or partitioning.
    """
    counts = label_counts(df, label_col)
    test_counts = allocate_test_counts(counts, test_size)
    test_count = coalesce(
        *(
            when(col(label_col).eqNullSafe(value), size)
            for value, size in test_counts.items()
        ),
        lit(0),
    )
    ranked = with_running_aggregates(
        df.withColumn("_draw", uniform(col(key), seed)),
        {"_place": running_sum(lit(1))},
        order=["_draw", key],
        keys=[label_col],
        block=floor(col("_draw") * math.ceil(sum(counts.values()) / _ROWS_PER_BLOCK)),
    )
    return ranked.select(
        *df.columns,
        when(col("_place") <= test_count, "test").otherwise("train").alias("split"),
    )
