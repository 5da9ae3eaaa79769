"""Running aggregates that avoid processing a whole group in a single task.

A plain ordered window sorts each group in one task. This module uses a two-level prefix scan instead: the ordered rows
are split into blocks that are scanned independently, and only one summary row per block is scanned across the group.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillquant.sources.storage import checkpoint_dataframe


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results over two row ranges can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda acc, x: zeroifnull(acc) + zeroifnull(x)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    measures: Mapping[str, RunningAggregate],
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add each measure as ``<name>`` (up to and including the current row) and ``<name>_all`` (over the whole group).

    Args:
        order: The sort order, which must have no ties within a group.
        keys: The grouping columns. If empty, the whole DataFrame is one group.
        block: An expression that is non-decreasing in ``order`` and has a modest number of rows per value, such as the
            day for data ordered by time. If omitted, range partitioning creates blocks of equal size. The range bounds
            are sampled, so the partitioned rows are checkpointed to keep the bounds stable.
    """
    if block is None:
        df = checkpoint_dataframe(
            df.repartitionByRange(*keys, *order).withColumn(
                "_range", spark_partition_id()
            )
        )
        block = col("_range")
    # Wrapping the keys in a struct makes the join below null-safe.
    with_block = df.withColumn("_block", struct(*keys, block.alias("_number"))).drop(
        "_range"
    )

    across_blocks = Window.partitionBy(*(f"_block.{key}" for key in keys)).orderBy(
        "_block._number"
    )
    preceding_blocks = across_blocks.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = across_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_aggregates = (
        with_block.groupBy("_block")
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            "_block",
            *(
                measure.aggregate(name).over(preceding_blocks).alias(name)
                for name, measure in measures.items()
            ),
            *(
                measure.aggregate(name).over(all_blocks).alias(f"{name}_all")
                for name, measure in measures.items()
            ),
        )
    )
    in_block = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return with_block.join(block_aggregates, "_block").withColumns(
        {
            name: measure.combine(
                col(name), measure.aggregate(measure.value).over(in_block)
            )
            for name, measure in measures.items()
        }
    )
