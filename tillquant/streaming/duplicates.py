"""Streaming deduplication without a watermark, so duplicates are detected no matter how late they arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

BATCH_TIME_COLUMN = "_seen"


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as ``BATCH_TIME_COLUMN``."""
    return stream.withColumn(BATCH_TIME_COLUMN, current_timestamp())


def is_new() -> Column:
    """Return an update-mode aggregate that is true if the group first appeared in the current micro-batch.

    ``current_timestamp()`` is constant within a micro-batch and keeps its value when the batch is replayed, so a group
    is new if and only if its minimum and maximum batch times are equal.
    """
    return F.min(BATCH_TIME_COLUMN) == F.max(BATCH_TIME_COLUMN)


def deduplicate_keys(stream: DataFrame, key: str) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears. No other input columns are kept in state.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a hot key does not overload a
    single task.
    """
    return (
        with_batch_time(stream)
        .groupBy(key)
        .agg(is_new().alias("is_new"))
        .filter("is_new")
        .select(key)
    )
