"""Gap-based sessionization that avoids sorting all rows of a key in a single task.

Time is bucketed into slots as long as the inactivity gap, so a session boundary cannot fall between rows in one slot.
Only one row per key and slot is sorted, so the sort is bounded by the time range even for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct, unix_micros, when

from tillquant.functions.times import MICROS_PER_SECOND, tumbling_window_index
from tillquant.operators.skew import join_salted
from tillquant.sources.storage import checkpoint_dataframe


def sessionize(
    df: DataFrame,
    key: str,
    timestamp_col: str,
    gap_seconds: int,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add ``spell``, a per-key session number that starts at 1 and increments after each gap over ``gap_seconds``.

    Null is treated as a regular key. ``spread_by`` names the columns used for salting, which should vary within a slot.
    """
    slot = struct(
        key, tumbling_window_index(col(timestamp_col), gap_seconds).alias("number")
    )
    slotted = df.withColumn("_slot", slot)
    micros = unix_micros(timestamp_col)
    per_slot = slotted.groupBy("_slot").agg(
        expr("count(*) AS count"),
        F.min(micros).alias("first"),
        F.max(micros).alias("last"),
    )
    numbered = checkpoint_dataframe(
        per_slot.select(
            "_slot", "count", _session_number(key, gap_seconds).alias("spell")
        )
    )
    return join_salted(
        slotted, numbered.drop("count"), ["_slot"], spread_by, key_counts=numbered
    ).drop("_slot")


def _session_number(key: str, gap_seconds: int) -> Column:
    window = Window.partitionBy(f"_slot.{key}").orderBy("first")
    is_same_session = (
        col("first") - lag("last").over(window) <= gap_seconds * MICROS_PER_SECOND
    )
    return F.sum(when(is_same_session, 0).otherwise(1)).over(window)
