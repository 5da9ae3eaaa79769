"""SparkSession setup and parallelism helpers. The library also works with sessions created elsewhere."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression takes longer than planning the wide report queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch or a review generates more classes than the default codegen cache holds, and isolated sessions do
    # not share them. These two settings avoid repeated compilation and JIT warm-up of the same code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("tillquant").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a size is already configured.

    Each task holds several off-heap copies of a batch, so Spark's 64 MB default can run an executor out of memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def repartition_if_underparallelized(
    df: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan across all cores if it would use at most half of them. Call before expensive per-row work.

    Round-robin repartitioning sorts each input partition, which is only cheap for small scans. Above 4 MB per core,
    Spark already creates tasks for more than half of the cores (though not always all), so those scans are returned
    unchanged. For a stream, pass a batch DataFrame as ``reference_df`` to supply the partition count.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        df if reference_df is None else reference_df
    ).rdd.getNumPartitions()
    return df.repartition(num_cores) if 2 * num_partitions <= num_cores else df


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]], at_once: int = 4
) -> list[Result]:
    """Run independent Spark actions in a thread pool, so that short stages do not leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
