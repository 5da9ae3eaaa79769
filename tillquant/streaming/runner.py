"""Start streaming jobs and read their output. Jobs never drop late-arriving rows."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillquant.functions.evaluation import with_column_evaluated_once
from tillquant.session import session_settings
from tillquant.streaming.sinks import KeyedTable, cached

# RocksDB keeps state off-heap, and changelog checkpointing makes checkpoint cost scale with batch size, not state size.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Limits memory use: each task holds several in-memory copies of all its keys in a micro-batch.
ROWS_PER_TASK = 500_000


def share_stream_scan(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns from a message stream so that all branches of a query share one scan and evaluation.

    A stream cannot be cached, but branches reuse a shuffle exchange if they read the same rows and columns from it.
    Evaluating the columns as a single struct ensures that they do. Messages are repartitioned by source partition and
    offset, so hot keys and duplicates cannot cause skew.
    """
    repartitioned = messages.repartition("msg_partition", "msg_offset")
    return with_column_evaluated_once(repartitioned, "_row", struct(*columns)).select(
        "_row.*"
    )


@dataclass(frozen=True)
class StreamJob:
    """A handle to a started job: its Spark query, a reader for its main table, and an optional upstream query."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    feeder: StreamingQuery | None = None

    def wait(self) -> None:
        """Block until the job terminates, and raise its exception if it failed."""
        try:
            while not self.query.awaitTermination(1):
                if self.feeder and self.feeder.exception():
                    raise self.feeder.exception()
        finally:
            self.stop()

    def stop(self) -> None:
        for query in filter(None, (self.feeder, self.query)):
            query.stop()

    def result(self) -> DataFrame:
        """Block until the job terminates, and return its main table."""
        self.wait()
        return self.read()


@dataclass(frozen=True)
class StreamTarget:
    """The output location and trigger of a streaming job.

    Attributes:
        folder: Directory for the job's tables and checkpoint. A job restarted on it resumes from the checkpoint.
        interval: Processing-time trigger interval, such as ``"30 seconds"``. If set, the job runs until it is stopped.
            Otherwise it processes the data that has arrived since its last run and then stops (``availableNow``).
    """

    folder: str
    interval: str | None = None

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def settings_for(self, spark: SparkSession, rows: int) -> dict[str, str]:
        """Return Spark settings that split an initial load of ``rows`` into tasks of at most about ``ROWS_PER_TASK``.

        Spark does not resize state store partitions: their number is fixed when the query first starts.
        """
        num_tasks = math.ceil(rows / ROWS_PER_TASK)
        settings = {}
        scan_tasks = (
            spark.conf.get("spark.sql.files.minPartitionNum", None)
            or spark.sparkContext.defaultParallelism
        )
        if num_tasks > int(scan_tasks):
            settings["spark.sql.files.minPartitionNum"] = str(num_tasks)
        if num_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
            settings["spark.sql.shuffle.partitions"] = str(num_tasks)
            settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
            if not self.interval:
                # Every open state store holds off-heap buffers, which a short-lived job does not need to keep.
                settings["spark.sql.streaming.stateStore.unloadOnCommit"] = "true"
        return settings

    def append(self, stream: DataFrame, table: str) -> StreamJob:
        """Append the rows of a stateless stream to a table, exactly once."""
        query = self._start(
            stream.writeStream.format("parquet").option("path", self.path(table))
        )
        return StreamJob(
            query,
            lambda: stream.sparkSession.read.schema(stream.schema).parquet(
                self.path(table)
            ),
        )

    def upsert(
        self, aggregate: DataFrame, table: str, keys: Sequence[str]
    ) -> StreamJob:
        """Upsert a streaming aggregate into a table with one current row per key."""
        sink = KeyedTable(
            aggregate.sparkSession, self.path(table), aggregate.schema, keys
        )
        return self.each_batch(aggregate, sink.upsert, sink.read)

    def each_batch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        read_fn: Callable[[], DataFrame],
    ) -> StreamJob:
        """Call ``batch_fn`` with each micro-batch's new or updated rows and its ID. Failures can replay a batch."""
        spark = stream.sparkSession
        # A query captures the session settings at start, so they can be restored afterwards.
        with session_settings(
            spark,
            {key: spark.conf.get(key, value) for key, value in _STATE_SETTINGS.items()},
        ):
            return StreamJob(
                self._start(
                    stream.writeStream.outputMode("update").foreachBatch(batch_fn)
                ),
                read_fn,
            )

    def each_batch_with_state(
        self,
        stream: DataFrame,
        aggregate: DataFrame,
        batch_fn: Callable[[DataFrame, DataFrame, int], None],
        read_fn: Callable[[], DataFrame],
    ) -> StreamJob:
        """Like ``each_batch``, but ``batch_fn`` gets the input rows, the aggregate rows they updated, and the batch ID.

        The aggregate serves as keyed state. Rows are partially aggregated before the shuffle, and a batch looks up only
        its own keys, regardless of state size. The input rows and the aggregate each evaluate the stream, unless it
        comes from ``share_stream_scan``.
        """

        def split_batch(df: DataFrame, batch_id: int) -> None:
            with cached(df):
                batch_fn(
                    *(
                        df.filter(f"{col} IS NOT NULL").select(f"{col}.*")
                        for col in ("row", "state")
                    ),
                    batch_id,
                )

        state_df = aggregate.select(struct("*").alias("state"))
        rows_df = stream.select(struct("*").alias("row"))
        return self.each_batch(
            state_df.unionByName(rows_df, allowMissingColumns=True),
            split_batch,
            read_fn,
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=self.path("checkpoint")
        )
