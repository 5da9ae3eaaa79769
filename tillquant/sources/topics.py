"""Topics: keyed message logs backed by Kafka or by a Parquet directory.

Both backends return ``msg_partition``, ``msg_offset``, ``msg_ts``, ``msg_key`` and ``msg_value``, so a job runs
unchanged against a broker or against an archived copy of its topic.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
)

from tillquant.feeds import Feed
from tillquant.session import session_settings, repartition_if_underparallelized
from tillquant.sources.storage import StoragePath
from tillquant.sources.tables import MESSAGE_SCHEMA, stream_parquet, table_path

_KAFKA_COLUMNS = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_ts",
    "key": "msg_key",
    "value": "msg_value",
}

# One open writer per partition avoids a sort in each task. Spark falls back to sorting above this many writers.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Each open writer buffers one row group in memory.
_ROW_GROUP_BYTES = 16 * 2**20


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's ``spark-sql-kafka`` package on the classpath."""

    brokers: str
    name: str
    start: str = "earliest"
    end: str = "latest"
    messages_per_batch: int | None = None

    def __str__(self) -> str:
        return f"{self.name} at {self.brokers}"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages between the start and end offsets."""
        return self._load(spark, spark.read, endingOffsets=self.end)

    def follow(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the start offset."""
        rate_limit = (
            {"maxOffsetsPerTrigger": self.messages_per_batch}
            if self.messages_per_batch
            else {}
        )
        return self._load(spark, spark.readStream, **rate_limit)

    def append(self, messages: DataFrame, idempotency_key: str = "") -> None:
        """Produce ``msg_key`` and ``msg_value`` with at-least-once delivery, sending any other columns as headers.

        The write fails if the broker rejects a message. ``idempotency_key`` is ignored, as Kafka has nowhere to store it.
        """
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.compression.type": "lz4",
            "kafka.linger.ms": 5,
        }
        header_exprs = [
            f"named_struct('key', '{name}', 'value', BINARY(STRING({name})))"
            for name in messages.columns
            if name not in ("msg_key", "msg_value")
        ]
        record_exprs = ["msg_key AS key", "msg_value AS value"]
        if header_exprs:
            record_exprs.append(f"array({', '.join(header_exprs)}) AS headers")
        messages.selectExpr(*record_exprs).write.save(format="kafka", **options)

    def _load(self, spark: SparkSession, reader, **options) -> DataFrame:
        base_options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self.start,
        }
        # Topics have few partitions and a hot key can skew one of them, so split the offset ranges across more tasks.
        records = reader.load(
            format="kafka",
            minPartitions=spark.sparkContext.defaultParallelism,
            **base_options,
            **options,
        )
        return records.select(*_KAFKA_COLUMNS).withColumnsRenamed(_KAFKA_COLUMNS)


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, for archives and for running without a broker. Concurrent writers are not supported.

    Attributes:
        headers: DDL definitions of the header columns to read with the messages, e.g. ``"event_id string"``.
    """

    path: str
    partitions: int = 3
    files_per_batch: int | None = None
    headers: tuple[str, ...] = ()

    def __str__(self) -> str:
        return self.path

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return repartition_if_underparallelized(self._scan(spark))

    def follow(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the beginning of the topic."""
        stream = stream_parquet(
            spark, self.path, self._schema(), self.files_per_batch, nested=True
        )
        return repartition_if_underparallelized(stream, self._scan(spark))

    def append(self, messages: DataFrame, idempotency_key: str = "") -> None:
        """Append ``msg_key``, ``msg_value`` and any header columns at increasing, non-contiguous offsets.

        Each append is committed atomically as its own directory, and is skipped if an earlier append used the same
        ``idempotency_key``. Messages are hash-partitioned by key. Each partition is a subdirectory that any task can
        write to, so a feed with a single key is still written in parallel.
        """
        spark = messages.sparkSession
        topic_dir = StoragePath(spark, self.path)
        commits = [
            match
            for name in topic_dir.names()
            if (match := re.fullmatch(r"until-(\d+)-(.*)", name))
        ]
        if idempotency_key and any(match[2] == idempotency_key for match in commits):
            return
        start_offset = (
            max(int(match[1]) for match in commits)
            if commits
            else self._offset_after_archive(spark)
        )
        partition = pmod(F.hash("msg_key"), lit(self.partitions))
        observation = Observation()
        records = messages.select(
            partition.alias("msg_partition"),
            (monotonically_increasing_id() + start_offset).alias("msg_offset"),
            current_timestamp().alias("msg_ts"),
            "*",
            partition.alias("partition"),
        ).observe(
            observation,
            expr(f"coalesce(max(msg_offset), {start_offset}) + 1 AS next_offset"),
        )
        with (
            topic_dir / "_drafts"
        ).temporary_folder() as staging_dir, session_settings(
            spark, _CONCURRENT_WRITERS_CONF
        ):
            writer = records.write.option("parquet.block.size", _ROW_GROUP_BYTES)
            writer.parquet(
                str(staging_dir / "append"),
                partitionBy="partition",
                compression="lz4_raw",
            )
            (staging_dir / "append").move_to(
                topic_dir / f"until-{observation.get['next_offset']}-{idempotency_key}"
            )

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._schema()).parquet(
            self.path, recursiveFileLookup=True
        )

    def _schema(self) -> str:
        return ", ".join([MESSAGE_SCHEMA, *self.headers])

    def _offset_after_archive(self, spark: SparkSession) -> int:
        """Return the next offset of a topic with no appends yet. Appends record it in their directory names."""
        if not StoragePath(spark, self.path).exists():
            return 0
        return (
            self._scan(spark).selectExpr("coalesce(max(msg_offset) + 1, 0)").first()[0]
        )


Topic = KafkaTopic | FolderTopic


def open_archived_topic(data_dir: str, feed: Feed) -> FolderTopic:
    """Return the archived copy of a feed's topic in ``data_dir``."""
    return FolderTopic(table_path(data_dir, f"{feed.name}_messages"))


def open_topic(topic: str, brokers: str | None = None) -> Topic:
    """Return the named Kafka topic if ``brokers`` is given; otherwise treat ``topic`` as a ``FolderTopic`` path."""
    return KafkaTopic(brokers, topic) if brokers else FolderTopic(topic)
