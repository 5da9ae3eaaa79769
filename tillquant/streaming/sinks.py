"""Parquet table sinks that are written incrementally, one micro-batch at a time.

Every write atomically publishes a new, immutable directory. Readers therefore never see a partial batch, and writes are
idempotent: a replayed batch is skipped if its directory already exists.
"""

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from tillquant.operators.skew import top_n_per_group
from tillquant.sources.storage import StoragePath
from tillquant.sources.tables import stream_parquet

SEGMENTS_PER_MERGE = 8

# Limits file size, because readers sort each file in a single task to find the latest row per key.
_ROWS_PER_FILE = 100_000


@contextmanager
def cached(df: DataFrame) -> Iterator[int]:
    """Persist and materialize a micro-batch for reuse across writes, and yield its row count.

    A stateful query commits its state only when the whole batch is computed. Lineage is preserved so that lost blocks
    can be recomputed.
    """
    df.persist()
    try:
        yield df.count()
    finally:
        df.unpersist()


class AppendTable:
    """An append-only table with one ``batch=<id>`` partition directory per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = StoragePath(spark, path)
        self._schema = schema

    def has(self, batch_id: int) -> bool:
        return (self._folder / f"batch={batch_id}").exists()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write the table's columns from ``rows`` as the given batch, unless that batch is already committed."""
        if not self.has(batch_id):
            with (self._folder / f"batch={batch_id}").published() as staging_path:
                rows.select(*self._schema.names).write.parquet(str(staging_path))

    def read(self) -> DataFrame:
        return _read_parquet_dirs(
            self._spark,
            self._schema,
            [str(self._folder)] if self._folder.exists() else [],
        )

    def follow(self) -> DataFrame:
        """Read the table as a stream, batch by batch. The table must exist."""
        return stream_parquet(self._spark, str(self._folder), self._schema, nested=True)


class _Segment(NamedTuple):
    """A directory with the latest row per key from batches ``first`` to ``last``, at compaction level ``merges``."""

    first: int
    last: int
    merges: int

    @property
    def name(self) -> str:
        return f"segment={self.first}_{self.last}_{self.merges}"

    def supersedes(self, other: "_Segment") -> bool:
        return self.merges > other.merges and self.first <= other.first <= self.last


class KeyedTable:
    """A merge-on-read table in which the current row for each key is the one with the highest ``batch``.

    Compaction is tiered: segments at the same level are merged once there are ``SEGMENTS_PER_MERGE`` of them. Read and
    write amplification both grow logarithmically with the number of batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.schema = schema
        self._spark = spark
        self._folder = StoragePath(spark, path)
        self._keys = keys
        self._written: set[_Segment] = set()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._live()).drop("batch")

    def has(self, batch_id: int) -> bool:
        return any(segment.last >= batch_id for segment in self._segments())

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the rows by key, unless this batch is already committed."""
        with cached(updates) as row_count:
            if row_count and not self.has(batch_id):
                rows = updates.select(
                    *self.schema.names, lit(batch_id).cast("long").alias("batch")
                )
                self._write(
                    rows.coalesce(math.ceil(row_count / _ROWS_PER_FILE)),
                    _Segment(batch_id, batch_id, 0),
                )
        self._compact()

    def superseded(self) -> list[str]:
        """Return the paths of segments that compaction has replaced and that readers no longer use.

        A job deletes the ones it wrote itself at the next compaction, which gives in-flight reads time to finish.
        Segments from earlier runs are never deleted automatically and can be cleaned up externally.
        """
        return [
            f"{self._folder}/{segment.name}"
            for segment in sorted(set(self._segments()) - set(self._live()))
        ]

    def _compact(self) -> None:
        if self._ripe():
            for segment in self._written - set(self._live()):
                (self._folder / segment.name).remove()
                self._written.remove(segment)
        while candidates := self._ripe():
            merged = _Segment(
                candidates[0].first, candidates[-1].last, candidates[0].merges + 1
            )
            self._write(self._newest(candidates), merged)

    def _ripe(self) -> list[_Segment]:
        live_segments = self._live()
        same_level = [
            segment
            for segment in live_segments
            if segment.merges == live_segments[-1].merges
        ]
        return same_level if len(same_level) >= SEGMENTS_PER_MERGE else []

    def _write(self, rows: DataFrame, segment: _Segment) -> None:
        with (self._folder / segment.name).published() as staging_path:
            rows.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(
                str(staging_path)
            )
        self._written.add(segment)

    def _newest(self, segments: Sequence[_Segment]) -> DataFrame:
        schema = StructType(list(self.schema.fields)).add("batch", "long")
        rows = _read_parquet_dirs(
            self._spark,
            schema,
            [f"{self._folder}/{segment.name}" for segment in segments],
        )
        return (
            top_n_per_group(rows, self._keys, [desc("batch")], 1).drop("place")
            if len(segments) > 1
            else rows
        )

    def _live(self) -> list[_Segment]:
        segments = self._segments()
        merged = [segment for segment in segments if segment.merges]
        return [
            segment
            for segment in segments
            if not any(other.supersedes(segment) for other in merged)
        ]

    def _segments(self) -> list[_Segment]:
        matches = (
            re.fullmatch(r"segment=(-?\d+)_(-?\d+)_(\d+)", name)
            for name in self._folder.names()
        )
        return sorted(_Segment(*map(int, match.groups())) for match in matches if match)


def _read_parquet_dirs(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
