"""Helpers for reading corpus tables and joining per-document results back to their documents by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tillquant.operators.skew import broadcast_if_small
from tillquant.sources.tables import materialize, table_path

KEY_COLUMNS = ["id_hash", "text_hash"]
KEY_SCHEMA = "id_hash bigint, text_hash int"

_BYTES_PER_CORE = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, partitioned for expensive per-row processing."""
    return repartition_small_scan(spark.read.parquet(table_path(data_dir, name)))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small for Spark to split across all cores. Larger scans are returned unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.repartition(n_cores) if size_bytes < n_cores * _BYTES_PER_CORE else df


def document_key(docs: DataFrame) -> list[Column]:
    """Build ``KEY_COLUMNS``, a non-null join key that distinguishes different texts with a duplicate or null id.

    The hash is injective on integers, so documents with different integer ids never collide.
    """
    return [
        xxhash64(docs["doc_id"]).alias("id_hash"),
        F.hash(docs["text"]).alias("text_hash"),
    ]


def filter_by_key(docs: DataFrame, keys: DataFrame, keep: bool) -> DataFrame:
    """Semi-join ``docs`` with ``keys`` on the document key, or anti-join if ``keep`` is false. Preserves all columns."""
    keys = broadcast_if_small(materialize(keys.select(KEY_COLUMNS), "document-keys"))
    join_conditions = [
        key_col == keys[name] for key_col, name in zip(document_key(docs), KEY_COLUMNS)
    ]
    return docs.join(keys, join_conditions, "left_semi" if keep else "left_anti")
