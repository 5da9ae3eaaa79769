"""Parquet I/O for the input tables of a data directory and for job outputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillquant.feeds import SESSIONS, TICKS
from tillquant.session import run_concurrently, session_settings
from tillquant.sources.storage import StoragePath, new_scratch_path

MESSAGE_SCHEMA = "msg_offset bigint, msg_ts timestamp, msg_key binary, msg_value binary, msg_partition int"

SCHEMAS = {
    "session_events": SESSIONS.schema,
    "gold_ticks": TICKS.schema,
    "session_messages": MESSAGE_SCHEMA,
    "tick_messages": MESSAGE_SCHEMA,
    "field_domains": "feed string, field_name string, field_value string, expected_pct int",
    "daily_prices": "symbol string, trade_date date, open_price double, close_price double",
    "portfolio_holdings": "portfolio_id bigint, allocation string, symbol string, weight double",
    "frontier_picks": "pick_id bigint, symbol_x string, symbol_y string, symbol_z string",
    "api_requests": "request_id bigint, caller string, request_ts timestamp",
    "scoring_requests": "call_id bigint, received_ts timestamp, body string",
    "outcome_log": (
        "score_id bigint, model_version int, user_id string, scored_ts timestamp, logged_score double, outcome int"
    ),
}

# Small row groups let the next step split a scratch file across tasks, and keep write buffers small.
_SCRATCH_ROW_GROUP_BYTES = 16 * 2**20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from a data directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` as a stream that picks up new files."""
    return stream_parquet(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name], files_per_batch
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    nested: bool = False,
) -> DataFrame:
    """Stream a Parquet file or directory, oldest files first. ``nested`` reads recursively, without partition discovery."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", nested)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if StoragePath(spark, path).is_file():
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back, so that downstream steps do not recompute it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_intermediate_table(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result to a new table and read it back.

    Shuffle files are cleaned up immediately, so a long job only needs enough disk for its largest step.
    """
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        df.write.option("parquet.block.size", _SCRATCH_ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize an intermediate result as a scratch table, so that it is computed once and survives executor loss."""
    return write_intermediate_table(df, new_scratch_path(df.sparkSession, prefix))


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables to ``output_dir`` concurrently with ``write_table``."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_actions)))
