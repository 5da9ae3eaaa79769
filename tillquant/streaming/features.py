"""Incrementally update the user feature table from the shop topic, instead of rebuilding it from all events."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, timestamp_seconds
from pyspark.sql.types import StructType

from tillquant.feeds import SESSIONS, EXPECTED_SHOP_VALUES
from tillquant.operators.features import (
    COUNTED_FIELDS,
    USER_FEATURE_SCHEMA,
    USER_KEY,
    build_features_from_aggregates,
    merge_user_aggregates,
    aggregate_user_totals,
    with_user_key,
)
from tillquant.operators.value_counts import (
    FrequentValues,
    ValueCounter,
    summarise_rare_values,
)
from tillquant.session import session_settings
from tillquant.sources.messages import decode_events
from tillquant.streaming.duplicates import BATCH_TIME_COLUMN, is_new, with_batch_time
from tillquant.streaming.runner import StreamJob, StreamTarget
from tillquant.streaming.sinks import AppendTable, KeyedTable

_ARCHIVE_BATCH_ID = -1
_STATE_FIELDS = (*COUNTED_FIELDS, "product_id")

# A restarted query reopens its state stores, so those from the bootstrap run do not need to stay loaded.
_UNLOAD_STATE_STORES_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def maintain_user_features(
    archive: DataFrame,
    messages: DataFrame,
    target: StreamTarget,
    usual: FrequentValues = EXPECTED_SHOP_VALUES,
    backlog: int = 0,
) -> StreamJob:
    """Bootstrap ``user_features`` from archived events, then upsert the users affected by each micro-batch.

    Two chained queries keep the result exact at a cost proportional to the batch size. The first keeps a running count
    per user and product or rare value, and uses it to turn each batch into ``increments``: partial aggregates that are
    additive, even for distinct counts. The second merges them per user and writes the features of users who changed.

    Only the first run reads the archive. It also sets the number of state partitions from the size of the archive and
    the backlog. ``usual`` determines the state layout, so it must not change between runs.

    Args:
        backlog: The number of pending messages, if known. Only affects task sizing.
    """
    spark = archive.sparkSession
    counter = ValueCounter(usual)
    archive = with_user_key(archive)
    archived_counts = counter.rare_counts(archive, USER_KEY, _STATE_FIELDS)
    archived_values = AppendTable(
        spark, target.path("archived_values"), archived_counts.schema
    )
    archived_row_count = (
        archived_values.read() if archived_values.has(_ARCHIVE_BATCH_ID) else archive
    ).count()
    with session_settings(
        spark, target.settings_for(spark, archived_row_count + backlog)
    ):
        archived_values.append(archived_counts, _ARCHIVE_BATCH_ID)
        return _start_queries(archive, archived_values, messages, target, counter)


def _start_queries(
    archive: DataFrame,
    archived_values: AppendTable,
    messages: DataFrame,
    target: StreamTarget,
    counter: ValueCounter,
) -> StreamJob:
    """Write the archive's increments and features if they do not exist yet, then start both queries."""
    spark = archive.sparkSession
    initial_increments = _compute_increments(
        archive, archived_values.read().withColumn("is_new", lit(True)), counter
    )
    increments = AppendTable(
        spark, target.path("increments"), initial_increments.schema
    )
    increments.append(initial_increments, _ARCHIVE_BATCH_ID)
    feature_table = KeyedTable(
        spark,
        target.path("user_features"),
        StructType.fromDDL(USER_FEATURE_SCHEMA),
        ["user_id"],
    )
    features = build_features_from_aggregates(
        merge_user_aggregates(increments.follow()), counter
    )
    if not feature_table.has(_ARCHIVE_BATCH_ID):
        # Bootstrap the state and the initial table in an archive-only batch, so later batches do not repeat that work.
        with session_settings(spark, _UNLOAD_STATE_STORES_CONF):
            replace(target, interval=None).each_batch(
                features, feature_table.upsert, feature_table.read
            ).wait()

    def append_increments(events: DataFrame, counts: DataFrame, batch_id: int) -> None:
        increments.append(_compute_increments(events, counts, counter), batch_id)

    events = with_user_key(decode_events(messages, SESSIONS).select(*SESSIONS.columns))
    counts = _compute_running_counts(
        counter.rare_cells(events, USER_KEY, _STATE_FIELDS), archived_values.follow()
    )
    upstream_target = replace(target, folder=target.path("tallying"))
    upstream_job = upstream_target.each_batch_with_state(
        events, counts, append_increments, increments.read
    )
    if not target.interval:
        upstream_job.wait()
    return replace(
        target.each_batch(features, feature_table.upsert, feature_table.read),
        feeder=upstream_job.query,
    )


def _compute_running_counts(
    rare_values: DataFrame, archived_counts: DataFrame
) -> DataFrame:
    """Return the running count of each value in a micro-batch's messages. Archived counts only seed the state."""
    epoch = timestamp_seconds(lit(0))
    combined = with_batch_time(rare_values.withColumn("events", lit(1))).unionByName(
        archived_counts.withColumn(BATCH_TIME_COLUMN, epoch)
    )
    counts = combined.groupBy(*rare_values.columns).agg(
        expr("sum(events) AS events"),
        is_new().alias("is_new"),
        (F.max(BATCH_TIME_COLUMN) > epoch).alias("streamed"),
    )
    return counts.filter("streamed").drop("streamed")


def _compute_increments(
    events: DataFrame, counts: DataFrame, counter: ValueCounter
) -> DataFrame:
    """Compute per-user partial aggregates. Counts never decrease, so a value's highest reported count is current."""
    rare_summary = summarise_rare_values(
        counts, USER_KEY, _STATE_FIELDS, only="is_new"
    ).drop("best_rare_product_id")
    rare_summary = rare_summary.withColumnRenamed(
        "distinct_rare_product_id", "unique_products"
    )
    return aggregate_user_totals(events, counter).unionByName(
        rare_summary, allowMissingColumns=True
    )
