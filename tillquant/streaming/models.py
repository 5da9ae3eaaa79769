"""Streaming jobs for the purchase model: serving predictions and monitoring accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillquant.model.calls import answer_calls
from tillquant.model.classifier import PurchaseModel
from tillquant.operators.metrics import (
    confusion_matrix,
    sum_confusion_matrices,
    filter_valid_outcomes,
)
from tillquant.session import repartition_if_underparallelized
from tillquant.streaming.duplicates import deduplicate_keys
from tillquant.streaming.runner import StreamJob, StreamTarget
from tillquant.streaming.sinks import AppendTable, KeyedTable

_RESPONSE_SCHEMA = "call_id bigint, status string, input_count int, predictions array<int>, probabilities array<double>"


def serve_predictions(
    requests: DataFrame, model: PurchaseModel, target: StreamTarget
) -> StreamJob:
    """Score all requests with the same model and append one response per request to ``replies``.

    Malformed requests are rejected without failing the job.
    """
    responses_table = AppendTable(
        requests.sparkSession,
        target.path("replies"),
        StructType.fromDDL(_RESPONSE_SCHEMA),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses_table.append(
            answer_calls(repartition_if_underparallelized(batch_df), model), batch_id
        )

    return target.each_batch(requests, process_batch, responses_table.read)


def track_accuracy(outcome_log: DataFrame, target: StreamTarget) -> StreamJob:
    """Upsert the confusion matrix and accuracy per model version and day into ``daily_metrics``.

    The state holds the score IDs already counted. Each micro-batch adds only its new scores to the affected days.
    """
    keys = ["model_version", "score_date"]
    outcomes = filter_valid_outcomes(outcome_log)
    schema = confusion_matrix(outcomes, keys).schema
    metrics_table = KeyedTable(
        outcome_log.sparkSession, target.path("daily_metrics"), schema, keys
    )

    def process_batch(
        batch_df: DataFrame, new_score_ids: DataFrame, batch_id: int
    ) -> None:
        batch_metrics = confusion_matrix(
            batch_df.distinct().join(new_score_ids, "score_id"), keys
        )
        existing_metrics = metrics_table.read().join(batch_metrics, keys, "left_semi")
        metrics_table.upsert(
            sum_confusion_matrices(existing_metrics.unionByName(batch_metrics), keys),
            batch_id,
        )

    return target.each_batch_with_state(
        outcomes,
        deduplicate_keys(outcomes, "score_id"),
        process_batch,
        metrics_table.read,
    )
