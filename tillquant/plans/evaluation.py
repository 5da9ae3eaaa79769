"""Queries that evaluate model versions by comparing logged scores with observed outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tillquant.operators import metrics
from tillquant.sources.storage import new_scratch_path
from tillquant.sources.tables import read_table, stream_table
from tillquant.streaming.models import track_accuracy
from tillquant.streaming.runner import StreamTarget

_VERSION = ["model_version"]


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per model version."""
    return metrics.binary_metrics(_scores(spark, data_dir), _VERSION)


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a classification report per model version, with per-class metrics, accuracy and averages."""
    return metrics.per_class_report(_scores(spark, data_dir), _VERSION)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model version."""
    return metrics.ranking_metrics(_scores(spark, data_dir), _VERSION).drop("log_loss")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC per model version and day, to within 0.01."""
    return metrics.approx_roc_auc(_scores(spark, data_dir), [*_VERSION, "score_date"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positives per model version at every score threshold."""
    return metrics.threshold_sweep(_scores(spark, data_dir), _VERSION)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version with the previous one to support rollback decisions."""
    return metrics.compare_versions(_scores(spark, data_dir))


def stream_daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the confusion matrix and accuracy per model version and day from the outcome stream."""
    outcomes = stream_table(spark, data_dir, "outcome_log")
    return track_accuracy(
        outcomes, StreamTarget(new_scratch_path(spark, "daily-metrics"))
    ).result()


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_outcomes(
        read_table(spark, data_dir, "outcome_log")
    ).dropDuplicates(["score_id"])
