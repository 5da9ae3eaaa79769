"""Evaluation metrics for a binary classifier, per group of scored rows.

The input has a ``label`` of 0 or 1, a ``score`` from 0 to 1 and a ``prediction`` of 0 or 1. If no grouping keys are
given, metrics are computed over the whole table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lag, lead, lit, stack

from tillquant.functions.statistics import share
from tillquant.functions.times import utc_date
from tillquant.operators.running import running_sum, with_running_aggregates

THRESHOLD = 0.5

# Display names for labels 0 and 1 in reports.
CLASS_NAMES = ("No Purchase", "Purchase")

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_LOG_LOSS_EPSILON = 1e-15
_SCORE_NAMES = ("precision_score", "recall_score", "f1_score")


def predicted_class(score: Column) -> Column:
    """Return 1 if the score is above the threshold, otherwise 0."""
    return (score > THRESHOLD).cast("int")


def filter_valid_outcomes(outcome_log: DataFrame) -> DataFrame:
    """Return log entries with a valid probability and a known outcome as scored rows. Duplicates are not removed."""
    return outcome_log.filter(
        "logged_score BETWEEN 0 AND 1 AND outcome IN (0, 1)"
    ).select(
        "score_id",
        "model_version",
        "scored_ts",
        utc_date(col("scored_ts")).alias("score_date"),
        col("outcome").alias("label"),
        col("logged_score").alias("score"),
        predicted_class(col("logged_score")).alias("prediction"),
    )


def confusion_matrix(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count true and false negatives and positives, and compute the accuracy."""
    counts = (
        expr(f"count_if(label = {y} AND prediction = {p}) AS {name}")
        for name, (y, p) in CONFUSION_CELLS.items()
    )
    return _with_accuracy(scored.groupBy(*keys).agg(*counts))


def sum_confusion_matrices(matrices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum confusion matrices computed on disjoint sets of rows."""
    return _with_accuracy(
        matrices.groupBy(*keys).agg(
            *(expr(f"sum({cell}) AS {cell}") for cell in CONFUSION_CELLS)
        )
    )


def binary_metrics(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, accuracy, and precision, recall and F1 for class 1. Division by zero yields 0."""
    return confusion_matrix(scored, keys).withColumns(
        dict(zip(_SCORE_NAMES, _class_scores("tp", "fp", "fn")))
    )


def per_class_report(
    scored: DataFrame,
    keys: Sequence[str] = (),
    class_names: Sequence[str] = CLASS_NAMES,
) -> DataFrame:
    """Report precision, recall, F1 and support per class, followed by accuracy and the macro and weighted averages."""
    neg_scores = _class_scores("tn", "fn", "fp")
    pos_scores = _class_scores("tp", "fp", "fn")
    neg_count = expr("tn + fp")
    pos_count = expr("fn + tp")
    total = expr("tn + fp + fn + tp")
    report_rows = {
        class_names[0]: [*neg_scores, neg_count],
        class_names[1]: [*pos_scores, pos_count],
        "accuracy": [lit(None), lit(None), col("accuracy"), total],
        "macro avg": [*((a + b) / 2 for a, b in zip(neg_scores, pos_scores)), total],
        "weighted avg": [
            *(
                share(a * neg_count + b * pos_count, total)
                for a, b in zip(neg_scores, pos_scores)
            ),
            total,
        ],
    }
    cells = (
        cell
        for row_name, metrics in report_rows.items()
        for cell in (lit(row_name), *metrics)
    )
    report = stack(lit(len(report_rows)), *cells).alias(
        "line", *_SCORE_NAMES, "support"
    )
    return confusion_matrix(scored, keys).select(*keys, report)


def threshold_sweep(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC point and precision at each distinct score, predicting positive for rows at or above it."""
    return _counts_by_score(scored, keys).selectExpr(
        *keys,
        "score AS threshold",
        "tp",
        "fp",
        "try_divide(tp, tp_all) AS true_positive_rate",
        "try_divide(fp, fp_all) AS false_positive_rate",
        "tp / (tp + fp) AS precision_score",
    )


def ranking_metrics(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, exact ROC AUC and mean log loss. The AUC is null if only one class is present."""
    total_loss_sql = (
        f"-sum(positives * ln(greatest(score, {_LOG_LOSS_EPSILON})) "
        f"+ negatives * ln(greatest(1 - score, {_LOG_LOSS_EPSILON})))"
    )
    return (
        _counts_by_score(scored, keys)
        .groupBy(*keys)
        .agg(
            expr("sum(positives) AS positives"),
            expr("sum(negatives) AS negatives"),
            _area_under_curve().alias("auc"),
            expr(f"{total_loss_sql} / sum(positives + negatives) AS log_loss"),
        )
    )


def approx_roc_auc(
    scored: DataFrame, keys: Sequence[str], max_error: float = 0.01
) -> DataFrame:
    """Compute exact class counts and estimate ROC AUC to within ``max_error``, without sorting the rows.

    Each class is approximated by evenly spaced quantiles from a mergeable sketch. The error in its CDF is at most half
    the quantile spacing plus the sketch's rank error, regardless of clustered or tied scores. The AUC error is at most
    the sum of the two classes' errors.
    """
    num_quantiles = round(2 / max_error)
    percentiles = ", ".join(
        f"{(i + 0.5) / num_quantiles}D" for i in range(num_quantiles)
    )
    class_quantiles = scored.groupBy(*keys, "label").agg(
        expr("count(*) AS rows"),
        expr(
            f"percentile_approx(score, array({percentiles}), {10 * num_quantiles}) AS quantiles"
        ),
    )
    score_counts = (
        class_quantiles.repartition(*keys)
        .withColumn("score", explode("quantiles"))
        .groupBy(*keys, "score")
        .agg(
            expr("sum(rows * label) AS positives"),
            expr("sum(rows * (1 - label)) AS negatives"),
        )
        .withColumn(
            "tp",
            F.sum("positives").over(Window.partitionBy(*keys).orderBy(desc("score"))),
        )
    )
    return score_counts.groupBy(*keys).agg(
        expr(f"sum(positives) DIV {num_quantiles} AS positives"),
        expr(f"sum(negatives) DIV {num_quantiles} AS negatives"),
        _area_under_curve().alias("auc_estimate"),
    )


def compare_versions(scored: DataFrame) -> DataFrame:
    """Compute AUC and log loss per ``model_version``, and their change from the previous version in the data."""
    # An unpartitioned window is safe here because its input has only one row per version.
    version_window = Window.orderBy("model_version")
    return ranking_metrics(scored, ["model_version"]).select(
        "model_version",
        expr("positives + negatives AS scored"),
        "auc",
        "log_loss",
        lag("model_version").over(version_window).alias("previous_version"),
        *(
            (col(name) - lag(name).over(version_window)).alias(f"{name}_change")
            for name in ("auc", "log_loss")
        ),
        lead("model_version").over(version_window).isNull().alias("is_latest"),
    )


def _with_accuracy(matrices: DataFrame) -> DataFrame:
    return matrices.withColumn(
        "accuracy", share(expr("tn + tp"), expr("tn + fp + fn + tp"))
    )


def _class_scores(tp_col: str, fp_col: str, fn_col: str) -> list[Column]:
    """Return precision, recall and F1 for a class, given its true positive, false positive and false negative columns."""
    return [
        share(col(tp_col), expr(f"{tp_col} + {fp_col}")),
        share(col(tp_col), expr(f"{tp_col} + {fn_col}")),
        share(expr(f"2 * {tp_col}"), expr(f"2 * {tp_col} + {fp_col} + {fn_col}")),
    ]


def _counts_by_score(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, with cumulative ``tp`` and ``fp`` at or above it."""
    score_counts = scored.groupBy(*keys, "score").agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )
    running_sums = {
        "tp": running_sum(col("positives")),
        "fp": running_sum(col("negatives")),
    }
    return with_running_aggregates(
        score_counts, running_sums, order=[desc("score")], keys=keys
    )


def _area_under_curve() -> Column:
    """Aggregate per-score counts into the fraction of correctly ranked positive-negative pairs. Ties count as half."""
    return expr(
        "try_divide(sum(negatives * (tp - positives / 2)), DOUBLE(sum(positives)) * sum(negatives))"
    )
