import random

import pytest

from tests.support import index_by_key, run_duckdb
from tillquant.operators import metrics
from tillquant.plans import evaluation, evaluation_sql

SCORED_SCHEMA = "label int, score double, prediction int"


def test_metrics_for_all_positive_predictions(spark):
    scored_df = spark.createDataFrame(
        [(1, 0.9, 1)] * 183 + [(0, 0.9, 1)] * 17, SCORED_SCHEMA
    )
    metric_values = tuple(metrics.binary_metrics(scored_df).first())
    assert metric_values == pytest.approx(
        (0, 17, 0, 183, 0.915, 0.915, 1, 0.9556), abs=1e-4
    )
    assert metrics.ranking_metrics(scored_df).first().auc == 0.5
    report = {
        row.line: tuple(row)[1:]
        for row in metrics.per_class_report(scored_df).collect()
    }
    assert report["No Purchase"] == (0, 0, 0, 17)
    assert report["accuracy"] == (None, None, 0.915, 200)
    assert report["macro avg"] == pytest.approx((0.4575, 0.5, 0.4778, 200), abs=1e-4)
    assert report["weighted avg"] == pytest.approx(
        (0.8372, 0.915, 0.8744, 200), abs=1e-4
    )


def test_auc_equals_fraction_of_concordant_pairs(spark):
    rng = random.Random(3)
    positives, negatives = (
        [round(rng.betavariate(shape, 2), 1) for _ in range(150)] for shape in (3, 2)
    )
    rows = [(1, score, 0) for score in positives] + [
        (0, score, 0) for score in negatives
    ]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    assert metrics.ranking_metrics(
        spark.createDataFrame(rows, SCORED_SCHEMA)
    ).first().auc == pytest.approx(u_statistic / 150**2)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_daily_approx_auc_is_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    keys = ("model_version", "score_date")
    exact = index_by_key(run_duckdb(input_dir, evaluation_sql.DAILY_ROC_AUC), *keys)
    estimated = index_by_key(
        evaluation.approx_roc_auc(spark, input_dir).withColumnRenamed(
            "auc_estimate", "auc"
        ),
        *keys,
    )
    assert estimated == {
        key: pytest.approx(row, abs=0.01) for key, row in exact.items()
    }


@pytest.mark.parametrize(
    "score",
    ["0.5 + 1e-9 * (noise + label / 3)", "IF(noise < 0.9, 0.5, noise - label / 20)"],
)
def test_approx_auc_handles_large_groups_of_clustered_or_tied_scores(spark, score):
    df = spark.range(200_000, numPartitions=9).selectExpr(
        "1 AS g", "INT(id % 3 = 0) AS label", "rand(1) AS noise"
    )
    scored_df = df.selectExpr("*", f"{score} AS score")
    exact = metrics.ranking_metrics(scored_df).first().auc
    assert metrics.approx_roc_auc(
        scored_df, ["g"]
    ).first().auc_estimate == pytest.approx(exact, abs=0.01)
