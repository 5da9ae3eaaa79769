import json
import math
import threading
from collections import Counter, defaultdict

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import desc, explode, expr, lit

from tests.support import assert_same_rows, index_by_key, run_duckdb, to_records
from tillquant.jobs import models as jobs
from tillquant.model import calls
from tillquant.model.classifier import BoostingParams, PurchaseModel
from tillquant.model.encoding import (
    NUMERIC_FEATURES,
    FeatureEncoding,
    filter_known_users,
)
from tillquant.model.registry import ModelNotFoundError, ModelRegistry
from tillquant.operators.split import allocate_test_counts, stratified_split
from tillquant.plans import models, models_sql, shoppers, shoppers_sql
from tillquant.sources.files import write_csv
from tillquant.sources.storage import checkpoint_dataframe
from tillquant.sources.tables import read_table

SMALL_BOOSTING_CONFIG = BoostingParams(trees=4, depth=3)


def auc(rows):
    positives, negatives = (
        np.array([r["probability"] for r in rows if r["did_purchase"] == y])
        for y in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.fixture(scope="module")
def users(spark, data_dir):
    return checkpoint_dataframe(
        filter_known_users(shoppers.user_features(spark, data_dir))
    )


@pytest.fixture(scope="module")
def model(users):
    return PurchaseModel.fit(users, SMALL_BOOSTING_CONFIG)


@pytest.mark.parametrize(
    "counts, quotas",
    [
        ({0: 170, 1: 1830}, {0: 17, 1: 183}),
        ({0: 12, 1: 18}, {0: 1, 1: 2}),
        ({0: 9, 1: 2}, {0: 2, 1: 0}),
        ({}, {}),
    ],
)
def test_holdout_counts_use_largest_remainder_method(counts, quotas):
    assert allocate_test_counts(counts, 0.1) == quotas


def test_stratified_split_is_exact_deterministic_and_uncorrelated_with_ids(
    spark, monkeypatch
):
    def collect_test_labels(df, **options):
        return {
            row.id: row.y
            for row in stratified_split(df, "y", "id", **options)
            .filter("split = 'test'")
            .collect()
        }

    labelled_df = spark.range(2_001).selectExpr("id", "INT(id % 4 = 0) AS y")
    test_labels = collect_test_labels(labelled_df)
    assert Counter(test_labels.values()) == {0: 151, 1: 50}
    assert 800 < np.mean(list(test_labels)) < 1_200
    assert collect_test_labels(labelled_df, seed=1) != test_labels
    monkeypatch.setattr("tillquant.operators.split._ROWS_PER_BLOCK", 30)
    assert (
        collect_test_labels(labelled_df.orderBy(desc("id")).repartition(5))
        == test_labels
    )


def test_split_files_contain_each_user_exactly_once(spark, odd_dir, tmp_path):
    features_df = shoppers.user_features(spark, odd_dir)
    write_csv(features_df, str(tmp_path / "features"))
    assigned_df = jobs.split_feature_file(
        spark, str(tmp_path / "features"), str(tmp_path)
    )
    splits = jobs.read_split(spark, str(tmp_path))
    assert_same_rows(
        splits["train"].union(splits["test"]),
        filter_known_users(features_df),
        tolerance=0,
    )
    assert splits["test"].count() == math.ceil(assigned_df.count() / 10)
    assert_same_rows(
        models.split_feature_table(spark, odd_dir),
        assigned_df.select("user_id", "did_purchase", "split"),
    )


def test_encoding_drops_first_category_and_fills_missing_columns(spark):
    encoding = FeatureEncoding(
        ["a", "absent"], {"os": ["Android", "Windows", "iOS"], "device": ["x", "y"]}
    )
    df = spark.createDataFrame(
        [(1, "iOS"), (2, "Android"), (None, "new"), (4, None)], "a int, os string"
    )
    assert encoding.feature_names == ["a", "absent", "os_Windows", "os_iOS", "device_y"]
    features = [row[0] for row in df.select(encoding.features(df)).collect()]
    assert features == [
        [1, 0, 0, 1, 0],
        [2, 0, 0, 0, 0],
        [None, 0, 0, 0, 0],
        [4, 0, 0, 0, 0],
    ]


def test_saved_feature_names_match_design_matrix_columns(users, tmp_path):
    rows = to_records(jobs.export_design_matrix(users, str(tmp_path)))
    feature_names = json.loads((tmp_path / "feature_names.json").read_text())
    assert tuple(feature_names[:22]) == NUMERIC_FEATURES
    for row in rows:
        indicators = zip(feature_names[22:], row["features"][22:], strict=True)
        assert [name for name, value in indicators if value] == row["active_indicators"]


def test_purchase_count_does_not_leak_into_features(users, model):
    assert len(NUMERIC_FEATURES) == 22
    unlabelled_df = users.drop("purchase_count", "did_purchase")
    assert_same_rows(
        model.score(unlabelled_df),
        model.score(users).drop("purchase_count", "did_purchase"),
        tolerance=0,
    )


def test_vectors_match_design_matrix_and_stay_sparse_at_high_cardinality(users):
    replicated_df = users.withColumn("copy", explode(lit(list(range(4)))))
    high_cardinality_df = checkpoint_dataframe(
        replicated_df.withColumn(
            "primary_referral", expr("IF(copy = 0, '', concat(user_id, copy))")
        )
    )
    fitted_model = PurchaseModel.fit(
        high_cardinality_df, BoostingParams(trees=1, depth=2)
    )
    assert len(fitted_model.encoding.feature_names) > 2_000
    encoded_df = fitted_model.encoding.with_vector(
        high_cardinality_df.limit(40), "vector"
    )
    for vector, features in encoded_df.select(
        "vector", fitted_model.encoding.features(high_cardinality_df)
    ).collect():
        assert len(vector.values) <= 26
        assert vector.toArray().tolist() == [
            -1e30 if value is None else value for value in features
        ]


def test_model_is_independent_of_parallelism_and_input_partitioning(
    spark, users, monkeypatch
):
    monkeypatch.setattr("tillquant.model.classifier._ROWS_FOR_ONE_TASK", 100)
    scored_dfs = []
    for cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        scored_dfs.append(
            PurchaseModel.fit(users.repartition(cores), SMALL_BOOSTING_CONFIG).score(
                users, rounded=False
            )
        )
    assert_same_rows(*scored_dfs)


def test_loss_curve_ends_at_final_model_log_loss(users, model):
    rows = to_records(model.score(users))
    losses = [
        -math.log(row["probability"] if row["did_purchase"] else 1 - row["probability"])
        for row in rows
    ]
    curve = model.loss_curve(users)
    assert len(curve) == SMALL_BOOSTING_CONFIG.trees and curve[0] > curve[
        -1
    ] == pytest.approx(np.mean(losses), abs=1e-4)


def test_fit_handles_single_user_with_all_null_features(spark, odd_dir):
    single_user_df = checkpoint_dataframe(
        shoppers.user_features(spark, odd_dir).filter("user_id = 'user_silent'")
    )
    fitted_model = PurchaseModel.fit(single_user_df, BoostingParams(trees=12))
    assert 0 <= fitted_model.score(single_user_df).first().probability < 0.5
    assert {importance for _, importance in fitted_model.importances()} == {0}


def test_registry_sorts_versions_numerically_and_retains_old_versions(
    spark, users, model, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path), "shop")
    with pytest.raises(ModelNotFoundError, match="no versions"):
        registry.load()
    assert registry.register(model, {"run": "first"}) == 1
    (tmp_path / "shop" / "9").mkdir()
    assert registry.register(model, {"run": "second"}) == 10
    assert sorted(path.name for path in (tmp_path / "shop").iterdir()) == [
        "1",
        "10",
        "9",
    ]
    latest = registry.load()
    assert (latest.number, latest.metrics, latest.model.settings) == (
        10,
        {"run": "second"},
        SMALL_BOOSTING_CONFIG,
    )
    assert registry.load(1).metrics == {"run": "first"}
    assert_same_rows(latest.model.score(users), model.score(users), tolerance=0)
    with pytest.raises(ModelNotFoundError, match="no version 2"):
        registry.load(2)
    with pytest.raises(ValueError):
        ModelRegistry(spark, str(tmp_path), "../elsewhere")


def test_history_lists_versions_in_numeric_order_without_loading_trees(
    spark, model, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.register(model, {"auc": 0.5})
    (tmp_path / "purchase" / "9").mkdir()
    (tmp_path / "purchase" / "9" / "model.json").write_text(
        json.dumps({"settings": {"trees": 9}})
    )
    registry.register(model, {"auc": 0.75})
    history = (
        registry.history()
        .select("model_version", "is_latest", "rounds", "auc")
        .collect()
    )
    assert list(map(tuple, history)) == [
        (1, False, 4, 0.5),
        (9, False, 9, None),
        (10, True, 4, 0.75),
    ]


def test_second_registration_fails_on_version_conflict(
    spark, model, tmp_path, monkeypatch
):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.register(model, {"run": "first"})
    with monkeypatch.context() as patch, pytest.raises(
        Py4JJavaError, match="already exists"
    ):
        patch.setattr(registry, "versions", list)
        registry.register(model, {"run": "second"})
    assert registry.load().metrics == {"run": "first"}


def test_saved_metrics_are_computed_on_test_set(spark, users, tmp_path):
    train_df = users.filter("hash(user_id) % 4 != 0")
    test_df = users.filter("hash(user_id) % 4 = 0")
    test_df = test_df.withColumn("primary_os", lit("only in test"))
    result = jobs.train_and_register(
        train_df, test_df, ModelRegistry(spark, str(tmp_path)), SMALL_BOOSTING_CONFIG
    )
    metadata = json.loads((tmp_path / "purchase" / "1" / "model.json").read_text())
    rows = to_records(result.model.score(test_df, rounded=False))
    assert metadata["metrics"]["auc"] == pytest.approx(auc(rows))
    assert metadata["metrics"]["accuracy"] == np.mean(
        [row["prediction"] == row["did_purchase"] for row in rows]
    )
    assert metadata["metrics"]["test_rows"] == len(rows)
    assert "primary_os_only in test" not in metadata["feature_names"]
    report = (tmp_path / "purchase" / "1" / "report.txt").read_text()
    assert all(
        text in report
        for text in ("Confusion matrix", "No Purchase", "weighted avg", "Top features")
    )


def test_concurrent_training_matches_sequential_and_preserves_order(
    spark, users, model, tmp_path, monkeypatch
):
    original_fit = PurchaseModel.fit
    barrier = threading.Barrier(2, timeout=60)

    def fit_after_barrier(*args):
        barrier.wait()
        return original_fit(*args)

    monkeypatch.setattr(PurchaseModel, "fit", fit_after_barrier)
    registry = ModelRegistry(spark, str(tmp_path))
    results = jobs.train_and_register_all(
        users, None, registry, [BoostingParams(trees=1, depth=3), SMALL_BOOSTING_CONFIG]
    )
    assert [(result.version, result.model.trees.getNumTrees) for result in results] == [
        (1, 1),
        (2, SMALL_BOOSTING_CONFIG.trees),
    ]
    assert_same_rows(
        registry.load().model.score(users, rounded=False),
        model.score(users, rounded=False),
        tolerance=0,
    )


def test_responses_match_batch_scores(spark, odd_dir, model):
    requests_df = read_table(spark, odd_dir, "scoring_requests")
    inputs_by_call = defaultdict(list)
    for row in calls.score_inputs(requests_df, model).orderBy("input_index").collect():
        inputs_by_call[row.call_id].append(row)
    responses = index_by_key(calls.answer_calls(requests_df, model), "call_id")
    assert len(responses) == requests_df.count() and {
        response["status"] for response in responses.values()
    } == {"ok", "rejected"}
    for call_id, response in responses.items():
        call_inputs = inputs_by_call[call_id]
        results = [
            [row.prediction for row in call_inputs],
            [row.probability for row in call_inputs],
        ]
        accepted = call_inputs and all(row.valid for row in call_inputs)
        expected = (
            ["ok", len(call_inputs), *results]
            if accepted
            else ["rejected", len(call_inputs), None, None]
        )
        assert list(response.values())[1:] == expected


def test_duplicate_json_keys_use_last_value_without_dropping_inputs(spark, model):
    body = '{"inputs": [{"a": {"b": 1, "b": 2}}, {"total_events": null, "total_events": 2}], "c": 1, "c": 2}'
    requests_df = spark.newSession().createDataFrame(
        [(1, body)], "call_id bigint, body string"
    )
    assert [
        (row.valid, row.total_events)
        for row in calls.parse_inputs(requests_df).collect()
    ] == [(True, 0), (True, 2)]
    assert calls.answer_calls(requests_df, model).first()[1:3] == ("ok", 2)


def test_default_model_meets_holdout_auc_threshold(spark, data_dir):
    scored_df = models.train_purchase_model(spark, data_dir)
    assert_same_rows(
        scored_df.select("user_id", "did_purchase", "split"),
        models.split_feature_table(spark, data_dir),
    )
    rows = to_records(scored_df)
    assert auc([row for row in rows if row["split"] == "test"]) > 0.7
    assert all(
        row["prediction"] == (row["probability"] > 0.5)
        for row in rows
        if row["probability"] != 0.5
    )


def test_holdout_loss_curve_has_one_row_per_boosting_round(spark, data_dir, users):
    curve = models.holdout_loss_curve(spark, data_dir).collect()
    assert [row.boosting_round for row in curve] == list(range(1, 201))
    assert {row.test_users for row in curve} == {math.ceil(users.count() / 10)}
    assert 0 < min(row.log_loss for row in curve) < math.log(2)


def test_top_feature_importances_are_ranked_and_normalised(spark, tiny_dir):
    top_features = models.top_feature_importance(spark, tiny_dir).collect()
    importances = [row.importance for row in top_features]
    assert [row.place for row in top_features] == list(range(1, 16)) and len(
        {row.feature for row in top_features}
    ) == 15
    assert (
        importances == sorted(importances, reverse=True)
        and 0.5 < sum(importances) <= 1 + 1e-12
    )


def test_default_model_meets_quality_thresholds_on_large_dataset(
    spark, data_root, tmp_path, monkeypatch
):
    registry = ModelRegistry(spark, str(tmp_path))
    input_dir = f"{data_root}/sf0.1"
    monkeypatch.setattr(models, "_new_registry", lambda spark: registry)
    history = to_records(models.model_version_history(spark, input_dir))
    assert [
        (row["model_version"], row["is_latest"], row["rounds"]) for row in history
    ] == [
        (1, False, 10),
        (2, False, 40),
        (3, True, 200),
    ]
    features_df = checkpoint_dataframe(
        filter_known_users(shoppers.user_features(spark, input_dir))
    )
    test_df = checkpoint_dataframe(
        stratified_split(features_df, "did_purchase", "user_id").filter(
            "split = 'test'"
        )
    )
    for row in history:
        scored = to_records(
            registry.load(row["model_version"]).model.score(test_df, rounded=False)
        )
        confusion_matrix = Counter(
            (record["did_purchase"], record["prediction"]) for record in scored
        )
        assert [row[name] for name in ("tn", "fp", "fn", "tp")] == [
            confusion_matrix[y, p] for y in (0, 1) for p in (0, 1)
        ]
        assert (row["test_size"], row["auc"]) == (
            len(scored),
            pytest.approx(auc(scored)),
        )

    default_model = registry.load().model
    assert history[-1]["train_size"] > 5_000 and history[-1]["auc"] >= 0.8
    assert min(default_model.loss_curve(test_df)) < 0.55
    assert {"total_events", "add_to_cart_count"} & {
        name for name, _ in default_model.importances()[:15]
    }


def test_rollback_restores_first_model_version(spark, data_dir, users):
    rows = to_records(models.model_version_rollback(spark, data_dir))
    deployments = Counter((row["deployment"], row["model_version"]) for row in rows)
    assert deployments == {("latest", 2): users.count(), ("rollback", 1): users.count()}
    assert all(row["probability"] == row["fitted_probability"] for row in rows)
    old_auc, new_auc = (
        auc([row for row in rows if row["model_version"] == version])
        for version in (1, 2)
    )
    assert 0.75 < old_auc < new_auc


def test_logged_inputs_with_add_to_cart_events_score_higher(spark, data_dir):
    aligned = index_by_key(
        run_duckdb(data_dir, models_sql.ALIGN_SCORING_INPUTS), "call_id", "input_index"
    )
    scored = index_by_key(
        models.score_request_log(spark, data_dir), "call_id", "input_index"
    )
    assert {key: row["probability"] is not None for key, row in scored.items()} == {
        key: row["valid"] for key, row in aligned.items()
    }
    scores_by_has_cart = defaultdict(list)
    cart_index = NUMERIC_FEATURES.index("add_to_cart_count")
    for key, row in aligned.items():
        if row["valid"]:
            scores_by_has_cart[row["features"][cart_index] > 0].append(
                scored[key]["probability"]
            )
    assert np.mean(scores_by_has_cart[True]) > np.mean(scores_by_has_cart[False]) + 0.1

    for response in (
        models.stream_request_scoring(spark, data_dir).filter("status = 'ok'").collect()
    ):
        assert response.probabilities == [
            scored[response.call_id, i]["probability"]
            for i in range(response.input_count)
        ]


def test_model_trained_on_archive_meets_auc_threshold_on_topic_users(spark, data_dir):
    scored_df = models.score_topic_users(spark, data_dir)
    sql = f"""SELECT user_id, total_events, did_purchase FROM ({shoppers_sql.TOPIC_FEATURE_EXPORT})
              WHERE user_id IS NOT NULL"""
    assert_same_rows(
        scored_df.drop("prediction", "probability"), run_duckdb(data_dir, sql)
    )
    assert auc(to_records(scored_df)) > 0.7
