"""Queries that prepare, train, register and apply the purchase model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillquant.feeds import SESSIONS
from tillquant.jobs import models as jobs
from tillquant.model import calls
from tillquant.model.classifier import BoostingParams, PurchaseModel
from tillquant.model.encoding import FeatureEncoding, filter_known_users, label_balance
from tillquant.model.registry import ModelRegistry
from tillquant.operators.features import LABEL, user_features
from tillquant.operators.split import stratified_split
from tillquant.session import repartition_if_underparallelized
from tillquant.sources.files import write_csv
from tillquant.sources.storage import checkpoint_dataframe, new_scratch_path
from tillquant.sources.tables import read_table, stream_table
from tillquant.sources.topics import open_archived_topic
from tillquant.streaming.models import serve_predictions
from tillquant.streaming.runner import StreamTarget

# A small ensemble with a high learning rate, for queries that focus on model serving rather than accuracy.
QUICK_BOOSTING = BoostingParams(trees=10, depth=3, learning_rate=0.3)


def split_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the split job and return each user's train/test assignment."""
    folder = new_scratch_path(spark, "split")
    return _split_via_csv(spark, data_dir, folder).select("user_id", LABEL, "split")


def label_balance_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of buyers overall and by primary device, browser, referral source and operating system."""
    return label_balance(_load_user_features(spark, data_dir))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the label and encoded features for each user."""
    return jobs.export_design_matrix(
        checkpoint_dataframe(_load_user_features(spark, data_dir)),
        new_scratch_path(spark, "design"),
    )


def train_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the data, train, evaluate and register a model with default hyperparameters, then score both splits."""
    folder = new_scratch_path(spark, "split")
    _split_via_csv(spark, data_dir, folder)
    splits = jobs.read_split(spark, folder)
    model = jobs.train_and_register(
        splits["train"], splits["test"], _new_registry(spark)
    ).model
    train_df, test_df = (
        split_df.withColumn("split", lit(name)) for name, split_df in splits.items()
    )
    return model.score(train_df.union(test_df)).select(
        "user_id", "split", LABEL, "prediction", "probability"
    )


def holdout_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test log loss after each boosting round to show where overfitting starts."""
    model, test_df = _fit_with_holdout(spark, data_dir)
    user_count = test_df.count()
    rows = [
        (boosting_round, user_count, loss)
        for boosting_round, loss in enumerate(model.loss_curve(test_df), 1)
    ]
    return spark.createDataFrame(
        rows, "boosting_round int, test_users bigint, log_loss double"
    )


def top_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top features by importance for a model trained with default hyperparameters."""
    model, _ = _fit_with_holdout(spark, data_dir)
    top_features = [
        (rank, *item)
        for rank, item in enumerate(model.importances()[: jobs.TOP_FEATURES], 1)
    ]
    return spark.createDataFrame(
        top_features, "place int, feature string, importance double"
    )


def model_version_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register two model versions and score all users with each, both in memory and reloaded from the registry."""
    users_df = checkpoint_dataframe(_load_user_features(spark, data_dir))
    registry = _new_registry(spark)
    first_run = jobs.train_and_register(
        users_df, None, registry, replace(QUICK_BOOSTING, trees=5, depth=2)
    )
    second_run = jobs.train_and_register(users_df, None, registry, QUICK_BOOSTING)

    def score_deployment(
        name: str, version: int | None, fitted_model: PurchaseModel
    ) -> DataFrame:
        loaded_version = registry.load(version)
        baseline_df = (
            fitted_model.score(users_df)
            .withColumnRenamed("probability", "fitted_probability")
            .drop("prediction")
        )
        return loaded_version.model.score(baseline_df).select(
            "user_id",
            lit(name).alias("deployment"),
            lit(loaded_version.number).alias("model_version"),
            LABEL,
            "probability",
            "fitted_probability",
        )

    return score_deployment("latest", None, second_run.model).union(
        score_deployment("rollback", first_run.version, first_run.model)
    )


def model_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register models of increasing size on one split, and list each version's parameters and metrics."""
    folder = new_scratch_path(spark, "split")
    registry = _new_registry(spark)
    _split_via_csv(spark, data_dir, folder)
    splits = jobs.read_split(spark, folder)
    param_grid = [
        BoostingParams(trees=num_trees) for num_trees in (10, 40, BoostingParams.trees)
    ]
    jobs.train_and_register_all(splits["train"], splits["test"], registry, param_grid)
    return registry.history()


def align_scoring_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each scoring request input with the feature encoding fitted on the archived users."""
    encoding = FeatureEncoding.fit(_load_user_features(spark, data_dir))
    return calls.align_inputs(_load_scoring_requests(spark, data_dir), encoding)


def request_level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical feature drift between the scoring requests and the archived users."""
    return calls.level_drift(
        _load_scoring_requests(spark, data_dir), _load_user_features(spark, data_dir)
    )


def score_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a model, then batch score every request input with the latest version."""
    requests_df = _load_scoring_requests(spark, data_dir)
    return jobs.score_calls(
        requests_df,
        _train_and_register_model(spark, data_dir),
        new_scratch_path(spark, "predictions"),
    )


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a model, then serve predictions for the stream of scoring requests."""
    model = _train_and_register_model(spark, data_dir).load().model
    requests_df = stream_table(spark, data_dir, "scoring_requests")
    return serve_predictions(
        requests_df, model, StreamTarget(new_scratch_path(spark, "replies"))
    ).result()


def score_topic_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the event archive, then score the users in the live topic."""
    archive_df = read_table(spark, data_dir, "session_events")
    topic = open_archived_topic(data_dir, SESSIONS)
    output_path = new_scratch_path(spark, "topic-scores")
    return jobs.train_and_score_topic(
        archive_df, topic, _new_registry(spark), output_path, QUICK_BOOSTING
    )


def _load_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_known_users(
        user_features(read_table(spark, data_dir, "session_events"))
    )


def _load_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_underparallelized(
        read_table(spark, data_dir, "scoring_requests")
    )


def _split_via_csv(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    write_csv(_load_user_features(spark, data_dir), f"{folder}/features")
    return jobs.split_feature_file(spark, f"{folder}/features", folder)


def _fit_with_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[PurchaseModel, DataFrame]:
    users_df = checkpoint_dataframe(
        stratified_split(
            checkpoint_dataframe(_load_user_features(spark, data_dir)), LABEL, "user_id"
        )
    )
    return PurchaseModel.fit(users_df.filter("split = 'train'")), users_df.filter(
        "split = 'test'"
    )


def _new_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, new_scratch_path(spark, "registry"))


def _train_and_register_model(spark: SparkSession, data_dir: str) -> ModelRegistry:
    registry = _new_registry(spark)
    jobs.train_and_register(
        checkpoint_dataframe(_load_user_features(spark, data_dir)),
        None,
        registry,
        QUICK_BOOSTING,
    )
    return registry
