"""Purchase model jobs: splitting, training, evaluation and batch scoring."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillquant.jobs.features import snapshot_events
from tillquant.model.calls import score_inputs
from tillquant.model.classifier import BoostingParams, PurchaseModel
from tillquant.model.encoding import FeatureEncoding, filter_known_users
from tillquant.model.registry import ModelRegistry
from tillquant.operators.features import LABEL, USER_FEATURE_SCHEMA, user_features
from tillquant.operators.metrics import (
    CONFUSION_CELLS,
    binary_metrics,
    per_class_report,
    ranking_metrics,
)
from tillquant.operators.split import label_counts, stratified_split
from tillquant.session import run_concurrently
from tillquant.sources.files import read_csv, write_csv
from tillquant.sources.storage import StoragePath, checkpoint_dataframe, scratch_scope
from tillquant.sources.tables import write_table
from tillquant.sources.topics import Topic

log = logging.getLogger(__name__)

SPLITS = ("train", "test")
TOP_FEATURES = 15


@dataclass(frozen=True)
class Training:
    """The result of a training run: the fitted model, its registry version and its metrics."""

    model: PurchaseModel
    version: int
    metrics: dict


def split_feature_file(
    spark: SparkSession,
    source: str,
    output: str,
    test_size: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Split a feature CSV into ``train`` and ``test`` CSV directories and return the users with a ``split`` column."""
    users = checkpoint_dataframe(
        filter_known_users(read_csv(spark, source, USER_FEATURE_SCHEMA))
    )
    _log_class_balance("Read", users)
    users_with_split = checkpoint_dataframe(
        stratified_split(users, LABEL, "user_id", test_size, seed)
    )

    def write_split(name: str) -> None:
        split_df = users_with_split.filter(users_with_split["split"] == name).drop(
            "split"
        )
        write_csv(split_df, f"{output}/{name}")
        _log_class_balance(f"Wrote to {name}", split_df)

    run_concurrently(spark, [partial(write_split, name) for name in SPLITS])
    return users_with_split


def read_split(spark: SparkSession, directory: str) -> dict[str, DataFrame]:
    """Read the ``train`` and ``test`` sets from ``split_feature_file``, checkpointed so each CSV is parsed once."""
    return {
        name: checkpoint_dataframe(
            read_csv(spark, f"{directory}/{name}", USER_FEATURE_SCHEMA)
        )
        for name in SPLITS
    }


def export_design_matrix(users: DataFrame, output: str) -> DataFrame:
    """Write the table ``design_matrix``, which is returned, and its column order as ``feature_names.json``."""
    encoding = FeatureEncoding.fit(users)
    names_path = StoragePath(users.sparkSession, output) / "feature_names.json"
    names_path.write_text(json.dumps(encoding.feature_names, indent=2))
    return write_table(encoding.design_matrix(users), f"{output}/design_matrix")


def train_and_register(
    train: DataFrame,
    test: DataFrame | None,
    registry: ModelRegistry,
    settings: BoostingParams = BoostingParams(),
) -> Training:
    """Fit on ``train``, evaluate on ``test``, and register the model with its metrics and a text report.

    If ``test`` is None, no report is produced and only confusion matrix metrics on the training set are computed.
    """
    return _register_model(registry, *_fit_and_evaluate(train, test, settings))


def train_and_register_all(
    train: DataFrame,
    test: DataFrame | None,
    registry: ModelRegistry,
    settings: Sequence[BoostingParams],
) -> list[Training]:
    """Train one model per entry in ``settings``, then register them in input order once all fits have finished.

    A single fit leaves cores idle at every level of every tree, so two run concurrently, longest first.
    """
    longest_first = sorted(
        range(len(settings)), key=lambda i: settings[i].trees, reverse=True
    )
    fit_tasks = [
        partial(_fit_and_evaluate, train, test, settings[i]) for i in longest_first
    ]
    results = dict(
        zip(longest_first, run_concurrently(train.sparkSession, fit_tasks, at_once=2))
    )
    return [_register_model(registry, *results[i]) for i in sorted(results)]


def score_calls(
    calls: DataFrame, registry: ModelRegistry, output: str, version: int | None = None
) -> DataFrame:
    """Score every input in ``calls`` with a registered model version (default: latest) and write ``predictions``."""
    model_version = registry.load(version)
    log.info("Scoring with %s version %d", registry.name, model_version.number)
    return write_table(
        score_inputs(calls, model_version.model), f"{output}/predictions"
    )


def train_and_score_topic(
    archive: DataFrame,
    topic: Topic,
    registry: ModelRegistry,
    output: str,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train and register a model on archived events, then score the topic's users and write ``user_scores``."""
    training = train_and_register(
        checkpoint_dataframe(filter_known_users(user_features(archive))),
        None,
        registry,
        settings,
    )
    model = registry.load(training.version).model
    with scratch_scope(archive.sparkSession):
        users = filter_known_users(
            user_features(snapshot_events(archive.sparkSession, topic))
        )
        scores = model.score(users).select(
            "user_id", "total_events", LABEL, "prediction", "probability"
        )
        return write_table(scores, f"{output}/user_scores")


def _fit_and_evaluate(
    train: DataFrame, test: DataFrame | None, settings: BoostingParams
) -> tuple[PurchaseModel, dict, str | None]:
    metrics = {"train_rows": _log_class_balance("Training on", train)}
    model = PurchaseModel.fit(train, settings)
    metrics["features"] = len(model.encoding.feature_names)
    log.info("Fitted %d trees on %d features", settings.trees, metrics["features"])

    report = None
    if test is None:
        metrics["on_training_users"] = (
            binary_metrics(_score_for_evaluation(model, train)).first().asDict()
        )
    else:
        metrics["test_rows"] = _log_class_balance("Testing on", test)
        predictions = checkpoint_dataframe(_score_for_evaluation(model, test))
        metrics |= binary_metrics(predictions).first().asDict()
        metrics |= (
            ranking_metrics(predictions).select("auc", "log_loss").first().asDict()
        )
        report = _format_evaluation_report(
            model, metrics, per_class_report(predictions)
        )
    return model, metrics, report


def _register_model(
    registry: ModelRegistry, model: PurchaseModel, metrics: dict, report: str | None
) -> Training:
    version = registry.register(model, metrics, report)
    log.info("Registered %s version %d\n%s", registry.name, version, report or metrics)
    return Training(model, version, metrics)


def _score_for_evaluation(model: PurchaseModel, users: DataFrame) -> DataFrame:
    return model.score(users, rounded=False).selectExpr(
        f"{LABEL} AS label", "probability AS score", "prediction"
    )


def _log_class_balance(step: str, users: DataFrame) -> int:
    counts = label_counts(users, LABEL)
    log.info("%s %d users; by label: %s", step, sum(counts.values()), counts)
    return sum(counts.values())


def _format_evaluation_report(
    model: PurchaseModel, metrics: dict, class_metrics: DataFrame
) -> str:
    def format_row(title: str, *cells) -> str:
        formatted = (
            (
                ""
                if cell is None
                else f"{cell:.4f}" if isinstance(cell, float) else str(cell)
            )
            for cell in cells
        )
        return f"{title:<32}" + "".join(f"{cell:>16}" for cell in formatted)

    sections = [
        [
            str(model.settings),
            *(
                format_row(name, value)
                for name, value in metrics.items()
                if name not in CONFUSION_CELLS
            ),
        ],
        [
            format_row("Confusion matrix", "predicted 0", "predicted 1"),
            format_row("label 0", metrics["tn"], metrics["fp"]),
            format_row("label 1", metrics["fn"], metrics["tp"]),
        ],
        [
            format_row("Per class", *class_metrics.columns[1:]),
            *(format_row(*row) for row in class_metrics.collect()),
        ],
        [
            format_row("Top features", "importance"),
            *(format_row(*item) for item in model.importances()[:TOP_FEATURES]),
        ],
    ]
    return "\n\n".join("\n".join(section) for section in sections) + "\n"
