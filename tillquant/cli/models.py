"""Commands for the purchase model."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tillquant.cli.options import (
    DATA_OPTION,
    OUTPUT_OPTION,
    CommandGroup,
    settings_from_args,
    target_from_args,
    topic_from_args,
    option,
    stream_options,
    topic_options,
)
from tillquant.jobs import models as jobs
from tillquant.model.classifier import BoostingParams
from tillquant.model.registry import DEFAULT_MODEL_NAME, ModelRegistry
from tillquant.session import repartition_if_underparallelized
from tillquant.sources.tables import read_table, stream_table
from tillquant.streaming import models as streams

commands = CommandGroup()

REGISTRY = (
    option("--registry", "folder of the model registry", required=True),
    option("--model", "name of the model", default=DEFAULT_MODEL_NAME),
)
VERSION = option("--version", "version to load; the highest if left out", type=int)
SEED = option(
    "--seed", "seed of the random choices", type=int, default=BoostingParams.seed
)
BOOSTING = (
    option("--trees", "number of trees", type=int, default=BoostingParams.trees),
    option("--depth", "depth of a tree", type=int, default=BoostingParams.depth),
    option(
        "--learning-rate",
        "weight of each further tree",
        type=float,
        default=BoostingParams.learning_rate,
    ),
    option(
        "--row-share",
        "share of the users that a tree sees",
        type=float,
        default=BoostingParams.row_share,
    ),
    option(
        "--feature-share",
        "share of the features that a split sees",
        type=float,
        default=BoostingParams.feature_share,
    ),
    SEED,
)


@commands.add(
    option("--features", "CSV of user features", required=True),
    OUTPUT_OPTION,
    option("--test-size", "share of the users to hold out", type=float, default=0.1),
    SEED,
)
def split(spark: SparkSession, args: Namespace) -> None:
    """Split a feature CSV into train and test sets, stratified by the purchase label."""
    jobs.split_feature_file(
        spark, args.features, args.output, args.test_size, args.seed
    )


@commands.add(
    option("--split", "folder that the split command wrote", required=True),
    *REGISTRY,
    *BOOSTING
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Fit the purchase model, evaluate it on the test set and register it as the next version."""
    splits = jobs.read_split(spark, args.split)
    jobs.train_and_register(
        splits["train"],
        splits["test"],
        _open_registry(spark, args),
        settings_from_args(BoostingParams, args),
    )


@commands.add(*REGISTRY)
def versions(spark: SparkSession, args: Namespace) -> None:
    """List every registered version of a model with its hyperparameters and test metrics."""
    registry = _open_registry(spark, args)
    registry.history().show(len(registry.versions()), truncate=False)


@commands.add(DATA_OPTION, *REGISTRY, VERSION, OUTPUT_OPTION)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score every input in the logged scoring requests with a registered model."""
    requests_df = repartition_if_underparallelized(
        read_table(spark, args.data, "scoring_requests")
    )
    jobs.score_calls(
        requests_df, _open_registry(spark, args), args.output, args.version
    )


@commands.add(DATA_OPTION, *REGISTRY, VERSION, stream_options)
def answer_calls(spark: SparkSession, args: Namespace) -> None:
    """Serve predictions for scoring requests as they arrive, using one registered model."""
    model = _open_registry(spark, args).load(args.version).model
    streams.serve_predictions(
        stream_table(spark, args.data, "scoring_requests"),
        model,
        target_from_args(args),
    ).wait()


@commands.add(DATA_OPTION, topic_options, *REGISTRY, *BOOSTING, OUTPUT_OPTION)
def score_topic(spark: SparkSession, args: Namespace) -> None:
    """Train and register a model on the shop archive, then score the users in the shop topic."""
    archive_df = read_table(spark, args.data, "session_events")
    jobs.train_and_score_topic(
        archive_df,
        topic_from_args(args),
        _open_registry(spark, args),
        args.output,
        settings_from_args(BoostingParams, args),
    )


@commands.add(DATA_OPTION, stream_options)
def track_accuracy(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each model version's daily confusion matrix as outcomes arrive."""
    streams.track_accuracy(
        stream_table(spark, args.data, "outcome_log"), target_from_args(args)
    ).wait()


def _open_registry(spark: SparkSession, args: Namespace) -> ModelRegistry:
    return ModelRegistry(spark, args.registry, args.model)
