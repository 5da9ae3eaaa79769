"""Gradient-boosted tree classifier that predicts whether a user makes a purchase."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillquant.model.encoding import FeatureEncoding
from tillquant.operators.features import LABEL
from tillquant.operators.metrics import predicted_class
from tillquant.sources.storage import checkpoint_dataframe

# Each level of each tree runs a Spark job over all partitions, so small training sets use few partitions. The partition
# count grows with the square root of the row count until tasks reach their row limit. It must not depend on the
# cluster, because rows are sampled per partition.
_ROWS_FOR_ONE_TASK = 2_500
_MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``row_share`` subsamples rows per tree, and ``feature_share`` features per split."""

    trees: int = 200
    depth: int = 5
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = 42


@dataclass(frozen=True)
class PurchaseModel:
    """A fitted tree ensemble with the feature encoding and hyperparameters used to train it."""

    encoding: FeatureEncoding
    settings: BoostingParams
    trees: GBTClassificationModel

    @classmethod
    def fit(
        cls, users: DataFrame, settings: BoostingParams = BoostingParams()
    ) -> PurchaseModel:
        """Train with log loss on the user feature table. ``users`` is read several times, so materialize it first."""
        n_rows = users.count()
        if not n_rows:
            raise ValueError("Cannot fit a purchase model without users")
        encoding = FeatureEncoding.fit(users)
        n_partitions = math.ceil(
            max(math.sqrt(n_rows / _ROWS_FOR_ONE_TASK), n_rows / _MAX_ROWS_PER_TASK)
        )
        # Rows are sampled by position, so deterministic partitioning and ordering make training reproducible.
        partitioned = users.repartition(n_partitions, "user_id").sortWithinPartitions(
            "user_id"
        )
        estimator = GBTClassifier(
            featuresCol="_vector",
            labelCol=LABEL,
            predictionCol="",
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            subsamplingRate=settings.row_share,
            featureSubsetStrategy=str(float(settings.feature_share)),
            seed=settings.seed,
        )
        gbt_model = estimator.fit(
            checkpoint_dataframe(
                encoding.with_vector(partitioned, "_vector").select(LABEL, "_vector")
            )
        )
        return cls(
            encoding,
            settings,
            gbt_model.setRawPredictionCol("").setProbabilityCol("_chances"),
        )

    def score(self, df: DataFrame, rounded: bool = True) -> DataFrame:
        """Add the class ``prediction`` and the purchase ``probability``, by default rounded to four decimal places."""
        raw_probability = vector_to_array(col("_chances"))[1]
        probability = F.round(raw_probability, 4) if rounded else raw_probability
        return self.trees.transform(self._encoded(df)).select(
            *df.columns,
            predicted_class(raw_probability).alias("prediction"),
            probability.alias("probability"),
        )

    def loss_curve(self, users: DataFrame) -> list[float]:
        """Return the mean log loss on ``users`` after each boosting iteration."""
        # MLlib's logistic loss is twice the usual log loss.
        return [
            loss / 2 for loss in self.trees.evaluateEachIteration(self._encoded(users))
        ]

    def importances(self) -> list[tuple[str, float]]:
        """Return normalized gain-based feature importances in descending order, with ties in feature order."""
        importances = zip(
            self.encoding.feature_names,
            self.trees.featureImportances.toArray().tolist(),
        )
        return sorted(importances, key=lambda item: item[1], reverse=True)

    def _encoded(self, df: DataFrame) -> DataFrame:
        return self.encoding.with_vector(df, "_vector")
