"""A model registry that stores numbered versions in a shared directory."""

import json
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from tillquant.model.classifier import BoostingParams, PurchaseModel
from tillquant.model.encoding import FeatureEncoding
from tillquant.sources.storage import StoragePath

DEFAULT_MODEL_NAME = "purchase"

_METADATA_SCHEMA = """
    settings struct<trees int, depth int, learning_rate double, row_share double, feature_share double, seed int>,
    metrics struct<train_rows bigint, test_rows bigint, features int, tn bigint, fp bigint, fn bigint, tp bigint,
                   accuracy double, precision_score double, recall_score double, f1_score double, auc double>"""
_METADATA_ALIASES = {
    "trees": "rounds",
    "depth": "max_depth",
    "train_rows": "train_size",
    "test_rows": "test_size",
    "features": "feature_count",
}


class ModelNotFoundError(LookupError):
    """Raised when the requested model or version is not in the registry."""


@dataclass(frozen=True)
class ModelVersion:
    """A model loaded from the registry, with its version number and stored metrics."""

    number: int
    model: PurchaseModel
    metrics: Mapping


class ModelRegistry:
    """Manages the versions of one named model, stored under ``<root>/<name>/<version>``.

    Each version contains the ``trees``, a ``model.json`` with the feature order, levels, settings and metrics, and an
    optional ``report.txt``. It is written to a staging directory and renamed into place, so readers never see a partial
    version and existing versions are immutable. If two runs race for the same version number, the second fails.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = DEFAULT_MODEL_NAME):
        if not re.fullmatch(r"\w[\w.-]*", name):
            raise ValueError(
                f"A model name consists of letters, digits, dots and dashes, not {name!r}"
            )
        self.name = name
        self._spark = spark
        self._folder = StoragePath(spark, root) / name

    def versions(self) -> list[int]:
        """Return the version numbers in ascending order."""
        return sorted(int(name) for name in self._folder.names() if name.isdecimal())

    def history(self) -> DataFrame:
        """Return one row per version with its settings, dataset sizes and test metrics, for choosing a rollback target.

        No models are loaded. Versions registered without a test set have null metrics.
        """
        versions = self._existing_versions()
        paths = [f"{self._folder}/{version}/model.json" for version in versions]
        version_col = regexp_extract(
            "_metadata.file_path", r"(\d+)/model\.json$", 1
        ).cast("int")
        metadata_df = self._spark.read.json(
            paths, _METADATA_SCHEMA, multiLine=True
        ).select(
            version_col.alias("model_version"),
            (version_col == versions[-1]).alias("is_latest"),
            "settings.*",
            "metrics.*",
        )
        return metadata_df.withColumnsRenamed(_METADATA_ALIASES).orderBy(
            "model_version"
        )

    def register(
        self, model: PurchaseModel, metrics: Mapping, report: str | None = None
    ) -> int:
        """Save a model as the next version and return its version number."""
        metadata = {
            "feature_names": model.encoding.feature_names,
            "encoding": asdict(model.encoding),
            "settings": asdict(model.settings),
            "metrics": dict(metrics),
        }
        with self._folder.temporary_folder() as temp_dir:
            staging_dir = temp_dir / "version"
            model.trees.save(str(staging_dir / "trees"))
            (staging_dir / "model.json").write_text(json.dumps(metadata, indent=2))
            if report is not None:
                (staging_dir / "report.txt").write_text(report)
            version = max(self.versions(), default=0) + 1
            staging_dir.move_to(self._folder / str(version))
        return version

    def load(self, version: int | None = None) -> ModelVersion:
        """Load the given version, defaulting to the latest."""
        versions = self._existing_versions()
        if version is None:
            version = versions[-1]
        elif version not in versions:
            raise ModelNotFoundError(
                f"Model {self.name!r} has no version {version}, only {versions}"
            )
        version_dir = self._folder / str(version)
        metadata = json.loads((version_dir / "model.json").read_text())
        model = PurchaseModel(
            FeatureEncoding(**metadata["encoding"]),
            BoostingParams(**metadata["settings"]),
            GBTClassificationModel.load(str(version_dir / "trees")),
        )
        return ModelVersion(version, model, metadata["metrics"])

    def _existing_versions(self) -> list[int]:
        versions = self.versions()
        if not versions:
            raise ModelNotFoundError(
                f"Model {self.name!r} has no versions in {self._folder}; train one first"
            )
        return versions
