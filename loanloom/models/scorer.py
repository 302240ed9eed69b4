"""Train, apply and persist models together with their feature encoding."""

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.errors import LoanloomError
from loanloom.models.classifiers import (
    Model,
    ModelParams,
    fit,
    get_fitted_params,
    with_probability,
)
from loanloom.models.encoding import FEATURES_COL, Encoding
from loanloom.operators.features import DERIVED_COLUMNS
from loanloom.runtime.concurrency import map_concurrently
from loanloom.runtime.filesystem import StoragePath
from loanloom.schemas import BORROWER_ID_COL
from loanloom.sinks.versions import new_version, get_published_path

log = logging.getLogger(__name__)

PROBABILITY_COL = "probability"
DECISION_THRESHOLD = 0.5

_MANIFEST_FILE = "manifest.json"
_CLASSES_BY_NAME = {
    cls.__name__: cls for cls in (*get_args(Model), *get_args(ModelParams))
}


def prediction() -> Column:
    """Return the ``prediction`` column: 1 if ``probability`` exceeds the decision threshold, else 0."""
    return (F.col(PROBABILITY_COL) > DECISION_THRESHOLD).cast("int").alias("prediction")


def application_columns(encoding: Encoding) -> list[str]:
    """Return the application columns required for scoring with ``encoding``."""
    return list(
        dict.fromkeys(
            [
                BORROWER_ID_COL,
                *(name for name in encoding.columns if name not in DERIVED_COLUMNS),
            ]
        )
    )


def _read_manifest(spark: SparkSession, version_dir: str) -> dict:
    return json.loads(StoragePath(spark, f"{version_dir}/{_MANIFEST_FILE}").read_text())


def _parse_model_params(manifest: dict) -> dict[str, ModelParams]:
    return {
        name: _CLASSES_BY_NAME[class_name](**kwargs)
        for name, (class_name, kwargs) in manifest.get("settings", {}).items()
    }


def load_model_params(spark: SparkSession, path: str) -> dict[str, ModelParams]:
    """Load the hyperparameters of the models saved at ``path`` for retraining."""
    return _parse_model_params(_read_manifest(spark, get_published_path(spark, path)))


@dataclass(frozen=True)
class Scorer:
    """An ensemble of named models that share an encoding and the class index representing a loan default."""

    encoding: Encoding
    models: Mapping[str, Model]
    default_class: int = 1
    settings: Mapping[str, ModelParams] = field(default_factory=dict)

    @classmethod
    def train(
        cls,
        model_params: Mapping[str, ModelParams],
        encoded_df: DataFrame,
        encoding: Encoding,
        default_class: int = 1,
    ) -> "Scorer":
        """Fit all models concurrently on ``encoded_df``."""
        if encoded_df.isEmpty():
            raise LoanloomError("there are no applications to train on")
        fitted = map_concurrently(
            encoded_df.sparkSession,
            lambda params: fit(params, encoded_df, default_class),
            model_params.values(),
        )
        models = dict(zip(model_params, fitted))
        for name, model in models.items():
            log.info("fitted %s: %s", name, get_fitted_params(model))
        return cls(encoding, models, default_class, model_params)

    @property
    def application_columns(self) -> list[str]:
        """The application columns required for scoring."""
        return application_columns(self.encoding)

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Replace ``features`` with each model's probability of default, and their mean as ``probability``."""
        for name, model in self.models.items():
            encoded_df = with_probability(encoded_df, model, name, self.default_class)
        mean_probability = sum(F.col(name) for name in self.models) / len(self.models)
        return encoded_df.withColumn(PROBABILITY_COL, mean_probability).drop(
            FEATURES_COL
        )

    def score(self, features_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Encode and score a feature table, keeping ``passthrough_cols``."""
        return self.predict(self.encoding.encode(features_df, *passthrough_cols))

    def save(self, spark: SparkSession, path: str) -> None:
        """Replace the scorer saved at ``path`` with this one."""
        manifest = {
            "encoding": asdict(self.encoding),
            "default_class": self.default_class,
            "models": {
                name: type(model).__name__ for name, model in self.models.items()
            },
            "settings": {
                name: (type(params).__name__, asdict(params))
                for name, params in self.settings.items()
            },
        }
        with new_version(spark, path) as version_dir:
            map_concurrently(
                spark,
                lambda name: self.models[name].save(f"{version_dir}/{name}"),
                self.models,
            )
            StoragePath(spark, f"{version_dir}/{_MANIFEST_FILE}").write_text(
                json.dumps(manifest, indent=2)
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorer":
        """Load the latest scorer saved at ``path``."""
        version_dir = get_published_path(spark, path)
        manifest = _read_manifest(spark, version_dir)
        classes = {
            name: _CLASSES_BY_NAME[class_name]
            for name, class_name in manifest["models"].items()
        }
        models = map_concurrently(
            spark, lambda name: classes[name].load(f"{version_dir}/{name}"), classes
        )
        encoding = Encoding(**manifest["encoding"])
        return cls(
            encoding,
            dict(zip(classes, models)),
            manifest["default_class"],
            _parse_model_params(manifest),
        )
