"""Persistence for a fitted preprocessor and the models trained on its output."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from cohortkit.functions.columns import sql_name
from cohortkit.operators.classifiers import BINARY, Classifier
from cohortkit.operators.logistic import LogisticModel
from cohortkit.operators.preparation import Preparation
from cohortkit.runtime import run_concurrently
from cohortkit.sources.store import VersionedFolder

_MODEL_CLASSES = {
    model_class.__name__: model_class for model_class in (Classifier, LogisticModel)
}


class ModelBundle(NamedTuple):
    """A preprocessor and its models, saved together because the models depend on its encoding and scaling."""

    preparation: Preparation
    models: Mapping[str, Classifier | LogisticModel]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the bundle as the latest version under ``path``. If interrupted, the previous version stays current."""
        folder = VersionedFolder(spark, path)
        part = folder.new_part()
        root = folder.path_of(part)
        self.preparation.save(spark, f"{root}/preparation")
        run_concurrently(
            spark,
            [
                partial(model.save, spark, f"{root}/models/{name}")
                for name, model in self.models.items()
            ],
        )
        folder.commit(
            {
                "part": part,
                "models": {
                    name: type(model).__name__ for name, model in self.models.items()
                },
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle:
        folder = VersionedFolder(spark, path)
        manifest = folder.require_latest()
        root = folder.path_of(manifest["part"])
        class_names = manifest["models"]
        loaders = [
            partial(_MODEL_CLASSES[class_name].load, spark, f"{root}/models/{name}")
            for name, class_name in class_names.items()
        ]
        return cls(
            Preparation.load(spark, f"{root}/preparation"),
            dict(zip(class_names, run_concurrently(spark, loaders))),
        )

    @classmethod
    def load_or_fit(
        cls, spark: SparkSession, path: str, fit: Callable[[], ModelBundle]
    ) -> ModelBundle:
        """Load the bundle from ``path``, fitting and saving it first if none exists."""
        if VersionedFolder(spark, path).latest() is None:
            fit().save(spark, path)
        return cls.load(spark, path)


class RawRowModel(Model):
    """Combines a fitted preprocessor and a classifier into a single model.

    Adds ``probability`` (null for multiclass models) and ``prediction`` to raw input, leaving the other
    columns unchanged. The input needs the feature columns but not the label.
    """

    def __init__(self, preprocessor: Preparation, classifier: Classifier) -> None:
        super().__init__()
        self.preparation = preprocessor
        self.classifier = classifier

    def _transform(self, dataset: DataFrame) -> DataFrame:
        raw = dataset.drop("probability", "prediction")
        inputs = raw.select(
            struct("*").alias("_raw"), *map(sql_name, self.classifier.features.names)
        )
        scored = self.classifier.transform(self.preparation.transform(inputs))
        probability = (
            "probability"
            if self.classifier.learner.task == BINARY
            else "double(NULL) AS probability"
        )
        return scored.selectExpr("_raw.*", probability, "prediction")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest version under ``path``."""
        ModelBundle(self.preparation, {"classifier": self.classifier}).save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RawRowModel:
        preprocessor, models = ModelBundle.load(spark, path)
        return cls(preprocessor, models["classifier"])
