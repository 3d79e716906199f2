"""Train, evaluate and compare the six classifiers that predict disease presence and severity."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.classifiers import (
    BINARY,
    MULTICLASS,
    Classifier,
    Learner,
    train_all,
)
from cohortkit.operators.model_bundle import RawRowModel
from cohortkit.operators.model_selection import Score, evaluate, predict_all, score_all
from cohortkit.plans.features import build_feature_spec, with_holdout_flag
from cohortkit.plans.preparing import Prepared, prepare
from cohortkit.runtime import (
    run_concurrently,
    new_scratch_path,
    create_small_dataframe,
    repartition_small_input,
)
from cohortkit.sources.store import store
from cohortkit.sources.tables import register_view, read_patients

logger = logging.getLogger(__name__)

LEARNERS = {
    "logistic_regression": Learner("logistic", "target"),
    "random_forest_binary": Learner("forest", "target"),
    "perceptron_binary": Learner("perceptron", "target"),
    "boosted_trees_binary": Learner("boosted", "target"),
    "decision_tree_multiclass": Learner("tree", "num", MULTICLASS),
    "random_forest_multiclass": Learner("forest", "num", MULTICLASS),
}
SCORE_SCHEMA = (
    "model string, task string, metric string, test_rows bigint, score double"
)


class ModelComparison(NamedTuple):
    """Trained classifiers keyed by name, with their saved holdout predictions and evaluation scores."""

    classifiers: dict[str, Classifier]
    predictions: DataFrame
    scores: DataFrame


def prepare_and_split(patients: DataFrame) -> Prepared:
    """Build the analysis table with both label columns and a ``held_out`` flag marking the test rows."""
    prepared_df, preprocessor = prepare(patients, needed=["num"])
    return Prepared(
        with_holdout_flag(repartition_small_input(prepared_df.drop("age_group"))),
        preprocessor,
    )


def train_models_by_name(
    prepared: Prepared, model_names: Sequence[str]
) -> dict[str, Classifier]:
    """Fit the named ``LEARNERS`` on the training set."""
    learners = {name: LEARNERS[name] for name in model_names}
    return train_all(
        prepared.rows.filter("NOT held_out"), build_feature_spec(prepared), learners
    )


def train_and_evaluate(prepared: Prepared, model_name: str) -> tuple[Classifier, Score]:
    """Fit one of the ``LEARNERS`` on the training set and evaluate it on the holdout set."""
    classifiers = train_models_by_name(prepared, [model_name])
    return (
        classifiers[model_name],
        evaluate(prepared.rows.filter("held_out"), classifiers)[model_name],
    )


def save_models(
    spark: SparkSession, models: Mapping[str, RawRowModel], folder: str
) -> None:
    """Save the models concurrently, each to ``<folder>/<name>``."""
    run_concurrently(
        spark,
        [
            partial(model.save, spark, f"{folder}/{name}")
            for name, model in models.items()
        ],
    )


def predict_every_patient(
    patients: DataFrame, model_name: str, model_folder: str | None = None
) -> DataFrame:
    """Train and evaluate one of the ``LEARNERS`` and return predictions for both training and test rows.

    The holdout score is logged and registered as the ``<model_name>_score`` view. If ``model_folder``
    is set, the classifier and its preprocessor are saved there as a pipeline that can score raw rows.
    """
    prepared = prepare_and_split(patients)
    classifier, score = train_and_evaluate(prepared, model_name)
    if model_folder:
        RawRowModel(prepared.preparation, classifier).save(
            patients.sparkSession, model_folder
        )
    logger.info(
        "%s: %s of %s on %d held-out patients",
        model_name,
        score.metric,
        score.value,
        score.rows,
    )
    register_view(
        create_small_dataframe(
            patients.sparkSession, [(model_name, *score)], SCORE_SCHEMA
        ),
        f"{model_name}_score",
    )
    output_columns = (
        ["probability", "prediction"] if score.task == BINARY else ["prediction"]
    )
    return classifier.transform(prepared.rows).select(
        "id", "held_out", classifier.learner.label, *output_columns
    )


def compare_models(prepared: Prepared, predictions_folder: str) -> ModelComparison:
    """Fit all ``LEARNERS`` on the same training set, then save and evaluate their holdout predictions."""
    classifiers = train_models_by_name(prepared, list(LEARNERS))
    predictions = store(
        predict_all(prepared.rows.filter("held_out"), classifiers, keep=["id"]),
        predictions_folder,
    )
    score_rows = [
        (name, *score) for name, score in score_all(predictions, classifiers).items()
    ]
    scores = create_small_dataframe(
        predictions.sparkSession, score_rows, SCORE_SCHEMA
    ).withColumn("score", F.round("score", 4))
    return ModelComparison(classifiers, predictions, scores)


def logistic_regression(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict disease with logistic regression and evaluate on the holdout set."""
    return predict_every_patient(
        read_patients(spark, data_dir), "logistic_regression", folder
    )


def random_forest_binary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict disease with a random forest and evaluate on the holdout set."""
    return predict_every_patient(
        read_patients(spark, data_dir), "random_forest_binary", folder
    )


def perceptron_binary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict disease with a small multilayer perceptron and evaluate on the holdout set."""
    return predict_every_patient(
        read_patients(spark, data_dir), "perceptron_binary", folder
    )


def boosted_trees_binary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict disease with gradient-boosted trees and evaluate on the holdout set."""
    return predict_every_patient(
        read_patients(spark, data_dir), "boosted_trees_binary", folder
    )


def decision_tree_multiclass(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict severity with a decision tree and evaluate on the holdout set."""
    return predict_every_patient(
        read_patients(spark, data_dir), "decision_tree_multiclass", folder
    )


def random_forest_multiclass(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict severity with a random forest and evaluate on the holdout set."""
    return predict_every_patient(
        read_patients(spark, data_dir), "random_forest_multiclass", folder
    )


def held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict disease (logistic regression) and severity (decision tree) for the holdout set in a single scan."""
    prepared = prepare_and_split(read_patients(spark, data_dir))
    classifiers = train_models_by_name(
        prepared, ["logistic_regression", "decision_tree_multiclass"]
    )
    return predict_all(prepared.rows.filter("held_out"), classifiers, keep=["id"])


def model_comparison(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train all six classifiers on the same train/test split and return their scores.

    If ``folder`` is set, the holdout predictions are written there and the models to ``<folder>/models``.
    """
    prepared = prepare_and_split(read_patients(spark, data_dir))
    comparison = compare_models(
        prepared, folder or new_scratch_path(spark, "predictions")
    )
    if folder:
        models = {
            name: RawRowModel(prepared.preparation, classifier)
            for name, classifier in comparison.classifiers.items()
        }
        save_models(spark, models, f"{folder}/models")
    return comparison.scores
