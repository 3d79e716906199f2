"""Classifier evaluation on held-out data and hyperparameter tuning."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, struct

from cohortkit.functions.columns import sql_name, sql_value
from cohortkit.operators.classifiers import (
    BINARY,
    MULTICLASS,
    Classifier,
    Learner,
    train,
    train_all,
)
from cohortkit.operators.evaluation import accuracy, probability_auc, roc_auc
from cohortkit.operators.splitting import SEED, split
from cohortkit.operators.vectors import Features
from cohortkit.runtime import run_concurrently

METRICS = {BINARY: "auc", MULTICLASS: "accuracy"}
VALIDATION_SHARE = 0.25
AUC_TOLERANCE = 5e-4


class Score(NamedTuple):
    """A model's evaluation result. ``value`` is None if the metric is undefined for the data."""

    task: str
    metric: str
    rows: int
    value: float | None


class TuningResult(NamedTuple):
    """Validation scores per candidate, the best candidate's name, and its classifier refitted on all rows."""

    scores: dict[str, float | None]
    chosen: str
    classifier: Classifier


def predict_all(
    df: DataFrame, classifiers: Mapping[str, Classifier], keep: Sequence[str] = ()
) -> DataFrame:
    """Apply all classifiers in a single scan, returning one row per input row and classifier.

    The output has the columns in ``keep``, plus ``model``, ``label``, ``probability`` and ``prediction``.
    """
    result_cols = [f"_result{index}" for index in range(len(classifiers))]
    assembled_spec = None
    for result_col, (name, classifier) in zip(result_cols, classifiers.items()):
        if classifier.features != assembled_spec:
            df = classifier.features.assemble(df.drop("features"))
            assembled_spec = classifier.features
        fields = [
            f"{sql_value(name)} AS model",
            f"CAST({sql_name(classifier.learner.label)} AS INT) AS label",
            (
                "probability"
                if classifier.learner.task == BINARY
                else "CAST(NULL AS DOUBLE) AS probability"
            ),
            "prediction",
        ]
        df = classifier.predict_assembled(df).withColumn(
            result_col, struct(*map(expr, fields))
        )
        df = df.drop("probability", "prediction")
    return df.select(*keep, inline(array(*result_cols)))


def score_all(
    predictions: DataFrame, classifiers: Mapping[str, Classifier]
) -> dict[str, Score]:
    """Compute AUC for binary models and accuracy for multiclass models from the output of ``predict_all``."""

    def compute_accuracy_scores() -> dict[str, Score]:
        accuracy_df = accuracy(
            predictions.filter("probability IS NULL"), "label", "prediction", ["model"]
        )
        return {
            row.model: Score(MULTICLASS, METRICS[MULTICLASS], row.rows, row.accuracy)
            for row in accuracy_df.collect()
        }

    tasks = {name: classifier.learner.task for name, classifier in classifiers.items()}
    scorers = {
        BINARY: lambda: auc_scores(predictions, "label", "model"),
        MULTICLASS: compute_accuracy_scores,
    }
    scores = ChainMap(
        *run_concurrently(
            predictions.sparkSession, [scorers[task] for task in set(tasks.values())]
        )
    )
    return {
        name: scores.get(name, Score(task, METRICS[task], 0, None))
        for name, task in tasks.items()
    }


def auc_scores(predictions: DataFrame, label: str, by: str) -> dict[Any, Score]:
    """Compute the AUC of ``probability`` for a small number of models or folds, to within ``AUC_TOLERANCE``.

    The binned approximation is almost always accurate enough. The exact, sort-based AUC is only a fallback.
    """
    scored = predictions.selectExpr(
        by, "probability AS score", f"{sql_name(label)} = 1 AS positive"
    )
    auc_rows = probability_auc(scored, [by]).collect()
    if any((row.error or 0) > AUC_TOLERANCE for row in auc_rows):
        auc_rows = roc_auc(scored, [by]).collect()
    return {
        row[by]: Score(BINARY, METRICS[BINARY], row.positives + row.negatives, row.auc)
        for row in auc_rows
    }


def evaluate(df: DataFrame, classifiers: Mapping[str, Classifier]) -> dict[str, Score]:
    return score_all(predict_all(df, classifiers), classifiers)


def tune(
    df: DataFrame,
    key: Sequence[str],
    features: Features,
    candidates: Mapping[str, Learner],
) -> TuningResult:
    """Select the best candidate on a train/validation split and refit it on all rows. Ties go to the first."""
    train_df, validation_df = split(df, key, VALIDATION_SHARE, seed=SEED + 1)
    validation_results = evaluate(
        validation_df, train_all(train_df, features, candidates)
    )
    scores = {name: score.value for name, score in validation_results.items()}
    best_name = max(scores, key=lambda name: scores[name] or 0.0)
    return TuningResult(scores, best_name, train(df, features, candidates[best_name]))
