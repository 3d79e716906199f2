"""Maximum likelihood logistic regression for odds ratios, feature selection and scoring."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortkit.functions.columns import sql_double, sql_double_array, sql_name
from cohortkit.operators.newton import (
    MAX_STEPS,
    Derivatives,
    NewtonState,
    to_training_examples,
    minimize,
    pack_examples,
    sum_derivatives,
    sum_derivatives_by_model,
)
from cohortkit.operators.subsets import PART, Subsets
from cohortkit.runtime import cached, create_small_dataframe, repartition_small_input
from cohortkit.sources.store import VersionedFolder

logger = logging.getLogger(__name__)

INTERCEPT = "intercept"
# A variance below this fraction of the mean square is treated as rounding error.
_CONSTANT = 1e-12


class LogisticModel(Model):
    """Adds ``probability`` and ``prediction`` using streaming-safe SQL arithmetic. Null features are treated as 0."""

    def __init__(self, coefficients: Mapping[str, float], intercept: float) -> None:
        super().__init__()
        self.coefficients = dict(coefficients)
        self.intercept = intercept

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = [
            f"{sql_double(weight)} * coalesce({sql_name(name)}, 0)"
            for name, weight in self.coefficients.items()
        ]
        probability = expr(
            f"1 / (1 + exp(-({' + '.join([*terms, sql_double(self.intercept)])})))"
        )
        return with_prediction(dataset.withColumn("probability", probability))

    def odds_ratios(self, spark: SparkSession) -> DataFrame:
        """Return the ``odds_ratio`` for a one-unit increase in each ``term``."""
        terms = [*self.coefficients.items(), (INTERCEPT, self.intercept)]
        return create_small_dataframe(
            spark, terms, "term string, weight double"
        ).selectExpr("term", "exp(weight) AS odds_ratio")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest version under ``path``."""
        VersionedFolder(spark, path).commit(
            {"coefficients": self.coefficients, "intercept": self.intercept}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        return cls(**VersionedFolder(spark, path).require_latest())


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add a binary ``prediction`` column that is 1 where ``probability`` exceeds 0.5."""
    return scored.withColumn("prediction", expr("CAST(probability > 0.5 AS INT)"))


def fit_logistic(df: DataFrame, features: Sequence[str], label: str) -> LogisticModel:
    """Fit an unregularized model for a 0/1 label, skipping unlabeled rows. Constant features get coefficient 0."""
    with _cached_regression(df, features, label) as solver:
        *weights, intercept = solver.fit(range(len(features))).coefficients.tolist()
    return LogisticModel(dict(zip(features, weights)), intercept)


def fit_logistic_subsets(
    df: DataFrame, subsets: Subsets, features: Sequence[Sequence[str]], label: str
) -> list[LogisticModel]:
    """Fit each subset on its own ``features``, as in ``fit_logistic``. All models share one cache and every scan."""
    columns = list(dict.fromkeys(name for names in features for name in names))
    examples = to_training_examples(df, columns, label, PART)
    packed = (
        pack_examples(examples)
        .withColumnRenamed("key", PART)
        .selectExpr("block", f"{subsets.members} AS models")
    )
    # Each block matrix has a row for the label, one per feature and one for the intercept.
    matrix_height = len(columns) + 2
    row_indices = [
        np.array([*(columns.index(name) + 1 for name in names), matrix_height - 1])
        for names in features
    ]
    states = {
        model_id: NewtonState(np.zeros(len(indices)), np.zeros(len(indices)))
        for model_id, indices in enumerate(row_indices)
    }
    unconverged = list(states)
    with cached(repartition_small_input(packed)) as blocks:
        for iteration in range(MAX_STEPS):
            model_params = {
                model_id: ([0, *row_indices[model_id]], states[model_id].coefficients)
                for model_id in unconverged
            }
            derivatives_by_model = sum_derivatives_by_model(blocks, model_params)
            for model_id, derivatives in derivatives_by_model.items():
                if iteration == 0:
                    terms = [
                        *np.flatnonzero(_stddevs_from_hessian(derivatives)),
                        len(row_indices[model_id]) - 1,
                    ]
                    row_indices[model_id], derivatives = row_indices[model_id][
                        terms
                    ], derivatives.of_terms(terms)
                    states[model_id] = NewtonState(
                        np.zeros(len(terms)), np.zeros(len(terms))
                    )
                states[model_id] = states[model_id].advance(derivatives)
            if not (
                unconverged := [
                    model_id
                    for model_id in derivatives_by_model
                    if not states[model_id].settled
                ]
            ):
                break
        else:
            logger.warning(
                "The features separate the outcomes in the subsets %s.", unconverged
            )

    models = []
    for indices, state in zip(row_indices, states.values()):
        *weights, intercept = (
            state.coefficients if state.settled else state.best
        ).tolist()
        models.append(
            LogisticModel(
                {columns[index - 1]: weight for index, weight in zip(indices, weights)},
                intercept,
            )
        )
    return models


def probability_by_model(models: Sequence[LogisticModel], number: str) -> Column:
    """Return each row's predicted probability from the model whose index is in the column ``number``."""

    def select_by_model(values: Iterable[float]) -> str:
        return f"{sql_double_array(values)}[{sql_name(number)}]"

    terms = [
        f"{select_by_model(model.coefficients.get(name, 0) for model in models)} * coalesce({sql_name(name)}, 0)"
        for name in dict.fromkeys(
            name for model in models for name in model.coefficients
        )
    ]
    return expr(
        f"1 / (1 + exp(-({' + '.join([*terms, select_by_model(model.intercept for model in models)])})))"
    )


def eliminate_backward(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Run backward elimination, dropping the least important feature and refitting until none remain.

    Returns ``round_no``, ``features``, ``dropped`` and ``log_loss`` for each round. A feature's importance
    is its absolute coefficient times its standard deviation. ``log_loss`` is the mean negative
    log-likelihood before the feature is dropped.
    """
    history = []
    remaining = list(range(len(features)))
    result = None
    with _cached_regression(df, features, label) as solver:
        while remaining:
            result = solver.fit(remaining, near=result)
            importances = np.abs(result.coefficients * solver.deviations)
            least_important = remaining[importances[remaining].argmin()]
            history.append(
                (
                    len(history) + 1,
                    len(remaining),
                    features[least_important],
                    result.log_loss,
                )
            )
            remaining.remove(least_important)
    return create_small_dataframe(
        df.sparkSession,
        history,
        "round_no int, features int, dropped string, log_loss double",
    )


@contextmanager
def _cached_regression(
    df: DataFrame, features: Sequence[str], label: str
) -> Iterator[_RegressionSolver]:
    with cached(
        repartition_small_input(
            pack_examples(to_training_examples(df, features, label))
        )
    ) as blocks:
        yield _RegressionSolver(blocks, len(features))


def _stddevs_from_hessian(at_zero: Derivatives) -> np.ndarray:
    """Compute feature standard deviations from the Hessian at zero coefficients.

    At zero every row has weight 1/4, so the Hessian gives each feature's sum and sum of squares.
    """
    gram = 4 * at_zero.hessian
    num_rows = gram[-1, -1]
    centered_sum_sq = gram.diagonal() - gram[-1] ** 2 / num_rows
    return np.sqrt(
        np.where(centered_sum_sq > _CONSTANT * gram.diagonal(), centered_sum_sq, 0)
        / max(num_rows - 1, 1)
    )


class _FitResult(NamedTuple):
    coefficients: np.ndarray
    log_loss: float
    hessian: np.ndarray
    is_optimal: bool


class _RegressionSolver:
    """Fits models on any subset of the features in cached blocks. Terms are identified by index."""

    def __init__(self, blocks: DataFrame, num_features: int) -> None:
        self._blocks = blocks
        self._intercept = num_features
        self._at_zero = self._derive(np.zeros(num_features + 1))
        self.rows, self.deviations = 4 * self._at_zero.hessian[
            -1, -1
        ], _stddevs_from_hessian(self._at_zero)

    def fit(
        self, features: Sequence[int], near: _FitResult | None = None
    ) -> _FitResult:
        """Fit the non-constant features and the intercept, optionally warm-starting from the larger model ``near``."""
        terms = [
            *(index for index in features if self.deviations[index]),
            self._intercept,
        ]
        submatrix_index = np.ix_(terms, terms)

        def pad_coefficients(values: np.ndarray) -> np.ndarray:
            coefficients = np.zeros(self._intercept + 1)
            coefficients[terms] = values
            return coefficients

        def evaluate(values: np.ndarray) -> Derivatives:
            return (
                self._derive(pad_coefficients(values))
                if values.any()
                else self._at_zero
            ).of_terms(terms)

        initial_coefficients = np.zeros(len(terms))
        if near is not None and near.is_optimal:
            # Warm start by projecting the previous fit's log-odds onto the remaining terms.
            initial_coefficients = np.linalg.lstsq(
                near.hessian[submatrix_index], near.hessian[terms] @ near.coefficients
            )[0]
        state, derivatives = minimize(evaluate, initial_coefficients)
        if not state.settled:
            logger.warning(
                "The features separate the outcomes, so the regression has no finite optimum."
            )
        hessian = np.zeros_like(self._at_zero.hessian)
        hessian[submatrix_index] = derivatives.hessian
        coefficients = pad_coefficients(
            state.coefficients if state.settled else state.best
        )
        return _FitResult(
            coefficients, state.best_loss / self.rows, hessian, is_optimal=state.settled
        )

    def _derive(self, coefficients: np.ndarray) -> Derivatives:
        inputs = self._blocks.selectExpr(
            "*", f"{sql_double_array(coefficients)} AS coefficients"
        )
        totals = [
            total
            for _, _, total in sorted(
                sum_derivatives(inputs, len(coefficients)).collect()
            )
        ]
        if not totals:
            raise ValueError("There is no row with a known label to learn from.")
        return Derivatives.from_flat(totals, len(coefficients))
