"""Train classifiers on a large table using a single shared, compactly encoded copy.

Each Spark ML estimator caches its own copy of the data, at hundreds of bytes per row, and slows down sharply
once that exceeds executor memory. These implementations take their parameters from the same estimators, read
every row in every pass, and return the same model types.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from cohortkit.operators.blocks import ColumnTransforms, decode
from cohortkit.operators.distributions import Distribution
from cohortkit.operators.newton import BLOCK_ROWS, Derivatives, minimize
from cohortkit.operators.perceptron import fit_weights
from cohortkit.operators.spark_models import (
    build_logistic_model,
    build_perceptron_model,
    build_tree_model,
)
from cohortkit.operators.tree_growth import (
    BINS,
    MAX_DEPTH,
    Tree,
    fit_boosted_trees,
    fit_random_forest,
    prune_tree,
)
from cohortkit.operators.vectors import Features

# The Spark ML parameters that compact training supports for each algorithm.
SUPPORTED_PARAMETERS = {
    "logistic": set(),
    "perceptron": {"maxIter", "seed"},
    "tree": {"maxDepth", "seed"},
    "forest": {"maxDepth", "numTrees", "seed"},
    "boosted": {"maxDepth", "maxIter", "stepSize", "seed"},
}


def can_fit(
    algorithm: str,
    parameters: Mapping[str, object],
    features: Features,
    classes: Collection[int],
    distributions: Mapping[str, Distribution],
) -> bool:
    """Return whether ``CompactTrainer`` supports this configuration and data.

    Anything else, including invalid values, falls back to Spark ML.
    """
    if (
        not parameters.keys() <= SUPPORTED_PARAMETERS[algorithm]
        or not 1 <= parameters.get("maxDepth", 1) <= MAX_DEPTH
    ):
        return False
    if (
        features.cuts
        or not features.names
        or (algorithm in ("logistic", "boosted") and len(classes) != 2)
    ):
        return False
    for name in features.names:
        distribution, level_count = distributions[name], features.levels.get(name, 0)
        has_invalid_codes = level_count > 1 and not all(
            0 <= bucket.low and bucket.high < level_count
            for bucket in distribution.buckets
        )
        if (
            distribution.gaps > distribution.nulls
            or level_count > BINS
            or has_invalid_codes
        ):
            return False
    return True


class CompactTrainer(NamedTuple):
    """Trains models for one ``label`` on ``blocks`` containing that label and the unscaled features.

    ``described`` maps each column to its distribution.
    """

    spark: SparkSession
    blocks: RDD
    features: Features
    described: Mapping[str, Distribution]
    label: str
    classes: Sequence[int]

    def fit(self, algorithm: str, estimators: Sequence[Estimator]) -> list[Model]:
        """Fit one model per estimator. Forests must share a seed and be either all single-tree or all multi-tree."""
        if algorithm == "forest":
            return self._forests(estimators)
        fit_methods = {
            "logistic": self._logistic,
            "perceptron": self._network,
            "tree": self._tree,
            "boosted": self._boosted,
        }
        return [fit_methods[algorithm](estimator) for estimator in estimators]

    def _logistic(self, estimator: Estimator) -> Model:
        matrices = self._scaled(np.float64)

        def evaluate(coefficients: np.ndarray) -> Derivatives:
            return matrices.map(partial(_compute_derivatives, coefficients)).treeReduce(
                Derivatives.plus
            )

        solver_state, _ = minimize(evaluate, np.zeros(len(self.features.names) + 1))
        *weights, intercept = (
            solver_state.coefficients if solver_state.settled else solver_state.best
        ).tolist()
        return build_logistic_model(self.spark, estimator, weights, intercept)

    def _network(self, estimator: Estimator) -> Model:
        matrices = self._scaled(np.float32)
        initial_weights = build_perceptron_model(
            self.spark, estimator
        ).weights.toArray()
        weights = fit_weights(
            matrices,
            estimator.getLayers(),
            initial_weights,
            estimator.getMaxIter(),
            estimator.getTol(),
        )
        return build_perceptron_model(self.spark, estimator, weights)

    def _tree(self, estimator: Estimator) -> Model:
        depth = estimator.getMaxDepth()
        features_per_node = len(self.features.names)
        (tree,) = fit_random_forest(
            self._binned(),
            self._levels(),
            len(self.classes),
            1,
            depth,
            features_per_node,
            0,
            bootstrap=False,
        )
        return self._tree_model(
            estimator, DecisionTreeClassificationModel, [prune_tree(tree, depth)], [1.0]
        )

    def _forests(self, estimators: Sequence[Estimator]) -> list[Model]:
        tree_counts = [estimator.getNumTrees() for estimator in estimators]
        depths = [estimator.getMaxDepth() for estimator in estimators]
        level_counts = self._levels()
        seed = estimators[0].getSeed()
        features_per_node = (
            math.ceil(math.sqrt(len(level_counts)))
            if max(tree_counts) > 1
            else len(level_counts)
        )
        full_forest = fit_random_forest(
            self._binned(),
            level_counts,
            len(self.classes),
            max(tree_counts),
            max(depths),
            features_per_node,
            seed,
            bootstrap=True,
        )
        forests = [
            [prune_tree(tree, depth) for tree in full_forest[:tree_count]]
            for tree_count, depth in zip(tree_counts, depths)
        ]
        return [
            self._tree_model(
                estimator, RandomForestClassificationModel, trees, [1.0] * len(trees)
            )
            for estimator, trees in zip(estimators, forests)
        ]

    def _boosted(self, estimator: Estimator) -> Model:
        weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
        trees = fit_boosted_trees(
            self._binned(), len(self.features.names), weights, estimator.getMaxDepth()
        )
        return self._tree_model(estimator, GBTClassificationModel, trees, weights)

    def _tree_model(
        self,
        estimator: Estimator,
        model_class: type,
        trees: Sequence[Tree],
        weights: Sequence[float],
    ) -> Model:
        scaled_thresholds = [
            self._thresholds(name) * self.features.factor(name)
            for name in self.features.names
        ]
        return build_tree_model(
            self.spark,
            estimator,
            model_class,
            trees,
            weights,
            scaled_thresholds,
            self._levels(),
        )

    def _class_numbers(self) -> ColumnTransforms:
        return {self.label: partial(np.searchsorted, self.classes)}

    def _scaled(self, dtype: type) -> RDD:
        scalers = {
            name: partial(np.multiply, self.features.factor(name))
            for name in self.features.names
        }
        return self.blocks.map(
            partial(decode, readings=self._class_numbers() | scalers, dtype=dtype)
        )

    def _binned(self) -> RDD:
        bucketizers = {
            name: partial(np.searchsorted, self._thresholds(name))
            for name in self.features.names
        }
        return self.blocks.map(
            partial(
                decode, readings=bucketizers | self._class_numbers(), dtype=np.uint8
            )
        )

    def _levels(self) -> list[int]:
        return [
            count if (count := self.features.levels.get(name, 0)) > 1 else 0
            for name in self.features.names
        ]

    def _thresholds(self, name: str) -> np.ndarray:
        if (level_count := self.features.levels.get(name, 0)) > 1:
            return np.arange(level_count - 1) + 0.5
        return (
            _equal_frequency_thresholds(self.described[name])
            if self.features.factor(name)
            else np.array([])
        )


def _equal_frequency_thresholds(distribution: Distribution) -> np.ndarray:
    """Return midpoints between values that give approximately equal-frequency bins.

    Low-cardinality columns use every midpoint. Nulls are treated as 0.
    """
    buckets = sorted(
        [bucket[:3] for bucket in distribution.buckets]
        + ([(0.0, 0.0, distribution.nulls)] if distribution.nulls else [])
    )
    thresholds, cumulative_count = [], 0
    for (_, high, count), (next_low, _, next_count) in pairwise(buckets):
        cumulative_count += count
        should_split = (
            len(buckets) <= BINS
            or cumulative_count + next_count / 2
            > (len(thresholds) + 1) * distribution.rows / BINS
        )
        if should_split and high < next_low:
            thresholds.append(high / 2 + next_low / 2)
    return np.array(thresholds)


def _compute_derivatives(coefficients: np.ndarray, matrix: np.ndarray) -> Derivatives:
    chunks = np.array_split(matrix, math.ceil(matrix.shape[1] / BLOCK_ROWS), axis=1)
    return reduce(
        Derivatives.plus, (Derivatives.at(coefficients, chunk) for chunk in chunks)
    )
