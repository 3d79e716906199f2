"""Train, apply and persist Spark ML classifiers over named feature columns."""

from __future__ import annotations

import math
from collections import ChainMap, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from cohortkit.functions.columns import sql_name
from cohortkit.operators.compact_training import CompactTrainer, can_fit
from cohortkit.operators.distributions import (
    Distribution,
    describe,
    quantiles,
    refine_distributions,
)
from cohortkit.operators.logistic import LogisticModel, with_prediction
from cohortkit.operators.passes import kept_blocks
from cohortkit.operators.perceptron import positive_class_probability
from cohortkit.operators.splitting import SEED
from cohortkit.operators.vectors import Features
from cohortkit.runtime import cached, run_concurrently, create_small_dataframe
from cohortkit.sources.store import VersionedFolder

BINARY, MULTICLASS = "binary", "multiclass"
HIDDEN_LAYERS = (10, 5)
MAX_CLASSES = 100
MEASURE_BINS = 32
_BIN_SHARES = [i / MEASURE_BINS for i in range(1, MEASURE_BINS)]
_BIN_ERROR = 0.25 / MEASURE_BINS
# Each tree node keeps class counts per category level, and all of them are aggregated in a single task.
MAX_TREE_LEVELS = 100_000
TREES = ("tree", "forest", "boosted")

# Training sets of up to REDEALT_ROWS rows are repartitioned; the partition count depends only on the row count.
REDEALT_ROWS = 50_000_000
PARTITION_ROWS = 250_000
MIN_PARTITIONS = 8
# Above this row count, training data is packed into compact blocks instead of one vector per row.
COMPACT_ROWS = 500_000

_TREE = {"maxDepth": 5, "seed": SEED}
# Maps each algorithm to its estimator factory and the model class used to load saved models.
ALGORITHMS = {
    "logistic": (
        partial(LogisticRegression, maxIter=100, regParam=0.0),
        LogisticRegressionModel,
    ),
    "perceptron": (
        partial(MultilayerPerceptronClassifier, maxIter=100, seed=SEED),
        MultilayerPerceptronClassificationModel,
    ),
    "tree": (
        partial(DecisionTreeClassifier, impurity="gini", **_TREE),
        DecisionTreeClassificationModel,
    ),
    "forest": (
        partial(RandomForestClassifier, numTrees=20, impurity="gini", **_TREE),
        RandomForestClassificationModel,
    ),
    "boosted": (
        partial(GBTClassifier, maxIter=20, stepSize=0.1, **_TREE),
        GBTClassificationModel,
    ),
}


@dataclass(frozen=True)
class Learner:
    """Training configuration: one of the ``ALGORITHMS``, the ``label`` column, and Spark ML parameter overrides.

    A binary learner predicts a 0/1 label from features scaled to unit standard deviation, and treats
    category codes as numeric. A multiclass learner predicts an integer label, and treats codes as nominal.
    """

    algorithm: str
    label: str
    task: str = BINARY
    parameters: Mapping[str, Any] = field(default_factory=dict)

    def using(self, **parameters: Any) -> Learner:
        return replace(self, parameters={**self.parameters, **parameters})

    def estimator(self, features: Features, class_count: int) -> Estimator:
        estimator_factory, _ = ALGORITHMS[self.algorithm]
        size_params = (
            {"maxBins": max(MEASURE_BINS, features.most_levels)}
            if self.algorithm in TREES
            else {}
        )
        if self.algorithm == "perceptron":
            size_params["layers"] = [len(features.names), *HIDDEN_LAYERS, class_count]
        return estimator_factory(**{**size_params, **self.parameters})


class Classifier(Model):
    """A fitted Spark ML ``model`` bundled with its feature scaling.

    Adds a ``prediction`` column to preprocessed rows, plus the positive-class ``probability`` for binary tasks.
    """

    def __init__(
        self, model: Model, learner: Learner, features: Features, classes: Sequence[int]
    ) -> None:
        super().__init__()
        self.model = model
        self.learner = learner
        self.features = features
        self.classes = list(classes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predict_assembled(self.features.assemble(dataset)).drop("features")

    def predict_assembled(self, assembled_df: DataFrame) -> DataFrame:
        """Like ``transform``, for rows that already have the feature vector from ``features.assemble``."""
        if self.learner.task == MULTICLASS:
            label = expr(f"{_sql_class_array(self.classes)}[CAST(_output AS INT)]")
            return (
                self.model.transform(assembled_df)
                .withColumn("prediction", label)
                .drop("_output")
            )
        if self.learner.algorithm == "logistic":
            # Scoring with column expressions is many times faster, and lets Spark skip vector assembly.
            weights = zip(self.features.names, self.model.coefficients.toArray())
            unscaled_weights = {
                name: weight * self.features.factor(name) for name, weight in weights
            }
            return LogisticModel(unscaled_weights, self.model.intercept).transform(
                assembled_df
            )
        if self.learner.algorithm == "perceptron" and self.model.getLayers()[-1] == 2:
            # Bypass Spark ML's transform, which rebuilds every layer's matrices for each row.
            probability = positive_class_probability(
                self.model.getLayers(),
                self.model.weights.toArray(),
                self.features.elements(),
            )
            return with_prediction(assembled_df.withColumn("probability", probability))
        scored_df = self.model.transform(assembled_df).withColumn(
            "probability", vector_to_array(col("_output"))[1]
        )
        return with_prediction(scored_df.drop("_output"))

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return a tree model's ``importance`` per ``feature``, ranked by ``place`` (1 is the most important)."""
        importances = dict(
            zip(self.features.names, self.model.featureImportances.toArray().tolist())
        )
        ranked_names = sorted(importances, key=lambda name: (-importances[name], name))
        rows = [
            (rank, name, importances[name])
            for rank, name in enumerate(ranked_names, start=1)
        ]
        return create_small_dataframe(
            spark, rows, "place int, feature string, importance double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier as the latest version in the versioned folder at ``path``."""
        folder = VersionedFolder(spark, path)
        part = folder.new_part()
        self.model.save(folder.path_of(part))
        folder.commit(
            {
                "model": part,
                "learner": asdict(self.learner),
                "features": asdict(self.features),
                "classes": self.classes,
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        folder = VersionedFolder(spark, path)
        metadata = folder.require_latest()
        learner = Learner(**metadata["learner"])
        _, model_class = ALGORITHMS[learner.algorithm]
        return cls(
            model_class.load(folder.path_of(metadata["model"])),
            learner,
            Features(**metadata["features"]),
            metadata["classes"],
        )


def train(df: DataFrame, features: Features, learner: Learner) -> Classifier:
    """Fit one learner on the rows whose label is not null."""
    (classifier,) = train_all(df, features, {learner.algorithm: learner}).values()
    return classifier


def train_all(
    df: DataFrame, features: Features, learners: Mapping[str, Learner]
) -> dict[str, Classifier]:
    """Fit several learners concurrently on the rows where all their labels are non-null.

    The input is scanned twice regardless of the number of learners: once for classes, scaling factors and
    bin edges, and once to cache feature vectors or, above ``COMPACT_ROWS``, compact blocks. Category levels
    are never merged; if a column's cardinality is too high for a tree, the error names that column.
    """
    labels = sorted({learner.label for learner in learners.values()})
    rows = df.selectExpr(*map(sql_name, [*features.names, *labels])).dropna(
        subset=labels
    )
    distributions = describe(rows, rows.columns)
    classes = {
        label: _get_label_classes(rows, label, distributions[label]) for label in labels
    }
    row_count = distributions[labels[0]].rows

    features_by_task = {}
    if any(learner.task == BINARY for learner in learners.values()):
        # Round the standard deviations: their last digits depend on summation order and could flip a tree split.
        moments = {
            name: distributions[name].moments
            for name in features.names
            if distributions[name].usable
        }
        features_by_task[BINARY] = features.scaled_by(
            {name: float(f"{stats.deviation:.12g}") for name, stats in moments.items()}
        )
    if algorithms := {
        learner.algorithm for learner in learners.values() if learner.task == MULTICLASS
    }:
        features_by_task[MULTICLASS] = (
            _prepare_tree_features(features, rows, distributions, row_count)
            if algorithms & set(TREES)
            else features
        )

    plans = {
        name: _TrainingPlan.of(
            learner, features_by_task[learner.task], classes[learner.label]
        )
        for name, learner in learners.items()
    }
    compact_plans = {
        name: plan
        for name, plan in plans.items()
        if row_count > COMPACT_ROWS and plan.is_compact(distributions)
    }
    vector_plans = {
        name: plan for name, plan in plans.items() if name not in compact_plans
    }
    models = (
        _fit_on_blocks(rows, row_count, compact_plans, distributions)
        if compact_plans
        else {}
    )
    models |= _fit_on_vectors(rows, row_count, vector_plans) if vector_plans else {}
    return {name: plan.classifier(models[name]) for name, plan in plans.items()}


class _TrainingPlan(NamedTuple):
    """A learner with its task-specific feature spec and label classes."""

    learner: Learner
    features: Features
    classes: list[int]

    @classmethod
    def of(
        cls, learner: Learner, features: Features, observed_classes: list[int]
    ) -> _TrainingPlan:
        if learner.task == BINARY and not set(observed_classes) <= {0, 1}:
            raise ValueError(
                f"A binary label must be 0 or 1, which {learner.label} is not."
            )
        return cls(
            learner, features, [0, 1] if learner.task == BINARY else observed_classes
        )

    def is_compact(self, distributions: Mapping[str, Distribution]) -> bool:
        is_supported = can_fit(
            self.learner.algorithm,
            self.learner.parameters,
            self.features,
            self.classes,
            distributions,
        )
        return is_supported and self.learner.label not in self.features.names

    def estimator(self) -> Estimator:
        return self.learner.estimator(self.features, len(self.classes))

    def classifier(self, model: Model) -> Classifier:
        # Each of the model's three output columns has a per-row cost, so enable only the one that is used.
        probability_col, prediction_col = (
            ("_output", "") if self.learner.task == BINARY else ("", "_output")
        )
        model.setRawPredictionCol("").setProbabilityCol(
            probability_col
        ).setPredictionCol(prediction_col)
        return Classifier(model, *self)


def _fit_on_vectors(
    rows: DataFrame, row_count: int, plans: Mapping[str, _TrainingPlan]
) -> dict[str, Model]:
    features_by_task = {plan.learner.task: plan.features for plan in plans.values()}
    labels = sorted({plan.learner.label for plan in plans.values()})
    vectors_df = _repartition_by_content(rows, row_count)
    for task, features in features_by_task.items():
        vectors_df = features.assemble(vectors_df).withColumnRenamed(
            "features", f"_{task}"
        )
    with cached(
        vectors_df.select(*[f"_{task}" for task in features_by_task], *labels)
    ) as vectors_df:

        def fit(plan: _TrainingPlan) -> Model:
            learner, _, classes = plan
            # Spark ML expects zero-based class indices. Setting the class count in the metadata avoids an extra pass.
            class_index = expr(
                f"array_position({_sql_class_array(classes)}, CAST({sql_name(learner.label)} AS INT)) - 1D"
            )
            label = class_index.alias(
                "label",
                metadata={"ml_attr": {"type": "nominal", "num_vals": len(classes)}},
            )
            train_df = vectors_df.withColumnRenamed(f"_{learner.task}", "features")
            return plan.estimator().fit(train_df.select("features", label))

        return dict(
            zip(
                plans,
                run_concurrently(
                    rows.sparkSession, [partial(fit, plan) for plan in plans.values()]
                ),
            )
        )


def _fit_on_blocks(
    rows: DataFrame,
    row_count: int,
    plans: Mapping[str, _TrainingPlan],
    distributions: Mapping[str, Distribution],
) -> dict[str, Model]:
    if any(plan.learner.algorithm in TREES for plan in plans.values()):
        distributions = refine_distributions(
            rows, distributions, _BIN_SHARES, _BIN_ERROR
        )
    labels = {plan.learner.label for plan in plans.values()}
    cast_exprs = [
        f"coalesce(double({'int' if column in labels else 'double'}({sql_name(column)})), 0D) AS {sql_name(column)}"
        for column in rows.columns
    ]
    # Forests that differ only in depth and tree count are subsets of the largest, so train their shared nodes once.
    estimator_groups = defaultdict(dict)
    for name, plan in plans.items():
        learner, estimator, group_key = plan.learner, plan.estimator(), name
        if learner.algorithm == "forest":
            group_key = (
                learner.label,
                learner.task,
                estimator.getSeed(),
                estimator.getNumTrees() > 1,
            )
        estimator_groups[group_key][name] = estimator

    with kept_blocks(
        _repartition_by_content(rows, row_count).selectExpr(*cast_exprs), row_count
    ) as blocks:

        def fit(estimators: Mapping[str, Estimator]) -> dict[str, Model]:
            learner, features, classes = plans[next(iter(estimators))]
            trainer = CompactTrainer(
                rows.sparkSession,
                blocks,
                features,
                distributions,
                learner.label,
                classes,
            )
            return dict(
                zip(
                    estimators,
                    trainer.fit(learner.algorithm, list(estimators.values())),
                )
            )

        return dict(
            ChainMap(
                *run_concurrently(
                    rows.sparkSession,
                    [partial(fit, group) for group in estimator_groups.values()],
                )
            )
        )


def _repartition_by_content(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort by row hash to make training reproducible.

    Random forests sample per partition, so the same data yields the same model only if its partitioning
    and order match. A table too large to shuffle keeps its source file partitioning.
    """
    if row_count > REDEALT_ROWS:
        return rows
    row_hash = xxhash64(
        *[expr(f"float({sql_name(column)})") for column in rows.columns]
    )
    num_partitions = max(MIN_PARTITIONS, math.ceil(row_count / PARTITION_ROWS))
    return rows.repartition(num_partitions, row_hash).sortWithinPartitions(row_hash)


def _prepare_tree_features(
    features: Features,
    rows: DataFrame,
    distributions: Mapping[str, Distribution],
    row_count: int,
) -> Features:
    """Validate categorical cardinality and, if needed, add quantile bin edges for continuous features.

    Spark applies one ``maxBins`` to all features. When a categorical feature requires raising it,
    continuous features are pre-binned here instead.
    """
    for name in features.names:
        if features.levels.get(name, 0) > min(MAX_TREE_LEVELS, row_count):
            raise ValueError(
                f"A tree cannot tell the {features.levels[name]} levels of {name} apart: it takes at most "
                f"{MAX_TREE_LEVELS}, and no more than its {row_count} training rows. Leave the column out."
            )
    if features.most_levels <= MEASURE_BINS:
        return features
    continuous_distributions = {
        name: distributions[name]
        for name in features.names
        if name not in features.levels
        and distributions[name].distinct_at_most > MEASURE_BINS
    }
    bin_edges = quantiles(rows, continuous_distributions, _BIN_SHARES, _BIN_ERROR)
    return replace(
        features, cuts={name: sorted(set(edges)) for name, edges in bin_edges.items()}
    )


def _get_label_classes(
    rows: DataFrame, label: str, distribution: Distribution
) -> list[int]:
    classes = [int(bucket.low) for bucket in distribution.buckets]
    if any(bucket.is_mixed for bucket in distribution.buckets):
        classes = [
            int(value)
            for (value,) in rows.select(label)
            .distinct()
            .limit(MAX_CLASSES + 1)
            .collect()
        ]
    if not classes:
        raise ValueError(f"There is no row with a known {label} to learn from.")
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"The label {label} has more than {MAX_CLASSES} classes.")
    return sorted(classes)


def _sql_class_array(classes: Sequence[int]) -> str:
    return f"array({', '.join(map(str, classes))})"
