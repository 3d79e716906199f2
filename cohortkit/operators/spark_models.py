"""Convert fitted trees and weights into standard Spark ML models for scoring, inspection and persistence.

PySpark can only construct a tree or logistic model by loading it, so these are staged in the shared scratch directory.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    LogisticRegressionModel,
)
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortkit.operators.tree_growth import Tree, gini
from cohortkit.runtime import new_scratch_path, create_small_dataframe

_NODE_SCHEMA = (
    "treeID int, id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, "
    "gain double, leftChild int, rightChild int, featureIndex int, leftCategoriesOrThreshold array<double>, "
    "numCategories int"
)
_SPLIT_FIELDS = "featureIndex, leftCategoriesOrThreshold, numCategories"


def build_tree_model(
    spark: SparkSession,
    estimator: Estimator,
    model_class: type,
    trees: Sequence[Tree],
    weights: Sequence[float],
    thresholds: Sequence[np.ndarray],
    cardinalities: Sequence[int],
) -> Model:
    """Build a decision tree, random forest or GBT model. ``thresholds`` holds each feature's bin boundaries."""
    is_boosted = model_class is GBTClassificationModel
    rows = [
        (i, *row)
        for i, tree in enumerate(trees)
        for row in _iter_node_rows(tree, thresholds, cardinalities, is_boosted)
    ]
    nodes_df = create_small_dataframe(spark, rows, _NODE_SCHEMA).selectExpr(
        f"* EXCEPT ({_SPLIT_FIELDS})", f"struct({_SPLIT_FIELDS}) AS split"
    )
    sizes = {
        "numFeatures": len(cardinalities),
        "numClasses": len(trees[0][1].sums),
        "numTrees": len(trees),
    }
    if model_class is DecisionTreeClassificationModel:
        return _load_model_from_tables(
            spark, estimator, model_class, {"data": nodes_df.drop("treeID")}, **sizes
        )
    tree_class = (
        DecisionTreeRegressionModel if is_boosted else DecisionTreeClassificationModel
    )
    tree_rows = [
        (i, _metadata(spark, tree_class, f"{estimator.uid}_{i}", {}), weight)
        for i, weight in enumerate(weights)
    ]
    tables = {
        "data": nodes_df.selectExpr("treeID", "struct(* EXCEPT (treeID)) AS nodeData"),
        "treesMetadata": create_small_dataframe(
            spark, tree_rows, "treeID int, metadata string, weights double"
        ),
    }
    return _load_model_from_tables(spark, estimator, model_class, tables, **sizes)


def build_logistic_model(
    spark: SparkSession,
    estimator: Estimator,
    weights: Sequence[float],
    intercept: float,
) -> Model:
    row = (
        2,
        len(weights),
        DenseVector([intercept]),
        DenseMatrix(1, len(weights), weights, isTransposed=True),
        False,
    )
    columns = [
        "numClasses",
        "numFeatures",
        "interceptVector",
        "coefficientMatrix",
        "isMultinomial",
    ]
    df = spark.createDataFrame([row], columns).withColumns(
        {name: col(name).cast("int") for name in columns[:2]}
    )
    return _load_model_from_tables(
        spark, estimator, LogisticRegressionModel, {"data": df}
    )


def build_perceptron_model(
    spark: SparkSession, estimator: Estimator, weights: np.ndarray | None = None
) -> Model:
    """Build a multilayer perceptron without training, using ``weights`` or else the seeded initial weights."""
    params = {estimator.maxIter: 0} | (
        {} if weights is None else {estimator.initialWeights: DenseVector(weights)}
    )
    dummy_df = spark.createDataFrame(
        [(DenseVector(np.zeros(estimator.getLayers()[0])), 0.0)], ["features", "label"]
    )
    return estimator.fit(dummy_df.coalesce(1), params)


def _iter_node_rows(
    tree: Tree,
    thresholds: Sequence[np.ndarray],
    cardinalities: Sequence[int],
    is_boosted: bool,
) -> Iterator[tuple]:
    # A node number's binary digits encode its path from the root, so sorting by them gives depth-first order.
    ids = {number: node_id for node_id, number in enumerate(sorted(tree, key=bin))}
    for number, node_id in ids.items():
        sums, feature, right, gain = tree[number]
        if is_boosted:
            # Node variance is not tracked, because splits, predictions and feature importances do not need it.
            stats = (
                float(sums[1] / sums[0]),
                np.nan,
                [*sums.tolist(), np.nan],
                int(sums[0]),
            )
        else:
            stats = (
                float(sums.argmax()),
                float(gini(sums)),
                sums.tolist(),
                int(sums.sum()),
            )
        if feature is None:
            yield node_id, *stats, -1.0, -1, -1, -1, [], -1
            continue
        split_values = list(
            map(
                float,
                (
                    np.flatnonzero(~right)
                    if cardinalities[feature]
                    else [thresholds[feature][right - 1]]
                ),
            )
        )
        yield node_id, *stats, gain, ids[2 * number], ids[
            2 * number + 1
        ], feature, split_values, cardinalities[feature] or -1


def _load_model_from_tables(
    spark: SparkSession,
    estimator: Estimator,
    model_class: type,
    tables: Mapping[str, DataFrame],
    **sizes: int,
) -> Model:
    model_path = new_scratch_path(spark, "model")
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    metadata = _metadata(spark, model_class, estimator.uid, params, **sizes)
    create_small_dataframe(spark, [(metadata,)], "value string").coalesce(1).write.text(
        f"{model_path}/metadata"
    )
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{model_path}/{name}")
    return model_class.load(model_path)


def _metadata(
    spark: SparkSession,
    model_class: type,
    uid: str,
    params: Mapping[str, Any],
    **sizes: int,
) -> str:
    class_name = f"{model_class.__module__.replace('pyspark', 'org.apache.spark')}.{model_class.__name__}"
    base_metadata = {
        "class": class_name,
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": uid,
    }
    return json.dumps(
        {**base_metadata, "paramMap": params, "defaultParamMap": {}, **sizes}
    )
