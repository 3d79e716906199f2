"""Explain fitted trees through decision rules and per-row feature contributions to the predicted risk."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from cohortkit.operators.classifiers import Classifier
from cohortkit.operators.encoding import CategoryCodes
from cohortkit.runtime import new_scratch_path, create_small_dataframe

RULE_SCHEMA = "node int, feature string, threshold double, left_values array<string>, rows bigint, majority int, correct bigint"


def extract_tree_rules(
    spark: SparkSession, tree: Classifier, codes: CategoryCodes
) -> DataFrame:
    """Return one row per node of a multiclass tree. The root is 1, and node k has children 2k and 2k + 1.

    Values <= ``threshold``, or categories in ``left_values``, go left; ``feature`` is null for
    leaves. ``rows`` counts the training rows that reach the node, ``majority`` is their most
    frequent label (the lowest in a tie), and ``correct`` counts the rows with that label.
    """
    (nodes,), get_categories = _extract_tree_nodes(spark, tree), cache(codes.levels)

    def iter_rules(node: Row, number: int) -> Iterator[tuple]:
        counts = [round(count) for count in node.impurityStats]
        stats = (sum(counts), tree.classes[counts.index(max(counts))], max(counts))
        if node.leftChild < 0:
            yield number, None, None, None, *stats
            return
        feature = tree.features.names[node.split.featureIndex]
        split_values = node.split.leftCategoriesOrThreshold
        if node.split.numCategories >= 0:
            yield number, feature, None, [
                get_categories(feature)[int(code)] for code in sorted(split_values)
            ], *stats
        else:
            bin_edges = tree.features.cuts.get(feature)
            yield number, feature, (
                bin_edges[int(split_values[0])] if bin_edges else split_values[0]
            ), None, *stats
        yield from iter_rules(nodes[node.leftChild], 2 * number)
        yield from iter_rules(nodes[node.rightChild], 2 * number + 1)

    return create_small_dataframe(
        spark, sorted(iter_rules(nodes[0], 1), key=lambda rule: rule[0]), RULE_SCHEMA
    )


def with_feature_contributions(df: DataFrame, forest: Classifier) -> DataFrame:
    """Add a binary forest's ``probability``, decomposed into a ``baseline`` and a per-feature ``credits`` struct.

    Each split on a row's decision path attributes the change in positive rate to its feature.
    The leaf determines the path, so contributions are precomputed per leaf and looked up for each row.
    """
    trees = _extract_tree_nodes(df.sparkSession, forest)
    feature_names = forest.features.names

    def positive_rate(node: Row) -> float:
        return (
            node.impurityStats[1] / sum(node.impurityStats)
            if any(node.impurityStats)
            else 0.0
        )

    def iter_leaf_contribs(
        nodes: dict[int, Row], node: Row, contribs: dict[str, float]
    ) -> Iterator[dict[str, float]]:
        if node.leftChild < 0:
            yield contribs
            return
        name = feature_names[node.split.featureIndex]
        for child in (nodes[node.leftChild], nodes[node.rightChild]):
            yield from iter_leaf_contribs(
                nodes,
                child,
                {
                    **contribs,
                    name: contribs.get(name, 0.0)
                    + positive_rate(child)
                    - positive_rate(node),
                },
            )

    # Trees fitted on an empty sample do not contribute to the prediction.
    non_empty_trees = {
        tree_id: nodes
        for tree_id, nodes in enumerate(trees)
        if any(nodes[0].impurityStats)
    }
    contribs_by_tree = {}
    for tree_id, nodes in non_empty_trees.items():
        leaf_contribs = [
            [leaf.get(name, 0.0) for name in feature_names]
            for leaf in iter_leaf_contribs(nodes, nodes[0], {})
        ]
        contribs_by_tree[tree_id] = np.array(leaf_contribs) / len(non_empty_trees)

    # Use a UDF: a SQL lookup per tree and feature generates a method too large for the JVM to compile.
    @arrow_udf(StructType([StructField(name, DoubleType()) for name in feature_names]))
    def sum_leaf_contribs(leaves: pa.Array) -> pa.Array:
        leaf_indices = leaves.flatten().to_numpy().reshape(len(leaves), -1).astype(int)
        sums = sum(
            lookup.take(leaf_indices[:, tree_id], axis=0)
            for tree_id, lookup in contribs_by_tree.items()
        )
        return pa.StructArray.from_arrays(list(sums.T), list(feature_names))

    model = forest.model.copy().setLeafCol("_leaves")
    scored_df = Classifier(
        model, forest.learner, forest.features, forest.classes
    ).transform(df)
    contribs = sum_leaf_contribs(vector_to_array(col("_leaves")))
    baseline = lit(fmean(positive_rate(nodes[0]) for nodes in non_empty_trees.values()))
    return scored_df.withColumns({"baseline": baseline, "credits": contribs}).drop(
        "_leaves"
    )


def _extract_tree_nodes(
    spark: SparkSession, classifier: Classifier
) -> list[dict[int, Row]]:
    """Return each tree's nodes keyed by node ID. PySpark only exposes them through the saved model."""
    model_path = new_scratch_path(spark, "trees")
    classifier.model.save(model_path)
    model_df = spark.read.parquet(f"{model_path}/data")
    nodes_df = (
        model_df.select("treeID", "nodeData")
        if "treeID" in model_df.columns
        else model_df.selectExpr("0", "struct(*)")
    )
    trees = defaultdict(dict)
    for tree_id, node in nodes_df.collect():
        trees[tree_id][node.id] = node
    return [trees[tree_id] for tree_id in sorted(trees)]
