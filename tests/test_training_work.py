"""Tests for per-block training: aggregates against reference implementations, and the number of passes over the rows."""

import zlib
from itertools import pairwise

import numpy as np
import pytest

from cohortkit.operators import tree_growth
from cohortkit.operators.perceptron import loss_and_gradient
from cohortkit.operators.tree_growth import BINS

NUM_ROWS = 7000
BIN_COUNTS = (32, 2, 5, 32, 32, 2, 5, 32, 2, 20, 4, 1)


@pytest.fixture
def watched():
    """Return an ndarray subclass that records the input size of each ufunc call on it or on derived arrays."""

    class InstrumentedArray(np.ndarray):
        work = []

        def __array_ufunc__(self, ufunc, method, *inputs, **kwargs):
            self.work.append(
                ("at", np.size(inputs[1]))
                if method == "at"
                else (ufunc.__name__, np.size(inputs[0]))
            )
            inputs = [
                (
                    np.asarray(operand)
                    if isinstance(operand, InstrumentedArray)
                    else operand
                )
                for operand in inputs
            ]
            if "out" in kwargs:
                kwargs["out"] = tuple(map(np.asarray, kwargs["out"]))
            result = getattr(ufunc, method)(*inputs, **kwargs)
            return (
                result.view(InstrumentedArray)
                if isinstance(result, np.ndarray)
                else result
            )

        @classmethod
        def per_row(cls, operation):
            return sum(size for name, size in cls.work if name == operation) / NUM_ROWS

    return InstrumentedArray


def reference_loss(layers, weights, matrix):
    activations = matrix[1:-1]
    for fan_in, fan_out in pairwise(layers):
        layer_weights, biases, weights = np.split(
            weights, [fan_in * fan_out, (fan_in + 1) * fan_out]
        )
        logits = (
            layer_weights.reshape(fan_in, fan_out).T @ activations + biases[:, None]
        )
        activations = np.exp(-np.logaddexp(0, -logits))
    return (
        np.logaddexp.reduce(logits) - np.choose(matrix[0].astype(int), logits)
    ).sum()


def make_network_and_examples(num_classes, weight_scale):
    rng = np.random.default_rng(0)
    matrix = np.array(
        [
            rng.integers(num_classes, size=NUM_ROWS),
            *rng.normal(size=(2, NUM_ROWS)),
            np.ones(NUM_ROWS),
        ]
    )
    return (
        [2, 4, 3, num_classes],
        weight_scale * rng.normal(size=27 + 4 * num_classes),
        matrix,
    )


@pytest.mark.parametrize("classes", [1, 2, 3])
def test_network_gradient_matches_finite_differences(classes):
    layers, weights, matrix = make_network_and_examples(classes, 1)
    steps = 1e-5 * np.eye(len(weights))
    loss_diffs = [
        reference_loss(layers, weights + step, matrix)
        - reference_loss(layers, weights - step, matrix)
        for step in steps
    ]
    expected = [
        NUM_ROWS,
        reference_loss(layers, weights, matrix),
        *np.divide(loss_diffs, 2e-5),
    ]
    assert list(loss_and_gradient(layers, weights, matrix)) == pytest.approx(
        expected, abs=1e-4
    )


def test_binary_loss_uses_one_exp_per_row_without_overflow(watched, monkeypatch):
    layers, weights, matrix = make_network_and_examples(2, 300)
    expected = reference_loss(layers, weights, matrix)
    original_exp = np.exp
    monkeypatch.setattr(np, "exp", lambda values: original_exp(values.view(watched)))
    actual = loss_and_gradient(layers, weights, matrix.astype(np.float32))
    assert actual[1] == pytest.approx(expected, rel=1e-4) and np.isfinite(actual).all()
    assert watched.per_row("exp") == 1


def random_bins(bin_counts, num_classes):
    rng = np.random.default_rng(1)
    return np.array(
        [
            rng.integers(cardinality, size=NUM_ROWS)
            for cardinality in (*bin_counts, num_classes)
        ],
        np.uint8,
    )


def random_splits(level, seed):
    """Sample each node's split from three threshold splits and one categorical split. Node 3 is an early leaf."""
    rng = np.random.default_rng(seed)
    candidates = [(0, 9), (3, 16), (9, 7), (2, np.arange(BINS) % 2 == 1)]
    return {
        node_id: candidates[rng.integers(4)]
        for node_id in range(1, 2**level)
        if not bin(node_id).startswith("0b11")
    }


def reference_node_indices(splits, level, bins):
    node_ids = np.ones(NUM_ROWS, int)
    for node_id in range(1, 2**level):
        feature, split_rule = splits.get(node_id, (0, BINS))
        goes_right = (
            bins[feature] >= split_rule
            if isinstance(split_rule, int)
            else split_rule[bins[feature]]
        )
        node_ids = np.where(node_ids == node_id, 2 * node_id + goes_right, node_ids)
    return node_ids - 2**level


@pytest.mark.parametrize(
    "widths, level, classes",
    [
        (BIN_COUNTS, 0, 2),
        (BIN_COUNTS, 4, 5),
        (BIN_COUNTS, 7, 100),
        ((32,) * 30, 3, 2),
        ((1,) * 4, 0, 1),
    ],
)
def test_forest_class_counts_match_bootstrap_sample(widths, level, classes):
    bins = random_bins(widths, classes)
    splits = random_splits(level, 0)
    feature_subsets = np.random.default_rng(2).integers(
        len(widths), size=(1, 2**level, 4)
    )
    (actual,) = tree_growth._count_classes(
        [splits], level, feature_subsets, len(widths), classes, [(5, 0)], bins
    )
    sampled_rows = np.random.default_rng([5, 0, zlib.crc32(bins)]).integers(
        NUM_ROWS, size=NUM_ROWS
    )
    expected = np.zeros((2**level, 4, BINS, classes))
    node_indices = reference_node_indices(splits, level, bins)[sampled_rows]
    for i in range(4):
        np.add.at(
            expected,
            (
                node_indices,
                i,
                bins[feature_subsets[0, node_indices, i], sampled_rows],
                bins[-1, sampled_rows],
            ),
            1,
        )
    assert np.array_equal(actual, expected)


def test_tree_counts_multiple_features_per_pass(watched):
    bins = random_bins(BIN_COUNTS, 2).view(watched)
    feature_subsets = np.arange(len(BIN_COUNTS)).reshape(1, 1, -1)
    tree_growth._count_classes([{}], 0, feature_subsets, len(BIN_COUNTS), 2, None, bins)
    assert 1 <= watched.per_row("at") <= 4


def test_deep_trees_evaluate_each_threshold_once_per_row(watched):
    splits = [random_splits(7, seed) for seed in range(3)]
    feature_subsets = np.zeros((3, 2**7, 4), int)
    tree_growth._count_classes(
        splits,
        7,
        feature_subsets,
        len(BIN_COUNTS),
        2,
        None,
        random_bins(BIN_COUNTS, 2).view(watched),
    )
    assert watched.per_row("greater_equal") == 3


@pytest.mark.parametrize("level", [0, 4, 7])
def test_boosting_sums_residuals_for_multiple_features_per_pass(watched, level):
    bins = random_bins(BIN_COUNTS, 2)[:-1]
    splits = random_splits(level, 0)
    residuals = np.random.default_rng(3).normal(size=NUM_ROWS)
    expected = np.zeros((2**level, len(BIN_COUNTS), BINS, 2))
    node_indices = reference_node_indices(splits, level, bins)
    for feature, feature_bins in enumerate(bins):
        np.add.at(
            expected,
            (node_indices, feature, feature_bins),
            np.column_stack([np.ones(NUM_ROWS), residuals]),
        )
    actual = tree_growth._sum_residuals(
        splits, level, (bins.view(watched), residuals.view(watched))
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-10)
    assert 1 <= watched.per_row("at") <= 5


def test_boosting_reuses_cached_margins_and_fits_identical_trees(spark, monkeypatch):
    sc = spark.sparkContext
    weights = [1.0, 0.1, 0.1, 0.1, 0.1]
    read_count = sc.accumulator(0)
    binned_rdd = sc.parallelize([random_bins(BIN_COUNTS, 2)], 1).map(
        lambda bins: read_count.add(1) or bins
    )
    cached_before = set(sc._jsc.getPersistentRDDs())

    def fit_trees():
        trees = tree_growth.fit_boosted_trees(binned_rdd, len(BIN_COUNTS), weights, 2)
        return [
            {node_id: (node.sums.tolist(), *node[1:]) for node_id, node in tree.items()}
            for tree in trees
        ]

    baseline_trees = fit_trees()
    assert read_count.value == 1 and set(sc._jsc.getPersistentRDDs()) <= cached_before
    for num_trees in (1, 3):
        monkeypatch.setattr(tree_growth, "_CARRIED_TREES", num_trees)
        assert fit_trees() == baseline_trees
