"""Distributed, histogram-based training of decision trees, random forests and gradient-boosted trees.

The algorithm follows Spark ML: features are discretised into ``BINS`` bins, and one pass over the data splits
a whole level of every tree. Here a row uses one byte per feature, whereas Spark ML keeps several objects per
row in every fit. A tree is a dict of nodes, where the root is 1 and node k has children 2k and 2k + 1.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from cohortkit.operators.passes import kept, total

# A row's node index within a level must fit in one byte.
BINS, MAX_DEPTH = 32, 8
# Maximum cardinality for an exhaustive search of categorical splits. Above it, categories are ordered first.
UNORDERED_LEVELS = 5
_PASS_CELLS = 2**21
# Boosting updates margins incrementally. Recompute them after this many trees to keep the RDD lineage short.
_CARRIED_TREES = 10
# A joint histogram of this many cells fits in the CPU cache. Small groups are worth merging even above that limit.
_JOINT_CELLS, _SMALL_GROUP = 2**13, 256
_PREFIXES = np.tri(BINS - 1, BINS)


class Node(NamedTuple):
    """A node's statistics and split. ``right`` is a mask of the bins that go right, or the first such bin's index.

    ``sums`` holds the class counts or, in a boosted tree, the row count and the sum of residuals.
    """

    sums: np.ndarray
    feature: int | None = None
    right: np.ndarray | int | None = None
    gain: float = 0.0


Tree = dict[int, Node]
Splits = dict[int, tuple[int, np.ndarray | int]]


class JointBins:
    """Packs a block's features into ``groups`` to compute histograms by an integer key below ``num_keys``.

    A row's bins within a group are encoded as a single index, so one aggregation covers all of the group's features.
    """

    def __init__(self, bins: np.ndarray, num_keys: int) -> None:
        self.keys = num_keys
        self.widths = (bins.max(axis=1) + 1).tolist()
        self.groups = []
        max_cells = max(_JOINT_CELLS // num_keys, _SMALL_GROUP)
        for feature in sorted(
            range(len(bins)), key=self.widths.__getitem__, reverse=True
        ):
            if group := next(
                (
                    group
                    for group in self.groups
                    if self._cells([*group, feature]) <= max_cells
                ),
                None,
            ):
                group.append(feature)
            else:
                self.groups.append([feature])
        self._first_cells = [self._numbered(bins, group) for group in self.groups]

    def histograms(self, key: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum the per-row ``values`` by feature, bin and key."""
        sums = np.zeros((len(self.widths), BINS, self.keys), values.dtype)
        for group, offsets in zip(self.groups, self._first_cells):
            joint = np.zeros(self._cells(group) * self.keys, values.dtype)
            np.add.at(joint, (offsets + key).astype(np.intp), values)
            for feature in group:
                joint = joint.reshape(self.widths[feature], -1, self.keys)
                sums[feature, : len(joint)], joint = np.einsum(
                    "brk->bk", joint
                ), joint.sum(axis=0, dtype=joint.dtype)
        return sums

    def _cells(self, group: Sequence[int]) -> int:
        return math.prod(self.widths[feature] for feature in group)

    def _numbered(self, bins: np.ndarray, group: Sequence[int]) -> np.ndarray:
        joint_indices = np.zeros(
            bins.shape[1], np.min_scalar_type(self._cells(group) * self.keys)
        )
        for feature in group:
            joint_indices *= self.widths[feature]
            joint_indices += bins[feature]
        return joint_indices * self.keys


class TreeRouter:
    """Routes a block's rows through trees. Row sets are stored as bitmasks, and each split's mask is cached."""

    def __init__(self, bins: np.ndarray) -> None:
        self._bins, self._known = bins, {}

    def places(self, splits: Splits, level: int) -> np.ndarray:
        """Return each row's zero-based node index within ``level``. Rows that reach a leaf earlier are routed left."""
        node_indices = np.zeros(self._bins.shape[1], np.uint8)
        empty_mask = np.zeros(math.ceil(len(node_indices) / 8), np.uint8)
        node_masks = {1: ~empty_mask}
        for _ in range(level):
            level_right_mask = empty_mask.copy()
            for number in node_masks.keys() & splits.keys():
                row_mask = node_masks.pop(number)
                right_mask = row_mask & self._going_right(*splits[number])
                row_mask ^= right_mask
                level_right_mask |= right_mask
                node_masks[2 * number], node_masks[2 * number + 1] = (
                    row_mask,
                    right_mask,
                )
            node_indices += node_indices
            node_indices += np.unpackbits(level_right_mask, count=len(node_indices))
        return node_indices

    def _going_right(self, feature: int, right: np.ndarray | int) -> np.ndarray:
        cache_key = feature, right if isinstance(right, int) else right.tobytes()
        if cache_key not in self._known:
            bins = self._bins[feature]
            self._known[cache_key] = np.packbits(
                bins >= right
                if isinstance(right, int)
                else right.take(bins, mode="clip")
            )
        return self._known[cache_key]


def gini(counts: np.ndarray) -> np.ndarray:
    return 1 - (counts**2).sum(axis=-1) / np.maximum(counts.sum(axis=-1), 1) ** 2


def fit_random_forest(
    binned_rdd: RDD,
    cardinalities: Sequence[int],
    classes: int,
    num_trees: int,
    depth: int,
    max_features: int,
    seed: int,
    bootstrap: bool,
) -> list[Tree]:
    """Fit a random forest using Gini impurity, considering ``max_features`` random features at each node.

    ``binned_rdd`` holds byte matrices with one row per feature, followed by one for the label. ``cardinalities``
    is 0 for continuous features. Each tree is seeded by ``seed`` and its index, so a smaller or shallower
    forest with the same seed is a subset of this one.
    """
    forest = []
    batch_size = max(
        _PASS_CELLS // (2 ** (depth - 1) * max_features * BINS * classes), 1
    )
    for start in range(0, num_trees, batch_size):
        seeds = [
            (seed % 2**64, tree_id)
            for tree_id in range(start, min(start + batch_size, num_trees))
        ]
        batch, rngs = [{} for _ in seeds], [
            np.random.default_rng(tree_seed) for tree_seed in seeds
        ]
        for level in range(depth):
            candidates = np.sort(
                [
                    rng.random((2**level, len(cardinalities))).argsort()[
                        :, :max_features
                    ]
                    for rng in rngs
                ]
            )
            splits = [_get_splits(tree) for tree in batch]
            count_fn = partial(
                _count_classes,
                splits,
                level,
                candidates,
                len(cardinalities),
                classes,
                seeds if bootstrap else None,
            )
            for tree, tree_candidates, histograms in zip(
                batch,
                candidates,
                total(binned_rdd, count_fn, candidates.size * BINS * classes),
            ):
                _split_level(
                    tree,
                    level,
                    histograms.astype(float),
                    tree_candidates,
                    cardinalities,
                    _gini_gains,
                )
        forest += batch
    return forest


def fit_boosted_trees(
    binned_rdd: RDD, features: int, weights: Sequence[float], depth: int
) -> list[Tree]:
    """Fit one regression tree per weight: the first to the -1/1 label, the rest to the negative log-loss gradient."""
    trees, steps = [], []
    with ExitStack() as caches:
        for weight in weights:
            if len(steps) % _CARRIED_TREES == 0:
                margins, pending_steps = binned_rdd.map(lambda bins: (bins, 0.0)), steps
            margins, tree = (
                margins.map(partial(_update_margins, tuple(pending_steps), depth)),
                {},
            )
            with caches.pop_all() as previous_caches:
                residuals = caches.enter_context(kept(margins)).map(
                    partial(_with_residuals, features, not steps)
                )
                for level in range(depth):
                    num_cells = 2**level * features * BINS * 2
                    histograms = total(
                        residuals,
                        partial(_sum_residuals, _get_splits(tree), level),
                        num_cells,
                    )
                    previous_caches.close()
                    _split_level(
                        tree,
                        level,
                        histograms,
                        [range(features)] * 2**level,
                        [0] * features,
                        _variance_gains,
                    )
            leaf_values = np.zeros(2**depth)
            for number, node in tree.items():
                if node.feature is None:
                    leaf_values[_leftmost_descendant_index(number, depth)] = (
                        weight * node.sums[1] / node.sums[0]
                    )
            trees.append(tree)
            pending_steps = [(_get_splits(tree), leaf_values)]
            steps += pending_steps
    return trees


def prune_tree(tree: Tree, depth: int, number: int = 1) -> Tree:
    """Prune a classification tree to ``depth`` and collapse subtrees whose leaves all predict the same class."""
    node = tree[number]
    if node.feature is not None and depth:
        descendants = prune_tree(tree, depth - 1, 2 * number) | prune_tree(
            tree, depth - 1, 2 * number + 1
        )
        if len({child.sums.argmax() for child in descendants.values()}) > 1:
            return {number: node} | descendants
    return {number: Node(node.sums)}


def _get_splits(tree: Tree) -> Splits:
    return {
        number: (node.feature, node.right)
        for number, node in tree.items()
        if node.feature is not None
    }


def _leftmost_descendant_index(number: int, level: int) -> int:
    return (number << (level + 1 - number.bit_length())) - 2**level


def _count_classes(
    splits: Sequence[Splits],
    level: int,
    offers: np.ndarray,
    features: int,
    classes: int,
    seeds: Sequence[tuple[int, int]] | None,
    bins: np.ndarray,
) -> np.ndarray:
    """Count rows by tree, node, candidate feature, bin and class.

    ``offers`` holds each node's candidate features. If ``seeds`` is given, each tree uses a bootstrap sample.
    """
    (num_trees, num_nodes, max_features), num_rows, checksum = (
        offers.shape,
        bins.shape[1],
        zlib.crc32(bins),
    )
    counts = np.empty((num_trees, num_nodes, max_features, BINS, classes), np.int64)
    router = TreeRouter(bins)
    joint_bins = JointBins(bins[:features], num_nodes * classes)
    sample_weights = np.ones(num_rows, np.int32)
    for tree_index, tree_splits in enumerate(splits):
        if seeds:
            sampled_rows = np.random.default_rng(
                [*seeds[tree_index], checksum]
            ).integers(num_rows, size=num_rows)
            sample_weights[:] = np.bincount(sampled_rows, minlength=num_rows)
        node_indices = router.places(tree_splits, level)
        tree_bins = joint_bins
        feature_indices = offers[tree_index]
        # With many features, selecting each row's candidate features first is cheaper than counting all of them.
        if len(joint_bins.groups) > 2 * max_features:
            candidate_bins = np.take_along_axis(
                bins, feature_indices.T.take(node_indices, axis=1), axis=0
            )
            tree_bins = JointBins(candidate_bins, num_nodes * classes)
            feature_indices = np.arange(max_features)
        histograms = tree_bins.histograms(
            node_indices * np.uint16(classes) + bins[features], sample_weights
        )
        counts[tree_index] = histograms.reshape(-1, BINS, num_nodes, classes)[
            feature_indices, :, np.arange(num_nodes)[:, None]
        ]
    return counts


def _update_margins(
    steps: Sequence[tuple[Splits, np.ndarray]],
    depth: int,
    block: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's bins and its margins after adding the leaf values of the trees in ``steps``."""
    bins, margin = block
    router = TreeRouter(bins)
    return bins, sum(
        (
            values.take(router.places(splits, depth), mode="clip")
            for splits, values in steps
        ),
        margin,
    )


def _with_residuals(
    features: int, is_first: bool, block: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's feature bins and pseudo-residuals.

    The first tree uses the label as a sign (-1 or 1). Later trees use 4 * sign / (1 + exp(2 * sign * margin)).
    """
    bins, margin = block
    sign = 2 * bins[features].astype(np.int8) - 1
    if is_first:
        return bins[:features], sign
    odds = 2 * sign * margin
    np.exp(odds, out=odds)
    odds += 1
    return bins[:features], np.divide(4 * sign, odds, out=odds)


def _sum_residuals(
    splits: Splits, level: int, block: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute the count and sum of residuals by node, feature and bin."""
    bins, residuals = block
    # Pack the count and the residual into a complex number to aggregate both in one pass.
    packed = np.ones(len(residuals), complex)
    packed.imag = residuals
    sums = JointBins(bins, 2**level).histograms(
        TreeRouter(bins).places(splits, level), packed
    )
    return np.stack([sums.real, sums.imag], axis=-1).transpose(2, 0, 1, 3)


def _split_level(
    tree: Tree,
    level: int,
    histograms: np.ndarray,
    offers: Sequence[Sequence[int]],
    cardinalities: Sequence[int],
    gain_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> None:
    """Apply the best split to each node at ``level``, if its gain is positive. Ties go to the first candidate."""
    tree.setdefault(1, Node(histograms[0, 0].sum(axis=0)))
    for number, (candidate_features, node_histograms) in enumerate(
        zip(offers, histograms), start=2**level
    ):
        if number not in tree:
            continue
        for feature, histogram in zip(map(int, candidate_features), node_histograms):
            left_masks = _candidate_split_masks(histogram, cardinalities[feature])
            left = left_masks @ histogram
            right = (1 - left_masks) @ histogram
            gains = gain_fn(left, right)
            best = int(gains.argmax())
            if gains[best] > tree[number].gain:
                right_bins = (
                    left_masks[best] == 0 if cardinalities[feature] else best + 1
                )
                tree[number] = Node(
                    tree[number].sums, feature, right_bins, float(gains[best])
                )
                tree[2 * number], tree[2 * number + 1] = Node(left[best]), Node(
                    right[best]
                )


def _candidate_split_masks(histogram: np.ndarray, cardinality: int) -> np.ndarray:
    """Return one mask per candidate split, with 1 for the bins that go left."""
    if not cardinality:
        return _PREFIXES
    if cardinality <= UNORDERED_LEVELS and histogram.shape[1] > 2:
        return np.arange(1, 2 ** (cardinality - 1))[:, None] >> np.arange(BINS) & 1
    counts = histogram[:cardinality]
    row_counts = counts.sum(axis=1)
    centroids = (
        gini(counts)
        if counts.shape[1] > 2
        else counts[:, -1] / np.maximum(row_counts, 1)
    )
    ranks = np.where(row_counts > 0, centroids, np.inf).argsort(kind="stable").argsort()
    return _PREFIXES[: cardinality - 1, [*ranks, *range(cardinality, BINS)]]


def _gini_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Gini gain as variance reduction, since Gini impurity is the summed variance of the class indicators."""
    return _variance_gains(
        *(np.column_stack([side.sum(axis=1), side]) for side in (left, right))
    )


def _variance_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute each split's variance reduction from the count and sums of each side. It is 0 if a side is empty."""
    mean_diff = left[:, 1:] / np.maximum(left[:, :1], 1) - right[:, 1:] / np.maximum(
        right[:, :1], 1
    )
    return (
        (mean_diff**2).sum(axis=1)
        * left[:, 0]
        * right[:, 0]
        / (left[:, 0] + right[:, 0]) ** 2
    )
