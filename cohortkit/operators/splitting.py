"""Deterministic train/test splits and cross-validation folds.

A row's train/test assignment depends only on a hash of its key. Unlike ``randomSplit``, the split is
therefore stable under repartitioning or executor loss, and requires no sort.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, desc, expr, lit, xxhash64

from cohortkit.functions.columns import sql_name

SEED = 42
TEST_FRACTION = 0.2
_GREEDY_GROUPS_PER_FOLD = 10


def is_sampled(
    key: Sequence[str], fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return a predicate that samples a ``fraction`` of the keys. Different seeds give independent samples."""
    return xxhash64(lit(seed), *key) / 2.0**64 + 0.5 < fraction


def split(
    df: DataFrame,
    key: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets. Rows with the same key are assigned to the same set."""
    is_test = is_sampled(key, test_fraction, seed)
    return df.filter(~is_test), df.filter(is_test)


class Folds(NamedTuple):
    """Each row's fold ``number`` and the ``count`` of non-empty folds, which are numbered 0 to ``count - 1``."""

    number: Column
    count: int


def assign_group_folds(df: DataFrame, group_col: str, num_folds: int) -> Folds:
    """Assign rows to folds so that no group spans multiple folds. Null is treated as a group.

    The largest groups are assigned greedily to the fold with the fewest rows, which balances the
    folds and leaves none empty if there are enough groups. The remaining groups are assigned by hash.
    """
    hash_sql = f"hash({sql_name(group_col)})"
    group_sizes_df = df.groupBy(expr(f"{hash_sql} AS tag")).count()
    largest_groups = (
        group_sizes_df.orderBy(desc("count"), "tag")
        .limit(_GREEDY_GROUPS_PER_FOLD * num_folds)
        .collect()
    )
    fold_sizes = [0] * num_folds
    hashes_by_fold = defaultdict(list)
    for group_hash, row_count in largest_groups:
        smallest_fold = fold_sizes.index(min(fold_sizes))
        fold_sizes[smallest_fold] += row_count
        hashes_by_fold[smallest_fold].append(str(group_hash))
    fold_exprs = [
        f"IF({hash_sql} IN ({', '.join(hashes)}), {fold}, NULL)"
        for fold, hashes in hashes_by_fold.items()
    ]
    return Folds(
        coalesce(*map(expr, fold_exprs), expr(f"pmod({hash_sql}, {num_folds})")),
        len(hashes_by_fold),
    )
