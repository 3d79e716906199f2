"""Number the nodes of a forest in depth-first preorder, without collecting a large tree into one task.

A short thread is ordered within a single row by sorting each node's path from the root. In a long
thread, a node's position is the sum, along that path, of one plus the subtree sizes of the preceding
siblings. Subtree sizes and path sums are both computed by pointer jumping, in log2(depth) joins each.

Both functions take rows with a ``thread`` column, a bigint ``node`` and a ``parent`` (null for roots).
The ``order`` columns must sort each thread without ties, with parents before their children.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from cohortkit.operators.joins import lookup_join
from cohortkit.operators.ordering import running_totals
from cohortkit.runtime import staged


def order_short_threads(
    nodes: DataFrame, thread: str, order: Sequence[str]
) -> DataFrame:
    """Add ``place``, each node's 1-based preorder position within its thread.

    Each thread must fit in one row. Input that is already partitioned by thread is not shuffled.
    """
    member = struct(*order, *nodes.drop(thread, *order).columns)
    threads = nodes.groupBy(thread).agg(
        sort_array(collect_list(member)).alias("members")
    )
    parent_path = (
        "coalesce(get(paths, int(array_position(members.node, parent)) - 1), array())"
    )
    extended_paths = f"array_append(paths, array_append({parent_path}, size(paths)))"
    paths = f"aggregate(members.parent, CAST(array() AS ARRAY<ARRAY<INT>>), (paths, parent) -> {extended_paths})"
    ordered = f"transform(sort_array({paths}), path -> members[element_at(path, -1)])"
    return threads.selectExpr(thread, f"posexplode({ordered})").selectExpr(
        thread, "col.*", "pos + 1L AS place"
    )


def order_long_threads(
    nodes: DataFrame, thread: str, order: Sequence[str]
) -> DataFrame:
    """Return ``node`` and its preorder ``place`` for threads of any size. ``nodes`` must be materialized and unique."""
    sizes = _run_pointer_jumping(
        nodes.selectExpr("node", "parent AS ancestor", "1L AS amount"),
        _add_descendant_amounts,
    )
    with_sizes = nodes.select(thread, "node", "parent", *order).join(
        sizes.select("node", "amount"), "node"
    )
    running_sizes = running_totals(with_sizes, [thread, "parent"], order, ["amount"])
    offsets = staged(
        running_sizes.selectExpr(
            "node", "parent AS ancestor", "running_amount - amount + 1 AS amount"
        )
    )
    return _run_pointer_jumping(offsets, _add_ancestor_amounts).selectExpr(
        "node", "amount AS place"
    )


def _run_pointer_jumping(
    nodes: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    while not nodes.filter("ancestor IS NOT NULL").isEmpty():
        nodes = staged(step(nodes))
    return nodes


def _join_ancestor(nodes: DataFrame) -> DataFrame:
    """Self-join to add the ancestor's ancestor as ``further`` and the ancestor's amount as ``above``."""
    ancestors = nodes.selectExpr(
        "node AS ancestor", "ancestor AS further", "amount AS above"
    )
    joined = lookup_join(nodes.filter("ancestor IS NOT NULL"), ancestors, "ancestor")
    return joined.unionByName(
        nodes.filter("ancestor IS NULL"), allowMissingColumns=True
    )


def _add_ancestor_amounts(nodes: DataFrame) -> DataFrame:
    return _join_ancestor(nodes).selectExpr(
        "node", "further AS ancestor", "amount + coalesce(above, 0) AS amount"
    )


def _add_descendant_amounts(nodes: DataFrame) -> DataFrame:
    descendant_amounts = nodes.filter("ancestor IS NOT NULL").selectExpr(
        "ancestor AS node", "amount"
    )
    combined = _join_ancestor(nodes).unionByName(
        descendant_amounts, allowMissingColumns=True
    )
    return combined.groupBy("node").agg(
        F.max("further").alias("ancestor"), F.sum("amount").alias("amount")
    )
