"""Scalable ranking and running totals that avoid moving a large table or group into one task.

A window over a large group runs in a single task. These operators range-partition the rows
instead, process each partition independently, and add an offset from the preceding partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from cohortkit.runtime import staged

SLICE = "_slice"
ONE_TASK_ROWS = 100_000

PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# monotonically_increasing_id() stores the row number in these low bits and the partition ID above them.
_ROW_BITS = 33


def top_k(
    df: DataFrame, order: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of the table, or of each ``by`` group, numbered from 1 in ``place``.

    Each task keeps only its local top ``k`` before the shuffle. For groups, Spark applies this
    optimisation for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    candidates = df if by else df.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    ranked_df = candidates.select(row_number.alias("place"), "*")
    return ranked_df.filter(col("place") <= k) if by else ranked_df


def number_rows(
    df: DataFrame, order: Sequence[Column | str], at_most: float = math.inf
) -> DataFrame:
    """Sort the whole table with one shuffle and number its rows from 1 in ``place``.

    ``at_most`` must be a guaranteed upper bound on the row count. Small tables are numbered in one task.
    """
    if at_most <= ONE_TASK_ROWS:
        return top_k(df, order, int(at_most)).withColumn(
            "place", col("place").cast("long")
        )
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = staged(sorted_df.withColumn("_mark", monotonically_increasing_id()))
    partition_id_sql = f"CAST(shiftright(_mark, {_ROW_BITS}) AS INT)"
    partition_sizes = dict(indexed_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    row_number_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}] + (_mark & {2**_ROW_BITS - 1}L)"
    return indexed_df.selectExpr(f"{row_number_sql} AS place", "*").drop("_mark")


def with_range_slice(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows evenly on ``by`` and ``order``, and add the partition ID as ``SLICE``.

    The range boundaries are non-deterministic. Stage the result before reusing it.
    """
    return df.repartitionByRange(*by, *order).withColumn(SLICE, spark_partition_id())


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    amounts: Sequence[str],
    at_most: float = math.inf,
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<amount>`` and the group total ``total_<amount>``.

    ``order`` must have no ties within a group, as is the case after aggregating by it. ``at_most``
    must be a guaranteed upper bound on the rows per group; small groups skip range partitioning.
    """
    if at_most <= ONE_TASK_ROWS:
        window = Window.partitionBy(*by).orderBy(*order)
        return df.select(
            "*",
            *[
                F.sum(amount)
                .over(window.rowsBetween(*CUMULATIVE_FRAME))
                .alias(f"running_{amount}")
                for amount in amounts
            ],
            *[
                F.sum(amount)
                .over(window.rowsBetween(*UNBOUNDED_FRAME))
                .alias(f"total_{amount}")
                for amount in amounts
            ],
        )
    partitioned_df = staged(with_range_slice(df, by, order))
    partition_totals = partitioned_df.groupBy(*by, SLICE).agg(
        *[F.sum(amount).alias(amount) for amount in amounts]
    )
    window = Window.partitionBy(*by).orderBy(SLICE)
    preceding_window = window.rowsBetween(*PRECEDING_FRAME)
    full_window = window.rowsBetween(*UNBOUNDED_FRAME)
    # Seed each partition of a group with an offset row holding the sum of the preceding partitions.
    offsets_df = partition_totals.select(
        *by,
        SLICE,
        lit(True).alias("_opening"),
        *[F.sum(amount).over(preceding_window).alias(amount) for amount in amounts],
        *[
            F.sum(amount).over(full_window).alias(f"_total_{amount}")
            for amount in amounts
        ],
    )
    running_window = (
        Window.partitionBy(*by, SLICE)
        .orderBy(desc_nulls_last("_opening"), *order)
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    totals_df = partitioned_df.unionByName(offsets_df, allowMissingColumns=True).select(
        *df.columns,
        "_opening",
        *[
            F.sum(amount).over(running_window).alias(f"running_{amount}")
            for amount in amounts
        ],
        *[
            first(f"_total_{amount}").over(running_window).alias(f"total_{amount}")
            for amount in amounts
        ],
    )
    return totals_df.filter("_opening IS NULL").drop("_opening")


def number_rows_by_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    at_most: float = math.inf,
) -> DataFrame:
    """Number the rows of each ``by`` group from 1 in ``place``. Scales to groups of any size."""
    numbered_df = running_totals(
        df.withColumn("_one", lit(1)), by, order, ["_one"], at_most
    )
    return numbered_df.select(col("running__one").alias("place"), *df.columns)
