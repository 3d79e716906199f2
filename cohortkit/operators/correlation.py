"""Pearson correlations that skip null and non-finite values, and return null rather than fail when undefined.

A correlation is undefined if either column is constant. Constant columns are detected from their values,
because floating-point error can leave a computed variance slightly different from zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations, combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cohortkit.functions.columns import sql_double, sql_is_finite, sql_name
from cohortkit.operators.reshape import lookup_slot_string, fill_missing_slots
from cohortkit.runtime import create_small_dataframe

# Per-partition statistics for a column pair. ``xx``, ``yy`` and ``xy`` sum products of deviations from the means.
_PAIR_STATISTICS = (
    "n",
    "mean_x",
    "mean_y",
    "xx",
    "yy",
    "xy",
    "min_x",
    "min_y",
    "max_x",
    "max_y",
)
_PAIR_SCHEMA = ", ".join(
    ["slot bigint", *(f"{statistic} double" for statistic in _PAIR_STATISTICS)]
)


def pearson(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count of rows where both columns are finite (``pairs``) and their ``correlation`` per group."""
    x, y = (f"CAST({sql_name(column)} AS DOUBLE)" for column in (x, y))
    both_finite = f"{sql_is_finite(x)} AND {sql_is_finite(y)}"
    pairs_df = df.selectExpr(
        *by, f"IF({both_finite}, {x}, NULL) AS x", f"IF({both_finite}, {y}, NULL) AS y"
    )
    ratio = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return pairs_df.groupBy(*by).agg(
        count("x").alias("pairs"),
        expr(_sql_clamped_correlation(ratio, "min(x) < max(x) AND min(y) < max(y)")),
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pearson`` for every column pair in a single scan, with ``column_a`` before ``column_b`` by name.

    Each partition is reduced to a few statistics per column pair using vectorized operations.
    This is four times as fast as aggregating one row per pair in SQL.
    """
    column_pairs = list(combinations(sorted(columns), 2))
    partition_stats_df = _cast_to_doubles(df, sorted(columns)).mapInArrow(
        _summarize_pairs, _PAIR_SCHEMA
    )
    # Offsets of each partition's means from the global means.
    pair_window = Window.partitionBy("slot")
    offsets = {
        f"d{axis}": col(mean_col)
        - F.sum(col("n") * col(mean_col)).over(pair_window)
        / F.sum("n").over(pair_window)
        for axis, mean_col in [("x", "mean_x"), ("y", "mean_y")]
    }
    ratio = "try_divide(sum(xy + n * dx * dy), sqrt(sum(xx + n * dx * dx)) * sqrt(sum(yy + n * dy * dy)))"
    correlations_df = (
        partition_stats_df.withColumns(offsets)
        .groupBy("slot")
        .agg(
            expr("CAST(sum(n) AS BIGINT) AS pairs"),
            expr(
                _sql_clamped_correlation(
                    ratio, "min(min_x) < max(max_x) AND min(min_y) < max(max_y)"
                )
            ),
        )
    )
    return fill_missing_slots(
        correlations_df, len(column_pairs), zero=["pairs"]
    ).select(
        lookup_slot_string(a for a, _ in column_pairs).alias("column_a"),
        lookup_slot_string(b for _, b in column_pairs).alias("column_b"),
        "pairs",
        "correlation",
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], shifts: Sequence[float] | None = None
) -> DataFrame:
    """Return ``column_a``, ``column_b`` and ``correlation`` for all ordered pairs, using only complete rows.

    A single aggregation sums all cross products. Each column is first shifted by a representative value
    from ``shifts``, which defaults to the first complete row. This keeps the sums numerically stable for
    values far from zero, and makes them exactly zero for a constant column.
    """
    doubles_df = _cast_to_doubles(df, columns)
    row_sum = " + ".join([*doubles_df.columns, "0D"])
    flagged_df = doubles_df.selectExpr(
        "*", f"coalesce({sql_is_finite(row_sum)}, false) AS complete"
    )
    if shifts is None:
        shifts = flagged_df.filter("complete").first() or [0] * len(columns)
    # Zero out rows with a null or non-finite value. Non-nullable terms keep the generated code for the sums small.
    shifted_df = flagged_df.selectExpr(
        *[
            f"coalesce(IF(complete, {c} - {sql_double(shift)}, 0D), 0D) AS {c}"
            for c, shift in zip(doubles_df.columns, shifts)
        ],
        "IF(complete, 1D, 0D) AS one",
    )
    sum_exprs = [
        f"coalesce(sum({a} * {b}), 0D)"
        for a, b in combinations_with_replacement(shifted_df.columns, 2)
    ]
    sums = _symmetric_from_upper_triangle(
        shifted_df.selectExpr(f"array({', '.join(sum_exprs)})").first()[0]
    )
    comoments = sums - np.outer(sums[-1], sums[-1]) / max(sums[-1, -1], 1)

    def compute_correlation(a: int, b: int) -> float | None:
        if min(comoments[a, a], comoments[b, b]) <= 0:
            return None
        return float(
            np.clip(
                comoments[a, b] / math.sqrt(comoments[a, a] * comoments[b, b]), -1, 1
            )
        )

    rows = [
        (columns[a], columns[b], compute_correlation(a, b))
        for a, b in product(range(len(columns)), repeat=2)
    ]
    return create_small_dataframe(
        df.sparkSession, rows, "column_a string, column_b string, correlation double"
    )


def _cast_to_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *[
            f"CAST({sql_name(column)} AS DOUBLE) AS c{slot}"
            for slot, column in enumerate(columns)
        ]
    )


def _symmetric_from_upper_triangle(upper_triangle: Sequence[float]) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order including the diagonal."""
    size = math.isqrt(2 * len(upper_triangle))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _sql_clamped_correlation(ratio: str, both_non_constant: str) -> str:
    """Return SQL for the correlation, clamped to [-1, 1] to guard against rounding error."""
    return f"CASE WHEN {both_non_constant} THEN IF(abs({ratio}) > 1, sign({ratio}), {ratio}) END AS correlation"


def _summarize_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stats_by_slot: dict[int, list[tuple]] = {}
    for batch in batches:
        values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        finite_masks = [np.isfinite(column) for column in values]
        for slot, (a, b) in enumerate(combinations(range(len(values)), 2)):
            valid_indices = np.flatnonzero(finite_masks[a] & finite_masks[b])
            if valid_indices.size:
                x = values[a][valid_indices]
                y = values[b][valid_indices]
                mean_x, mean_y = x.mean(), y.mean()
                dx, dy = x - mean_x, y - mean_y
                stats = (
                    valid_indices.size,
                    mean_x,
                    mean_y,
                    dx @ dx,
                    dy @ dy,
                    dx @ dy,
                    x.min(),
                    y.min(),
                    x.max(),
                    y.max(),
                )
                stats_by_slot.setdefault(slot, []).append(stats)
    if stats_by_slot:
        merged_stats = np.array(
            [
                _merge_pair_statistics(batch_stats)
                for batch_stats in stats_by_slot.values()
            ]
        )
        yield pa.record_batch(
            [list(stats_by_slot), *merged_stats.T], ["slot", *_PAIR_STATISTICS]
        )


def _merge_pair_statistics(batch_stats: Sequence[tuple]) -> list[float]:
    """Merge the ``_PAIR_STATISTICS`` of several batches."""
    n, mean_x, mean_y, xx, yy, xy, min_x, min_y, max_x, max_y = np.array(batch_stats).T
    means = [np.average(mean_x, weights=n), np.average(mean_y, weights=n)]
    dx, dy = mean_x - means[0], mean_y - means[1]
    comoments = [
        (xx + n * dx * dx).sum(),
        (yy + n * dy * dy).sum(),
        (xy + n * dx * dy).sum(),
    ]
    return [
        n.sum(),
        *means,
        *comoments,
        min_x.min(),
        min_y.min(),
        max_x.max(),
        max_y.max(),
    ]
