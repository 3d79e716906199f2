"""Value frequencies for string and boolean columns of any cardinality.

Values are compared exactly, and booleans are cast to "false" and "true". *Frequency order* means
descending count, with ties broken by ascending code point.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    xxhash64,
)

from cohortkit.operators.ordering import running_totals, top_k
from cohortkit.operators.reshape import melt, lookup_slot_string, fill_missing_slots
from cohortkit.operators.subsets import PART, Subsets

MAX_TOP_LEVELS = 64

# 2^14 HyperLogLog registers give a standard error of 0.8% in the distinct count.
_REGISTER_BITS = 14
# Tracking 1000 values bounds the error of each count at 0.2% of the row count.
_MAX_TRACKED_VALUES = 1_000


@dataclass(frozen=True)
class Levels:
    """A column's most frequent values and their counts, in frequency order.

    ``complete`` is true if ``counts`` covers every non-null value in the column.
    """

    nulls: int
    counts: dict[str, int]
    complete: bool

    @property
    def mode(self) -> str | None:
        return next(iter(self.counts), None)


def frequency_order() -> list[Column]:
    return [desc("rows"), asc_nulls_last("category")]


def level_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return ``by``, ``column_name``, ``category`` and ``rows`` for each distinct value, including null.

    If ``weight`` is given, sum that column instead of counting rows.
    """
    melted_df = melt(
        df,
        columns,
        "string",
        keep=[*by, (col(weight) if weight else lit(1)).alias("rows")],
    )
    counts_df = melted_df.groupBy(*by, "slot", "value").agg(F.sum("rows").alias("rows"))
    return counts_df.select(
        *by,
        lookup_slot_string(columns).alias("column_name"),
        col("value").alias("category"),
        "rows",
    )


def leading_levels(
    df: DataFrame,
    columns: Sequence[str],
    limit: int = MAX_TOP_LEVELS,
    weight: str | None = None,
) -> dict[str, Levels]:
    """Compute each column's null count and its ``limit`` most frequent values in a single scan."""
    if not columns:
        return {}
    (levels,) = _collect_top_levels(
        level_counts(df, columns, weight=weight).withColumn("subset", lit(0)),
        columns,
        1,
        limit,
    )
    return levels


def leading_levels_by_subset(
    df: DataFrame, columns: Sequence[str], subsets: Subsets
) -> list[dict[str, Levels]]:
    """Compute ``leading_levels`` for every subset in a single scan."""
    counts_df = subsets.hand_out(level_counts(df, columns, by=[PART]))
    subset_counts_df = counts_df.groupBy("subset", "column_name", "category").agg(
        F.sum("rows").alias("rows")
    )
    return _collect_top_levels(subset_counts_df, columns, subsets.count, MAX_TOP_LEVELS)


def _collect_top_levels(
    counts_df: DataFrame, columns: Sequence[str], subset_count: int, limit: int
) -> list[dict[str, Levels]]:
    def to_levels(counts: dict[str | None, int]) -> Levels:
        null_count = counts.pop(None, 0)
        return Levels(
            null_count,
            dict(list(counts.items())[:limit]),
            complete=len(counts) <= limit,
        )

    nulls_first_order = [isnotnull("category"), *frequency_order()]
    # Fetch two extra rows: one for null and one to detect truncation.
    top_levels_df = top_k(
        counts_df, nulls_first_order, limit + 2, by=["subset", "column_name"]
    )
    counts_by_subset = [{column: {} for column in columns} for _ in range(subset_count)]
    for row in sorted(top_levels_df.collect(), key=lambda row: row.place):
        counts_by_subset[row.subset][row.column_name][row.category] = row.rows
    return [
        {column: to_levels(counts) for column, counts in subset.items()}
        for subset in counts_by_subset
    ]


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return level counts with a frequency rank (``place``) and an ``is_mode`` flag on the top non-null value."""
    counts_df = level_counts(df, columns).selectExpr(
        "*", "1 AS levels", "CAST(category IS NOT NULL AS INT) AS named"
    )
    ranked_df = running_totals(
        counts_df, ["column_name"], frequency_order(), ["levels", "named"]
    )
    return ranked_df.selectExpr(
        "column_name",
        "category",
        "rows",
        "running_levels AS place",
        "named = 1 AND running_named = 1 AS is_mode",
    )


def sketch_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's ``distinct_values`` and ``top_value`` using fixed-size sketches.

    ``filled``, the non-null count, is exact. Only partial aggregates are shuffled.
    """
    estimates_df = (
        melt(df, columns, "string")
        .filter("value IS NOT NULL")
        .groupBy("slot")
        .agg(
            count("value").alias("filled"),
            # Hash the values first because the HLL sketch ignores empty strings.
            hll_sketch_estimate(
                hll_sketch_agg(xxhash64("value"), _REGISTER_BITS)
            ).alias("distinct_values"),
            # approx_top_k is empty if no count exceeds its error bound; any value is then an acceptable fallback.
            expr(
                f"coalesce(get(approx_top_k(value, 1, {_MAX_TRACKED_VALUES}), 0).item, min(value))"
            ).alias("top_value"),
        )
    )
    all_slots_df = fill_missing_slots(
        estimates_df, len(columns), zero=["filled", "distinct_values"]
    )
    return all_slots_df.select(
        lookup_slot_string(columns).alias("column_name"),
        "filled",
        "distinct_values",
        "top_value",
    )
