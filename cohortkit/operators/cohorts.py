"""Outcome statistics by group: crude rates, relative risks and case-mix-adjusted ratios.

An ``outcome`` is a boolean expression or a 0/1 column. A *case* is a row where the outcome is true.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    struct,
    try_divide,
)

from cohortkit.functions.values import as_column, percent
from cohortkit.operators.reshape import melt, lookup_slot_string


def group_means(
    df: DataFrame,
    by: Sequence[Column | str],
    mean_columns: Mapping[str, str],
    decimals: int | None = 2,
) -> DataFrame:
    """Compute means per group. ``mean_columns`` maps output names to input columns."""
    return df.groupBy(*by).agg(*_mean_aggregations(mean_columns, decimals))


def outcome_rate(
    df: DataFrame,
    by: Sequence[Column | str],
    outcome: Column | str,
    mean_columns: Mapping[str, str] | None = None,
    decimals: int | None = 2,
) -> DataFrame:
    """Return ``rows``, ``known`` (non-null outcomes), ``cases``, ``percent`` and any requested means per group.

    ``percent`` is cases as a percentage of known outcomes, or null if there are none. Supports streaming DataFrames.
    """
    is_case = as_column(outcome).cast("boolean")
    known_count = count(is_case)
    case_count = count_if(is_case)
    return df.groupBy(*by).agg(
        count("*").alias("rows"),
        known_count.alias("known"),
        case_count.alias("cases"),
        percent(case_count, known_count).alias("percent"),
        *_mean_aggregations(mean_columns or {}, decimals),
    )


def count_outcomes(
    df: DataFrame, by: Sequence[Column | str], outcome: Column | str
) -> DataFrame:
    """Count ``rows`` and ``cases`` per group, excluding rows with a null outcome."""
    is_case = as_column(outcome).cast("boolean")
    known_outcomes_df = df.filter(is_case.isNotNull())
    return known_outcomes_df.groupBy(*by).agg(
        count("*").alias("rows"), count_if(is_case).alias("cases")
    )


def relative_risks(
    df: DataFrame, factors: Sequence[str], outcome: Column | str
) -> DataFrame:
    """Return ``rows``, ``cases``, ``percent`` and ``relative_risk`` per ``factor`` and ``category``.

    The relative risk compares the category with all other rows, and is null if those contain no cases.
    """
    melted_df = melt(df, factors, "string", keep=[as_column(outcome).alias("outcome")])
    level_counts_df = count_outcomes(melted_df, ["slot", "value"], "outcome")
    factor_totals_df = level_counts_df.groupBy("slot").agg(
        F.sum("rows").alias("all_rows"), F.sum("cases").alias("all_cases")
    )
    # The totals have only one row per factor, so they are safe to broadcast.
    return level_counts_df.join(broadcast(factor_totals_df), "slot").select(
        lookup_slot_string(factors).alias("factor"),
        col("value").alias("category"),
        "rows",
        "cases",
        percent("cases", "rows").alias("percent"),
        expr(
            "try_divide(cases / rows, try_divide(all_cases - cases, all_rows - rows)) AS relative_risk"
        ),
    )


def expected_cases(
    df: DataFrame, group: str, strata: Sequence[str], outcome: Column | str
) -> DataFrame:
    """Return ``rows``, ``cases``, ``expected_cases`` and the observed-to-expected ratio per group.

    Uses indirect standardisation, based on each stratum's overall rate. Rows are pre-aggregated by group
    and stratum, so a dominant group or stratum does not skew the join.
    """
    counts_df = count_outcomes(df, [group, *strata], outcome).select(
        group, struct(*strata).alias("stratum"), "rows", "cases"
    )
    stratum_rates_df = counts_df.groupBy("stratum").agg(
        expr("sum(cases) / sum(rows) AS rate")
    )
    return (
        counts_df.join(stratum_rates_df, "stratum")
        .groupBy(group)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("cases").alias("cases"),
            expr("sum(rows * rate) AS expected_cases"),
        )
        .withColumn("case_ratio", try_divide("cases", "expected_cases"))
    )


def _mean_aggregations(
    mean_columns: Mapping[str, str], decimals: int | None
) -> list[Column]:
    return [
        (avg(column) if decimals is None else F.round(avg(column), decimals)).alias(
            name
        )
        for name, column in mean_columns.items()
    ]
