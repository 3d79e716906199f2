"""Median and mode imputation, globally or by group.

A value is *missing* if it is null or, in a numeric column, NaN or infinite. Fill values are always
observed values, and column types are preserved.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when
from pyspark.sql.types import BooleanType, DataType, DecimalType, LongType

from cohortkit.functions.columns import (
    CATEGORICAL_TYPES,
    INTEGRAL_TYPES,
    NUMERIC_TYPES,
    get_columns_by_type,
    sql_name,
    sql_value,
)
from cohortkit.functions.values import hash_key, is_finite
from cohortkit.operators.categories import Levels, leading_levels
from cohortkit.operators.distributions import describe, medians
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.missing import non_finite_to_null
from cohortkit.operators.ordering import running_totals
from cohortkit.operators.reshape import melt
from cohortkit.runtime import checkpoint

FillValue = bool | int | float | Decimal | str | None


class ImputerModel(Model):
    """Replaces missing values with the per-column values in ``fills``. A fill value of None sets them to null."""

    def __init__(self, fills: Mapping[str, FillValue]) -> None:
        super().__init__()
        self.fills = dict(fills)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill_exprs = {
            column: expr(
                f"coalesce({sql_name(column)}, {sql_value(self.fills[column], data_type)})"
            )
            for column, data_type in dataset.dtypes
            if self.fills.get(column) is not None
        }
        return non_finite_to_null(dataset, self.fills).withColumns(fill_exprs)


class MedianImputer(Estimator):
    """Computes the lower median of ``columns`` (default: all numeric columns) to within ``rank_error``."""

    def __init__(
        self, columns: Sequence[str] | None = None, rank_error: float = 0.01
    ) -> None:
        super().__init__()
        self.columns = columns
        self.rank_error = rank_error

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        columns = self.columns or get_columns_by_type(dataset, NUMERIC_TYPES)
        column_medians = medians(dataset, describe(dataset, columns), self.rank_error)
        return ImputerModel(
            {**dict.fromkeys(columns), **median_fill_values(dataset, column_medians)}
        )


class ModeImputer(Estimator):
    """Computes the most frequent non-null value of ``columns`` (default: all string and boolean columns)."""

    def __init__(self, columns: Sequence[str] | None = None) -> None:
        super().__init__()
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        columns = self.columns or get_columns_by_type(dataset, CATEGORICAL_TYPES)
        return ImputerModel(
            mode_fill_values(dataset, leading_levels(dataset, columns, limit=1))
        )


def median_fill_values(
    df: DataFrame, column_medians: Mapping[str, float]
) -> dict[str, FillValue]:
    """Convert medians from doubles to their column types, re-reading any that may have lost precision."""
    integral_columns = get_columns_by_type(df, INTEGRAL_TYPES)
    fills = {
        column: int(value) if column in integral_columns else value
        for column, value in column_medians.items()
    }
    exact_value_exprs = [
        F.min(
            when(col(sql_name(column)).cast("double") == value, col(sql_name(column)))
        ).alias(column)
        for column, value in column_medians.items()
        if _may_have_lost_precision(value, df.schema[column].dataType)
    ]
    return (
        {**fills, **df.agg(*exact_value_exprs).first().asDict()}
        if exact_value_exprs
        else fills
    )


def mode_fill_values(
    df: DataFrame, levels: Mapping[str, Levels]
) -> dict[str, FillValue]:
    """Return each column's mode, converted to the column's type."""
    boolean_values = {"false": False, "true": True, None: None}
    return {
        column: (
            boolean_values[stats.mode]
            if isinstance(df.schema[column].dataType, BooleanType)
            else stats.mode
        )
        for column, stats in levels.items()
    }


def with_missing_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize missing values in ``columns`` to null and add their per-row count as ``gaps``."""
    missing_count_sql = " + ".join(
        f"CAST({sql_name(column)} IS NULL AS INT)" for column in columns
    )
    return non_finite_to_null(df, columns).withColumn("gaps", expr(missing_count_sql))


def group_medians(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    max_distinct: float = math.inf,
) -> DataFrame:
    """Return one row per group that has values, with each column's exact lower median as a double.

    Value counts are pre-aggregated before the shuffle, then each group's distinct values are ranked in
    range buckets. Bucketing can be skipped if ``max_distinct``, a guaranteed upper bound on the number
    of distinct values, is small enough.
    """
    counts = (
        melt(df, columns, "double", keep=[group_col])
        .filter(is_finite("value"))
        .groupBy(group_col, "slot", "value", hash_key("value"))
        .agg(count("*").alias("rows"))
        .select(group_col, "slot", "value", "rows")
    )
    ranked = running_totals(
        counts, [group_col, "slot"], ["value"], ["rows"], max_distinct
    )
    median_exprs = [
        f"min(value) FILTER (WHERE slot = {slot}) AS {sql_name(column)}"
        for slot, column in enumerate(columns)
    ]
    return (
        ranked.filter("2 * running_rows >= total_rows")
        .groupBy(group_col)
        .agg(*map(expr, median_exprs))
    )


def impute_by_group(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Impute with the exact group median, falling back to the global median. Null keys form their own group."""
    df = non_finite_to_null(df, columns)
    median_aliases = {column: f"_median{slot}" for slot, column in enumerate(columns)}
    distributions = describe(df, columns)
    max_distinct = max(
        distribution.distinct_at_most for distribution in distributions.values()
    )
    medians_df = checkpoint(
        group_medians(df, group_col, columns, max_distinct).withColumnsRenamed(
            median_aliases
        )
    )
    global_imputer = ImputerModel(median_fill_values(df, medians(df, distributions)))
    dtypes = dict(df.dtypes)
    fill_exprs = {
        c: expr(f"coalesce({sql_name(c)}, CAST({alias} AS {dtypes[c]}))")
        for c, alias in median_aliases.items()
    }
    joined = lookup_join(df, medians_df, group_col, null_matches=True)
    return global_imputer.transform(
        joined.withColumns(fill_exprs).drop(*median_aliases.values())
    )


def _may_have_lost_precision(value: float, data_type: DataType) -> bool:
    if isinstance(data_type, DecimalType):
        return data_type.precision > 15
    return isinstance(data_type, LongType) and abs(value) >= 2**53
