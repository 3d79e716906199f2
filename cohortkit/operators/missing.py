"""Missing value profiling and sparse column removal."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from cohortkit.functions.columns import (
    FLOATING_TYPES,
    get_columns_by_type,
    sql_double,
    sql_is_finite,
    sql_name,
)
from cohortkit.functions.values import percent
from cohortkit.operators.reshape import lookup_slot_string

MAX_NULL_PERCENT = 50


def sentinel_to_null(
    df: DataFrame, columns: Collection[str], sentinel: float = 0
) -> DataFrame:
    """Replace a sentinel meaning "not measured" with null in ``columns``, ignoring any absent from ``df``."""
    existing_columns = [column for column in df.columns if column in columns]
    return df.withColumns(
        {
            c: expr(f"nullif({sql_name(c)}, {sql_double(sentinel)})")
            for c in existing_columns
        }
    )


def non_finite_to_null(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace NaN and infinite values with null in the floating-point columns among ``columns``."""
    names = {
        column: sql_name(column)
        for column in get_columns_by_type(df, FLOATING_TYPES)
        if column in columns
    }
    return df.withColumns(
        {
            c: expr(f"IF({sql_is_finite(name)}, {name}, NULL)")
            for c, name in names.items()
        }
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return a single row with each column's null count. NaN is not counted as null."""
    return df.selectExpr(
        *[
            f"{_sql_null_count(column)} AS {sql_name(column)}"
            for column in columns or df.columns
        ]
    )


def null_percentages(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return a single row with each column's null percentage. The percentages are null if ``df`` is empty."""
    rows = count("*")
    return df.agg(
        *[
            percent(expr(_sql_null_count(column)), rows).alias(column)
            for column in columns or df.columns
        ]
    )


def missing_profile(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[Column | str] = (),
    max_null_percent: float = MAX_NULL_PERCENT,
) -> DataFrame:
    """Return ``rows``, ``missing_count``, ``missing_percent`` and ``too_sparse`` per group and ``column_name``.

    All columns are counted in a single aggregation, so streaming input is supported. A column exactly
    at ``max_null_percent`` is not flagged as too sparse.
    """
    nulls = expr(f"array({', '.join(map(_sql_null_count, columns))})")
    counts_df = df.groupBy(*by).agg(count("*").alias("rows"), nulls.alias("nulls"))
    return counts_df.selectExpr(
        "*", "posexplode(nulls) AS (slot, missing_count)"
    ).select(
        *counts_df.columns[: len(by)],
        lookup_slot_string(columns).alias("column_name"),
        "rows",
        "missing_count",
        percent("missing_count", "rows").alias("missing_percent"),
        is_too_sparse(col("missing_count"), col("rows"), max_null_percent).alias(
            "too_sparse"
        ),
    )


def is_too_sparse(
    nulls: Column | int, rows: Column | int, max_null_percent: float
) -> Column | bool:
    return nulls * 100 > rows * max_null_percent


class SparseColumnDropper(Estimator):
    """Identifies the columns whose null percentage exceeds ``max_null_percent``."""

    def __init__(self, max_null_percent: float = MAX_NULL_PERCENT) -> None:
        super().__init__()
        self.max_null_percent = max_null_percent

    def _fit(self, dataset: DataFrame) -> ColumnDropModel:
        rows, *counts = dataset.selectExpr(
            "count(*)", *map(_sql_null_count, dataset.columns)
        ).first()
        nulls = dict(zip(dataset.columns, counts))
        return ColumnDropModel(
            [c for c in nulls if is_too_sparse(nulls[c], rows, self.max_null_percent)],
            rows,
            nulls,
        )


class ColumnDropModel(Model):
    """Removes the ``dropped`` columns. ``rows`` and ``nulls`` hold the row and null counts seen during fitting."""

    def __init__(
        self, dropped: Sequence[str], rows: int, nulls: dict[str, int]
    ) -> None:
        super().__init__()
        self.dropped = list(dropped)
        self.rows = rows
        self.nulls = nulls

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.dropped)


def _sql_null_count(column: str) -> str:
    return f"count_if({sql_name(column)} IS NULL)"
