"""Ordinal encoding by frequency: 0 for the most frequent category, 1 for the next, and so on.

Spark's ``StringIndexer`` produces the same codes, but holds every level in one process. Here only a
column's most frequent levels are collected and inlined in the query plan, which fully covers most
columns. High-cardinality columns are encoded by joining to a lookup table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cohortkit.functions.columns import (
    CATEGORICAL_TYPES,
    get_columns_by_type,
    sql_name,
    sql_string_array,
    sql_value,
)
from cohortkit.operators.categories import (
    Levels,
    frequency_order,
    leading_levels,
    level_counts,
)
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.ordering import number_rows_by_group
from cohortkit.runtime import create_small_dataframe, staged

DICTIONARY_SCHEMA = "column_name string, category string, code double"
_MAX_COMPARED_LEVELS = 8


class CategoryCodes(Model):
    """Encodes categories as double-valued codes, preserving nulls.

    ``leading`` lists each column's most frequent levels in code order, and ``sizes`` gives its
    cardinality. ``long_dictionaries`` is the full lookup table for any columns with additional levels.
    A value not seen during fitting is encoded as the column's cardinality, or raises if ``strict``.
    """

    def __init__(
        self,
        leading: Mapping[str, Sequence[str]],
        sizes: Mapping[str, int],
        long_dictionaries: DataFrame | None = None,
        strict: bool = False,
    ) -> None:
        super().__init__()
        self.leading = {column: list(levels) for column, levels in leading.items()}
        self.sizes = dict(sizes)
        self.long_dictionaries = long_dictionaries
        self.strict = strict

    @classmethod
    def from_levels(
        cls, df: DataFrame, levels: Mapping[str, Levels], strict: bool = False
    ) -> CategoryCodes:
        """Build the model from precomputed levels, rescanning only columns whose levels are incomplete."""
        top_levels = {
            column: list(column_levels.counts)
            for column, column_levels in levels.items()
        }
        cardinalities = {column: len(values) for column, values in top_levels.items()}
        incomplete_columns = [
            column
            for column, column_levels in levels.items()
            if not column_levels.complete
        ]
        if not incomplete_columns:
            return cls(top_levels, cardinalities, strict=strict)
        counts_df = level_counts(df, incomplete_columns).filter("category IS NOT NULL")
        ranked_df = number_rows_by_group(counts_df, ["column_name"], frequency_order())
        lookup_df = staged(
            ranked_df.selectExpr(
                "column_name", "category", "CAST(place - 1 AS DOUBLE) AS code"
            )
        )
        cardinalities.update(lookup_df.groupBy("column_name").count().collect())
        return cls(top_levels, cardinalities, lookup_df, strict)

    @classmethod
    def gathered(
        cls, sources: Mapping[str, tuple[CategoryCodes, str]]
    ) -> CategoryCodes:
        """Combine existing encodings into one model. ``sources`` maps each new column name to ``(model, column)``."""
        lookup_dfs = [
            model._long_dictionary(column).withColumn("column_name", lit(name))
            for name, (model, column) in sources.items()
            if model.is_long(column)
        ]
        return cls(
            {name: model.leading[column] for name, (model, column) in sources.items()},
            {name: model.sizes[column] for name, (model, column) in sources.items()},
            reduce(DataFrame.unionByName, lookup_dfs) if lookup_dfs else None,
        )

    def dictionary(self, spark: SparkSession) -> DataFrame:
        """Return the full lookup table for all columns: ``column_name``, ``category`` and ``code``."""
        inline_levels = {
            column: levels
            for column, levels in self.leading.items()
            if not self.is_long(column)
        }
        rows = [
            (column, level, float(code))
            for column, levels in inline_levels.items()
            for code, level in enumerate(levels)
        ]
        lookup_df = create_small_dataframe(spark, rows, DICTIONARY_SCHEMA)
        return (
            lookup_df
            if self.long_dictionaries is None
            else lookup_df.unionByName(self.long_dictionaries)
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Convert codes back to category strings. The code for unseen values decodes to null."""
        decoded_df = encoded_df
        for column in (
            column for column in encoded_df.columns if column in self.leading
        ):
            decoded_df = self.with_value(
                decoded_df, column, into=column, probe=encoded_df
            )
        return decoded_df

    def with_value(
        self,
        encoded_df: DataFrame,
        column: str,
        into: str,
        probe: DataFrame | None = None,
    ) -> DataFrame:
        """Decode ``column`` to the output column ``into``, using ``probe`` to detect skewed join keys."""
        name = sql_name(column)
        if not self.is_long(column):
            return encoded_df.withColumn(
                into,
                expr(
                    f"get({sql_string_array(self.leading[column])}, CAST({name} AS INT))"
                ),
            )
        lookup_df = self._long_dictionary(column).selectExpr(
            f"code AS {name}", "category AS _category"
        )
        return (
            lookup_join(encoded_df, lookup_df, column, probe=probe)
            .withColumn(into, col("_category"))
            .drop("_category")
        )

    def levels(self, column: str) -> list[str]:
        """Collect all of a column's levels to the driver in code order. Check its cardinality in ``sizes`` first."""
        if not self.is_long(column):
            return self.leading[column]
        return [
            level
            for _, level in sorted(
                self._long_dictionary(column).select("code", "category").collect()
            )
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined_df = dataset
        code_exprs = {}
        temp_columns = []
        for column, data_type in dataset.dtypes:
            if column not in self.leading:
                continue
            name, levels = sql_name(column), self.leading[column]
            string_expr = f"CAST({name} AS STRING)"
            # The top few levels cover most rows, and direct comparison is the fastest way to match them.
            conditions = [
                f"{name} = {sql_value(level, data_type)}"
                for level in levels[:_MAX_COMPARED_LEVELS]
            ]
            fallback = self._unseen_code(column)
            if self.is_long(column):
                join_key = f"_value{len(code_exprs)}"
                code_column = f"_code{len(code_exprs)}"
                # Null out the join key for those top levels so they cannot skew the join.
                key_expr = expr(
                    f"IF({' OR '.join(conditions)}, NULL, {string_expr}) AS {join_key}"
                )
                lookup_df = self._long_dictionary(column).selectExpr(
                    f"category AS {join_key}", f"code AS {code_column}"
                )
                joined_df = lookup_join(
                    joined_df.select("*", key_expr),
                    lookup_df,
                    join_key,
                    probe=dataset.select(key_expr),
                )
                temp_columns += [join_key, code_column]
                fallback = f"coalesce({code_column}, {fallback})"
            elif len(levels) > _MAX_COMPARED_LEVELS:
                fallback = f"coalesce(nullif(array_position({sql_string_array(levels)}, {string_expr}), 0) - 1D, {fallback})"
            when_clauses = " ".join(
                f"WHEN {condition} THEN {code}D"
                for code, condition in enumerate(conditions)
            )
            code_exprs[column] = expr(
                f"CASE WHEN {name} IS NULL THEN CAST(NULL AS DOUBLE) {when_clauses} ELSE {fallback} END"
            )
        return joined_df.withColumns(code_exprs).drop(*temp_columns)

    def _unseen_code(self, column: str) -> str:
        if self.strict:
            return f"raise_error({sql_value(f'Unseen value in {column}: ')} || CAST({sql_name(column)} AS STRING))"
        return f"{self.sizes[column]}D"

    def is_long(self, column: str) -> bool:
        return self.sizes[column] > len(self.leading[column])

    def _long_dictionary(self, column: str) -> DataFrame:
        return self.long_dictionaries.filter(f"column_name = {sql_value(column)}")


class CategoryIndexer(Estimator):
    """Fits frequency-ordered codes for ``columns``, defaulting to all string and boolean columns."""

    def __init__(
        self, columns: Sequence[str] | None = None, strict: bool = False
    ) -> None:
        super().__init__()
        self.columns, self.strict = columns, strict

    def _fit(self, dataset: DataFrame) -> CategoryCodes:
        columns = self.columns or get_columns_by_type(dataset, CATEGORICAL_TYPES)
        return CategoryCodes.from_levels(
            dataset, leading_levels(dataset, columns), self.strict
        )
