"""Helpers for adding result columns to DataFrames with arbitrary column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from cohortkit.functions.columns import sql_name
from cohortkit.operators.records import latest_per_key


def named(column: Column | str) -> Column:
    return col(sql_name(column)) if isinstance(column, str) else column


def whole_text(column: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(named(column), lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once and flatten its fields into columns, overwriting any with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per value of the struct ``key``, partitioned so a join on it avoids another shuffle."""
    # Persisted structs have all-nullable fields. Match that type, or Spark would cast the join key and shuffle again.
    keyed_df = df.withColumn(key, col(key).cast(df.schema[key].dataType.toNullable()))
    return latest_per_key(keyed_df, [key], version=[key])
