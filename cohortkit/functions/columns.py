"""Helpers for selecting columns by type and building SQL identifiers and literals.

Operators that process every column of a wide table build one SQL expression per column. This takes
a single JVM call, whereas a chain of ``Column`` methods takes dozens.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

NUMERIC_TYPES = (NumericType,)
INTEGRAL_TYPES = (IntegralType,)
FLOATING_TYPES = (FloatType, DoubleType)
CATEGORICAL_TYPES = (StringType, BooleanType)


def get_columns_by_type(
    df: DataFrame, data_types: tuple[type, ...], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns matching ``data_types`` (e.g. ``NUMERIC_TYPES``), in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_types) and field.name not in exclude
    ]


def infer_column_roles(
    df: DataFrame, identifiers: Collection[str] = ()
) -> dict[str, str]:
    """Map each column to its role in cleaning and encoding: "identifier", "measure", "category" or "other"."""
    return {
        **{
            column: "identifier" if column in identifiers else "other"
            for column in df.columns
        },
        **dict.fromkeys(
            get_columns_by_type(df, NUMERIC_TYPES, exclude=identifiers), "measure"
        ),
        **dict.fromkeys(
            get_columns_by_type(df, CATEGORICAL_TYPES, exclude=identifiers), "category"
        ),
    }


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({sql_name(field.name) if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS {sql_name(field.name)}"
            for field in StructType.fromDDL(schema)
        ]
    )


def sql_name(name: str) -> str:
    """Quote a column name so it can contain spaces, dots or any other character."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Format a double as a SQL expression with no loss of precision."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def sql_double_array(values: Iterable[float]) -> str:
    return f"CAST(array({', '.join(map(sql_double, values))}) AS ARRAY<DOUBLE>)"


def sql_is_finite(expression: str) -> str:
    """Build a predicate that is false for NaN or +/-infinity and null for null. Spark orders NaN above infinity."""
    return f"(abs({expression}) < CAST('inf' AS DOUBLE))"


def sql_value(value: object, data_type: str = "string") -> str:
    """Build a SQL literal of the given type. The value is hex-encoded to prevent SQL injection."""
    return f"CAST(CAST(X'{str(value).encode().hex()}' AS STRING) AS {data_type})"


def sql_string_array(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(sql_value, values))}) AS ARRAY<STRING>)"
