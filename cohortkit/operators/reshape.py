"""Long form, which lets one aggregation serve any number of columns.

A melted table names each column by its ``slot``, its position in the list of melted columns. A
small integer is cheaper to hash and shuffle than a name, which is looked up after aggregating.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from cohortkit.functions.columns import sql_double_array, sql_name, sql_string_array


def melt(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """One row of ``keep``, ``slot`` and ``value`` for each row and column. Nulls stay."""
    values = ", ".join(f"CAST({sql_name(column)} AS {data_type})" for column in columns)
    return df.select(
        *keep,
        expr(
            f"posexplode(CAST(array({values}) AS ARRAY<{data_type}>)) AS (slot, value)"
        ),
    )


def lookup_slot_string(texts: Iterable[str]) -> Column:
    """The entry of ``texts``, such as the column names, that belongs to the row's slot."""
    return expr(f"{sql_string_array(texts)}[slot]")


def lookup_slot_number(numbers: Iterable[float]) -> Column:
    """The entry of ``numbers``, such as the column means, that belongs to the row's slot."""
    return expr(f"{sql_double_array(numbers)}[slot]")


def create_slot_table(df: DataFrame, count: int) -> DataFrame:
    """A table of the slots 0 to ``count - 1``, in the session of ``df``."""
    return df.sparkSession.range(0, count, 1, 1).selectExpr("CAST(id AS INT) AS slot")


def fill_missing_slots(
    per_slot: DataFrame, count: int, zero: Sequence[str]
) -> DataFrame:
    """Complete a result of at most one row per slot. Added rows hold 0 in ``zero`` and null elsewhere."""
    return (
        create_slot_table(per_slot, count)
        .join(broadcast(per_slot), "slot", "left")
        .fillna(0, list(zero))
    )
