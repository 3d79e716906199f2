"""Summary statistics for any number of numeric columns, computed in a single aggregation.

A value is *usable* if it is not null, NaN or infinite. Values are cast to double.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortkit.functions.values import finite_or_null
from cohortkit.operators.reshape import melt, lookup_slot_string, fill_missing_slots


class Moments(NamedTuple):
    """Count, minimum, maximum, mean and sample standard deviation of a column's usable values.

    The standard deviation is exactly 0 for a constant column or a single value.
    """

    usable: int
    minimum: float
    maximum: float
    mean: float
    deviation: float

    @property
    def varies(self) -> bool:
        return self.minimum < self.maximum


def moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute each column's moments in a single scan, omitting columns with no usable values."""
    summary = (
        _summary_by_slot(df, columns).filter("usable > 0").fillna(0.0, ["deviation"])
    )
    return {
        columns[slot]: Moments(*values)
        for slot, *values in summary.select("slot", *Moments._fields).collect()
    }


def summarize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of summary statistics per column, with the column name in ``measure``.

    The statistics are ``usable``, ``unusable``, ``minimum``, ``maximum``, ``mean``, ``deviation`` and ``skew``.
    A statistic is null if there are too few values, or too few distinct values, to define it.
    """
    summary = fill_missing_slots(
        _summary_by_slot(df, columns), len(columns), zero=["usable", "unusable"]
    )
    return summary.select(lookup_slot_string(columns).alias("measure"), "*").drop(
        "slot"
    )


def _summary_by_slot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    agg_exprs = [
        "count(value) AS usable",
        "count(*) - count(value) AS unusable",
        "min(value) AS minimum",
        "max(value) AS maximum",
        "IF(min(value) = max(value), min(value), avg(value)) AS mean",
        "IF(min(value) = max(value) AND count(value) > 1, 0D, stddev_samp(value)) AS deviation",
        "IF(min(value) < max(value), skewness(value), NULL) AS skew",
    ]
    long_df = melt(df, columns, "double").withColumn("value", finite_or_null("value"))
    return long_df.groupBy("slot").agg(*map(expr, agg_exprs))
