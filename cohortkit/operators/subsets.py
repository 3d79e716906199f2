"""Overlapping subsets of one table, such as the training rows of each fold or month.

Rows are divided into a few disjoint *parts*, and each subset is a union of parts. Aggregates are computed
once per part and then summed per subset, so the number of scans is independent of the number of subsets.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

PART = "_part"


class Subsets(NamedTuple):
    """``count`` subsets, indexed from 0.

    ``members`` is a SQL expression that maps the integer ``PART`` column to the array of subsets containing that part.
    """

    count: int
    members: str

    @classmethod
    def leaving_one_out(cls, num_parts: int) -> Subsets:
        """Create leave-one-out subsets, where subset k contains every part except k."""
        return cls(num_parts, f"array_remove(sequence(0, {num_parts - 1}), {PART})")

    def rows_of(self, df: DataFrame, subset: int) -> DataFrame:
        return df.filter(f"array_contains({self.members}, {subset})")

    def hand_out(self, per_part_df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``subset`` that contains its part."""
        return per_part_df.selectExpr("*", f"explode({self.members}) AS subset")
