"""Distributions and exact quantiles of numeric columns, without sorting or shuffling their values.

A single scan aggregates each column into narrow buckets. Cumulative counts locate the bucket that
contains a target rank. If it has one distinct value, as it does for integers up to 4096, that value
is the quantile. Otherwise only that bucket is split into finer cells and recounted until one value
remains. Only bucket aggregates leave the tasks, and their number is bounded regardless of table size.

A value is *usable* if it is not null, NaN or infinite. Values are compared as doubles.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cohortkit.functions.columns import (
    INTEGRAL_TYPES,
    get_columns_by_type,
    sql_double,
    sql_double_array,
)
from cohortkit.functions.values import is_finite
from cohortkit.operators.moments import Moments
from cohortkit.operators.reshape import melt
from cohortkit.operators.subsets import PART, Subsets
from cohortkit.runtime import cached, create_small_dataframe

# Values are bucketed by this many significant bits. Magnitudes outside the two limits are clamped to
# the boundary buckets, capping each column at about 200,000 buckets; a few hundred is typical.
FRACTION_BITS, WHOLE_NUMBER_BITS = 10, 12
SMALLEST, LARGEST = 2.0**-40, 2.0**60
CELLS_PER_BUCKET = 4096


class Bucket(NamedTuple):
    """Summary statistics for a value range: minimum, maximum, row count, mean and variance."""

    low: float
    high: float
    rows: int
    mean: float
    variance: float

    @property
    def is_mixed(self) -> bool:
        return self.low < self.high


@dataclass(frozen=True)
class Distribution:
    """A numeric column's row and null counts, with its usable values summarized in ascending buckets."""

    rows: int
    nulls: int
    buckets: tuple[Bucket, ...]

    @classmethod
    def of(cls, all_buckets: Sequence[Bucket]) -> Distribution:
        """Build a distribution from all of a column's buckets, including those for null, NaN and infinities."""
        return cls(
            rows=sum(bucket.rows for bucket in all_buckets),
            nulls=sum(bucket.rows for bucket in all_buckets if bucket.low is None),
            buckets=tuple(
                sorted(
                    b for b in all_buckets if b.low is not None and math.isfinite(b.low)
                )
            ),
        )

    @cached_property
    def _last_ranks(self) -> list[int]:
        return list(accumulate(bucket.rows for bucket in self.buckets))

    @property
    def usable(self) -> int:
        return self._last_ranks[-1] if self.buckets else 0

    @property
    def gaps(self) -> int:
        return self.rows - self.usable

    @cached_property
    def moments(self) -> Moments | None:
        """The moments of the usable values, or None if there are none."""
        if not self.buckets:
            return None
        low = self.buckets[0].low
        high = self.buckets[-1].high
        if low == high:
            return Moments(self.usable, low, high, low, 0.0)
        mean = _merge_buckets(self.buckets).mean
        return Moments(
            self.usable,
            low,
            high,
            mean,
            math.sqrt(_sum_squared_deviations(self.buckets, mean) / (self.usable - 1)),
        )

    @property
    def distinct_at_most(self) -> int:
        """An upper bound on the number of distinct usable values."""
        return sum(bucket.rows if bucket.is_mixed else 1 for bucket in self.buckets)

    def bucket_at(self, probability: float) -> Bucket:
        """Return the bucket containing the lower quantile at ``probability``."""
        return self.buckets[
            bisect_left(self._last_ranks, math.ceil(self.usable * probability))
        ]

    def too_wide(
        self, probabilities: Sequence[float], rank_error: float
    ) -> list[Bucket]:
        """Return the quantile buckets with multiple distinct values and more rows than ``rank_error`` allows."""
        quantile_buckets = {self.bucket_at(p) for p in probabilities if self.buckets}
        max_rows = rank_error * self.usable
        return sorted(
            bucket
            for bucket in quantile_buckets
            if bucket.is_mixed and bucket.rows > max_rows
        )

    def with_cells(
        self, coarse_buckets: Sequence[Bucket], cells: Sequence[Bucket]
    ) -> Distribution:
        """Return a copy with ``coarse_buckets`` replaced by the finer ``cells``."""
        unchanged_buckets = [
            bucket for bucket in self.buckets if bucket not in coarse_buckets
        ]
        return replace(self, buckets=tuple(sorted([*unchanged_buckets, *cells])))

    def filled(self, value: float) -> Distribution:
        """Return the distribution after imputing all unusable values with ``value``, which must occur in the data."""
        (target_bucket,) = (
            bucket for bucket in self.buckets if bucket.low <= value <= bucket.high
        )
        imputed_bucket = Bucket(
            low=value, high=value, rows=self.gaps, mean=value, variance=0.0
        )
        return replace(
            self.with_cells(
                [target_bucket], [_merge_buckets([target_bucket, imputed_bucket])]
            ),
            nulls=0,
        )


def describe(df: DataFrame, columns: Sequence[str]) -> dict[str, Distribution]:
    """Compute the distribution of each column in a single scan."""
    if not columns:
        return {}
    buckets_by_slot = _count_buckets(
        melt(df, columns, "double"), _bucket_key(df, columns)
    )
    return {
        column: Distribution.of(buckets_by_slot[slot])
        for slot, column in enumerate(columns)
    }


def describe_subsets(
    df: DataFrame, columns: Sequence[str], subsets: Subsets
) -> list[dict[str, Distribution]]:
    """Compute per-subset distributions, refined to give exact medians. Each scan is shared by all subsets."""

    def expand_to_subsets(parts_df: DataFrame) -> DataFrame:
        return subsets.hand_out(parts_df).withColumn(
            "slot", expr(f"subset * {len(columns)} + slot")
        )

    values_df = melt(df, columns, "double", keep=[PART])
    stats_df = _bucket_statistics(
        values_df, [PART, "slot", expr(_bucket_key(df, columns)).alias("key")]
    )
    mean = "sum(rows * mean) / sum(rows)"
    merge_exprs = [
        "min(low) AS low",
        "max(high) AS high",
        "sum(rows) AS rows",
        f"IF(min(low) = max(high), min(low), {mean}) AS mean",
        f"IF(min(low) = max(high), 0D, sum(rows * (variance + mean * mean)) / sum(rows) - pow({mean}, 2)) AS variance",
    ]
    buckets_by_slot = _collect_buckets(
        expand_to_subsets(stats_df).groupBy("slot", "key").agg(*map(expr, merge_exprs))
    )
    distributions = [
        Distribution.of(buckets_by_slot[slot])
        for slot in range(subsets.count * len(columns))
    ]
    if any(distribution.too_wide([0.5], 0.0) for distribution in distributions):
        distributions = _refine_buckets(
            expand_to_subsets(values_df).select("slot", "value"),
            distributions,
            [0.5],
            0.0,
        )
    return [
        dict(zip(columns, distributions[subset * len(columns) :]))
        for subset in range(subsets.count)
    ]


def quantiles(
    df: DataFrame,
    distributions: Mapping[str, Distribution],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, list[float]]:
    """Return each column's observed value at rank ``ceil(p * n)`` for every ``p`` in ``probabilities``.

    Columns with no usable values are omitted. A result may be up to ``rank_error * n`` ranks too low.
    A tolerance of 1% almost always avoids a second scan. Results are independent of partitioning at
    any tolerance.
    """
    refined = {
        column: dist
        for column, dist in refine_distributions(
            df, distributions, probabilities, rank_error
        ).items()
        if dist.usable
    }
    return {
        column: [distribution.bucket_at(p).low for p in probabilities]
        for column, distribution in refined.items()
    }


def refine_distributions(
    df: DataFrame,
    distributions: Mapping[str, Distribution],
    probabilities: Sequence[float],
    rank_error: float,
) -> dict[str, Distribution]:
    """Refine each distribution's buckets until the requested quantiles are accurate to within ``rank_error``."""
    result = dict(distributions)
    if columns_to_refine := [
        column
        for column in result
        if result[column].too_wide(probabilities, rank_error)
    ]:
        refined = _refine_buckets(
            melt(df, columns_to_refine, "double"),
            [result[column] for column in columns_to_refine],
            probabilities,
            rank_error,
        )
        result.update(zip(columns_to_refine, refined))
    return result


def medians(
    df: DataFrame, distributions: Mapping[str, Distribution], rank_error: float = 0.0
) -> dict[str, float]:
    """Return the lower median (e.g. 2 for 1, 2, 3, 4) of each column in ``distributions`` with usable values."""
    return {
        column: values[0]
        for column, values in quantiles(df, distributions, [0.5], rank_error).items()
    }


def unpivot_usable_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot usable values into ``slot`` and ``value``, each with a ``rows`` count of 1."""
    return (
        melt(df, columns, "double")
        .filter(is_finite("value"))
        .selectExpr("*", "1L AS rows")
    )


def get_value_counts(
    df: DataFrame, distributions: Mapping[str, Distribution]
) -> DataFrame:
    """Like ``unpivot_usable_values``, but reuse the bucket counts to skip the scan if all buckets are single-valued."""
    buckets = [
        (slot, bucket)
        for slot, dist in enumerate(distributions.values())
        for bucket in dist.buckets
    ]
    if any(bucket.is_mixed for _, bucket in buckets):
        return unpivot_usable_values(df, list(distributions))
    counts = [(slot, bucket.low, bucket.rows) for slot, bucket in buckets]
    return create_small_dataframe(
        df.sparkSession, counts, "slot int, value double, rows bigint"
    )


def sql_bucket(value: str, split_factor: str) -> str:
    """Build a SQL bucket key by rounding a double to its leading bits with order-preserving Veltkamp splitting.

    ``split_factor`` is 2 ** (53 - bits) + 1. Null, NaN and each infinity get separate keys. The rounded
    value is hashed for faster grouping; the hash is collision-free on doubles.
    """
    scaled = f"{value} * {split_factor}"
    return f"""xxhash64(
        CASE WHEN abs({value}) < {sql_double(SMALLEST)} THEN 0D
             WHEN abs({value}) < {sql_double(LARGEST)} THEN {scaled} - ({scaled} - {value})
             WHEN abs({value}) < {sql_double(math.inf)} THEN sign({value}) * {sql_double(LARGEST)}
             ELSE {value} END)"""


def _bucket_key(df: DataFrame, columns: Sequence[str]) -> str:
    integer_columns = get_columns_by_type(df, INTEGRAL_TYPES)
    bits_by_slot = [
        WHOLE_NUMBER_BITS if column in integer_columns else FRACTION_BITS
        for column in columns
    ]
    return sql_bucket(
        "value",
        f"{sql_double_array(2.0 ** (53 - bits) + 1 for bits in bits_by_slot)}[slot]",
    )


def _refine_buckets(
    values_df: DataFrame,
    distributions: list[Distribution],
    probabilities: Sequence[float],
    rank_error: float,
) -> list[Distribution]:
    """Split coarse quantile buckets into finer cells until all satisfy ``rank_error``."""
    coarse_buckets = [
        distribution.too_wide(probabilities, rank_error)
        for distribution in distributions
    ]
    candidates_df = _assign_cells(values_df, coarse_buckets).drop("cell")
    expect_single_pass = all(
        bucket.rows < CELLS_PER_BUCKET / 32
        for buckets in coarse_buckets
        for bucket in buckets
    )
    with (
        nullcontext(values_df) if expect_single_pass else cached(candidates_df)
    ) as source_df:
        while any(coarse_buckets):
            cells = _count_buckets(_assign_cells(source_df, coarse_buckets), "cell")
            distributions = [
                distribution.with_cells(coarse_buckets[slot], cells[slot])
                for slot, distribution in enumerate(distributions)
            ]
            coarse_buckets = [
                distribution.too_wide(probabilities, rank_error)
                for distribution in distributions
            ]
    return distributions


def _assign_cells(
    values_df: DataFrame, buckets_by_slot: Sequence[Sequence[Bucket]]
) -> DataFrame:
    """Filter to values within the given buckets for their slot and add an equal-width ``cell`` index."""
    empty_bucket = Bucket(low=1.0, high=0.0, rows=0, mean=0.0, variance=0.0)
    when_clauses = []
    for index, buckets in enumerate(
        zip_longest(*buckets_by_slot, fillvalue=empty_bucket)
    ):
        low = f"{sql_double_array(bucket.low for bucket in buckets)}[slot]"
        high = f"{sql_double_array(bucket.high for bucket in buckets)}[slot]"
        cell = f"floor((value - {low}) / ({high} - {low}) * {CELLS_PER_BUCKET})"
        when_clauses.append(
            f"WHEN value >= {low} AND value <= {high} THEN {index * (CELLS_PER_BUCKET + 1)} + {cell}"
        )
    return values_df.selectExpr(
        "*", f"CASE {' '.join(when_clauses)} END AS cell"
    ).filter("cell IS NOT NULL")


def _count_buckets(values_df: DataFrame, key: str) -> dict[int, list[Bucket]]:
    return _collect_buckets(_bucket_statistics(values_df, ["slot", expr(key)]))


def _bucket_statistics(values_df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    agg_exprs = [
        "min(value) AS low",
        "max(value) AS high",
        "count(*) AS rows",
        "IF(min(value) = max(value), min(value), avg(value)) AS mean",
        "IF(min(value) = max(value), 0D, var_pop(value)) AS variance",
    ]
    return values_df.groupBy(*by).agg(*map(expr, agg_exprs))


def _collect_buckets(stats_df: DataFrame) -> dict[int, list[Bucket]]:
    table = stats_df.toArrow().to_pydict()
    buckets_by_slot = defaultdict(list)
    for slot, *fields in zip(
        table["slot"], *[table[field] for field in Bucket._fields]
    ):
        buckets_by_slot[slot].append(Bucket(*fields))
    return buckets_by_slot


def _merge_buckets(buckets: Sequence[Bucket]) -> Bucket:
    low = min(bucket.low for bucket in buckets)
    high = max(bucket.high for bucket in buckets)
    row_count = sum(bucket.rows for bucket in buckets)
    mean = (
        low
        if low == high
        else math.fsum(bucket.rows * bucket.mean for bucket in buckets) / row_count
    )
    return Bucket(
        low, high, row_count, mean, _sum_squared_deviations(buckets, mean) / row_count
    )


def _sum_squared_deviations(buckets: Sequence[Bucket], mean: float) -> float:
    """Return the sum of squared deviations of all values from ``mean``."""
    return math.fsum(
        bucket.rows * (bucket.variance + (bucket.mean - mean) ** 2)
        for bucket in buckets
    )
