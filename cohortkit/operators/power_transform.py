"""Yeo-Johnson (2000) power transform for making skewed columns more normally distributed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expm1,
    lit,
    log,
    log1p,
    sequence,
    signum,
    when,
)

from cohortkit.functions.columns import sql_name
from cohortkit.functions.values import finite_or_null, hash_key
from cohortkit.operators.distributions import unpivot_usable_values
from cohortkit.operators.reshape import lookup_slot_number
from cohortkit.runtime import cached

MAX_POWER = 5.0
# Each pass evaluates this many powers on either side of the current best, and shrinks the step by the same factor.
_GRID_STEPS = 16
_SEARCH_PASSES = 4


def yeo_johnson(value: Column, power: Column) -> Column:
    """Apply the Yeo-Johnson transform, which preserves sign and order. Negative values use ``2 - power``."""
    exponent = when(value >= 0, power).otherwise(2 - power)
    logarithm = log1p(F.abs(value))
    return signum(value) * when(exponent == 0, logarithm).otherwise(
        expm1(exponent * logarithm) / exponent
    )


class PowerTransformModel(Model):
    """Transforms each column in ``powers`` with its fitted power. Missing and non-finite values become null."""

    def __init__(self, powers: Mapping[str, float]) -> None:
        super().__init__()
        self.powers = dict(powers)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = {
            column: finite_or_null(col(sql_name(column)))
            for column in dataset.columns
            if column in self.powers
        }
        return dataset.withColumns(
            {c: yeo_johnson(value, lit(self.powers[c])) for c, value in values.items()}
        )


class PowerTransformEstimator(Estimator):
    """Fits the maximum-likelihood power in [-5, 5] for each of ``columns``, to within 0.0001.

    The table is scanned once to compute value counts. The likelihood is unimodal, so a grid search over
    those counts converges in a few passes. A column with fewer than two distinct values gets 1, the identity.
    """

    def __init__(self, columns: Sequence[str]) -> None:
        super().__init__()
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> PowerTransformModel:
        values = unpivot_usable_values(dataset, self.columns)
        best_powers, step = {}, MAX_POWER
        with cached(
            values.groupBy("slot", "value", hash_key("value")).agg(
                F.sum("rows").alias("rows")
            )
        ) as counts:
            for _ in range(_SEARCH_PASSES):
                step /= _GRID_STEPS
                best_powers = _find_max_likelihood_powers(
                    counts,
                    [best_powers.get(slot, 0.0) for slot in range(len(self.columns))],
                    step,
                )
        return PowerTransformModel(
            {
                column: best_powers.get(slot, 1.0)
                for slot, column in enumerate(self.columns)
            }
        )


def _find_max_likelihood_powers(
    counts: DataFrame, centres: Sequence[float], step: float
) -> dict[int, float]:
    """Return the maximum-likelihood power for each non-constant slot, searching a grid around its centre."""

    def weighted_mean(column: Column) -> Column:
        return F.sum(column * col("rows")) / F.sum("rows")

    value, power = col("value"), col("power")
    candidates = counts.withColumn(
        "offset", explode(sequence(lit(-_GRID_STEPS), lit(_GRID_STEPS)))
    )
    candidates = candidates.withColumn(
        "power", lookup_slot_number(centres) + step * col("offset")
    ).filter(F.abs(power) <= MAX_POWER)
    candidates = candidates.withColumn("result", yeo_johnson(value, power))
    transformed = col("result")
    variance = (
        weighted_mean(transformed * transformed) - weighted_mean(transformed) ** 2
    )
    log_likelihood = (power - 1) * weighted_mean(
        signum(value) * log1p(F.abs(value))
    ) - log(variance) / 2
    grid = candidates.groupBy("slot", "power").agg(
        when(F.min(value) < F.max(value), log_likelihood).alias("likelihood")
    )
    return {
        row.slot: row.power
        for row in sorted(grid.dropna().collect(), key=lambda row: row.likelihood)
    }
