"""Standardise numeric columns to mean 0 and sample standard deviation 1."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortkit.functions.columns import (
    NUMERIC_TYPES,
    get_columns_by_type,
    sql_double,
    sql_name,
)
from cohortkit.operators.missing import non_finite_to_null
from cohortkit.operators.moments import Moments, moments


class ScalingStats(NamedTuple):
    """A column's mean and standard deviation. Both are None if the column had no values at fit time."""

    mean: float | None
    deviation: float | None

    @classmethod
    def of(cls, stats: Moments | None) -> ScalingStats:
        return cls(stats.mean, stats.deviation) if stats else cls(None, None)


class ZScoreScalerModel(Model):
    """Replaces each column in ``scales`` with its z-score, or 0 if its variance is 0. Missing values become null."""

    def __init__(self, scales: Mapping[str, ScalingStats]) -> None:
        super().__init__()
        self.scales = dict(scales)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        z_scores = {
            column: expr(self._score(column))
            for column in dataset.columns
            if column in self.scales
        }
        return non_finite_to_null(dataset, self.scales).withColumns(z_scores)

    def _score(self, column: str) -> str:
        mean, stddev = self.scales[column]
        if not stddev:
            return f"IF({sql_name(column)} IS NULL, NULL, 0D)"
        return f"(CAST({sql_name(column)} AS DOUBLE) - {sql_double(mean)}) / {sql_double(stddev)}"


class ZScoreScaler(Estimator):
    """Computes the mean and standard deviation of ``columns`` (default: all numeric columns) in a single scan."""

    def __init__(self, columns: Sequence[str] | None = None) -> None:
        super().__init__()
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> ZScoreScalerModel:
        columns = self.columns or get_columns_by_type(dataset, NUMERIC_TYPES)
        stats = moments(dataset, columns)
        return ZScoreScalerModel(
            {column: ScalingStats.of(stats.get(column)) for column in columns}
        )
