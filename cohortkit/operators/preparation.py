"""End-to-end table preprocessing, fitted with a single scan of each column.

The steps are, in order: replace sentinels with null, drop sparse columns, impute missing values,
encode categories and standardise numeric columns. A ``Pipeline`` of the separate estimators gives
the same result with one scan per step. Here the later steps are derived from the initial profile: mode
imputation changes no category code, and the moments after imputation can be computed analytically.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from cohortkit.functions.columns import (
    CATEGORICAL_TYPES,
    NUMERIC_TYPES,
    get_columns_by_type,
    sql_name,
)
from cohortkit.operators.categories import (
    Levels,
    leading_levels,
    leading_levels_by_subset,
)
from cohortkit.operators.distributions import (
    Distribution,
    describe,
    describe_subsets,
    medians,
)
from cohortkit.operators.encoding import DICTIONARY_SCHEMA, CategoryCodes
from cohortkit.operators.imputation import (
    ImputerModel,
    median_fill_values,
    mode_fill_values,
)
from cohortkit.operators.missing import (
    MAX_NULL_PERCENT,
    is_too_sparse,
    sentinel_to_null,
)
from cohortkit.operators.scaling import ScalingStats, ZScoreScalerModel
from cohortkit.operators.subsets import PART, Subsets
from cohortkit.runtime import run_concurrently, create_small_dataframe
from cohortkit.sources.store import VersionedFolder

STATE_SCHEMA = (
    "column_name string, kept boolean, fill_number double, mean double, deviation double, "
    "fill_text string, categories array<string>"
)


class _ColumnState(NamedTuple):
    column_name: str
    kept: bool = True
    fill_number: float | None = None
    mean: float | None = None
    deviation: float | None = None
    fill_text: str | None = None
    categories: list[str] | None = None


class Preparation(Model):
    """Applies fitted preprocessing to any DataFrame. Columns not seen during fitting pass through."""

    def __init__(
        self,
        zero_is_missing: Collection[str],
        dropped: Sequence[str],
        fill: ImputerModel,
        codes: CategoryCodes,
        scores: ZScoreScalerModel,
    ) -> None:
        super().__init__()
        self.zero_is_missing = list(zero_is_missing)
        self.dropped = list(dropped)
        self.fill = fill
        self.codes = codes
        self.scores = scores

    @property
    def kept(self) -> list[str]:
        """The retained columns in output order: numeric first, then categorical."""
        return list(self.fill.fills)

    def require(self, columns: Collection[str]) -> Preparation:
        """Raise ``ValueError`` if any of ``columns`` was dropped or had no values during fitting."""
        for column in columns:
            if column in self.dropped:
                raise ValueError(
                    f"The column {column} is needed, but was dropped for having too many nulls."
                )
            if self.fill.fills.get(column) is None:
                raise ValueError(f"The column {column} is needed, but has no values.")
        return self

    def clean(self, df: DataFrame) -> DataFrame:
        """Drop sparse columns and impute missing values, without scaling or encoding."""
        return self.fill.transform(
            sentinel_to_null(df.drop(*self.dropped), self.zero_is_missing)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        transformed_df = self.scores.transform(
            self.codes.transform(self.clean(dataset))
        )
        ordered_columns = sorted(
            transformed_df.columns, key=lambda column: column in self.codes.sizes
        )
        return transformed_df.selectExpr(*map(sql_name, ordered_columns))

    def state(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters for inspection, one row per column. ``categories`` is ordered by code."""
        state_df = create_small_dataframe(
            spark,
            [self._state_of(column) for column in [*self.kept, *self.dropped]],
            STATE_SCHEMA,
        )
        if self.codes.long_dictionaries is None:
            return state_df
        sorted_categories = expr(
            "sort_array(collect_list(struct(code, category))).category AS all_levels"
        )
        categories_df = self.codes.long_dictionaries.groupBy("column_name").agg(
            sorted_categories
        )
        joined_df = state_df.join(categories_df, "column_name", "left")
        return joined_df.withColumn(
            "categories", coalesce("all_levels", "categories")
        ).drop("all_levels")

    def _state_of(self, column: str) -> _ColumnState:
        if column in self.dropped:
            return _ColumnState(column, kept=False)
        if column in self.codes.leading:
            levels = self.codes.leading[column]
            return _ColumnState(
                column, fill_text=next(iter(levels), None), categories=levels
            )
        fill_value, (mean, stddev) = self.fill.fills[column], self.scores.scales.get(
            column, (None, None)
        )
        return _ColumnState(
            column,
            fill_number=None if fill_value is None else float(fill_value),
            mean=mean,
            deviation=stddev,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        folder = VersionedFolder(spark, path)
        part = None
        if self.codes.long_dictionaries is not None:
            part = folder.new_part()
            self.codes.long_dictionaries.write.parquet(folder.path_of(part))
        folder.commit(
            {
                "zero_is_missing": self.zero_is_missing,
                "dropped": self.dropped,
                "fills": self.fill.fills,
                "leading_levels": self.codes.leading,
                "level_counts": self.codes.sizes,
                "long_dictionaries": part,
                "scales": self.scores.scales,
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preparation:
        folder = VersionedFolder(spark, path)
        metadata = folder.require_latest()
        dictionary_df = None
        if metadata["long_dictionaries"]:
            dictionary_df = spark.read.schema(DICTIONARY_SCHEMA).parquet(
                folder.path_of(metadata["long_dictionaries"])
            )
        return cls(
            metadata["zero_is_missing"],
            metadata["dropped"],
            ImputerModel(metadata["fills"]),
            CategoryCodes(
                metadata["leading_levels"], metadata["level_counts"], dictionary_df
            ),
            ZScoreScalerModel(
                {
                    column: ScalingStats(*scale)
                    for column, scale in metadata["scales"].items()
                }
            ),
        )


@dataclass(frozen=True)
class TableProfile:
    """Column statistics for building any preprocessor for ``table``, whose sentinels are already null."""

    table: DataFrame
    zero_is_missing: Collection[str]
    rows: int
    distributions: dict[str, Distribution]
    medians: dict[str, float]
    levels: dict[str, Levels]

    def filled(self, columns: Collection[str]) -> dict[str, Distribution]:
        """Return the distributions of ``columns`` after median imputation, skipping columns with no values."""
        return {
            c: self.distributions[c].filled(self.medians[c])
            for c in columns
            if c in self.medians
        }

    def preparation(
        self,
        standardize: Collection[str] = (),
        always_keep: Collection[str] = (),
        max_null_percent: float = MAX_NULL_PERCENT,
    ) -> Preparation:
        """Build a ``Preparation``. The table is rescanned only for high-cardinality categorical columns."""
        null_counts = {
            column: stats.nulls
            for column, stats in {**self.distributions, **self.levels}.items()
        }
        sparse = [
            column
            for column in null_counts
            if is_too_sparse(null_counts[column], self.rows, max_null_percent)
        ]
        dropped = [column for column in sparse if column not in always_keep]
        numeric_columns = [
            column for column in self.distributions if column not in dropped
        ]
        levels = {
            column: stats
            for column, stats in self.levels.items()
            if column not in dropped
        }
        fill_values = {
            **dict.fromkeys(numeric_columns),
            **median_fill_values(
                self.table,
                {
                    column: self.medians[column]
                    for column in numeric_columns
                    if column in self.medians
                },
            ),
            **mode_fill_values(self.table, levels),
        }
        scaled_columns = [column for column in numeric_columns if column in standardize]
        moments = {
            column: distribution.moments
            for column, distribution in self.filled(scaled_columns).items()
        }
        scaler = ZScoreScalerModel(
            {column: ScalingStats.of(moments.get(column)) for column in scaled_columns}
        )
        encoder = CategoryCodes.from_levels(self.table, levels)
        return Preparation(
            self.zero_is_missing, dropped, ImputerModel(fill_values), encoder, scaler
        )


def profile_table(
    df: DataFrame, zero_is_missing: Collection[str] = (), exclude: Collection[str] = ()
) -> TableProfile:
    """Profile the numeric and categorical columns concurrently, selecting them by data type."""
    table = sentinel_to_null(df, zero_is_missing)

    def profile_numeric_columns() -> tuple[dict[str, Distribution], dict[str, float]]:
        stats = describe(table, get_columns_by_type(table, NUMERIC_TYPES, exclude))
        return stats, medians(table, stats)

    (distributions, column_medians), levels = run_concurrently(
        df.sparkSession,
        [
            profile_numeric_columns,
            lambda: leading_levels(
                table, get_columns_by_type(table, CATEGORICAL_TYPES, exclude)
            ),
        ],
    )
    row_count = _row_count(table, distributions, levels)
    return TableProfile(
        table, zero_is_missing, row_count, distributions, column_medians, levels
    )


def profile_subsets(
    df: DataFrame, subsets: Subsets, zero_is_missing: Collection[str] = ()
) -> list[TableProfile]:
    """Profile every subset using the same number of scans as for a single table."""
    table = sentinel_to_null(df, zero_is_missing)
    subset_stats = run_concurrently(
        df.sparkSession,
        [
            lambda: describe_subsets(
                table, get_columns_by_type(table, NUMERIC_TYPES, [PART]), subsets
            ),
            lambda: leading_levels_by_subset(
                table, get_columns_by_type(table, CATEGORICAL_TYPES), subsets
            ),
        ],
    )
    profiles = []
    for subset, (distributions, levels) in enumerate(zip(*subset_stats)):
        subset_df = subsets.rows_of(table, subset)
        row_count = _row_count(subset_df, distributions, levels)
        profiles.append(
            TableProfile(
                subset_df,
                zero_is_missing,
                row_count,
                distributions,
                medians(subset_df, distributions),
                levels,
            )
        )
    return profiles


def _row_count(
    table: DataFrame, distributions: dict[str, Distribution], levels: dict[str, Levels]
) -> int:
    row_counts = [stats.rows for stats in distributions.values()]
    row_counts += [
        stats.nulls + sum(stats.counts.values())
        for stats in levels.values()
        if stats.complete
    ]
    return row_counts[0] if row_counts else table.count()


class Preprocessor(Estimator):
    """Fits a ``Preparation`` on all numeric, string and boolean columns not in ``exclude``.

    Columns in ``always_keep`` are retained and imputed regardless of their null rate.
    """

    def __init__(
        self,
        standardize: Collection[str] = (),
        zero_is_missing: Collection[str] = (),
        exclude: Collection[str] = (),
        always_keep: Collection[str] = (),
        max_null_percent: float = MAX_NULL_PERCENT,
    ) -> None:
        super().__init__()
        self.standardize = standardize
        self.zero_is_missing = zero_is_missing
        self.exclude = exclude
        self.always_keep = always_keep
        self.max_null_percent = max_null_percent

    def _fit(self, dataset: DataFrame) -> Preparation:
        profile = profile_table(dataset, self.zero_is_missing, self.exclude)
        return profile.preparation(
            self.standardize, self.always_keep, self.max_null_percent
        )
