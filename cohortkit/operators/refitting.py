"""Fit a preprocessor and a logistic model on each of many overlapping subsets, at about the cost of one fit.

Most subsets impute and encode a column the same way. Each distinct transformation becomes one *variant*
of the column, the variants are cached once, and each model selects the ones it needs. Numeric features
are not scaled, since scaling does not affect the probabilities of an unpenalised regression.
"""

from __future__ import annotations

from collections.abc import Collection, Hashable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortkit.functions.columns import sql_name
from cohortkit.operators.encoding import CategoryCodes
from cohortkit.operators.imputation import ImputerModel
from cohortkit.operators.logistic import (
    LogisticModel,
    fit_logistic_subsets,
    probability_by_model,
)
from cohortkit.operators.preparation import Preparation, profile_subsets
from cohortkit.operators.scaling import ZScoreScalerModel
from cohortkit.operators.subsets import PART, Subsets


class FeatureVariants(NamedTuple):
    """Maps each variant to its source column in ``sources``; ``preparation`` preprocesses all variants."""

    sources: Mapping[str, str]
    preparation: Preparation

    def add_to(self, df: DataFrame) -> DataFrame:
        variant_exprs = [
            f"{sql_name(column)} AS {variant}"
            for variant, column in self.sources.items()
        ]
        return self.preparation.transform(df.selectExpr("*", *variant_exprs))


class SubsetModels(NamedTuple):
    """One model per subset, fitted on the feature variants, with the training row counts in ``rows``."""

    variants: FeatureVariants
    models: Sequence[LogisticModel]
    rows: Sequence[int]

    def predict(self, df: DataFrame, subset_col: str) -> DataFrame:
        """Add ``probability`` to raw rows, scoring each with the model whose index is in ``subset_col``."""
        scored_df = self.variants.add_to(df).withColumn(
            "probability", probability_by_model(self.models, subset_col)
        )
        return scored_df.drop(*self.variants.sources)


def fit_subset_models(
    df: DataFrame,
    subsets: Subsets,
    features: Sequence[str],
    label: str,
    zero_is_missing: Collection[str] = (),
    always_keep: Collection[str] = (),
) -> SubsetModels:
    """Select features and fit a preprocessor and a model for each subset, using only its labelled rows.

    The model for an empty subset predicts a probability of 0.5.
    """
    labelled_df = df.dropna(subset=[label])
    profiles = profile_subsets(
        labelled_df.selectExpr(PART, *map(sql_name, features)), subsets, zero_is_missing
    )
    preprocessors = [
        profile.preparation(always_keep=always_keep) for profile in profiles
    ]

    variant_names, sources = {}, {}
    for preprocessor in preprocessors:
        for column in preprocessor.kept:
            variant = variant_names.setdefault(
                _preprocessing_key(preprocessor, column),
                f"_variant{len(variant_names)}",
            )
            sources[variant] = preprocessor, column
    combined = Preparation(
        zero_is_missing=[
            variant
            for variant, (_, column) in sources.items()
            if column in zero_is_missing
        ],
        dropped=[],
        fill=ImputerModel(
            {
                variant: source.fill.fills[column]
                for variant, (source, column) in sources.items()
            }
        ),
        codes=CategoryCodes.gathered(
            {
                name: (source.codes, column)
                for name, (source, column) in sources.items()
                if column in source.codes.sizes
            }
        ),
        scores=ZScoreScalerModel({}),
    )
    variants = FeatureVariants(
        {variant: column for variant, (_, column) in sources.items()}, combined
    )
    subset_features = [
        [
            variant_names[_preprocessing_key(preprocessor, column)]
            for column in preprocessor.kept
        ]
        for preprocessor in preprocessors
    ]
    models = fit_logistic_subsets(
        variants.add_to(labelled_df), subsets, subset_features, label
    )
    return SubsetModels(variants, models, [profile.rows for profile in profiles])


def _preprocessing_key(preprocessor: Preparation, column: str) -> Hashable:
    """Return a key identifying how ``column`` is imputed and encoded. Large dictionaries are compared by UID only."""
    encoder = preprocessor.codes
    if column not in encoder.sizes:
        return column, preprocessor.fill.fills[column]
    return column, (
        encoder.uid if encoder.is_long(column) else tuple(encoder.leading[column])
    )
