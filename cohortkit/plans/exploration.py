"""Exploratory analysis of patient data: measure distributions and associations with disease."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    desc_nulls_last,
    expr,
    lit,
)

from cohortkit.functions.values import Bands, band, binarize, ordinal, percent
from cohortkit.operators import correlation
from cohortkit.operators.cohorts import relative_risks
from cohortkit.operators.curves import kernel_densities, histograms
from cohortkit.operators.distributions import get_value_counts
from cohortkit.operators.imputation import ImputerModel, median_fill_values
from cohortkit.operators.ordering import number_rows
from cohortkit.operators.preparation import TableProfile
from cohortkit.operators.risk_profiles import find_minimal_profiles
from cohortkit.operators.scaling import ScalingStats, ZScoreScalerModel
from cohortkit.plans.preparing import Prepared, prepare, profile_patients
from cohortkit.registry import (
    AGE_BANDS,
    CHOLESTEROL_BANDS,
    COHORT_COLUMN_ALIASES,
    FACTORS,
    MEASURES,
    PAIN_TYPES,
)
from cohortkit.sources.tables import read_patients

NEGLIGIBLE_DENSITY = 1e-12
COMMON_SHARE = Fraction(5, 1000)
HIGH_RISK_RATE = Fraction(80, 100)
BANDED_MEASURES = {"age": AGE_BANDS, "chol": CHOLESTEROL_BANDS}


def standardized_histograms(profile: TableProfile) -> DataFrame:
    """Compute histograms of the imputed measures, with bin edges as z-scores."""
    bins_df = histograms(
        _impute_medians(profile), profile.filled(MEASURES), standardize=True
    )
    return bins_df.withColumnRenamed("rows", "patients")


def standardized_densities(profile: TableProfile) -> DataFrame:
    """Compute kernel density estimates over the z-scores of the imputed measures."""
    densities_df = kernel_densities(
        _impute_medians(profile), profile.filled(MEASURES), standardize=True
    )
    return densities_df.withColumn(
        "density", expr(f"IF(density < {NEGLIGIBLE_DENSITY}, 0D, density)")
    )


def prepared_correlations(prepared: Prepared) -> DataFrame:
    """Compute the correlation matrix of the retained columns; entries are undefined for all-null or constant ones."""
    df, preprocessor = prepared
    # Z-scores and category codes are already near 0; other numeric columns use their median as the center.
    scaled_or_encoded = {*preprocessor.scores.scales, *preprocessor.codes.sizes}
    centers = [
        0 if column in scaled_or_encoded else fill_value or 0
        for column, fill_value in preprocessor.fill.fills.items()
    ]
    return correlation.correlation_matrix(
        df.fillna(0, preprocessor.kept), preprocessor.kept, centers
    )


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of the five imputed measures, deriving the number of bins from the data."""
    return standardized_histograms(
        profile_patients(read_patients(spark, data_dir), MEASURES)
    )


def measure_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate over the z-scores of each of the five imputed measures."""
    return standardized_densities(
        profile_patients(read_patients(spark, data_dir), MEASURES)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the preprocessed columns, including encoded categories and severity."""
    return prepared_correlations(prepare(read_patients(spark, data_dir)))


def band_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed range of each report band in years or mg/dl, with its count of imputed values."""
    profile = profile_patients(read_patients(spark, data_dir), list(BANDED_MEASURES))
    return reduce(
        DataFrame.unionByName,
        [
            _compute_band_ranges(profile, *measure_and_bands)
            for measure_and_bands in BANDED_MEASURES.items()
        ],
    )


def outcome_rate_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disease rate for each level of each clinical factor, and its relative risk versus other levels."""
    risks_df = relative_risks(read_patients(spark, data_dir), FACTORS, binarize("num"))
    return risks_df.withColumnsRenamed(COHORT_COLUMN_ALIASES)


def high_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal profiles with at least 0.5% support among diagnosed patients and a disease rate of 80% or more."""
    profiles_df = find_minimal_profiles(
        read_patients(spark, data_dir),
        FACTORS,
        binarize("num"),
        COMMON_SHARE,
        HIGH_RISK_RATE,
    )
    return profiles_df.withColumn(
        "percent", percent("cases", "rows")
    ).withColumnsRenamed(COHORT_COLUMN_ALIASES)


def sorted_patient_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all patients by chest pain type in clinical order, then by descending cholesterol."""
    patients = read_patients(spark, data_dir).select(
        "id", "cp", ordinal("cp", PAIN_TYPES).alias("cp_order"), "chol"
    )
    return number_rows(
        patients, [asc_nulls_last("cp_order"), desc_nulls_last("chol"), "id"]
    )


def _compute_band_ranges(
    profile: TableProfile, measure: str, bands: Bands
) -> DataFrame:
    imputed_distributions = profile.filled([measure])
    scaling_stats = ScalingStats.of(
        imputed_distributions[measure].moments if imputed_distributions else None
    )
    value_counts_df = get_value_counts(
        _impute_medians(profile), imputed_distributions
    ).withColumn("score", col("value"))
    contains_median = bool_or(col("value") == profile.medians.get(measure))
    return (
        ZScoreScalerModel({"score": scaling_stats})
        .transform(value_counts_df)
        .withColumn("band", band("score", bands))
        .groupBy(
            lit(measure).alias("measure"),
            "band",
            ordinal("band", bands.labels).alias("band_order"),
        )
        .agg(
            F.min("value").cast("int").alias("lowest"),
            F.max("value").cast("int").alias("highest"),
            F.sum("rows").alias("patients"),
            (contains_median.cast("long") * profile.distributions[measure].gaps).alias(
                "imputed"
            ),
        )
    )


def _impute_medians(profile: TableProfile) -> DataFrame:
    return ImputerModel(median_fill_values(profile.table, profile.medians)).transform(
        profile.table
    )
