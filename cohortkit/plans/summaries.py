"""Summary statistics for exploring the raw patient data before preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, expr

from cohortkit.functions.columns import CATEGORICAL_TYPES, get_columns_by_type
from cohortkit.functions.values import binarize, ordinal, percent
from cohortkit.operators.categories import frequency_order, level_counts
from cohortkit.operators.cohorts import group_means, outcome_rate
from cohortkit.operators.correlation import pearson
from cohortkit.operators.curves import kernel_densities
from cohortkit.operators.distributions import describe, medians
from cohortkit.operators.missing import (
    non_finite_to_null,
    null_counts,
    null_percentages,
)
from cohortkit.operators.ordering import top_k
from cohortkit.plans.extracts import measured_patients
from cohortkit.plans.laboratory import MEDIAN_RANK_ERROR
from cohortkit.registry import (
    CLINICAL_COLUMNS,
    COHORT_COLUMN_ALIASES,
    MEASURES,
    PAIN_TYPES,
)
from cohortkit.runtime import create_small_dataframe
from cohortkit.sources.tables import register_view, read_patients


def patient_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients in the registry."""
    return read_patients(spark, data_dir).agg(count("*").alias("patients"))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the number of missing values in each clinical column."""
    return null_counts(measured_patients(spark, data_dir), CLINICAL_COLUMNS)


def missing_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the percentage of missing values in each clinical column."""
    return null_percentages(measured_patients(spark, data_dir), CLINICAL_COLUMNS)


def commonest_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each string and boolean column, with its patient count."""
    patients = read_patients(spark, data_dir)
    counts = level_counts(
        patients, get_columns_by_type(patients, CATEGORICAL_TYPES)
    ).filter("category IS NOT NULL")
    modes = top_k(counts, frequency_order(), 1, by=["column_name"])
    return modes.selectExpr("column_name", "category", "rows AS patients")


def typical_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median of each of the five measures, with at most 1% rank error."""
    patients = measured_patients(spark, data_dir)
    median_by_measure = medians(
        patients, describe(patients, MEASURES), MEDIAN_RANK_ERROR
    )
    rows = [(measure, median_by_measure.get(measure)) for measure in MEASURES]
    return create_small_dataframe(spark, rows, "measure string, median_value double")


def recorded_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of each unscaled measure, without the spike that imputation would add."""
    patients = measured_patients(spark, data_dir)
    return kernel_densities(patients, describe(patients, MEASURES))


def age_pulse_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of age and maximum heart rate, over patients with both values."""
    return pearson(read_patients(spark, data_dir), "age", "thalch")


def rate_by_ecg_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disease rate among diagnosed patients, by resting ECG and ST slope."""
    rates = outcome_rate(
        read_patients(spark, data_dir), ["restecg", "slope"], binarize("num")
    )
    return rates.withColumnsRenamed(COHORT_COLUMN_ALIASES)


def severe_cases_by_pain_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rate of severity 3 or higher by chest pain type. Null severity counts as not severe."""
    rates = outcome_rate(
        read_patients(spark, data_dir), ["cp"], expr("num >= 3 AND num IS NOT NULL")
    )
    return rates.selectExpr(
        "cp", "rows AS patients", "cases AS severe_cases", "percent AS severe_percent"
    )


def measures_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each unscaled measure by severity, ignoring null, NaN and infinite values."""
    means = {f"mean_{measure}": measure for measure in MEASURES}
    return group_means(
        non_finite_to_null(measured_patients(spark, data_dir), MEASURES), ["num"], means
    )


def catheter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of patients at each site with a non-null major vessel count (``ca``)."""
    by_site = read_patients(spark, data_dir).groupBy("dataset")
    counts = by_site.agg(count("*").alias("patients"), count("ca").alias("examined"))
    return counts.withColumn("examined_percent", percent("examined", "patients"))


def pain_types_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by chest pain type, sorted in clinical order with unknown types last."""
    counts = (
        read_patients(spark, data_dir).groupBy("cp").agg(count("*").alias("patients"))
    )
    with_sort_key = counts.select(
        "cp", ordinal("cp", PAIN_TYPES).alias("cp_order"), "patients"
    )
    return with_sort_key.orderBy(asc_nulls_last("cp_order"), "cp")


def severity_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the patients as ``recorded_patients`` for ad hoc SQL, and count them by sex and severity."""
    register_view(measured_patients(spark, data_dir), "recorded_patients")
    return spark.sql(
        "SELECT sex, num, count(*) AS patients FROM recorded_patients GROUP BY sex, num"
    )
