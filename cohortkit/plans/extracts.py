"""Patient-level extracts, each applying a single preprocessing step or listing records for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, isnull, when
from pyspark.sql.types import BooleanType, StringType

from cohortkit.functions.columns import CATEGORICAL_TYPES, get_columns_by_type
from cohortkit.functions.values import band, binarize
from cohortkit.operators.imputation import MedianImputer, ModeImputer
from cohortkit.operators.ordering import top_k
from cohortkit.plans.preparing import prepare_needed_columns, nullify_sentinels
from cohortkit.plans.reports import TOP, Labels
from cohortkit.registry import CHOLESTEROL_BANDS, IDENTIFIERS, MEASURES
from cohortkit.sources.tables import read_patients

READABLE_NAMES = {
    "age": "age_years",
    "trestbps": "resting_bp_mmhg",
    "chol": "cholesterol_mg_dl",
    "thalch": "peak_pulse",
    "oldpeak": "st_depression",
}


def deidentified_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the patient and site identifier columns."""
    return read_patients(spark, data_dir).drop(*IDENTIFIERS)


def readable_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five measures with descriptive column names."""
    return (
        read_patients(spark, data_dir)
        .select("id", *READABLE_NAMES)
        .withColumnsRenamed(READABLE_NAMES)
    )


def patient_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the categorical columns to encode, based on their data types."""
    patients = read_patients(spark, data_dir)
    return patients.select(
        "id", *get_columns_by_type(patients, CATEGORICAL_TYPES, exclude=IDENTIFIERS)
    )


def measured_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the sentinel value 0, which sites use for "not measured", with null."""
    return nullify_sentinels(read_patients(spark, data_dir))


def diagnosed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients with a non-null severity."""
    return read_patients(spark, data_dir).filter(isnotnull("num"))


def disease_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's binary disease label, or null if undiagnosed."""
    return read_patients(spark, data_dir).select(
        "id", "num", binarize("num").alias("target")
    )


def patient_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's age and cholesterol bands, as used in the reports."""
    prepared = prepare_needed_columns(
        read_patients(spark, data_dir), ["age", "chol"], keep=["id"]
    )
    return prepared.rows.select(
        "id", "age_group", band("chol", CHOLESTEROL_BANDS).alias("chol_group")
    )


def decoded_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's sex and chest pain codes, with their report labels and actual decoded values."""
    df, preprocessor = prepare_needed_columns(
        read_patients(spark, data_dir), ["sex", "cp"], keep=["id"]
    )
    report_labels = Labels()
    encoded_df = report_labels.with_chest_pain_type(report_labels.with_gender(df))
    encoded_df = encoded_df.select("id", "gender", "chest_pain_type", "sex", "cp")
    return preprocessor.codes.decode(
        encoded_df.withColumns({"sex_code": col("sex"), "cp_code": col("cp")})
    )


def cholesterol_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality status of each raw cholesterol value, which is lost during cleaning."""
    chol = col("chol")
    status = (
        when(chol.isNull(), "left empty")
        .when(chol == 0, "not measured")
        .when(chol < 0, "impossible")
    )
    return read_patients(spark, data_dir).select(
        "id", "chol", status.otherwise("measured").alias("status")
    )


def spelled_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the boolean columns to strings and add a 0/1 missing-value indicator for each."""
    patients = read_patients(spark, data_dir)
    boolean_columns = get_columns_by_type(patients, (BooleanType,))
    return patients.select(
        "id",
        *[col(column).cast("string") for column in boolean_columns],
        *[
            isnull(column).cast("int").alias(f"{column}_missing")
            for column in boolean_columns
        ],
    )


def median_filled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the five measures with their exact medians, keeping the original units."""
    measures_df = measured_patients(spark, data_dir).select("id", *MEASURES)
    return MedianImputer(MEASURES, rank_error=0).fit(measures_df).transform(measures_df)


def mode_filled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in each string feature with its mode."""
    return _impute_modes_by_type(read_patients(spark, data_dir), StringType)


def mode_filled_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in each boolean feature with its mode."""
    return _impute_modes_by_type(read_patients(spark, data_dir), BooleanType)


def patients_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all patients by descending severity, then by descending age."""
    return (
        read_patients(spark, data_dir)
        .select("id", "num", "age")
        .orderBy(desc("num"), desc("age"), "id")
    )


def first_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw table by returning the five patients with the lowest ids."""
    return read_patients(spark, data_dir).orderBy("id").limit(5)


def highest_blood_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten patients with the highest resting blood pressure, in mm Hg."""
    measured_df = (
        read_patients(spark, data_dir)
        .filter("trestbps <> 0")
        .select("id", "sex", "trestbps")
    )
    return top_k(measured_df, [desc("trestbps"), "id"], TOP)


def _impute_modes_by_type(patients: DataFrame, data_type: type) -> DataFrame:
    features_df = patients.select(
        "id", *get_columns_by_type(patients, (data_type,), exclude=IDENTIFIERS)
    )
    return ModeImputer().fit(features_df).transform(features_df)
