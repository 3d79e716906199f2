"""Preprocess raw patient data into the analysis table used by reports and models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from cohortkit.functions.columns import conform_to_schema
from cohortkit.functions.values import band, binarize
from cohortkit.operators.missing import missing_profile, sentinel_to_null
from cohortkit.operators.moments import summarize
from cohortkit.operators.power_transform import PowerTransformEstimator
from cohortkit.operators.preparation import (
    Preparation,
    Preprocessor,
    TableProfile,
    profile_table,
)
from cohortkit.registry import AGE_BANDS, CLINICAL_COLUMNS, MEASURES, ZERO_IS_MISSING
from cohortkit.runtime import new_scratch_path, create_small_dataframe
from cohortkit.sources.store import StoredTable
from cohortkit.sources.tables import preview, register_view, read_patients

logger = logging.getLogger(__name__)

CLEANED_VIEW = "cleaned_patients"
PREPARED_VIEW = "prepared_patients"
# Parquet readers ignore subdirectories whose names start with an underscore.
_PREPARATION = "_preparation"

# Which columns are dropped depends on the data. Outputs conform to these schemas, with nulls for dropped columns.
CLEANED_SCHEMA = (
    "id bigint, age int, sex string, cp string, trestbps int, chol int, fbs boolean, restecg string, thalch int, "
    "exang boolean, oldpeak double, slope string, ca int, thal string, num int"
)
PREPARED_SCHEMA = (
    "id bigint, age double, trestbps double, chol double, thalch double, oldpeak double, ca int, num int, sex double, "
    "cp double, fbs double, restecg double, exang double, slope double, thal double, target int, age_group string"
)


class Prepared(NamedTuple):
    """Standardised and encoded patient rows with ``target`` and ``age_group``, plus the fitted preprocessor."""

    rows: DataFrame
    preparation: Preparation

    @classmethod
    def by(cls, preprocessor: Preparation, patients: DataFrame) -> Prepared:
        return cls(
            with_outcome_and_age_band(preprocessor.transform(patients)), preprocessor
        )


def nullify_sentinels(patients: DataFrame) -> DataFrame:
    return sentinel_to_null(patients, ZERO_IS_MISSING)


def profile_patients(
    patients: DataFrame, columns: Sequence[str] = CLINICAL_COLUMNS
) -> TableProfile:
    return profile_table(patients.selectExpr(*columns), ZERO_IS_MISSING)


def fit_preprocessor(
    patients: DataFrame, always_keep: Sequence[str] = ()
) -> Preparation:
    """Fit a preprocessor on all clinical columns, dropping those over 50% missing unless in ``always_keep``."""
    return Preprocessor(MEASURES, ZERO_IS_MISSING, always_keep=always_keep).fit(
        patients.selectExpr(*CLINICAL_COLUMNS)
    )


def fit_column_preprocessor(patients: DataFrame, columns: Sequence[str]) -> Preparation:
    """Fit a preprocessor on ``columns`` only, keeping them regardless of their missing rate."""
    return Preprocessor(MEASURES, ZERO_IS_MISSING, always_keep=columns).fit(
        patients.selectExpr(*columns)
    )


def prepare(patients: DataFrame, needed: Sequence[str] = ()) -> Prepared:
    """Build the analysis table from ``id``, the ``needed`` columns and all others within the missing-rate threshold."""
    return Prepared.by(
        fit_preprocessor(patients, needed).require(needed), patients.drop("dataset")
    )


def prepare_needed_columns(
    patients: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> Prepared:
    """Preprocess ``columns`` and pass ``keep`` through, pruning all other columns from the scan."""
    return Prepared.by(
        fit_column_preprocessor(patients, columns).require(columns),
        patients.selectExpr(*keep, *columns),
    )


def with_outcome_and_age_band(scaled_df: DataFrame) -> DataFrame:
    """Add ``target`` (1 if severity is above 0) and ``age_group``, skipping either if its source column is absent."""
    derived_columns = {}
    if "num" in scaled_df.columns:
        derived_columns["target"] = binarize("num")
    if "age" in scaled_df.columns:
        derived_columns["age_group"] = band("age", AGE_BANDS)
    return scaled_df.withColumns(derived_columns)


def missing_values(patients: DataFrame) -> DataFrame:
    return missing_profile(nullify_sentinels(patients), CLINICAL_COLUMNS).selectExpr(
        "column_name",
        "rows AS total_rows",
        "missing_count",
        "missing_percent",
        "NOT too_sparse AS kept",
    )


def store_prepared(patients: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the analysis table, partitioned by age band, and save the preprocessor alongside it."""
    spark, (prepared_df, preprocessor) = patients.sparkSession, prepare(patients)
    if missing_columns := {"age", "num"}.intersection(preprocessor.dropped):
        raise ValueError(
            f"The prepared table cannot be stored without {' and '.join(sorted(missing_columns))}."
        )
    table = StoredTable(spark, path, partition_by=["age_group"])
    return table.replace(
        prepared_df,
        enclose=lambda part_path: preprocessor.save(
            spark, f"{part_path}/{_PREPARATION}"
        ),
    ).read()


def load_prepared(spark: SparkSession, path: str) -> Prepared:
    """Load the analysis table and preprocessor that ``store_prepared`` wrote to ``path``."""
    table = StoredTable(spark, path)
    return Prepared(
        table.read(), Preparation.load(spark, f"{table.parts()[0].path}/{_PREPARATION}")
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per clinical column, including sentinel zeros, and flag which columns are kept."""
    return missing_values(read_patients(spark, data_dir))


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop columns that are over 50% missing and impute the remaining missing values with medians and modes.

    The cleaned table, without the dropped columns, is also registered as the ``cleaned_patients`` view.
    """
    patients = read_patients(spark, data_dir)
    cleaned_df = fit_preprocessor(patients).clean(patients.drop("dataset"))
    return conform_to_schema(register_view(cleaned_df, CLEANED_VIEW), CLEANED_SCHEMA)


def prepare_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table, without the dropped columns, and register it as the ``prepared_patients`` view."""
    return register_view(prepare(read_patients(spark, data_dir)).rows, PREPARED_VIEW)


def prepare_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, encode and standardise the patient data, and return it with a fixed schema."""
    return conform_to_schema(prepare_table(spark, data_dir), PREPARED_SCHEMA)


def view_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five prepared patients by querying the SQL view.

    A view captures the query plan at registration, so it must be re-registered after columns are added.
    """
    patients = read_patients(spark, data_dir)
    scaled_df = fit_preprocessor(patients).transform(patients.drop("dataset"))
    register_view(scaled_df, PREPARED_VIEW)
    register_view(with_outcome_and_age_band(scaled_df), PREPARED_VIEW)
    return conform_to_schema(preview(spark, PREPARED_VIEW, "id"), PREPARED_SCHEMA)


def fit_preparation_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit a preprocessor, save it to ``folder`` and return its reloaded imputation, scaling and encoding parameters."""
    folder = folder or new_scratch_path(spark, "preparation")
    fit_preprocessor(read_patients(spark, data_dir)).save(spark, folder)
    return Preparation.load(spark, folder).state(spark)


def publish_prepared_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the analysis table to ``folder``, partitioned by age band, and summarise each partition."""
    stored_df = store_prepared(
        read_patients(spark, data_dir), folder or new_scratch_path(spark, "prepared")
    )
    return stored_df.groupBy("age_group").agg(
        count("*").alias("patients"),
        F.sum("target").alias("disease_cases"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        avg("age").alias("mean_age_scaled"),
    )


def transform_skewed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply a power transform per measure to bring its z-scores closer to a normal distribution.

    The fitted powers, with skewness before and after, are logged and registered as the ``measure_powers`` view.
    """
    patients = read_patients(spark, data_dir).select("id", *MEASURES)
    preprocessor = Preprocessor(MEASURES, ZERO_IS_MISSING, exclude=["id"]).fit(patients)
    retained_measures = preprocessor.kept
    scaled_df = preprocessor.transform(patients)
    power_model = PowerTransformEstimator(retained_measures).fit(scaled_df)

    transformed_df = power_model.transform(
        scaled_df.withColumns(
            {f"{measure}_before": col(measure) for measure in retained_measures}
        )
    )
    skewness = dict(
        summarize(transformed_df, transformed_df.drop("id").columns)
        .select("measure", "skew")
        .collect()
    )
    power_rows = [
        (measure, power, skewness[f"{measure}_before"], skewness[measure])
        for measure, power in power_model.powers.items()
    ]
    logger.info("Power, skew before and skew after, by measure: %s", power_rows)
    schema = "measure string, power double, skew_before double, skew_after double"
    register_view(create_small_dataframe(spark, power_rows, schema), "measure_powers")
    return conform_to_schema(
        transformed_df,
        ", ".join(["id bigint", *[f"{measure} double" for measure in MEASURES]]),
    )
