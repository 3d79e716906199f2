"""The eight cohort reports.

Each ``*_report`` function takes the analysis table, where measures are z-scores and categories are label-encoded.
The corresponding job preprocesses only the columns that its report needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from cohortkit.functions.values import band, decode, ordinal
from cohortkit.operators.cohorts import group_means, outcome_rate
from cohortkit.operators.encoding import CategoryCodes
from cohortkit.operators.ordering import number_rows, top_k
from cohortkit.operators.preparation import Preparation
from cohortkit.plans.preparing import Prepared, prepare_needed_columns
from cohortkit.registry import AGE_BANDS, CHOLESTEROL_BANDS, PAIN_LABELS, SEX_LABELS
from cohortkit.sources.tables import read_patients

TOP = 10
RISK_FACTORS = ("sex", "cp", "fbs", "exang")
_BAND_COUNTS = (
    "rows AS total_patients",
    "cases AS disease_cases",
    "percent AS disease_ratio_percent",
)


class Labels(NamedTuple):
    """Mapping from category codes to the display labels used in reports.

    The defaults assume the registry's typical frequency order and map out-of-range sex codes to the
    last label. Use ``Labels.fitted`` for data with a different frequency order.
    """

    codes: CategoryCodes | None = None

    @classmethod
    def fitted(cls, preprocessor: Preparation) -> Labels:
        """Label each code with its original value from the fitted encoding, for any number of categories."""
        return cls(preprocessor.codes)

    def with_gender(self, df: DataFrame) -> DataFrame:
        return self._labelled(df, "sex", "gender", SEX_LABELS, default=SEX_LABELS[-1])

    def with_chest_pain_type(
        self, df: DataFrame, default: str | None = None
    ) -> DataFrame:
        return self._labelled(df, "cp", "chest_pain_type", PAIN_LABELS, default)

    def _labelled(
        self,
        df: DataFrame,
        column: str,
        into: str,
        default_labels: Sequence[str],
        default: str | None,
    ) -> DataFrame:
        if self.codes is None:
            return df.withColumn(into, decode(column, default_labels, default))
        return self.codes.with_value(df, column, into)


USUAL_LABELS = Labels()


def age_band_report(prepared: Prepared) -> DataFrame:
    """Return patient and case counts, disease rate and mean z-scores per age band, in band order."""
    mean_columns = {
        "avg_cholesterol_scaled": "chol",
        "avg_resting_bp_scaled": "trestbps",
    }
    rates = outcome_rate(prepared.rows, ["age_group"], "target", mean_columns)
    rates_with_order = rates.withColumn(
        "age_group_order", ordinal("age_group", AGE_BANDS.labels)
    )
    report_df = rates_with_order.selectExpr(
        "age_group", "age_group_order", *_BAND_COUNTS, *mean_columns
    )
    return top_k(report_df, ["age_group_order"], len(AGE_BANDS.labels)).drop("place")


def cholesterol_band_report(prepared: Prepared) -> DataFrame:
    """Rank cholesterol bands by descending disease rate, with patient and case counts and mean z-scores."""
    mean_columns = {
        "avg_scaled_age": "age",
        "avg_resting_bp_scaled": "trestbps",
        "avg_max_hr_scaled": "thalch",
    }
    rates = outcome_rate(
        prepared.rows,
        [band("chol", CHOLESTEROL_BANDS).alias("chol_group")],
        "target",
        mean_columns,
    )
    ranked_df = number_rows(
        rates, [desc("percent"), "chol_group"], at_most=len(CHOLESTEROL_BANDS.labels)
    )
    return ranked_df.selectExpr(
        "CAST(place AS INT)", "chol_group", *_BAND_COUNTS, *mean_columns
    )


def risk_combination_report(prepared: Prepared, k: int = TOP) -> DataFrame:
    """Return the top ``k`` risk factor combinations by rounded disease rate, with no minimum group size."""
    rates = outcome_rate(prepared.rows, RISK_FACTORS, "target")
    return top_k(rates, [desc("percent"), *RISK_FACTORS], k).selectExpr(
        "place",
        *RISK_FACTORS,
        "rows AS patients",
        "cases AS disease_cases",
        "percent AS likelihood",
    )


def sex_report(prepared: Prepared, labels: Labels = USUAL_LABELS) -> DataFrame:
    """Return patient and case counts and the disease rate per sex code."""
    rates = labels.with_gender(outcome_rate(prepared.rows, ["sex"], "target"))
    return rates.selectExpr(
        "CAST(sex AS INT) AS sex_code",
        "gender",
        "rows AS total",
        "cases AS with_disease",
        "percent AS percentage",
    )


def pain_type_report(prepared: Prepared, labels: Labels = USUAL_LABELS) -> DataFrame:
    """Rank chest pain codes by descending disease rate, with patient and case counts. Unlabelled codes are included."""
    rates = labels.with_chest_pain_type(outcome_rate(prepared.rows, ["cp"], "target"))
    ranked_df = number_rows(
        rates, [desc("percent"), "cp"], at_most=prepared.preparation.codes.sizes["cp"]
    )
    return ranked_df.selectExpr(
        "CAST(place AS INT)",
        "CAST(cp AS INT) AS cp_code",
        "chest_pain_type",
        "rows AS total",
        "cases AS with_disease",
        "percent AS percent_with_disease",
    )


def pain_by_sex_report(prepared: Prepared, labels: Labels = USUAL_LABELS) -> DataFrame:
    """Count patients per observed pair of sex and chest pain codes, numbered in label order."""
    counts = labels.with_chest_pain_type(
        labels.with_gender(prepared.rows.groupBy("sex", "cp").count())
    )
    cardinalities = prepared.preparation.codes.sizes
    ranked_df = number_rows(
        counts,
        ["gender", "chest_pain_type", "sex", "cp"],
        at_most=cardinalities["sex"] * cardinalities["cp"],
    )
    return ranked_df.selectExpr(
        "CAST(place AS INT)",
        "CAST(sex AS INT) AS sex_code",
        "CAST(cp AS INT) AS cp_code",
        "gender",
        "chest_pain_type",
        "count AS total",
    )


def top_cholesterol_report(
    prepared: Prepared, k: int = TOP, labels: Labels = USUAL_LABELS
) -> DataFrame:
    """Return the ``k`` highest cholesterol z-scores, breaking ties by sex label."""
    return top_k(
        labels.with_gender(prepared.rows).select("gender", "chol"),
        [desc("chol"), "gender"],
        k,
    )


def blood_pressure_report(
    prepared: Prepared, labels: Labels = USUAL_LABELS
) -> DataFrame:
    """Return the mean blood pressure z-score per chest pain code.

    With the default labels, out-of-range codes fall back to the last label.
    """
    means = group_means(prepared.rows, ["cp"], {"avg_resting_bp": "trestbps"})
    labelled_df = labels.with_chest_pain_type(means, default=PAIN_LABELS[-1])
    return labelled_df.selectExpr(
        "CAST(cp AS INT) AS cp_code", "chest_pain_type", "avg_resting_bp"
    )


def rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disease rate, mean cholesterol and mean blood pressure per age band, youngest first."""
    return age_band_report(
        _read_and_prepare(spark, data_dir, "age", "trestbps", "chol", "num")
    )


def rate_by_chol_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cholesterol bands by descending disease rate, with mean age, blood pressure and maximum heart rate."""
    return cholesterol_band_report(
        _read_and_prepare(spark, data_dir, "age", "trestbps", "chol", "thalch", "num")
    )


def top_risk_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten combinations of sex, chest pain, blood sugar and exercise angina by disease rate."""
    return risk_combination_report(
        _read_and_prepare(spark, data_dir, *RISK_FACTORS, "num")
    )


def prevalence_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many patients of each sex have the disease."""
    return sex_report(_read_and_prepare(spark, data_dir, "sex", "num"))


def rate_by_pain_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank chest pain types by descending disease rate."""
    return pain_type_report(_read_and_prepare(spark, data_dir, "cp", "num"))


def pain_type_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by sex and chest pain type."""
    return pain_by_sex_report(_read_and_prepare(spark, data_dir, "sex", "cp"))


def top_cholesterol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest cholesterol z-scores, with each patient's sex."""
    return top_cholesterol_report(_read_and_prepare(spark, data_dir, "sex", "chol"))


def mean_bp_by_pain_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean resting blood pressure z-score per chest pain type."""
    return blood_pressure_report(_read_and_prepare(spark, data_dir, "cp", "trestbps"))


def _read_and_prepare(spark: SparkSession, data_dir: str, *columns: str) -> Prepared:
    return prepare_needed_columns(read_patients(spark, data_dir), columns)
