"""Evaluate the sites' screening tools and the laboratory measures against the subsequent diagnosis.

Only screenings that match a diagnosed patient are included. Repeat screenings of a patient are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import evaluation
from cohortkit.operators.abbreviations import DictionaryEncoding
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.reshape import melt, lookup_slot_string, fill_missing_slots
from cohortkit.plans.laboratory import get_measure_columns
from cohortkit.sources.tables import read_panels, read_patients, read_registry_table


def with_diagnosis(
    findings: DataFrame, patients: DataFrame, *patient_columns: str
) -> DataFrame:
    """Inner join ``findings`` to diagnosed patients, adding ``num``, ``positive`` and any ``patient_columns``."""
    diagnoses = patients.filter("num IS NOT NULL").select("id", "num", *patient_columns)
    encoding = DictionaryEncoding(diagnoses, patient_columns)
    joined_df = encoding.restore(
        lookup_join(
            findings.filter("id IS NOT NULL"),
            encoding.shorten(diagnoses),
            "id",
            "inner",
        )
    )
    return joined_df.selectExpr("*", "num > 0 AS positive")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each tool's score as a predictor of disease."""
    return evaluation.roc_auc(_read_diagnosed_screenings(spark, data_dir), ["tool"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each tool's AUC to within 0.002 from a 1,000-step ROC curve, without sorting the scores."""
    return evaluation.approx_roc_auc(
        _read_diagnosed_screenings(spark, data_dir), ["tool"]
    )


def auc_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per tool and site to identify where a tool underperforms."""
    return evaluation.roc_auc(
        _read_diagnosed_screenings(spark, data_dir, "dataset"), ["tool", "dataset"]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's true and false positive counts and rates at every score threshold."""
    return evaluation.roc_curve(_read_diagnosed_screenings(spark, data_dir), ["tool"])


def rate_by_score_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disease rate per tool and score decile, with deciles numbered from lowest to highest score."""
    deciles = evaluation.rate_by_risk_group(
        _read_diagnosed_screenings(spark, data_dir), ["tool"], groups=10
    )
    return deciles.drop("mean_score").withColumnsRenamed(
        {"risk_group": "decile", "rows": "screenings", "percent": "disease_percent"}
    )


def multiclass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's severity classification accuracy alongside the majority-class baseline."""
    screenings = _read_diagnosed_screenings(spark, data_dir)
    return evaluation.accuracy(screenings, "num", "grade", ["tool"]).withColumnRenamed(
        "rows", "graded"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's confusion matrix of diagnosed versus predicted severity."""
    matrix = evaluation.confusion_matrix(
        _read_diagnosed_screenings(spark, data_dir), "num", "grade", ["tool"]
    )
    return matrix.withColumnsRenamed(
        {
            "rows": "screenings",
            "share_of_label": "share_of_num",
            "share_of_prediction": "share_of_grade",
        }
    )


def lab_measure_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each laboratory measure as a predictor of disease."""
    panels = read_panels(spark, data_dir)
    measures = get_measure_columns(panels)
    long_df = melt(
        with_diagnosis(panels, read_patients(spark, data_dir)),
        measures,
        "double",
        keep=["positive"],
    )
    auc_df = evaluation.roc_auc(long_df.withColumnRenamed("value", "score"), ["slot"])
    return fill_missing_slots(
        auc_df, len(measures), zero=["positives", "negatives"]
    ).select(
        lookup_slot_string(measures).alias("measure"), "positives", "negatives", "auc"
    )


def _read_diagnosed_screenings(
    spark: SparkSession, data_dir: str, *patient_columns: str
) -> DataFrame:
    screenings = read_registry_table(spark, data_dir, "screenings")
    return with_diagnosis(screenings, read_patients(spark, data_dir), *patient_columns)
