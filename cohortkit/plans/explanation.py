"""Model interpretation: how much each clinical feature contributes to predicted disease and severity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.columns import conform_to_schema
from cohortkit.operators.classifiers import train
from cohortkit.operators.logistic import eliminate_backward, fit_logistic
from cohortkit.operators.tree_rules import (
    extract_tree_rules,
    with_feature_contributions,
)
from cohortkit.operators.vectors import Features
from cohortkit.plans.models import LEARNERS, prepare_and_split, train_models_by_name
from cohortkit.plans.preparing import prepare_needed_columns, profile_patients
from cohortkit.registry import FINDINGS, ROUTINE_FEATURES
from cohortkit.sources.tables import read_patients


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in the binary random forest."""
    (forest,) = train_models_by_name(
        prepare_and_split(read_patients(spark, data_dir)), ["random_forest_binary"]
    ).values()
    return forest.feature_importance(spark)


def explain_patient_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-patient feature contributions to the risk predicted by the binary random forest."""
    prepared = prepare_and_split(read_patients(spark, data_dir))
    (forest,) = train_models_by_name(prepared, ["random_forest_binary"]).values()
    contributions_df = with_feature_contributions(prepared.rows, forest).select(
        "id", "held_out", "probability", "baseline", "credits.*"
    )
    contributions_ddl = ", ".join(f"{feature} double" for feature in FINDINGS)
    return conform_to_schema(
        contributions_df,
        f"id bigint, held_out boolean, probability double, baseline double, {contributions_ddl}",
    )


def odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disease odds ratio of each routine feature, from a logistic regression on all patients."""
    return fit_logistic(
        _prepare_routine_features(spark, data_dir), ROUTINE_FEATURES, "target"
    ).odds_ratios(spark)


def backward_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively drop the weakest feature and refit, to show how few examinations a good model needs."""
    return eliminate_backward(
        _prepare_routine_features(spark, data_dir), ROUTINE_FEATURES, "target"
    )


def severity_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a severity decision tree on all patients and return its rules in clinical units, with per-node counts."""
    patients = read_patients(spark, data_dir)
    preprocessor = profile_patients(patients).preparation(
        standardize=(), always_keep=["num"]
    )
    feature_spec = Features.of(preprocessor, exclude=["num"])
    tree = train(
        preprocessor.transform(patients),
        feature_spec,
        LEARNERS["decision_tree_multiclass"],
    )
    return extract_tree_rules(spark, tree, preprocessor.codes).withColumnsRenamed(
        {"rows": "patients", "majority": "severity"}
    )


def _prepare_routine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_needed_columns(
        read_patients(spark, data_dir), [*ROUTINE_FEATURES, "num"]
    ).rows
