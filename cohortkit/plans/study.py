"""End-to-end study pipeline, from CSV files or a published table to reports, models and feature importances."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import reports
from cohortkit.plans.exploration import (
    prepared_correlations,
    standardized_densities,
    standardized_histograms,
)
from cohortkit.plans.features import with_holdout_flag
from cohortkit.plans.models import compare_models
from cohortkit.plans.preparing import (
    PREPARED_VIEW,
    Prepared,
    load_prepared,
    missing_values,
    profile_patients,
    store_prepared,
)
from cohortkit.plans.uploads import Load, load_folder
from cohortkit.registry import MEASURES
from cohortkit.runtime import run_concurrently, new_scratch_path
from cohortkit.sources.store import store
from cohortkit.sources.tables import register_view, read_patients

COHORT_REPORTS = {
    "rate_by_age_band": reports.age_band_report,
    "rate_by_chol_band": reports.cholesterol_band_report,
    "top_risk_combinations": reports.risk_combination_report,
    "prevalence_by_sex": reports.sex_report,
    "rate_by_pain_type": reports.pain_type_report,
    "pain_type_by_sex": reports.pain_by_sex_report,
    "top_cholesterol": reports.top_cholesterol_report,
    "mean_bp_by_pain_type": reports.blood_pressure_report,
}
# The key column and primary metric of each report.
REPORT_KEY_METRICS = {
    "rate_by_age_band": ("age_group", "disease_ratio_percent"),
    "rate_by_chol_band": ("chol_group", "disease_ratio_percent"),
    "top_risk_combinations": ("place", "likelihood"),
    "prevalence_by_sex": ("sex_code", "percentage"),
    "rate_by_pain_type": ("cp_code", "percent_with_disease"),
    "pain_type_by_sex": ("place", "total"),
    "top_cholesterol": ("place", "chol"),
    "mean_bp_by_pain_type": ("cp_code", "avg_resting_bp"),
}
REPORTED_COLUMNS = ("age", "trestbps", "chol", "thalch", "num", *reports.RISK_FACTORS)


def run_study(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    line_end: str | None = None,
) -> DataFrame:
    """Run ingestion, preprocessing, exploration, reporting and model comparison, and return summary metrics.

    Each result is written under its own name in ``output_folder``, and the analysis table is
    registered as ``prepared_patients``. The patients are profiled once for all results, which are
    then computed concurrently with model training.
    """
    load_result = load_folder(spark, csv_folder, f"{output_folder}/uploads", line_end)
    profile = profile_patients(load_result.patients)
    if not profile.rows:
        raise ValueError(
            f"No line in {csv_folder} fits the schema. Their verdicts are in {output_folder}/uploads."
        )
    # Uploaded ids may be duplicated or null, so key the split on all columns. Duplicate rows land in the same split.
    patients = with_holdout_flag(
        load_result.patients, key=load_result.patients.columns
    ).drop("dataset")
    prepared = Prepared.by(profile.preparation(MEASURES), patients)
    register_view(prepared.rows.drop("held_out"), PREPARED_VIEW)

    # Keep and impute the columns that the reports and models require, even if they are sparse.
    report_data, labelled = (
        Prepared.by(
            profile.preparation(MEASURES, always_keep=required).require(required),
            patients,
        )
        for required in (REPORTED_COLUMNS, ["num"])
    )
    report_builders = {
        "missing_value_profile": partial(missing_values, load_result.patients),
        "measure_histograms": partial(standardized_histograms, profile),
        "measure_densities": partial(standardized_densities, profile),
        "correlation_matrix": partial(prepared_correlations, prepared),
        **{
            name: partial(report, report_data)
            for name, report in COHORT_REPORTS.items()
        },
    }
    model_results, report_results = run_concurrently(
        spark,
        [
            partial(_store_model_results, labelled, output_folder),
            partial(_store_results, spark, report_builders, output_folder),
        ],
    )
    return store(
        _build_summary(load_result, {**report_results, **model_results}),
        f"{output_folder}/headlines",
    )


def run_published_study(
    spark: SparkSession, published_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Run the cohort reports and model comparison on a published analysis table, and return summary metrics.

    The table is the only input and is not preprocessed again. It is registered as ``prepared_patients``.
    Reports and holdout predictions are written to ``output_folder`` (default: ``<published_folder>/study``).
    """
    output_folder = output_folder or f"{published_folder}/study"
    prepared = load_prepared(spark, published_folder)
    prepared.preparation.require(REPORTED_COLUMNS)
    register_view(prepared.rows, PREPARED_VIEW)
    report_builders = {
        name: partial(report, prepared) for name, report in COHORT_REPORTS.items()
    }
    model_results, report_results = run_concurrently(
        spark,
        [
            partial(
                _store_model_results,
                prepared._replace(rows=with_holdout_flag(prepared.rows)),
                output_folder,
            ),
            partial(_store_results, spark, report_builders, output_folder),
        ],
    )
    sections = [
        _build_summary_section(name, report_results[name], *columns)
        for name, columns in REPORT_KEY_METRICS.items()
    ]
    sections.append(
        _build_summary_section(
            "model_comparison",
            model_results["model_comparison"],
            item="model",
            score="score",
        )
    )
    return reduce(DataFrame.unionByName, sections).withColumnRenamed(
        "section", "report"
    )


def study_from_published(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Preprocess the patients once and publish them to ``folder``, then run all reports and classifiers on that table."""
    folder = folder or new_scratch_path(spark, "published")
    store_prepared(read_patients(spark, data_dir), folder)
    return run_published_study(spark, folder)


def _store_results(
    spark: SparkSession, results: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    def compute_and_store(name: str) -> DataFrame:
        return store(results[name](), f"{folder}/{name}")

    return dict(
        zip(
            results,
            run_concurrently(
                spark, [partial(compute_and_store, name) for name in results]
            ),
        )
    )


def _store_model_results(labelled: Prepared, folder: str) -> dict[str, DataFrame]:
    spark = labelled.rows.sparkSession
    comparison = compare_models(labelled, f"{folder}/predictions")
    results = {
        "model_comparison": lambda: comparison.scores,
        "feature_importance": partial(
            comparison.classifiers["random_forest_binary"].feature_importance, spark
        ),
    }
    return _store_results(spark, results, folder)


def _build_summary(load_result: Load, results: Mapping[str, DataFrame]) -> DataFrame:
    severity_correlations = results["correlation_matrix"].filter("column_b = 'num'")
    sections = [
        _build_summary_section(
            "load", load_result.patients, item="'loaded'", figure="count(*)"
        ),
        _build_summary_section(
            "load", load_result.quarantine, item="'rejected'", figure="count(*)"
        ),
        _build_summary_section(
            "missing",
            results["missing_value_profile"],
            item="column_name",
            figure="missing_percent",
        ),
        _build_summary_section(
            "correlation", severity_correlations, item="column_a", figure="correlation"
        ),
        _build_summary_section(
            "age",
            results["rate_by_age_band"],
            item="age_group",
            figure="disease_ratio_percent",
        ),
        _build_summary_section(
            "cholesterol",
            results["rate_by_chol_band"],
            item="chol_group",
            figure="disease_ratio_percent",
        ),
        _build_summary_section(
            "model", results["model_comparison"], item="model", score="score"
        ),
        _build_summary_section(
            "importance",
            results["feature_importance"],
            item="feature",
            score="importance",
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def _build_summary_section(
    name: str, df: DataFrame, item: str, figure: str = "NULL", score: str = "NULL"
) -> DataFrame:
    """Project ``df`` to the summary schema. ``figure`` depends only on the data; ``score`` also depends on training."""
    return df.selectExpr(
        f"'{name}' AS section",
        f"string({item}) AS item",
        f"double({figure}) AS figure",
        f"double({score}) AS score",
    )
