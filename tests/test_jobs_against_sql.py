"""Compare each job with its reference SQL, if any: the matching uppercase constant in the sibling ``_sql`` module."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib import import_module

import pytest

from cohortkit.plans import (
    admissions,
    exploration,
    extracts,
    features,
    laboratory,
    preparing,
    reports,
    screening,
    sites,
    summaries,
    uploads,
)
from cohortkit.streaming import current_patients, intake, monitors
from tests.awkward_tables import write_table
from tests.support import assert_matches_sql

BATCH_MODULES = [
    uploads,
    preparing,
    exploration,
    reports,
    features,
    laboratory,
    screening,
    sites,
    admissions,
]
MODULES = [*BATCH_MODULES, extracts, summaries, intake, monitors, current_patients]
SORTED_JOBS = {
    reports.rate_by_age_band,
    extracts.patients_by_severity,
    extracts.first_patients,
    summaries.pain_types_in_order,
}


def get_reference_sql(job):
    return getattr(import_module(f"{job.__module__}_sql"), job.__name__.upper(), None)


JOBS = [
    job
    for module in MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__
    and not name.startswith("_")
    and get_reference_sql(job)
]


@cache
def comparisons(spark, data_dir, module_name):
    """Run a module's SQL comparisons concurrently, since Spark overhead dominates the runtime on small tables."""

    def compare(job):
        assert_matches_sql(
            job(spark, data_dir),
            data_dir,
            get_reference_sql(job),
            ordered=job in SORTED_JOBS,
        )

    # The jobs in ``preparing`` register the same view, so they must run sequentially.
    with ThreadPoolExecutor(1 if module_name == preparing.__name__ else 4) as pool:
        return {
            job: pool.submit(compare, job)
            for job in JOBS
            if job.__module__ == module_name
        }


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_on_typical_data(spark, small_dir, job):
    comparisons(spark, small_dir, job.__module__)[job].result()


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_on_edge_case_data_treated_as_large(
    spark, awkward_dir, as_if_large, configure, job
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    comparisons(spark, awkward_dir, job.__module__)[job].result()


@pytest.mark.parametrize(
    "job",
    [
        preparing.missing_value_profile,
        preparing.prepare_patients,
        exploration.measure_histograms,
        exploration.correlation_matrix,
        exploration.band_ranges,
        exploration.high_risk_profiles,
        laboratory.measure_summary,
        laboratory.pairwise_correlations,
        screening.lab_measure_auc,
        sites.impute_by_site,
    ],
)
@pytest.mark.parametrize("rows", [0, 2], ids=["empty", "all null"])
def test_matches_sql_on_empty_and_all_null_tables(spark, tmp_path, job, rows):
    write_table(tmp_path, "patients", [{"id": row_id} for row_id in range(rows)])
    write_table(
        tmp_path, "lab_panels", [{"panel_id": row_id} for row_id in range(rows)]
    )
    assert_matches_sql(job(spark, str(tmp_path)), tmp_path, get_reference_sql(job))


def test_measures_by_severity_averages_all_five_measures(spark, tmp_path):
    patient = {
        "id": 1,
        "num": 2,
        "age": 50,
        "trestbps": 120,
        "chol": 0,
        "thalch": 150,
        "oldpeak": 1.0,
    }
    write_table(
        tmp_path,
        "patients",
        [patient, {**patient, "id": 2, "age": 61, "chol": 200, "oldpeak": 0.5}],
    )
    assert summaries.measures_by_severity(spark, str(tmp_path)).collect() == [
        (2, 55.5, 120.0, 200.0, 150.0, 0.75)
    ]
