"""Compare the sites that contribute data to the registry.

Sites are keyed by ``dataset``, with null treated as a separate site. The key's cardinality grows with the data
and it can be heavily skewed, so no job collects sites to the driver or processes a large site in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, exp

from cohortkit.functions.values import binarize
from cohortkit.operators.categories import frequency_order, level_counts
from cohortkit.operators.cohorts import expected_cases, outcome_rate
from cohortkit.operators.correlation import pearson
from cohortkit.operators.encoding import CategoryIndexer
from cohortkit.operators.grouped_logistic import fit_per_group
from cohortkit.operators.imputation import impute_by_group, with_missing_count
from cohortkit.operators.logistic import INTERCEPT
from cohortkit.operators.missing import missing_profile
from cohortkit.operators.ordering import number_rows_by_group, top_k
from cohortkit.operators.reshape import melt, lookup_slot_string
from cohortkit.plans.preparing import (
    Prepared,
    fit_column_preprocessor,
    nullify_sentinels,
)
from cohortkit.registry import CLINICAL_COLUMNS, COHORT_COLUMN_ALIASES, MEASURES
from cohortkit.sources.tables import read_patients

TOP = 10
LABELLED_BY_CODE = ("sex", "cp")


def outcome_rate_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient count, disease rate and mean measures per site, without scaling or imputation."""
    mean_columns = {
        f"mean_{measure}": measure for measure in ["age", "trestbps", "chol"]
    }
    rates = outcome_rate(
        _read_patients_without_sentinels(spark, data_dir),
        ["dataset"],
        binarize("num"),
        mean_columns,
        decimals=None,
    )
    return rates.withColumnsRenamed(COHORT_COLUMN_ALIASES)


def adjusted_site_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected case counts per site, adjusting for age and sex."""
    adjusted_rates = expected_cases(
        read_patients(spark, data_dir), "dataset", ["age", "sex"], binarize("num")
    )
    return adjusted_rates.withColumnsRenamed(COHORT_COLUMN_ALIASES)


def site_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per site and column, flagging columns over the missing-rate threshold at that site."""
    profile = missing_profile(
        _read_patients_without_sentinels(spark, data_dir),
        CLINICAL_COLUMNS,
        by=["dataset"],
    )
    return profile.withColumnRenamed("rows", "patients")


def impute_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with the site median, falling back to the global median."""
    patients = _read_patients_without_sentinels(spark, data_dir).select(
        "id", "dataset", *MEASURES
    )
    return impute_by_group(with_missing_count(patients, MEASURES), "dataset", MEASURES)


def site_outcome_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's Pearson correlation with severity per site, to check whether the overall pattern holds."""
    long_df = melt(
        _read_patients_without_sentinels(spark, data_dir),
        MEASURES,
        "double",
        keep=["dataset", "num"],
    )
    return pearson(long_df, "value", "num", by=["dataset", "slot"]).select(
        "dataset",
        lookup_slot_string(MEASURES).alias("measure"),
        "pairs",
        F.round("correlation", 6).alias("correlation"),
    )


def top_cholesterol_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten patients with the highest measured cholesterol at each site."""
    valid_chol_df = read_patients(spark, data_dir).filter("chol <> 0")
    return top_k(valid_chol_df, [desc("chol"), "id"], TOP, by=["dataset"]).select(
        "dataset", "place", "id", "sex", "chol"
    )


def site_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-site and global frequency-ordered codes for sex and chest pain.

    A mismatch means that encoding the site on its own would produce the wrong labels.
    """
    patients = read_patients(spark, data_dir)
    counts = level_counts(patients, LABELLED_BY_CODE, by=["dataset"]).filter(
        "category IS NOT NULL"
    )
    global_codes = CategoryIndexer(LABELLED_BY_CODE).fit(patients)
    ranked_df = number_rows_by_group(
        counts,
        ["dataset", "column_name"],
        frequency_order(),
        at_most=max(global_codes.sizes.values()),
    )
    # The indexer encodes by column name, so project each category back into its source column.
    source_column_exprs = [
        f"IF(column_name = '{column}', category, NULL) AS {column}"
        for column in LABELLED_BY_CODE
    ]
    return (
        global_codes.transform(ranked_df.selectExpr("*", *source_column_exprs))
        .selectExpr(
            "dataset",
            "column_name",
            "category",
            "rows AS patients",
            "CAST(place - 1 AS INT) AS site_code",
            f"CAST(coalesce({', '.join(LABELLED_BY_CODE)}) AS INT) AS overall_code",
        )
        .selectExpr("*", "site_code <> overall_code AS differs")
    )


def site_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge logistic regression of disease on the five measures per site and return the odds ratios."""
    patients = read_patients(spark, data_dir)
    prepared = Prepared.by(
        fit_column_preprocessor(patients, [*MEASURES, "num"]), patients
    )
    site_models = fit_per_group(prepared.rows, "dataset", MEASURES, "target")
    coefficients = site_models.selectExpr(
        "dataset", "rows AS patients", "posexplode(coefficients) AS (slot, coefficient)"
    )
    return coefficients.select(
        "dataset",
        lookup_slot_string([*MEASURES, INTERCEPT]).alias("term"),
        "patients",
        exp("coefficient").alias("odds_ratio"),
    )


def _read_patients_without_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_sentinels(read_patients(spark, data_dir))
