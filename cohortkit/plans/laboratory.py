"""Profiling and cleaning jobs for the lab panels, a wide table with mixed types and high-cardinality columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.columns import (
    NUMERIC_TYPES,
    infer_column_roles,
    get_columns_by_type,
)
from cohortkit.operators import categories, correlation, curves
from cohortkit.operators.distributions import describe, medians, quantiles
from cohortkit.operators.encoding import CategoryIndexer
from cohortkit.operators.imputation import (
    MedianImputer,
    ModeImputer,
    with_missing_count,
)
from cohortkit.operators.missing import SparseColumnDropper
from cohortkit.operators.moments import summarize
from cohortkit.operators.scaling import ZScoreScaler
from cohortkit.registry import LAB_CATEGORIES, LAB_IDENTIFIERS
from cohortkit.runtime import create_small_dataframe
from cohortkit.sources.tables import register_view, read_panels

PRUNED_VIEW = "pruned_lab_panels"
DICTIONARY_VIEW = "lab_category_codes"
MEDIAN_RANK_ERROR = 0.01
QUARTILES = (0.25, 0.5, 0.75)


def get_measure_columns(panels: DataFrame) -> list[str]:
    """Return all numeric columns except identifiers, so that new assays need no code change."""
    return get_columns_by_type(panels, NUMERIC_TYPES, exclude=LAB_IDENTIFIERS)


def schema_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column with its data type and its role in cleaning and encoding."""
    panels = read_panels(spark, data_dir)
    roles = infer_column_roles(panels, LAB_IDENTIFIERS)
    rows = [
        (ordinal, name, data_type, roles[name])
        for ordinal, (name, data_type) in enumerate(panels.dtypes, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "ordinal int, column_name string, data_type string, role string"
    )


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop columns that are more than 50% null and list the retained columns.

    The pruned table is registered as the ``pruned_lab_panels`` view.
    """
    panels = read_panels(spark, data_dir)
    dropper_model = SparseColumnDropper().fit(panels)
    retained_columns = register_view(
        dropper_model.transform(panels), PRUNED_VIEW
    ).columns
    rows = [
        (ordinal, column, dropper_model.nulls[column], dropper_model.rows)
        for ordinal, column in enumerate(retained_columns, start=1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "ordinal int, column_name string, null_count bigint, total_rows bigint",
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each categorical column, rank them by descending frequency and flag the mode."""
    return categories.value_counts(
        read_panels(spark, data_dir), LAB_CATEGORIES
    ).withColumnRenamed("rows", "panels")


def approx_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical column's cardinality and mode, as a cheap guide to encoding and imputation."""
    return categories.sketch_levels(read_panels(spark, data_dir), LAB_CATEGORIES)


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each measure's mean, spread and skewness, to detect non-normal distributions before scaling."""
    panels = read_panels(spark, data_dir)
    return summarize(panels, get_measure_columns(panels))


def exact_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of each measure, even when nearly all its values are distinct."""
    panels = read_panels(spark, data_dir)
    distributions = describe(panels, get_measure_columns(panels))
    quartiles_by_measure = quantiles(panels, distributions, QUARTILES)
    rows = [
        (
            measure,
            distributions[measure].usable,
            *quartiles_by_measure.get(measure, [None] * len(QUARTILES)),
        )
        for measure in distributions
    ]
    return create_small_dataframe(
        spark, rows, "measure string, usable bigint, q1 double, q2 double, q3 double"
    )


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median of each measure within 1% rank error, usually in a single scan."""
    panels = read_panels(spark, data_dir)
    distributions = describe(panels, get_measure_columns(panels))
    median_by_measure = medians(panels, distributions, MEDIAN_RANK_ERROR)
    rows = [
        (measure, distributions[measure].usable, median_by_measure.get(measure))
        for measure in distributions
    ]
    return create_small_dataframe(
        spark, rows, "measure string, usable bigint, median_value double"
    )


def lab_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram of each measure in its original units, without imputation."""
    panels = read_panels(spark, data_dir)
    return curves.histograms(
        panels, describe(panels, get_measure_columns(panels))
    ).withColumnRenamed("rows", "panels")


def approx_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each measure's kernel density to within 1% of its peak, regardless of cardinality."""
    panels = read_panels(spark, data_dir)
    return curves.approx_kernel_densities(panels, get_measure_columns(panels))


def pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of measures using pairwise-complete observations, without imputation."""
    panels = read_panels(spark, data_dir)
    return correlation.pairwise_correlations(
        panels, get_measure_columns(panels)
    ).selectExpr(
        "column_a AS measure_a",
        "column_b AS measure_b",
        "pairs",
        "round(correlation, 6) AS correlation",
    )


def impute_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in each categorical column with its mode."""
    panels = read_panels(spark, data_dir).select("panel_id", *LAB_CATEGORIES)
    return ModeImputer().fit(panels).transform(panels)


def impute_approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each measure with its approximate median, preserving its type, and count missing values per panel."""
    panels = read_panels(spark, data_dir)
    measures = get_measure_columns(panels)
    imputer_model = MedianImputer(measures, MEDIAN_RANK_ERROR).fit(panels)
    return imputer_model.transform(
        with_missing_count(panels.select("panel_id", *measures), measures)
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each categorical column by frequency rank, even when its cardinality grows with the table.

    The value-to-code mapping is registered as the ``lab_category_codes`` view.
    """
    panels = read_panels(spark, data_dir).select("panel_id", *LAB_CATEGORIES)
    indexer_model = CategoryIndexer().fit(panels)
    register_view(indexer_model.dictionary(spark), DICTIONARY_VIEW)
    return indexer_model.transform(panels)


def zscore_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each measure to zero mean and unit variance, without imputing missing values."""
    panels = read_panels(spark, data_dir)
    measures = get_measure_columns(panels)
    return (
        ZScoreScaler(measures)
        .fit(panels)
        .transform(panels.select("panel_id", *measures))
    )
