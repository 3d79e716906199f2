import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.operators.correlation import (
    correlation_matrix,
    pairwise_correlations,
    pearson,
)
from cohortkit.operators.curves import kernel_densities, histograms
from cohortkit.operators.distributions import describe, medians, quantiles
from cohortkit.operators.moments import moments
from tests.support import column, table

QUANTILE_PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 1.0]


def lower_quantiles(values):
    ordered = sorted(
        value for value in values if value is not None and math.isfinite(value)
    )
    return (
        [
            ordered[max(math.ceil(len(ordered) * prob), 1) - 1]
            for prob in QUANTILE_PROBABILITIES
        ]
        if ordered
        else None
    )


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(values=st.lists(st.none() | st.floats() | st.floats(1, 1.0001), max_size=40))
def test_quantiles_are_exact_for_arbitrary_doubles(spark, values):
    df = table(spark, "x double", values)
    assert quantiles(df, describe(df, ["x"]), QUANTILE_PROBABILITIES).get(
        "x"
    ) == lower_quantiles(values)


def test_quantiles_are_exact_when_values_differ_only_in_low_order_bits(spark):
    values = [
        1.0009,
        *(1 + np.random.default_rng(0).integers(0, 10**5, 20_000) * 2.0**-52).tolist(),
    ]
    df = table(spark, "x double", values)
    assert quantiles(df, describe(df, ["x"]), QUANTILE_PROBABILITIES)[
        "x"
    ] == lower_quantiles(values)


def test_approx_medians_are_within_rank_error_and_independent_of_partitioning(spark):
    values = np.random.default_rng(1).lognormal(0, 1, 30_000)
    repartitioned_dfs = [
        table(spark, "x double", values.tolist()).repartition(count) for count in (1, 7)
    ]
    (median,) = {
        medians(df, describe(df, ["x"]), rank_error=0.01)["x"]
        for df in repartitioned_dfs
    }
    assert median in values and 0.49 <= np.mean(values <= median) <= 0.51


def test_collected_bucket_count_is_bounded_for_high_cardinality_column(spark):
    df = spark.range(1_000_000).selectExpr("1 + id / 1e6 AS x")
    assert len(describe(df, ["x"])["x"].buckets) <= 513


def test_moments_are_accurate_with_large_offset_and_after_imputation(spark):
    values = (1e9 + np.random.default_rng(2).normal(0, 1, 999)).tolist()
    df = table(spark, "x double", [*values, None, math.nan])
    imputed = [*values, *[np.median(values)] * 2]
    assert moments(df, ["x"])["x"].deviation == pytest.approx(
        np.std(values, ddof=1), rel=1e-6
    )
    actual = describe(df, ["x"])["x"].filled(np.median(values)).moments
    assert actual.usable == 1001 and actual.deviation == pytest.approx(
        np.std(imputed, ddof=1), rel=1e-6
    )


def test_histograms_include_empty_bins_and_use_one_bin_for_constant_column(spark):
    df = table(
        spark,
        "x double, same int, none int",
        [(0.0, 5, None), (1.0, 5, None), (10.0, 5, None)],
    )
    bins = histograms(df, describe(df, df.columns), bins=5).orderBy("measure", "bin")
    assert column(bins, "rows") == [3, 2, 0, 0, 0, 1]
    assert column(bins, "hi") == [5, 2, 4, 6, 8, 10]


def test_densities_with_explicit_bandwidth_match_gaussian_kde(spark):
    values = np.array([0.0, 0.0, 1.0, 4.0])
    df = table(spark, "x double", values.tolist())
    curve = kernel_densities(df, describe(df, ["x"]), points=5, bandwidth=0.5).orderBy(
        "point"
    )
    expected = [
        np.mean(np.exp(-(((x - values) / 0.5) ** 2) / 2))
        / (0.5 * math.sqrt(2 * math.pi))
        for x in range(5)
    ]
    assert column(curve, "density") == pytest.approx(expected)


def test_pearson_skips_nulls_and_is_null_for_constant_column(spark):
    df = table(
        spark,
        "x int, y double, same double",
        [(1, 1.0, 0.1), (2, 2.0, 0.1), (3, 3.0, 0.1), (4, None, 0.1)],
    )
    assert tuple(pearson(df, "x", "y").first()) == pytest.approx((3, 1.0))
    assert tuple(pearson(df, "x", "same").first()) == (4, None)


def test_correlations_are_accurate_with_large_offset_and_across_batches(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    a, noise = np.random.default_rng(3).normal(0, 1, (2, 500))
    a, b = np.sort(a) + 1e8, np.sort(a) + noise
    df = table(
        spark,
        "a double, b double, c double",
        [(None, 1.0, 0.1), *((x, y, 0.1) for x, y in zip(a, b))],
    )
    expected = pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-7)
    for result in (
        correlation_matrix(df, df.columns),
        pairwise_correlations(df, df.columns),
    ):
        actual = {
            (row.column_a, row.column_b): row.correlation for row in result.collect()
        }
        assert actual["a", "b"] == expected and actual["a", "c"] is None
