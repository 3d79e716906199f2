"""Check that approximate jobs match the exact results within their stated error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from cohortkit.operators import evaluation
from cohortkit.operators.categories import sketch_levels
from cohortkit.operators.model_selection import auc_scores
from cohortkit.plans import (
    laboratory,
    laboratory_sql,
    screening,
    screening_sql,
    summaries,
)
from cohortkit.plans.extracts import measured_patients
from cohortkit.sources.tables import read_panels
from tests.support import column, pairwise_auc, run_sql, table


def is_usable(value):
    return value is not None and math.isfinite(value)


def assert_near_median(value, values):
    ordered = sorted(filter(is_usable, values))
    allowed = ordered[
        max(math.floor(0.49 * len(ordered)), 1) - 1 : math.ceil(0.51 * len(ordered))
    ]
    assert float(value) in map(float, allowed) if ordered else value is None


def test_approx_medians_are_within_rank_error(spark, data_dir):
    panels = read_panels(spark, data_dir).toArrow().to_pydict()
    rows = laboratory.approx_medians(spark, data_dir).collect()
    assert len(rows) == 14
    for measure, valid_count, median in rows:
        assert valid_count == sum(map(is_usable, panels[measure]))
        assert_near_median(median, panels[measure])
    for measure, median in summaries.typical_measures(spark, data_dir).collect():
        assert_near_median(median, column(measured_patients(spark, data_dir), measure))


def test_approx_median_imputation_changes_only_missing_values(spark, data_dir):
    panels = read_panels(spark, data_dir)
    imputed = laboratory.impute_approx_medians(spark, data_dir)
    measures = laboratory.get_measure_columns(panels)
    assert imputed.dtypes == [
        *panels.select("panel_id", *measures).dtypes,
        ("gaps", "int"),
    ]
    before, after = (
        df.orderBy("panel_id").toArrow().to_pydict() for df in (panels, imputed)
    )
    assert after["gaps"] == [
        sum(not is_usable(value) for value in row)
        for row in zip(*map(before.get, measures))
    ]
    for measure in measures:
        value_pairs = list(zip(before[measure], after[measure]))
        assert all(old == new for old, new in value_pairs if is_usable(old))
        fill_values = {new for old, new in value_pairs if not is_usable(old)}
        assert len(fill_values) <= 1
        for fill_value in fill_values:
            assert_near_median(fill_value, before[measure])


def test_approx_density_error_is_within_one_percent_of_peak(spark, data_dir):
    actual = laboratory.approx_densities(spark, data_dir).toArrow().to_pandas()
    exact = run_sql(data_dir, laboratory_sql.EXACT_DENSITIES).to_pandas()
    joined = actual.merge(exact, on=["measure", "point"], suffixes=("", "_exact"))
    assert len(joined) == len(actual) == len(exact)
    assert np.allclose(joined.x, joined.x_exact, rtol=1e-9, atol=1e-12)
    peaks = joined.groupby("measure").density_exact.transform("max")
    assert ((joined.density - joined.density_exact).abs() <= 0.01 * peaks).all()


def test_approx_category_profile_is_within_error_bounds(spark, data_dir):
    panels = read_panels(spark, data_dir).toArrow().to_pydict()
    rows = laboratory.approx_category_profile(spark, data_dir).collect()
    assert len(rows) == 6
    for name, non_null_count, distinct_count, mode in rows:
        counts = Counter(
            value if isinstance(value, str) else str(value).lower()
            for value in panels[name]
            if value is not None
        )
        assert non_null_count == counts.total()
        assert abs(distinct_count - len(counts)) <= max(0.05 * len(counts), 1)
        assert (
            counts[mode] >= max(max(counts.values()) - 0.01 * non_null_count, 1)
            if counts
            else mode is None
        )


def test_column_of_unique_values_still_has_top_value(spark):
    (row,) = sketch_levels(
        spark.range(100_000).selectExpr("CAST(id AS STRING) AS x"), ["x"]
    ).collect()
    assert (
        row.distinct_values == pytest.approx(100_000, rel=0.05)
        and 0 <= int(row.top_value) < 100_000
    )


def test_approx_auc_per_tool_is_within_tolerance(spark, data_dir):
    exact = {
        row.pop("tool"): row
        for row in run_sql(data_dir, screening_sql.ROC_AUC).to_pylist()
    }
    actual = {
        row.pop("tool"): row
        for row in screening.approx_roc_auc(spark, data_dir).toArrow().to_pylist()
    }
    assert actual == {
        tool: pytest.approx(row, abs=0.002) for tool, row in exact.items()
    }


def test_roc_auc_counts_ties_as_half(spark):
    scored = table(
        spark,
        "score double, positive boolean",
        [(0.1, False), (0.5, False), (0.5, True), (0.9, True)],
    )
    assert tuple(evaluation.roc_auc(scored).first()) == (2, 2, 0.875)
    assert tuple(evaluation.roc_auc(scored.limit(0)).first()) == (0, 0, None)


def test_auc_error_bounds_hold_for_rare_class_near_many_tied_scores(spark):
    rng = np.random.default_rng(0)
    scores = np.concatenate(
        [np.full(20_000, 0.5), rng.random(10_000), 0.5 + rng.random(12) * 1e-9]
    )
    positive = np.arange(len(scores)) >= 30_000
    scored = table(
        spark,
        "score double, positive boolean",
        list(zip(scores.tolist(), positive.tolist())),
    )
    exact = pairwise_auc(scores, positive)
    assert evaluation.approx_roc_auc(scored).first().auc == pytest.approx(
        exact, abs=0.002
    )
    binned = evaluation.probability_auc(scored).first()
    assert 0.1 < abs(binned.auc - exact) <= binned.error + 1e-12
    predictions = scored.selectExpr(
        "'model' AS model", "score AS probability", "CAST(positive AS INT) AS label"
    )
    assert auc_scores(predictions, "label", "model")["model"].value == pytest.approx(
        exact
    )
