"""Compare distributed logistic regression with an in-memory Newton's method reference."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from cohortkit.operators.grouped_logistic import fit_per_group
from cohortkit.operators.logistic import fit_logistic
from cohortkit.operators.vectors import Features
from cohortkit.plans import admissions_sql, explanation, sites
from cohortkit.plans.common_sql import PREPROCESSING_CTES
from cohortkit.registry import MEASURES, ROUTINE_FEATURES
from cohortkit.streaming import intake
from tests.support import column, to_pandas, fit_newton_logistic, run_sql, table

FEATURES = list(ROUTINE_FEATURES)


@pytest.fixture
def scaled(data_dir):
    sql = f"WITH {PREPROCESSING_CTES} SELECT scaled.*, dataset FROM scaled JOIN patients USING (id)"
    return run_sql(data_dir, sql).to_pandas()


def fit_reference_model(pdf, feature_cols):
    """Return the coefficients by term (0 for constant features) and the mean log loss."""
    varying_cols = [name for name in feature_cols if pdf[name].nunique() > 1]
    coefficients, log_loss = fit_newton_logistic(
        pdf[varying_cols].to_numpy(), pdf.target
    )
    return (
        dict.fromkeys(feature_cols, 0.0)
        | dict(zip([*varying_cols, "intercept"], coefficients)),
        log_loss,
    )


def test_odds_ratios(spark, data_dir, scaled):
    expected = {
        term: np.exp(coefficient)
        for term, coefficient in fit_reference_model(scaled, FEATURES)[0].items()
    }
    assert dict(explanation.odds_ratios(spark, data_dir).collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_backward_elimination_drops_weakest_feature_each_round(spark, data_dir, scaled):
    remaining = list(FEATURES)
    for step in explanation.backward_feature_elimination(spark, data_dir).collect():
        coefficients, log_loss = fit_reference_model(scaled, remaining)
        importances = {
            name: abs(coefficients[name]) * scaled[name].std() for name in remaining
        }
        assert (step.round_no, step.features) == (12 - len(remaining), len(remaining))
        assert importances[step.dropped] <= min(importances.values()) + 1e-3
        assert step.log_loss == pytest.approx(log_loss, rel=2e-4)
        remaining.remove(step.dropped)
    assert not remaining


def test_streaming_scores_match_maximum_likelihood_probabilities(
    spark, data_dir, scaled
):
    coefficients, _ = fit_reference_model(scaled, FEATURES)
    records = (
        run_sql(data_dir, admissions_sql.PREPARE_ADMISSIONS)
        .to_pandas()
        .sort_values("record_id")
    )
    log_odds = coefficients["intercept"] + records[FEATURES].to_numpy() @ [
        coefficients[name] for name in FEATURES
    ]
    scored = to_pandas(intake.stream_risk_scoring(spark, data_dir)).sort_values(
        "record_id"
    )
    assert list(scored.record_id) == list(records.record_id)
    assert scored.probability.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-log_odds)), abs=1e-3
    )
    assert (scored.alert == (scored.probability > 0.5)).all()


def test_site_odds_ratios_match_ridge_reference(spark, data_dir, scaled):
    actual = {
        (row.dataset, row.term): row[2:]
        for row in sites.site_odds_ratios(spark, data_dir).collect()
    }
    for site in set(scaled.dataset):
        site_pdf = scaled[
            scaled.dataset.isna() if site is None else scaled.dataset == site
        ]
        coefficients, _ = fit_newton_logistic(
            site_pdf[list(MEASURES)].to_numpy(), site_pdf.target, penalty=1.0
        )
        for term, coefficient in zip([*MEASURES, "intercept"], coefficients):
            assert actual.pop((site, term)) == (
                len(site_pdf),
                pytest.approx(np.exp(coefficient), rel=1e-3),
            )
    assert not actual


def test_groups_too_large_for_one_task_match_reference(spark, as_if_large):
    rng = np.random.default_rng(0)
    sizes = {"large": 900, None: 400, "all ill": 60, "small": 30, "lone": 1}
    features = {group: rng.normal(0, 1, (size, 2)) for group, size in sizes.items()}
    labels = {
        group: (x[:, 0] + rng.logistic(size=len(x)) > 0) | (group == "all ill")
        for group, x in features.items()
    }
    rows = [
        (group, *x, int(y))
        for group in sizes
        for x, y in zip(features[group].tolist(), labels[group])
    ]
    df = table(spark, "g string, a double, b double, y int", rows)
    fits = fit_per_group(df, "g", ["a", "b"], "y", one_task_examples=50).collect()
    assert len(fits) == len(sizes) and {fit.g: fit.rows for fit in fits} == sizes
    for group, _, coefficients in fits:
        assert coefficients == pytest.approx(
            fit_newton_logistic(features[group], labels[group], penalty=1.0)[0],
            abs=1e-3,
        )


def test_coefficients_match_spark_ml_at_any_feature_scale(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(0, 1, (3000, 2))
    rows = [
        (a * 1e6 + 5e6, b * 1e-4, 7.0, int(a - b + rng.logistic() > 0))
        for a, b in x.tolist()
    ]
    df = table(spark, "large double, tiny double, same double, label int", rows)
    model = fit_logistic(df, ["large", "tiny", "same"], "label")
    spark_model = LogisticRegression(tol=1e-10).fit(
        Features(["large", "tiny", "same"]).assemble(df)
    )
    assert [*model.coefficients.values(), model.intercept] == pytest.approx(
        [*spark_model.coefficients, spark_model.intercept], rel=1e-3
    )


def test_fit_handles_perfect_separation(spark):
    df = table(
        spark,
        "x double, twin double, y int",
        [(x, x, int(x > 0)) for x in (-2.0, -1.0, 1.0, 2.0)],
    )
    scored = fit_logistic(df, ["x", "twin"], "y").transform(df)
    assert column(scored, "probability") == pytest.approx([0, 0, 1, 1], abs=1e-3)


@pytest.mark.parametrize("one_task_examples", [2, 100])
def test_extreme_outlier_does_not_cause_premature_convergence(spark, one_task_examples):
    x = np.array([[600.0], [0.001], [-0.002], [0.0]])
    y = [1, 1, 0, 0]
    df = table(
        spark,
        "g int, x double, y int",
        [(0, value, label) for (value,), label in zip(x.tolist(), y)],
    )
    (fit,) = fit_per_group(
        df, "g", ["x"], "y", one_task_examples=one_task_examples
    ).collect()
    assert fit.coefficients == pytest.approx(
        fit_newton_logistic(x, y, penalty=1.0)[0], abs=1e-3
    )
