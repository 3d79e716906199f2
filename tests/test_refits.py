"""Compare jobs that fit multiple models or power transforms at once with individual fits in pandas."""

import numpy as np
import pandas as pd
import pytest

from cohortkit.operators.preparation import profile_subsets, profile_table
from cohortkit.operators.subsets import PART, Subsets
from cohortkit.plans import preparing, retraining, validation
from cohortkit.registry import FINDINGS, MEASURES, ROUTINE_FEATURES, ZERO_IS_MISSING
from cohortkit.sources.tables import read_patients
from tests.awkward_tables import write_table
from tests.support import to_pandas, fit_newton_logistic, pairwise_auc, run_sql


def reference_probabilities(train_pdf, score_pdf, features):
    """Fit preprocessing and a logistic model on ``train_pdf``, and return disease probabilities for ``score_pdf``."""
    columns = []
    for name in features:
        train_col, score_col = train_pdf[name], score_pdf[name]
        if pd.api.types.is_numeric_dtype(train_col) and train_col.dtype != bool:
            missing_values = [
                np.inf,
                -np.inf,
                *([0] if name in ZERO_IS_MISSING else []),
            ]
            pair = [
                values.astype(float).replace(missing_values, np.nan)
                for values in (train_col, score_col)
            ]
            pair = [values.fillna(pair[0].quantile(0.5, "lower")) for values in pair]
        else:
            counts = train_col.value_counts().to_dict()
            levels = sorted(counts, key=lambda level: (-counts[level], level))
            codes = {level: code for code, level in enumerate(levels)}
            pair = [
                pd.Series([0 if pd.isna(v) else codes.get(v, len(codes)) for v in col])
                for col in (train_col, score_col)
            ]
        if pair[0].nunique() > 1:
            columns.append(
                [(values - pair[0].mean()) / pair[0].std() for values in pair]
            )
    x_train, x_score = (
        np.column_stack(split_columns) for split_columns in zip(*columns)
    )
    coefficients, _ = fit_newton_logistic(x_train, train_pdf.num > 0)
    return list(1 / (1 + np.exp(-x_score @ coefficients[:-1] - coefficients[-1])))


def test_subset_profiles_match_individual_profiles(spark, awkward_dir):
    patients = read_patients(spark, awkward_dir).selectExpr(
        f"int(id % 4) AS {PART}", *FINDINGS
    )
    subsets = Subsets.leaving_one_out(4)
    for subset, actual in list(
        enumerate(profile_subsets(patients, subsets, ZERO_IS_MISSING))
    )[::3]:
        expected = profile_table(
            subsets.rows_of(patients, subset), ZERO_IS_MISSING, exclude=[PART]
        )
        assert (actual.rows, actual.medians, actual.levels) == (
            expected.rows,
            expected.medians,
            expected.levels,
        )
        for name, distribution in expected.distributions.items():
            assert actual.distributions[name].moments == pytest.approx(
                distribution.moments
            )


def test_each_month_is_scored_by_model_trained_on_prior_data(spark, data_dir):
    scored = to_pandas(retraining.monthly_retraining(spark, data_dir))
    records = (
        run_sql(data_dir, "SELECT DISTINCT * FROM admissions")
        .to_pandas()
        .set_index("record_id")
    )
    reported = dict(spark.table("monthly_scores").collect())
    assert sorted(scored.record_id) == sorted(records.index)
    for month, pdf in scored.groupby("month_start"):
        training_sql = f"""
            FROM (FROM patients UNION ALL BY NAME FROM admissions WHERE sent_at < '{month} 00:00:00+00')
            WHERE id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC, record_id DESC) = 1"""
        training = run_sql(data_dir, training_sql).to_pandas().dropna(subset="num")
        expected = reference_probabilities(
            training, records.loc[pdf.record_id], ROUTINE_FEATURES
        )
        assert set(pdf.trained_on) == {len(training)} and list(
            pdf.probability
        ) == pytest.approx(expected, rel=2e-3)
        diagnosed = pdf.dropna()
        assert reported[month] == pytest.approx(
            pairwise_auc(diagnosed.probability, diagnosed.target), abs=5e-4
        )


def test_monthly_retraining_returns_no_rows_for_empty_admissions(spark, tmp_path):
    write_table(tmp_path, "patients", [{"id": 1, "num": 1}])
    write_table(tmp_path, "admissions", [])
    assert retraining.monthly_retraining(spark, str(tmp_path)).collect() == []


def test_base_and_lab_models_match_reference_on_same_patients(spark, medium_dir):
    scored = to_pandas(validation.lab_added_value(spark, medium_dir).orderBy("id"))
    latest_panel_sql = """
        FROM patients JOIN lab_panels USING (id) WHERE num IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY drawn_at DESC, panel_id DESC) = 1 ORDER BY id"""
    pdf = run_sql(medium_dir, latest_panel_sql).to_pandas().astype({"hba1c": float})
    assert list(scored.panel_id) == list(pdf.panel_id)

    training = pdf[~scored.held_out]
    test = scored[scored.held_out]
    reported = spark.table("lab_value_scores").first()
    for model, features in [
        ("base", FINDINGS),
        ("lab", [*FINDINGS, *pdf.loc[:, "ldl":"dilution"]]),
    ]:
        retained_cols = [
            name for name in features if training[name].isna().mean() <= 0.5
        ]
        expected = reference_probabilities(training, pdf, retained_cols)
        assert list(scored[f"{model}_probability"]) == pytest.approx(expected, abs=1e-3)
        auc = pairwise_auc(test[f"{model}_probability"], test.target)
        assert reported[f"{model}_auc"] == pytest.approx(auc, abs=5e-4)
    assert reported.gain == reported.lab_auc - reported.base_auc


def test_power_transform_uses_maximum_likelihood_lambda_per_measure(spark, data_dir):
    def yeo_johnson(values, power):
        exponent = np.where(values >= 0, power, 2 - power)
        return np.sign(values) * ((1 + np.abs(values)) ** exponent - 1) / exponent

    actual = to_pandas(
        preparing.transform_skewed_measures(spark, data_dir).orderBy("id")
    )
    reported = to_pandas(spark.table("measure_powers")).set_index("measure")
    scaled = to_pandas(preparing.prepare_patients(spark, data_dir).orderBy("id"))
    for measure in MEASURES:
        values = scaled[measure].to_numpy()
        if scaled[measure].nunique() < 2:
            assert actual[measure].equals(scaled[measure])
            continue
        mean_signed_log = np.mean(np.sign(values) * np.log1p(np.abs(values)))
        best = max(
            np.arange(-4.9995, 5, 0.001),
            key=lambda p: (p - 1) * mean_signed_log
            - np.log(yeo_johnson(values, p).std()),
        )
        assert list(actual[measure]) == pytest.approx(
            list(yeo_johnson(values, best)), rel=3e-3
        )
        assert reported.power[measure] == pytest.approx(best, abs=1e-3)
        assert reported.skew_after[measure] == pytest.approx(
            actual[measure].skew(), abs=0.01
        )
