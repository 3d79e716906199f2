"""Tests that risk groups match a NumPy reference and require ranking only a subset of scores."""

import numpy as np
import pytest

from cohortkit.operators import evaluation
from tests.support import assert_same_rows, table

SCHEMA = "model string, score double, positive boolean"


def reference_risk_groups(scores, is_positive):
    groups = 1 + 10 * np.searchsorted(np.sort(scores), scores) // len(scores)
    for group in np.unique(groups).tolist():
        values = scores[groups == group]
        yield group, len(values), int(is_positive[groups == group].sum()), *map(
            float, (values.min(), values.mean(), values.max())
        )


def assert_groups_match_reference(spark, scores_by_model):
    rows = [
        ("a", None, True),
        ("a", np.nan, True),
        ("a", np.inf, False),
        ("a", 0.5, None),
    ]
    expected = []
    for model, scores in scores_by_model.items():
        is_positive = np.arange(len(scores)) % 3 == 0
        rows += [(model, *row) for row in zip(scores.tolist(), is_positive.tolist())]
        expected += [
            (model, *row) for row in reference_risk_groups(scores, is_positive)
        ]
    actual_df = evaluation.rate_by_risk_group(table(spark, SCHEMA, rows), ["model"])
    assert_same_rows(actual_df.drop("percent").collect(), expected)


def test_only_scores_near_group_boundaries_are_ranked(spark, monkeypatch):
    ranked_counts = []
    running_totals = evaluation.running_totals

    def running_totals_spy(df, *args, **kwargs):
        ranked_counts.append(df.count())
        return running_totals(df, *args, **kwargs)

    monkeypatch.setattr(evaluation, "running_totals", running_totals_spy)
    assert_groups_match_reference(spark, {"a": np.random.default_rng(0).random(50_000)})
    assert sum(ranked_counts) < 5_000


@pytest.mark.usefixtures("as_if_large")
def test_groups_are_exact_for_ties_close_scores_and_null_model(spark):
    rng = np.random.default_rng(1)
    scores = {
        None: 1 + rng.integers(300, size=1003) * 1e-12,
        "ties": rng.choice([-2.0, -0.0, 0.0, 1e-300, 3.0, 3.0001], size=997),
        "wide": rng.normal(size=2001) * 10.0 ** rng.integers(-60, 60, size=2001),
        "single": np.array([0.3]),
    }
    assert_groups_match_reference(spark, scores)
