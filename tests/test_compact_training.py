"""Compare classifiers trained on compact blocks (the code path for large tables) with Spark ML on the same data."""

import numpy as np
import pytest

from cohortkit.operators import classifiers, tree_growth
from cohortkit.operators.classifiers import (
    MULTICLASS,
    Classifier,
    Learner,
    train,
    train_all,
)
from cohortkit.operators.model_selection import evaluate
from cohortkit.operators.perceptron import loss_and_gradient
from cohortkit.operators.tree_rules import with_feature_contributions
from cohortkit.operators.vectors import Features
from cohortkit.plans import admissions, models, preparing, study, validation
from cohortkit.sources.tables import read_admissions, read_patients
from tests.support import column, read_csv_files, to_pandas, pairwise_auc, table

FEATURES = Features(["x", "y", "few", "many", "same"], {"few": 4, "many": 9})
FAST_LEARNERS = {
    name: learner.using(maxIter={"boosted": 2, "perceptron": 15}[learner.algorithm])
    for name, learner in models.LEARNERS.items()
    if learner.algorithm in ("boosted", "perceptron")
}


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    x, y, low_cardinality, high_cardinality = (
        rng.integers(count, size=3000) for count in (20, 30, 4, 9)
    )
    risk = (
        x / 5
        - y / 10
        + 2 * (low_cardinality % 2)
        + high_cardinality % 3
        + rng.logistic(size=3000)
    )
    grade = np.array([-1, 2, 7])[np.digitize(risk, [1.5, 3.5])]
    columns = [
        x,
        y / 10,
        low_cardinality,
        high_cardinality,
        np.ones(3000),
        (risk > 2.5).astype(int),
        grade,
    ]
    synthetic_rows = list(zip(*(values.tolist() for values in columns)))
    df = table(
        spark,
        "x int, y double, few int, many int, same double, target int, num int",
        synthetic_rows,
    )
    return df.selectExpr("nullif(x, 0) AS x", "* EXCEPT (x)")


@pytest.fixture
def go_compact(monkeypatch):
    """Return a function that forces compact training for any table and makes caching per-row vectors fail the test."""

    def enable_compact_training():
        monkeypatch.setattr(classifiers, "COMPACT_ROWS", 0)
        monkeypatch.setattr(
            classifiers,
            "cached",
            lambda df: pytest.fail("A vector was cached for every row."),
        )
        for name, learner in FAST_LEARNERS.items():
            monkeypatch.setitem(models.LEARNERS, name, learner)

    return enable_compact_training


@pytest.mark.parametrize(
    "learner, output",
    [
        (Learner("tree", "num", MULTICLASS).using(maxDepth=4), "prediction"),
        (Learner("tree", "target").using(maxDepth=4), "probability"),
        (Learner("logistic", "target"), "probability"),
    ],
)
def test_deterministic_models_match_spark_ml(
    spark, rows, go_compact, tmp_path, learner, output
):
    expected = column(train(rows, FEATURES, learner).transform(rows), output)
    go_compact()
    train(rows, FEATURES, learner).save(spark, str(tmp_path))
    assert column(
        Classifier.load(spark, str(tmp_path)).transform(rows), output
    ) == pytest.approx(expected, abs=1e-4)


def test_spark_ml_only_param_is_respected(rows, monkeypatch):
    monkeypatch.setattr(classifiers, "COMPACT_ROWS", 0)
    tree = Learner("tree", "target")
    fitted = train_all(
        rows, FEATURES, {"root": tree.using(minInfoGain=1.0), "whole": tree}
    )
    assert [classifier.model.depth for classifier in fitted.values()] == [0, 5]


def test_published_study_caches_no_vectors(spark, small_dir, go_compact, tmp_path):
    go_compact()
    preparing.publish_prepared_table(spark, small_dir, str(tmp_path))
    scores = (
        to_pandas(study.run_published_study(spark, str(tmp_path)))
        .set_index("item")
        .score.dropna()
    )
    assert set(scores.index) == set(models.LEARNERS)
    assert all(
        score >= (0.48 if "multiclass" in name else 0.8)
        for name, score in scores.items()
    )


def test_forest_metrics_match_spark_ml_regardless_of_partitioning(rows, go_compact):
    learners = {
        name: learner
        for name, learner in models.LEARNERS.items()
        if learner.algorithm == "forest"
    }
    expected = evaluate(rows, train_all(rows, FEATURES, learners))
    go_compact()
    actual, repartitioned = (
        evaluate(rows, train_all(df, FEATURES, learners))
        for df in (rows, rows.repartition(5))
    )
    assert actual == repartitioned
    assert [actual[name].value for name in learners] == pytest.approx(
        [s.value for s in expected.values()], abs=0.02
    )


def test_jointly_trained_forests_share_passes_and_match_separate_fits(
    rows, go_compact, monkeypatch
):
    go_compact()
    forest = Learner("forest", "target")
    learners = {
        "deep": forest.using(maxDepth=8, numTrees=3),
        "wide": forest.using(maxDepth=3, numTrees=6),
    }
    expected = [
        column(train(rows, FEATURES, learner).transform(rows), "probability")
        for learner in learners.values()
    ]
    passes, original_total = [], tree_growth.total
    monkeypatch.setattr(
        tree_growth, "total", lambda *args: passes.append(1) or original_total(*args)
    )
    fitted = train_all(rows, FEATURES, learners)
    assert [
        column(model.transform(rows), "probability") for model in fitted.values()
    ] == expected and len(passes) == 8


def test_csv_upload_study_caches_no_vectors(spark, medium_dir, go_compact, tmp_path):
    go_compact()
    (tmp_path / "csv").mkdir()
    for name, text in read_csv_files(medium_dir).items():
        (tmp_path / "csv" / name).write_text(text)
    scores = (
        to_pandas(study.run_study(spark, f"{tmp_path}/csv", f"{tmp_path}/out"))
        .set_index(["section", "item"])
        .score
    )
    assert len(scores["model"]) == 6 and scores["importance"].sum() == pytest.approx(1)
    assert all(
        score >= 0.65
        for name, score in scores["model"].items()
        if "multiclass" not in name
    )


def test_calibration_patient_counts_match_across_models(spark, small_dir, go_compact):
    go_compact()
    by_model = to_pandas(
        validation.calibration_by_decile(spark, small_dir).orderBy("decile")
    ).groupby("model")
    assert (
        len(by_model) == 4
        and len(by_model[["patients", "disease_cases"]].sum().drop_duplicates()) == 1
    )
    assert (by_model.observed_rate.last() - by_model.observed_rate.first()).min() >= 0.5


def test_baseline_and_feature_contributions_sum_to_probability(rows, go_compact):
    go_compact()
    forest = train(rows, FEATURES, Learner("forest", "target"))
    explained = to_pandas(
        with_feature_contributions(rows, forest).select(
            "probability", "baseline", "credits.*"
        )
    )
    totals = explained.drop(columns="probability").sum(axis=1)
    assert list(totals) == pytest.approx(
        column(forest.transform(rows), "probability"), abs=1e-9
    )
    assert (
        list(totals) == pytest.approx(list(explained.probability), abs=1e-9)
        and not explained.same.any()
    )


def test_perceptron_minimizes_same_loss_as_spark_ml(rows, go_compact):
    learner = Learner("perceptron", "target").using(maxIter=30)
    expected = evaluate(rows, {"net": train(rows, FEATURES, learner)})["net"].value
    go_compact()
    network = train(rows, FEATURES, learner)
    assert evaluate(rows, {"net": network})["net"].value >= expected - 0.02

    scored = to_pandas(network.transform(rows)).fillna(0)
    weights = network.model.weights.toArray()
    inputs = [scored[name] * network.features.factor(name) for name in FEATURES.names]
    matrix = np.array([scored.target, *inputs, np.ones(len(scored))])
    layers = [5, 10, 5, 2]
    _, loss, *gradient = loss_and_gradient(layers, weights, matrix)
    assert loss == pytest.approx(
        -np.log(
            np.where(scored.target, scored.probability, 1 - scored.probability)
        ).sum()
    )
    loss_plus, loss_minus = (
        np.array(
            [
                loss_and_gradient(layers, weights + step, matrix)[1]
                for step in epsilon * np.eye(len(weights))
            ]
        )
        for epsilon in (1e-5, -1e-5)
    )
    assert gradient == pytest.approx(list((loss_plus - loss_minus) / 2e-5), abs=1e-3)


def test_boosted_trees_match_spark_ml(rows, go_compact):
    learner = Learner("boosted", "target").using(maxIter=4, maxDepth=3)
    expected = train(rows, FEATURES, learner)
    go_compact()
    actual = train(rows, FEATURES, learner)
    assert column(actual.transform(rows), "probability") == pytest.approx(
        column(expected.transform(rows), "probability")
    )
    assert actual.model.featureImportances.toArray() == pytest.approx(
        expected.model.featureImportances.toArray()
    )


def test_saved_forests_score_every_admission(spark, small_dir, go_compact):
    go_compact()
    records = to_pandas(
        read_admissions(spark, small_dir).select("record_id", "num").distinct()
    )
    scored = to_pandas(admissions.score_admissions(spark, small_dir))
    assert (
        sorted(scored.record_id) == sorted(records.record_id)
        and scored.severity.notna().all()
    )
    diagnosed = scored.merge(records.dropna())
    assert pairwise_auc(diagnosed.probability, diagnosed.num > 0) >= 0.8


def test_perceptron_scores_match_spark_ml_without_per_row_vectors(rows):
    network = train(rows, FEATURES, Learner("perceptron", "target").using(maxIter=5))
    spark_ml_scored = network.model.transform(network.features.assemble(rows))
    expected = [row["_output"][1] for row in spark_ml_scored.collect()]
    scored = network.transform(rows.union(rows.coalesce(1)))
    actual = column(scored, "probability")
    assert actual[:3000] == actual[3000:] == pytest.approx(expected, abs=1e-12)
    assert "_element" not in scored._jdf.queryExecution().optimizedPlan().toString()


def test_admissions_are_deduplicated_without_sort_aggregate(spark, awkward_dir):
    forests = admissions.train_forests(read_patients(spark, awkward_dir))
    admissions_df = read_admissions(spark, awkward_dir)
    scored = admissions.score_records(admissions_df.union(admissions_df), forests)
    assert "SortAggregate" not in scored._jdf.queryExecution().executedPlan().toString()
    assert sorted(to_pandas(scored).record_id) == sorted(
        set(column(admissions_df, "record_id"))
    )
