import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from cohortkit.operators.classifiers import (
    MULTICLASS,
    Classifier,
    Learner,
    train,
    train_all,
)
from cohortkit.operators.model_selection import evaluate
from cohortkit.operators.preparation import Preprocessor
from cohortkit.operators.splitting import assign_group_folds, split
from cohortkit.operators.vectors import Features
from cohortkit.plans import (
    admissions,
    explanation,
    features,
    models,
    preparing,
    reports,
    saved_models,
    validation,
)
from cohortkit.registry import ROUTINE_FEATURES
from cohortkit.sources.store import StoredTable
from cohortkit.sources.tables import read_admissions, read_patients
from tests.awkward_tables import write_table
from tests.support import assert_same_rows, column, to_pandas, pairwise_auc, table


def test_split_is_complete_unbiased_and_independent_of_partitioning(spark, medium_dir):
    patients = read_patients(spark, medium_dir)
    flags = to_pandas(features.train_test_split(spark, medium_dir).join(patients, "id"))
    assert len(flags) == patients.count()
    halves = flags.groupby(flags.id > flags.id.median())
    for group in [flags, *(group for _, group in [*flags.groupby("num"), *halves])]:
        assert abs(group.held_out.sum() - len(group) / 5) <= 2 * math.sqrt(len(group))
    _, test = split(patients.repartition(7), ["id"])
    assert (
        set(column(test, "id"))
        == set(column(spark.table("test_patients"), "id"))
        == set(flags.id[flags.held_out])
    )
    assert set(column(spark.table("training_patients"), "id")) == set(
        flags.id[~flags.held_out]
    )


@pytest.mark.parametrize("sites", [1, 5, 200])
def test_group_folds_are_nonempty_and_do_not_split_groups(spark, sites):
    df = table(
        spark, "site string", [None, *(f"site {i}" for i in range(1, sites))] * 3
    )
    fold_col, num_folds = assign_group_folds(df, "site", 5)
    rows = df.select("site", fold_col.alias("fold")).distinct().collect()
    assert (
        len(rows) == sites
        and {row.fold for row in rows} == set(range(num_folds))
        and num_folds == min(sites, 5)
    )


def test_vector_metadata_contains_feature_names(spark, small_dir):
    features.scaled_feature_vectors(spark, small_dir)
    attributes = (
        spark.table("feature_vectors")
        .schema["features"]
        .metadata["ml_attr"]["attrs"]["numeric"]
    )
    assert tuple(attribute["name"] for attribute in attributes) == ROUTINE_FEATURES


@pytest.mark.parametrize(
    "job",
    [
        models.logistic_regression,
        models.random_forest_binary,
        models.perceptron_binary,
        models.boosted_trees_binary,
    ],
)
def test_binary_models_meet_minimum_holdout_auc(spark, small_dir, job):
    scored = to_pandas(job(spark, small_dir))
    held_out = scored[scored.held_out]
    assert sorted(scored.id) == sorted(column(read_patients(spark, small_dir), "id"))
    assert (
        scored.probability.between(0, 1).all()
        and (scored.prediction == (scored.probability > 0.5)).all()
    )
    auc = pairwise_auc(held_out.probability, held_out.target)
    reported = spark.table(f"{job.__name__}_score").first()
    assert (
        auc >= 0.8
        and reported.score == pytest.approx(auc, abs=5e-4)
        and reported.test_rows == len(held_out)
    )


@pytest.mark.parametrize(
    "job", [models.decision_tree_multiclass, models.random_forest_multiclass]
)
def test_severity_models_beat_majority_class_baseline(spark, small_dir, job):
    held_out = to_pandas(job(spark, small_dir).where("held_out"))
    accuracy = (held_out.num == held_out.prediction).mean()
    assert accuracy >= held_out.num.value_counts(normalize=True).max() + 0.05
    assert spark.table(f"{job.__name__}_score").first().score == pytest.approx(accuracy)


def test_holdout_labels_do_not_leak_into_training(spark, small_dir):
    original, preprocessor = preparing.prepare(
        features.with_holdout_flag(read_patients(spark, small_dir))
    )
    flipped = original.selectExpr(
        "* EXCEPT (target)", "IF(held_out, 1 - target, target) AS target"
    )
    (baseline, score), (refitted, flipped_score) = (
        models.train_and_evaluate(
            preparing.Prepared(df, preprocessor), "logistic_regression"
        )
        for df in (original, flipped)
    )
    assert baseline.model.coefficients.toArray() == pytest.approx(
        refitted.model.coefficients.toArray(), abs=1e-4
    )
    assert score.value == pytest.approx(1 - flipped_score.value, abs=1e-3)

    scored = baseline.transform(original)
    spark_ml_rows = baseline.model.transform(
        baseline.features.assemble(scored)
    ).collect()
    assert [row.probability for row in spark_ml_rows] == pytest.approx(
        [row["_output"][1] for row in spark_ml_rows]
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="target", numBins=0
    )
    assert score.value == pytest.approx(
        evaluator.evaluate(scored.where("held_out")), abs=5e-4
    )


def test_tree_supports_unordered_categories_and_arbitrary_integer_labels(spark):
    df = table(
        spark,
        "code double, grade int",
        [(0.0, -1), (1.0, 500), (2.0, -1), (3.0, 500), (1.0, None)] * 5,
    )
    stump = train(
        df,
        Features(["code"], {"code": 4}),
        Learner("tree", "grade", MULTICLASS).using(maxDepth=1),
    )
    assert column(stump.transform(df), "prediction") == [-1, 500, -1, 500, 500] * 5


@pytest.mark.parametrize("levels", [40, 80])
def test_rare_categories_stay_distinct_in_predictions_rules_and_reports(
    spark, tmp_path, levels
):
    pain_types = [
        f"pain {level:02d}" for level in range(levels) for _ in range(110 - level)
    ]
    severe = {f"pain {level:02d}" for level in range(levels - 8, levels, 2)}
    rows = [
        {"id": n, "cp": cp, "trestbps": 90 + n % 97, "num": 4 * (cp in severe)}
        for n, cp in enumerate(pain_types)
    ]
    write_table(tmp_path, "patients", rows)

    assert (
        models.decision_tree_multiclass(spark, str(tmp_path))
        .where("num <> prediction")
        .isEmpty()
    )
    left_values = set(
        explanation.severity_tree_rules(spark, str(tmp_path)).first().left_values
    )
    assert severe in (left_values, set(pain_types) - left_values)
    prepared = preparing.prepare(read_patients(spark, str(tmp_path)))
    report = reports.blood_pressure_report(
        prepared, reports.Labels.fitted(prepared.preparation)
    )
    assert column(report.orderBy("cp_code"), "chest_pain_type") == sorted(
        set(pain_types)
    )
    unseen = prepared.preparation.transform(
        table(spark, "trestbps int, cp string", [(120, "new")])
    )
    assert (
        features.build_feature_spec(prepared).assemble(unseen).first().features[1]
        == levels
    )


def test_continuous_features_use_32_bins_despite_high_cardinality_column(spark):
    df = spark.range(2_000).selectExpr(
        "double(id % 50) AS code", "id / 7 AS x", "int(id >= 1000) AS grade"
    )
    tree = train(
        df, Features(["code", "x"], {"code": 50}), Learner("tree", "grade", MULTICLASS)
    )
    assert (
        len(
            {
                vector[1]
                for (vector,) in tree.features.assemble(df).select("features").collect()
            }
        )
        == 32
    )
    assert tree.transform(df).where("grade <> prediction").count() <= 20
    with pytest.raises(ValueError, match="5000 levels of code"):
        train(
            df,
            Features(["code"], {"code": 5_000}),
            Learner("tree", "grade", MULTICLASS),
        )


def test_random_forest_is_independent_of_partitioning(spark, small_dir):
    prepared = models.prepare_and_split(read_patients(spark, small_dir))
    forests = [
        train(
            prepared.rows.repartition(count),
            features.build_feature_spec(prepared),
            models.LEARNERS["random_forest_binary"],
        )
        for count in (2, 4)
    ]
    assert_same_rows(*[forest.transform(prepared.rows).collect() for forest in forests])


def test_operators_support_non_registry_schema(spark):
    visits = spark.range(3000).selectExpr(
        "id AS visit_id",
        "20 + id % 70 AS age",
        "CAST(IF(id % 9 = 0, 0, 18 + id % 23) AS DECIMAL(4, 1)) AS bmi",
        "IF(id % 11 = 0, NULL, 'ward ' || id % 3) AS ward",
        "id % 70 > 40 AS readmitted",
    )
    training, test = split(visits, key=["visit_id"])
    estimator = Preprocessor(
        standardize=["age", "bmi"],
        zero_is_missing=["bmi"],
        exclude=["visit_id", "readmitted"],
    )
    preprocessor = estimator.fit(training)
    forest = train(
        preprocessor.transform(training),
        Features.of(preprocessor),
        Learner("forest", "readmitted"),
    )
    assert forest.features.names == ["age", "bmi", "ward"]
    assert (
        evaluate(preprocessor.transform(test), {"forest": forest})["forest"].value
        > 0.99
    )


def test_invalid_labels_raise_descriptive_errors(spark):
    df = spark.range(200).selectExpr("id AS x", "id AS label")
    with pytest.raises(ValueError, match="no row with a known label"):
        train(df.limit(0), Features(["x"]), Learner("tree", "label"))
    with pytest.raises(ValueError, match="must be 0 or 1"):
        train(df.where("x < 3"), Features(["x"]), Learner("tree", "label"))
    with pytest.raises(ValueError, match="more than 100 classes"):
        train(df, Features(["x"]), Learner("tree", "label", MULTICLASS))


def test_classifier_save_and_load_preserves_predictions(spark, awkward_dir, tmp_path):
    prepared = preparing.prepare(read_patients(spark, awkward_dir))
    learners = {
        name: (
            learner.using(maxIter=2)
            if learner.algorithm in ("boosted", "perceptron")
            else learner
        )
        for name, learner in models.LEARNERS.items()
    }
    for classifier in train_all(
        prepared.rows, features.build_feature_spec(prepared), learners
    ).values():
        classifier.save(spark, str(tmp_path))
        loaded = Classifier.load(spark, str(tmp_path))
        assert_same_rows(
            loaded.transform(prepared.rows).collect(),
            classifier.transform(prepared.rows).collect(),
        )


def test_model_comparison_metrics_match_stored_predictions(spark, small_dir, tmp_path):
    scores = models.model_comparison(spark, small_dir, str(tmp_path)).collect()
    predictions = to_pandas(StoredTable(spark, str(tmp_path)).read())
    assert [row.model for row in scores] == list(models.LEARNERS) and len(
        {row.test_rows for row in scores}
    ) == 1
    for name, task, metric, test_rows, score in scores:
        model_preds = predictions[predictions.model == name]
        assert len(model_preds) == test_rows
        if task == "binary":
            assert metric == "auc" and 0.8 <= score <= 0.96
            assert score == pytest.approx(
                pairwise_auc(model_preds.probability, model_preds.label), abs=1e-3
            )
        else:
            assert metric == "accuracy" and 0.48 <= score <= 0.7
            assert score == pytest.approx(
                (model_preds.label == model_preds.prediction).mean(), abs=1e-4
            )


def test_holdout_predictions_match_standalone_jobs(spark, small_dir):
    leak_free = to_pandas(saved_models.leak_free_predictions(spark, small_dir))
    combined = to_pandas(models.held_out_predictions(spark, small_dir))
    assert pairwise_auc(leak_free.probability, leak_free.target) >= 0.8
    assert [sorted(pdf.id) for _, pdf in combined.groupby("model")] == [
        sorted(leak_free.id)
    ] * 2

    by_model = {
        name: pdf.set_index("id").sort_index()
        for name, pdf in combined.groupby("model")
    }
    for job, label in [
        (models.logistic_regression, "target"),
        (models.decision_tree_multiclass, "num"),
    ]:
        expected = to_pandas(job(spark, small_dir).where("held_out").orderBy("id"))
        actual = by_model[job.__name__]
        assert (list(actual.label), list(actual.prediction)) == (
            list(expected[label]),
            list(expected.prediction),
        )
        assert list(actual.probability.dropna()) == pytest.approx(
            list(expected.get("probability", [])), abs=1e-6
        )


def test_importances_are_ranked_normalized_and_favour_predictive_features(
    spark, medium_dir
):
    ranking = to_pandas(explanation.feature_importance(spark, medium_dir)).set_index(
        "feature"
    )
    assert set(ranking.index) == set(ROUTINE_FEATURES) and list(ranking.place) == list(
        range(1, 12)
    )
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.importance.sum() == pytest.approx(1)
    )
    assert ranking.importance[["cp", "exang", "oldpeak", "thalch"]].sum() >= 0.6
    assert ranking.importance[["fbs", "restecg"]].between(0, 0.05).all()


def test_baseline_and_feature_contributions_sum_to_predicted_risk(spark, small_dir):
    explained = to_pandas(
        explanation.explain_patient_risk(spark, small_dir).orderBy("id")
    )
    patients = to_pandas(preparing.prepare_patients(spark, small_dir).orderBy("id"))
    contributions = explained[list(ROUTINE_FEATURES)]
    assert list(explained.baseline + contributions.sum(axis=1)) == pytest.approx(
        list(explained.probability), abs=1e-9
    )
    assert list(set(explained.baseline)) == pytest.approx(
        [patients.target[~explained.held_out].mean()], abs=0.02
    )
    shares = contributions.abs().sum() / contributions.abs().sum().sum()
    assert (
        shares[["cp", "exang", "oldpeak", "thalch"]].sum() >= 0.6
        and shares[["fbs", "restecg"]].max() < 0.05
    )
    assert contributions.thalch.corr(patients.thalch) < -0.5 and explained[
        ["ca", "thal"]
    ].isna().all(axis=None)


def test_tuning_tests_and_saves_only_forest_with_best_validation_auc(
    spark, small_dir, tmp_path
):
    results = validation.tune_forest(spark, small_dir, str(tmp_path)).collect()
    best = max(
        results, key=lambda row: (row.validation_auc, -row.max_depth, -row.trees)
    )
    assert len(results) == 6 and all(
        0.78 <= row.validation_auc <= 0.96 for row in results
    )
    assert (
        [row for row in results if row.chosen]
        == [row for row in results if row.test_auc]
        == [best]
    )
    forest = Classifier.load(spark, f"{tmp_path}/model").model
    assert (forest.getMaxDepth(), len(forest.trees)) == (best.max_depth, best.trees)
    predictions = to_pandas(StoredTable(spark, f"{tmp_path}/predictions").read())
    assert best.test_auc == pytest.approx(
        pairwise_auc(predictions.probability, predictions.label), abs=5e-4
    )


def test_logistic_model_generalizes_to_unseen_sites(spark, small_dir):
    scored = to_pandas(validation.cross_site_validation(spark, small_dir))
    assert sorted(scored.id) == sorted(
        column(read_patients(spark, small_dir).where("num IS NOT NULL"), "id")
    )
    assert scored.groupby("dataset", dropna=False).fold.nunique().max() == 1
    assert pairwise_auc(scored.probability, scored.target) >= 0.8
    fold_aucs = [
        pairwise_auc(pdf.probability, pdf.target) for _, pdf in scored.groupby("fold")
    ]
    reported = to_pandas(spark.table("cross_site_scores"))
    assert list(reported.fold) == list(range(5)) and list(
        reported.auc
    ) == pytest.approx(fold_aucs, abs=5e-4)
    assert reported.mean_auc[0] == pytest.approx(np.mean(fold_aucs), abs=5e-4)


def test_single_site_validation_returns_default_probability_and_null_auc(
    spark, tmp_path, caplog
):
    write_table(
        tmp_path, "patients", [{"id": i, "age": 50 + i, "num": i % 2} for i in range(4)]
    )
    assert (
        column(validation.cross_site_validation(spark, str(tmp_path)), "probability")
        == [0.5] * 4
    )
    assert (
        spark.table("cross_site_scores").collect() == [(0, None, None)]
        and "one site" in caplog.text
    )


def test_applying_severity_rules_reproduces_node_counts(spark, data_dir):
    rules = {
        rule.node: rule
        for rule in explanation.severity_tree_rules(spark, data_dir).collect()
    }
    rows_by_node = {1: to_pandas(preparing.clean_patients(spark, data_dir))}
    for node, rule in sorted(rules.items()):
        rows = rows_by_node.pop(node)
        assert (rule.patients, rule.severity) == (len(rows), rows.num.mode().min())
        assert rule.correct == (rows.num == rule.severity).sum()
        if rule.feature is not None:
            values = rows[rule.feature]
            categories = (
                values.map({True: "true", False: "false"})
                if values.dtype == bool
                else values
            )
            left_mask = (
                categories.isin(rule.left_values)
                if rule.threshold is None
                else values <= rule.threshold
            )
            rows_by_node |= {2 * node: rows[left_mask], 2 * node + 1: rows[~left_mask]}
    assert not rows_by_node and max(rules) < 64
    correct_in_leaves = sum(
        rule.correct for rule in rules.values() if rule.feature is None
    )
    assert correct_in_leaves >= rules[1].correct + 0.08 * rules[1].patients


def test_saved_forests_score_each_admission_once(spark, data_dir):
    records = to_pandas(
        read_admissions(spark, data_dir).select("record_id", "num").distinct()
    )
    scored = to_pandas(admissions.score_admissions(spark, data_dir))
    assert sorted(scored.record_id) == sorted(records.record_id)
    assert (
        scored.probability.between(0, 1).all()
        and (scored.prediction == (scored.probability > 0.5)).all()
    )
    assert set(scored.severity) <= set(column(read_patients(spark, data_dir), "num"))
    diagnosed = scored.merge(records.dropna())
    assert pairwise_auc(diagnosed.probability, diagnosed.num > 0) >= 0.8
    assert (diagnosed.severity == diagnosed.num).mean() > diagnosed.num.value_counts(
        normalize=True
    ).max()
