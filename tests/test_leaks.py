"""Data leakage tests: changing held-out rows must affect only the results for those rows, not the model."""

import pyarrow.parquet as pq
import pytest

from cohortkit.operators.classifiers import Classifier
from cohortkit.plans import features, saved_models, validation
from tests.awkward_tables import write_table
from tests.support import column


@pytest.fixture(scope="module")
def held_out(spark, small_dir):
    return sorted(
        column(features.train_test_split(spark, small_dir).filter("held_out"), "id")
    )


def write_perturbed_patients(data_dir, output_dir, ids):
    """Write a copy of the patients table with the diagnosis flipped and features altered for the given ids."""
    ids = set(ids)
    patients = pq.read_table(f"{data_dir}/patients.parquet").to_pylist()
    for patient in patients:
        if patient["id"] in ids and patient["num"] is not None:
            patient.update(
                num=0 if patient["num"] else 3, sex="Female", chol=900, slope=None
            )
    write_table(output_dir, "patients", patients)
    return str(output_dir)


def collect_probabilities(df, ids):
    probability_by_id = dict(df.select("id", "probability").collect())
    return [probability_by_id[patient_id] for patient_id in ids]


def test_holdout_does_not_leak_into_preprocessing_or_training(
    spark, small_dir, tmp_path, held_out
):
    before, after = (
        collect_probabilities(
            saved_models.leak_free_predictions(spark, data_dir), held_out[::2]
        )
        for data_dir in (
            small_dir,
            write_perturbed_patients(small_dir, tmp_path, held_out[1::2]),
        )
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_fold_affects_only_models_of_other_folds(spark, small_dir, tmp_path):
    before = validation.cross_site_validation(spark, small_dir)
    ids, other_ids = (
        column(before.filter(condition), "id")
        for condition in ("fold = 2", "fold <> 2")
    )
    after = validation.cross_site_validation(
        spark, write_perturbed_patients(small_dir, tmp_path, ids[1::2])
    )
    assert collect_probabilities(after, ids[::2]) == pytest.approx(
        collect_probabilities(before, ids[::2]), abs=1e-9
    )
    assert collect_probabilities(after, other_ids) != pytest.approx(
        collect_probabilities(before, other_ids), abs=0.01
    )


def test_holdout_labels_do_not_leak_into_tuning_or_best_model(
    spark, small_dir, tmp_path, held_out
):
    # Only permute the labels, because the preprocessor is fitted on all patients.
    patients = {
        row["id"]: row
        for row in pq.read_table(f"{small_dir}/patients.parquet").to_pylist()
    }
    for patient_id, label in zip(
        held_out, [patients[other_id]["num"] for other_id in reversed(held_out)]
    ):
        patients[patient_id]["num"] = label
    write_table(tmp_path, "patients", list(patients.values()))

    def run_tuning(data_dir, output_dir):
        results = validation.tune_forest(spark, data_dir, output_dir).collect()
        trees = Classifier.load(
            spark, f"{output_dir}/model"
        ).model.toDebugString.partition("\n")[2]
        return (
            [row[:4] for row in results],
            trees,
            max(row.test_auc or 0 for row in results),
        )

    *baseline, baseline_auc = run_tuning(small_dir, f"{tmp_path}/honest")
    *permuted, permuted_auc = run_tuning(str(tmp_path), f"{tmp_path}/other")
    assert permuted == baseline and permuted_auc < 0.6 < baseline_auc
