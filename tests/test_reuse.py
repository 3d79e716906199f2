"""Tests for reusing saved models and published tables independently of their source data."""

import shutil

import pytest

from cohortkit import cli
from cohortkit.operators.model_bundle import RawRowModel
from cohortkit.plans import models, preparing, reports_sql, saved_models, study
from cohortkit.sources.store import StoredTable
from cohortkit.sources.tables import read_admissions, read_patients
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_pandas,
    pairwise_auc,
    run_sql,
)


def test_all_six_saved_models_score_every_admission(spark, small_dir, tmp_path):
    scored = to_pandas(saved_models.reuse_saved_models(spark, small_dir, str(tmp_path)))
    records = to_pandas(
        read_admissions(spark, small_dir).select("record_id", "num").distinct()
    )
    assert (
        set(scored.model)
        == set(models.LEARNERS)
        == {path.name for path in tmp_path.iterdir()}
    )
    for name, rows in scored.groupby("model"):
        labeled = rows.merge(records.dropna())
        assert sorted(rows.record_id) == sorted(records.record_id)
        if "multiclass" in name:
            assert rows.probability.isna().all()
            assert (
                labeled.prediction == labeled.num
            ).mean() > labeled.num.value_counts(normalize=True).max()
        else:
            assert pairwise_auc(labeled.probability, labeled.num > 0) >= 0.8


def test_inference_pipeline_scores_match_after_save_and_load(
    spark, awkward_dir, tmp_path
):
    input_df = read_admissions(spark, awkward_dir).drop("num")
    model_names = ["logistic_regression", "random_forest_multiclass"]
    for model in saved_models.fit_on_raw_rows(
        read_patients(spark, awkward_dir), model_names
    ).values():
        model.save(spark, str(tmp_path))
        scored_df = RawRowModel.load(spark, str(tmp_path)).transform(input_df)
        assert_same_rows(scored_df.collect(), model.transform(input_df).collect())
        assert_same_rows(
            scored_df.drop("probability", "prediction").collect(), input_df.collect()
        )


def test_cli_saves_model_and_scores_with_it(spark, small_dir, tmp_path):
    model_path = f"{tmp_path}/model"
    cli.main(
        [
            "run",
            "logistic_regression",
            small_dir,
            "--folder",
            model_path,
            "--output",
            f"{tmp_path}/first",
        ]
    )
    cli.main(
        ["score", model_path, f"{small_dir}/patients.parquet", f"{tmp_path}/later"]
    )
    original_df, rescored_df = (
        StoredTable(spark, f"{tmp_path}/{name}").read() for name in ("first", "later")
    )
    assert_same_rows(
        rescored_df.select("id", "probability").collect(),
        original_df.select("id", "probability").collect(),
    )


def test_study_runs_from_published_table_after_source_is_deleted(
    spark, small_dir, tmp_path
):
    shutil.copyfile(f"{small_dir}/patients.parquet", tmp_path / "patients.parquet")
    preparing.publish_prepared_table(spark, str(tmp_path), f"{tmp_path}/published")
    (tmp_path / "patients.parquet").unlink()

    metrics = to_pandas(
        study.run_published_study(spark, f"{tmp_path}/published")
    ).set_index(["report", "item"])
    for name, (key_col, metric_col) in study.REPORT_KEY_METRICS.items():
        sql = getattr(reports_sql, name.upper())
        assert_matches_sql(
            StoredTable(spark, f"{tmp_path}/published/study/{name}").read(),
            small_dir,
            sql,
        )
        expected = {
            str(row[key_col]): row[metric_col]
            for row in run_sql(small_dir, sql).to_pylist()
        }
        assert metrics.figure[name].to_dict() == pytest.approx(expected)
    scores = metrics.score["model_comparison"]
    assert set(scores.index) == set(models.LEARNERS)
    assert all(
        score >= (0.48 if "multiclass" in name else 0.8)
        for name, score in scores.items()
    )
