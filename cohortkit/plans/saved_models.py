"""Fit inference pipelines on raw patient data, save them, and reload them to score new rows in a later run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortkit.functions.values import binarize
from cohortkit.operators.classifiers import train_all
from cohortkit.operators.model_bundle import RawRowModel
from cohortkit.operators.splitting import split
from cohortkit.plans.admissions import deduplicate_records
from cohortkit.plans.features import build_feature_spec
from cohortkit.plans.models import LEARNERS, save_models
from cohortkit.plans.preparing import prepare
from cohortkit.registry import FINDINGS
from cohortkit.runtime import run_concurrently, new_scratch_path, staged
from cohortkit.sources.tables import read_admissions, read_patients


def fit_on_raw_rows(
    patients: DataFrame, model_names: Sequence[str]
) -> dict[str, RawRowModel]:
    """Fit a preprocessor and the named ``LEARNERS`` on ``patients`` only, returning one pipeline per model."""
    prepared = prepare(patients, needed=["num"])
    classifiers = train_all(
        prepared.rows,
        build_feature_spec(prepared),
        {name: LEARNERS[name] for name in model_names},
    )
    return {
        name: RawRowModel(prepared.preparation, classifier)
        for name, classifier in classifiers.items()
    }


def score_with_saved(model_folder: str, rows: DataFrame) -> DataFrame:
    """Load a saved model and add ``probability`` and ``prediction`` to raw rows. No diagnosis label is required."""
    return RawRowModel.load(rows.sparkSession, model_folder).transform(rows)


def leak_free_predictions(
    spark: SparkSession, data_dir: str, model_name: str = "logistic_regression"
) -> DataFrame:
    """Predict disease for the test set, fitting the preprocessor on the training set only to avoid data leakage."""
    train_df, test_df = split(read_patients(spark, data_dir), ["id"])
    scored_df = fit_on_raw_rows(train_df, [model_name])[model_name].transform(test_df)
    return scored_df.select(
        "id", binarize("num").alias("target"), "probability", "prediction"
    )


def reuse_saved_models(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit all six models, save each to ``<folder>/<name>``, then reload them to score every admission record."""
    folder = folder or new_scratch_path(spark, "models")
    train_df, _ = split(read_patients(spark, data_dir), ["id"])
    save_models(spark, fit_on_raw_rows(train_df, list(LEARNERS)), folder)

    records = staged(
        deduplicate_records(
            read_admissions(spark, data_dir).select("record_id", "id", *FINDINGS)
        )
    )
    scored_dfs = run_concurrently(
        spark,
        [partial(score_with_saved, f"{folder}/{name}", records) for name in LEARNERS],
    )
    results = [
        df.select(
            lit(name).alias("model"), "record_id", "id", "probability", "prediction"
        )
        for name, df in zip(LEARNERS, scored_dfs)
    ]
    return reduce(DataFrame.unionByName, results)
