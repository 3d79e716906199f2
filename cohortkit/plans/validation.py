"""Disease model validation: hyperparameter tuning, calibration, cross-validation by site and feature set comparison."""

from __future__ import annotations

import logging
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortkit.functions.values import binarize
from cohortkit.operators.classifiers import BINARY
from cohortkit.operators.evaluation import rate_by_risk_group
from cohortkit.operators.logistic import fit_logistic_subsets
from cohortkit.operators.model_selection import auc_scores, predict_all, score_all, tune
from cohortkit.operators.preparation import Preprocessor
from cohortkit.operators.records import latest_per_key
from cohortkit.operators.refitting import fit_subset_models
from cohortkit.operators.splitting import assign_group_folds
from cohortkit.operators.subsets import PART, Subsets
from cohortkit.plans.features import build_feature_spec, with_holdout_flag
from cohortkit.plans.laboratory import get_measure_columns
from cohortkit.plans.models import LEARNERS, prepare_and_split, train_models_by_name
from cohortkit.registry import FINDINGS, MEASURES, ZERO_IS_MISSING
from cohortkit.runtime import (
    run_concurrently,
    new_scratch_path,
    create_small_dataframe,
    staged,
)
from cohortkit.sources.store import store
from cohortkit.sources.tables import register_view, read_panels, read_patients

logger = logging.getLogger(__name__)

# (max depth, number of trees), ordered from the simplest forest to the largest.
FOREST_PARAM_GRID = {
    f"{trees} trees of depth {depth}": (depth, trees)
    for depth in (3, 5, 8)
    for trees in (20, 40)
}
SITE_FOLDS = 5


class SiteValidation(NamedTuple):
    """Out-of-fold probabilities and per-fold AUCs from cross-validation grouped by site."""

    predictions: DataFrame
    fold_aucs: dict[int, float | None]

    @property
    def mean_auc(self) -> float | None:
        valid_aucs = [auc for auc in self.fold_aucs.values() if auc is not None]
        return fmean(valid_aucs) if valid_aucs else None


def validate_across_sites(
    patients: DataFrame, predictions_folder: str, folds: int = SITE_FOLDS
) -> SiteValidation:
    """Cross-validate by site, scoring each fold with preprocessing and a logistic model fitted on the other folds.

    Scans are shared across folds. A single site leaves no training data, so it gets probability 0.5 and no AUC.
    """
    diagnosed = patients.filter("num IS NOT NULL")
    fold_number, fold_count = assign_group_folds(diagnosed, "dataset", folds)
    diagnosed = diagnosed.withColumns({PART: fold_number, "target": binarize("num")})
    fold_models = fit_subset_models(
        diagnosed,
        Subsets.leaving_one_out(fold_count),
        FINDINGS,
        "target",
        ZERO_IS_MISSING,
    )
    scored = fold_models.predict(diagnosed, PART).selectExpr(
        "id", "dataset", f"{PART} AS fold", "target", "probability"
    )
    predictions = store(scored, predictions_folder)
    if fold_count == 1:
        logger.warning(
            "All diagnosed patients are of one site, so no model could be tested on another."
        )
        return SiteValidation(predictions, {0: None})
    scores = auc_scores(predictions, "target", by="fold")
    return SiteValidation(
        predictions, {fold: scores[fold].value for fold in sorted(scores)}
    )


def cross_site_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Evaluate how the logistic model generalizes to unseen sites, using five-fold cross-validation grouped by site.

    The per-fold and mean AUCs are logged and registered as ``cross_site_scores``.
    """
    validation = validate_across_sites(
        read_patients(spark, data_dir), folder or new_scratch_path(spark, "cross-site")
    )
    logger.info(
        "AUC by fold of sites: %s; mean %s", validation.fold_aucs, validation.mean_auc
    )
    scores = [
        (fold, auc, validation.mean_auc) for fold, auc in validation.fold_aucs.items()
    ]
    register_view(
        create_small_dataframe(spark, scores, "fold int, auc double, mean_auc double"),
        "cross_site_scores",
    )
    return validation.predictions


def calibration_by_decile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compare each binary model's predicted probabilities with observed rates, by risk decile of the holdout set.

    The holdout predictions are written to ``folder``.
    """
    prepared = prepare_and_split(read_patients(spark, data_dir))
    classifiers = train_models_by_name(
        prepared, [name for name, learner in LEARNERS.items() if learner.task == BINARY]
    )
    scored = predict_all(prepared.rows.filter("held_out"), classifiers, keep=["id"])
    predictions = store(scored, folder or new_scratch_path(spark, "calibration"))
    deciles = rate_by_risk_group(
        predictions.selectExpr(
            "model", "probability AS score", "label = 1 AS positive"
        ),
        ["model"],
    )
    return deciles.selectExpr(
        "model",
        "risk_group AS decile",
        "rows AS patients",
        "positives AS disease_cases",
        "min_score AS min_probability",
        "mean_score AS mean_probability",
        "max_score AS max_probability",
        "positives / rows AS observed_rate",
        "mean_score - positives / rows AS gap",
    )


def lab_added_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether features from each patient's latest lab panel improve the logistic disease model.

    Both models' holdout AUCs and their difference are logged and registered as ``lab_value_scores``.
    """
    panels = read_panels(spark, data_dir).filter("id IS NOT NULL")
    assays = get_measure_columns(panels)
    latest_panels = latest_per_key(
        panels.select("id", "drawn_at", "panel_id", *assays),
        ["id"],
        ["drawn_at", "panel_id"],
    )
    diagnosed = with_holdout_flag(
        read_patients(spark, data_dir).filter("num IS NOT NULL")
    )
    passthrough_columns = ["id", "panel_id", "held_out", "target"]
    joined = diagnosed.withColumn("target", binarize("num")).join(
        latest_panels.hint("merge"), "id"
    )
    staged_df = staged(joined.select(*passthrough_columns, *FINDINGS, *assays))

    preprocessor = Preprocessor(
        [*MEASURES, *assays], ZERO_IS_MISSING, exclude=passthrough_columns
    ).fit(staged_df.filter("NOT held_out"))
    feature_sets = {
        "base": [column for column in preprocessor.kept if column not in assays],
        "lab": preprocessor.kept,
    }
    scored = preprocessor.transform(staged_df)
    train_df = scored.filter("NOT held_out").withColumn(PART, lit(0))
    models = fit_logistic_subsets(
        train_df, Subsets(2, "array(0, 1)"), list(feature_sets.values()), "target"
    )
    for name, model in zip(feature_sets, models):
        scored = model.transform(scored).withColumnRenamed("probability", name)

    holdout_predictions = scored.filter("held_out").unpivot(
        "target", list(feature_sets), "model", "probability"
    )
    scores = auc_scores(holdout_predictions, "target", by="model")
    base_auc, lab_auc = (
        scores[name].value if name in scores else None for name in feature_sets
    )
    logger.info(
        "AUC without the laboratory values: %s; with them: %s", base_auc, lab_auc
    )
    aucs = create_small_dataframe(
        spark, [(base_auc, lab_auc)], "base_auc double, lab_auc double"
    )
    register_view(
        aucs.selectExpr("*", "lab_auc - base_auc AS gain"), "lab_value_scores"
    )
    return scored.selectExpr(
        *passthrough_columns, "base AS base_probability", "lab AS lab_probability"
    )


def tune_forest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Tune the binary random forest's depth and tree count on a validation set, then test only the best model.

    The best model and its holdout predictions are written to ``folder``.
    """
    folder = folder or new_scratch_path(spark, "tuned-forest")
    prepared = prepare_and_split(read_patients(spark, data_dir))
    candidates = {
        name: LEARNERS["random_forest_binary"].using(maxDepth=depth, numTrees=trees)
        for name, (depth, trees) in FOREST_PARAM_GRID.items()
    }
    validation_aucs, best_name, best_model = tune(
        prepared.rows.filter("NOT held_out"),
        ["id"],
        build_feature_spec(prepared),
        candidates,
    )

    def evaluate_on_holdout() -> float | None:
        predictions = predict_all(
            prepared.rows.filter("held_out"), {best_name: best_model}, keep=["id"]
        )
        return score_all(
            store(predictions, f"{folder}/predictions"), {best_name: best_model}
        )[best_name].value

    test_auc, _ = run_concurrently(
        spark, [evaluate_on_holdout, partial(best_model.save, spark, f"{folder}/model")]
    )
    rows = [
        (
            depth,
            trees,
            validation_aucs[name],
            name == best_name,
            test_auc if name == best_name else None,
        )
        for name, (depth, trees) in FOREST_PARAM_GRID.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "max_depth int, trees int, validation_auc double, chosen boolean, test_auc double",
    )
