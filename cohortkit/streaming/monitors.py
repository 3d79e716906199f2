"""Monitor the admission feed over time. Late-arriving records update the period they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from cohortkit.functions.dates import hours_between, utc_day, utc_month, utc_week
from cohortkit.functions.values import percent
from cohortkit.operators.missing import missing_profile
from cohortkit.operators.model_bundle import ModelBundle
from cohortkit.operators.scaling import ZScoreScalerModel
from cohortkit.plans.admissions import deduplicate_records
from cohortkit.plans.preparing import fit_column_preprocessor, nullify_sentinels
from cohortkit.registry import CLINICAL_COLUMNS, MEASURES
from cohortkit.runtime import new_scratch_path
from cohortkit.sources.tables import read_patients, read_registry_stream
from cohortkit.streaming.job import StreamJob, start_upsert_stream

LATE_AFTER_HOURS = 24


def track_daily_rate(admissions: DataFrame, folder: str) -> StreamJob:
    """Track the record count, late record count and disease rate per examination date."""
    deduplicated_df = deduplicate_records(
        admissions.filter("recorded_at IS NOT NULL").select(
            "record_id",
            utc_day("recorded_at").alias("recorded_on"),
            (hours_between("recorded_at", "sent_at") > LATE_AFTER_HOURS).alias("late"),
            "num",
        )
    )
    daily_counts = deduplicated_df.groupBy("recorded_on").agg(
        count("*").alias("records"),
        count_if("late").alias("late_records"),
        count("num").alias("diagnosed"),
        expr("count_if(num > 0) AS disease_cases"),
    )
    daily_rates = daily_counts.withColumn(
        "disease_percent", percent("disease_cases", "diagnosed")
    )
    return start_upsert_stream(daily_rates, folder, ["recorded_on"])


def track_missing_values(admissions: DataFrame, folder: str) -> StreamJob:
    """Track missing value counts per ``sent_at`` week and clinical column. Records are not deduplicated."""
    weekly_profile = missing_profile(
        nullify_sentinels(admissions),
        CLINICAL_COLUMNS,
        by=[utc_week("sent_at").alias("week_start")],
    )
    return start_upsert_stream(
        weekly_profile.withColumnRenamed("rows", "deliveries"),
        folder,
        ["week_start", "column_name"],
    )


def track_drift(admissions: DataFrame, patients: DataFrame, folder: str) -> StreamJob:
    """Track z-score mean and standard deviation per ``sent_at`` month and measure, with ``patients`` as the baseline.

    Without drift, the mean is 0 and the standard deviation is about 1. Missing values are excluded, not imputed.
    """
    measures_df = nullify_sentinels(admissions).select(
        "record_id", utc_month("sent_at").alias("month_start"), *MEASURES
    )
    z_scores = deduplicate_records(
        _load_or_create_baseline(patients, f"{folder}/baseline").transform(measures_df)
    )
    stats_sql = ", ".join(
        f"struct('{m}' AS measure, count({m}) AS records, avg({m}) AS mean_z, stddev_samp({m}) AS deviation_z)"
        for m in MEASURES
    )
    monthly_stats = z_scores.groupBy("month_start").agg(
        expr(f"array({stats_sql}) AS measures")
    )
    measure_stats = monthly_stats.selectExpr("month_start", "inline(measures)").filter(
        "records > 0"
    )
    return start_upsert_stream(measure_stats, folder, ["month_start", "measure"])


def stream_daily_outcome_rate(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the disease rate per examination date, revising past dates as late records arrive."""
    admissions = read_registry_stream(spark, data_dir, "admissions")
    return track_daily_rate(
        admissions, folder or new_scratch_path(spark, "daily-rate")
    ).catch_up()


def stream_missing_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Monitor the feed's missing values by week and flag columns that are more than 50% missing."""
    admissions = read_registry_stream(spark, data_dir, "admissions")
    return track_missing_values(
        admissions, folder or new_scratch_path(spark, "missing")
    ).catch_up()


def stream_measure_drift(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Monitor the monthly drift of incoming measures from the baseline used to scale the model features."""
    admissions = read_registry_stream(spark, data_dir, "admissions")
    return track_drift(
        admissions,
        read_patients(spark, data_dir),
        folder or new_scratch_path(spark, "drift"),
    ).catch_up()


def _load_or_create_baseline(patients: DataFrame, path: str) -> ZScoreScalerModel:
    """Return the scaler fitted on ``patients`` during the first run, so a restarted stream uses the same baseline."""

    def fit() -> ModelBundle:
        return ModelBundle(fit_column_preprocessor(patients, MEASURES), models={})

    return ModelBundle.load_or_fit(patients.sparkSession, path, fit).preparation.scores
