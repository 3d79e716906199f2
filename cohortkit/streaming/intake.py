"""Streaming upload ingestion and admission scoring with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cohortkit.operators.logistic import fit_logistic
from cohortkit.operators.model_bundle import ModelBundle
from cohortkit.plans.admissions import deduplicate_records
from cohortkit.plans.preparing import prepare_needed_columns
from cohortkit.plans.uploads import Load, classify_lines
from cohortkit.registry import ROUTINE_FEATURES
from cohortkit.runtime import new_scratch_path
from cohortkit.sources.delimited import with_line_positions, read_text
from cohortkit.sources.store import StoredTable
from cohortkit.sources.tables import (
    read_patients,
    read_registry_stream,
    create_stream_reader,
)
from cohortkit.streaming.job import StreamJob, start_append_stream, read_table_or_empty


def ingest_uploads(lines: DataFrame, folder: str) -> StreamJob:
    """Append valid lines to the typed table and quarantine invalid ones. Read the output with ``Load``."""
    return start_append_stream(classify_lines(lines), folder, partition_by=["verdict"])


def ingest_folder(
    spark: SparkSession, csv_folder: str, folder: str, line_end: str | None = None
) -> StreamJob:
    """Like ``ingest_uploads``, but for new CSV files in ``csv_folder``. Files must be placed there atomically."""
    table = StoredTable(spark, f"{folder}/table", partition_by=["verdict"])

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            classify_lines(with_line_positions(batch_df)), batch_id
        ).consolidate()

    text_df = read_text(create_stream_reader(spark), csv_folder, line_end)
    template_df = classify_lines(with_line_positions(text_df))
    return StreamJob(
        spark,
        folder,
        text_df.writeStream.foreachBatch(append_batch),
        lambda: read_table_or_empty(table, template_df),
    )


def score_stream(admissions: DataFrame, patients: DataFrame, folder: str) -> StreamJob:
    """Append each record's predicted disease probability, with an alert flag when it exceeds 0.5.

    The model is trained on ``patients`` and saved on the first run. A restarted stream loads the same
    model, so a score does not depend on when its record arrived.
    """

    def fit() -> ModelBundle:
        train_df, preprocessor = prepare_needed_columns(
            patients, [*ROUTINE_FEATURES, "num"]
        )
        return ModelBundle(
            preprocessor,
            {"disease": fit_logistic(train_df, ROUTINE_FEATURES, "target")},
        )

    preprocessor, models = ModelBundle.load_or_fit(
        admissions.sparkSession, f"{folder}/models", fit
    )
    scored_df = models["disease"].transform(
        preprocessor.transform(admissions.select("record_id", "id", *ROUTINE_FEATURES))
    )
    # Deduplicate after scoring so that only these four columns are shuffled.
    alerts_df = scored_df.selectExpr(
        "record_id", "id", "probability", "prediction = 1 AS alert"
    )
    return start_append_stream(deduplicate_records(alerts_df), folder)


def stream_file_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally ingest uploaded lines and summarize the typed table by site."""
    job = ingest_uploads(
        read_registry_stream(spark, data_dir, "upload_lines"),
        folder or new_scratch_path(spark, "ingest"),
    )
    return (
        Load(job.catch_up())
        .patients.groupBy("dataset")
        .agg(
            count("*").alias("loaded"),
            expr("count_if(num > 0) AS disease_cases"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def stream_risk_scoring(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score incoming admissions with a saved logistic regression model, flagging each likely case with an alert."""
    admissions = read_registry_stream(spark, data_dir, "admissions")
    return score_stream(
        admissions,
        read_patients(spark, data_dir),
        folder or new_scratch_path(spark, "alerts"),
    ).catch_up()
