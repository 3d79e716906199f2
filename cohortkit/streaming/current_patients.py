"""Track each patient's latest record, handling duplicates, corrections and late-arriving data.

The stored table is the only state. The latest record is chosen independently of arrival order, so no
watermark is needed and late records are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cohortkit.functions.values import percent
from cohortkit.operators.records import KeyedTable, latest_per_key
from cohortkit.plans.reports import RISK_FACTORS
from cohortkit.registry import RECORD_VERSION
from cohortkit.runtime import cached, new_scratch_path
from cohortkit.sources.tables import read_registry_stream
from cohortkit.streaming.job import StreamJob, read_table_or_empty

EXAMINATION_COLUMNS = (
    "id",
    "record_id",
    "recorded_at",
    "dataset",
    "trestbps",
    "chol",
    "num",
)


def track_latest_examinations(admissions: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts the latest record for each non-null patient ID."""
    spark = admissions.sparkSession
    valid_df = admissions.filter("id IS NOT NULL").select(*EXAMINATION_COLUMNS)
    table = KeyedTable.of_latest(spark, f"{folder}/table", ["id"], RECORD_VERSION)
    writer = valid_df.writeStream.foreachBatch(table.merge)
    return StreamJob(
        spark, folder, writer, lambda: read_table_or_empty(table, valid_df)
    )


def track_risk_combinations(admissions: DataFrame, folder: str) -> StreamJob:
    """Track patient count, case count and disease rate per risk factor combination, using each patient's latest record.

    Each micro-batch subtracts its patients from their previous groups and adds them to their new ones,
    so patients outside the batch are never re-aggregated.
    """
    spark = admissions.sparkSession
    valid_df = admissions.filter("id IS NOT NULL").select(
        "id", *RECORD_VERSION, *RISK_FACTORS, "num"
    )
    patients_table = KeyedTable.of_latest(
        spark, f"{folder}/patients", ["id"], RECORD_VERSION
    )
    groups_table = KeyedTable.of_sums(
        spark, f"{folder}/groups", RISK_FACTORS, ["patients", "disease_cases"]
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(latest_per_key(batch_df, ["id"], RECORD_VERSION)) as updates_df:
            deltas_df = _compute_group_deltas(updates_df, 1)
            if patients_table.exists():
                existing_df = patients_table.rows_for(updates_df)
                latest_df = latest_per_key(
                    existing_df.unionByName(updates_df), ["id"], RECORD_VERSION
                )
                deltas_df = _compute_group_deltas(latest_df, 1).unionByName(
                    _compute_group_deltas(existing_df, -1)
                )
            # Merge the groups first: the deltas are only valid until this batch is merged into the patients table.
            groups_table.merge(deltas_df, batch_id)
            patients_table.merge(updates_df, batch_id)

    def read_result() -> DataFrame:
        non_empty_groups = read_table_or_empty(
            groups_table, _compute_group_deltas(valid_df, 1)
        ).filter("patients > 0")
        return non_empty_groups.withColumn(
            "likelihood", percent("disease_cases", "patients")
        )

    return StreamJob(
        spark, folder, valid_df.writeStream.foreachBatch(merge_batch), read_result
    )


def stream_latest_admissions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the table of each patient's latest examination from the admission feed."""
    admissions = read_registry_stream(spark, data_dir, "admissions")
    return track_latest_examinations(
        admissions, folder or new_scratch_path(spark, "latest")
    ).catch_up()


def stream_risk_combinations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the disease rate per risk factor combination, regrouping patients as newer records arrive."""
    admissions = read_registry_stream(spark, data_dir, "admissions")
    return track_risk_combinations(
        admissions, folder or new_scratch_path(spark, "combinations")
    ).catch_up()


def _compute_group_deltas(patients: DataFrame, sign: int) -> DataFrame:
    """Return each diagnosed patient's contribution to their group's counts. A ``sign`` of -1 retracts it."""
    delta = lit(sign).cast("long")
    return patients.filter("num IS NOT NULL").select(
        *RISK_FACTORS,
        delta.alias("patients"),
        when(col("num") > 0, delta).otherwise(0).alias("disease_cases"),
    )
