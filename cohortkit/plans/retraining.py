"""Walk-forward backtest on the admissions feed, retraining a disease model at the start of each month."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lead, lit, struct

from cohortkit.functions.dates import utc_month
from cohortkit.functions.values import binarize
from cohortkit.operators.model_selection import auc_scores
from cohortkit.operators.ordering import CUMULATIVE_FRAME
from cohortkit.operators.records import latest_per_key
from cohortkit.operators.refitting import fit_subset_models
from cohortkit.operators.subsets import PART, Subsets
from cohortkit.plans.admissions import deduplicate_records
from cohortkit.registry import RECORD_VERSION, ROUTINE_FEATURES, ZERO_IS_MISSING
from cohortkit.runtime import new_scratch_path, create_small_dataframe, staged
from cohortkit.sources.store import store
from cohortkit.sources.tables import register_view, read_admissions, read_patients

logger = logging.getLogger(__name__)

SORTED_ROWS = 500_000


def monthly_retraining(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score each admission record with a logistic model trained on the data available before the month it was sent.

    Predictions are written to ``folder``. Monthly AUCs are logged and registered as the ``monthly_scores`` view.
    """
    training_columns = ["id", *ROUTINE_FEATURES, binarize("num").alias("target")]
    raw_records = read_admissions(spark, data_dir).select(
        *RECORD_VERSION, utc_month("sent_at").alias("sent"), *training_columns
    )
    records = staged(deduplicate_records(raw_records))
    months = sorted(month for (month,) in records.select("sent").distinct().collect())
    month_index = array_position(lit(months).cast("array<date>"), col("sent")) - 1
    records = records.withColumn("month", month_index.cast("int"))

    history = staged(
        _build_patient_history(
            read_patients(spark, data_dir).select(*training_columns),
            records,
            len(months),
        )
    )
    monthly_subsets = Subsets(
        len(months),
        f"sequence(int({PART} DIV {len(months) + 1}), {PART} % {len(months) + 1})",
    )
    monthly_models = fit_subset_models(
        history,
        monthly_subsets,
        ROUTINE_FEATURES,
        "target",
        ZERO_IS_MISSING,
        always_keep=ROUTINE_FEATURES,
    )
    train_row_count = get(lit(monthly_models.rows).cast("array<long>"), col("month"))
    predictions = monthly_models.predict(records, "month").select(
        "record_id",
        col("sent").alias("month_start"),
        train_row_count.alias("trained_on"),
        "target",
        "probability",
    )
    stored_predictions = store(
        predictions, folder or new_scratch_path(spark, "monthly")
    )

    scores_by_month = auc_scores(stored_predictions, "target", by="month_start")
    auc_rows = [
        (month, scores_by_month[month].value if month in scores_by_month else None)
        for month in months
    ]
    logger.info(
        "AUC by month: %s", ", ".join(f"{month:%Y-%m} {auc}" for month, auc in auc_rows)
    )
    register_view(
        create_small_dataframe(spark, auc_rows, "month_start date, auc double"),
        "monthly_scores",
    )
    return stored_predictions


def _build_patient_history(
    patients: DataFrame, records: DataFrame, num_months: int
) -> DataFrame:
    """Build an SCD Type 2 history of the labelled patient versions that were current at the start of a month.

    Each version appears once, with its first and last valid month encoded in ``PART``. Partitions
    are sized so that each task sorts at most about ``SORTED_ROWS`` rows.
    """
    monthly_updates = latest_per_key(
        records.filter("id IS NOT NULL"), ["id", "month"], RECORD_VERSION
    )
    patient_versions = patients.withColumn("month", lit(-1)).unionByName(
        monthly_updates, allowMissingColumns=True
    )
    num_cores = patient_versions.sparkSession.sparkContext.defaultParallelism
    partitions_per_core = max(
        math.ceil((patients.count() + records.count()) / (num_cores * SORTED_ROWS)), 1
    )
    patient_versions = patient_versions.repartition(
        num_cores * partitions_per_core, "id"
    )
    window = Window.partitionBy("id").orderBy("month")
    version = struct(*RECORD_VERSION)
    effective_versions = patient_versions.withColumn(
        "wins", version == F.max(version).over(window.rowsBetween(*CUMULATIVE_FRAME))
    ).filter("wins")
    validity_ranges = effective_versions.withColumns(
        {
            "first": col("month") + 1,
            "last": lead("month", 1, num_months - 1).over(window),
        }
    )
    return validity_ranges.filter("first <= last AND target IS NOT NULL").selectExpr(
        f"first * {num_months + 1} + last AS {PART}", *ROUTINE_FEATURES, "target"
    )
