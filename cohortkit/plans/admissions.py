"""Ingest admission records: validate, preprocess, score and upsert them into the patient table.

The feed may deliver a record more than once. Rows with the same ``record_id`` are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.columns import conform_to_schema
from cohortkit.operators.abbreviations import DictionaryEncoding
from cohortkit.operators.classifiers import train_all
from cohortkit.operators.model_bundle import ModelBundle
from cohortkit.operators.records import (
    KeyedTable,
    deduplicate_by_key,
    with_rule_violations,
)
from cohortkit.plans.features import build_feature_spec
from cohortkit.plans.models import LEARNERS
from cohortkit.plans.preparing import fit_column_preprocessor, prepare
from cohortkit.registry import (
    ADMISSION_RULES,
    FINDINGS,
    RECORD_VERSION,
    ROUTINE_CATEGORIES,
    ROUTINE_FEATURES,
)
from cohortkit.runtime import new_scratch_path
from cohortkit.sources.store import store
from cohortkit.sources.tables import PATIENT_SCHEMA, read_admissions, read_patients

CURRENT_PATIENT_SCHEMA = f"{PATIENT_SCHEMA}, record_id bigint, recorded_at timestamp"
SCORING_FORESTS = {
    "disease": LEARNERS["random_forest_binary"],
    "severity": LEARNERS["random_forest_multiclass"],
}


def deduplicate_records(
    admissions_df: DataFrame, keeps_text: bool = False
) -> DataFrame:
    return deduplicate_by_key(admissions_df, "record_id", keeps_text)


def validate_and_store_records(
    admissions_df: DataFrame, output_folder: str
) -> DataFrame:
    """Store each record once with the rules it breaks: under ``accepted=true``, or else in quarantine."""
    findings_encoding = DictionaryEncoding(admissions_df, FINDINGS)
    site_encoding = DictionaryEncoding(admissions_df, ["dataset"])
    deduplicated_df = deduplicate_records(
        site_encoding.shorten(findings_encoding.shorten(admissions_df)), keeps_text=True
    )
    validated_df = with_rule_violations(
        findings_encoding.restore(site_encoding.restore(deduplicated_df)),
        ADMISSION_RULES,
    )
    return store(validated_df, output_folder, partition_by=["accepted"])


def merge_into_patients(
    patients: DataFrame, batches: Iterable[DataFrame], table_path: str
) -> DataFrame:
    """Upsert batches of admissions into the patient table, initialising it from ``patients`` on the first run.

    A patient's latest record replaces the whole row. To recover from an interruption, rerun with the same batches.
    """
    table = KeyedTable.of_latest(
        patients.sparkSession, table_path, ["id"], RECORD_VERSION
    )
    if not table.exists():
        table.replace(conform_to_schema(patients, CURRENT_PATIENT_SCHEMA))
    for batch_df in batches:
        table.merge(
            conform_to_schema(batch_df.filter("id IS NOT NULL"), CURRENT_PATIENT_SCHEMA)
        )
    table.settle()
    return table.read()


def train_forests(patients: DataFrame) -> ModelBundle:
    """Fit the preprocessor and the ``disease`` and ``severity`` forests on all patients."""
    prepared = prepare(patients, needed=["num"])
    return ModelBundle(
        prepared.preparation,
        train_all(prepared.rows, build_feature_spec(prepared), SCORING_FORESTS),
    )


def score_records(admissions_df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Return each record's disease probability, prediction and severity, even if it has missing or unseen values."""
    # Encode strings first, so Spark can deduplicate with a hash aggregate instead of sorting the records twice.
    prepared_df = deduplicate_records(bundle.preparation.transform(admissions_df))
    severity_df = (
        bundle.models["severity"]
        .transform(prepared_df)
        .withColumnRenamed("prediction", "severity")
    )
    scored_df = bundle.models["disease"].transform(severity_df)
    return scored_df.select("record_id", "id", "probability", "prediction", "severity")


def validate_admissions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate admissions against the documented ranges, and write valid and quarantined records to ``folder``."""
    validated_df = validate_and_store_records(
        read_admissions(spark, data_dir), folder or new_scratch_path(spark, "validated")
    )
    return validated_df.select("record_id", "id", "accepted", "broken_rules")


def prepare_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform admissions with a preprocessor fitted on the patients, and count unseen categories per record."""
    preprocessor = fit_column_preprocessor(
        read_patients(spark, data_dir), ROUTINE_FEATURES
    ).require(ROUTINE_FEATURES)
    prepared_df = preprocessor.transform(
        read_admissions(spark, data_dir).select("record_id", *ROUTINE_FEATURES)
    )
    unseen_count_sql = " + ".join(
        f"CAST({column} = {preprocessor.codes.sizes[column]} AS INT)"
        for column in ROUTINE_CATEGORIES
    )
    return deduplicate_records(prepared_df).selectExpr(
        "record_id", *ROUTINE_FEATURES, f"{unseen_count_sql} AS unseen"
    )


def upsert_patients(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert admissions into the patient table stored in ``folder``, keeping one current row per patient."""
    batches = [read_admissions(spark, data_dir)]
    current_df = merge_into_patients(
        read_patients(spark, data_dir),
        batches,
        folder or new_scratch_path(spark, "patients"),
    )
    return current_df.drop("recorded_at")


def score_admissions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train and save the disease and severity forests, then reload them, score every record and write the results."""
    folder = folder or new_scratch_path(spark, "scoring")
    train_forests(read_patients(spark, data_dir)).save(spark, f"{folder}/models")
    scored_df = score_records(
        read_admissions(spark, data_dir), ModelBundle.load(spark, f"{folder}/models")
    )
    return store(scored_df, f"{folder}/scores")
