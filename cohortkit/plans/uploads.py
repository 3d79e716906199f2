"""Validation and ingestion of the CSV files uploaded by sites."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortkit.runtime import default_settings
from cohortkit.sources.delimited import (
    LOADED,
    SKIPPED,
    audit_files,
    infer_types,
    with_line_numbers,
    parse_lines,
    read_lines,
)
from cohortkit.sources.store import store
from cohortkit.sources.tables import PATIENT_SCHEMA, read_registry_table

LOAD_SETTINGS = {
    # Most uploads are a few kilobytes. With Spark's default 4 MB open cost, a task would read only 32 files.
    "spark.sql.files.openCostInBytes": "128k",
    # One open writer per verdict partition avoids a sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


class Load(NamedTuple):
    """The result of a load: the stored output of ``classify_lines``, partitioned by verdict."""

    stored: DataFrame

    @property
    def patients(self) -> DataFrame:
        """The typed rows parsed from valid lines."""
        return self.stored.filter(f"verdict = '{LOADED}'").selectExpr(
            *StructType.fromDDL(PATIENT_SCHEMA).names
        )

    @property
    def quarantine(self) -> DataFrame:
        """The rejected lines with their file id, line number, verdict and raw text."""
        rejected = self.stored.filter(f"verdict NOT IN ('{LOADED}', '{SKIPPED}')")
        if "position" in rejected.columns:
            rejected = with_line_numbers(rejected, self.stored)
        return rejected.select("file_id", "line_no", "verdict", "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Assign a verdict to each line. Valid lines keep their parsed values; all others keep their raw text."""
    parsed = parse_lines(lines, PATIENT_SCHEMA)
    return parsed.selectExpr(
        "* EXCEPT (line)", f"IF(verdict = '{LOADED}', NULL, line) AS line"
    )


def load_lines(lines: DataFrame, output_folder: str) -> Load:
    """Parse each line once, and store the valid and quarantined rows in one atomic write."""
    with default_settings(lines.sparkSession, LOAD_SETTINGS):
        return Load(
            store(classify_lines(lines), output_folder, partition_by=["verdict"])
        )


def load_folder(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    line_end: str | None = None,
) -> Load:
    """Load a folder of CSV files with headers, validating them against the 16-column patient schema."""
    return load_lines(read_lines(spark, csv_folder, line_end), output_folder)


def audit_folder(
    spark: SparkSession, csv_folder: str, line_end: str | None = None
) -> DataFrame:
    """Validate the header of each CSV file in a folder and count its lines by verdict, without loading it."""
    return audit_files(read_lines(spark, csv_folder, line_end), PATIENT_SCHEMA)


def audit_patient_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header and count its lines by verdict."""
    return audit_files(
        read_registry_table(spark, data_dir, "upload_lines"), PATIENT_SCHEMA
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's column types to reveal mismatches with the expected schema."""
    return infer_types(
        read_registry_table(spark, data_dir, "upload_lines"),
        StructType.fromDDL(PATIENT_SCHEMA).names,
    )
