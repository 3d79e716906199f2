"""Schemas, readers and SQL view helpers for the registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

PATIENT_SCHEMA = (
    "id bigint, age int, sex string, dataset string, cp string, trestbps int, chol int, fbs boolean, "
    "restecg string, thalch int, exang boolean, oldpeak double, slope string, ca int, thal string, num int"
)

# An explicit schema avoids reading file footers and lets a stream start on an empty directory.
SCHEMAS = {
    "patients": PATIENT_SCHEMA,
    "admissions": f"record_id bigint, recorded_at timestamp, sent_at timestamp, {PATIENT_SCHEMA}",
    "upload_lines": "file_id bigint, line_no int, line string",
    "screenings": "screening_id bigint, id bigint, tool string, score double, grade int",
}

STREAM_BYTES_PER_CORE = 256 * 2**20


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    schema: StructType | str | None = None,
    header: bool = True,
    sep: str = ",",
    **options: str | bool,
) -> DataFrame:
    """Read files in any format that Spark supports, passing additional ``options`` to the reader.

    Without ``schema``, CSV schema inference takes an extra pass. Values with line breaks need ``multiLine=True``,
    which is off by default because it makes files non-splittable.
    """
    reader = spark.read.format(file_format).options(**options)
    if file_format == "csv":
        reader = reader.options(header=header, sep=sep, inferSchema=schema is None)
    return reader.load(path, schema=schema)


def read_registry_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read the Parquet file or directory ``<table_name>.parquet`` from ``data_dir``."""
    return read_table(
        spark, f"{data_dir}/{table_name}.parquet", "parquet", SCHEMAS.get(table_name)
    )


def read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_registry_table(spark, data_dir, "patients")


def read_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_registry_table(spark, data_dir, "admissions")


def read_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_registry_table(spark, data_dir, "lab_panels")


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader whose maximum micro-batch size scales with the cluster's core count."""
    return spark.readStream.option(
        "maxBytesPerTrigger",
        STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def read_registry_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a registry table as a streaming DataFrame."""
    # Do a batch read first so that an invalid path fails fast instead of producing an empty stream.
    schema = read_registry_table(spark, data_dir, table_name).schema
    # Using a glob pattern lets the path be either a single file or a directory.
    return (
        create_stream_reader(spark)
        .schema(schema)
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )


def register_view(df: DataFrame, view_name: str) -> DataFrame:
    """Create or replace the temporary view ``view_name`` from ``df`` and return it."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)


def preview(spark: SparkSession, view_name: str, key: str, limit: int = 5) -> DataFrame:
    """Return the ``limit`` rows of a view with the lowest non-null ``key``.

    The key column is scanned first to find a cutoff, so Parquet predicate pushdown can skip nearly all other data.
    """
    key_rows = spark.sql(
        f"SELECT {key} FROM {view_name} WHERE {key} IS NOT NULL ORDER BY {key} LIMIT {limit}"
    ).collect()
    max_key = key_rows[-1][0] if key_rows else None
    return spark.sql(
        f"SELECT * FROM {view_name} WHERE {key} <= :last ORDER BY {key} LIMIT {limit}",
        args={"last": max_key},
    )
