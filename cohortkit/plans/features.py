"""Model inputs: the shared train/test split and per-patient feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortkit.operators.splitting import is_sampled, split
from cohortkit.operators.vectors import Features, unpack_vector
from cohortkit.plans.preparing import Prepared, prepare, prepare_needed_columns
from cohortkit.registry import MEASURES, ROUTINE_FEATURES
from cohortkit.runtime import repartition_small_input
from cohortkit.sources.tables import register_view, read_patients


def build_feature_spec(prepared: Prepared) -> Features:
    """Build a spec of all retained columns except ``num``. It never includes ``id``, ``target`` or ``age_group``."""
    return Features.of(prepared.preparation, exclude=["num"])


def with_holdout_flag(patients: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """Add a ``held_out`` flag marking the 20% test set shared by all models."""
    return patients.withColumn("held_out", is_sampled(key))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the patients 80/20 into training and test sets.

    The two sets are registered with all their columns as the ``training_patients`` and ``test_patients`` views.
    """
    patients = read_patients(spark, data_dir)
    train_df, test_df = split(patients, ["id"])
    register_view(train_df, "training_patients")
    register_view(test_df, "test_patients")
    return with_holdout_flag(patients).select("id", "held_out")


def feature_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's retained z-scores, counts and category codes as an array, for use outside Spark ML."""
    prepared = prepare(read_patients(spark, data_dir))
    return _features_to_array(
        Features(build_feature_spec(prepared).names).assemble(prepared.rows)
    )


def scaled_feature_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's retained features, scaled to unit variance, as an array for use outside Spark ML."""
    prepared = prepare(read_patients(spark, data_dir))
    return _features_to_array(
        build_feature_spec(prepared).scaled_over(prepared.rows).assemble(prepared.rows)
    )


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's routine features scaled as for the binary models: unit variance, no mean centering.

    The assembled vectors are registered as the ``feature_vectors`` view.
    """
    df = repartition_small_input(
        prepare_needed_columns(
            read_patients(spark, data_dir), ROUTINE_FEATURES, keep=["id"]
        ).rows.drop("age_group")
    )
    vectors_df = (
        Features(ROUTINE_FEATURES).scaled_over(df).assemble(df).select("id", "features")
    )
    return unpack_vector(
        register_view(vectors_df, "feature_vectors"), ["id"], ROUTINE_FEATURES
    )


def measure_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each patient's five z-scores as a vector in ``measure_vectors``, and return them as columns."""
    prepared = prepare_needed_columns(
        read_patients(spark, data_dir), MEASURES, keep=["id"]
    )
    vectors_df = Features(MEASURES).assemble(prepared.rows).select("id", "features")
    return unpack_vector(register_view(vectors_df, "measure_vectors"), ["id"], MEASURES)


def _features_to_array(vectors_df: DataFrame) -> DataFrame:
    return vectors_df.select("id", vector_to_array(col("features")).alias("features"))
