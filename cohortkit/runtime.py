"""Spark runtime utilities for all jobs: shared storage, caching and concurrent actions."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8
_UNKNOWN_BYTES = 2**63 - 1
_SCRATCH_PROPERTY = "cohortkit.scratch"


def enable_pickle_by_value() -> None:
    """Pickle this package's functions by value, so executors can run them without having the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


enable_pickle_by_value()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="cohortkit-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, under the current application id."""
    return f"{shared_folder(spark).rstrip('/')}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, for use outside Spark's readers."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so its partitions survive executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Stage ``df`` as Parquet and read it back. Setup costs more than ``checkpoint``, but reads are far cheaper per row."""
    scratch_dir = df.sparkSession.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    folder = (
        f"{scratch_dir}/staged-{uuid.uuid4().hex}"
        if scratch_dir
        else new_scratch_path(df.sparkSession, "staged")
    )
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in this context on exit. Results must be written elsewhere before then.

    Applies only to the calling thread and the actions it starts with ``run_concurrently``.
    """
    sc = spark.sparkContext
    scratch_dir = new_scratch_path(spark, "scratch")
    previous_scratch_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, previous_scratch_dir)
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` and unpersist it on exit. Lost blocks are recomputed from the lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input to one partition per core before expensive or repeated work.

    The result is checkpointed so that the low-parallelism scan runs only once. An input
    that already has at least one partition per core is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        checkpoint(df.repartition(parallelism))
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the files and tables that ``df`` reads from plan statistics, without scanning them."""
    java_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = map(java_leaves.apply, range(java_leaves.size()))
    # Skip checkpoints, whose size estimates are inflated by every upstream join.
    sizes = [
        int(leaf.stats().sizeInBytes())
        for leaf in leaves
        if leaf.nodeName() != "LogicalRDD"
    ]
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted values or other small results via Arrow, so reading it needs no Python workers."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
