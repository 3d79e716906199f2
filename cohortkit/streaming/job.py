"""Checkpointed streaming jobs that run once over the backlog or indefinitely, and are safe to stop at any time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortkit.operators.records import KeyedTable
from cohortkit.runtime import create_small_dataframe
from cohortkit.sources.store import StoredTable, output_path

MIN_STATE_PARTITIONS = 200

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STREAM_SETTINGS = {
    # Late records are never dropped, so deduplication state never expires and should be kept on disk.
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Without this, a small cached batch keeps all its shuffle partitions and writes one file for each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint and output in ``folder`` and resumes from there on restart.

    ``result`` reads the current output and may be called while the query is running. ``state_partitions``
    cannot be changed after the first run, so size it for the data volume over the stream's lifetime.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(
        self, interval: str = "1 minute", state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start and return a query that polls for new input every ``interval`` until it is stopped."""
        return self._start(state_partitions, processingTime=interval)

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available input, stop the query and return the result."""
        query = self._start(state_partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _start(self, state_partitions: int | None, **trigger: Any) -> StreamingQuery:
        with _START_LOCK:
            missing_settings = {
                name: value
                for name, value in STREAM_SETTINGS.items()
                if not self.spark.conf.get(name, None)
            }
            num_partitions = state_partitions or default_state_partitions(self.spark)
            # A streaming query copies the session config when it starts.
            with _override_spark_conf(
                self.spark,
                {**missing_settings, _SHUFFLE_PARTITIONS_KEY: str(num_partitions)},
            ):
                return (
                    self.writer.option("checkpointLocation", f"{self.folder}/progress")
                    .trigger(**trigger)
                    .start()
                )


def default_state_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count if explicitly set, otherwise the number of cores.

    A cluster may start small and scale up, so outside local mode the fallback is at least ``MIN_STATE_PARTITIONS``.
    """
    sc = spark.sparkContext
    min_partitions = (
        1 if sc.master.partition("[")[0] == "local" else MIN_STATE_PARTITIONS
    )
    return int(
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        or max(sc.defaultParallelism, min_partitions)
    )


def start_append_stream(
    stream_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Build a job that appends a stream to a Parquet table. Spark's file sink commits every row exactly once."""
    spark = stream_df.sparkSession
    path = output_path(f"{folder}/table")
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return StreamJob(
        spark, folder, writer, lambda: spark.read.schema(stream_df.schema).parquet(path)
    )


def start_upsert_stream(
    aggregated_df: DataFrame, folder: str, key: Sequence[str]
) -> StreamJob:
    """Build a job that upserts a streaming aggregation by ``key``. Each micro-batch updates only the changed groups."""
    spark = aggregated_df.sparkSession
    table = KeyedTable.of_latest(spark, f"{folder}/table", key, version=["batch_id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(
        spark,
        folder,
        writer,
        lambda: read_table_or_empty(table, aggregated_df).drop("batch_id"),
    )


def read_table_or_empty(
    table: KeyedTable | StoredTable, template_df: DataFrame
) -> DataFrame:
    """Read the table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist yet."""
    return (
        table.read()
        if table.exists()
        else create_small_dataframe(
            template_df.sparkSession, [], template_df.schema.toDDL()
        )
    )


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
