"""Read and write bucketed Parquet tables by path.

Spark supports bucketing only through its catalog, so the path is registered temporarily when it is
written or opened. It is registered as an external table, so dropping it does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortkit.functions.columns import sql_name
from cohortkit.runtime import qualify_path


class BucketSpec(NamedTuple):
    """A layout of ``count`` buckets, hashed and sorted by ``key``, so joins on the key can avoid a shuffle."""

    key: Sequence[str]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the bucket key into one partition per bucket."""
        return df.repartition(self.count, *self.key)

    def write(self, df: DataFrame, path: str) -> None:
        """Write one file per task and bucket. Call ``deal`` first unless ``df`` is already partitioned by bucket."""
        with _temporary_catalog_table(df.sparkSession) as table_name:
            writer = df.write.bucketBy(self.count, *self.key).sortBy(*self.key)
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=unquote(qualify_path(df.sparkSession, path)),
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        key_sql = ", ".join(map(sql_name, self.key))
        location = unquote(qualify_path(spark, path)).replace("'", r"\'")
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
