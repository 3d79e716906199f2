"""Table storage with atomic commits, so an interrupted job never exposes partial output.

Output is written to a new subdirectory and becomes visible only once a manifest references it. Readers
use the latest manifest, so they see either the old snapshot or the new one, never a mix. Files are never
overwritten and are deleted only on request. Each directory supports a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from contextlib import closing
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortkit.sources.buckets import BucketSpec

MANY_PARTS = 16

_LOCALLY_WRITTEN_PARTS: set[str] = set()


def output_path(path: str) -> str:
    """Validate and normalize an output path, rejecting characters that Spark would treat as a glob on read."""
    if glob_chars := sorted(set(path) & set("*?[]{}\\")):
        raise ValueError(
            f"The output folder {path} must not have {' or '.join(glob_chars)} in its name."
        )
    return path.rstrip("/")


class VersionedFolder:
    """A directory with a log of numbered manifests, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = output_path(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def new_part(self) -> str:
        """Generate a unique subdirectory name and register it as owned by this process."""
        part = f"data-{uuid.uuid4().hex}"
        _LOCALLY_WRITTEN_PARTS.add(self.path_of(part))
        return part

    def remove_own(self, path: str) -> bool:
        """Delete a subdirectory only if this process created it. Return whether it was deleted."""
        if path not in _LOCALLY_WRITTEN_PARTS:
            return False
        _LOCALLY_WRITTEN_PARTS.remove(path)
        return self._files.delete(self._hadoop_path(path), True)

    def path_of(self, part: str) -> str:
        return f"{self.path}/{part}"

    def bytes_in(self, part: str) -> int:
        return self._files.getContentSummary(self._entry(part)).getLength()

    def parts(self) -> list[str]:
        """List all data subdirectories, including those that no manifest references."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._entry("data-" + "[0-9a-f]" * 32))
        ]

    def latest(self) -> dict[str, Any] | None:
        """Return the latest manifest, or None if nothing has been committed."""
        num_versions = self._version_count()
        if not num_versions:
            return None
        with closing(self._files.open(self._version(num_versions - 1))) as stream:
            return json.loads(stream.readAllBytes())

    def require_latest(self) -> dict[str, Any]:
        manifest = self.latest()
        if manifest is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}.")
        return manifest

    def commit(self, manifest: dict[str, Any]) -> None:
        """Atomically commit ``manifest`` as the latest version by writing a temporary file and renaming it."""
        temp_path = self._entry(f"_versions/draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(manifest, default=str).encode())
        if not self._files.rename(temp_path, self._version(self._version_count())):
            raise OSError(
                f"A new version of {self.path} could not be committed. Is another job writing there?"
            )

    def _version_count(self) -> int:
        """Count versions by exponential search: they are contiguous, and a long-running stream leaves thousands."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._version(version))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
        )

    def _version(self, version: int) -> Any:
        return self._entry(f"_versions/{version:012d}.json")

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(self.path_of(name))


class Part(NamedTuple):
    """The output of a single table write. ``path`` is a plain Parquet directory that any reader can open."""

    path: str
    bytes: int
    buckets: BucketSpec | None


class StoredTable:
    """A Parquet table with atomic replace and append operations, each of which writes one *part*.

    Output is partitioned into directories by the ``partition_by`` columns.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._partition_by = list(partition_by)
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return self._folder.latest() is not None

    def read(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.read_parts())

    def parts(self) -> list[Part]:
        """Return the parts in the current snapshot, oldest first."""
        return self._parts_of(self._folder.require_latest())

    def read_parts(self) -> list[DataFrame]:
        """Read each of the ``parts`` as a separate DataFrame."""
        manifest = self._folder.require_latest()
        schema = StructType.fromJson(manifest["schema"])
        return [
            (
                buckets.read(self._spark, path, schema)
                if buckets
                else self._spark.read.schema(schema).parquet(path)
            )
            for path, _, buckets in self._parts_of(manifest)
        ]

    def replace(
        self,
        df: DataFrame,
        keep: int = 0,
        buckets: BucketSpec | None = None,
        enclose: Callable[[str], None] | None = None,
    ) -> StoredTable:
        """Replace the table's contents with ``df``, retaining the ``keep`` oldest parts.

        ``enclose`` is called with the new part's path to write sidecar files that must be committed with the data.
        """
        part = self._write(df, buckets)
        if enclose:
            enclose(self._folder.path_of(part["name"]))
        manifest = self._folder.latest() or {"parts": []}
        self._folder.commit(
            {
                **manifest,
                "schema": df.schema.jsonValue(),
                "parts": [*manifest["parts"][:keep], part],
            }
        )
        return self

    def append(self, df: DataFrame, batch_id: int | None = None) -> StoredTable:
        """Append ``df`` to the table. A committed micro-batch that is replayed after a restart is ignored."""
        manifest = self._folder.latest() or {
            "schema": df.schema.jsonValue(),
            "parts": [],
        }
        if batch_id is not None and batch_id <= manifest.get("batch_id", -1):
            # The batch must still be executed, or the query's state store would miss its updates.
            df.write.format("noop").mode("append").save()
            return self
        table_schema = StructType.fromJson(manifest["schema"])
        if {field.simpleString() for field in df.schema} != {
            field.simpleString() for field in table_schema
        }:
            raise ValueError(
                f"Rows of {df.schema.simpleString()} do not fit a table of {table_schema.simpleString()}."
            )
        manifest["parts"].append(self._write(df))
        self._folder.commit(
            manifest if batch_id is None else {**manifest, "batch_id": batch_id}
        )
        return self

    def outweighed(self) -> int | None:
        """Return the index to start compaction from: the oldest part that is smaller than all later parts combined.

        Return None unless that is the first part or there are at least ``MANY_PARTS`` parts. A row is thus
        rewritten only when its part doubles in size, so a small batch never forces a rewrite of a large table.
        """
        sizes = [part.bytes for part in self.parts()]
        start_index = next(
            (i for i, size in enumerate(sizes) if sum(sizes[i + 1 :]) > size), None
        )
        return start_index if start_index == 0 or len(sizes) >= MANY_PARTS else None

    def consolidate(self) -> None:
        """Compact the table if needed to keep the number of parts low."""
        if (start_index := self.outweighed()) is not None:
            self.replace(
                reduce(DataFrame.unionByName, self.read_parts()[start_index:]),
                keep=start_index,
            )

    def unused_parts(self) -> list[str]:
        """Return the paths of superseded or orphaned parts, which are safe to delete once no job uses the table."""
        active_parts = {
            part["name"] for part in (self._folder.latest() or {"parts": []})["parts"]
        }
        return [
            self._folder.path_of(part)
            for part in self._folder.parts()
            if part not in active_parts
        ]

    def retire_unused(self) -> list[str]:
        """Delete the unused parts written by this process and return their paths. Parts from earlier runs are kept.

        DataFrames that reference a deleted part can no longer be read.
        """
        return [path for path in self.unused_parts() if self._folder.remove_own(path)]

    def _parts_of(self, manifest: dict[str, Any]) -> list[Part]:
        return [
            Part(
                self._folder.path_of(part["name"]),
                part["bytes"],
                part.get("buckets") and BucketSpec(*part["buckets"]),
            )
            for part in manifest["parts"]
        ]

    def _write(
        self, df: DataFrame, buckets: BucketSpec | None = None
    ) -> dict[str, Any]:
        part_name = self._folder.new_part()
        if buckets:
            buckets.write(df, self._folder.path_of(part_name))
        else:
            df.write.parquet(
                self._folder.path_of(part_name), partitionBy=self._partition_by or None
            )
        return {
            "name": part_name,
            "bytes": self._folder.bytes_in(part_name),
            "buckets": buckets,
        }


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``df`` and read it back."""
    return StoredTable(df.sparkSession, path, partition_by).replace(df).read()
