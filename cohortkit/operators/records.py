"""Record validation, deduplication and incremental upserts into stored tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc_nulls_last,
    equal_null,
    expr,
    row_number,
)

from cohortkit.functions.columns import (
    INTEGRAL_TYPES,
    get_columns_by_type,
    sql_name,
    sql_value,
)
from cohortkit.operators.joins import get_broadcast_threshold, fits_broadcast
from cohortkit.runtime import estimate_input_bytes
from cohortkit.sources.buckets import BucketSpec
from cohortkit.sources.store import StoredTable

# Cap both bytes and rows: one task sorts a whole bucket, and a row in memory can take 20x its Parquet size.
BUCKET_BYTES, BUCKET_ROWS = 32 * 2**20, 500_000
MIN_BUCKETS, MAX_BUCKETS = 8, 100_000
MAX_COLLECTED_KEYS = 10_000


def with_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``broken_rules``, the names of the violated SQL rules, and ``accepted``, true if there are none.

    As with a SQL check constraint, a condition that evaluates to null is not a violation.
    """
    violations_sql = ", ".join(
        f"IF(NOT ({condition}), {sql_value(name)}, NULL)"
        for name, condition in rules.items()
    )
    checked_df = df.selectExpr("*", f"concat_ws(',', {violations_sql}) AS broken_rules")
    return checked_df.selectExpr("*", "broken_rules = '' AS accepted")


def deduplicate_by_key(
    df: DataFrame, key: str, uses_string_columns: bool = False
) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by ``key``, assuming rows with the same key are identical.

    In batch queries, Spark deduplicates within each task before the shuffle. In streaming queries it does
    not, so that is done here; otherwise a repeatedly resent record would overload a single task.

    Set ``uses_string_columns`` if string columns are used downstream. A batch query then needs a sort anyway,
    and using ``row_number`` avoids shuffling the flag that ``dropDuplicates`` adds to every column.
    """
    if uses_string_columns and not df.isStreaming:
        return latest_per_key(df, [key], version=[key])
    pre_deduplicated_df = (
        df.mapInArrow(partial(_deduplicate_batches, key=key), df.schema)
        if df.isStreaming
        else df
    )
    return pre_deduplicated_df.dropDuplicates([key])


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch[key].unique(), batch[key]))


def latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return one row per key with the highest ``version``, treating null as the oldest.

    Each task keeps only its latest row per key, so a hot key adds little to the shuffle.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc_nulls_last, version))
    return (
        df.withColumn("_age", row_number().over(window)).filter("_age = 1").drop("_age")
    )


class KeyedTable:
    """A merge-on-read table with one row per ``key`` that supports batch upserts.

    ``combine`` reduces its input to one row per key, and must be associative.
    Merging a batch writes only that batch as a delta, which is combined with the existing rows on
    read. The table is compacted only once the deltas outgrow the base, so the cost of merging
    scales with the size of the changes rather than the size of the table.

    A part that is too large to broadcast is rewritten in buckets by key. From then on only the
    changes are shuffled, and looking up a few keys reads only their buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.stored = StoredTable(spark, path)
        self._spark = spark
        self._key = list(key)
        self._combine = combine
        self._lacks_key = expr(
            " OR ".join(f"{sql_name(column)} IS NULL" for column in key)
        )

    @classmethod
    def of_latest(
        cls, spark: SparkSession, path: str, key: Sequence[str], version: Sequence[str]
    ) -> KeyedTable:
        """Create a table that keeps the highest ``version`` per key, tolerating out-of-order and replayed batches."""
        return cls(spark, path, key, lambda df: latest_per_key(df, key, version))

    @classmethod
    def of_sums(
        cls, spark: SparkSession, path: str, key: Sequence[str], amounts: Sequence[str]
    ) -> KeyedTable:
        """Create a table that sums ``amounts`` per key."""
        return cls(
            spark,
            path,
            key,
            lambda df: df.groupBy(*key).agg(*[F.sum(a).alias(a) for a in amounts]),
        )

    def exists(self) -> bool:
        return self.stored.exists()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        buckets = self._buckets_for(estimate_input_bytes(df), [df])
        self.stored.replace(buckets.deal(df) if buckets else df, buckets=buckets)

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``batch`` into the table. Each streaming ``batch_id`` is applied only once."""
        base, *deltas = self.stored.append(self._combine(batch), batch_id).parts()
        if (
            deltas
            and not base.buckets
            and base.bytes > get_broadcast_threshold(self._spark)
        ):
            self.compact()
        elif (start_index := self.stored.outweighed()) is not None:
            self.compact(keep=start_index)

    def settle(self) -> None:
        """Compact pending deltas, unless their keys are small enough to broadcast on read."""
        _, *deltas = self.stored.read_parts()
        if deltas and not fits_broadcast(
            reduce(DataFrame.unionByName, deltas).select(*self._key)
        ):
            self.compact()

    def compact(self, keep: int = 0) -> None:
        """Compact all but the ``keep`` oldest parts into one, so they can be read with a plain scan."""
        parts = self.stored.parts()[keep:]
        part_dfs = self.stored.read_parts()[keep:]
        unchanged_df, merged_df = self._merged(part_dfs)
        current_buckets = parts[0].buckets
        target_buckets = self._buckets_for(sum(part.bytes for part in parts), part_dfs)
        if (
            current_buckets
            and target_buckets
            and target_buckets.count < 2 * current_buckets.count
        ):
            self.stored.replace(
                unchanged_df.unionByName(current_buckets.deal(merged_df)),
                keep,
                current_buckets,
            )
        else:
            df = unchanged_df.unionByName(merged_df)
            self.stored.replace(
                target_buckets.deal(df) if target_buckets else df.hint("rebalance"),
                keep,
                target_buckets,
            )

    def read(self) -> DataFrame:
        """Return the current snapshot. Only rows with changed keys are combined."""
        parts = self.stored.read_parts()
        return (
            DataFrame.unionByName(*self._merged(parts)) if len(parts) > 1 else parts[0]
        )

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Look up the current rows for the keys in ``batch``, which is evaluated more than once."""
        keys = batch.select(*self._key)
        parts = self.stored.read_parts()
        if len(self._key) == 1 and get_columns_by_type(keys, INTEGRAL_TYPES):
            key_values = [key for (key,) in keys.take(MAX_COLLECTED_KEYS + 1)]
            if 0 < len(key_values) <= MAX_COLLECTED_KEYS and None not in key_values:
                key_filter = expr(
                    f"{sql_name(*self._key)} IN ({', '.join(map(str, key_values))})"
                )
                return self._combine(
                    reduce(DataFrame.unionByName, parts).filter(key_filter)
                )
        lookup = self._as_lookup(keys)
        null_keys = keys.filter(self._lacks_key).toDF(*[f"_{c}" for c in self._key])
        matches = [part.join(lookup, self._key, "left_semi") for part in parts]
        # A null-safe join cannot use bucketing, so keys containing nulls are joined separately.
        null_key_rows = reduce(DataFrame.unionByName, parts).filter(self._lacks_key)
        matches.append(
            null_key_rows.join(
                null_keys, [equal_null(c, f"_{c}") for c in self._key], "left_semi"
            )
        )
        return self._combine(reduce(DataFrame.unionByName, matches))

    def _merged(self, parts: Sequence[DataFrame]) -> tuple[DataFrame, DataFrame]:
        """Return the unchanged rows of the base part, and the merged rows for all other keys."""
        base, *deltas = parts
        changes_df = reduce(DataFrame.unionByName, deltas, base.limit(0))
        lookup = self._as_lookup(changes_df.select(*self._key))
        affected_df = base.join(lookup, self._key, "left_semi").unionByName(
            base.filter(self._lacks_key)
        )
        unchanged_df = base.filter(~self._lacks_key).join(
            lookup, self._key, "left_anti"
        )
        return unchanged_df.select(*map(sql_name, base.columns)), self._combine(
            affected_df.unionByName(changes_df)
        )

    def _as_lookup(self, keys: DataFrame) -> DataFrame:
        # Spark preserves the partitioning of the join side that does not end in a shuffle; that must be the stored side.
        return (
            broadcast(keys)
            if fits_broadcast(keys)
            else keys.repartition(*self._key).hint("merge")
        )

    def _buckets_for(
        self, size_bytes: int, part_dfs: Sequence[DataFrame]
    ) -> BucketSpec | None:
        if size_bytes <= get_broadcast_threshold(self._spark):
            return None
        num_buckets = max(
            size_bytes / BUCKET_BYTES,
            reduce(DataFrame.unionByName, part_dfs).count() / BUCKET_ROWS,
        )
        return BucketSpec(
            self._key, min(max(math.ceil(num_buckets), MIN_BUCKETS), MAX_BUCKETS)
        )
