"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

import math
import re
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from cohortkit.functions.columns import sql_name
from cohortkit.runtime import estimate_input_bytes

HOT_KEY_ROWS = 200_000
MAX_HOT_KEYS = 1_000
MAX_SALTS = 10_000
PROBE_SHARE = 0.01
STREAM_SALTS = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` and say whether it is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's own estimate comes from compressed file sizes, and is missing after an aggregation. Of a
    large table, only as many rows are read as could possibly fit.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    fixed_bytes = 8 + 8 * len(df.columns)
    if threshold <= 0 or (
        estimate_input_bytes(df) > threshold
        and df.select().offset(threshold // fixed_bytes).take(1)
    ):
        return False
    size_exprs = [f"{fixed_bytes}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length({sql_name(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"coalesce(8 * array_size({sql_name(field.name)}), 0)")
    return (
        df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= threshold
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    null_matches: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, which must have one row per ``key``.

    A small enough lookup table is broadcast to avoid shuffling ``facts``. Otherwise both sides are
    shuffled, and hot keys are salted to spread them across tasks. ``lookup`` is read twice, so it should
    be materialized or checkpointed. Pass ``probe`` to detect hot keys from a DataFrame that has the same
    keys as ``facts`` but is cheaper to scan. ``how`` is "left", "inner", "semi" or "anti".
    """
    lookup = lookup.withColumnRenamed(key, "_key")
    fact_key = col(sql_name(key))
    lookup_key = col("_key")
    join_condition = (
        fact_key.eqNullSafe(lookup_key) if null_matches else fact_key == lookup_key
    )
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), join_condition, how).drop("_key")

    hot_keys = find_hot_keys(facts if probe is None else probe, key)
    if hot_keys:
        num_salts = min(math.ceil(max(hot_keys.values()) / HOT_KEY_ROWS), MAX_SALTS)
        # Any key in a stream may become hot, so the remaining keys also get a few salts.
        salt_count_exprs = [
            when(_null_safe_isin(column, hot_keys), num_salts).otherwise(
                STREAM_SALTS if facts.isStreaming else 1
            )
            for column in (fact_key, lookup_key)
        ]
        # Salting by partition ID spreads even duplicate rows and is stable across task retries.
        facts = facts.withColumn(
            "_salt", pmod(spark_partition_id(), salt_count_exprs[0])
        )
        lookup = lookup.withColumn(
            "_copy", explode(sequence(lit(0), salt_count_exprs[1] - 1))
        )
        join_condition &= col("_salt") == col("_copy")
    return facts.join(lookup.hint("merge"), join_condition, how).drop(
        "_key", "_salt", "_copy"
    )


def find_hot_keys(df: DataFrame, key: str) -> dict[Any, int]:
    """Return estimated row counts for the keys with too many rows for a single join task.

    The estimates only affect salting, never the join result. A stream cannot be sampled, so its only
    known hot key is null, the key shared by all rows that need no lookup. Any key outside the top
    ``MAX_HOT_KEYS`` has under 0.1% of the rows and is left to Spark's skew join optimization.
    """
    if df.isStreaming:
        return {None: HOT_KEY_ROWS * df.sparkSession.sparkContext.defaultParallelism}
    counts = (
        df.select(col(sql_name(key)).alias("key"))
        .sample(PROBE_SHARE, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        counts.filter(col("count") > HOT_KEY_ROWS * PROBE_SHARE)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return {
        value: math.ceil(count / PROBE_SHARE) for value, count in hot_keys.collect()
    }


def _null_safe_isin(key: Column, values: dict[Any, int]) -> Column:
    matches_non_null = key.isin([value for value in values if value is not None])
    return key.isNull() | matches_non_null if None in values else matches_non_null


def get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
