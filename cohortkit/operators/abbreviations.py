"""Dictionary-encode frequent strings as integers to reduce shuffle size.

Parquet stores a repeated string once, but a shuffle serializes it in every row.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    isnull,
    octet_length,
    when,
    xxhash64,
)

from cohortkit.functions.columns import sql_name
from cohortkit.runtime import create_small_dataframe

# Together these cap the broadcast dictionary at 1 MB of string data, regardless of table size.
MAX_CODES, MAX_BYTES_PER_CODE = 10_000, 100
PROBE_SHARE = 0.01


class DictionaryEncoding:
    """Assigns codes to the most frequent combinations of strings in ``columns``. Non-string columns are ignored.

    Other combinations pass through unencoded, so the dictionary affects only shuffle size, never the
    result. ``df`` is sampled once and should be materialized.
    """

    def __init__(self, df: DataFrame, columns: Collection[str]) -> None:
        string_columns = [
            column
            for column, data_type in df.dtypes
            if column in columns and data_type == "string"
        ]
        self._entries = {
            column: f"_text{position}" for position, column in enumerate(string_columns)
        }
        self._code_column = "_".join(["_code_of", *string_columns])
        self._dictionary = broadcast(self._commonest(df)) if string_columns else None

    def shorten(self, df: DataFrame) -> DataFrame:
        """Add a code column, and null out the string columns of rows found in the dictionary."""
        if self._dictionary is None:
            return df
        # A numeric join key makes Spark's hash table far smaller. Comparing the strings guards against hash collisions.
        hash_matches = xxhash64(*map(sql_name, self._entries)) == col("_hash")
        values_match = expr(
            " AND ".join(
                f"{sql_name(column)} <=> {entry}"
                for column, entry in self._entries.items()
            )
        )
        is_unencoded = isnull(sql_name(self._code_column))
        return (
            df.join(self._dictionary, hash_matches, "left")
            .withColumn(self._code_column, when(values_match, col("_code")))
            .withColumns(
                {
                    column: when(is_unencoded, col(sql_name(column)))
                    for column in self._entries
                }
            )
            .drop(*self._dictionary.columns)
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Decode the columns encoded by ``shorten`` and drop the code column."""
        if self._dictionary is None:
            return df
        return (
            df.join(
                self._dictionary,
                col(sql_name(self._code_column)) == col("_code"),
                "left",
            )
            .withColumns(
                {
                    column: coalesce(entry, sql_name(column))
                    for column, entry in self._entries.items()
                }
            )
            .drop(self._code_column, *self._dictionary.columns)
        )

    def _commonest(self, df: DataFrame) -> DataFrame:
        names = list(map(sql_name, self._entries))
        sample = df.select(*names).sample(PROBE_SHARE, seed=0)
        grouped = sample.filter(
            octet_length(concat_ws("", *names)) <= MAX_BYTES_PER_CODE
        ).groupBy(*names)
        most_frequent = (
            grouped.agg(count("*").alias("_rows"))
            .orderBy(desc("_rows"), *names)
            .limit(MAX_CODES)
        )
        # Deduplicate by hash so that joining the dictionary never duplicates rows.
        by_hash = {
            row[0]: row
            for row in most_frequent.select(xxhash64(*names), *names).collect()
        }
        schema = ", ".join(
            [
                "_code int",
                "_hash bigint",
                *(f"{entry} string" for entry in self._entries.values()),
            ]
        )
        return create_small_dataframe(
            df.sparkSession,
            [(code, *row) for code, row in enumerate(by_hash.values())],
            schema,
        )
