"""Strict CSV parsing that never repairs or drops a line.

Spark's built-in CSV reader trims, pads and coerces values. Here a line either matches the schema
exactly or is rejected whole. All functions operate on a DataFrame of ``file_id``, ``line_no`` and
``line``, so a very large file is split across tasks like any other input.

A field fully enclosed in double quotes may contain commas; any other double quote makes the line
malformed. An empty field, quoted or not, is null. Whitespace is not trimmed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cohortkit.functions.columns import sql_is_finite, sql_name
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.reshape import lookup_slot_string
from cohortkit.runtime import default_settings, staged

SKIPPED, BAD_SHAPE, BAD_VALUE, LOADED = VERDICTS = (
    "skipped",
    "bad_shape",
    "bad_value",
    "loaded",
)

# Regex for the valid literals of each type, ordered from narrowest type to widest.
TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
}
_FIELD_PATTERN = r'(?:"[^"]*+"|[^",]*+)'

# By default, Spark launches one task per subdirectory, which costs far more than listing a few files.
_LISTING_TASKS_PER_CORE = 4


def read_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Read all files under ``folder`` and apply ``with_line_positions``, using the file path as ``file_id``."""
    num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with default_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    ):
        return with_line_positions(read_text(spark.read, folder, line_end))


def read_text(
    reader: DataFrameReader | DataStreamReader, folder: str, line_end: str | None = None
) -> DataFrame:
    """Read each ``line`` with its ``file_id`` and file block ``offset``, as a batch or streaming DataFrame.

    If ``line_end`` is not set, lines may end in CR, LF or CRLF.
    """
    return reader.text(folder, lineSep=line_end, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS offset",
        "value AS line",
    )


def with_line_positions(text_df: DataFrame) -> DataFrame:
    """Add each line's 1-based ``position`` in its block. Requires ``read_text`` rows in their original order.

    Positions are assigned during the scan. A task does not know the line counts of earlier blocks, so ``line_no``
    is null after a file's first block. That is enough to identify the header; ``with_line_numbers`` fills in the rest.
    """
    position_udf = arrow_udf(_positions_in_runs, "long").asNondeterministic()
    positioned_df = text_df.withColumn(
        "position", position_udf(xxhash64("file_id", "offset"))
    )
    return positioned_df.selectExpr("*", "IF(offset = 0, position, NULL) AS line_no")


def with_line_numbers(subset_df: DataFrame, positioned_df: DataFrame) -> DataFrame:
    """Fill in ``line_no`` for a subset of ``positioned_df``, reading only the positions of the other lines."""
    block_key = concat_ws("@", "file_id", "offset").alias("_block")
    preceding_blocks = (
        Window.partitionBy("file_id")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_counts = positioned_df.groupBy("file_id", "offset").agg(
        F.max("position").alias("lines")
    )
    line_offsets = line_counts.select(
        block_key, F.sum("lines").over(preceding_blocks).alias("_before")
    ).filter("_before IS NOT NULL")
    joined_df = lookup_join(
        subset_df.select("*", block_key), staged(line_offsets), "_block"
    )
    return joined_df.withColumn(
        "line_no", F.expr("position + coalesce(_before, 0)")
    ).drop("_block", "_before")


def _positions_in_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    last_key, last_position = None, 0
    for batch in batches:
        runs = pc.run_end_encode(batch)
        run_ends = runs.run_ends.to_numpy()
        run_starts = np.concatenate(
            [[-last_position if batch[0].as_py() == last_key else 0], run_ends[:-1]]
        )
        positions = np.arange(1, len(batch) + 1) - np.repeat(
            run_starts, np.diff(run_ends, prepend=0)
        )
        last_key = batch[-1].as_py()
        last_position = positions[-1]
        yield pa.array(positions)


def parse_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each line into the columns of ``schema`` and add the validation result as ``verdict``.

    Headers and empty lines are skipped. A line is ``bad_shape`` if it has a misplaced quote or the
    wrong number of fields, and ``bad_value`` if a field is malformed or out of range for its type.
    """
    fields = StructType.fromDDL(schema).fields
    types = [field.dataType.simpleString() for field in fields]
    if unsupported := set(types) - {"string", *TYPE_PATTERNS}:
        raise ValueError(f"Lines cannot be parsed into {sorted(unsupported)}.")

    non_string_indices = [
        i for i, data_type in enumerate(types) if data_type != "string"
    ]
    concat_expr = (
        f"concat_ws(','{''.join(f', _fields[{i}]' for i in non_string_indices)})"
    )
    format_check = _matches(
        concat_expr,
        ",".join(f"(?:{TYPE_PATTERNS[types[i]]})?+" for i in non_string_indices),
    )
    cast_exprs = [
        f"try_cast(get(_spelled, {i}) AS {types[i]}) AS {sql_name(field.name)}"
        for i, field in enumerate(fields)
    ]
    range_checks = [
        f"(get(_spelled, {i}) IS NULL OR {_in_range(sql_name(fields[i].name), types[i])})"
        for i in non_string_indices
    ]
    verdict_expr = f"""
        CASE WHEN line_no = 1 OR line = '' THEN '{SKIPPED}'
             WHEN _fields IS NULL THEN '{BAD_SHAPE}'
             WHEN {" AND ".join(["_spelled IS NOT NULL", *range_checks])} THEN '{LOADED}'
             ELSE '{BAD_VALUE}' END"""
    return (
        _with_fields(lines, len(fields))
        # The lambda also splits the generated code in two; the JVM would not compile it as a single unit.
        .selectExpr(
            "*",
            f"IF({format_check}, transform(_fields, f -> IF(f = '', NULL, f)), NULL) AS _spelled",
        )
        .selectExpr("*", *cast_exprs)
        .selectExpr("* EXCEPT (_fields, _spelled)", f"{verdict_expr} AS verdict")
    )


def audit_files(lines: DataFrame, schema: str) -> DataFrame:
    """For each file, check that the header exactly matches ``schema`` and count lines by verdict."""
    expected_header = ",".join(StructType.fromDDL(schema).names)
    return (
        parse_lines(lines, schema)
        .groupBy("file_id")
        .agg(
            bool_or((col("line_no") == 1) & (col("line") == expected_header)).alias(
                "header_ok"
            ),
            count("*").alias("total_lines"),
            *[
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            ],
        )
    )


def infer_types(lines: DataFrame, column_names: list[str]) -> DataFrame:
    """Infer the narrowest type of each column in each file, using every well-formed line.

    Each value gets a bitmask of its compatible types, and the masks are combined with a bitwise AND per
    file and column. Headers and malformed lines count as empty fields, so every file appears in the result.
    """
    bits = {data_type: 1 << i for i, data_type in enumerate(TYPE_PATTERNS)}
    bit_exprs = {
        data_type: f"IF({_in_range(f'try_cast(text AS {data_type})', data_type)}, {bit}, 0)"
        for data_type, bit in bits.items()
    }
    numeric_mask = bits["int"] + bits["bigint"] + bits["double"]
    # Numbers never start with a letter, 9 digits always fit in 32 bits, and 18 always fit in 64.
    type_mask_expr = f"""
        CASE WHEN text = '' THEN NULL
             WHEN text >= 'A'
                 THEN IF(octet_length(text) <= 5 AND lower(text) IN ('true', 'false'), {bits["boolean"]}, 0)
             WHEN NOT {_matches("text", TYPE_PATTERNS["int"])}
                 THEN IF({_matches("text", TYPE_PATTERNS["double"])}, {bit_exprs["double"]}, 0)
             WHEN octet_length(text) <= 9 THEN {numeric_mask}
             WHEN octet_length(text) > 18 THEN {bit_exprs["int"]} + {bit_exprs["bigint"]} + {bit_exprs["double"]}
             WHEN CAST(text AS BIGINT) BETWEEN {-(2**31)} AND {2**31 - 1} THEN {numeric_mask}
             ELSE {numeric_mask - bits["int"]} END"""
    type_cases = " ".join(
        f"WHEN (shared & {bit}) > 0 THEN '{data_type}'"
        for data_type, bit in bits.items()
    )
    return (
        _with_fields(lines, len(column_names))
        .selectExpr(
            "file_id",
            f"posexplode(coalesce(_fields, array_repeat('', {len(column_names)}))) AS (slot, text)",
        )
        .selectExpr("file_id", "slot", f"{type_mask_expr} AS fitting")
        .groupBy("file_id", "slot")
        .agg(count("fitting").alias("filled"), bit_and("fitting").alias("shared"))
        .select(
            "file_id",
            F.expr("slot + 1 AS field_no"),
            lookup_slot_string(column_names).alias("column_name"),
            "filled",
            F.expr(f"CASE {type_cases} ELSE 'string' END AS inferred_type"),
        )
    )


def _with_fields(lines: DataFrame, num_fields: int) -> DataFrame:
    """Add ``_fields``, an array of a data line's unquoted fields, or null if the line is malformed.

    Regexes cost several times as much as a plain split, so they are only used to validate lines that
    contain quotes and to split lines with a comma inside quotes.
    """
    quoting_check = _matches("line", ",".join([_FIELD_PATTERN] * num_fields))
    regex_split_expr = (
        """regexp_extract_all(line || ',', r'"?+((?<=")[^"]*+|[^",]*+)"?+,', 1)"""
    )
    fields_expr = f"""
        CASE WHEN line_no = 1 THEN NULL
             WHEN NOT contains(line, '"') THEN IF(size(_pieces) = {num_fields}, _pieces, NULL)
             WHEN {quoting_check} THEN IF(size(_pieces) = {num_fields}, _pieces, {regex_split_expr}) END"""
    split_df = lines.selectExpr(
        "*", """split(replace(line, '"'), ',', -1) AS _pieces"""
    )
    return split_df.selectExpr("* EXCEPT (_pieces)", f"{fields_expr} AS _fields")


def _matches(expr: str, pattern: str) -> str:
    return rf"({expr} RLIKE r'\A{pattern}\z')"


def _in_range(expr: str, data_type: str) -> str:
    """Build a SQL predicate checking that the cast of a well-formed field did not overflow."""
    return sql_is_finite(expr) if data_type == "double" else f"{expr} IS NOT NULL"
