"""Helpers for processing Arrow batches in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortkit.runtime import enable_pickle_by_value

# Maximum number of rows converted to Python objects at a time.
SLICE_ROWS = 256

enable_pickle_by_value()


class WorkerSingleton[T]:
    """An object lazily initialized once per Python worker from broadcast arguments and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *arguments: Any
    ) -> None:
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        state = self._slot.value
        if "tool" not in state:
            state["tool"] = self._build(*state["arguments"])
        return state["tool"]


def array_udf(
    function: Callable[..., Iterable[pa.Array]], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that concatenates the chunks ``function`` returns for each batch."""
    spark_type = DataType.fromDDL(schema)
    empty_array = pa.array([], to_arrow_type(spark_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([empty_array, *function(*columns)])

    # Spark inlines a deterministic UDF into each filter on its result, which would evaluate it twice.
    return arrow_udf(apply, spark_type).asNondeterministic()


def list_udf(
    function: Callable[..., Iterable[Any]], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF whose ``function`` takes a slice of each column as a list and returns one result per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def map_slices(*columns: pa.Array) -> Iterator[pa.Array]:
        return (
            pa.array(list(function(*values)), arrow_type)
            for values in _iter_slices(columns)
        )

    return array_udf(map_slices, schema)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for values in _iter_slices(batch.columns):
            yield from zip(*values)


def _iter_slices(columns: Sequence[pa.Array]) -> Iterator[list[list]]:
    for start in range(0, len(columns[0]), SLICE_ROWS):
        yield [column.slice(start, SLICE_ROWS).to_pylist() for column in columns]
