"""Fast iterative passes over a cached table, each summing an array across all of its blocks."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from cohortkit.operators.blocks import encode, gathered

BLOCK_ROWS, TASK_ROWS = 2**16, 4_000_000
# Above this many cells, partial sums are reduced on the executors before they reach the driver.
_MAX_COLLECTED_CELLS = 2**22


@contextmanager
def kept(rdd: RDD) -> Iterator[RDD]:
    """Persist ``rdd`` uncompressed and unpersist it on exit. Lost partitions are recomputed from the lineage."""
    rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rdd
    finally:
        rdd.unpersist()


@contextmanager
def kept_blocks(doubles: DataFrame, row_count: int) -> Iterator[RDD]:
    """Yield the rows as cached blocks, balanced across cores in partitions of up to about ``TASK_ROWS`` rows."""
    cores = doubles.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        cores * math.ceil(row_count / (cores * TASK_ROWS)),
        math.ceil(row_count / BLOCK_ROWS),
    )
    keyed_blocks = doubles.mapInArrow(
        _pack_blocks, "block binary"
    ).rdd.mapPartitionsWithIndex(_assign_round_robin_keys)
    with kept(keyed_blocks.partitionBy(num_partitions, int).values()) as blocks:
        blocks.count()
        yield blocks


def total(blocks: RDD, summand: Callable[[Any], np.ndarray], cells: int) -> np.ndarray:
    """Apply ``summand`` to each block and sum the resulting arrays of ``cells`` elements."""
    depth = 1 if cells * blocks.getNumPartitions() <= _MAX_COLLECTED_CELLS else 3
    return blocks.map(summand).treeReduce(operator.add, depth)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in gathered(batches, BLOCK_ROWS):
        yield pa.record_batch({"block": [encode(rows)]})


def _assign_round_robin_keys(
    partition: int, rows: Iterator[tuple[bytes]]
) -> Iterator[tuple[int, bytes]]:
    return enumerate((bytes(block) for (block,) in rows), start=partition)
