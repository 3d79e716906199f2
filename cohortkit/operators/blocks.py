"""Compact block encoding of numeric rows for iterative model training.

Columns are dictionary-encoded: a block stores each distinct value once, plus a one- or two-byte index per row.
The encoding is lossless and reduces measurements and category codes to about an eighth of their size as doubles.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

# Maps each column name to a function to apply to its values.
ColumnTransforms = Mapping[str, Callable[[np.ndarray], np.ndarray]]

# Blocks below this row count are mostly Arrow headers, so they are compressed. The first byte identifies the format.
_FEW_ROWS, _ARROW_START = 1024, 0xFF


def gathered(batches: Iterable[pa.RecordBatch], chunk_size: int) -> Iterator[pa.Table]:
    """Rebatch the input into tables of ``chunk_size`` rows. The last table may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        while buffered_rows >= chunk_size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, chunk_size)
            buffer = table.slice(chunk_size).to_batches()
            buffered_rows = buffered_rows - chunk_size
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def encode(table: pa.Table) -> bytes:
    """Serialize a table of non-null doubles to a block. High-cardinality columns are not dictionary-encoded."""
    columns = []
    for column in map(pa.ChunkedArray.combine_chunks, table.columns):
        encoded = column.dictionary_encode()
        if 2 * len(encoded.dictionary) <= len(column):
            indices = encoded.indices.to_numpy().astype(
                np.min_scalar_type(len(encoded.dictionary) - 1)
            )
            column = pa.DictionaryArray.from_arrays(indices, encoded.dictionary)
        columns.append(column)
    batch = pa.record_batch(columns, names=table.column_names)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    block = sink.getvalue().to_pybytes()
    return zlib.compress(block, 1) if batch.num_rows < _FEW_ROWS else block


def decode(
    block: bytes | pa.Buffer,
    readings: ColumnTransforms | None = None,
    dtype: type = np.float64,
) -> np.ndarray:
    """Deserialize a block to a matrix with one row per column, followed by a row of ones.

    If given, ``readings`` selects the columns and the transform to apply to each.
    """
    batch = pa.ipc.open_stream(
        block if block[0] == _ARROW_START else zlib.decompress(block)
    ).read_next_batch()
    readings = readings or dict.fromkeys(batch.column_names, np.asarray)
    matrix = np.empty((len(readings) + 1, batch.num_rows), dtype)
    matrix[-1] = 1
    for row, (name, transform) in zip(matrix, readings.items()):
        column = batch[name]
        if isinstance(column, pa.DictionaryArray):
            transform(column.dictionary.to_numpy()).astype(dtype).take(
                column.indices.to_numpy(), out=row, mode="clip"
            )
        else:
            row[:] = transform(column.to_numpy())
    return matrix
