"""Read and write token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

A folder contains ``*.arrows`` files and the Parquet table ``manifest``. Each row of a file is a sequence:

- ``input_ids``: a fixed-size list of uint16, or of uint32 if the vocabulary needs it.
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file.
- ``doc_ids`` and ``doc_lengths``: the documents that begin in this sequence.

Documents are packed contiguously. They can span sequences, but not files.
Only files listed in the manifest are read, so orphan files from failed or retried tasks are harmless.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64
from tokenizers import Tokenizer

from cohortkit.llm.columns import named, whole_text
from cohortkit.llm.vocabulary import WordCache, chunks, load_tokenizer, read_vocabulary
from cohortkit.llm.workers import SLICE_ROWS, WorkerSingleton, rows_of
from cohortkit.operators.ordering import running_totals
from cohortkit.runtime import qualify_path, staged

BATCH_SEQUENCES = 512
_WORD_BATCH_SIZE = 256


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    file_tokens: int = 2**24,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode each text, append ``end_id``, and write the ids to a new folder, sorted by the integer ``key``.

    Returns the manifest: ``file``, ``start`` (global token offset), ``n_tokens``, ``n_sequences``
    and ``n_documents``. A file rolls over after the document that brings it to ``file_tokens``, which
    bounds task memory. The texts are shuffled once and encoded once.

    Null or empty text encodes as just ``end_id``, and long text is never truncated. Duplicate rows are
    all written. Null keys sort first, and ties are broken by a hash of the text. Other columns are
    ignored. Empty input produces an empty manifest and no token files.
    """
    spark = docs.sparkSession
    uri = qualify_path(spark, folder)
    encoder = WorkerSingleton(
        spark, TokenEncoder, read_vocabulary(tokenizer_file), end_id
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for part, buffer in enumerate(
            _fill_file_buffers(batches, encoder.get(), file_tokens)
        ):
            file = f"part-{partition_id:06d}-{part:04d}-{uuid.uuid4().hex}.arrows"
            sequences = buffer.sequences(sequence_length)
            _write_arrow_stream(uri, file, sequences)
            counts = {
                "n_tokens": buffer.n_tokens,
                "n_sequences": len(sequences),
                "n_documents": len(buffer.keys),
            }
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "part": part, "file": file, **counts}]
            )

    # The input partition id is the last sort key, so that even identical rows spread across tasks.
    sort_keys = ["doc_id", "text_hash", "origin"]
    df = docs.select(
        named(key).cast("long").alias("doc_id"), whole_text(text).alias("text")
    )
    df = df.withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
    ordered = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    schema = "task long, part long, file string, n_tokens long, n_sequences long, n_documents long"
    files = staged(ordered.mapInArrow(write_partition, schema))
    with_totals = running_totals(
        files, [], ["task", "part"], ["n_tokens"], at_most=files.count()
    )
    manifest = with_totals.selectExpr(
        "file",
        "running_n_tokens - n_tokens AS start",
        "n_tokens",
        "n_sequences",
        "n_documents",
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is binary, encoded as little-endian uint32.
    """
    uri = qualify_path(spark, folder)
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def iter_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for file, start in rows_of(batches):
            for doc_id, ids in SequenceFile(f"{uri}/{file}").documents():
                yield doc_id, start, len(ids), ids.astype("<u4").tobytes()
                start += len(ids)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_documents(batches), SLICE_ROWS):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows), types)),
                ["doc_id", "start", "n_tokens", "ids"],
            )

    files = read_manifest(spark, folder).select("file", "start")
    partitioned_files = files.repartitionByRange(max(files.count(), 1), "start")
    return partitioned_files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class SequenceFile:
    """Random access to the sequences of one file, given its URI or absolute path.

    Local files are memory-mapped, and remote files are fetched once. Access to ids and masks is zero-copy.
    """

    def __init__(self, uri: str) -> None:
        fs, path = FileSystem.from_uri(uri)
        with (
            pa.memory_map(path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_file(path)
        ) as source:
            self._table = pa.ipc.open_stream(source).read_all()

    def __len__(self) -> int:
        return len(self._table)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as read-only views of the file."""
        return (
            self._table["input_ids"][index].values.to_numpy(),
            self._table["attention_mask"][index].values,
        )

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each document's key and token ids, in file order."""
        ids, keys, lengths = (
            pa.chunked_array([chunk.flatten() for chunk in self._table[name].chunks])
            for name in ("input_ids", "doc_ids", "doc_lengths")
        )
        offset = 0
        for key, length in zip(keys.to_pylist(), lengths.to_pylist()):
            yield key, ids.slice(offset, length).to_numpy()
            offset += length


class TokenEncoder:
    """Encodes texts as packed token ids, calling the tokenizer only for uncached words."""

    def __init__(self, definition: str, end_id: int) -> None:
        tokenizer = load_tokenizer(definition)
        self.id_type = np.dtype(
            np.uint16
            if max(end_id, *tokenizer.get_vocab().values()) < 2**16
            else np.uint32
        )
        self._end = self.id_type.type(end_id).tobytes()
        self._memo = WordCache(
            tokenizer, partial(_encode_words, tokenizer, self.id_type)
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        ids_by_word, text_offsets = self._memo.look_up(texts)
        ids = ids_by_word.values.to_numpy()
        return (
            ids[start:end].tobytes() + self._end
            for start, end in pairwise(ids_by_word.offsets.to_numpy()[text_offsets])
        )


def _encode_words(
    tokenizer: Tokenizer, id_type: np.dtype, words: list[str]
) -> pa.Array:
    # Avoid the tokenizer's batch API, which would start one thread per machine core in every task.
    ids, lengths = [np.empty(0, id_type)], [[0]]
    for batch in batched(words, _WORD_BATCH_SIZE):
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoded.ids, id_type))
        lengths.append(
            np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
        )
    return pa.LargeListArray.from_arrays(
        np.concatenate(lengths).cumsum(), np.concatenate(ids)
    )


@dataclass
class _TokenFileBuffer:
    id_type: np.dtype
    packed: bytearray = field(default_factory=bytearray)
    keys: list[int | None] = field(default_factory=list)
    starts: list[int] = field(default_factory=list)

    @property
    def n_tokens(self) -> int:
        return len(self.packed) // self.id_type.itemsize

    def add(self, key: int | None, packed: bytes) -> None:
        self.keys.append(key)
        self.starts.append(self.n_tokens)
        self.packed += packed

    def sequences(self, length: int) -> pa.Table:
        padding = (0, -self.n_tokens % length)
        ids = np.pad(np.frombuffer(self.packed, self.id_type), padding)
        mask = np.pad(np.ones(self.n_tokens, bool), padding)
        offsets = pa.array(
            np.searchsorted(self.starts, np.arange(0, len(ids) + 1, length)), pa.int32()
        )
        return pa.table(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    pa.array(mask), length
                ),
                "doc_ids": pa.ListArray.from_arrays(
                    offsets, pa.array(self.keys, pa.int64())
                ),
                "doc_lengths": pa.ListArray.from_arrays(
                    offsets, pa.array(np.diff(self.starts, append=self.n_tokens))
                ),
            }
        )


def _fill_file_buffers(
    batches: Iterable[pa.RecordBatch], encoder: TokenEncoder, file_tokens: int
) -> Iterator[_TokenFileBuffer]:
    buffer = _TokenFileBuffer(encoder.id_type)
    for keys, texts in (batch.columns for batch in batches):
        for key, packed in zip(
            keys.to_pylist(), chain.from_iterable(map(encoder.encode, chunks(texts)))
        ):
            buffer.add(key, packed)
            if buffer.n_tokens >= file_tokens:
                yield buffer
                buffer = _TokenFileBuffer(encoder.id_type)
    if buffer.keys:
        yield buffer


def _write_arrow_stream(folder_uri: str, file: str, sequences: pa.Table) -> None:
    fs, folder = FileSystem.from_uri(folder_uri)
    fs.create_dir(folder)
    with fs.open_output_stream(f"{folder}/{file}") as sink, pa.ipc.new_stream(
        sink, sequences.schema
    ) as writer:
        writer.write_table(sequences, max_chunksize=BATCH_SEQUENCES)
