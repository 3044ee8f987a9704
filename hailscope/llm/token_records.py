"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

Each record holds one document. All integers are little-endian::

    uint64  length of the payload in bytes
    uint32  masked CRC-32 of that length
    bytes   payload: the token ids, as uint16 or uint32 (given in the file name)
    uint32  masked CRC-32 of the payload

Masking rotates the checksum and adds a constant, which keeps it reliable for data that itself
contains checksums. Each task writes a uniquely named file under ``records``, and the Parquet table
``index`` is written last. The index references only files from successful task attempts, so failed
or retried tasks cannot corrupt or duplicate a record.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from hailscope.llm.batches import (
    slice_batches,
    slice_by_size,
    find_runs,
    broadcast_with_code,
    pickle_by_value,
)
from hailscope.llm.frames import checkpoint_frame, id_type, text_bytes
from hailscope.llm.tokenizing import TextEncoder
from hailscope.operators.joins import join_lookup
from hailscope.sources.files import Storage

MAX_VOCABULARY_BYTES = 256 * 2**20

# Larger slices have fewer distinct words to encode per byte.
_SLICE_BYTES = 3 * 2**20

_MASK_DELTA = 0xA282EAD8
_HEAD_BYTES, _TAIL_BYTES = 12, 4


def write_records(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and write records to the new directory ``path``.

    Returns the index: ``doc_id, start, n_tokens, file, offset, length``, where ``start`` is the
    token count of all preceding documents. There is one file per shuffle partition. Files and
    records are sorted by ``doc_id`` ascending, nulls last, with ties broken by text hash.
    Every row produces a record; for a null or empty text it contains only ``end_id``.
    """
    spark = docs.sparkSession
    storage = Storage(docs.sparkSession, path)
    if "index" in storage.names_in(path):
        raise FileExistsError(f"There are token records at {path} already")
    if Path(tokenizer_file).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to be sent to every executor")
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    write_partition = partial(
        _write_file,
        folder=storage.uri(f"{path}/records"),
        encoder=broadcast_with_code(spark, encoder),
        ending=np.array([end_id], encoder.dtype).tobytes(),
    )

    sort_keys = [asc_nulls_last("doc_id"), "digest"]
    texts = docs.select("doc_id", text_bytes().alias("content")).withColumns(
        {"digest": xxhash64("content"), "origin": spark_partition_id()}
    )
    sorted_texts = texts.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    entry_schema = (
        "n_tokens long, file string, offset long, length long, part int, before long"
    )
    entries = checkpoint_frame(
        sorted_texts.mapInArrow(
            pickle_by_value(write_partition), f"doc_id {id_type(docs)}, {entry_schema}"
        )
    )

    partition_totals = entries.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    prior_tokens = F.sum("n").over(Window.orderBy("part")) - col("n")
    base_offsets = checkpoint_frame(
        partition_totals.select("part", prior_tokens.alias("base"))
    )
    index = join_lookup(entries, base_offsets, ["part"]).withColumn(
        "start", expr("base + before")
    )
    index.select(
        "doc_id", "start", "n_tokens", "file", "offset", "length"
    ).write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of the token records at ``path``."""
    return spark.read.parquet(f"{path}/index")


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Return the index in a random order determined only by ``seed``. No token data is moved."""
    return index.orderBy(xxhash64(lit(seed), "start"), "start")


def read_records(index: DataFrame, path: str, as_bytes: bool = False) -> DataFrame:
    """Read ``doc_id, start, tokens`` for the given index rows, preserving their order.

    ``tokens`` is an array of ids, or packed little-endian uint32 bytes if ``as_bytes`` is set.
    A length or checksum mismatch in any record fails the job.
    """
    folder = Storage(index.sparkSession, path).uri(f"{path}/records")
    read_partition = pickle_by_value(
        partial(_read_entries, folder=folder, as_bytes=as_bytes)
    )
    tokens_type = "binary" if as_bytes else "array<int>"
    return index.mapInArrow(
        read_partition, f"doc_id {id_type(index)}, start long, tokens {tokens_type}"
    )


def frame_record(payload: bytes) -> bytes:
    """Serialize ``payload`` as a record with a length prefix and checksums."""
    length = struct.pack("<Q", len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def unframed(record: bytes) -> bytes:
    """Return a record's payload, or raise ``ValueError`` if the record is truncated or corrupt."""
    payload = record[_HEAD_BYTES:-_TAIL_BYTES]
    if frame_record(payload) != record:
        raise ValueError(
            "A token record is damaged: its length or a checksum does not match."
        )
    return payload


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return struct.pack(
        "<I", ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, encoder: Broadcast, ending: bytes
) -> Iterator[pa.RecordBatch]:
    batch_iter = slice_batches(batches, "content", _SLICE_BYTES)
    if (first_batch := next(batch_iter, None)) is None:
        return
    fs, root = _resolve_file_system(folder)
    fs.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    file_name = (
        f"part-{partition_id:06d}-{uuid.uuid4().hex[:12]}.uint{8 * len(ending)}.rec"
    )
    tokens_written = 0
    with fs.open_output_stream(f"{root}/{file_name}") as file:
        for batch in chain([first_batch], batch_iter):
            records = [
                frame_record(ids + ending)
                for ids in encoder.value.encode(batch["content"])
            ]
            lengths = np.array(list(map(len, records)), np.int64)
            token_counts = (lengths - _HEAD_BYTES - _TAIL_BYTES) // len(ending)
            entries = {
                "doc_id": batch["doc_id"],
                "n_tokens": token_counts,
                "file": pa.repeat(file_name, len(batch)),
                "offset": file.tell() + lengths.cumsum() - lengths,
                "length": lengths,
                "part": np.full(len(batch), partition_id, np.int32),
                "before": tokens_written + token_counts.cumsum() - token_counts,
            }
            file.write(b"".join(records))
            tokens_written += token_counts.sum()
            yield pa.record_batch(entries)


def _read_entries(
    batches: Iterable[pa.RecordBatch], folder: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    for batch in batches:
        for rows in slice_by_size(batch["length"].to_numpy()):
            entries = batch[rows]
            payloads = map(unframed, _fetch_records(fs, root, entries))
            ids = [
                np.frombuffer(payload, f"<u{len(payload) // count}").astype("<i4")
                for payload, count in zip(
                    payloads, entries["n_tokens"].to_pylist(), strict=True
                )
            ]
            if as_bytes:
                tokens = pa.array([sequence.tobytes() for sequence in ids], pa.binary())
            else:
                tokens = pa.array(ids, pa.list_(pa.int32()))
            yield entries.select(["doc_id", "start"]).append_column("tokens", tokens)


def _fetch_records(
    fs: FileSystem, root: str, entries: pa.RecordBatch
) -> Iterator[bytes]:
    """Yield the records for ``entries`` in order, coalescing contiguous records into one read."""
    files = entries["file"].dictionary_encode()
    offsets = entries["offset"].to_numpy()
    lengths = entries["length"].to_numpy()
    offset_deltas = offsets + lengths - lengths.cumsum()
    for run_start, count in zip(
        *find_runs(offset_deltas * len(entries) + files.indices.to_numpy()), strict=True
    ):
        sizes = lengths[run_start : run_start + count].tolist()
        with fs.open_input_file(f"{root}/{files[run_start].as_py()}") as file:
            reader = pa.BufferReader(file.read_at(sum(sizes), offsets[run_start]))
        yield from map(reader.read, sizes)
