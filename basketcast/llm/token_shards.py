"""Store a corpus as entropy-coded token ids, sharded for parallel reads and writes.

Folder layout:

    frequencies.bin    frequency table shared by all blocks, computed over the whole corpus
    shards/*.rans      blocks of whole documents; file names and blocks are ordered by ``doc_id``
    index.parquet      file, offset, length, first token position and token count of every block

The index is written last, so a folder without one is incomplete. Block layout (little-endian): a
CRC-32 of the remaining bytes; the magic ``TOK1``; the frequency table's CRC-32; the block's token
offset in the corpus (u64); the document count and the number of leading null document ids (u32
each); the document ids and lengths (i64 each); and the tokens, encoded with ``rans``.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.arrays import to_binary_array, lengths_to_offsets, split_batches
from basketcast.llm.blobs import AtomicFileWriter, require_empty_folder, open_file
from basketcast.llm.rans import (
    CorruptDataError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from basketcast.llm.runtime import Batches, map_arrow_batches, get_shuffle_partitions
from basketcast.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    flatten_token_ids,
    build_token_stream,
)
from basketcast.sources.filesystem import qualify_path, read_bytes, write_bytes
from basketcast.sources.workspace import scratch_scope

BLOCK_TOKENS = 2**21

_MAGIC = b"TOK1"
_CHECKSUM_STRUCT = struct.Struct("<I")
_HEADER_STRUCT = struct.Struct("<4sIQII")
_INDEX_SCHEMA = "file string, offset long, length long, start long, n_tokens long"


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode ``(doc_id, text)`` rows, each terminated by ``eos_id``, into a new or empty folder.

    A null or empty text produces only the EOS token. Null ids sort first, duplicate rows are
    preserved, and extra columns are ignored. Documents are never split, so a block can exceed
    ``block_tokens``. Empty input produces a valid folder with no documents. Rows with the same id
    are ordered by a hash of their text.
    """
    spark = documents.sparkSession
    uri = require_empty_folder(spark, folder)
    with scratch_scope():
        tokens_df = build_token_stream(
            documents, tokenizer_path, eos_id, order=["doc_id"]
        )
        table = FrequencyTable.from_counts(_count_ids(tokens_df))
        write_bytes(spark, f"{uri}/frequencies.bin", table.to_bytes())
        write_partition = partial(
            _write_shards, f"{uri}/shards", table.to_bytes(), block_tokens
        )
        map_arrow_batches(tokens_df, write_partition, _INDEX_SCHEMA).write.parquet(
            f"{uri}/index.parquet"
        )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents in ``folder`` as ``(doc_id, start, n_tokens, ids)`` rows.

    Corrupt data fails the read; it is never skipped.
    """

    def decode_documents(block: _Block) -> pa.RecordBatch:
        offsets = lengths_to_offsets(block.lengths)
        return pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "start": block.start + offsets[:-1],
                "n_tokens": block.lengths,
                "ids": to_binary_array(decode_block(block.coded, block.table), offsets),
            }
        )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _map_blocks(_read_index(spark, folder), folder, decode_documents, schema)


def read_token_range(
    spark: SparkSession, folder: str, range_start: int, range_end: int
) -> DataFrame:
    """Read the token ids at positions ``[range_start, range_end)`` as ``(start, ids)`` rows.

    Only blocks that overlap the range are read, and each is decoded from the nearest checkpoint.
    """

    def decode_range(block: _Block) -> pa.RecordBatch:
        start = max(range_start, block.start)
        ids = decode_block(
            block.coded, block.table, start - block.start, range_end - block.start
        )
        return pa.record_batch({"start": [start], "ids": [ids.tobytes()]})

    overlap_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(range_end))
    index_df = _read_index(spark, folder).where(
        F.greatest("start", F.lit(range_start)) < overlap_end
    )
    return _map_blocks(index_df, folder, decode_range, "start long, ids binary")


def _count_ids(tokens_df: DataFrame) -> np.ndarray:
    """Count token id frequencies, collecting at most one row per vocabulary entry to the driver."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(0, np.int64)
        for batch in split_batches(batches, "ids"):
            prev_counts = counts
            counts = np.bincount(flatten_token_ids(batch["ids"]), minlength=len(counts))
            counts[: len(prev_counts)] += prev_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = map_arrow_batches(
        tokens_df.select("ids"), count_partition, "id long, count long"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(totals["id"].to_numpy().max(initial=0) + 1, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _write_shards(
    uri: str, frequencies: bytes, block_tokens: int, batches: Batches
) -> Batches:
    """Write one shard per contiguous token range in this partition and yield its index entries."""
    table = FrequencyTable.from_bytes(frequencies)
    writer, filename, expected_start = None, "", None
    for batch in _group_into_blocks(batches, block_tokens):
        start, end = _token_span(batch)
        if start != expected_start:
            if writer:
                writer.publish(filename)
            writer = AtomicFileWriter(uri)
            filename = f"tokens-{start:020}.rans"
        content = _pack_block(batch, table)
        expected_start = end
        location = {
            "file": filename,
            "offset": writer.append(content),
            "length": len(content),
        }
        yield pa.RecordBatch.from_pylist(
            [{**location, "start": start, "n_tokens": end - start}]
        )
    if writer:
        writer.publish(filename)


def _group_into_blocks(batches: Batches, block_tokens: int) -> Batches:
    """Buffer consecutive documents, flushing at ``block_tokens`` tokens or a gap in the stream."""
    buffer: list[pa.RecordBatch] = []
    block_start = block_end = 0
    for batch in split_batches(
        batches, "ids", max(block_tokens // 4, 1) * TOKEN_ID_DTYPE.itemsize
    ):
        starts = batch["start"].to_numpy()
        lengths = batch["n_tokens"].to_numpy()
        gaps = np.flatnonzero(np.diff(starts) != lengths[:-1]) + 1
        for row_start, row_end in pairwise([0, *gaps.tolist(), len(batch)]):
            if buffer and (
                starts[row_start] != block_end
                or block_end - block_start >= block_tokens
            ):
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[row_start:row_end])
            block_start = _token_span(buffer[0])[0]
            block_end = _token_span(buffer[-1])[1]
    if buffer:
        yield pa.concat_batches(buffer)


def _token_span(batch: pa.RecordBatch) -> tuple[int, int]:
    return (
        batch["start"][0].as_py(),
        batch["start"][-1].as_py() + batch["n_tokens"][-1].as_py(),
    )


def _pack_block(batch: pa.RecordBatch, table: FrequencyTable) -> bytes:
    doc_ids = batch["doc_id"]
    start = _token_span(batch)[0]
    body = b"".join(
        [
            _HEADER_STRUCT.pack(
                _MAGIC, table.checksum, start, len(batch), doc_ids.null_count
            ),
            doc_ids.fill_null(0).to_numpy().astype("<i8"),
            batch["n_tokens"].to_numpy().astype("<i8"),
            encode_block(flatten_token_ids(batch["ids"]), table),
        ]
    )
    return _CHECKSUM_STRUCT.pack(zlib.crc32(body)) + body


@dataclass(frozen=True)
class _Block:
    table: FrequencyTable
    start: int
    doc_ids: pa.Array
    lengths: np.ndarray
    coded: bytes


def _unpack_block(content: bytes, table: FrequencyTable) -> _Block:
    body = content[_CHECKSUM_STRUCT.size :]
    if content[: _CHECKSUM_STRUCT.size] != _CHECKSUM_STRUCT.pack(zlib.crc32(body)):
        raise CorruptDataError("A block fails its checksum")
    magic, table_checksum, start, num_docs, num_null_ids = _HEADER_STRUCT.unpack_from(
        body
    )
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptDataError("A block has another format or frequency table")
    metadata = np.frombuffer(body, "<i8", 2 * num_docs, _HEADER_STRUCT.size)
    doc_ids = pa.array(metadata[:num_docs], mask=np.arange(num_docs) < num_null_ids)
    return _Block(
        table,
        start,
        doc_ids,
        metadata[num_docs:],
        body[_HEADER_STRUCT.size + metadata.nbytes :],
    )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index.parquet")


def _map_blocks(
    index_df: DataFrame,
    folder: str,
    func: Callable[[_Block], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    spark = index_df.sparkSession
    uri = qualify_path(spark, f"{folder}/shards")
    frequencies = read_bytes(spark, f"{folder}/frequencies.bin")

    def read_blocks(batches: Batches) -> Iterator[_Block]:
        table = FrequencyTable.from_bytes(frequencies)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(uri, entry["file"]) as shard:
                yield _unpack_block(
                    shard.read_at(entry["length"], entry["offset"]), table
                )

    # Each index row points to megabytes of data, so the index size must not determine parallelism.
    partitioned_df = index_df.repartitionByRange(get_shuffle_partitions(spark), "start")
    sorted_df = partitioned_df.sortWithinPartitions("start")
    return map_arrow_batches(
        sorted_df, lambda batches: map(func, read_blocks(batches)), schema
    )
