"""Read and write token ids as range-coded blocks that can be verified and decoded independently.

Documents never span blocks. The block layout is as follows, with all integers little-endian:

    header    b"DTK1", then vocabulary size, document count, token count and CRC-32 of the ids (32 bits each)
    index     document ids (64 bits each), then their null flags (8), then their token counts (32)
    body      the output of ``range_coder.compress``
    trailer   the CRC-32 of all preceding bytes

Blocks are stored as Parquet rows, one file per range of document ids. Spark's commit protocol
therefore makes writes atomic on any file system, and readers can split files at block boundaries.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.llm.arrays import binary_array, lengths_to_offsets, slice_text_batches
from dipstick.llm.corpus import Batches, ColumnBatches, map_batches, select_texts
from dipstick.llm.range_coder import compress, decompress
from dipstick.llm.tokenizing import ID_TYPE, Encoder, encoder_for, read_definition
from dipstick.operators.slicing import input_split_salt

_MAGIC = b"DTK1"
_HEADER = struct.Struct("<4s4I")
_TRAILER = struct.Struct("<I")
_BLOCK_SCHEMA = "start_in_shard long, n_tokens long, first_doc_id long, last_doc_id long, block binary"

# Blocks are large and already compressed, so Parquet is used only as a container.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#block": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class Block(NamedTuple):
    """Document ids, per-document token counts and the concatenated token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray

    def to_bytes(self, vocabulary_size: int) -> bytes:
        """Serialize the block to its on-disk format."""
        checksum = zlib.crc32(self.ids.astype(ID_TYPE, copy=False))
        content = b"".join(
            [
                _HEADER.pack(
                    _MAGIC, vocabulary_size, len(self.doc_ids), len(self.ids), checksum
                ),
                self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
                self.doc_ids.is_null().to_numpy(zero_copy_only=False),
                self.lengths.astype("<u4"),
                compress(self.ids, vocabulary_size),
            ]
        )
        return content + _TRAILER.pack(zlib.crc32(content))

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "Block":
        """Deserialize a block, raising ``CorruptBlockError`` if either checksum fails."""
        content = serialized[: -_TRAILER.size]
        trailer = serialized[-_TRAILER.size :]
        if not content.startswith(_MAGIC) or trailer != _TRAILER.pack(
            zlib.crc32(content)
        ):
            raise CorruptBlockError(
                "The bytes of a token block do not match its checksum."
            )
        _, vocabulary_size, num_docs, num_tokens, checksum = _HEADER.unpack_from(
            content
        )
        doc_ids = np.frombuffer(content, "<i8", num_docs, _HEADER.size)
        is_null = np.frombuffer(content, bool, num_docs, _HEADER.size + 8 * num_docs)
        lengths = np.frombuffer(content, "<u4", num_docs, _HEADER.size + 9 * num_docs)
        ids = decompress(
            content[_HEADER.size + 13 * num_docs :], num_tokens, vocabulary_size
        )
        if zlib.crc32(ids) != checksum:
            raise CorruptBlockError(
                "The decoded ids of a token block do not match their checksum."
            )
        return cls(
            pa.array(doc_ids.copy(), mask=is_null), lengths.astype(np.int64), ids
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize each row, append ``end_id`` and write to the new directory ``path`` in ascending ``doc_id`` order.

    A block is flushed after the document that brings it to at least ``block_tokens``. Null or empty texts
    produce only ``end_id``. Duplicate rows are preserved; rows with the same id are ordered by text hash.
    """
    definition = read_definition(tokenizer_path)

    def encode_blocks(batches: Batches) -> ColumnBatches:
        encoder, start = encoder_for(definition), 0
        for block in _tokenize_into_blocks(batches, encoder, end_id, block_tokens):
            serialized = block.to_bytes(max(encoder.vocabulary_size, end_id + 1))
            yield [start], [len(block.ids)], block.doc_ids[:1], block.doc_ids[-1:], [
                serialized
            ]
            start += len(block.ids)

    # The hash and salt let range partitioning split rows with the same id, even exact duplicates.
    sort_keys = [F.col("doc_id").asc_nulls_last(), "variant", "salt"]
    salted_docs = select_texts(docs).withColumns(
        {"variant": F.xxhash64("text"), "salt": input_split_salt()}
    )
    sorted_docs = (
        salted_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    blocks = map_batches(sorted_docs, encode_blocks, _BLOCK_SCHEMA)
    blocks.select(F.spark_partition_id().alias("shard"), "*").write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``packed_ids``.

    ``packed_ids`` are little-endian unsigned 32-bit integers. One token count per shard is collected to the
    driver to compute shard offsets. A corrupt block fails the job with ``CorruptBlockError``.
    """
    blocks = spark.read.schema(f"shard int, {_BLOCK_SCHEMA}").parquet(path)
    tokens_per_shard = dict(
        sorted(blocks.groupBy("shard").agg(F.sum("n_tokens")).collect())
    )
    shard_starts = dict(
        zip(tokens_per_shard, accumulate(tokens_per_shard.values(), initial=0))
    )

    def decode_blocks(batches: Batches) -> ColumnBatches:
        for batch in batches:
            for shard, start, serialized in zip(*batch.columns):
                block = Block.from_bytes(serialized.as_py())
                offsets = lengths_to_offsets(block.lengths)
                starts = shard_starts[shard.as_py()] + start.as_py() + offsets[:-1]
                yield block.doc_ids, starts, block.lengths, binary_array(
                    block.ids, offsets
                )

    schema = "doc_id long, start long, n_tokens long, packed_ids binary"
    return map_batches(
        blocks.select("shard", "start_in_shard", "block"), decode_blocks, schema
    )


def _tokenize_into_blocks(
    batches: Batches, encoder: Encoder, end_id: int, block_tokens: int
) -> Iterator[Block]:
    parts, remaining_capacity = [], block_tokens
    for batch in slice_text_batches(batches):
        ids, offsets = encoder.encode(batch["text"], end_id)
        start = 0
        while start < len(batch):
            stop = min(
                len(batch),
                max(
                    start + 1,
                    int(np.searchsorted(offsets, offsets[start] + remaining_capacity)),
                ),
            )
            bounds = offsets[start : stop + 1]
            parts.append(
                Block(
                    batch["doc_id"][start:stop],
                    np.diff(bounds),
                    ids[bounds[0] : bounds[-1]],
                )
            )
            start = stop
            remaining_capacity = remaining_capacity - (bounds[-1] - bounds[0])
            if remaining_capacity <= 0:
                yield _concat_blocks(parts)
                parts, remaining_capacity = [], block_tokens
    if parts:
        yield _concat_blocks(parts)


def _concat_blocks(parts: list[Block]) -> Block:
    doc_ids, lengths, ids = zip(*parts)
    return Block(
        pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)
    )
