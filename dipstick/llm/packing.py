"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes and packs its own partition in one streaming pass, so tokens are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipstick.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from dipstick.llm.corpus import Batches, ColumnBatches, map_batches, select_texts
from dipstick.llm.tokenizing import Encoder, encoder_for, read_definition

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, packed_ids binary, sequence_id long, offset long"


class BestFitPacker:
    """Best-fit bin packer that keeps at most ``max_open_bins`` bins open, closing the fullest to make room.

    Bit ``n`` of a bitmask is set when an open bin has exactly ``n`` free slots, so finding either the
    best-fitting bin or the fullest bin is a lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._vacancies = max_open_bins
        self._free_sizes = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)
        self.bins_used = 0

    def place(self, size: int) -> tuple[int, int]:
        """Permanently assign an item of size 1 to ``capacity`` to a bin. Return the bin ID and the item's offset."""
        if fit_mask := self._free_sizes >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = self.bins_used
            self.bins_used += 1
        if free_space > size:
            self._keep_open(bin_id, free_space - size)
        return bin_id, self._capacity - free_space

    def _keep_open(self, bin_id: int, free_space: int) -> None:
        if not self._vacancies:
            self._take(_lowest_set_bit(self._free_sizes))
        self._bins_by_free[free_space].append(bin_id)
        self._free_sizes |= 1 << free_space
        self._vacancies -= 1

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_sizes ^= 1 << free_space
        self._vacancies += 1
        return bins.pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    open_bins: int = 4096,
) -> DataFrame:
    """Split each document into pieces and assign each a ``sequence_id`` and a contiguous ``offset`` within it.

    ``end_id`` is appended to each document's token IDs, so null or empty text produces one token. Only
    documents longer than ``capacity`` are split, into full-length pieces and a remainder. The other output
    columns are ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length`` and
    ``packed_ids`` (little-endian uint32). Duplicate rows are all packed.

    Pieces are packed longest first from a buffer sized to half the total capacity of the open bins.
    Each partition is sorted by ID, so a retried task produces the same sequences.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive.")
    definition = read_definition(tokenizer_path)

    def pack_partition(batches: Batches) -> ColumnBatches:
        packer = BestFitPacker(capacity, open_bins)
        pieces = (
            _tokenize_and_split(batch, encoder_for(definition), end_id, capacity)
            for batch in slice_text_batches(batches)
        )
        for buffer in _buffer_pieces(pieces, capacity * open_bins // 2):
            lengths = np.concatenate([batch["length"].to_numpy() for batch in buffer])
            order = np.argsort(-lengths, kind="stable")
            assignments = np.empty((len(lengths), 2), np.int64)
            assignments[order] = [
                packer.place(length) for length in lengths[order].tolist()
            ]
            while buffer:
                batch = buffer.pop(0)
                yield *batch.columns, *assignments[: len(batch)].T
                assignments = assignments[len(batch) :]

    packed = map_batches(
        select_texts(docs).sortWithinPartitions("doc_id", "text"),
        pack_partition,
        _PIECE_SCHEMA,
    )
    return packed.withColumn(
        "sequence_id",
        F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("sequence_id"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``documents`` (sorted by offset) and ``packed_ids``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "packed_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("parts", lambda part: part.dropFields("packed_ids")).alias(
            "documents"
        ),
        F.aggregate(
            "parts.packed_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("packed_ids"),
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _tokenize_and_split(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int, capacity: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"], end_id)
    piece_counts = -(-np.diff(offsets) // capacity)
    rows = np.repeat(np.arange(len(batch)), piece_counts)
    piece_ids = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(capacity, np.diff(offsets)[rows] - piece_ids * capacity)
    columns = [
        batch["doc_id"].take(rows),
        piece_ids,
        piece_ids * capacity,
        lengths,
        binary_array(ids, lengths_to_offsets(lengths)),
    ]
    return pa.record_batch(
        columns, ["doc_id", "piece", "start", "length", "packed_ids"]
    )


def _buffer_pieces(
    pieces: Batches, token_threshold: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_tokens = [], 0
    for batch in pieces:
        buffer.append(batch)
        buffered_tokens += batch["length"].sum().as_py()
        if buffered_tokens >= token_threshold:
            yield buffer
            buffer, buffered_tokens = [], 0
    if buffer:
        yield buffer
