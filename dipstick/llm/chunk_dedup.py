"""Substring deduplication using content-defined chunking.

Text is split at local minima of its gear rolling hash, so each boundary depends on only a few dozen
bytes. An insertion affects only nearby boundaries, and a passage is chunked the same way regardless
of its position. Chunks are then compared by digest across the whole corpus.
"""

from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh32_intdigest

from dipstick.llm.arrays import (
    flatten_binary_array,
    concat_ranges,
    sliding_minimum,
    slice_text_batches,
)
from dipstick.llm.corpus import (
    DOCUMENT_KEY,
    Batches,
    ColumnBatches,
    select_keyed_texts,
    map_batches,
)
from dipstick.llm.spans import Spans, remove_spans, find_gaps

# One pseudorandom 32-bit integer per byte value. Shifting two bits per byte gives a 16-byte hash window.
GEAR = np.array([xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32)
GEAR_SHIFT = 2

_NO_CUT = np.uint32(0xFFFFFFFF)
_CHUNK_SCHEMA = "digest binary, place long, variant long, start int, length int"


def remove_repeated_chunks(
    docs: DataFrame, mean_bytes: int = 48, min_span_bytes: int = 100
) -> DataFrame:
    """Remove spans of at least ``min_span_bytes`` bytes whose chunks all occur earlier in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the ``removed`` byte spans and the remaining ``text``
    for each row. Occurrences are ordered by document ID, then by offset, and the first occurrence of a
    chunk is always kept. The defaults detect passages of about 50 words or more and ignore common
    phrases. Rows with the same ID and text are treated as one document and get the same result.
    Null or empty text has no chunks and is returned as empty.
    """
    if mean_bytes < 4:
        raise ValueError("mean_bytes must be at least 4.")
    chunks = map_batches(
        select_keyed_texts(docs).drop("doc_id"),
        partial(_split_into_chunks, mean_bytes=mean_bytes),
        _CHUNK_SCHEMA,
    )
    first_occurrences = chunks.groupBy("digest").agg(
        F.min(F.struct(*DOCUMENT_KEY, "start", "length")).alias("first")
    )

    def find_duplicate_spans(original_spans: Spans, length: int) -> Spans:
        duplicate_spans = find_gaps(original_spans, length)
        return duplicate_spans[
            duplicate_spans[:, 1] - duplicate_spans[:, 0] >= min_span_bytes
        ]

    deduplicated = remove_spans(
        docs, first_occurrences.select("first.*"), find_duplicate_spans
    )
    return deduplicated.withColumn("text", F.col("kept").cast("string")).drop("kept")


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << GEAR_SHIFT) + GEAR[byte]`` at each byte, doubling the window on each pass."""
    hashes = GEAR.take(data)
    window = 1
    while window * GEAR_SHIFT < 32:
        hashes[window:] += hashes[:-window] << np.uint32(window * GEAR_SHIFT)
        window *= 2
    return hashes


def chunk_offsets(data: np.ndarray, mean_bytes: int) -> np.ndarray:
    """Return the chunk offsets for one UTF-8 text. Boundaries never split a character.

    A region with no local hash minimum, such as a repeated letter, is split every ``4 * mean_bytes`` bytes.
    """
    radius = mean_bytes // 2
    max_bytes = 4 * mean_bytes
    is_continuation_byte = (data & 0xC0) == 0x80
    splits = np.zeros(0, np.int64)
    if len(data) > 2 * radius:
        hashes = gear_hashes(data)
        hashes[is_continuation_byte] = _NO_CUT
        mins = sliding_minimum(hashes, radius)
        splits = radius + np.flatnonzero(
            hashes[radius:-radius] < np.minimum(mins[: -radius - 1], mins[radius + 1 :])
        )
    offsets = np.concatenate([[0], splits, [len(data)]])
    n_subchunks = -(-np.diff(offsets) // max_bytes)
    if (n_subchunks == 1).all():
        return offsets
    starts = np.repeat(offsets[:-1], n_subchunks) + max_bytes * concat_ranges(
        np.zeros_like(n_subchunks), n_subchunks
    )
    while (misaligned := is_continuation_byte[starts]).any():
        starts -= misaligned
    return np.append(starts, len(data))


def _split_into_chunks(batches: Batches, mean_bytes: int) -> ColumnBatches:
    for batch in slice_text_batches(batches):
        data, offsets = flatten_binary_array(batch["text"])
        starts_per_text = [
            chunk_offsets(data[start:end], mean_bytes)[:-1]
            for start, end in pairwise(offsets.tolist())
        ]
        row_indices = np.repeat(
            np.arange(len(batch)), [len(starts) for starts in starts_per_text]
        )
        starts = np.concatenate(starts_per_text)
        bounds = np.append(offsets[row_indices] + starts, len(data))
        content = data.tobytes()
        digests = [
            xxh3_128_digest(content[start:end])
            for start, end in pairwise(bounds.tolist())
        ]
        yield digests, batch["place"].take(row_indices), batch["variant"].take(
            row_indices
        ), starts, np.diff(bounds)
