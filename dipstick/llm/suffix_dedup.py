"""Exact substring deduplication using bucketed suffix arrays and longest previous factors (LPF).

A *window* is the first ``min_bytes`` of a suffix. Suffixes are hash-partitioned so that equal windows
land in the same bucket, and a suffix array is built per bucket:

1. A window's *core* is the substring starting at its minimizer, the lowest hash among its first ``width``
   positions. It depends only on the window's bytes, and its 128-bit digest is the bucket key.
2. Consecutive windows that share a core are grouped into a *piece*, about one per 128 bytes.
   Identical pieces are deduplicated before the shuffle, keeping the first occurrence, which is
   the previous factor of the others.
3. For buckets with several distinct pieces, the bytes left and right of the core are fetched and the
   suffixes sorted, treating the core as one symbol. A window is a later duplicate if its longest previous
   factor covers it, and the first of several occurrences if only its longest next factor does.
4. Skewed buckets, such as those at the boundary of a frequent passage, are split by extending the
   cores. In the worst case a core grows to a whole window, and its bucket deduplicates to one piece.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dipstick.llm.arrays import (
    split_ranges_by_size,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    sliding_minimum,
    slice_text_batches,
)
from dipstick.llm.corpus import (
    DOCUMENT_KEY,
    Batches,
    ColumnBatches,
    select_keyed_texts,
    map_batches,
    store,
)
from dipstick.llm.spans import Spans, remove_spans, find_gaps
from dipstick.llm.suffix_arrays import (
    MAX_SYMBOLS,
    longest_previous_factors,
    suffix_array,
)
from dipstick.operators.joins import lookup

_MAX_SORT_WIDTH = 256
_SPLIT_FACTOR = 16
_WINDOWS_PER_SCAN = 1 << 16
_SYMBOLS_PER_SORT = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A run is ``length`` consecutive windows, beginning at byte offset ``start`` of a document.
_RUN_COLUMNS = [*DOCUMENT_KEY, "start", "length"]
_RUN_SCHEMA = "place long, variant long, start int, length int"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    bucket_pieces: int = 512,
) -> DataFrame:
    """Remove every byte covered by a repeated substring of ``min_bytes`` UTF-8 bytes.

    For each row, returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` spans and the
    ``kept`` bytes, which may contain partial characters. Substrings are matched against the original input,
    may overlap and never cross documents. With ``keep_first``, only substrings with an earlier occurrence
    (ordered by id and position) are removed; otherwise all occurrences are.

    Rows with the same id and text are treated as one document and get the same result. Null, empty
    and short texts have nothing removed. ``bucket_pieces`` affects only the query plan.
    """
    if min_bytes < 1 or not 1 <= bucket_pieces <= MAX_SYMBOLS // (2 * _MAX_SORT_WIDTH):
        raise ValueError(
            f"min_bytes must be positive and bucket_pieces from 1 to {MAX_SYMBOLS // (2 * _MAX_SORT_WIDTH)}."
        )
    width = min(_MAX_SORT_WIDTH, 1 << (max(1, 2 * min_bytes // 3).bit_length() - 1))
    corpus = select_keyed_texts(docs).drop("doc_id")
    split_pieces = partial(_split_into_pieces, min_bytes=min_bytes, width=width)
    raw_pieces = map_batches(
        corpus, split_pieces, f"bucket binary, content binary, {_RUN_SCHEMA}, lead int"
    )

    pieces = _deduplicate_pieces(
        raw_pieces.withColumn("copies", F.lit(1)), ["content"], ["lead"]
    ).drop("content")
    pieces = _with_bucket_size(store(pieces))
    retained_runs = [_singleton_bucket_runs(pieces, keep_first)]
    pieces = store(
        _with_context_bytes(pieces.where(F.col("rivals") > 1), corpus, min_bytes, width)
    )
    while True:
        retained_runs.append(
            _sort_buckets(
                pieces.where(F.col("rivals").between(2, bucket_pieces)),
                width,
                keep_first,
            )
        )
        skewed_pieces = pieces.where(F.col("rivals") > bucket_pieces)
        if skewed_pieces.isEmpty():
            break
        next_width = max(1, width // _SPLIT_FACTOR)
        pieces = _with_bucket_size(
            store(
                _deduplicate_pieces(
                    _extend_cores(skewed_pieces, width, next_width),
                    ["left", "right"],
                    [],
                )
            )
        )
        retained_runs.append(_singleton_bucket_runs(pieces, keep_first))
        width = next_width

    def find_duplicate_spans(retained_windows: Spans, length: int) -> Spans:
        return find_gaps(retained_windows, length - min_bytes + 1) + [0, min_bytes - 1]

    return remove_spans(
        docs, reduce(DataFrame.unionByName, retained_runs), find_duplicate_spans
    )


def _split_into_pieces(batches: Batches, min_bytes: int, width: int) -> ColumnBatches:
    """Yield pieces with their core and content digests. ``lead`` is the core's offset within the piece."""
    core_bytes = min_bytes - width + 1
    for batch in slice_text_batches(batches):
        pieces = [
            (
                xxh3_128_digest(text[core_start : core_start + core_bytes]),
                xxh3_128_digest(text[start : stop + min_bytes - 1]),
                row,
                start,
                stop - start,
                core_start - start,
            )
            for row, text in enumerate(
                batch["text"].cast(pa.large_binary()).to_pylist()
            )
            for start, stop, core_start in _windows_by_core(text, min_bytes, width)
        ]
        if pieces:
            buckets, content_digests, rows, *position_columns = map(list, zip(*pieces))
            yield buckets, content_digests, batch["place"].take(rows), batch[
                "variant"
            ].take(rows), *position_columns


def _windows_by_core(
    text: bytes, min_bytes: int, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, stop, core_start)`` for each range of window starts that share a core."""
    num_windows = len(text) - min_bytes + 1
    # Read eight bytes at every position. For shorter cores, the multiplier shifts out the extra bytes.
    ngrams = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))
    multiplier = _HASH_MULTIPLIER << np.uint64(8 * max(0, 8 - (min_bytes - width + 1)))
    position_mask = np.uint64(0xFFFFFFFF)
    for chunk_start in range(0, num_windows, _WINDOWS_PER_SCAN):
        chunk_stop = min(num_windows, chunk_start + _WINDOWS_PER_SCAN)
        sort_keys = ngrams[chunk_start : chunk_stop + width - 1] * multiplier
        sort_keys &= ~position_mask
        sort_keys |= np.arange(chunk_start, chunk_stop + width - 1, dtype=np.uint64)
        minimizers = sliding_minimum(sort_keys, width)
        boundaries = run_starts(minimizers)
        starts = (chunk_start + boundaries).tolist()
        yield from zip(
            starts,
            [*starts[1:], chunk_stop],
            (minimizers[boundaries] & position_mask).tolist(),
        )


def _deduplicate_pieces(
    pieces: DataFrame, content_columns: list[str], extra_columns: list[str]
) -> DataFrame:
    """Keep the first occurrence of each distinct piece, with its occurrence count in ``copies``."""
    first_occurrence = F.min(F.struct(*_RUN_COLUMNS, *extra_columns)).alias("first")
    deduplicated = pieces.groupBy("bucket", *content_columns).agg(
        first_occurrence, F.sum("copies").alias("copies")
    )
    return deduplicated.select("bucket", *content_columns, "first.*", "copies")


def _with_bucket_size(pieces: DataFrame) -> DataFrame:
    """Add each bucket's distinct piece count as ``rivals``, and null the unneeded keys of singleton buckets."""
    shared_buckets = (
        pieces.groupBy("bucket")
        .agg(F.count("*").alias("rivals"))
        .where(F.col("rivals") > 1)
    )
    bucket = F.when(F.col("rivals").isNotNull(), F.col("bucket"))
    with_counts = lookup(pieces, shared_buckets, ["bucket"], "left")
    return store(
        with_counts.withColumns(
            {"bucket": bucket, "rivals": F.coalesce("rivals", F.lit(1))}
        )
    )


def _singleton_bucket_runs(pieces: DataFrame, keep_first: bool) -> DataFrame:
    """Return the runs to keep from single-piece buckets. A piece's windows are distinct, so no sort is needed."""
    return pieces.where(
        (F.col("rivals") == 1) & (F.lit(keep_first) | (F.col("copies") == 1))
    ).select(*_RUN_COLUMNS)


def _slice_bytes(column_name: str, start: Column, end: Column) -> Column:
    return F.col(column_name).substr(start + 1, end - start)


def _with_context_bytes(
    pieces: DataFrame, corpus: DataFrame, min_bytes: int, width: int
) -> DataFrame:
    """Join to the corpus to add the bytes ``left`` and ``right`` of each piece's core."""
    fields = ["bucket", "rivals", "copies", "start", "length"]
    pieces_by_doc = pieces.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct(*fields, "lead")).alias("pieces")
    )

    def add_context(piece: Column) -> Column:
        core_start = piece["start"] + piece["lead"]
        end = piece["start"] + piece["length"] + min_bytes - 1
        left = _slice_bytes("data", piece["start"], core_start)
        right = _slice_bytes("data", core_start + min_bytes - width + 1, end)
        return F.struct(
            *(piece[name].alias(name) for name in fields),
            left.alias("left"),
            right.alias("right"),
        )

    unique_docs = corpus.select(
        *DOCUMENT_KEY, F.col("text").cast("binary").alias("data")
    ).dropDuplicates(DOCUMENT_KEY)
    return unique_docs.join(pieces_by_doc, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, F.inline(F.transform("pieces", add_context))
    )


def _extend_cores(pieces: DataFrame, width: int, next_width: int) -> DataFrame:
    """Split pieces by the core's offset within each window, in bands of size ``next_width``.

    Each core is extended with the surrounding bytes common to all windows in its band.
    """
    max_lead = F.length("left")
    min_lead = max_lead - F.col("length") + 1
    band = F.col("band")
    high = F.least(max_lead, band + next_width - 1)
    low = F.greatest(min_lead, band)
    right_extension = width - next_width - band
    core_parts = [
        _slice_bytes("left", max_lead - band, max_lead),
        F.col("bucket"),
        _slice_bytes("right", F.lit(0), right_extension),
    ]
    bands = F.sequence(min_lead - min_lead % next_width, max_lead, F.lit(next_width))
    return pieces.withColumn("band", F.explode(bands)).select(
        F.unhex(F.sha2(F.concat(band.cast("string").cast("binary"), *core_parts), 256))
        .substr(1, 16)
        .alias("bucket"),
        _slice_bytes("left", max_lead - high, max_lead - band).alias("left"),
        _slice_bytes("right", right_extension, width - 1 - low).alias("right"),
        *DOCUMENT_KEY,
        (F.col("start") + max_lead - high).alias("start"),
        (high - low + 1).alias("length"),
        "copies",
    )


def _sort_buckets(pieces: DataFrame, width: int, keep_first: bool) -> DataFrame:
    """Suffix-sort buckets of bounded size and return the runs of windows to keep."""

    def find_runs(batches: Batches) -> ColumnBatches:
        for batch in _rebatch_by_bucket(batches, _SYMBOLS_PER_SORT // (2 * width)):
            yield _find_original_runs(batch, width, keep_first)

    sorted_pieces = (
        pieces.drop("rivals")
        .repartition("bucket")
        .sortWithinPartitions("bucket", *_RUN_COLUMNS)
    )
    return map_batches(sorted_pieces, find_runs, _RUN_SCHEMA)


def _bucket_indices(pieces: pa.RecordBatch) -> np.ndarray:
    return pc.dictionary_encode(pieces["bucket"]).indices.to_numpy()


def _rebatch_by_bucket(batches: Batches, target_rows: int) -> Batches:
    """Regroup sorted pieces into batches of about ``target_rows`` rows without splitting a bucket."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts = run_starts(_bucket_indices(batch))
        for first, stop in split_ranges_by_size(starts, target_rows):
            yield batch.slice(starts[first], starts[stop] - starts[first])
        pending = [batch.slice(starts[-1])]
    yield from pending


def _find_original_runs(pieces: pa.RecordBatch, width: int, keep_first: bool) -> tuple:
    """Find the runs to keep from the LPF array of the concatenated pieces, where a window is ``width`` symbols."""
    (left, left_offsets), (right, right_offsets) = flatten_binary_array(
        pieces["left"]
    ), flatten_binary_array(pieces["right"])
    offsets = lengths_to_offsets(np.diff(left_offsets) + 1 + np.diff(right_offsets))
    core_positions = offsets[:-1] + np.diff(left_offsets)
    symbols = np.empty(offsets[-1], np.int32)
    symbols[concat_ranges(offsets[:-1], np.diff(left_offsets))] = left
    symbols[core_positions] = 256 + _bucket_indices(pieces)
    symbols[concat_ranges(core_positions + 1, np.diff(right_offsets))] = right

    window_counts = pieces["length"].to_numpy()
    keep_mask = np.zeros(len(symbols), bool)
    keep_mask[concat_ranges(offsets[:-1], window_counts)] = True
    suffixes, lcp = suffix_array(symbols, keep_mask, width)
    keep_mask[suffixes] = longest_previous_factors(suffixes, lcp, width) < width
    if not keep_first:
        keep_mask[suffixes] &= longest_previous_factors(-suffixes, lcp, width) < width
        keep_mask[
            concat_ranges(
                offsets[:-1], window_counts * (pieces["copies"].to_numpy() > 1)
            )
        ] = False

    starts, ends = (
        np.flatnonzero(np.diff(keep_mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    starts_in_doc = pieces["start"].to_numpy()[rows] + starts - offsets[rows]
    return (
        pieces["place"].take(rows),
        pieces["variant"].take(rows),
        starts_in_doc,
        ends - starts,
    )
