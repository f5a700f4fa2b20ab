"""Remove byte ranges from documents. Shared by the passage deduplication operators."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipstick.llm.arrays import (
    flatten_binary_array,
    flatten_list_array,
    list_array,
    lengths_to_offsets,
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

# An array of (start, end) rows in ascending order. The end is exclusive.
Spans = np.ndarray

_SPAN_REMOVAL_SCHEMA = "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"


def find_gaps(spans: Spans, length: int) -> Spans:
    """Return the maximal ranges of ``0..length`` that no span covers. Spans may overlap but must not be nested."""
    gaps = np.concatenate([[0], spans.ravel(), [length]]).reshape(-1, 2)
    return gaps[gaps[:, 0] < gaps[:, 1]]


def remove_spans(
    docs: DataFrame, originals: DataFrame, select_spans: Callable[[Spans, int], Spans]
) -> DataFrame:
    """Remove the spans that ``select_spans`` derives from each document's original spans and length.

    ``originals`` holds the ``DOCUMENT_KEY`` with ``start`` and ``length``. Tracking original spans
    instead of duplicates avoids looking up every copy of a frequent passage.
    """
    packed_span = (
        F.shiftleft(F.col("start").cast("long"), 32) + F.col("start") + F.col("length")
    )
    doc_spans_df = store(
        originals.groupBy(*DOCUMENT_KEY).agg(
            F.sort_array(F.collect_list(packed_span)).alias("originals")
        )
    )

    def remove_from_batches(batches: Batches) -> ColumnBatches:
        for batch in slice_text_batches(batches):
            data, text_offsets = flatten_binary_array(batch["text"])
            packed_spans, span_offsets = flatten_list_array(batch["originals"])
            original_spans = np.column_stack(
                [packed_spans >> 32, packed_spans & 0xFFFFFFFF]
            )
            removed_spans, retained_texts = [], []
            for row in range(len(batch)):
                text = data[text_offsets[row] : text_offsets[row + 1]]
                retained_spans = find_gaps(
                    select_spans(
                        original_spans[span_offsets[row] : span_offsets[row + 1]],
                        len(text),
                    ),
                    len(text),
                )
                removed_spans.append(find_gaps(retained_spans, len(text)))
                retained_texts.append(
                    b"".join(text[start:end] for start, end in retained_spans.tolist())
                )
            span_structs = pa.StructArray.from_arrays(
                list(np.concatenate(removed_spans).T), ["start", "end"]
            )
            sizes = np.diff(text_offsets)
            span_lists = list_array(
                span_structs,
                lengths_to_offsets([len(spans) for spans in removed_spans]),
            )
            yield batch["doc_id"], sizes, sizes - [
                len(text) for text in retained_texts
            ], span_lists, retained_texts

    joined_df = select_keyed_texts(docs).join(doc_spans_df, DOCUMENT_KEY, "left")
    return map_batches(
        joined_df.select("doc_id", "text", "originals"),
        remove_from_batches,
        _SPAN_REMOVAL_SCHEMA,
    )
