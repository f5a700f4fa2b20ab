"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def split_ranges_by_size(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut the items between ``offsets`` into ranges of at most ``limit`` in size; a larger item stands alone."""
    first = 0
    while first < len(offsets) - 1:
        stop = max(
            first + 1,
            int(np.searchsorted(offsets, int(offsets[first]) + limit, "right")) - 1,
        )
        yield first, stop
        first = stop


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``limit`` bytes of ``text``, which bounds the arrays made from one."""
    for batch in batches:
        for first, stop in split_ranges_by_size(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()), limit
        ):
            yield batch.slice(first, stop - first)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each item starts when they are laid end to end, and last where they end."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All the ranges from ``start`` to ``start + length``, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without copying them, and the offsets of its items."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``; ``offsets`` count elements of ``data``, which may be of any type."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a list array and the offsets of its lists; a null list is empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, in about log2(width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def run_starts(values: np.ndarray) -> np.ndarray:
    """The indexes at which a value differs from the one before, the first included."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; for integers, sorting is faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split at ASCII white space: the distinct words, every word as an index into them, and the texts' offsets."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(pieces.flatten()).to_numpy() > 0
    words = pieces.flatten().filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(pieces).to_numpy())
    ]
    return words.dictionary, words.indices.to_numpy(), offsets
