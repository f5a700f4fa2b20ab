"""Shingle sets and their overlaps, inside one task."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from dipstick.llm.arrays import (
    distinct,
    flatten_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_PER_PRODUCT = 8192


class TokenSets(NamedTuple):
    """Sets with their full ``sizes`` and, end to end between ``offsets``, those tokens that others may share."""

    sizes: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sets: pa.StructArray) -> "TokenSets":
        """From structs with ``size`` and ``tokens``."""
        return cls(
            sets.field("size").to_numpy(), *flatten_list_array(sets.field("tokens"))
        )

    def cells(self, union: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token that is in the sorted ``union``: the number of its set and its place in the union."""
        places = np.searchsorted(union, self.tokens).clip(max=len(union) - 1)
        found = union[places] == self.tokens
        return (
            np.repeat(np.arange(len(self.sizes)), np.diff(self.offsets))[found],
            places[found],
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes. Fewer words than a shingle are one shingle."""
    vocabulary, words, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.cast(pa.large_binary()).to_pylist()),
        np.uint64,
    )
    counts = np.diff(offsets)
    starts = lengths_to_offsets(counts + shingle_words - 1)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = word_hashes[words]
    hashes = np.zeros(starts[-1], np.uint64)
    for place in range(shingle_words):
        hashes += padded[place : place + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    ends = starts[:-1] + np.maximum(counts - shingle_words + 1, counts > 0)
    return [
        distinct(hashes[start:end].view(np.int64))
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def find_matches_in_group(
    queries: TokenSets, members: TokenSets, union: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """The (query, member) pairs with a Jaccard similarity of ``percent`` or more.

    A query's overlap with the members' token ``union`` bounds its overlap with each of them. Only
    queries that pass this bound are compared, as a product of 0/1 matrices.
    """
    rows, columns = queries.cells(union)
    qualifies = (
        100 * np.bincount(rows, minlength=len(queries.sizes)) >= percent * queries.sizes
    )
    qualified = np.flatnonzero(qualifies)
    if not len(qualified):
        return qualified, qualified
    query_cells = (np.cumsum(qualifies) - 1)[rows[qualifies[rows]]], columns[
        qualifies[rows]
    ]
    member_cells = (rows, columns) if members is queries else members.cells(union)
    overlaps = np.zeros((len(qualified), len(members.sizes)), np.int64)
    for span in pairwise([*range(0, len(union), _COLUMNS_PER_PRODUCT), len(union)]):
        product = (
            _build_incidence_matrix(len(qualified), *query_cells, *span)
            @ _build_incidence_matrix(len(members.sizes), *member_cells, *span).T
        )
        overlaps += product.astype(np.int64)
    unions = queries.sizes[qualified, None] + members.sizes - overlaps
    found, partners = np.nonzero(100 * overlaps >= percent * unions)
    return qualified[found], partners


def _build_incidence_matrix(
    height: int, rows: np.ndarray, columns: np.ndarray, first: int, stop: int
) -> np.ndarray:
    matrix = np.zeros((height, stop - first), np.float32)
    inside = (first <= columns) & (columns < stop)
    matrix[rows[inside], columns[inside] - first] = 1
    return matrix
