"""Suffix arrays and longest-previous-factor arrays over a single task's partition of the corpus."""

import numpy as np

_BITS_PER_SYMBOL = 21

# Two ranks and a position are packed into one 64-bit sort key.
MAX_SYMBOLS = (1 << _BITS_PER_SYMBOL) - 1


def suffix_array(
    symbols: np.ndarray, mask: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes that start where ``mask`` is true by their first ``depth`` symbols.

    Returns their positions in that order and each suffix's longest common prefix (LCP) length with its
    predecessor, capped at ``depth``. ``depth`` must be a power of two, and no selected suffix may be shorter.
    """
    size = len(symbols)
    if max(size, symbols.max(initial=0) + 1) > MAX_SYMBOLS:
        raise ValueError(f"A suffix array takes at most {MAX_SYMBOLS} symbols.")
    suffixes = positions = np.arange(size)
    rank_levels = [
        np.concatenate([symbols + 1, np.zeros(depth, symbols.dtype)]).astype(np.int32)
    ]
    while (prefix_len := 1 << (len(rank_levels) - 1)) < depth:
        ranks = rank_levels[-1].astype(np.int64)
        keys = (
            (ranks[:size] << 2 * _BITS_PER_SYMBOL)
            | (ranks[prefix_len : size + prefix_len] << _BITS_PER_SYMBOL)
            | positions
        )
        keys.sort()
        suffixes = keys & MAX_SYMBOLS
        prefixes = keys >> _BITS_PER_SYMBOL
        next_ranks = np.zeros(size + depth, np.int32)
        next_ranks[suffixes] = np.cumsum(
            np.diff(prefixes, prepend=-1) != 0, dtype=np.int32
        )
        rank_levels.append(next_ranks)
    suffixes = suffixes[mask[suffixes]]
    return suffixes, _compute_lcp_array(suffixes, rank_levels)


def longest_previous_factors(
    suffixes: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return, for each suffix array entry, the length of the longest prefix that also starts at a smaller position.

    The best earlier match is the previous or the next entry with a smaller position. Lengths below
    ``min_length`` are returned as 0. Negate the positions to find matches at greater positions instead.
    """
    lcp_previous = _lcp_with_previous_smaller(suffixes, lcp, min_length)
    lcp_next = _lcp_with_previous_smaller(
        suffixes[::-1], np.roll(lcp, -1)[::-1], min_length
    )[::-1]
    return np.maximum(lcp_previous, lcp_next)


def _compute_lcp_array(
    suffixes: np.ndarray, rank_levels: list[np.ndarray]
) -> np.ndarray:
    """Compute the LCP of adjacent suffixes by binary lifting; level ``k`` ranks blocks of ``2**k`` symbols."""
    left, right = suffixes[:-1], suffixes[1:]
    lcp = np.zeros(len(suffixes), np.int64)
    pair_lcp = lcp[1:]
    for level in reversed(range(len(rank_levels) - 1)):
        pair_lcp += (
            rank_levels[level][left + pair_lcp] == rank_levels[level][right + pair_lcp]
        ) * (1 << level)
    pair_lcp += rank_levels[-1][left] == rank_levels[-1][right]
    return lcp


def _lcp_with_previous_smaller(
    suffixes: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each entry's LCP with its previous smaller value, using pointer jumping with a running minimum."""
    previous = np.arange(len(suffixes)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active := active[suffixes[previous[active]] > suffixes[active]]):
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
        active = active[min_lcp[active] >= min_length]
    return min_lcp * (min_lcp >= min_length)
