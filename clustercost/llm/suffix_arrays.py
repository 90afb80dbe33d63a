"""Suffix arrays over integer sequences, which must end with a unique smallest symbol."""

import numpy as np

from clustercost.llm.batches import run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling, re-sorting only the suffixes that are still tied after each pass.
    """
    size = len(symbols)
    suffix_array = np.argsort(symbols)
    rank = np.empty(size, np.int64)
    pending = np.arange(size)
    keys = symbols[suffix_array]
    prefix_length = 1
    while True:
        is_run_start = run_start_mask(keys)
        rank[suffix_array[pending]] = np.maximum.accumulate(
            np.where(is_run_start, pending, 0)
        )
        pending = pending[~(is_run_start & np.append(is_run_start[1:], True))]
        if not len(pending):
            return suffix_array
        tied = suffix_array[pending]
        keys = rank[tied] * size + rank[tied + prefix_length]
        order = np.argsort(keys)
        suffix_array[pending], keys, prefix_length = (
            tied[order],
            keys[order],
            2 * prefix_length,
        )


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    If the same symbol precedes both, the LCP is one less than that of the longer suffixes. Only
    the remaining (irreducible) pairs are compared, and their LCPs sum to O(n log n).
    """
    positions = np.arange(len(symbols))
    previous = np.empty_like(suffix_array)
    previous[suffix_array] = np.roll(suffix_array, 1)
    irreducible = np.flatnonzero(symbols[positions - 1] != symbols[previous - 1])
    match_ends = positions.copy()
    match_ends[irreducible] += _matching_lengths(
        symbols, irreducible, previous[irreducible]
    )
    return (np.maximum.accumulate(match_ends) - positions)[suffix_array]


def _matching_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = (symbols[left] == symbols[right]).astype(np.int64)
    pending, width = np.flatnonzero(lengths), 1
    while len(pending):
        offsets = lengths[pending, None] + np.arange(width)
        left_chunk, right_chunk = (
            symbols.take(starts[pending, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        matched = np.logical_and.accumulate(left_chunk == right_chunk, axis=1).sum(
            axis=1
        )
        lengths[pending] += matched
        pending = pending[matched == width]
        width = min(2 * width, len(symbols) // max(len(pending), 1))
    return lengths


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeated substrings not contained in a longer repeat.

    Suffixes that share a prefix form an interval of the suffix array. The depth of a suffix's
    deepest interval is the larger of its LCPs with its two neighbours, and is the length of the
    longest repeat starting there. That repeat is maximal unless the preceding one contains it.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    lengths = np.empty_like(lcp)
    lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(
        (lengths >= min_length) & (np.diff(lengths, prepend=0) >= 0)
    )
    return starts, lengths[starts]
