"""Find maximal repeats in a sequence of non-negative integers using suffix and LCP arrays."""

from __future__ import annotations

import numpy as np


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeated substrings not contained in a longer repeat.

    Suffixes that share a repeat form an LCP interval of the suffix array. The depth of the deepest
    interval containing a suffix is the larger of its two adjacent LCP values. That repeat is
    right-maximal, and is also left-maximal unless the suffix starting one position earlier has a
    deeper interval.
    """
    order = suffix_array(symbols)
    lcp = lcp_array(symbols, order)
    depth = np.empty_like(lcp)
    depth[order] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero((depth > 0) & (np.diff(depth, prepend=0) >= 0))
    return starts, depth[starts]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling and re-sorts only the suffixes that are still tied (Larsson and Sadakane,
    2007), so typical text needs only a few progressively smaller passes.
    """
    n = len(symbols)
    order = np.arange(n)
    rank = np.full(n + 1, -1)
    tied_indices = np.arange(n)
    keys = symbols
    step = 1
    while tied_indices.size:
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = order[tied_indices][key_order]
        order[tied_indices] = suffixes
        is_group_start = np.diff(keys, prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(
            np.where(is_group_start, tied_indices, 0)
        )
        still_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied_indices = tied_indices[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + step, n)] + 1
        step *= 2
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length of each sorted suffix and its predecessor.

    The first entry is 0. If two adjacent suffixes are preceded by the same symbol, their match ends
    at the same position as the match starting one symbol earlier, so only the remaining
    (irreducible) pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    n = len(symbols)
    padded = np.append(symbols, -1)
    positions = np.arange(n)
    predecessor = np.full(n, n)
    predecessor[order[1:]] = order[:-1]
    irreducible = np.flatnonzero(
        (padded[positions - 1] != padded[predecessor - 1]) | (predecessor == n)
    )
    match_end = np.zeros(n, dtype=np.int64)
    match_end[irreducible] = irreducible + _match_lengths(
        padded, irreducible, predecessor[irreducible]
    )
    return (np.maximum.accumulate(match_end) - positions)[order]


def _match_lengths(
    padded: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute common prefix lengths of suffix pairs, in blocks that widen as fewer pairs remain."""
    lengths = np.zeros(len(left), dtype=np.int64)
    active_pairs, width = np.arange(len(left)), 1
    while active_pairs.size:
        offsets = lengths[active_pairs, None] + np.arange(width)
        a, b = (
            padded.take(starts[active_pairs, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        is_equal = a == b
        is_full_match = is_equal.all(axis=1)
        lengths[active_pairs] += np.where(is_full_match, width, is_equal.argmin(axis=1))
        active_pairs = active_pairs[is_full_match]
        width = min(2 * width, len(padded) // max(active_pairs.size, 1))
    return lengths
