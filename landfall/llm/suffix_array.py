"""Suffix array construction by induced sorting (SA-IS) and permuted longest common prefix (PLCP) arrays for a shard."""

import numpy as np

from landfall.llm.arrays import uint64_windows

EMPTY = -1
MIN_LOOKAHEAD = 256


def suffix_array(text: np.ndarray, alphabet_size: int = 256) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols must be below ``alphabet_size``.

    A suffix is S-type if it sorts before the next one, and L-type otherwise. An S-type suffix preceded by an L-type
    suffix is leftmost S-type (LMS). The order of the LMS suffixes induces the order of all others. It is found by
    sorting the LMS substrings, replacing each with its rank, and recursing on the reduced text, which is at most
    half as long.
    """
    if len(text) == 0:
        return np.empty(0, np.intp)
    is_s_type = _classify_suffixes(text)
    is_lms = np.zeros(len(text), bool)
    is_lms[1:] = is_s_type[1:] & ~is_s_type[:-1]
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type, alphabet_size)
    if len(lms_positions) > 1:
        sorted_positions = buckets.induce(lms_positions)
        sorted_positions = sorted_positions[is_lms[sorted_positions]]
        lms_indices = (np.cumsum(is_lms) - 1)[sorted_positions]
        lengths = np.diff(lms_positions, append=len(text))[lms_indices]
        ranks = np.cumsum(_differs_from_previous(text, sorted_positions, lengths)) - 1
        n_distinct = int(ranks[-1]) + 1
        if n_distinct == len(lms_positions):
            lms_positions = sorted_positions
        else:
            reduced = np.empty(len(lms_positions), np.min_scalar_type(n_distinct))
            reduced[lms_indices] = ranks
            lms_positions = lms_positions[suffix_array(reduced, n_distinct)]
    return buckets.induce(lms_positions)


def permuted_lcp_array(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return, for each byte position, the LCP length of its suffix and the preceding one in the suffix array ``sa``.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position. Only the
    remaining, irreducible values are computed by direct comparison, eight bytes at a time.
    """
    size = len(text)
    predecessors = np.empty(size, np.intp)
    predecessors[sa] = np.concatenate([[size], sa[:-1]])[:size]
    preceding_bytes = np.concatenate([[-1], text], dtype=np.int16)
    is_irreducible = (predecessors == size) | (
        preceding_bytes[:size] != preceding_bytes[predecessors]
    )
    words = uint64_windows(text)
    match_ends = np.zeros(size, np.intp)
    pending = np.flatnonzero(is_irreducible)
    left, right = pending, predecessors[pending]
    while len(pending):
        difference = words[left] ^ words[right]
        trailing_zeros = np.bitwise_count(~difference & (difference - 1))
        equal_bytes = np.minimum(trailing_zeros // 8, size - np.maximum(left, right))
        match_ends[pending] = left + equal_bytes
        is_full_match = equal_bytes == 8
        pending = pending[is_full_match]
        left = left[is_full_match] + 8
        right = right[is_full_match] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A run of equal symbols takes the type of its last position."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    types = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(types, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _differs_from_previous(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return whether each substring, including the symbol after it, differs from the previous one in the list."""
    differs = np.ones(len(starts), bool)
    in_bounds = starts + lengths < len(text)
    pending = 1 + np.flatnonzero(
        (lengths[1:] == lengths[:-1]) & in_bounds[1:] & in_bounds[:-1]
    )
    depth = 0
    while len(pending):
        pending = pending[
            text[starts[pending] + depth] == text[starts[pending - 1] + depth]
        ]
        is_full_match = lengths[pending] == depth
        differs[pending[is_full_match]] = False
        pending = pending[~is_full_match]
        depth = depth + 1
    return differs


class _Buckets:
    """Suffix array buckets keyed by first symbol. Within a bucket, L-type suffixes precede S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray, alphabet_size: int):
        self._text = text
        counts = np.bincount(
            2 * text.astype(np.intp) + is_s_type, minlength=2 * alphabet_size
        )
        self._ends = np.cumsum(counts)[1::2]
        self._starts = self._ends - counts[::2] - counts[1::2]
        self._holds_smaller = np.repeat(np.tile([False, True], alphabet_size), counts)
        self._follows_larger = np.concatenate([[False], ~is_s_type[:-1]])
        self._follows_smaller = np.concatenate([[False], is_s_type[:-1]])

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        # Position 0 has no predecessor, so it is a safe placeholder for slots the first scan must skip.
        sa = np.where(self._holds_smaller, 0, EMPTY)
        reversed_sa, size = sa[::-1], len(sa)
        self._append(reversed_sa, size - self._ends, lms_positions[::-1])
        heads = self._starts.copy()
        self._append(sa, heads, np.array([size - 1]))
        self._scan(sa, heads, self._follows_larger)
        sa[self._holds_smaller] = EMPTY
        self._scan(reversed_sa, size - self._ends, self._follows_smaller)
        return sa

    def _scan(
        self, sa: np.ndarray, heads: np.ndarray, should_induce: np.ndarray
    ) -> None:
        """Scan once and insert the predecessor of each flagged suffix, batching slots up to the next empty one."""
        cursor, lookahead = 0, MIN_LOOKAHEAD
        while cursor < len(sa):
            chunk = sa[cursor : cursor + lookahead]
            min_index = chunk.argmin()
            if chunk[min_index] == EMPTY:
                chunk = chunk[:min_index]
            self._append(sa, heads, chunk[should_induce[chunk]] - 1)
            cursor = cursor + len(chunk)
            lookahead = max(2 * len(chunk), lookahead // 2, MIN_LOOKAHEAD)

    def _append(self, sa: np.ndarray, heads: np.ndarray, suffixes: np.ndarray) -> None:
        """Insert the suffixes at their bucket heads, preserving their order, and advance the heads."""
        symbols = self._text[suffixes]
        sort_indices = symbols.argsort(kind="stable")
        symbols = symbols[sort_indices].astype(np.intp)
        indices = np.arange(len(symbols))
        group_starts = indices.copy()
        group_starts[1:] *= symbols[1:] != symbols[:-1]
        slots = heads[symbols] + indices - np.maximum.accumulate(group_starts)
        sa[slots] = suffixes[sort_indices]
        heads[symbols] = slots + 1
