"""NumPy kernels for suffix-array deduplication. Each operates on one shard or one group of runs.

A *window* is the first ``window_size`` bytes of a suffix. Later bytes do not affect deduplication, so suffixes
only need to be sorted and compared to that depth.
"""

from __future__ import annotations

import numpy as np

from tripmart.llm.arrays import HASH_MULTIPLIER

# Two ranks and a position are packed into one 63-bit sort key.
_POSITION_BITS = 21
_LEADING_BYTES = 5
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1


def read_uint64_windows(text: bytes, padding: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset, followed by ``padding`` zero entries."""
    padded = text + bytes(padding + 8)
    return np.ndarray(len(text) + padding, "<u8", padded, strides=(1,)).copy()


def build_suffix_array(text: bytes, window_size: int) -> np.ndarray:
    """Return text positions sorted by their windows, using Larsson-Sadakane prefix doubling.

    Suffixes with the same first h bytes form a group, ranked by its index in the array. Sorting a group by
    the ranks at offset h orders it by 2h bytes. Singleton groups are already sorted and are skipped in later passes.
    """
    if len(text) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    active_idx = np.arange(len(text))
    suffix_array = np.empty_like(active_idx)
    ranks = np.zeros(len(text) + window_size, np.int32)
    keys = (
        read_uint64_windows(text).byteswap() >> np.uint64(64 - 8 * _LEADING_BYTES)
    ).view(np.int64)
    suffixes, depth = active_idx, _LEADING_BYTES
    while len(active_idx):
        keys <<= _POSITION_BITS
        keys |= suffixes
        keys.sort()
        suffix_array[active_idx] = suffixes = keys & MAX_SHARD_BYTES
        if depth >= window_size:
            break
        keys >>= _POSITION_BITS
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        group_ranks = np.maximum.accumulate(active_idx * is_group_start[:-1])
        group_ranks += 1
        ranks[suffixes] = group_ranks.astype(np.int32)
        tied_idx = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        active_idx = active_idx.take(tied_idx)
        suffixes = suffixes.take(tied_idx)
        keys = group_ranks.take(tied_idx)
        keys <<= _POSITION_BITS
        keys |= ranks[depth:].take(suffixes)
        depth *= 2
    return suffix_array


def build_lcp_array(
    text: bytes, suffix_array: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, capped at ``window_size``.

    Based on Kasai's algorithm: advancing both a suffix and its predecessor past a matching byte reduces their LCP
    by one. Within a run of text positions whose predecessors are also consecutive, only the last pair is compared
    and the other lengths are derived from it. The text is treated as zero-padded.
    """
    n_bytes = len(text)
    if not n_bytes:
        return np.zeros(0, np.int64)
    uint64_windows = read_uint64_windows(text, window_size + 1)
    text_bytes = np.frombuffer(text + b"\0", np.uint8)
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array[0]] = n_bytes
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_run_end = text_bytes[:n_bytes] != text_bytes.take(predecessors)
    is_run_end[:-1] |= np.diff(predecessors) != 1
    is_run_end[-1] = True
    run_ends = np.flatnonzero(is_run_end)
    match_ends = run_ends + _count_matching_bytes(
        uint64_windows, run_ends, predecessors.take(run_ends), window_size
    )
    permuted_lcp = np.repeat(match_ends, np.diff(run_ends, prepend=-1))
    permuted_lcp -= np.arange(n_bytes)
    permuted_lcp[suffix_array[0]] = 0
    return np.minimum(permuted_lcp, window_size).take(suffix_array)


def _count_matching_bytes(
    uint64_windows: np.ndarray, left: np.ndarray, right: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the LCP length of each position pair, comparing eight bytes at a time to at least ``window_size``."""
    diff_bits = uint64_windows.take(left) ^ uint64_windows.take(right)
    match_lengths = _count_trailing_zero_bytes(diff_bits).astype(np.int64)
    active_idx = np.flatnonzero(diff_bits == 0)
    for depth in range(8, window_size, 8):
        diff_bits = uint64_windows[depth:].take(left.take(active_idx)) ^ uint64_windows[
            depth:
        ].take(right.take(active_idx))
        match_lengths[active_idx] += _count_trailing_zero_bytes(diff_bits)
        active_idx = active_idx[diff_bits == 0]
    return match_lengths


def _count_trailing_zero_bytes(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(~values & (values - np.uint64(1))) >> 3


def mark_first_occurrences(
    suffix_array: np.ndarray, equals_previous: np.ndarray, is_complete: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where each distinct complete window first occurs.

    ``equals_previous`` flags the windows that equal their predecessor, in suffix array order.
    """
    is_first = is_complete.copy()
    tied_idx = np.flatnonzero(equals_previous | np.roll(equals_previous, -1))
    if len(tied_idx):
        positions = suffix_array.take(tied_idx)
        first_positions = np.minimum.reduceat(
            np.where(is_complete.take(positions), positions, len(suffix_array)),
            np.flatnonzero(~equals_previous.take(tied_idx)),
        )
        is_first[positions] = False
        is_first[first_positions[first_positions < len(suffix_array)]] = True
    return is_first


def compute_anchors(text: bytes, window_size: int) -> np.ndarray:
    """Return each window's anchor (minimizer): the minimum hash of its substrings of about a third of its length.

    Identical windows have the same anchor regardless of position, and adjacent windows usually share an anchor.
    """
    hashes = read_uint64_windows(text)[: len(text) - 7] * HASH_MULTIPLIER
    ngram_size = 8
    while 6 * ngram_size <= window_size:
        hashes = (
            hashes[:-ngram_size] ^ (hashes[:-ngram_size] >> np.uint64(29))
        ) * HASH_MULTIPLIER + hashes[ngram_size:]
        ngram_size *= 2
    hashes = hashes.view(np.int64)
    n_covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def merge_runs(
    windows: np.ndarray,
    run_ids: np.ndarray,
    run_ranks: np.ndarray,
    run_counts: np.ndarray,
) -> np.ndarray:
    """Merge sorted runs pairwise and return the indices of windows not in an earlier run with the same anchor.

    ``windows`` has one row of bytes per window, sorted by ``run_ids`` and then by content. ``run_ranks`` gives each
    run's rank among the ``run_counts`` runs of its anchor, which have consecutive IDs. The later run of each pair is
    looked up in the earlier one by binary search: matches are duplicates, and the rest are inserted in sorted order.
    """
    window_size = windows.shape[1]
    keys = np.empty(len(windows), [("pair", ">u4"), ("window", f"V{window_size}")])
    keys["window"] = np.ascontiguousarray(windows).view(f"V{window_size}").ravel()
    # Each key is prefixed with its pair ID so that a single search covers all pairs.
    key_bytes = keys.view(f"S{keys.itemsize}")
    active_idx = np.arange(len(keys))
    merged = []
    stride = 1
    while len(active_idx):
        keys["pair"][active_idx] = run_ids[active_idx] - run_ranks[active_idx] % (
            2 * stride
        )
        is_later = (run_ranks[active_idx] & stride) != 0
        earlier_idx = active_idx[~is_later]
        later_idx = active_idx[is_later]
        earlier_keys = key_bytes.take(earlier_idx)
        later_keys = key_bytes.take(later_idx)
        insert_idx = np.searchsorted(earlier_keys, later_keys)
        is_new = (
            earlier_keys.take(insert_idx, mode="clip") != later_keys
            if len(earlier_keys)
            else np.ones(len(later_keys), bool)
        )
        active_idx = np.insert(earlier_idx, insert_idx[is_new], later_idx[is_new])
        stride = 2 * stride
        is_done = run_counts[active_idx] <= stride
        merged.append(active_idx[is_done])
        active_idx = active_idx[~is_done]
    return np.concatenate([active_idx, *merged])
