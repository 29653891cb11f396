"""NumPy helpers for word and n-gram hashing, run detection and span operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import xxhash

# Fibonacci hashing multiplier: an odd number near 2**64 divided by the golden ratio, which mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Span = tuple[int, int]


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a signed 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    ).view(np.int64)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive word hashes. The result is empty for fewer than ``n`` words."""
    word_hashes, num_ngrams = word_hashes.view(np.uint64), max(
        len(word_hashes) - n + 1, 0
    )
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, n):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_ngrams]
    return hashes.view(np.int64)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values, or matrix rows, that differ from the previous one. The first is always True."""
    is_run_start = np.ones(len(values), bool)
    differs = values[1:] != values[:-1]
    is_run_start[1:] = differs if values.ndim == 1 else differs.any(axis=1)
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[mark_run_starts(values)]


def find_true_runs(
    mask: np.ndarray, breaks: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of True runs in ``mask``. A new run also starts where ``breaks`` is True."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    if breaks is not None:
        continues_run[:-1] &= ~breaks
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def find_gaps(spans: Sequence[Span], length: int) -> list[Span]:
    """Return the ranges of ``0 .. length`` not covered by ``spans``, which must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span), length]
    return [
        (start, end)
        for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        if start < end
    ]
