"""Brute-force reference implementations of the corpus operators, over a mapping from document id to text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations

Texts = Mapping[int, str | None]

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LICENSE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Return counts of words, word characters, symbols, duplicate lines and repeated words, plus a failure flag."""
    text = text or ""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def shingles(text: str | None, n: int = 5) -> frozenset[str]:
    words = _WORD.findall(lower_ascii(text))
    return frozenset(
        " ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def find_similar_pairs(
    texts: Texts, threshold: str = "0.8", n: int = 5
) -> list[tuple[int, int, float]]:
    sets = {
        doc_id: shingle_set
        for doc_id, text in sorted(texts.items())
        if (shingle_set := shingles(text, n))
    }
    candidate_pairs = (
        (a, b) for a, b in combinations(sets, 2) if not sets[a].isdisjoint(sets[b])
    )
    scored_pairs = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in candidate_pairs
    )
    return [
        (a, b, float(jaccard))
        for a, b, jaccard in scored_pairs
        if jaccard >= Fraction(threshold)
    ]


def find_components(nodes: Sequence[int], edges: Sequence[Sequence]) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def groups(
    texts: Texts, threshold: str = "0.8", n: int = 5
) -> list[tuple[int, int, int]]:
    component_ids = find_components(
        list(texts), find_similar_pairs(texts, threshold, n)
    )
    return [
        (doc_id, len(shingles(text, n)), component_ids[doc_id])
        for doc_id, text in texts.items()
    ]


def remove_repeated_spans(
    texts: Texts, min_length: int = 100
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        remaining_bytes = bytes(
            byte
            for byte, masked in zip(data, duplicate_mask, strict=True)
            if not masked
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining_bytes
    return results


def match_license_names(
    text: str | None,
) -> tuple[int, int, int | None, int | None, str]:
    """Find license names and return the word count, match count, first and last match offsets, and labels."""
    words = _LICENSE_WORD.findall(lower_ascii(text))
    phrases = [(name.split(), label) for name, label in _LICENSE_NAMES.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for name, label in phrases
        if words[i : i + len(name)] == name
    ]
    starts = [i for i, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def alignment_score(item: Sequence, passage: Sequence) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal = scores[i - 1][j - 1] + (2 if item_word == passage_word else -1)
            scores[i][j] = max(0, diagonal, scores[i - 1][j] - 1, scores[i][j - 1] - 1)
    return max(map(max, scores))
