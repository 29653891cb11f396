"""Hash-based deduplication of paragraphs, lines or line segments.

Each text is split into units, which are normalised (NFKC, case folded, whitespace collapsed) and hashed. Digests
are grouped across the corpus. The first occurrence of each is kept, and the others are removed from the original
text, with their offsets reported.

Every full line (or paragraph, if those are the units) gets its own digest, so boilerplate is removed regardless of
context. One with fewer than ``min_words`` words can recur by chance, and is removed only as part of a longer duplicate.

To find those longer duplicates, a unit with fewer than ``min_chars`` normalised characters is also hashed together
with enough following units to reach that length. This preserves common phrases within a line, while allowing units
small enough to detect a passage pasted mid-line. Long unpunctuated lines, as in transcripts, are split with
content-defined chunking: boundary words are chosen by hash, so every copy of a passage has the same boundaries.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import Span, find_gaps, merge_spans, find_true_runs, hash_words
from tripmart.llm.census import find_duplicate_keys
from tripmart.llm.documents import (
    select_keyed_texts,
    pack_with_findings,
    sanitize_text,
    unpack_rows,
)
from tripmart.llm.tasks import stored, value_udf

_WORD = re.compile(r"\S+\s*")
# In scripts without spaces between words, each character counts as a word.
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
)
_COUNTED_WORD = regex.compile(f"[{_UNSPACED_SCRIPTS}]|[^ {_UNSPACED_SCRIPTS}]+")


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting text into units and hashing them.

    ``ending`` is the regex for a unit's trailing delimiter, which is part of the unit. ``min_chars`` is the minimum
    length of a duplicate passage. If ``run_on_chars`` is set, longer units are split at content-defined boundaries.
    If units are segments of a larger block, such as a line, ``whole_ending`` is the block delimiter. A block with at
    least ``min_words`` words can be a duplicate on its own.
    """

    ending: str
    min_chars: int = 100
    run_on_chars: int | None = None
    whole_ending: str | None = None
    min_words: int = 3

    def split(self, text: str) -> tuple[list[int], list[str]]:
        """Return the split offsets, from 0 to the text length, and the normalised units between them."""
        bounds, units = [0], []
        for end in (
            *(match.end() for match in re.finditer(self.ending, text)),
            len(text),
        ):
            unit = _normalise_unit(text[bounds[-1] : end])
            if self.run_on_chars is not None and len(unit) > self.run_on_chars:
                for boundary in _find_chunk_boundaries(text, bounds[-1], end):
                    units.append(_normalise_unit(text[bounds[-1] : boundary]))
                    bounds.append(boundary)
                unit = _normalise_unit(text[bounds[-1] : end])
            units.append(unit)
            bounds.append(end)
        return bounds, units

    def digests(self, text: str) -> list[np.ndarray]:
        """Return both halves of the 128-bit digest and the start and end offsets of each block and passage."""
        return [
            np.concatenate(pair)
            for pair in zip(self._wholes(text), self._passages(text), strict=True)
        ]

    def _wholes(self, text: str) -> list[np.ndarray]:
        """Hash full lines or paragraphs. A separate seed prevents a block from matching its own passage digest."""
        delimiters = re.finditer(self.whole_ending or self.ending, text)
        digests, spans = [], []
        for start, end in pairwise(
            (0, *(match.end() for match in delimiters), len(text))
        ):
            block = _normalise_unit(text[start:end])
            if block and (
                len(block) >= self.min_chars or _has_min_words(block, self.min_words)
            ):
                digests.append(xxhash.xxh3_128_digest(block.encode(), seed=1))
                spans.append((start, end))
        return _build_unit_records(digests, *np.array(spans, np.int64).reshape(-1, 2).T)

    def _passages(self, text: str) -> list[np.ndarray]:
        """Hash each unit, extending short ones with the following units to reach ``min_chars``."""
        bounds, units = self.split(text)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        non_empty = np.flatnonzero(lengths)
        joined = " ".join(filter(None, units))
        ends = np.cumsum(lengths[non_empty] + 1) - 1
        starts = ends - lengths[non_empty]
        last_idx = np.searchsorted(ends, starts + self.min_chars)
        last_idx = last_idx[last_idx < len(non_empty)]
        windows = map(slice, starts.tolist(), ends[last_idx].tolist())
        digests = [
            xxhash.xxh3_128_digest(joined[window].encode()) for window in windows
        ]
        offsets = np.array(bounds, np.int64)
        return _build_unit_records(
            digests,
            offsets[non_empty[: len(last_idx)]],
            offsets[non_empty[last_idx] + 1],
        )


PARAGRAPHS = UnitConfig(r"\n[^\S\n]*\n\s*")
LINES = UnitConfig(r"\n+")
# Lines, split further after sentence or clause punctuation and within long clauses.
LINE_PARTS = UnitConfig(
    r"[\n.,;:!?。，；！？](?:\s+|(?<![.,;:!?]))",
    run_on_chars=100,
    whole_ending=LINES.ending,
)


def find_repeated_units(docs: DataFrame, config: UnitConfig = LINE_PARTS) -> DataFrame:
    """Return ``doc_id, n_removed, removed, text`` for every row: the duplicate spans and the remaining text.

    ``removed`` holds the maximal half-open spans removed, as character offsets into the original text, and
    ``n_removed`` their total length. A unit is removed with its delimiter if it occurs in an earlier document or
    earlier in the same one. Blank units are never duplicates, and null text becomes an empty string.
    """
    return _deduplicate_units(docs, config).select("row.doc_id", "cut.*")


def remove_repeated_units(
    docs: DataFrame, config: UnitConfig = LINE_PARTS
) -> DataFrame:
    """Remove duplicate units from each text, preserving all rows and columns."""
    return unpack_rows(_deduplicate_units(docs, config), F.col("cut.text"))


def _deduplicate_units(docs: DataFrame, config: UnitConfig) -> DataFrame:
    texts = select_keyed_texts(docs).select("doc", "text")
    duplicates = find_duplicate_keys(
        texts, config.digests, ["high", "low"], ["start", "end"], with_first=False
    )
    by_document = (
        duplicates.withColumnRenamed("owner", "doc").repartition("doc").groupBy("doc")
    )
    spans = stored(
        by_document.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    remove_udf = value_udf(
        _remove_spans,
        "n_removed long, removed array<struct<start: long, end: long>>, text string",
    )
    return pack_with_findings(docs, spans).select(
        "row", remove_udf(sanitize_text("row.text"), "spans").alias("cut")
    )


def _normalise_unit(unit: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def _has_min_words(unit: str, min_words: int) -> bool:
    return (
        unit.count(" ") + 1 >= min_words
        or len(_COUNTED_WORD.findall(unit)) >= min_words
    )


def _find_chunk_boundaries(text: str, start: int, end: int) -> list[int]:
    """Return the end offsets of words in the span whose hash is a local minimum (about every third word)."""
    words = list(_WORD.finditer(text, start, end))
    hashes = hash_words([_normalise_unit(word[0]).encode() for word in words]).tolist()
    return [
        words[i].end()
        for i in range(1, len(words) - 1)
        if hashes[i - 1] >= hashes[i] <= hashes[i + 1]
    ]


def _build_unit_records(
    digests: list[bytes], starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Build the ``high, low, start, end`` arrays for one document.

    Duplicates within a document are always removed, so each run of them is merged into its first record.
    """
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    if len(set(digests)) == len(digests):
        return [high, low, starts, ends]
    first_index: dict[bytes, int] = {}
    emit_mask = np.array(
        [first_index.setdefault(digest, i) == i for i, digest in enumerate(digests)]
    )
    run_starts, run_ends = find_true_runs(~emit_mask, breaks=starts > np.roll(ends, 1))
    emit_mask[run_starts], ends[run_starts] = True, ends[run_ends - 1]
    return [column[emit_mask] for column in (high, low, starts, ends)]


def _remove_spans(text: str, spans: list[dict] | None) -> tuple[int, list[Span], str]:
    removed = merge_spans((span["start"], span["end"]) for span in spans or ())
    remaining_text = "".join(
        text[start:end] for start, end in find_gaps(removed, len(text))
    )
    return len(text) - len(remaining_text), removed, remaining_text
