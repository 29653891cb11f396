"""Line-level quality filtering: remove lines that violate a rule, then reject documents that lost too much text.

Runs in a single pass with no shuffle. Rules are vectorized over all lines in a batch using Arrow string
kernels. Words are split on ASCII whitespace and lines on line feeds. Blank lines are always preserved.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import hash_ngrams, hash_words
from tripmart.llm.documents import pack_rows, sanitize_text, unpack_rows
from tripmart.llm.tasks import array_udf, iter_rows
from tripmart.operators.sizing import repartition_for_parsing

_SYMBOLS = "#*$%&|<>"
_SENTENCE_END = "[.!?…。！？؟।]"
_CLOSING_PUNCTUATION = r"""["'”’»)\]]*"""
_MENU_SEPARATOR = r"\s[|>»›•·/]\s"
# Common phrases in cookie banners, footers, page controls and placeholder text.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "skip to main content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
)

_SHORT_LINE_WORDS = 25
_REPEAT_NGRAM_SIZE = 3
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# A rule takes trimmed lines and their word counts, and returns a boolean mask of the lines that violate it.
LineRule = Callable[[pa.Array, np.ndarray], np.ndarray]


def unpunctuated(lines: pa.Array, words: np.ndarray) -> np.ndarray:
    """Flag lines that do not end in sentence punctuation, ``:`` or ``;``, except long lines containing sentences."""
    is_terminated = _matches_pattern(
        lines, f"(?:{_SENTENCE_END}|[:;]){_CLOSING_PUNCTUATION}$"
    )
    return ~is_terminated & (
        (words <= _SHORT_LINE_WORDS) | ~_matches_pattern(lines, _SENTENCE_END)
    )


def overpunctuated(lines: pa.Array, words: np.ndarray) -> np.ndarray:
    """Flag lines with multiple runs of symbols, ``!`` or ``?``, and at least one run per three words."""
    return _has_high_match_density(lines, words, f"[!?{_SYMBOLS}]{{2,}}", words_each=3)


def navigation(lines: pa.Array, words: np.ndarray) -> np.ndarray:
    """Flag menus and breadcrumbs: lines with multiple separators, and at least one per five words."""
    return _has_high_match_density(lines, words, _MENU_SEPARATOR, words_each=5)


def boilerplate(lines: pa.Array, words: np.ndarray) -> np.ndarray:
    """Flag short lines containing a boilerplate phrase. Long lines are assumed to be prose about the topic."""
    return _matches_pattern(
        pc.if_else(words <= _SHORT_LINE_WORDS, lines, ""),
        rf"(?i)\b(?:{'|'.join(BOILERPLATE_PHRASES)})\b",
    )


@dataclass(frozen=True)
class QualityRules:
    """Named line-level rules and document-level thresholds."""

    lines: Mapping[str, LineRule] = field(
        default_factory=lambda: {
            "navigation": navigation,
            "boilerplate": boilerplate,
            "overpunctuated": overpunctuated,
            "unpunctuated": unpunctuated,
        }
    )
    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss_percent: int = 40


WEB_PROSE_RULES = QualityRules()


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = WEB_PROSE_RULES
) -> DataFrame:
    """Return ``doc_id``, text metrics, the filter decision and the cleaned text for each row.

    * ``n_words``, ``word_chars`` and ``n_symbols`` count words, their characters and the characters ``#*$%&|<>``.
    * ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    * ``n_repeat_words`` counts words covered by a word trigram that occurs more than once in the text.
    * ``base_failed``: the original text has too few words (e.g. it is null or empty) or too many repeated words.
    * ``kept``: the base checks passed and cleaning removed at most ``max_loss_percent`` of the characters.
    * ``removed_chars``, ``broken_rules`` (line count per rule; a line may violate several) and ``clean_text``.
    """
    metric_cols = (f"found.{name}" for name in _METRIC_COLUMNS)
    cleaning_cols = ("found.removed_chars", "found.broken_rules", "found.clean_text")
    return _apply_quality_rules(docs, rules).select(
        "row.doc_id", *metric_cols, "base_failed", "kept", *cleaning_cols
    )


def clean_documents(
    docs: DataFrame, rules: QualityRules = WEB_PROSE_RULES
) -> DataFrame:
    """Return the rows that pass the quality filter, with all columns preserved and failing lines removed."""
    return unpack_rows(
        _apply_quality_rules(docs, rules).filter("kept"), F.col("found.clean_text")
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    if not rules.lines:
        raise ValueError("there must be at least one rule for lines")
    rule_fields_ddl = ", ".join(f"`{name}`: long" for name in rules.lines)
    field_types = dict.fromkeys((*_METRIC_COLUMNS, "n_chars", "removed_chars"), "long")
    field_types |= {
        "broken_rules": f"struct<{rule_fields_ddl}>",
        "clean_text": "string",
    }

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        char_counts = pc.utf8_length(texts).cast(pa.int64())
        metrics = np.array(
            [
                _compute_text_metrics(*row)
                for row in iter_rows([texts.cast(pa.binary()), char_counts])
            ],
            np.int64,
        )
        columns = [
            *metrics.reshape(-1, len(_METRIC_COLUMNS)).T,
            char_counts,
            *_clean_lines(texts, rules.lines),
        ]
        return pa.StructArray.from_arrays(columns, list(field_types))

    # Mark the UDF nondeterministic so that Catalyst does not evaluate it again for a filter on its result.
    quality_udf = array_udf(
        evaluate_batch,
        ", ".join(f"{name} {dtype}" for name, dtype in field_types.items()),
    ).asNondeterministic()
    evaluated_df = pack_rows(repartition_for_parsing(docs)).select(
        "row", quality_udf(sanitize_text("row.text")).alias("found")
    )
    n_words = F.col("found.n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("found.n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_loss_limit = 100 * F.col(
        "found.removed_chars"
    ) <= rules.max_loss_percent * F.col("found.n_chars")
    return evaluated_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def _clean_lines(
    texts: pa.Array, rules: Mapping[str, LineRule]
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return the removed character count, the violation count per rule and the cleaned text for each input text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = line_lists.offsets.to_numpy()
    trimmed = pc.ascii_trim_whitespace(lines)
    non_blank = pc.binary_length(trimmed).to_numpy() > 0
    word_counts = (
        pc.list_value_length(pc.ascii_split_whitespace(trimmed)).to_numpy() * non_blank
    )
    violation_masks = [
        rule(trimmed, word_counts) & non_blank for rule in rules.values()
    ]
    failed = np.logical_or.reduce(violation_masks)

    def cumsum_at_offsets(line_values: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(line_values, dtype=np.int64))[offsets]

    removed_chars = np.diff(
        cumsum_at_offsets(pc.utf8_length(lines).to_numpy() * failed)
    )
    violation_counts = pa.StructArray.from_arrays(
        [np.diff(cumsum_at_offsets(mask)) for mask in violation_masks], list(rules)
    )
    valid_lines = pa.ListArray.from_arrays(
        cumsum_at_offsets(~failed), lines.filter(~failed).cast(pa.string())
    )
    return removed_chars, violation_counts, pc.binary_join(valid_lines, "\n")


def _compute_text_metrics(text: bytes, n_chars: int) -> tuple[int, int, int, int, int]:
    words = text.split()
    n_whitespace = len(text) - len(text.translate(None, b" \t\n\v\f\r"))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS.encode()))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        n_chars - n_whitespace,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngram_hashes = hash_ngrams(hash_words(words), _REPEAT_NGRAM_SIZE)
    order = np.argsort(ngram_hashes)
    sorted_hashes = ngram_hashes[order]
    duplicate_idx = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    if not len(duplicate_idx):
        return 0
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        order[np.append(duplicate_idx, duplicate_idx + 1)][:, None]
        + np.arange(_REPEAT_NGRAM_SIZE)
    ] = True
    return np.count_nonzero(is_repeated)


def _matches_pattern(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _has_high_match_density(
    lines: pa.Array, words: np.ndarray, pattern: str, words_each: int
) -> np.ndarray:
    match_counts = pc.count_substring_regex(lines, pattern).to_numpy()
    return (match_counts > 1) & (match_counts * words_each >= words)
