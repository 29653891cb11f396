"""Detect exact and edited copies of benchmark items in training documents using seed-and-extend alignment.

1. Count the benchmark's words across the corpus. An item's n-gram is a *seed* if its words are unlikely to
   co-occur by chance. The n-gram's own frequency is not used, since it is highest for the most leaked items.
2. Join documents to benchmark items on the seed n-grams.
3. Align the passages around each seed hit with the item at word level (Smith and Waterman, 1981).

Matching ignores case and punctuation. Benchmark data is only broadcast when small. Scans are prefiltered with a
fixed-size bitmap, whose false positive rate grows with the benchmark but which has no false negatives.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.arrays import distinct, merge_spans, hash_ngrams, hash_words
from tripmart.llm.documents import (
    document_key,
    select_keyed_texts,
    pack_rows,
    sanitize_text,
    unpack_rows,
)
from tripmart.llm.tasks import batch_by_size, map_rows, stored, value_udf, workspace
from tripmart.operators.joins import join_on_key
from tripmart.operators.sizing import broadcast_if_small

MATCH, MISMATCH, GAP = 2, -1, -1

_ASCII_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Unicode ranges: Latin-1 symbols, General Punctuation (including its spaces), and CJK punctuation.
_PUNCTUATION_BLOCKS = ((0xA0, 0xBF), (0x2000, 0x206F), (0x3000, 0x301F))
_OTHER_PUNCTUATION = re.compile(
    f"[{''.join(f'{first:c}-{last:c}' for first, last in _PUNCTUATION_BLOCKS)}]"
)
_BITMAP_BITS = 25
_WORD_COUNT_BATCH_SIZE = 1 << 20
_POSITION_BITS = 32


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for selecting seeds and accepting alignments.

    An n-gram of ``seed_words`` words is a seed if the product of its words' relative corpus frequencies, times the
    number of items containing it, is at most ``max_chance``. The rarer half of each item's n-grams are always seeds.
    A match must reach ``min_similarity`` of the item's maximum score, or the score of ``long_match`` matching words.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    min_similarity: float = 0.5
    long_match: int = 13


DEFAULT_CONTAMINATION_CONFIG = ContaminationConfig()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = DEFAULT_CONTAMINATION_CONFIG,
) -> DataFrame:
    """Return the best match per document and item as ``doc_id, item_id, score, similarity, start_word, end_word``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Word spans are zero-based and half-open. Uncontaminated
    documents are omitted, and duplicate rows in either input count once. Null texts and texts shorter than a seed
    never match. Ties go to the earliest passage.
    """
    return _find_matches(docs, benchmark, config).drop("doc")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = DEFAULT_CONTAMINATION_CONFIG,
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all input columns."""
    contaminated_keys = broadcast_if_small(
        _find_matches(docs, benchmark, config).select("doc")
    )
    return unpack_rows(
        join_on_key(pack_rows(docs), contaminated_keys, ["doc"], "left_anti")
    )


def hash_normalised_words(text: str) -> np.ndarray:
    """Hash each word after case folding and replacing punctuation with spaces."""
    cleaned = text if text.isascii() else _OTHER_PUNCTUATION.sub(" ", text)
    return hash_words(cleaned.casefold().encode().translate(_ASCII_PUNCTUATION).split())


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its half-open span in the passage.

    The scoring matrix is computed row by row. Each cell stores its alignment's start offset in the low bits, and a
    cumulative maximum handles all gaps along the row.
    """
    starts = np.arange(len(passage) + 1)
    match, mismatch, gap = (value << _POSITION_BITS for value in (MATCH, MISMATCH, GAP))
    gap_penalties = gap * starts
    row, best = starts, starts.copy()
    for word in item:
        cells = np.maximum(starts, row + gap)
        np.maximum(
            cells[1:],
            row[:-1] + np.where(passage == word, match, mismatch),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int(np.argmax(best >> _POSITION_BITS))
    score, start = divmod(int(best[end]), 1 << _POSITION_BITS)
    return score, start, end


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    with workspace(docs.sparkSession, "contamination") as store:
        texts = select_keyed_texts(docs)
        items = store(_prepare_benchmark_items(benchmark, config.seed_words))
        seeds = store(
            _select_seed_ngrams(items, store(_count_words(texts, items)), config)
        )
        hits = join_on_key(
            _find_candidate_ngrams(texts, seeds, config.seed_words),
            broadcast_if_small(seeds),
            ["ngram"],
            "inner",
        )
        pairs = hits.groupBy("doc", "item").agg(F.collect_set("ngram").alias("seeds"))
        pairs = join_on_key(
            pairs, broadcast_if_small(items.drop("ngrams")), ["item"], "inner"
        )
        candidates = store(
            pairs.groupBy("doc").agg(
                F.collect_list(F.struct("item_id", "words", "seeds")).alias("items")
            )
        )

        match_schema = "item_id: long, score: long, similarity: double, start_word: long, end_word: long"
        align_udf = value_udf(
            lambda text, doc_items: _align_items(text, doc_items, config),
            f"array<struct<{match_schema}>>",
        )
        # Broadcast only the keys: item words repeat across rows, so the stored size understates the in-memory size.
        candidate_texts = join_on_key(
            texts, broadcast_if_small(candidates.select("doc")), ["doc"], "left_semi"
        )
        passages = candidate_texts.dropDuplicates(["doc"]).join(
            candidates.hint("merge"), "doc"
        )
        return stored(
            passages.select("doc", "doc_id", F.inline(align_udf("text", "items")))
        )


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Deduplicate and tokenize benchmark items, returning ``item, item_id, words, ngrams``."""

    def tokenize(text: str) -> tuple[np.ndarray, np.ndarray]:
        words = hash_normalised_words(text)
        return words, hash_ngrams(words, seed_words)

    tokenize_udf = value_udf(tokenize, "words array<long>, ngrams array<long>")
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    items = items.select(
        document_key("item_id").alias("item"),
        "item_id",
        tokenize_udf("text").alias("parts"),
    )
    return items.select("item", "item_id", "parts.*")


def _count_words(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return corpus frequencies (``word, count``) for at least the benchmark words. The null word holds the total."""
    word_bitmap = _broadcast_bitmap(items.select(F.explode("words")))

    def count_partition(rows: Iterator[tuple]) -> Iterator[Sequence]:
        for batch in batch_by_size(
            filter(len, (hash_normalised_words(text) for (text,) in rows)),
            len,
            _WORD_COUNT_BATCH_SIZE,
        ):
            words = np.concatenate(batch)
            yield np.unique(
                words[_might_contain(word_bitmap.value, words)], return_counts=True
            )
            yield [None], [len(words)]

    partial_counts = map_rows(
        texts.select("text"), count_partition, "word long, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _select_seed_ngrams(
    items: DataFrame, word_counts: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each item's rare n-grams as ``ngram, item``, skipping those with a word absent from the corpus."""
    total_words = word_counts.filter("word IS NULL").agg(F.sum("count")).first()[0] or 1
    words = items.select(
        "item", F.posexplode(F.arrays_zip("words", "ngrams")).alias("place", "at")
    )
    words = words.selectExpr("item", "place", "at.words AS word", "at.ngrams AS ngram")
    ngram_window = (
        Window.partitionBy("item")
        .orderBy("place")
        .rowsBetween(0, config.seed_words - 1)
    )
    metrics = {
        "chance": F.product(F.col("count") / total_words).over(ngram_window),
        "known": F.count("count").over(ngram_window),
    }
    ngrams = (
        join_on_key(words, word_counts, ["word"], "left")
        .withColumns(metrics)
        .filter(f"known = {config.seed_words}")
    )
    ngrams = ngrams.groupBy("ngram", "item").agg(F.min("chance").alias("chance"))
    item_counts = ngrams.groupBy("ngram").agg(F.count("*").alias("holders"))
    weighted_probability = F.col("chance") * F.col("holders")
    rank = F.percent_rank().over(
        Window.partitionBy("item").orderBy(weighted_probability)
    )
    ranked = join_on_key(ngrams, item_counts, ["ngram"], "inner").withColumn(
        "rank", rank
    )
    return ranked.filter(
        (weighted_probability <= config.max_chance) | (F.col("rank") <= 0.5)
    ).select("ngram", "item")


def _find_candidate_ngrams(
    texts: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Return ``doc, ngram`` for each document's distinct n-grams that pass the seed bitmap filter."""
    seed_bitmap = _broadcast_bitmap(seeds.select("ngram"))

    def extract_candidates(text: str) -> np.ndarray:
        ngrams = hash_ngrams(hash_normalised_words(text), seed_words)
        return distinct(ngrams[_might_contain(seed_bitmap.value, ngrams)])

    return texts.select(
        "doc",
        F.explode(value_udf(extract_candidates, "array<long>")("text")).alias("ngram"),
    )


def _align_items(
    text: str, items: list[dict], config: ContaminationConfig
) -> list[tuple]:
    """Return each item's best alignment with the text, keeping only those that meet the score threshold."""
    words = hash_normalised_words(text)
    ngrams = hash_ngrams(words, config.seed_words)
    matches = []
    for item in items:
        item_words = np.array(item["words"])
        max_score = MATCH * len(item_words)
        # Upper bound on the length of an alignment with a positive score.
        max_span = len(item_words) + max_score // -GAP
        seed_positions = np.flatnonzero(np.isin(ngrams, item["seeds"])).tolist()
        best_score = start = end = 0
        for low, high in merge_spans(
            (max(position - max_span, 0), position + max_span)
            for position in seed_positions
        ):
            score, local_start, local_end = align(item_words, words[low:high])
            if score > best_score:
                best_score = score
                start = low + local_start
                end = low + local_end
        if best_score >= min(
            config.min_similarity * max_score, MATCH * config.long_match
        ):
            matches.append(
                (item["item_id"], best_score, best_score / max_score, start, end)
            )
    return matches


def _broadcast_bitmap(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a fixed-size (4 MB) membership bitmap indexed by the leading bits of each hash."""
    bit_index = F.shiftrightunsigned(hashes[0], 64 - _BITMAP_BITS).alias("bit")
    bitmap_words = (
        hashes.select(bit_index)
        .groupBy(F.expr("bit DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
    )
    indices, values = (column.to_numpy() for column in bitmap_words.toArrow().columns)
    bitmap = np.zeros(1 << (_BITMAP_BITS - 6), "<i8")
    bitmap[indices] = values
    return hashes.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit_indices = (hashes.view(np.uint64) >> np.uint64(64 - _BITMAP_BITS)).view(
        np.int64
    )
    return (bitmap.take(bit_indices >> 3) >> (bit_indices & 7) & 1).astype(bool)
