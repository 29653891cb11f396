"""Corpus-wide exact substring deduplication using suffix arrays.

A *window* is the ``RepeatConfig.length`` UTF-8 bytes at a position in a document. A byte is removed if it lies in a
window that already occurred, in the same or an earlier document. Windows are evaluated on the original input and
never cross document boundaries. The job finds the first occurrence of each window; all others are duplicates.

1. Split texts into overlapping chunks and deduplicate identical chunks, keeping the first.
2. Pack chunks into shards. Use each shard's suffix array and LCP array to find its local first occurrences.
3. Merge those across shards by binary search. Shuffling every window would move 100 times the corpus size.
   Identical windows have the same *anchor* (minimizer), so a shard shuffles only windows whose anchor also occurs
   in another chunk, encoded as short *runs*: a text span and the suffix array order of its windows.

Anchors are used only for partitioning. Within shards and merges, windows are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    HASH_MULTIPLIER,
    Span,
    mark_run_starts,
    find_gaps,
    merge_spans,
    find_true_runs,
)
from tripmart.llm.census import find_duplicate_keys
from tripmart.llm.documents import (
    select_keyed_texts,
    pack_with_findings,
    sanitize_text,
    unpack_rows,
)
from tripmart.llm.suffix_array import (
    MAX_SHARD_BYTES,
    compute_anchors,
    build_lcp_array,
    mark_first_occurrences,
    merge_runs,
    build_suffix_array,
)
from tripmart.llm.tasks import (
    Store,
    arrow_schema_from_ddl,
    batch_by_size,
    get_num_hash_groups,
    map_rows,
    stored,
    value_udf,
    workspace,
)
from tripmart.operators.joins import join_on_key
from tripmart.operators.sizing import broadcast_if_small

_SPAN_SCHEMA = "doc binary, start long, end long"
_RUN_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, text binary, order binary"
# A window's offset within its run is encoded in a single byte.
_WINDOWS_PER_RUN = 256
_MERGED_BYTES = 8 << 20


@dataclass(frozen=True)
class RepeatConfig:
    """Minimum duplicate length in bytes, plus two limits on task memory that do not affect the result.

    Skewed anchors with more than ``crowd_windows`` windows, e.g. at the edge of very common boilerplate, are split.
    """

    length: int = 100
    shard_bytes: int = 1 << 17
    crowd_windows: int = 1 << 21

    def __post_init__(self) -> None:
        if (
            self.length < 8
            or self.shard_bytes < 1
            or 2 * self.shard_bytes + self.length > MAX_SHARD_BYTES
        ):
            raise ValueError(
                f"a repeat has at least 8 bytes, and a shard under {MAX_SHARD_BYTES // 2}: {self}"
            )


DEFAULT_REPEAT_CONFIG = RepeatConfig()


def find_repeats(
    docs: DataFrame, config: RepeatConfig = DEFAULT_REPEAT_CONFIG
) -> DataFrame:
    """Return each row's maximal duplicate byte spans and remaining bytes as ``doc_id, n_bytes, removed, kept``.

    Spans are half-open and may split a multi-byte character. Null text is treated as empty, and text shorter than
    a window is unchanged.
    """

    def deduplicate_bytes(
        text: bytes, first_spans: list[dict] | None
    ) -> tuple[int, list[Span], bytes]:
        removed_spans = _compute_removed_spans(len(text), first_spans, config.length)
        return (
            len(text),
            removed_spans,
            b"".join(
                text[start:end] for start, end in find_gaps(removed_spans, len(text))
            ),
        )

    dedup_udf = value_udf(
        deduplicate_bytes,
        "n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )
    df = pack_with_findings(docs, _find_first_occurrences(docs, config))
    df = df.select(
        "row.doc_id",
        dedup_udf(sanitize_text("row.text").cast("binary"), "firsts").alias("result"),
    )
    return df.select("doc_id", "result.*")


def remove_repeats(
    docs: DataFrame, config: RepeatConfig = DEFAULT_REPEAT_CONFIG
) -> DataFrame:
    """Remove duplicate substrings, preserving all rows and columns. Partially removed characters are dropped."""

    def deduplicate_text(text: bytes, first_spans: list[dict] | None) -> str:
        retained_spans = find_gaps(
            _compute_removed_spans(len(text), first_spans, config.length), len(text)
        )
        return "".join(
            text[start:end].decode(errors="ignore") for start, end in retained_spans
        )

    df = pack_with_findings(docs, _find_first_occurrences(docs, config))
    deduplicated_text = value_udf(deduplicate_text, "string")(
        sanitize_text("row.text").cast("binary"), "firsts"
    )
    return unpack_rows(df.withColumn("rest", deduplicated_text), F.col("rest"))


def _compute_removed_spans(
    size: int, first_spans: list[dict] | None, window_size: int
) -> list[Span]:
    """Return the byte spans of a document covered by windows that are not first occurrences."""
    duplicate_spans = find_gaps(
        merge_spans((span["start"], span["end"]) for span in first_spans or ()),
        size - window_size + 1,
    )
    return merge_spans((start, end + window_size - 1) for start, end in duplicate_spans)


def _find_first_occurrences(docs: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return ``doc, firsts``: the spans of start positions at which a window occurs for the first time."""
    with workspace(docs.sparkSession, "suffixes") as checkpoint:
        chunks_df = _split_into_chunks(docs, config)
        sorted_shards_df = checkpoint(
            _sort_shards(
                chunks_df,
                checkpoint(_find_shared_anchors(chunks_df, config.length)),
                config,
            )
        )
        runs_df = checkpoint(
            _deduplicate_runs(sorted_shards_df.filter("anchor IS NOT NULL"))
        )
        merged_df = _merge_shards(
            _split_skewed_anchors(runs_df, config, checkpoint), config.length
        )
        first_spans_df = (
            sorted_shards_df.filter("anchor IS NULL")
            .select(merged_df.columns)
            .union(merged_df)
        )
        return stored(
            first_spans_df.groupBy("doc").agg(
                F.collect_list(F.struct("start", "end")).alias("firsts")
            )
        )


def _split_into_chunks(docs: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return ``owner, doc, start, text``: chunks covering each window exactly once. ``owner`` is the chunk's digest."""
    texts_df = select_keyed_texts(docs).select(
        "doc", F.col("text").cast("binary").alias("whole")
    )
    last_window_start = F.length("whole").cast("long") - config.length
    chunk_starts = F.when(
        last_window_start >= 0,
        F.sequence(F.lit(0), last_window_start, F.lit(config.shard_bytes)),
    )
    chunk_text = F.expr(
        f"substring(whole, start + 1, {config.shard_bytes + config.length - 1}) AS text"
    )
    chunks_df = texts_df.withColumn("start", F.explode(chunk_starts)).select(
        "doc", "start", chunk_text
    )
    return chunks_df.select(
        F.unhex(F.substring(F.sha2("text", 256), 1, 32)).alias("owner"), "*"
    )


def _find_shared_anchors(chunks_df: DataFrame, window_size: int) -> DataFrame:
    """Return ``owner, shared``: each chunk's anchors that also occur in a different chunk."""

    def extract_anchors(text: bytes) -> list[np.ndarray]:
        anchors = compute_anchors(text, window_size)
        return [anchors[mark_run_starts(anchors)]]

    shared_anchors_df = find_duplicate_keys(
        chunks_df.select("owner", "text"), extract_anchors, ["anchor"], with_first=True
    )
    return (
        shared_anchors_df.repartition("owner")
        .groupBy("owner")
        .agg(F.collect_list("anchor").alias("shared"))
    )


def _sort_shards(
    chunks_df: DataFrame, shared_anchors_df: DataFrame, config: RepeatConfig
) -> DataFrame:
    """Return each shard's first occurrences, as runs if they may occur in another shard and otherwise as spans."""

    def sort_partition(rows: Iterator[tuple]) -> Iterator[Sequence]:
        for shard in batch_by_size(
            rows, lambda chunk: len(chunk[2]), config.shard_bytes
        ):
            yield from _sort_shard(sorted(shard), config.length)

    distinct_df = chunks_df.groupBy("owner").agg(
        F.min(F.struct("doc", "start", "text")).alias("piece")
    )
    return map_rows(
        distinct_df.join(shared_anchors_df, "owner", "left").select(
            "piece.*", "shared"
        ),
        sort_partition,
        _RUN_SCHEMA,
    )


def _sort_shard(chunks: list[tuple], window_size: int) -> Iterator[Sequence]:
    doc_keys, doc_offsets, texts, shared_by_chunk = zip(*chunks, strict=True)
    text = b"".join(texts)
    chunk_starts = np.cumsum([0, *map(len, texts[:-1])])
    is_complete = np.zeros(len(text), bool)
    needs_merge = np.zeros(len(text), bool)
    anchors = np.zeros(len(text), np.int64)
    for chunk_start, chunk, shared_anchors in zip(
        chunk_starts, texts, shared_by_chunk, strict=True
    ):
        window_slice = slice(chunk_start, chunk_start + len(chunk) - window_size + 1)
        is_complete[window_slice] = True
        if shared_anchors:
            anchors[window_slice] = chunk_anchors = compute_anchors(chunk, window_size)
            starts, shared_anchors = np.flatnonzero(
                mark_run_starts(chunk_anchors)
            ), set(shared_anchors)
            is_shared = [
                anchor in shared_anchors for anchor in chunk_anchors[starts].tolist()
            ]
            needs_merge[window_slice] = np.repeat(
                is_shared, np.diff(starts, append=len(chunk_anchors))
            )

    suffix_array = build_suffix_array(text, window_size)
    is_first = mark_first_occurrences(
        suffix_array,
        build_lcp_array(text, suffix_array, window_size) == window_size,
        is_complete,
    )

    def to_document_spans(starts: np.ndarray, ends: np.ndarray) -> list:
        chunk_idx = np.searchsorted(chunk_starts, starts, "right") - 1
        shift = (np.array(doc_offsets) - chunk_starts)[chunk_idx]
        return [
            pa.array(doc_keys, pa.binary()).take(chunk_idx),
            starts + shift,
            ends + shift,
        ]

    starts, ends = find_true_runs(is_first & ~needs_merge)
    yield [*to_document_spans(starts, ends), *[[None] * len(starts)] * 3]

    starts, ends, run_orders = _build_runs(
        is_first & needs_merge, anchors, suffix_array
    )
    run_texts = [
        text[start : end + window_size - 1]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    yield [*to_document_spans(starts, ends), anchors[starts], run_texts, run_orders]


def _build_runs(
    is_candidate: np.ndarray, anchor: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Group consecutive candidate windows by anchor and return each run's start, end and suffix array order."""
    is_boundary = mark_run_starts(anchor)
    starts, ends = find_true_runs(is_candidate, is_boundary)
    for run_id in np.flatnonzero(ends - starts > _WINDOWS_PER_RUN):
        is_boundary[starts[run_id] : ends[run_id] : _WINDOWS_PER_RUN] = True
    starts, ends = find_true_runs(is_candidate, is_boundary)
    run_ids = np.zeros(len(is_candidate), np.min_scalar_type(len(starts)))
    run_ids[is_candidate] = np.repeat(np.arange(len(starts)), ends - starts)
    positions = order[is_candidate.take(order)]
    positions = positions[np.argsort(run_ids.take(positions), kind="stable")]
    packed_offsets = (
        (positions - np.repeat(starts, ends - starts)).astype(np.uint8).tobytes()
    )
    bounds = np.cumsum(ends - starts).tolist()
    return (
        starts,
        ends,
        [
            packed_offsets[start:end]
            for start, end in zip([0, *bounds], bounds, strict=False)
        ],
    )


def _deduplicate_runs(runs_df: DataFrame) -> DataFrame:
    """Keep the earliest run for each anchor and text, so all copies of a passage are reduced to one run."""
    first_occurrence = F.min(F.struct("doc", "start", "order")).alias("first")
    return (
        runs_df.groupBy("anchor", "text")
        .agg(first_occurrence)
        .select("anchor", "text", "first.*")
    )


def _split_skewed_anchors(
    runs_df: DataFrame, config: RepeatConfig, checkpoint: Store
) -> DataFrame:
    """Explode the runs of skewed anchors into single windows, each using its own hash as the anchor."""
    window_counts_df = runs_df.groupBy("anchor").agg(
        F.sum(F.length("order")).alias("windows")
    )
    skewed_df = broadcast_if_small(
        checkpoint(
            window_counts_df.filter(F.col("windows") > config.crowd_windows).select(
                "anchor"
            )
        )
    )
    offsets = F.explode(F.sequence(F.lit(0), F.length("order") - 1))
    window = F.expr(f"substring(text, place + 1, {config.length})")
    window_cols = {
        "anchor": F.xxhash64(window),
        "text": window,
        "start": F.expr("start + place"),
        "order": F.lit(b"\0"),
    }
    exploded_df = (
        join_on_key(runs_df, skewed_df, ["anchor"], "left_semi")
        .withColumn("place", offsets)
        .withColumns(window_cols)
    )
    return join_on_key(runs_df, skewed_df, ["anchor"], "left_anti").unionByName(
        _deduplicate_runs(exploded_df)
    )


def _merge_shards(runs_df: DataFrame, window_size: int) -> DataFrame:
    """Return ``doc, start, end``: the spans of each run whose windows do not occur in an earlier run."""
    schema = arrow_schema_from_ddl(_SPAN_SCHEMA)

    def merge_group(runs: pa.Table) -> pa.Table:
        runs = runs.sort_by(
            [(name, "ascending") for name in ("anchor", "doc", "start")]
        )
        run_sizes = pc.binary_length(runs["order"]).to_numpy()
        run_offsets = np.cumsum(run_sizes) - run_sizes
        is_boundary = np.zeros(run_sizes.sum(), bool)
        is_boundary[run_offsets] = True
        starts, ends = find_true_runs(
            _mark_unseen_windows(runs, run_sizes, run_offsets, window_size), is_boundary
        )
        run_ids = np.searchsorted(run_offsets, starts, "right") - 1
        shift = (runs["start"].to_numpy() - run_offsets)[run_ids]
        return pa.table(
            [runs["doc"].take(run_ids), starts + shift, ends + shift], schema=schema
        )

    group_key = F.pmod(
        F.xxhash64("anchor"), F.lit(get_num_hash_groups(runs_df.sparkSession))
    )
    return (
        runs_df.withColumn("group", group_key)
        .groupBy("group")
        .applyInArrow(merge_group, _SPAN_SCHEMA)
    )


def _mark_unseen_windows(
    runs: pa.Table, run_sizes: np.ndarray, run_offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask over the concatenated windows of sorted runs, marking those not found in an earlier run."""
    anchor_starts = np.flatnonzero(mark_run_starts(runs["anchor"].to_numpy()))
    counts = np.diff(anchor_starts, append=len(run_sizes))
    run_ranks = np.arange(len(run_sizes)) - np.repeat(anchor_starts, counts)
    run_counts = np.repeat(counts, counts)
    is_unseen = np.repeat(run_counts == 1, run_sizes)

    text = b"".join(runs["text"].to_pylist())
    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(text, np.uint8), window_size
    )
    run_ids = np.repeat(np.arange(len(run_sizes), dtype=np.int32), run_sizes)[
        ~is_unseen
    ]
    window_idx = (
        run_offsets.astype(np.int32)[run_ids]
        + np.frombuffer(b"".join(runs["order"].to_pylist()), np.uint8)[~is_unseen]
    )
    positions = window_idx + run_ids * (window_size - 1)
    # Materialized windows use far more memory than their runs, so merge one hash bucket at a time.
    n_buckets = len(run_ids) * window_size // _MERGED_BYTES + 1
    bucket_ids = _assign_hash_buckets(text, positions, window_size, n_buckets)
    for idx in (
        np.flatnonzero(bucket_ids == bucket_id) for bucket_id in range(n_buckets)
    ):
        bucket_runs = run_ids[idx]
        is_unseen[
            window_idx[
                idx[
                    merge_runs(
                        windows[positions[idx]],
                        bucket_runs,
                        run_ranks[bucket_runs],
                        run_counts[bucket_runs],
                    )
                ]
            ]
        ] = True
    return is_unseen


def _assign_hash_buckets(
    text: bytes, positions: np.ndarray, window_size: int, n_buckets: int
) -> np.ndarray:
    """Bucket each window by a hash of all its bytes, since windows in templated text often differ only in the middle."""
    uint64_windows = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    hashes = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, window_size - 8, 8), window_size - 8):
        hashes += uint64_windows[offset:][positions]
        hashes *= HASH_MULTIPLIER
    hashes >>= np.uint64(32)
    return hashes.astype(np.uint32) % n_buckets
