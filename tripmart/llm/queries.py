"""Queries that run each corpus operator with default settings on a full table from a directory of Parquet tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bpe import Vocabulary, decode, encode
from tripmart.llm.chat import format_conversations, parse_marked_turns, unescape
from tripmart.llm.decontamination import find_contamination
from tripmart.llm.documents import sanitize_text
from tripmart.llm.jaccard import find_similar_groups
from tripmart.llm.license_templates import NAME
from tripmart.llm.licenses import scan_licenses
from tripmart.llm.quality import evaluate_documents
from tripmart.llm.sharding import assign_shards
from tripmart.llm.suffix_dedup import find_repeats
from tripmart.llm.tasks import batch_by_size, map_rows
from tripmart.llm.unit_dedup import find_repeated_units
from tripmart.llm.warc import Archive, list_captures
from tripmart.llm.warc_files import read_warc, write_warc
from tripmart.scratch import get_scratch_root
from tripmart.sources.parquet import read_table

SHARDS = 40

_CONVERSATIONS_PER_BATCH = 4096
_CHAT_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, returning digests of its turns and of the text included in the loss.

    Hashing is order-dependent, so all segments of a long conversation are streamed through a single task.
    """

    def digest_partition(rows: Iterator[tuple]) -> Iterator[Sequence]:
        digests = (
            (conv_id, *_digest_segments(segments))
            for conv_id, segments in groupby(rows, itemgetter(0))
        )
        for batch in batch_by_size(digests, lambda _: 1, _CONVERSATIONS_PER_BATCH):
            yield list(zip(*batch, strict=True))

    segments_df = format_conversations(conversations)
    multi_segment_df = (
        segments_df.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    short_df, long_df = (
        df.select("conv_id", "formatted", "turns")
        for df in (segments_df.filter("whole"), multi_segment_df)
    )
    return map_rows(short_df, digest_partition, _CHAT_DIGEST_SCHEMA).union(
        map_rows(long_df, digest_partition, _CHAT_DIGEST_SCHEMA)
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter decision and line removal statistics."""
    return evaluate_documents(read_table(spark, sf_dir, "documents")).drop("clean_text")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents contaminated by a benchmark item, with the item, score and matching passage."""
    return find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using an 80% Jaccard threshold on five-word shingles."""
    groups_df = find_similar_groups(read_table(spark, sf_dir, "documents"))
    return groups_df.select("doc_id", "n_shingles", "component_id", "class_id")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    vocabulary = Vocabulary.load()
    encoded_df = encode(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary
    )
    token_ids_str = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return decode(encoded_df, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with duplicate lines and line fragments removed, along with their positions."""
    return find_repeated_units(read_table(spark, sf_dir, "documents"))


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return where each document names the three most common licenses, all licenses found, and their word coverage."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    name_matches = F.filter("matches", lambda match: match["kind"] == NAME)
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start_word"]).alias("first_word"),
        F.array_max(name_matches["start_word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.col("coverage").alias("score"),
    )


def mixed_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards, balanced by row count and stratified by source."""
    text = sanitize_text().cast("binary")
    metadata_cols = (
        (F.length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        read_table(spark, sf_dir, "documents").select(
            "doc_id", "source", *metadata_cols
        ),
        SHARDS,
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 100-byte substrings, and a digest of the rest."""
    return find_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, rebuild WARC files from the archive, and list the captures read back from those files."""
    with get_scratch_root(spark).temporary_folder("warc") as temp_dir:
        archive = Archive.of_pages(read_table(spark, sf_dir, "pages")).save(
            f"{temp_dir}/archive"
        )
        write_warc(archive.records(), f"{temp_dir}/files")
        return list_captures(read_warc(spark, f"{temp_dir}/files")).drop("uri")


def _digest_segments(segments: Iterator[tuple]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, formatted, spans in segments:
        turns = parse_marked_turns(formatted)
        loss_text = "".join(
            unescape(formatted[span["text_start"] : span["text_end"]])
            for span in spans
            if span["loss"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
