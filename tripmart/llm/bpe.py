"""Byte-level BPE tokenization that encodes each distinct word in the corpus exactly once.

1. Consecutive documents are batched into blocks and split into pre-tokens, or words. Each block is
   dictionary-encoded as its distinct words plus a word index for every position (the ``layout`` column).
2. The words of all blocks are shuffled by hash. Each word is sent once per block regardless of its frequency, so
   common words do not become hot keys. The receiving task encodes a word once and caches the result.
3. The token ids are joined back to their blocks and reassembled in document order.

Decoding joins the ids to a broadcast table of token bytes. Special tokens are treated as ordinary text. Words and
ids are packed many to a row, which keeps the total size of the three shuffles close to that of the compressed corpus.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tripmart.llm.arrays import mark_run_starts, hash_words
from tripmart.llm.documents import sanitize_text, unpack_with_results
from tripmart.llm.tasks import (
    array_udf,
    batch_by_size,
    get_num_hash_groups,
    map_rows,
    iter_rows,
    use_small_batches,
)
from tripmart.operators.sizing import repartition_for_parsing

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary is broadcast to every executor. The largest public ones are only a few megabytes.
MAX_RANK_FILE_BYTES = 32 << 20

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_DOCUMENTS_PER_BATCH = 256
_RESPONSE_BYTES = 1 << 20
_BLOCK_SCHEMA = "block long, words binary, layout binary, lengths array<long>"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to merge rank, which is also the token id, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if regex.compile(self.pattern).groups:
            raise ValueError("the split pattern must not capture groups")

    @classmethod
    def load(
        cls, path: str | os.PathLike | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file with a base64 token and rank per line. Defaults to the 50k vocabulary in ``TOKENIZER_DIR``."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        if rank_file.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{rank_file} is too large for a vocabulary")
        entries = (
            line.split() for line in rank_file.read_bytes().splitlines() if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest unsigned dtype that fits every id and leaves its maximum free as an end-of-word sentinel."""
        return np.min_scalar_type(max(self.ranks.values()) + 1)

    def token_table(self) -> pa.RecordBatch:
        """Return a ``token_id, token`` lookup table that maps each id to its bytes."""
        ids = pa.array(self.ranks.values(), pa.int32())
        tokens = pa.array(self.ranks.keys(), pa.binary())
        return pa.record_batch({"token_id": ids, "token": tokens})


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, block_bytes: int = 16 << 20
) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``token_ids``. Null or empty text produces no tokens.

    Other columns pass through, except that an existing ``token_ids`` is overwritten. A task holds ``block_bytes`` of
    text in memory at a time, or a single document if that is larger.
    """
    use_small_batches(docs_df.sparkSession)
    passthrough = (
        F.struct("*").withField("token_ids", F.lit(0)).dropFields("text").alias("row")
    )
    input_df = repartition_for_parsing(docs_df).select(
        passthrough, sanitize_text().alias("text")
    )
    row_type = input_df.schema["row"].dataType
    pattern = vocabulary.pattern
    # Sort deterministically so that a retried task builds the same blocks.
    sorted_df = input_df.withColumn(
        "order", F.xxhash64("text", F.to_json("row"))
    ).sortWithinPartitions("order")
    blocks_df = sorted_df.drop("order").mapInArrow(
        lambda batches: _build_blocks(batches, pattern, block_bytes),
        StructType.fromDDL(_BLOCK_SCHEMA).add("rows", ArrayType(row_type)),
    )
    # The word and layout branches both reuse this shuffle, so texts are pre-tokenized only once.
    blocks_df = blocks_df.repartition("block")
    num_groups = get_num_hash_groups(docs_df.sparkSession)
    id_type = vocabulary.id_type
    word_ids_df = _encode_words(_partition_words(blocks_df, num_groups), vocabulary)
    ids_df = word_ids_df.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("group", "ids")))["ids"].alias("ids")
    )
    encoded_df = blocks_df.join(ids_df.hint("merge"), "block", "left").mapInArrow(
        lambda batches: _assemble_token_ids(batches, num_groups, id_type),
        StructType().add("row", row_type).add("token_ids", ArrayType(IntegerType())),
    )
    return unpack_with_results(encoded_df, "token_ids")


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode the token ids in ``ids_column`` into a binary ``decoded`` column, replacing any existing one.

    A null or empty list decodes to empty bytes, and a null or unknown id to the replacement character. This is a
    broadcast hash join with the token table, vectorized per batch in Arrow because exploding to one Spark row per
    token costs more than the entire encoding.
    """
    token_table = df.sparkSession.sparkContext.broadcast(vocabulary.token_table())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        indices = pc.index_in(id_lists.flatten(), token_table.value["token_id"])
        tokens = (
            token_table.value["token"]
            .take(indices)
            .fill_null("\N{REPLACEMENT CHARACTER}".encode())
        )
        offsets = np.append(0, np.cumsum(pc.list_value_length(id_lists).fill_null(0)))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    return df.withColumn("decoded", array_udf(decode_batch, "binary")(ids_column))


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by merging its lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Linked list of parts by start offset: each part's end (0 if none starts there) and the previous part's start.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    pairs = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(pairs)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(pairs, (rank, start, ends[end]))
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(pairs, (rank, prev_starts[start], end))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _build_blocks(
    batches: Iterator[pa.RecordBatch], pattern: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block_index, block_batches in enumerate(
        batch_by_size(batches, lambda batch: batch.nbytes, block_bytes)
    ):
        rows = pa.concat_arrays([batch["row"] for batch in block_batches])
        words, word_indices, lengths = _compress_block(
            *_pretokenize(block_batches, pattern)
        )
        # Hash the words into the block id, so token ids for other words fail to join instead of being misassigned.
        block_id = (
            xxhash.xxh3_64_intdigest(
                words, TaskContext.get().partitionId() << 32 | block_index
            )
            >> 1
        )
        columns = {
            "block": [block_id],
            "words": [words],
            "layout": [word_indices],
            "lengths": [lengths],
        }
        yield pa.record_batch(
            {**columns, "rows": pa.ListArray.from_arrays([0, len(rows)], rows)}
        )


def _pretokenize(
    batches: list[pa.RecordBatch], pattern: str
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the distinct words and each text's word indices. Empties ``batches`` to free memory."""
    find_words = regex.compile(pattern).findall
    word_to_index = defaultdict(count().__next__)
    doc_word_indices = []
    while batches:
        for (text,) in iter_rows([batches.pop(0)["text"]]):
            doc_word_indices.append(
                np.fromiter(
                    map(word_to_index.__getitem__, find_words(text, concurrent=False)),
                    np.uint32,
                )
            )
    return pa.array(list(word_to_index), pa.binary()), doc_word_indices


def _compress_block(
    words: pa.Array, doc_word_indices: list[np.ndarray]
) -> tuple[bytes, bytes, list[int]]:
    """Compress a block. Indexing words by frequency and splitting byte planes gives about 12 bits per position."""
    counts = np.zeros(len(words), np.int64)
    for word_indices in doc_word_indices:
        np.add.at(counts, word_indices, 1)
    order = np.argsort(-counts, kind="stable")
    new_indices = np.argsort(order).astype(np.uint32)
    for word_indices in doc_word_indices:
        word_indices[:] = new_indices[word_indices]
    byte_planes = (
        np.concatenate(doc_word_indices, dtype="<u4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T.tobytes()
    )
    packed_words = _SEPARATOR.join([*words.take(order).to_pylist(), b""])
    return (
        zstandard.compress(packed_words, 1),
        zstandard.compress(byte_planes, 1),
        list(map(len, doc_word_indices)),
    )


def _group_words_by_hash(
    compressed: bytes, num_groups: int
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return a block's words, the indices that sort them by hash group, and the sorted groups.

    Words are sent for encoding in this order, and their token ids are returned in the same order.
    """
    words = zstandard.decompress(compressed).split(_SEPARATOR)[:-1]
    group_ids = hash_words(words) % num_groups
    order = np.argsort(group_ids, kind="stable")
    return words, order, group_ids[order]


def _partition_words(blocks_df: DataFrame, num_groups: int) -> DataFrame:
    """Hash-partition each block's words into rows of ``group, block, words``."""

    def split_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, compressed in (
            row
            for batch in batches
            for row in iter_rows([batch["block"], batch["words"]])
        ):
            words, order, group_ids = _group_words_by_hash(compressed, num_groups)
            if words:
                starts = np.flatnonzero(mark_run_starts(group_ids))
                parts = [
                    _SEPARATOR.join(map(words.__getitem__, part.tolist()))
                    for part in np.split(order, starts[1:])
                ]
                yield pa.record_batch(
                    {
                        "group": group_ids[starts],
                        "block": [block_id] * len(parts),
                        "words": parts,
                    }
                )

    return blocks_df.mapInArrow(split_by_group, "group long, block long, words binary")


def _encode_words(words_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode words into rows of ``group, block, ids``, in input order, with a sentinel after each word's ids."""
    ranks = words_df.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    id_type = vocabulary.id_type
    sentinel = np.iinfo(id_type).max

    def encode_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for group_id, group_rows in groupby(rows, itemgetter(0)):
            cache: dict[bytes, bytes] = {}
            for _, block_id, packed_words in group_rows:
                words = packed_words.split(_SEPARATOR)
                for word in set(words).difference(cache):
                    cache[word] = np.array(
                        [*encode_word(word, ranks.value), sentinel], id_type
                    ).tobytes()
                yield group_id, block_id, b"".join(map(cache.__getitem__, words))

    def encode_partition(rows: Iterator[tuple]) -> Iterator[Sequence]:
        for batch in batch_by_size(
            encode_rows(rows), lambda row: len(row[2]), _RESPONSE_BYTES
        ):
            yield list(zip(*batch, strict=True))

    # Encoding is CPU-heavy for the data size, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = int(words_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = words_df.repartition(num_partitions, "group").sortWithinPartitions(
        "group"
    )
    return map_rows(
        partitioned_df, encode_partition, "group long, block long, ids binary"
    )


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch], num_groups: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_struct_array()):
        ids_by_word = _collect_word_token_ids(
            block["words"].as_py(), block["ids"].as_py() or [], num_groups, id_type
        )
        byte_planes = np.frombuffer(
            zstandard.decompress(block["layout"].as_py()), np.uint8
        ).reshape(4, -1)
        rows = block["rows"].values
        doc_offsets = np.append(0, np.cumsum(block["lengths"].values.to_numpy()))
        for start in range(0, len(rows), _DOCUMENTS_PER_BATCH):
            offsets = doc_offsets[start : start + _DOCUMENTS_PER_BATCH + 1]
            ordered_ids = ids_by_word.take(
                byte_planes[:, offsets[0] : offsets[-1]].T.flatten().view("<u4")
            )
            token_ids = pa.ListArray.from_arrays(
                ordered_ids.offsets.take(offsets - offsets[0]), ordered_ids.values
            )
            yield pa.record_batch(
                {"row": rows.slice(start, _DOCUMENTS_PER_BATCH), "token_ids": token_ids}
            )


def _collect_word_token_ids(
    words: bytes, packed_ids: list[bytes], num_groups: int, id_type: np.dtype
) -> pa.ListArray:
    """Return the token ids of each distinct word in a block."""
    order = _group_words_by_hash(words, num_groups)[1]
    ids = np.frombuffer(b"".join(packed_ids), id_type)
    is_sentinel = ids == np.iinfo(id_type).max
    ends = np.flatnonzero(is_sentinel)
    if len(ends) != len(order):
        raise RuntimeError("the documents changed while they were being encoded")
    offsets = np.append(0, ends - np.arange(len(ends)))
    return pa.ListArray.from_arrays(offsets, ids[~is_sentinel].astype(np.int32)).take(
        np.argsort(order)
    )
