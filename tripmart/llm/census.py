"""Find hashes that occur more than once in a corpus.

A corpus yields a hash every few words and nearly all are unique, so records are packed many to a row for the
shuffle. A record consists of a key, a 16-byte owner and optional payload fields, all stored as 64-bit words.
Records with the same key are ordered by owner, then payload.

Each task first groups a batch of records on the map side. Records after the first for a key are duplicates
regardless of the rest of the corpus, so they are salted to avoid skew. Even a hot key found in a third of all
documents therefore sends only one record per batch to its hash group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.arrays import HASH_MULTIPLIER, mark_run_starts
from tripmart.llm.tasks import (
    arrow_schema_from_ddl,
    batch_by_size,
    get_num_hash_groups,
    map_rows,
)

_RECORDS_PER_BUNDLE = 1 << 18
_OWNER_WORDS = 2


def find_duplicate_keys(
    rows: DataFrame,
    extract_records: Callable[..., Sequence[np.ndarray]],
    key: Sequence[str],
    payload: Sequence[str] = (),
    *,
    with_first: bool,
) -> DataFrame:
    """Return ``*key, owner, *payload`` for each record that shares its key with an earlier record.

    The first column of ``rows`` is the owner. ``extract_records`` takes the remaining columns and returns the row's
    records as 64-bit integer arrays, one per name in ``key`` and ``payload``. Identical records count as one, though
    they may be returned twice. ``with_first`` also includes the first record of each duplicated key.
    """
    num_groups = get_num_hash_groups(rows.sparkSession)
    key_width = len(key)
    record_width = key_width + _OWNER_WORDS + len(payload) + 1
    ddl = ", ".join(
        [
            *(f"{name} long" for name in key),
            "owner binary",
            *(f"{name} long" for name in payload),
        ]
    )
    schema = arrow_schema_from_ddl(ddl)

    def map_partition(partition: Iterator[tuple]) -> Iterator[Sequence]:
        packed_records = (
            _pack_records(owner, extract_records(*values), key_width)
            for owner, *values in partition
        )
        for batch in batch_by_size(
            filter(len, packed_records), len, _RECORDS_PER_BUNDLE
        ):
            yield _partition_records(
                *_mark(np.concatenate(batch), key_width, with_first), num_groups
            )

    def reduce_group(table: pa.Table) -> pa.Table:
        records = np.frombuffer(
            b"".join(table["records"].to_pylist()), np.uint64
        ).reshape(-1, record_width)
        records, _ = _mark(records, key_width, with_first)
        duplicates = records[records[:, -1] == 1, :-1]
        owners = duplicates[:, key_width : key_width + _OWNER_WORDS].astype(">u8")
        columns = list(duplicates.view(np.int64).T)
        columns[key_width : key_width + _OWNER_WORDS] = [
            _serialize_row_ranges(owners, np.arange(len(owners) + 1))
        ]
        return pa.table(columns, schema=schema)

    # A record's hash group depends on its batch, so a retried task must read its rows in the same order.
    sorted_df = rows.sortWithinPartitions(rows.columns[0])
    return (
        map_rows(sorted_df, map_partition, "group long, records binary")
        .groupBy("group")
        .applyInArrow(reduce_group, ddl)
    )


def _pack_records(
    owner: bytes, columns: Sequence[np.ndarray], key_width: int
) -> np.ndarray:
    """Pack records into a matrix, one per row, reserving the last column for the duplicate flag."""
    records = np.zeros((len(columns[0]), len(columns) + _OWNER_WORDS + 1), np.uint64)
    records[:, key_width : key_width + _OWNER_WORDS] = np.frombuffer(owner, ">u8")
    for i, column in enumerate(columns):
        records[:, i if i < key_width else i + _OWNER_WORDS] = column.view(np.uint64)
    return records


def _mark(
    records: np.ndarray, key_width: int, with_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct records with duplicate keys flagged, and a mask of all but the first record per key."""
    records = records.take(np.argsort(records[:, 0]), axis=0)
    is_run_start = mark_run_starts(records[:, 0])
    is_unique = is_run_start & np.roll(is_run_start, -1)
    # Only the few records that share a first column need a full sort. Among identical records, flagged ones sort first.
    candidates = records[~is_unique]
    candidates = candidates[np.lexsort((~candidates[:, -1], *candidates[:, -2::-1].T))]
    candidates = candidates[mark_run_starts(candidates[:, :-1])]
    is_duplicate = ~mark_run_starts(candidates[:, :key_width])
    candidates[:, -1] |= (
        (is_duplicate | np.roll(is_duplicate, -1)) if with_first else is_duplicate
    )
    return np.concatenate([candidates, records[is_unique]]), np.pad(
        is_duplicate, (0, is_unique.sum())
    )


def _partition_records(
    records: np.ndarray, salt_mask: np.ndarray, num_groups: int
) -> tuple[np.ndarray, pa.Array]:
    """Hash-partition the records and return the non-empty group ids with each group's serialized records."""
    partition_keys = records[:, 0].copy()
    partition_keys[salt_mask] = records[salt_mask, :-1].sum(axis=1)
    group_ids = (
        (partition_keys * HASH_MULTIPLIER >> np.uint64(32)) % np.uint64(num_groups)
    ).view(np.int64)
    order = np.argsort(group_ids)
    group_ids = group_ids[order]
    starts = np.flatnonzero(mark_run_starts(group_ids))
    return group_ids[starts], _serialize_row_ranges(
        records.take(order, axis=0), np.append(starts, len(order))
    )


def _serialize_row_ranges(matrix: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize the rows between each pair of consecutive bounds into one binary value."""
    offsets = (bounds * matrix.shape[1] * matrix.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
