"""Replay a table in its original ingestion batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.names import quoted
from tripmart.scratch import materialize

MOST_BATCHES = 100_000


def get_batch_numbers(df: DataFrame, batch_col: str) -> list:
    """Return the distinct non-null values of a load or run number column, in ascending order.

    Raises ``ValueError`` if there are more than ``MOST_BATCHES`` values, which suggests the wrong column was passed.
    """
    rows = (
        df.select(batch_col)
        .dropna()
        .distinct()
        .orderBy(batch_col)
        .take(MOST_BATCHES + 1)
    )
    if len(rows) > MOST_BATCHES:
        raise ValueError(
            f"{batch_col} has more than {MOST_BATCHES} values, so it does not number batches"
        )
    return [row[0] for row in rows]


def split_batches(df: DataFrame, batch_col: str) -> Iterator[tuple[int, DataFrame]]:
    """Yield each batch number with its rows, in ascending order.

    The table is first materialized and partitioned by batch to avoid a full scan per batch.
    """
    partitioned = materialize(df, partition_by=batch_col).select(
        *map(quoted, df.columns)
    )
    for batch_number in get_batch_numbers(partitioned, batch_col):
        yield batch_number, partitioned.filter(F.col(batch_col) == batch_number)
