"""Size-based broadcast and repartitioning helpers. None of them triggers a job or changes a result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 8 << 20

# Spark does not create input splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20
# Parsing this much compressed text outweighs the overhead of starting a task.
_TEXT_BYTES_PER_TASK = 128 << 10


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate for ``df``, based on file sizes. An unknown size is reported as very large."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the estimated size of ``df`` is known and within the limit."""
    return estimated_bytes(df) <= limit_bytes


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint only if ``df`` is within the limit. Larger inputs fall back to a shuffle join."""
    return F.broadcast(df) if is_small(df, limit_bytes) else df


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition text rows whose source files are too small to give every core an input split.

    JSON and CSV compress tenfold in Parquet, so a small file can be expensive to parse. Larger inputs are unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(cores, size_bytes // _TEXT_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and 2 * size_bytes < cores * _MIN_SPLIT_BYTES
        else df
    )
