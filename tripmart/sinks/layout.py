"""Physical table layouts: time partitioning and hash bucketing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.names import ColumnOrName, quoted
from tripmart.functions.times import truncate_to_day, truncate_to_month


@dataclass(frozen=True)
class TimePartitioning:
    """Partitioning by the day or month of ``time``, with each file sorted by ``cluster_by``.

    The partition date is exposed as the extra column ``column``; filtering on it prunes partitions. Sorting
    narrows the Parquet min/max statistics of the clustering columns, so filters on them skip row groups and pages.
    Rows with a null timestamp share one partition. ``within`` lists optional parent partition columns,
    whose values must be plain strings that need no path escaping.
    """

    column: str
    time: str
    unit: Literal["day", "month"] = "day"
    cluster_by: Sequence[str] = ()
    within: Sequence[str] = ()

    column_type: ClassVar[str] = "date"

    def date_of(self, timestamp: ColumnOrName) -> Column:
        """Return the partition date for a timestamp."""
        return (
            truncate_to_day(timestamp)
            if self.unit == "day"
            else truncate_to_month(timestamp)
        )

    def value(self) -> Column:
        """Return the expression that computes the partition column."""
        return self.date_of(self.time)

    def folder(self, partition_date: date | str | None, *parent_values: str) -> str:
        """Return the Hive-style relative path that Spark writes a partition to."""
        parent_dirs = (
            f"{name}={value}/"
            for name, value in zip(self.within, parent_values, strict=True)
        )
        return f"{''.join(parent_dirs)}{self.column}={partition_date or '__HIVE_DEFAULT_PARTITION__'}"


@dataclass(frozen=True)
class HashBucketing:
    """Hash bucketing on ``key``, with one directory per bucket so that a merge rewrites only affected buckets."""

    key: Sequence[str]
    count: int

    column: ClassVar[str] = "_bucket"
    column_type: ClassVar[str] = "integer"
    cluster_by: ClassVar[Sequence[str]] = ()
    within: ClassVar[Sequence[str]] = ()

    def value(self) -> Column:
        """Return the expression that computes the bucket ID."""
        return F.pmod(F.hash(*map(quoted, self.key)), F.lit(self.count))

    def folder(self, bucket: int) -> str:
        """Return the name of the directory that Spark writes a bucket to."""
        return f"{self.column}={bucket}"


Layout = TimePartitioning | HashBucketing


def repartition_for_write(
    df: DataFrame, partition_columns: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and sort rows so that each output partition is written as a few large files.

    This takes one shuffle at any data volume, with AQE splitting large partitions across tasks. AQE measures
    compressed size, so it would miss skew from millions of identical rows. A temporary monotonically increasing
    ID keeps those rows from compressing away and keeps adjacent source rows together in the output files.
    """
    indexed_df = df.withColumn("_serial", F.monotonically_increasing_id())
    return (
        indexed_df.hint("rebalance", *partition_columns)
        .sortWithinPartitions(*partition_columns, *order_by, "_serial")
        .drop("_serial")
    )
