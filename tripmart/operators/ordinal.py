"""Distributed row numbering that avoids a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.joins import join_on_key
from tripmart.scratch import materialize


def with_ordinal(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based, gapless row number in ``order_by`` order, restarting for each ``group_by`` group.

    ``row_number`` would sort a whole group in one task. Instead, the rows are range-partitioned and
    numbered within each partition, and only the per-partition row counts go through a window.
    """
    sort_columns = [*group_by, *order_by]
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    # Range boundaries are sampled, so the counts and the rows must be read from the same materialized copy.
    numbered_df = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = numbered_df.groupBy("_range", *group_by).agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*group_by).orderBy("_range")
    ) - F.col("_rows")
    offsets = partition_stats.select(
        "_range", *group_by, (preceding_rows - F.col("_first")).alias("_shift")
    )
    joined_df = join_on_key(numbered_df, offsets, ["_range", *group_by], "inner")
    return joined_df.withColumn(output_column, F.col("_serial") + F.col("_shift")).drop(
        "_range", "_serial", "_shift"
    )
