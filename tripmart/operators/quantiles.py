"""Exact medians computed without buffering a whole group in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(df: DataFrame, key: Sequence[str], value_column: str) -> DataFrame:
    """Return the median of ``value_column`` per key, ignoring nulls. An even count gives the lower middle value.

    Values are pre-aggregated before the shuffle, so the window runs over a key's distinct values, not its rows.
    This suits low-cardinality measures, such as durations in whole seconds.
    """
    window = Window.partitionBy(*key)
    value_counts = (
        df.filter(F.isnotnull(value_column)).groupBy(*key, value_column).count()
    )
    is_at_least_median = F.sum("count").over(window.orderBy(value_column)) * 2 >= F.sum(
        "count"
    ).over(window)
    upper_half = value_counts.withColumn("_reached", is_at_least_median).filter(
        "_reached"
    )
    return upper_half.groupBy(*key).agg(F.min(value_column).alias(value_column))
