"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.names import ColumnOrName


def first_per_key(
    df: DataFrame, key_cols: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in the given order. Null keys are treated as equal.

    Spark plans this filter as a window group limit before and after the shuffle, so each task emits at
    most one row per key and hot keys cause no skew. Put the most selective key column first, since the
    sorts compare it before the others.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[ColumnOrName], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version_cols`` values per key. Nulls are treated as oldest."""
    return first_per_key(
        df, key_cols, [F.desc_nulls_last(name) for name in version_cols]
    )
