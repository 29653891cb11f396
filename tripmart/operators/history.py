"""Build change history from full snapshots exported at every load.

Rows are deduplicated before any window or join, so those see at most one row per key and load.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.frames import create_report_df
from tripmart.operators.batches import get_batch_numbers
from tripmart.operators.dedup import latest_per_key
from tripmart.operators.sizing import broadcast_if_small


def get_new_versions(
    snapshot: DataFrame,
    history: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return snapshot rows that are new or differ from their key's latest version, with the next ``version_no``."""
    latest = latest_per_key(history, key_cols, ["version_no"]).select(
        *key_cols, "version_no", F.struct(*value_cols).alias("_held")
    )
    return (
        snapshot.select(*key_cols, *value_cols)
        .distinct()
        .join(latest, list(key_cols), "left")
        .filter(~F.struct(*value_cols).eqNullSafe(F.col("_held")))
        .select(
            *key_cols, (F.zeroifnull("version_no") + 1).alias("version_no"), *value_cols
        )
    )


def build_validity_ranges(
    snapshots: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    load_col: str,
) -> DataFrame:
    """Build SCD Type 2 history: one row per maximal run of consecutive loads in which a key has the same values.

    ``valid_to_load`` is the first load after the range. If there is none, it is null and ``is_current`` is
    true. A key that is missing from a load starts a new range when it reappears.
    """
    loads = get_batch_numbers(snapshots, load_col)
    load_type = snapshots.schema[load_col].dataType.simpleString()
    load_pairs = zip_longest(loads, loads[1:])
    next_loads = create_report_df(
        snapshots.sparkSession, load_pairs, f"{load_col} {load_type}, _next {load_type}"
    )
    deduped = (
        snapshots.select(*key_cols, load_col, *value_cols)
        .distinct()
        .join(broadcast_if_small(next_loads), load_col)
    )

    window = Window.partitionBy(*key_cols).orderBy(load_col)
    expected = F.lag(F.struct(F.col("_next").alias(load_col), *value_cols)).over(window)
    flagged = deduped.withColumn(
        "_continues", expected.eqNullSafe(F.struct(load_col, *value_cols))
    )
    return (
        flagged.withColumn("_stretch", F.count_if(~F.col("_continues")).over(window))
        .groupBy(*key_cols, "_stretch", *value_cols)
        .agg(
            F.min(load_col).alias("valid_from_load"),
            F.max_by("_next", load_col).alias("valid_to_load"),
        )
        .select(
            *key_cols,
            "valid_from_load",
            "valid_to_load",
            F.isnull("valid_to_load").alias("is_current"),
            *value_cols,
        )
    )
