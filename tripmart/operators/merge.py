"""Insert-only merges, upserts and primary key validation for incoming batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.names import quoted
from tripmart.operators.joins import join_on_key
from tripmart.operators.sizing import broadcast_if_small
from tripmart.scratch import materialize
from tripmart.storage import StoragePath


def has_non_null_key(key: Sequence[str]) -> Column:
    """Return a condition that is true when no key column is null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key))


def get_rows_to_insert(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    batch_column: str | None = None,
    scratch_dir: StoragePath | None = None,
) -> DataFrame:
    """Return the source rows whose key is not in the target (an insert-only merge), without deduplicating them.

    If the source holds several batches, ordered by ``batch_column``, each key is inserted only from its
    earliest batch, as if the batches were merged sequentially.

    Only keys are shuffled to find those that occur on both sides or in several batches. These conflicting
    keys are normally few enough to broadcast, which avoids shuffling the rows, however skewed they are.
    The keys are materialized in ``scratch_dir``, or in the default scratch space.
    """
    batch_order = F.lit(0) if batch_column is None else F.col(batch_column)
    all_keys = source_df.select(*key, batch_order.alias("_turn")).unionByName(
        target_df.select(*key), allowMissingColumns=True
    )
    key_stats = all_keys.groupBy(*key).agg(
        F.min("_turn").alias("_first"),
        F.max("_turn").alias("_last"),
        F.bool_or(F.isnull("_turn")).alias("_stored"),
    )
    conflicting_keys = materialize(
        key_stats.filter("_first < _last OR (_stored AND _first IS NOT NULL)"),
        scratch_dir,
    )
    key_already_exists = F.col("_stored") | (batch_order > F.col("_first"))
    return join_on_key(
        source_df,
        broadcast_if_small(conflicting_keys),
        key,
        "left_anti",
        key_already_exists,
    )


def upsert_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    replaced_keys: DataFrame,
) -> DataFrame:
    """Return the source rows plus the target rows whose key is not in ``replaced_keys``. Matching is null-safe."""
    unchanged_df = join_on_key(
        target_df,
        broadcast_if_small(replaced_keys.select(*key).distinct()),
        key,
        "left_anti",
    )
    return unchanged_df.unionByName(source_df, allowMissingColumns=True)


@dataclass(frozen=True)
class KeyViolations:
    """Counts of a batch's primary key violations. Falsy if there are none."""

    keyless_rows: int
    repeated_keys: int
    stored_keys: int

    def __bool__(self) -> bool:
        return bool(self.keyless_rows or self.repeated_keys or self.stored_keys)

    def __str__(self) -> str:
        reasons = {
            "rows without a key": self.keyless_rows,
            "keys repeated in the batch": self.repeated_keys,
            "keys already stored": self.stored_keys,
        }
        return ", ".join(
            f"{reason}: {count}" for reason, count in reasons.items() if count
        )


def find_key_violations(
    source_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> KeyViolations:
    """Check a batch against a table's primary key, in one aggregation over the keys of both."""
    source_keys = source_df.select(*key, F.lit(True).alias("_offered"))
    all_keys = source_keys.unionByName(
        target_df.select(*key, F.lit(False).alias("_offered"))
    )
    key_stats = all_keys.groupBy(*key).agg(
        F.count_if("_offered").alias("_new"), F.count("*").alias("_all")
    )
    has_key = has_non_null_key(key)
    source_count = F.col("_new")
    violation_counts = key_stats.filter(source_count > 0).agg(
        F.zeroifnull(F.sum(F.when(~has_key, source_count))),
        F.count_if(has_key & (source_count > 1)),
        F.count_if(has_key & (F.col("_all") > source_count)),
    )
    return KeyViolations(*violation_counts.first())
