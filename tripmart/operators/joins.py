"""Joins that tolerate unexpectedly large inputs and skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.names import quoted
from tripmart.operators.sizing import broadcast_if_small


def union_by_name(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Join on identically named columns with null-safe equality, keeping the left side's key columns.

    Also use this to join rows back to their own aggregate. A plain equality would reuse the aggregate's
    partitioning, and adaptive query execution splits a skewed key only if it shuffles both sides.
    """
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    keys_match = F.expr(
        " AND ".join(f"{quoted(a)} <=> {quoted(b)}" for a, b in right_aliases.items())
    )
    on = keys_match if condition is None else keys_match & condition
    return left.join(right.withColumnsRenamed(right_aliases), on, how).drop(
        *right_aliases.values()
    )


def join_dimension_roles(
    facts: DataFrame, dimension: DataFrame, key: str, roles: Mapping[str, str]
) -> DataFrame:
    """Join a role-playing dimension once per role, dropping facts that are unmatched in any role.

    ``roles`` maps each role to the fact table's foreign key to ``key``. The dimension's other columns
    are added as ``<role>_<column>``.
    """
    dimension = broadcast_if_small(dimension)
    for role, foreign_key in roles.items():
        role_columns = [
            "_role_key" if name == key else f"{role}_{name}"
            for name in dimension.columns
        ]
        facts = facts.join(
            dimension.toDF(*role_columns), F.col(foreign_key) == F.col("_role_key")
        ).drop("_role_key")
    return facts
