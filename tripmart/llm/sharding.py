"""Stratified sharding: each shard preserves the source distribution of the full corpus.

Rows are ranked within each source by a seeded hash. Sorting all rows by fractional rank interleaves the sources
proportionally, so any contiguous range matches the overall distribution. The sorted rows are then split into equal
shards. Both rankings use range partitioning to handle skew: a source with a third of all rows spans many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.documents import unpack_with_results
from tripmart.llm.tasks import workspace
from tripmart.operators.joins import join_on_key
from tripmart.operators.ordinal import with_ordinal
from tripmart.operators.sizing import broadcast_if_small


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, stratum_col: str = "source"
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within it, replacing existing columns of those names.

    Shard sizes differ by at most one row. Nulls form their own stratum. Rows are ordered by a hash of ``doc_id``,
    with the other columns breaking ties for duplicate or null IDs, so the result is independent of input layout.
    Duplicate rows each get a slot. All columns go through two sorts, so use :func:`write_shards` for rows with text.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    columns = {
        "stratum": F.col(stratum_col),
        "draw": F.xxhash64(F.lit(seed), "doc_id"),
        "tie": F.xxhash64(F.lit(seed), F.to_json(F.struct("*"))),
        "row": F.struct("*"),
    }
    with workspace(df.sparkSession, "shards") as checkpoint:
        keyed_df = checkpoint(
            df.select(*(column.alias(name) for name, column in columns.items()))
        )
        stratum_sizes_df = checkpoint(
            keyed_df.groupBy("stratum").agg(F.count("*").alias("size"))
        )
        n_rows = keyed_df.count()
        ranked_df = with_ordinal(keyed_df, "rank", ["draw", "tie"], ["stratum"])
        ranked_df = join_on_key(
            ranked_df, broadcast_if_small(stratum_sizes_df), ["stratum"], "inner"
        )
        fractional_rank_df = ranked_df.select(
            "stratum", "row", ((F.col("rank") + 0.5) / F.col("size")).alias("fraction")
        )
        interleaved_df = with_ordinal(
            fractional_rank_df, "place", ["fraction", "stratum"]
        )
    sharded_df = interleaved_df.withColumn(
        "shard", F.expr(f"int(place * {n_shards} DIV {max(n_rows, 1)})")
    )
    shard_offset = F.expr(f"(shard * {n_rows}L + {n_shards - 1}) DIV {n_shards}")
    return unpack_with_results(
        sharded_df.withColumn("slot", F.col("place") - shard_offset), "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    stratum_col: str = "source",
) -> None:
    """Write all rows as Parquet to ``<path>/shard=<n>``, ordered by ``slot``. The path must not already exist.

    Only row digests are ranked. A large shard is written by multiple tasks, whose files cover consecutive slot ranges.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("digest")
    assignments_df = assign_shards(
        docs.select("doc_id", F.col(stratum_col).alias("stratum"), digest),
        n_shards,
        seed,
        "stratum",
    )
    distinct_df = docs.select(digest, F.struct("*").alias("row")).dropDuplicates(
        ["digest"]
    )
    sharded_df = unpack_with_results(
        join_on_key(assignments_df, distinct_df, ["digest"], "inner"), "shard", "slot"
    )
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")
