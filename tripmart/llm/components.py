"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tasks import Store
from tripmart.operators.joins import join_on_key


def connected_components(input_edges_df: DataFrame, checkpoint: Store) -> DataFrame:
    """Return ``node, component`` for each connected node except its component's minimum, which is the component id.

    ``input_edges_df`` has two integer columns. The number of iterations is logarithmic in the longest path, and each
    one is materialized. Adjacency lists are never collected, so nodes may have any degree.
    """
    pairs_df = input_edges_df.toDF("a", "b").filter("a != b")
    edges_df = checkpoint(
        pairs_df.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS component"
        ).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star_step(_large_star_step(edges_df)))
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("component").alias("node"), F.col("node").alias("component")
    )
    return edges_df.select(
        F.inline(F.array(F.struct("node", "component"), reversed_edge))
    )


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_neighbour_df = edges_df.groupBy("node").agg(
        F.least(F.min("component"), "node").alias("least")
    )
    return join_on_key(edges_df, min_neighbour_df, ["node"], "inner")


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        "component > node"
    )
    return larger_neighbours_df.select("component", "least").toDF("node", "component")


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_edges_df = _with_min_neighbour(edges_df).select(
        F.explode(F.array("node", "component")), "least"
    )
    return new_edges_df.toDF("node", "component").filter("node != component").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    stats_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("component").alias("least"))
    )
    return stats_df.filter("least < node AND degree > 1").count() == 0
