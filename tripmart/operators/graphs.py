"""Directed graph algorithms implemented as iterative joins and aggregations.

Edges have the integer columns ``source`` and ``target``. Each job runs several iterations and checkpoints to
shared storage, so plans stay short and losing an executor costs only the iterations since the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripmart.operators.joins import join_on_key, union_by_name
from tripmart.operators.sizing import broadcast_if_small
from tripmart.scratch import materialize

_WALK_STEPS_PER_JOB = 12
_RELAXATIONS_PER_JOB = 4


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank, the stationary distribution of a random walk, as ``node, score``.

    With probability ``damping``, the walk follows an edge chosen in proportion to its ``weight``. Otherwise,
    or from a dangling node, it teleports to a random node. Iteration stops once the L1 error, estimated
    from the rate of convergence, is within ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    transitions = broadcast_if_small(
        materialize(_build_transitions(nodes, edges, damping))
    )
    ranks = transitions.filter("source IS NULL").selectExpr(
        "target AS node", "chance AS share"
    )
    previous_delta, error = 0.0, 1.0
    while error > tolerance:
        previous_ranks = ranks
        ranks = materialize(_run_power_iterations(ranks, transitions))
        delta = _l1_distance(previous_ranks, ranks)
        # Estimate the error by summing the remaining deltas as a geometric series.
        error = (
            delta * delta / (previous_delta - delta)
            if delta < previous_delta
            else delta
        )
        previous_delta = delta
    node_ranks = ranks.filter("node IS NOT NULL")
    return node_ranks.select(
        "node",
        (F.col("share") / node_ranks.agg(F.sum("share")).scalar()).alias("score"),
    )


def _run_power_iterations(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    join_condition, target, rank = map(
        F.expr, ("node <=> source", "target AS node", "sum(share * chance) AS share")
    )
    for _ in range(_WALK_STEPS_PER_JOB):
        ranks = ranks.join(transitions, join_condition).groupBy(target).agg(rank)
    return ranks


def _l1_distance(previous: DataFrame, current: DataFrame) -> float:
    signed_ranks = current.unionByName(
        previous.selectExpr("node", "-share AS share")
    ).filter("node IS NOT NULL")
    deltas = signed_ranks.groupBy("node").agg(F.abs(F.sum("share")).alias("moved"))
    return deltas.agg(F.zeroifnull(F.sum("moved"))).first()[0]


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Build the transition probabilities as ``source, target, chance``.

    Teleports go through a virtual null node, so they need two rows per node instead of one per pair of
    nodes. The virtual node does not affect the relative ranks of the real nodes, and its self-loop
    prevents oscillation in a graph without edges.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    weighted_edges = join_on_key(edges, out_weights, ["source"], "inner")
    sources = nodes.selectExpr("node AS source").join(out_weights, "source", "left")
    virtual_node = F.lit(None).cast("bigint")
    parts = [
        weighted_edges.select("source", "target", F.expr("weight / leaving") * damping),
        sources.select(
            "source",
            virtual_node,
            F.when(F.isnull("leaving"), 1.0).otherwise(1 - damping),
        ),
        nodes.select(virtual_node, "node", F.lit(0.5 / max(nodes.count(), 1))),
        nodes.sparkSession.range(1, numPartitions=1).select(
            virtual_node, virtual_node, F.lit(0.5)
        ),
    ]
    return union_by_name(part.toDF("source", "target", "chance") for part in parts)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source, target, cost, legs`` for every pair of distinct nodes connected by a path.

    ``cost`` is the minimum sum of the edges' positive integer ``cost``, and ``legs`` the fewest edges in a
    path of that cost. Each iteration extends only the paths improved by the previous one.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr("explode(array(source, target)) AS node").distinct()
    )
    # A path has fewer legs than there are nodes, so one packed integer orders paths by cost and then by legs.
    scale = nodes.count() + 1
    # Zero-cost self-loops carry every path into the next iteration without a union.
    step_cols = ("target", "improved", "next", "added")
    extensions = edges.selectExpr(
        "source", "true", "target", f"cost * {scale} + 1"
    ).toDF(*step_cols)
    self_loops = nodes.selectExpr(
        "node", "explode(array(true, false))", "node", "0L"
    ).toDF(*step_cols)
    steps = broadcast_if_small(extensions.unionByName(self_loops))

    paths = self_loops.filter("improved").selectExpr(
        "target AS source", "target", "added AS length", "improved"
    )
    while True:
        paths = paths.repartition(
            edges.sparkSession.sparkContext.defaultParallelism, "source"
        )
        for _ in range(_RELAXATIONS_PER_JOB):
            paths = (
                paths.join(steps, ["target", "improved"])
                .groupBy("source", "next")
                .agg(
                    F.expr("min(length + added) AS best"),
                    F.expr("min(length) FILTER (WHERE added = 0) AS known"),
                )
                .selectExpr(
                    "source",
                    "next AS target",
                    "best AS length",
                    "NOT best <=> known AS improved",
                )
            )
        observation = Observation()
        paths = materialize(
            paths.observe(observation, F.count_if("improved").alias("improved"))
        )
        if not observation.get["improved"]:
            break
    non_self_paths = paths.filter("source != target")
    return non_self_paths.selectExpr(
        "source",
        "target",
        f"length DIV {scale} AS cost",
        f"int(length % {scale}) AS legs",
    )
