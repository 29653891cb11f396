"""K-means clustering for 2D points."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.scratch import materialized

Point = tuple[float, float]

# Grid cells per standard deviation of the points. Finer cells give better initial centres but a larger summary.
_CELLS_PER_SPREAD = 48

# If all values are equal, use that value as the mean to avoid floating-point error from summation.
_CLUSTER_AGGREGATES = (
    "if(min(x) = max(x), min(x), avg(x)) AS x",
    "if(min(y) = max(y), min(y), avg(y)) AS y",
    "count(*) AS size",
    "sum(square) AS cost",
    "min(x) < max(x) OR min(y) < max(y) AS separable",
)


@dataclass(frozen=True, order=True)
class Cluster:
    centre: Point
    size: int


def k_means(
    points: DataFrame, k: int, tolerance: float, seed: int = 1
) -> list[Cluster]:
    """Cluster ``x, y`` rows into ``k`` non-empty clusters, or one per distinct point if there are fewer.

    Clusters are sorted by centre. Each point is assigned to the nearest centre, the earlier one
    on a tie, and each centre lies within ``tolerance`` of the mean of its points.

    Most iterations run on a grid summary, whose size does not grow with the number of points. The result
    is then refined on the full dataset, usually in one pass. Each pass must lower the sum of squared
    distances, so the loop also terminates when only floating-point error moves the centres.
    """
    centres, cost = _init_centres(points, k, seed), math.inf
    while centres:
        centres = sorted(centres)
        assigned = _assign_clusters(points, centres)
        stats = sorted(
            assigned.groupBy("cluster").agg(*map(F.expr, _CLUSTER_AGGREGATES)).collect()
        )
        means = [(cluster.x, cluster.y) for cluster in stats]
        separable_ids = [cluster.cluster for cluster in stats if cluster.separable]
        previous_cost = cost
        cost = sum(cluster.cost for cluster in stats)
        if not separable_ids:
            return sorted(
                Cluster((cluster.x, cluster.y), cluster.size) for cluster in stats
            )
        if len(stats) < k:
            farthest = (
                assigned.filter(F.col("cluster").isin(separable_ids))
                .orderBy(F.desc("square"), "x", "y")
                .first()
            )
            means.append((farthest.x, farthest.y))
        elif (
            max(map(math.dist, centres, means)) <= tolerance or not cost < previous_cost
        ):
            return [
                Cluster(centre, cluster.size)
                for centre, cluster in zip(centres, stats, strict=True)
            ]
        centres = means
    return []


def _init_centres(points: DataFrame, k: int, seed: int) -> list[Point]:
    x, y, variance = points.agg(
        F.avg("x"), F.avg("y"), F.var_pop("x") + F.var_pop("y")
    ).first()
    if variance is None:
        return []
    if variance == 0 or k == 1:
        return [(x, y)]
    cell_size = math.sqrt(variance) / _CELLS_PER_SPREAD
    grid = points.groupBy(
        F.floor((F.col("x") - x) / cell_size), F.floor((F.col("y") - y) / cell_size)
    )
    summary = grid.agg(
        F.array(F.avg("x") - x, F.avg("y") - y).alias("offset"),
        F.count("*").alias("weight"),
    )
    with materialized(
        summary.select("offset", "weight").sortWithinPartitions("offset")
    ) as cells:
        estimator = KMeans(
            k=k, seed=seed, maxIter=100, tol=cell_size / 8, weightCol="weight"
        )
        model = estimator.fit(cells.withColumn("features", array_to_vector("offset")))
    return [(x + float(dx), y + float(dy)) for dx, dy in model.clusterCenters()]


def _assign_clusters(points: DataFrame, centres: list[Point]) -> DataFrame:
    squared_distances = ", ".join(
        f"(x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D)" for x, y in centres
    )
    return points.selectExpr(
        "x", "y", f"array({squared_distances}) AS squares"
    ).selectExpr(
        "x",
        "y",
        "array_min(squares) AS square",
        "array_position(squares, array_min(squares)) - 1 AS cluster",
    )
