"""Mobility analytics: zone PageRank, zone-to-zone travel times and pickup hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.frames import create_report_df
from tripmart.functions.times import seconds_between
from tripmart.operators.clustering import k_means
from tripmart.operators.graphs import page_rank, shortest_paths
from tripmart.operators.quantiles import lower_median
from tripmart.plans.core import filter_known_zones, with_zones
from tripmart.scratch import materialize

_CENTRE_TOLERANCE_DEGREES = 0.0005


def zone_flow_rank(
    trips: DataFrame, zones: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each known zone's long-run share of cabs using PageRank weighted by trip count.

    Trips are scanned once and aggregated by zone pair; PageRank iterates over the resulting edges.
    """
    weighted_edges = materialize(
        _build_zone_edges(trips, zones)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    nodes = filter_known_zones(zones).withColumnRenamed("locationid", "node")
    scores = page_rank(nodes.select("node"), weighted_edges, damping)
    return nodes.join(scores, "node").selectExpr("node AS locationid", "zone", "score")


def zone_travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute shortest-path travel times between zones, including pairs with no direct trips.

    The cost of an edge is the lower median duration of its trips.
    """
    trip_durations = _build_zone_edges(trips, zones).withColumn(
        "cost", seconds_between("pickup_datetime", "dropoff_datetime")
    )
    edges = lower_median(
        trip_durations.filter("source != target AND cost > 0"),
        ["source", "target"],
        "cost",
    )
    return shortest_paths(edges).toDF(
        "from_locationid", "to_locationid", "travel_seconds", "legs"
    )


def _build_zone_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return with_zones(trips, zones).withColumnsRenamed(
        {"pickup_locationid": "source", "dropoff_locationid": "target"}
    )


def pickup_hotspots(rides: DataFrame, num_clusters: int = 12) -> DataFrame:
    """Cluster the pickup coordinates of nested ride records with k-means and return centroids from west to east.

    Rides with a zero coordinate are excluded, as zero indicates a missing GPS fix.
    """
    pickup_points = rides.selectExpr(
        "coordinates.start.lon AS x", "coordinates.start.lat AS y"
    ).filter("x != 0 AND y != 0")
    clusters = k_means(pickup_points, num_clusters, _CENTRE_TOLERANCE_DEGREES)
    return create_report_df(
        rides.sparkSession,
        [
            (hotspot_no, *cluster.centre, cluster.size)
            for hotspot_no, cluster in enumerate(clusters, start=1)
        ],
        "hotspot_no int, centre_lon double, centre_lat double, rides bigint",
    )
