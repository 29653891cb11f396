"""Single-pass trip statistics that shuffle only partial aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers give distinct counts a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14

# A percentile's rank error is at most 1 / accuracy of its group's row count.
_PERCENTILE_ACCURACY = 1000


def estimate_distinct_counts(trips: DataFrame) -> DataFrame:
    """Estimate distinct pickup zones, routes and trip keys per file, plus an ``ALL`` row across files.

    The overall counts merge the per-file HyperLogLog sketches to avoid rescanning the trips.
    """
    metric_columns = {
        "pickup_locations": ["pulocationid"],
        "routes": ["pulocationid", "dolocationid"],
        "trip_keys": ["vendorid", "pickup_datetime"],
    }
    sketches = trips.groupBy("filename").agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(_hash_if_not_null(columns), _HLL_LG_CONFIG_K).alias(name)
            for name, columns in metric_columns.items()
        ),
    )
    per_file = sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in metric_columns}
    )
    overall = sketches.agg(
        F.lit("ALL").alias("filename"),
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in metric_columns
        ),
    )
    return per_file.unionByName(overall)


def _hash_if_not_null(columns: list[str]) -> Column:
    return F.when(
        F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns)),
        F.xxhash64(*columns),
    )


def fare_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th fare percentiles per service and pickup zone."""
    fares = trips.filter("fare_amount IS NOT NULL")
    return (
        fares.groupBy(F.lower("service_type").alias("service"), "pulocationid")
        .agg(
            F.count("*").alias("fares"),
            F.percentile_approx(
                "fare_amount", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
            ).alias("at"),
        )
        .selectExpr(
            "* EXCEPT (at)",
            "at[0] AS fare_p50",
            "at[1] AS fare_p90",
            "at[2] AS fare_p99",
        )
    )


def busiest_routes(trips: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return routes that account for at least ``1 / share_denominator`` of the trips with both location IDs.

    Route cardinality is low relative to the trip count, so exact counts shuffle no more data than a sketch would.
    """
    route_key = ["pickup_locationid", "dropoff_locationid"]
    route_counts = (
        trips.dropna(subset=route_key)
        .groupBy(*route_key)
        .agg(F.count("*").alias("trips"))
    )
    counts_with_total = route_counts.withColumn(
        "total_trips", route_counts.agg(F.sum("trips")).scalar()
    )
    return counts_with_total.filter(
        F.col("trips") * share_denominator >= F.col("total_trips")
    )
