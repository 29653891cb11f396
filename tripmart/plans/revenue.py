"""Reports on the fact table and the revenue mart.

The mart has one row per zone, month and service, so window partitions stay small regardless of trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.money import exact_mean, exact_sum
from tripmart.functions.times import minutes_between
from tripmart.plans.core import MART_KEY

PAYMENT_MIX_SQL = """
WITH trips AS (
  SELECT 'Yellow' AS service_type, tpep_pickup_datetime AS pickup, payment_type, tip_amount, total_amount
  FROM yellow_tripdata
  UNION ALL
  SELECT 'Green', lpep_pickup_datetime, payment_type, tip_amount, total_amount
  FROM green_tripdata
), by_code AS (
  SELECT service_type, trunc(date(pickup), 'month') AS pickup_month, payment_type, count(*) AS trips,
         sum(cast(bigint(rint(tip_amount * 100)) AS decimal(18, 0))) AS tip_cents,
         sum(cast(bigint(rint(total_amount * 100)) AS decimal(18, 0))) AS total_cents
  FROM trips
  GROUP BY ALL
), described AS (
  SELECT *, payment_description(payment_type) AS payment_type_description FROM by_code
)
SELECT service_type, pickup_month, payment_type_description, sum(trips) AS trips,
       cast(sum(tip_cents) * 0.01 AS decimal(38, 9)) AS tip_amount,
       cast(sum(total_cents) * 0.01 AS decimal(38, 9)) AS total_amount,
       sum(trips) / sum(sum(trips)) OVER (PARTITION BY service_type, pickup_month) AS trip_share
FROM described
GROUP BY service_type, pickup_month, payment_type_description
"""


def aggregate_borough_flows(facts: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue, mean distance and mean duration by service and borough pair."""
    return facts.groupBy("service_type", "pickup_borough", "dropoff_borough").agg(
        F.count("*").alias("trips"),
        exact_sum(facts, "total_amount").alias("total_amount"),
        exact_mean(facts, "trip_distance").alias("avg_trip_distance"),
        F.avg(minutes_between("pickup_datetime", "dropoff_datetime")).alias(
            "avg_minutes"
        ),
    )


def get_top_zones_by_revenue(mart: DataFrame, zones: int = 5) -> DataFrame:
    """Return the top zones by revenue for each month and service, with their share of revenue across all zones."""
    month_window = Window.partitionBy("revenue_month", "service_type")
    rank = F.row_number().over(
        month_window.orderBy(F.desc("total_amount"), F.asc_nulls_last("revenue_zone"))
    )
    share = F.try_divide(
        F.col("total_amount").cast("double"), F.sum("total_amount").over(month_window)
    )
    return (
        _select_monthly_totals(mart)
        .filter("total_amount IS NOT NULL")
        .withColumns({"zone_rank": rank, "revenue_share": share})
        .filter(F.col("zone_rank") <= zones)
        .select(
            "revenue_month",
            "service_type",
            "zone_rank",
            "revenue_zone",
            "total_amount",
            "revenue_share",
        )
    )


def compute_zone_growth(mart: DataFrame) -> DataFrame:
    """Compute growth over the previous calendar month and year-to-date revenue for each zone and service."""
    month_index = F.year("revenue_month") * 12 + F.month("revenue_month")
    zone_window = Window.partitionBy("revenue_zone", "service_type").orderBy(
        month_index
    )
    ytd_window = Window.partitionBy(
        "revenue_zone", "service_type", F.year("revenue_month")
    ).orderBy("revenue_month")
    previous_total = F.col("previous_total")
    return (
        _select_monthly_totals(mart)
        .withColumn(
            "previous_total",
            F.max("total_amount").over(zone_window.rangeBetween(-1, -1)),
        )
        .withColumn(
            "growth",
            F.when(
                previous_total > 0,
                (F.col("total_amount") - previous_total).cast("double")
                / previous_total,
            ),
        )
        .withColumn("year_to_date", F.sum("total_amount").over(ytd_window))
    )


def diff_marts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that were added, removed or restated between two versions of the mart."""

    def select_measures(mart: DataFrame, suffix: str) -> DataFrame:
        trips_expr = f"total_monthly_trips AS trips_{suffix}"
        total_expr = f"revenue_monthly_total_amount AS total_{suffix}"
        return mart.selectExpr(*MART_KEY, trips_expr, total_expr)

    measure_columns = ("trips_before", "trips_after", "total_before", "total_after")
    change_type = F.expr(
        """CASE WHEN trips_before IS NULL THEN 'added'
                WHEN trips_after IS NULL THEN 'removed'
                WHEN trips_before != trips_after OR NOT total_before <=> total_after THEN 'restated' END"""
    )
    return (
        select_measures(before, "before")
        .unionByName(select_measures(after, "after"), allowMissingColumns=True)
        .groupBy(*MART_KEY)
        .agg(*(F.max(name).alias(name) for name in measure_columns))
        .select(*MART_KEY, change_type.alias("change_type"), *measure_columns)
        .filter("change_type IS NOT NULL")
    )


def _select_monthly_totals(mart: DataFrame) -> DataFrame:
    return mart.filter("revenue_month IS NOT NULL").selectExpr(
        *MART_KEY, "revenue_monthly_total_amount AS total_amount"
    )
