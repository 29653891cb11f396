"""Audits of the raw trip tables: row reconciliation, late-arriving data and key cardinality."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.keys import concat_key_fields
from tripmart.functions.money import exact_sum
from tripmart.functions.times import truncate_to_day
from tripmart.operators.joins import union_by_name
from tripmart.operators.quality import Relationships
from tripmart.plans.core import filter_known_zones, union_services
from tripmart.plans.staging import deduplicate_trips
from tripmart.schemas import Service
from tripmart.sources.monthly import extract_month_from_path


def reconcile_trips(
    raw_tables: Mapping[Service, DataFrame], zones: DataFrame
) -> DataFrame:
    """Total rows and revenue per service and outcome: ``no_vendor``, ``duplicate``, ``unknown_zone`` or ``kept``.

    Ranking every row of a trip would send all duplicates of a skewed key to one task. Instead, every row with
    a vendor is first counted as a duplicate, and the totals of the deduplicated rows are then subtracted.
    """
    raw_df = union_services(raw_tables).withColumn(
        "outcome", F.expr("nvl2(vendorid, 'duplicate', 'no_vendor')")
    )

    deduped_df = union_services(
        {service: deduplicate_trips(df, service) for service, df in raw_tables.items()}
    )
    for role in ("pickup", "dropoff"):
        zone_check = Relationships(
            f"{role}_locationid", filter_known_zones(zones), "locationid"
        )
        deduped_df = zone_check.flag(deduped_df, f"{role}_unknown")
    has_unknown_zone = "pickup_unknown OR dropoff_unknown OR pickup_locationid IS NULL OR dropoff_locationid IS NULL"
    deduped_df = deduped_df.withColumn(
        "outcome", F.expr(f"if({has_unknown_zone}, 'unknown_zone', 'kept')")
    )

    adjustments = _totals_by_outcome(deduped_df).selectExpr(
        "service_type",
        """stack(2, outcome, row_count, priced_rows, total_amount,
                    'duplicate', -row_count, -priced_rows, -total_amount)
           AS (outcome, row_count, priced_rows, total_amount)""",
    )
    return (
        union_by_name([_totals_by_outcome(raw_df), adjustments])
        .groupBy("service_type", "outcome")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.when(F.sum("priced_rows") > 0, F.sum("total_amount")).alias(
                "total_amount"
            ),
        )
        .filter("row_count > 0")
    )


def _totals_by_outcome(df: DataFrame) -> DataFrame:
    return df.groupBy("service_type", "outcome").agg(
        F.count("*").alias("row_count"),
        F.count("total_amount").alias("priced_rows"),
        exact_sum(df, "total_amount").alias("total_amount"),
    )


def count_late_trips(trips: DataFrame) -> DataFrame:
    """Count, per monthly file, the pickups before, during and after its month, and the distinct pickup dates."""
    daily_counts = trips.groupBy(
        "filename", truncate_to_day("pickup_datetime").alias("day")
    ).count()
    timing_conditions = {
        "in_month_rows": "trunc(day, 'month') = file_month",
        "late_rows": "day < file_month",
        "future_rows": "day > last_day(file_month)",
        "undated_rows": "day IS NULL",
    }
    return (
        daily_counts.withColumn("file_month", extract_month_from_path("filename"))
        .groupBy("filename")
        .agg(
            F.sum("count").alias("row_count"),
            *(
                F.expr(f"sum(if({condition}, count, 0))").alias(name)
                for name, condition in timing_conditions.items()
            ),
            F.count("day").alias("pickup_days"),
            F.expr(
                "max(datediff(file_month, day)) FILTER (WHERE day < file_month)"
            ).alias("max_days_late"),
        )
    )


def count_trip_identities(raw_df: DataFrame, service: Service) -> DataFrame:
    """Return the exact number of distinct trips under each candidate key.

    ``*_trips`` compares the key columns individually, while ``*_ids`` compares the concatenated string that
    the loads hash. Fewer ids than trips means that different trips collide on an id.

    Five distinct counts in one aggregation would make every scan task hold five keys per row. So the rows
    are aggregated in stages: to trips, then to journeys and trip ids, then to journey ids and staging keys.
    Each stage shuffles on its full grouping key, so no skewed vendor, time or journey lands in a single task.
    """
    journey_key = service.journey_fields
    trip_key = service.fare_fields
    journey_id, trip_id = (
        concat_key_fields(raw_df.selectExpr(*columns).schema)
        for columns in (journey_key, trip_key)
    )
    trips = raw_df.groupBy(*trip_key).count().withColumn("trip_id", trip_id)
    # Trips of different journeys can share an id, so distinct ids cannot be counted per journey.
    journeys_and_ids = trips.groupingSets(
        [journey_key, ["trip_id"]], *journey_key, "trip_id"
    ).agg(F.sum("count").alias("rows"), F.count("*").alias("trips"))
    is_journey = F.isnull("trip_id")
    staging_key = F.when(F.isnotnull("vendorid"), F.struct("vendorid", service.pickup))
    return journeys_and_ids.agg(
        F.lit(service.name).alias("service"),
        F.zeroifnull(F.sum(F.when(is_journey, F.col("rows")))).alias("row_count"),
        F.count_if(is_journey).alias("five_field_trips"),
        F.count_distinct(F.when(is_journey, journey_id)).alias("five_field_ids"),
        F.zeroifnull(F.sum(F.when(is_journey, F.col("trips")))).alias(
            "seven_field_trips"
        ),
        F.count("trip_id").alias("seven_field_ids"),
        F.count_distinct(staging_key).alias("staging_keys"),
    )
