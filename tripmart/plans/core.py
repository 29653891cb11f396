"""The star schema: the zone dimension, the trip fact table and the monthly revenue mart."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.money import exact_mean, exact_sum
from tripmart.functions.parsing import parse_integer
from tripmart.functions.times import month_start
from tripmart.operators.joins import join_dimension_roles, union_by_name
from tripmart.plans.staging import AMOUNT_COLUMNS, STAGED_COLUMNS, deduplicate_trips
from tripmart.schemas import Service

MART_KEY = ("revenue_zone", "revenue_month", "service_type")

_LEADING_FACT_COLUMNS = (
    "tripid",
    "vendorid",
    "service_type",
    "ratecodeid",
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
)
FACT_COLUMNS = (
    *_LEADING_FACT_COLUMNS,
    *(name for name in STAGED_COLUMNS if name not in _LEADING_FACT_COLUMNS),
)

_ZONE_ROLES = {"pickup": "pickup_locationid", "dropoff": "dropoff_locationid"}


def dim_zones(zone_lookup: DataFrame) -> DataFrame:
    """Build the zone dimension, relabelling ``Boro`` service zones as ``Green`` because green cabs serve them."""
    return zone_lookup.selectExpr(
        "locationid AS locationid",
        "borough AS borough",
        "zone AS zone",
        "replace(service_zone, 'Boro', 'Green') AS service_zone",
    )


def filter_known_zones(zones: DataFrame) -> DataFrame:
    """Return ``locationid, borough, zone`` for zones with a known borough."""
    known_zones = zones.filter("borough != 'Unknown'")
    return known_zones.selectExpr(
        "try_cast(locationid AS bigint)", "borough", "zone"
    ).toDF("locationid", "borough", "zone")


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep trips that start and end in known zones, and add the pickup and drop-off borough and zone."""
    return join_dimension_roles(
        trips, filter_known_zones(zones), "locationid", _ZONE_ROLES
    )


def union_services(trips_by_service: Mapping[Service, DataFrame]) -> DataFrame:
    """Union the trips of all services, adding a ``service_type`` column."""
    labelled_dfs = (
        df.withColumn("service_type", F.lit(service.label))
        for service, df in trips_by_service.items()
    )
    return union_by_name(labelled_dfs, allow_missing=True)


def union_raw_trips(raw_trips: Mapping[Service, DataFrame]) -> DataFrame:
    """Union the raw trips of all services, using the staging column names for timestamps and location IDs."""
    renamed_trips = {
        service: df.withColumnsRenamed(
            {service.pickup: "pickup_datetime", service.dropoff: "dropoff_datetime"}
        )
        for service, df in raw_trips.items()
    }
    return union_services(renamed_trips).withColumns(
        {
            "pickup_locationid": parse_integer("pulocationid"),
            "dropoff_locationid": parse_integer("dolocationid"),
        }
    )


def fact_trips(
    staged_trips: Mapping[Service, DataFrame],
    zones: DataFrame,
    columns: Sequence[str] = FACT_COLUMNS,
) -> DataFrame:
    """Build the fact table from staged trips between known zones. ``tripid`` is not unique across services."""
    return with_zones(union_services(staged_trips), zones).selectExpr(*columns)


def facts_from_raw(
    raw_trips: Mapping[Service, DataFrame],
    zones: DataFrame,
    test_run: bool = False,
    columns: Sequence[str] = FACT_COLUMNS,
) -> DataFrame:
    """Stage raw trips and build the fact table with one shuffle per service. Amounts keep their stored type.

    Selecting fewer ``columns`` reduces the shuffle size; see :func:`deduplicate_trips`.
    """
    required_columns = [
        name for name in STAGED_COLUMNS if name in (*columns, *_ZONE_ROLES.values())
    ]
    staged_trips = {
        service: deduplicate_trips(trips, service, test_run, required_columns)
        for service, trips in raw_trips.items()
    }
    return fact_trips(staged_trips, zones, columns)


def with_mart_key(trips: DataFrame) -> DataFrame:
    """Add ``revenue_zone`` and ``revenue_month``, attributing revenue to the pickup zone and month."""
    return trips.withColumns(
        {
            "revenue_zone": F.col("pickup_zone"),
            "revenue_month": month_start("pickup_datetime"),
        }
    )


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate revenue, trip counts and averages by pickup zone, month and service. Same-named zones are combined."""
    grouped = with_mart_key(facts).groupBy(*MART_KEY)
    return grouped.agg(
        *(
            exact_sum(facts, amount_column).alias(_revenue_column(amount_column))
            for amount_column in AMOUNT_COLUMNS
        ),
        F.count("*").alias("total_monthly_trips"),
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        exact_mean(facts, "trip_distance").alias("avg_monthly_trip_distance"),
    )


def _revenue_column(amount_column: str) -> str:
    return (
        "revenue_monthly_fare"
        if amount_column == "fare_amount"
        else f"revenue_monthly_{amount_column}"
    )
