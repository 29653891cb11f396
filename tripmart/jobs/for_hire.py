"""Build the for-hire trip fact table and compare it with the taxi facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.times import month_start
from tripmart.plans.core import with_zones
from tripmart.schemas import GREEN, YELLOW
from tripmart.sinks.dataset import Dataset
from tripmart.sinks.layout import TimePartitioning

FOR_HIRE_FACT_TABLE = "fact_fhv_trips"

_FOR_HIRE_LABEL = "For-hire"
_PICKUP_ZONE_COLUMNS = ("pickup_locationid", "pickup_borough", "pickup_zone")
_SERVICE_BY_COUNT_COLUMN = {
    "yellow_trips": YELLOW.label,
    "green_trips": GREEN.label,
    "fhv_trips": _FOR_HIRE_LABEL,
}


def build_for_hire_fact(
    trips: DataFrame, zones: DataFrame, dataset: Dataset
) -> DataFrame:
    """Overwrite ``fact_fhv_trips`` with trips between known zones, partitioned by pickup month. Duplicates are kept."""
    trips_with_ids = trips.withColumns(
        {
            "pickup_locationid": _to_location_id("pulocationid"),
            "dropoff_locationid": _to_location_id("dolocationid"),
        }
    )
    facts = with_zones(
        trips_with_ids.drop("pulocationid", "dolocationid"), zones
    ).withColumn("service_type", F.lit(_FOR_HIRE_LABEL))
    return dataset.replace(
        FOR_HIRE_FACT_TABLE,
        facts,
        TimePartitioning("pickup_month", "pickup_datetime", "month"),
    )


def compute_zone_shares(taxi_facts: DataFrame, for_hire_facts: DataFrame) -> DataFrame:
    """Compute each service's trip count and the for-hire share by pickup zone and month.

    The share is null for months with no for-hire trips, since that indicates a missing file, not zero demand.
    """
    columns = (
        *_PICKUP_ZONE_COLUMNS,
        "service_type",
        month_start("pickup_datetime").alias("pickup_month"),
    )
    facts = taxi_facts.select(*columns).union(for_hire_facts.select(*columns))
    counts = facts.groupBy(
        _PICKUP_ZONE_COLUMNS[0], "pickup_month", *_PICKUP_ZONE_COLUMNS[1:]
    ).agg(
        *(
            F.count_if(F.col("service_type") == service).alias(name)
            for name, service in _SERVICE_BY_COUNT_COLUMN.items()
        )
    )
    has_for_hire_data = F.max("fhv_trips").over(Window.partitionBy("pickup_month")) > 0
    return counts.withColumn(
        "fhv_share",
        F.when(
            has_for_hire_data,
            F.expr(f"fhv_trips / ({' + '.join(_SERVICE_BY_COUNT_COLUMN)})"),
        ),
    )


def _to_location_id(col_name: str) -> Column:
    """Cast a location ID to bigint. Some months store IDs as floats; non-integer values become null."""
    return F.when(
        F.rint(col_name) == F.col(col_name), F.col(col_name).try_cast("bigint")
    )
