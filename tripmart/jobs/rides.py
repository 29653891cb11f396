"""Ingest nested ride documents, delivered in numbered loads with the columns ``delivery_id, load_no, ride``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tripmart.functions.parsing import parse_timestamp_ntz
from tripmart.jobs.documents import DocumentTables, IngestReport
from tripmart.jobs.payments import VERSION_COLUMNS
from tripmart.operators.dedup import latest_per_key
from tripmart.operators.merge import KeyViolations, find_key_violations
from tripmart.operators.nested import select_paths
from tripmart.schemas import MONEY_TYPE
from tripmart.sinks.dataset import Dataset, WriteDisposition, LoadId

log = logging.getLogger(__name__)

RIDES = "rides"
PASSENGERS = "rides__passengers"
KEYED_RIDES = "keyed_rides"

_RIDE_VERSION_COLUMNS = ("load_no", "delivery_id")
_RIDE_TIMESTAMP_TYPES = {
    "time__pickup": TimestampType(),
    "time__dropoff": TimestampType(),
}

_KEYED_RIDE_PATHS = {
    "record_hash": "ride.record_hash",
    "vendor_name": "ride.vendor_name",
    "pickup_time": "ride.time.pickup",
    "dropoff_time": "ride.time.dropoff",
    "start_lon": "ride.coordinates.start.lon",
    "start_lat": "ride.coordinates.start.lat",
    "end_lon": "ride.coordinates.end.lon",
    "end_lat": "ride.coordinates.end.lat",
    "load_no": "load_no",
}


def ingest_rides(
    deliveries_df: DataFrame,
    dataset: Dataset,
    disposition: WriteDisposition,
    load_id: LoadId | None = None,
) -> IngestReport:
    """Load deliveries into ``rides`` and ``rides__passengers``. The merge key is ``record_hash``."""
    tables = DocumentTables(
        dataset,
        RIDES,
        unique_by=["delivery_id"],
        key=["record_hash"],
        version=_RIDE_VERSION_COLUMNS,
        column_types=_RIDE_TIMESTAMP_TYPES,
        detect_types=False,
    )
    return tables.ingest(
        deliveries_df.select("delivery_id", "load_no", "ride.*"), disposition, load_id
    )


def read_rides_with_passengers(dataset: Dataset, how: str = "left") -> DataFrame:
    """Join the ride and passenger tables, renaming the passenger's ``row_id`` to ``passenger_id``."""
    passengers_df = dataset.read(PASSENGERS).withColumnRenamed("row_id", "passenger_id")
    return dataset.read(RIDES).join(
        passengers_df, F.col("row_id") == F.col("parent_id"), how
    )


def read_rides_with_ratings(dataset: Dataset) -> DataFrame:
    """Read each ride with its passenger count (``passenger_rows``) and average rating (``avg_rating``)."""
    passengers_by_ride = dataset.read(PASSENGERS).groupBy(
        F.col("parent_id").alias("row_id")
    )
    ratings_df = passengers_by_ride.agg(
        F.count("*").alias("passenger_rows"), F.avg("rating").alias("avg_rating")
    )
    return (
        dataset.read(RIDES)
        .join(ratings_df, "row_id", "left")
        .fillna(0, ["passenger_rows"])
    )


def compute_table_growth(dataset: Dataset) -> DataFrame:
    """Return the added and cumulative row counts per ``load_no`` for the ride and passenger tables."""
    rides_by_load = read_rides_with_ratings(dataset).groupBy("load_no")
    counts_df = rides_by_load.agg(
        F.count("*").alias(RIDES), F.sum("passenger_rows").alias(PASSENGERS)
    )
    growth_df = counts_df.unpivot("load_no", None, "table_name", "rows_added")
    return growth_df.withColumn(
        "rows_total",
        F.sum("rows_added").over(Window.partitionBy("table_name").orderBy("load_no")),
    )


def select_keyed_ride_columns(deliveries_df: DataFrame) -> DataFrame:
    """Project ride documents onto the ``keyed_rides`` schema."""
    projected_df = select_paths(deliveries_df, _KEYED_RIDE_PATHS)
    return projected_df.withColumns(
        {name: parse_timestamp_ntz(name) for name in ("pickup_time", "dropoff_time")}
    )


def insert_keyed_rides(
    rides_df: DataFrame, dataset: Dataset, load_id: LoadId
) -> KeyViolations:
    """Atomically append the output of :func:`select_keyed_ride_columns` to ``keyed_rides``.

    The entire load is rejected if any primary key (``record_hash``) is null, duplicated or already in the table.
    Violations are logged and returned.
    """
    dataset.create_if_absent(KEYED_RIDES, rides_df.schema)
    if violations := find_key_violations(
        rides_df, dataset.read(KEYED_RIDES), ["record_hash"]
    ):
        log.warning("load %s of %s is refused (%s)", load_id, KEYED_RIDES, violations)
    else:
        dataset.append(KEYED_RIDES, rides_df, load_id)
    return violations


def summarize_payments(deliveries_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Aggregate current rides, their passengers and current payments by vendor and payment status.

    Both sides are deduplicated to one row per ride and pruned to the required columns before the join.
    """
    ride_stats_df = deliveries_df.filter("ride.record_hash IS NOT NULL").selectExpr(
        "load_no",
        "delivery_id",
        "ride.record_hash",
        "ride.vendor_name",
        "zeroifnull(array_size(ride.passengers)) AS passengers",
        "array_size(array_compact(ride.passengers.rating)) AS ratings",
        "aggregate(array_compact(ride.passengers.rating), 0D, (total, rating) -> total + rating) AS rating_total",
    )
    rides_df = latest_per_key(ride_stats_df, ["record_hash"], _RIDE_VERSION_COLUMNS)
    payments_df = latest_per_key(
        changes_df.filter("record_hash IS NOT NULL"),
        ["record_hash"],
        ["load_no", *VERSION_COLUMNS],
    )
    return (
        rides_df.join(
            payments_df.select("record_hash", "payment_status", "amount"),
            "record_hash",
            "left",
        )
        .groupBy("vendor_name", "payment_status")
        .agg(
            F.count("*").alias("rides"),
            F.sum("amount").cast(MONEY_TYPE).alias("amount"),
            F.sum("passengers").alias("passengers"),
            F.try_divide(F.sum("rating_total"), F.sum("ratings")).alias("avg_rating"),
        )
    )
