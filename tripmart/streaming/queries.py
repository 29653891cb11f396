"""Run the streaming jobs on a directory of raw tables until all available data is processed.

Each function takes the session and the data directory, streams into a new scratch dataset, and returns
the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs.rides import read_rides_with_ratings
from tripmart.schemas import (
    GREEN,
    PAYMENT_CHANGE_SCHEMA,
    RIDE_DELIVERY_SCHEMA,
    SERVICES,
)
from tripmart.sinks.dataset import Dataset
from tripmart.sources.parquet import read_table, stream_files, table_path
from tripmart.streaming import rides, trips


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green trips deduplicated by vendor and pickup time."""
    dataset = Dataset.in_scratch(spark)
    trip_stream = stream_files(spark, table_path(data_dir, GREEN.table), GREEN.layout)
    trips.deduplicate_trip_stream(trip_stream, dataset, GREEN).awaitTermination()
    deduped_df = dataset.read(trips.first_arrivals_table_name(GREEN)).withColumnRenamed(
        GREEN.pickup, "pickup_datetime"
    )
    return deduped_df.select(
        "tripid",
        "vendorid",
        "pickup_datetime",
        "pulocationid",
        "dolocationid",
        "total_amount",
    )


def stream_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provisional monthly revenue per pickup zone, computed from the raw trips of both services."""
    dataset = Dataset.in_scratch(spark)
    trip_streams = {
        s: stream_files(spark, table_path(data_dir, s.table), s.layout)
        for s in SERVICES.values()
    }
    trips.track_zone_revenue(
        trip_streams, read_table(spark, data_dir, "zone_lookup"), dataset
    ).awaitTermination()
    return dataset.read(trips.ZONE_REVENUE_TABLE)


def stream_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest payment status for each ride."""
    dataset = Dataset.in_scratch(spark)
    change_stream = stream_files(
        spark, table_path(data_dir, "payment_updates"), PAYMENT_CHANGE_SCHEMA
    )
    rides.track_payment_status(change_stream, dataset).awaitTermination()
    return dataset.read(rides.PAYMENT_STATUS_TABLE)


def stream_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingested ride with its passenger row count and average passenger rating."""
    dataset = Dataset.in_scratch(spark)
    delivery_stream = stream_files(
        spark, table_path(data_dir, "ride_documents"), RIDE_DELIVERY_SCHEMA
    )
    rides.start_ride_ingestion(delivery_stream, dataset).awaitTermination()
    rides_df = read_rides_with_ratings(dataset)
    return rides_df.select(
        "delivery_id", "record_hash", "time__pickup", "passenger_rows", "avg_rating"
    )
