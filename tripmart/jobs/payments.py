"""Maintain the current payment for each ride from a change feed with at-least-once delivery."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.times import timestamp_from_epoch, timestamp_from_parts
from tripmart.operators.dedup import latest_per_key
from tripmart.schemas import PAYMENT_CHANGE_SCHEMA
from tripmart.sinks.dataset import Dataset, LoadId

log = logging.getLogger(__name__)

PAYMENTS_TABLE = "payments"

# Columns that order a ride's changes. A change with a null timestamp sorts as the oldest.
VERSION_COLUMNS = ("updated_at", "update_id")


def read_current_payments(dataset: Dataset) -> DataFrame:
    """Read the payments table (one row per ride), creating it if it does not exist."""
    dataset.create_if_absent(PAYMENTS_TABLE, StructType.fromDDL(PAYMENT_CHANGE_SCHEMA))
    return dataset.read(PAYMENTS_TABLE)


def upsert_payments(changes_df: DataFrame, dataset: Dataset, load_id: LoadId) -> int:
    """Upsert each ride's latest change in this load, even if the existing row is newer.

    Returns the number of changes skipped because of a null ``record_hash``. A ``load_id`` that has
    already completed is not applied again.
    """
    if null_key_count := changes_df.filter("record_hash IS NULL").count():
        log.warning(
            "load %s of %s leaves out %d rows without a key",
            load_id,
            PAYMENTS_TABLE,
            null_key_count,
        )
    if not dataset.has_load(PAYMENTS_TABLE, load_id):
        valid_df = changes_df.filter("record_hash IS NOT NULL").selectExpr(
            *StructType.fromDDL(PAYMENT_CHANGE_SCHEMA).names
        )
        with dataset.load(load_id) as load:
            load.merge(
                PAYMENTS_TABLE,
                latest_per_key(valid_df, ["record_hash"], VERSION_COLUMNS),
                ["record_hash"],
            )
    return null_key_count


def build_merge_report(changes_df: DataFrame) -> DataFrame:
    """Count the keys each load would insert, update or leave unchanged if the loads were upserted in order.

    All loads are evaluated in one query by comparing each ride's version in a load with its previous version.
    """
    received_df = changes_df.groupBy("load_no").agg(
        F.count("*").alias("rows_received"),
        F.count_if(F.isnull("record_hash")).alias("keyless_rows"),
    )
    versions_df = latest_per_key(
        changes_df.filter("record_hash IS NOT NULL"),
        ["record_hash", "load_no"],
        VERSION_COLUMNS,
    )
    payment = F.struct("payment_status", "amount")
    ride_window = Window.partitionBy("record_hash").orderBy("load_no")
    with_previous_df = versions_df.withColumn(
        "replaced", F.lag(payment).over(ride_window)
    )
    merge_counts_df = with_previous_df.groupBy("load_no").agg(
        F.count_if(F.isnull("replaced")).alias("inserted"),
        F.count_if(F.col("replaced") != payment).alias("updated"),
        F.count_if(F.col("replaced") == payment).alias("unchanged"),
    )
    # The running total uses an unpartitioned window, which is safe with only one row per load.
    per_load_df = received_df.join(merge_counts_df, "load_no", "left").fillna(0)
    return per_load_df.withColumn(
        "table_rows", F.sum("inserted").over(Window.orderBy("load_no"))
    )


def derive_pickup_timestamps(changes_df: DataFrame) -> DataFrame:
    """Derive each change's UTC pickup timestamp from its date and time fields, falling back to epoch seconds."""
    candidates_df = changes_df.select(
        "update_id",
        timestamp_from_parts("pickup_date", "pickup_time").alias("fields"),
        timestamp_from_epoch("pickup_epoch").alias("epoch"),
    )
    return candidates_df.distinct().selectExpr(
        "update_id",
        "coalesce(fields, epoch) AS pickup_at",
        "CASE WHEN fields IS NOT NULL THEN 'fields' WHEN epoch IS NOT NULL THEN 'epoch' ELSE 'none' END AS time_source",
    )
