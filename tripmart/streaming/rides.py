"""Streaming jobs for ride documents and payment change events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.jobs.payments import VERSION_COLUMNS
from tripmart.jobs.rides import RIDES, ingest_rides
from tripmart.sinks.dataset import Dataset
from tripmart.streaming.runner import start_load_stream, start_upsert_stream

PAYMENT_STATUS_TABLE = "payment_status"


def start_ride_ingestion(
    deliveries: DataFrame, dataset: Dataset, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each delivery to ``rides`` and ``rides__passengers`` exactly once.

    Each micro-batch is one atomic load of both tables, so an interruption between the writes changes neither.
    """
    return start_load_stream(
        deliveries,
        dataset,
        RIDES,
        lambda df, load_id: ingest_rides(df, dataset, "append", load_id),
        trigger_interval,
    )


def track_payment_status(
    changes: DataFrame, dataset: Dataset, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each ride's latest change into ``payment_status``, even when changes arrive out of order.

    State holds one change per ride. Partial aggregation shuffles only each task's latest, so hot keys are cheap.
    """
    latest = F.max(F.struct(*VERSION_COLUMNS, "payment_status", "amount")).alias(
        "latest"
    )
    latest_df = (
        changes.filter("record_hash IS NOT NULL").groupBy("record_hash").agg(latest)
    )
    fields = (
        f"latest.{name}"
        for name in ("update_id", "updated_at", "payment_status", "amount")
    )
    return start_upsert_stream(
        latest_df.select("record_hash", *fields),
        dataset,
        PAYMENT_STATUS_TABLE,
        ["record_hash"],
        trigger_interval,
    )
