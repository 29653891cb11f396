"""Structured Streaming queries for trip data.

None of these queries uses a watermark. Meters report trips months late or with timestamps decades in the
future, and a single future-dated row would advance the watermark past every valid trip.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.keys import surrogate_key
from tripmart.functions.money import exact_sum
from tripmart.jobs.monthly_load import LoadReport, TripLoader
from tripmart.operators.dedup import first_per_key
from tripmart.plans.core import MART_KEY, union_raw_trips, with_mart_key, with_zones
from tripmart.schemas import Service
from tripmart.scratch import materialized, get_scratch_root
from tripmart.sinks.dataset import Dataset
from tripmart.sinks.layout import TimePartitioning
from tripmart.sources.monthly import (
    JOB_ERRORS,
    repartition_lines,
    get_read_error_message,
    stream_lines,
)
from tripmart.sources.text import merge_multiline_records
from tripmart.streaming.runner import start_load_stream, start_upsert_stream

ZONE_REVENUE_TABLE = "provisional_zone_revenue"


def start_file_ingestion(
    source_dir: str,
    loader: TripLoader,
    trigger_interval: str | None = None,
    on_load: Callable[[LoadReport], object] | None = None,
) -> StreamingQuery:
    """Ingest each monthly CSV file once, as it arrives. Invalid or unreadable files are reported and skipped.

    Trip IDs are deduplicated against the target table, so the result is independent of micro-batch boundaries
    and replaying a batch after a restart is idempotent. ``on_load`` is called with each batch's load report.
    """
    spark = loader.dataset.spark
    quoted = loader.profile.quoted

    def load_batch(batch_df: DataFrame, _load_id: str) -> None:
        try:
            with get_scratch_root(spark).temporary_folder("entries") as scratch_dir:
                report = loader.load_lines(
                    merge_multiline_records(batch_df, scratch_dir)
                    if quoted
                    else repartition_lines(batch_df)
                )
        except JOB_ERRORS as error:
            if not get_read_error_message(error):
                raise
            # An unreadable file would fail this batch on every restart. Fall back to loading by month, which can skip it.
            report = loader.catch_up(source_dir)
        if on_load:
            on_load(report)

    lines_df = stream_lines(spark, source_dir, loader.service.name, quoted)
    return start_load_stream(
        lines_df, loader.dataset, loader.service.table, load_batch, trigger_interval
    )


def first_arrivals_table_name(service: Service) -> str:
    return f"{service.name}_first_arrivals"


def deduplicate_trip_stream(
    raw_df: DataFrame,
    dataset: Dataset,
    service: Service,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the first record for each vendor and pickup time, dropping duplicates however late they arrive.

    ``dropDuplicates`` would keep a second copy of every key in the state store and shuffle all rows for a hot
    key to one task. Instead, each micro-batch is deduplicated and then anti-joined against the matching month
    partitions of the target table.
    """
    table = first_arrivals_table_name(service)
    partitioning = TimePartitioning("pickup_month", service.pickup, "month")
    trips_df = raw_df.filter("vendorid IS NOT NULL").withColumn(
        "tripid", surrogate_key("vendorid", service.pickup)
    )
    dataset.create_if_absent(table, trips_df.schema, partitioning)

    def append_new_trips(batch_df: DataFrame, load_id: str) -> None:
        with materialized(
            first_per_key(batch_df, ["tripid"], raw_df.columns)
        ) as deduplicated_df:
            months = [
                month
                for (month,) in deduplicated_df.select(
                    partitioning.date_of(service.pickup)
                )
                .distinct()
                .collect()
            ]
            dataset.append(
                table,
                deduplicated_df.join(
                    dataset.read(table, months), "tripid", "left_anti"
                ),
                load_id,
            )

    return start_load_stream(
        trips_df, dataset, table, append_new_trips, trigger_interval
    )


def track_zone_revenue(
    raw_streams: Mapping[Service, DataFrame],
    zones_df: DataFrame,
    dataset: Dataset,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert trip counts and revenue per zone, month and service into ``provisional_zone_revenue``.

    Trips are not deduplicated. The state store holds one row per group, so it does not grow with the number of trips.
    """
    trips_df = with_mart_key(with_zones(union_raw_trips(raw_streams), zones_df))
    revenue_df = trips_df.groupBy(*MART_KEY).agg(
        F.count("*").alias("trips"),
        *(
            exact_sum(trips_df, amount_col).alias(amount_col)
            for amount_col in ("fare_amount", "total_amount")
        ),
    )
    return start_upsert_stream(
        revenue_df, dataset, ZONE_REVENUE_TABLE, MART_KEY, trigger_interval
    )
