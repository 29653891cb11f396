"""Partitioned, clustered and materialized copies of trip tables, optimized for different query patterns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructType

from tripmart.frames import create_empty_df
from tripmart.functions.names import quoted
from tripmart.functions.parsing import parse_timestamp_ntz, parse_as
from tripmart.operators.filters import is_in_days
from tripmart.operators.inference import with_inferred_types
from tripmart.operators.joins import union_by_name
from tripmart.schemas import Service
from tripmart.scratch import materialized
from tripmart.sinks.dataset import Dataset
from tripmart.sinks.layout import TimePartitioning
from tripmart.sources.monthly import MonthlyFile, read_by_header, exclude_bad_files
from tripmart.sources.parquet import external_parquet_table


def partition_by_pickup_day(
    trips_df: DataFrame, dataset: Dataset, service: Service
) -> DataFrame:
    """Create or replace ``<service>_tripdata_partitioned``, partitioned by ``pickup_day``."""
    return dataset.replace(
        f"{service.table}_partitioned",
        trips_df,
        TimePartitioning("pickup_day", service.pickup),
    )


def cluster_by_vendor(
    trips_df: DataFrame, dataset: Dataset, service: Service
) -> DataFrame:
    """Create or replace ``<service>_tripdata_clustered``, partitioned by ``dropoff_day`` and clustered by vendor."""
    partitioning = TimePartitioning(
        "dropoff_day", service.dropoff, cluster_by=["vendorid"]
    )
    return dataset.replace(f"{service.table}_clustered", trips_df, partitioning)


def materialize_external_table(
    path_pattern: str, dataset: Dataset, service: Service
) -> DataFrame:
    """Register matching Parquet files as ``<service>_tripdata_external`` and copy them to ``..._materialized``.

    Returns each table's counts of rows, distinct pickup zones and zero-fare trips. The counts must match.
    """
    external_df = external_parquet_table(
        dataset.spark, f"{service.table}_external", path_pattern, service.layout
    )
    tables = {
        "external": external_df,
        "materialized": dataset.replace(f"{service.table}_materialized", external_df),
    }
    return union_by_name(
        trips_df.agg(
            F.lit(table_kind).alias("table_kind"),
            F.count("*").alias("row_count"),
            F.count_distinct("pulocationid").alias("pickup_locations"),
            F.count_if(F.col("fare_amount") == 0).alias("zero_fare_rows"),
        )
        for table_kind, trips_df in tables.items()
    )


def cluster_csv_files(
    files: Sequence[MonthlyFile],
    dataset: Dataset,
    table: str,
    time_cols: Sequence[str],
    vendor_col: str = "vendorid",
) -> list[MonthlyFile]:
    """Create or replace a table from CSV files with no declared schema, and return the rejected files.

    Column names come from the headers, and types are inferred across all valid files. The table is partitioned by
    ``pickup_day``, the date of the first column in ``time_cols``, and clustered by vendor. An entire file is rejected
    if any line has the wrong number of fields or an invalid timestamp.
    """
    metadata_schema = StructType.fromDDL("file_month date, is_bad boolean")
    raw_df = (
        read_by_header(dataset.spark, files)
        if files
        else create_empty_df(dataset.spark, metadata_schema)
    )
    resolved_names = {
        name.lower(): name for name in (*time_cols, vendor_col, *raw_df.columns)
    }
    time_cols, vendor_col = [
        resolved_names[name.lower()] for name in time_cols
    ], resolved_names[vendor_col.lower()]
    missing_cols = [
        name for name in resolved_names.values() if name not in raw_df.columns
    ]
    raw_df = raw_df.select(
        "*", *(F.lit(None).cast("string").alias(name) for name in missing_cols)
    )
    time_exprs = {name: parse_timestamp_ntz(quoted(name)) for name in time_cols}
    parse_errors = (
        F.isnotnull(quoted(name)) & F.isnull(expr) for name, expr in time_exprs.items()
    )
    with materialized(
        raw_df.withColumns(
            {**time_exprs, "is_bad": reduce(or_, parse_errors, F.col("is_bad"))}
        )
    ) as df:
        valid_files = exclude_bad_files(files, df)
        trips_df = df.filter(
            is_in_days(F.col("file_month"), [file.month for file in valid_files])
        ).drop("file_month", "is_bad")
        typed_df = with_inferred_types(trips_df, trips_df.drop(*time_cols).columns)
        dataset.replace(
            table,
            typed_df,
            TimePartitioning(
                "pickup_day", quoted(time_cols[0]), cluster_by=[quoted(vendor_col)]
            ),
        )
    return [file for file in files if file not in valid_files]


def count_vendor_trips_per_day(
    trips_df: DataFrame,
    vendor_id: int,
    start_date: date,
    end_date: date,
    dropoff_col: str,
    vendor_col: str = "vendorid",
) -> DataFrame:
    """Return a vendor's trip count and latest drop-off per pickup day.

    Expects a table written by :func:`cluster_csv_files`. Partitions outside the date range are pruned. If the vendor
    column is numeric, predicate pushdown also skips the Parquet row groups of other vendors.
    """
    vendor_expr = F.col(quoted(vendor_col))
    if not isinstance(trips_df.select(vendor_expr).schema[0].dataType, NumericType):
        vendor_expr = parse_as(vendor_expr.cast("string"), DoubleType())
    vendor_df = trips_df.filter(
        F.col("pickup_day").between(start_date, end_date) & (vendor_expr == vendor_id)
    )
    return vendor_df.groupBy("pickup_day").agg(
        F.count("*").alias("trips"), F.max(quoted(dropoff_col)).alias("last_dropoff")
    )
