"""Entry points that run each job on a directory of raw tables.

Each function takes a SparkSession and the input directory, runs its job against a new scratch dataset, and
returns the job's output. To persist the tables, call the job directly with your own dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.frames import create_report_df
from tripmart.functions.money import exact_sum
from tripmart.jobs import (
    archive,
    bookings,
    conversion,
    documents,
    file_audits,
    layouts,
    payments,
    products,
    ride_api,
    rides,
    vehicles,
)
from tripmart.jobs.warehouse import (
    FACT,
    MART,
    MODEL_REPORT_SCHEMA,
    Warehouse,
    create_staging_view,
)
from tripmart.operators.batches import get_batch_numbers, split_batches
from tripmart.operators.filters import filter_date_range, filter_timestamp_range
from tripmart.operators.inference import conform_to_schema
from tripmart.operators.joins import union_by_name
from tripmart.operators.profile import count_partition_rows, profile_columns
from tripmart.schemas import GREEN, SERVICES, YELLOW
from tripmart.scratch import materialize, create_scratch_dir
from tripmart.session import run_concurrently
from tripmart.sinks.dataset import Dataset, WriteDisposition
from tripmart.sources.monthly import extract_month_from_path
from tripmart.sources.paged import RecordedPages, extract_pages
from tripmart.sources.parquet import read_raw_trips, read_table


def _create_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    lookup_df = read_table(spark, data_dir, "zone_lookup")
    return Warehouse(
        Dataset.in_scratch(spark), read_raw_trips(spark, data_dir), lookup_df
    )


def _build_and_read_model(
    spark: SparkSession, data_dir: str, model: str, test_run: bool = False
) -> DataFrame:
    warehouse = _create_warehouse(spark, data_dir)
    warehouse.build([model], test_run)
    return warehouse.read(model)


def stg_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green trips staging view: typed, keyed and deduplicated by vendor and pickup time."""
    return create_staging_view(read_table(spark, data_dir, GREEN.table), GREEN)


def stg_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow trips staging view, with the same columns as the green trips view."""
    return create_staging_view(read_table(spark, data_dir, YELLOW.table), YELLOW)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from both services' staged trips with known pickup and drop-off zones."""
    return _build_and_read_model(spark, data_dir, FACT)


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue mart: totals, trip counts and averages by pickup zone, month and service."""
    return _build_and_read_model(spark, data_dir, MART)


def warehouse_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table in a test run limited to 100 trips per service."""
    return _build_and_read_model(spark, data_dir, FACT, test_run=True)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all models, and return a per-model report."""
    return create_report_df(
        spark, _create_warehouse(spark, data_dir).build().models, MODEL_REPORT_SCHEMA
    )


def revenue_refresh(
    spark: SparkSession, data_dir: str, cutoff_month: date = date(2019, 5, 1)
) -> DataFrame:
    """Build the mart from files through the cutoff month, refresh it with later files, and return the changes."""
    warehouse = _create_warehouse(spark, data_dir)
    is_initial_load = extract_month_from_path("filename") <= F.lit(cutoff_month)
    initial_trips = {
        service: trips_df.filter(is_initial_load)
        for service, trips_df in warehouse.raw.items()
    }
    Warehouse(warehouse.dataset, initial_trips, warehouse.lookup).build([MART])
    new_trips = {
        service: trips_df.filter(~is_initial_load)
        for service, trips_df in warehouse.raw.items()
    }
    return warehouse.refresh(new_trips, stop_on_error=False)


def archive_trip_import(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2019, 2020)
) -> DataFrame:
    """Import the given archive years into one raw table per service, and return their union."""
    dataset = Dataset.in_scratch(spark)
    trips_df = read_table(spark, data_dir, "archive_trips")
    combined_df = union_by_name(
        (
            archive.import_archive(trips_df, dataset, s, years)
            for s in SERVICES.values()
        ),
        allow_missing=True,
    )
    leading_columns = [
        "service",
        "archive_year",
        "vendorid",
        YELLOW.pickup,
        YELLOW.dropoff,
    ]
    return combined_df.selectExpr(
        *leading_columns, *combined_df.drop(*leading_columns).columns
    )


def archive_to_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all archive years into raw tables, and build the revenue mart from them."""
    dataset = Dataset.in_scratch(spark)
    trips_df = read_table(spark, data_dir, "archive_trips")
    years = get_batch_numbers(trips_df, "archive_year")
    raw_trips = {
        service: archive.import_archive(trips_df, dataset, service, years)
        for service in SERVICES.values()
    }
    warehouse = Warehouse(
        dataset, raw_trips, read_table(spark, data_dir, "zone_lookup")
    )
    warehouse.build([MART])
    return warehouse.read(MART)


def monthly_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive to CSV by service and pickup month, and list the output files."""
    return conversion.export_months(
        read_table(spark, data_dir, "archive_trips"),
        create_scratch_dir(spark, "export"),
    ).files


def _partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return layouts.partition_by_pickup_day(
        read_table(spark, data_dir, YELLOW.table), Dataset.in_scratch(spark), YELLOW
    )


def _clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    return layouts.cluster_by_vendor(
        read_table(spark, data_dir, YELLOW.table), Dataset.in_scratch(spark), YELLOW
    )


def partitioned_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition yellow trips by pickup day, and list the partitions by row count."""
    return count_partition_rows(
        _partitioned(spark, data_dir), f"{YELLOW.table}_partitioned", "pickup_day"
    )


def clustered_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition yellow trips by drop-off day, cluster by vendor, and return totals per day and vendor."""
    trips_df = _clustered(spark, data_dir)
    return trips_df.groupBy("dropoff_day", "vendorid").agg(
        F.count("*").alias("trips"),
        exact_sum(trips_df, "total_amount").alias("total_amount"),
    )


def vendors_by_pickup_days(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 1, 1),
    last: date = date(2019, 1, 30),
) -> DataFrame:
    """Count trips per vendor in a pickup date range, using partition pruning."""
    trips_df = filter_date_range(
        _partitioned(spark, data_dir), YELLOW.pickup, first, last, day="pickup_day"
    )
    return trips_df.groupBy("vendorid").agg(F.count("*").alias("trips"))


def vendors_by_dropoff_instants(
    spark: SparkSession,
    data_dir: str,
    first: datetime = datetime(2024, 3, 1),
    last: datetime = datetime(2024, 3, 15),
) -> DataFrame:
    """Count trips per vendor in a drop-off timestamp range, using partition pruning on the clustered table."""
    trips_df = filter_timestamp_range(
        _clustered(spark, data_dir), YELLOW.dropoff, first, last, day="dropoff_day"
    )
    return trips_df.groupBy("vendorid").agg(F.count("*").alias("trips"))


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the CSV lines that would fail a strict load."""
    quarantine_path = f"{create_scratch_dir(spark, 'quarantine')}/bad_lines"
    return file_audits.quarantine_bad_lines(
        read_table(spark, data_dir, "trip_file_lines"), quarantine_path
    )


def monthly_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts for a strict load of each monthly file."""
    return file_audits.audit_loads(read_table(spark, data_dir, "trip_file_lines"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each monthly file to expose schema drift."""
    return file_audits.infer_file_schemas(
        read_table(spark, data_dir, "trip_file_lines")
    )


def _create_ride_api_source(spark: SparkSession, data_dir: str) -> RecordedPages:
    return RecordedPages(read_table(spark, data_dir, "ride_api_pages"))


def _select_ride_columns(table: DataFrame) -> DataFrame:
    return table.selectExpr(
        "feed_id", "int(load_id) AS load_id", *ride_api.RIDE_COLUMNS
    )


def api_pull_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pagination progress of each ride API pull."""
    return extract_pages(_create_ride_api_source(spark, data_dir)).pulls()


def api_rides_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ride API runs, overwriting a feed's rides on each complete pull."""
    dataset = Dataset.in_scratch(spark)
    ride_api.load_rides(
        _create_ride_api_source(spark, data_dir), dataset, "rides", "replace"
    )
    return _select_ride_columns(dataset.read("rides"))


def api_rides_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs incrementally using a drop-off time watermark, and return the rides."""
    dataset = Dataset.in_scratch(spark)
    ride_api.load_new_rides(_create_ride_api_source(spark, data_dir), dataset, "rides")
    return _select_ride_columns(dataset.read("rides"))


def api_cursor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs incrementally, and report how each advanced the drop-off time watermark."""
    return ride_api.load_new_rides(
        _create_ride_api_source(spark, data_dir), Dataset.in_scratch(spark)
    )


def api_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all runs with schema evolution, and return old and new rides in a common schema."""
    dataset = Dataset.in_scratch(spark)
    ride_api.load_rides(
        _create_ride_api_source(spark, data_dir),
        dataset,
        "rides",
        "append",
        evolve=True,
    )
    old_columns = "feed_id bigint, load_id int, vendor_name string, trip_pickup_date_time timestamp, total_amt double"
    new_columns = "cab_model_year bigint, shift_start string, is_shared boolean"
    return conform_to_schema(
        dataset.read("rides"), StructType.fromDDL(f"{old_columns}, {new_columns}")
    )


def api_nested_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load nested bookings incrementally with schema evolution, and return them with passengers and bags."""
    dataset = Dataset.in_scratch(spark)
    source = RecordedPages(read_table(spark, data_dir, "booking_api_pages"))
    bookings.load_new_records(
        source,
        dataset,
        "bookings",
        "time.dropoff",
        ride_api.INITIAL_WATERMARK,
        "record_hash",
    )
    return bookings.read_bookings_with_bags(dataset, "bookings")


def api_avg_trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean duration of the API's current rides."""
    return ride_api.compute_mean_duration(
        extract_pages(_create_ride_api_source(spark, data_dir))
    )


def api_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the API's record schema from all records."""
    return documents.discover_fields(
        extract_pages(_create_ride_api_source(spark, data_dir)).records(),
        Dataset.in_scratch(spark),
    )


def api_rides_lake_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the API's current rides to Parquet, CSV and JSON Lines, and return vendor totals for each format."""
    current_rides_df = materialize(
        ride_api.get_current_rides(
            extract_pages(_create_ride_api_source(spark, data_dir))
        )
    )
    lake_dir = create_scratch_dir(spark, "lake")

    def export(file_format: str) -> DataFrame:
        return ride_api.export_rides(
            current_rides_df, lake_dir, f"rides_{file_format}", file_format
        )

    return union_by_name(run_concurrently(spark, export, ["parquet", "csv", "jsonl"]))


def json_auto_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load product downloads and each run's API pages with schema inference, and profile the resulting tables."""
    dataset = Dataset.in_scratch(spark)
    download_tables = documents.DocumentTables(
        dataset, "downloads", unique_by=["response_id"]
    )
    download_tables.ingest_json(read_table(spark, data_dir, "product_feeds"), "append")

    page_tables = documents.DocumentTables(
        dataset, "pages", unique_by=["feed_id", "page_no", "attempt"]
    )
    for run_no, responses_df in split_batches(
        read_table(spark, data_dir, "ride_api_pages"), "run_no"
    ):
        page_tables.ingest_json(responses_df, "append", run_no)
    return union_by_name(
        profile_columns(dataset.read(table), table) for table in dataset.tables()
    )


def brand_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per brand in the product downloads, in descending order."""
    return products.summarize_brands(
        read_table(spark, data_dir, "product_feeds"),
        create_scratch_dir(spark, "products"),
    )


def product_column_projection(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("title", "brand", "stock", "warranty"),
    default: str = "N/A",
) -> DataFrame:
    """Select the given fields from each product, filling missing fields with a default."""
    projected_df = products.select_product_columns(
        read_table(spark, data_dir, "product_feeds"), columns, default
    )
    return projected_df.withColumnRenamed("position", "product_idx")


def _ride_tables(
    spark: SparkSession, data_dir: str, disposition: WriteDisposition
) -> Dataset:
    """Ingest ride documents into a new dataset: in a single load for "replace", otherwise batch by batch."""
    dataset = Dataset.in_scratch(spark)
    deliveries_df = read_table(spark, data_dir, "ride_documents")
    if disposition != "replace":
        for load_no, batch_df in split_batches(deliveries_df, "load_no"):
            rides.ingest_rides(batch_df, dataset, disposition, load_no)
    if not dataset.has_table(rides.RIDES):
        rides.ingest_rides(deliveries_df, dataset, "replace")
    return dataset


def ride_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all ride documents, and return the flattened root table."""
    return (
        _ride_tables(spark, data_dir, "replace")
        .read(rides.RIDES)
        .drop("load_no", "root_key")
    )


def ride_passenger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all ride documents, and return the passengers joined to their parent deliveries."""
    joined_df = rides.read_rides_with_passengers(
        _ride_tables(spark, data_dir, "replace"), "inner"
    )
    return joined_df.selectExpr(
        "delivery_id",
        "list_idx",
        "name",
        "rating",
        "parent_id",
        "passenger_id AS row_id",
    )


def ride_document_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each batch of ride documents, and return the current rides with their passengers."""
    return rides.read_rides_with_passengers(
        _ride_tables(spark, data_dir, "merge")
    ).select(
        "record_hash",
        "list_idx",
        "load_no",
        "delivery_id",
        "vendor_name",
        "time__dropoff",
        "name",
        "rating",
    )


def ride_document_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch of ride documents, and report the growth of the ride and passenger tables."""
    return rides.compute_table_growth(_ride_tables(spark, data_dir, "append"))


def ride_primary_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each batch of ride documents under a primary key constraint, and return the accepted rows."""
    dataset = Dataset.in_scratch(spark)
    source_df = rides.select_keyed_ride_columns(
        read_table(spark, data_dir, "ride_documents")
    )
    dataset.create_if_absent(rides.KEYED_RIDES, source_df.schema)
    for load_no, batch_df in split_batches(source_df, "load_no"):
        rides.insert_keyed_rides(batch_df, dataset, load_no)
    return dataset.read(rides.KEYED_RIDES)


def ride_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current rides, passengers and payments by vendor and payment status."""
    deliveries_df, updates_df = (
        read_table(spark, data_dir, name)
        for name in ("ride_documents", "payment_updates")
    )
    return rides.summarize_payments(deliveries_df, updates_df)


def payment_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch of payment updates, and return each ride's current payment."""
    dataset = Dataset.in_scratch(spark)
    for load_no, batch_df in split_batches(
        read_table(spark, data_dir, "payment_updates"), "load_no"
    ):
        payments.upsert_payments(batch_df, dataset, load_no)
    return payments.read_current_payments(dataset)


def payment_merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inserted, updated and unchanged keys for each batch of payment updates."""
    return payments.build_merge_report(read_table(spark, data_dir, "payment_updates"))


def pickup_timestamp_from_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a pickup timestamp for each payment update, and report which source fields were used."""
    return payments.derive_pickup_timestamps(
        read_table(spark, data_dir, "payment_updates")
    )


def vehicle_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new record versions from each vehicle export, and return the history."""
    dataset = Dataset.in_scratch(spark)
    for load_no, batch_df in split_batches(
        read_table(spark, data_dir, "vehicle_lists"), "load_no"
    ):
        vehicles.append_versions(batch_df, dataset, load_no)
    return vehicles.read_vehicle_history(dataset)


def vehicle_version_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a slowly changing dimension from the vehicle exports."""
    return vehicles.build_vehicle_dimension(
        read_table(spark, data_dir, "vehicle_lists")
    )
