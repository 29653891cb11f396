"""Cursor-based incremental loading of nested records from a paginated API, with schema evolution."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.frames import create_empty_df
from tripmart.functions.parsing import parse_timestamp_utc
from tripmart.jobs.documents import DocumentTables
from tripmart.jobs.ride_api import iter_pending_runs
from tripmart.operators.cursor import Cursor
from tripmart.operators.inference import coalesce_variant_columns
from tripmart.operators.nested import SEPARATOR
from tripmart.scratch import materialized
from tripmart.sinks.dataset import Dataset
from tripmart.sources.json import with_raw_json_values
from tripmart.sources.paged import ExtractionResult, PageSource, extract_pages

_RECORD_POSITION_COLUMNS = ("feed_id", "page_no", "position")
_BOOKING_SCHEMA = """row_id string, feed_id bigint, load_id int, record_hash string, time__dropoff timestamp,
    fare__total_amt double, shift_start string, cab__model_year bigint, payment__method string"""
_PASSENGER_SCHEMA = (
    "parent_id string, row_id string, list_idx int, name string, is_member boolean"
)
_BAG_SCHEMA = "parent_id string, list_idx int, weight_kg double"


def load_new_records(
    source: PageSource,
    dataset: Dataset,
    table: str,
    cursor_field: str,
    initial_watermark: datetime,
    record_key: str,
    first_page: int = 1,
) -> DataFrame:
    """Append full records at or after each feed's watermark to ``table`` and its child tables.

    ``cursor_field`` and ``record_key`` are paths in the raw record, such as ``time.dropoff``. A record exactly at
    the watermark is loaded unless an earlier run stored its key. Watermarks and keys are stored in
    ``<table>_state`` and ``<table>_keys`` and committed in the same load as the data, so an interrupted run cannot
    leave them out of sync. Quoted values remain strings, and other values keep their JSON types.

    Returns a report of the API pulls. A failed pull is reported and changes nothing.
    """
    extraction = extract_pages(source, first_page)
    state_table = f"{table}_state"
    keys_table = f"{table}_keys"
    tables = DocumentTables(
        dataset, table, unique_by=_RECORD_POSITION_COLUMNS, detect_types=False
    )
    cursor = Cursor(
        "cursor_time", initial_watermark, per=["feed_id"], identity=["record_key"]
    )

    def with_cursor_columns(result: ExtractionResult) -> DataFrame:
        raw_df = with_raw_json_values(
            result.records(), {cursor.column: cursor_field, "record_key": record_key}
        )
        return raw_df.withColumn(cursor.column, parse_timestamp_utc(cursor.column))

    dataset.create_if_absent(
        state_table, cursor.empty_state(with_cursor_columns(extraction)).schema
    )
    dataset.create_if_absent(
        keys_table, StructType.fromDDL("feed_id bigint, record_key string")
    )

    for run_no, run in iter_pending_runs(extraction, dataset, state_table):
        state_df = dataset.read(state_table)
        new_records_df = cursor.new_rows(
            with_cursor_columns(run), state_df, loaded=dataset.read(keys_table)
        )
        with materialized(new_records_df) as records_df, dataset.load(run_no) as load:
            if load.append(keys_table, records_df.select("feed_id", "record_key")):
                tables.write_json(
                    records_df.select(
                        *_RECORD_POSITION_COLUMNS, F.col("record").alias("body")
                    ),
                    "append",
                    load,
                )
            load.replace(state_table, cursor.advance(state_df, records_df))
    return extraction.pulls()


def read_bookings_with_bags(dataset: Dataset, table: str) -> DataFrame:
    """Read bookings left-joined to their passengers and bags, conforming each table to a fixed schema."""

    def read_table(schema_ddl: str, *child_path: str) -> DataFrame:
        table_name = SEPARATOR.join([table, *child_path])
        schema = StructType.fromDDL(schema_ddl)
        if not dataset.has_table(table_name):
            return create_empty_df(dataset.spark, schema)
        return coalesce_variant_columns(dataset.read(table_name), schema)

    promo_counts_df = (
        read_table("parent_id string", "promo_codes")
        .groupBy("parent_id")
        .count()
        .toDF("row_id", "promo_count")
    )
    passengers_df = read_table(_PASSENGER_SCHEMA, "passengers").toDF(
        "row_id", "passenger", "passenger_idx", "name", "is_member"
    )
    bags_df = read_table(_BAG_SCHEMA, "passengers", "bags").toDF(
        "passenger", "bag_idx", "weight_kg"
    )
    bookings_df = (
        read_table(_BOOKING_SCHEMA)
        .join(promo_counts_df, "row_id", "left")
        .fillna(0, ["promo_count"])
    )
    return bookings_df.join(
        passengers_df.join(bags_df, "passenger", "left"), "row_id", "left"
    ).drop("row_id", "passenger")
