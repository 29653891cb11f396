"""Load flat ride records from a paginated API."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tripmart.functions.money import exact_sum
from tripmart.functions.names import FieldNameRegistry, snake_case
from tripmart.functions.parsing import parse_timestamp_ntz, parse_as
from tripmart.functions.times import minutes_between
from tripmart.jobs.documents import FIELD_NAMES_TABLE
from tripmart.operators.cursor import Cursor
from tripmart.operators.nested import RESERVED_NAMES, with_row_ids
from tripmart.operators.shapes import MAX_FIELDS
from tripmart.sinks.dataset import Dataset
from tripmart.sinks.files import write_to_lake
from tripmart.sources.files import read_files
from tripmart.sources.json import (
    get_most_frequent_fields,
    extract_fields_as_strings,
    remaining_fields,
)
from tripmart.sources.paged import PULL_KEY, ExtractionResult, PageSource, extract_pages

log = logging.getLogger(__name__)

_NUMBER = DoubleType()
_INTEGER = LongType()
_TIME = TimestampType()
_TEXT = StringType()

# The API's base schema: its original fields and their types.
RIDE_FIELDS = {
    "End_Lat": _NUMBER,
    "End_Lon": _NUMBER,
    "Fare_Amt": _NUMBER,
    "Passenger_Count": _INTEGER,
    "Payment_Type": _TEXT,
    "Rate_Code": _TEXT,
    "Start_Lat": _NUMBER,
    "Start_Lon": _NUMBER,
    "Tip_Amt": _NUMBER,
    "Tolls_Amt": _NUMBER,
    "Total_Amt": _NUMBER,
    "Trip_Distance": _NUMBER,
    "Trip_Dropoff_DateTime": _TIME,
    "Trip_Pickup_DateTime": _TIME,
    "mta_tax": _NUMBER,
    "store_and_forward": _TEXT,
    "surcharge": _NUMBER,
    "vendor_name": _TEXT,
}
RIDE_COLUMNS = tuple(map(snake_case, RIDE_FIELDS))
OTHER_FIELDS = "other_fields"

CURSOR_FIELD = "Trip_Dropoff_DateTime"
INITIAL_WATERMARK = datetime(2009, 6, 15, tzinfo=UTC)

_RECORD_KEY = (*PULL_KEY, "page_no", "position")


class _RideParser:
    """Parses API records into typed ride rows. Values that cannot be parsed as their field's type become null."""

    def __init__(self) -> None:
        self._names = dict(zip(RIDE_FIELDS, RIDE_COLUMNS, strict=True))
        self._typed = {
            column: parse_as(column, RIDE_FIELDS[field])
            for field, column in self._names.items()
        }
        self._texts = [
            field for field, data_type in RIDE_FIELDS.items() if data_type == _TEXT
        ]

    def known(self, records_df: DataFrame) -> DataFrame:
        """Parse each field in ``RIDE_FIELDS`` into a typed column."""
        return extract_fields_as_strings(
            records_df, self._names, self._texts
        ).withColumns(self._typed)

    def all(self, records_df: DataFrame, registry: FieldNameRegistry) -> DataFrame:
        """Parse the known fields and keep all extra fields as strings.

        Types are not inferred for extra fields, since a type inferred from one run could lose data in the next.
        """
        registered_fields = list(registry.known.get("$", ()))
        max_new_fields = max(MAX_FIELDS - len(registered_fields), 0)
        new_fields = get_most_frequent_fields(
            records_df, max_new_fields + 1, besides=[*RIDE_FIELDS, *registered_fields]
        )
        extra_fields = [*registered_fields, *sorted(new_fields[:max_new_fields])]
        if len(new_fields) > max_new_fields:
            records_df = records_df.withColumn(
                OTHER_FIELDS, remaining_fields(besides=[*RIDE_FIELDS, *extra_fields])
            )
        columns = registry.assign(
            "$",
            extra_fields,
            reserved={*RIDE_COLUMNS, *_RECORD_KEY, *RESERVED_NAMES, OTHER_FIELDS},
        )
        raw_df = extract_fields_as_strings(
            records_df,
            self._names | dict(zip(extra_fields, columns, strict=True)),
            [*self._texts, *extra_fields],
        )
        return raw_df.withColumns(self._typed)


def load_rides(
    source: PageSource,
    dataset: Dataset,
    table: str = "rides",
    disposition: Literal["replace", "append"] = "replace",
    evolve: bool = False,
    first_page: int = 1,
) -> DataFrame:
    """Extract the source, load all pending runs, and return the status and progress of each pull.

    With ``replace``, a complete pull overwrites its feed's rows. A failed pull is reported and
    changes nothing. With ``evolve``, new API fields are added as string columns, prioritized by frequency.
    Fields beyond ``MAX_FIELDS`` (e.g. when keys contain IDs) are stored in the ``other_fields`` map column.
    """
    if disposition not in ("replace", "append"):
        raise ValueError(
            f"rides have no key, so they cannot be loaded by {disposition!r}"
        )
    parser = _RideParser()
    extraction = extract_pages(source, first_page)
    _create_table(dataset, table)
    for run_no, run in iter_pending_runs(extraction, dataset, table):
        records_df = run.records()
        registry = FieldNameRegistry(dataset.notes(table).get(FIELD_NAMES_TABLE))
        rides_df = _add_load_metadata(
            parser.all(records_df, registry) if evolve else parser.known(records_df),
            run_no,
        )
        with dataset.load(run_no) as load:
            if disposition == "replace":
                load.merge(
                    table,
                    rides_df,
                    ["feed_id"],
                    also_remove=run.complete_pulls(),
                    evolve=evolve,
                )
            else:
                load.append(table, rides_df, evolve=evolve)
            load.note(table, **{FIELD_NAMES_TABLE: registry.known})
    return extraction.pulls()


def load_new_rides(
    source: PageSource,
    dataset: Dataset,
    table: str = "rides",
    cursor_field: str = CURSOR_FIELD,
    initial_watermark: object = INITIAL_WATERMARK,
    first_page: int = 1,
) -> DataFrame:
    """Append rides whose ``cursor_field`` is at or after their feed's watermark, skipping older rides.

    Watermarks are stored in ``<table>_state`` and committed in the same load as the rows, so an interruption cannot
    leave them out of sync. Returns each pull's seen and loaded counts, earliest loaded cursor value and watermark.
    """
    parser = _RideParser()
    extraction = extract_pages(source, first_page)
    state_table = f"{table}_state"
    cursor = Cursor(
        snake_case(cursor_field),
        initial_watermark,
        per=["feed_id"],
        identity=RIDE_COLUMNS,
    )
    _create_table(dataset, table)
    dataset.create_if_absent(
        state_table, cursor.empty_state(dataset.read(table)).schema
    )

    for run_no, run in iter_pending_runs(extraction, dataset, table):
        state_df = dataset.read(state_table)
        with dataset.load(run_no) as load:
            if load.append(
                table,
                _add_load_metadata(
                    cursor.new_rows(parser.known(run.records()), state_df), run_no
                ),
            ):
                load.replace(state_table, cursor.advance(state_df, load.written(table)))
    return _build_cursor_report(extraction.pulls(), dataset.read(table), cursor)


def _create_table(dataset: Dataset, table: str) -> None:
    column_types = {
        "feed_id": _INTEGER,
        **dict(zip(RIDE_COLUMNS, RIDE_FIELDS.values(), strict=True)),
    }
    column_types |= {"load_id": _TEXT, "row_id": _TEXT}
    dataset.create_if_absent(
        table, StructType([StructField(*column) for column in column_types.items()])
    )


def iter_pending_runs(
    extraction: ExtractionResult, dataset: Dataset, table: str
) -> Iterator[tuple[int, ExtractionResult]]:
    """Yield the runs not yet loaded into ``table`` in order, logging any failed pulls."""
    failed_feed_id = F.when(F.col("status") == "failed", F.col("feed_id"))
    runs_df = (
        extraction.pulls()
        .groupBy("run_no")
        .agg(F.count(failed_feed_id), F.min(failed_feed_id))
    )
    for run_no, failure_count, sample_feed_id in sorted(runs_df.collect()):
        if failure_count:
            log.warning(
                "run %d: %d feeds failed and keep their rows, among them %d",
                run_no,
                failure_count,
                sample_feed_id,
            )
        if not dataset.has_load(table, run_no):
            yield run_no, extraction.of_run(run_no)


def _add_load_metadata(rides_df: DataFrame, run_no: int) -> DataFrame:
    return with_row_ids(rides_df, str(run_no), _RECORD_KEY).drop(
        "run_no", "page_no", "position"
    )


def _build_cursor_report(
    pulls_df: DataFrame, rides_df: DataFrame, cursor: Cursor
) -> DataFrame:
    stats_df = rides_df.groupBy(
        "feed_id", F.col("load_id").cast("int").alias("run_no")
    ).agg(
        F.count("*").alias("rows_loaded"),
        F.min(cursor.column).alias("earliest_loaded"),
        F.max(cursor.column).alias("latest_loaded"),
    )
    watermark = F.max("latest_loaded").over(
        Window.partitionBy("feed_id").orderBy("run_no")
    )
    # Use a full join: runs from earlier extractions have no matching pull but still advanced the watermark.
    runs_df = pulls_df.join(stats_df, list(PULL_KEY), "full").withColumn(
        "mark_after", F.coalesce(watermark, F.lit(cursor.initial))
    )
    return runs_df.filter("status IS NOT NULL").selectExpr(
        *PULL_KEY,
        "CASE WHEN status = 'failed' THEN status WHEN rows_loaded > 0 THEN 'loaded' ELSE 'nothing_new' END AS status",
        "if(status = 'failed', 0, records_fetched) AS records_seen",
        "zeroifnull(rows_loaded) AS rows_loaded",
        "earliest_loaded",
        "mark_after",
    )


def get_current_rides(extraction: ExtractionResult) -> DataFrame:
    """Return the rides from each feed's latest complete pull, equivalent to loading all runs with ``replace``."""
    rides_df = _RideParser().known(extraction.latest().records())
    return rides_df.selectExpr("feed_id", "run_no AS load_id", *RIDE_COLUMNS)


def compute_mean_duration(extraction: ExtractionResult) -> DataFrame:
    """Return the current ride count, the count with both timestamps, and the average duration in minutes."""
    time_cols = {"Trip_Pickup_DateTime": "pickup", "Trip_Dropoff_DateTime": "dropoff"}
    times_df = extract_fields_as_strings(
        extraction.latest().records(), time_cols
    ).withColumns({c: parse_timestamp_ntz(c) for c in time_cols.values()})
    durations_df = times_df.select(
        minutes_between("pickup", "dropoff").alias("minutes")
    )
    return durations_df.selectExpr(
        "count(*) AS rides",
        "count(minutes) AS timed_rides",
        "avg(minutes) AS avg_minutes",
    )


def export_rides(
    rides_df: DataFrame, lake_dir: str, dataset_name: str, file_format: str
) -> DataFrame:
    """Write rides to ``<lake_dir>/<dataset_name>/rides``, read them back, and aggregate by vendor.

    The aggregates show whether the format preserved nulls, empty strings, amounts and timestamps.
    """
    path = write_to_lake(rides_df, lake_dir, dataset_name, "rides", file_format)
    exported_df = read_files(rides_df.sparkSession, path, file_format, rides_df.schema)
    return exported_df.groupBy(
        F.lit(file_format).alias("file_format"), "vendor_name"
    ).agg(
        F.count("*").alias("rides"),
        F.count("store_and_forward").alias("flagged_rides"),
        exact_sum(rides_df, "total_amt").alias("total_amt"),
        F.min("trip_pickup_date_time").alias("first_pickup"),
        F.max("trip_dropoff_date_time").alias("last_dropoff"),
    )
