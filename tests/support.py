"""Shared test helpers for comparing results, inspecting query plans and building small inputs."""

from __future__ import annotations

import contextlib
import gzip
import io
import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.schemas import RIDE_DELIVERY_SCHEMA, Service
from tripmart.sinks.dataset import Dataset
from tripmart.sources.paged import RecordedPages


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_duckdb(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in a folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    arrays = (
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(array.to_pylist() for array in arrays), strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual_rows, expected_rows = (
        _sort_rows(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row == expected_row or all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    columns, rows = run_duckdb(folder, sql)
    assert df.columns == columns
    assert_same_rows(df, rows)


def count_parquet_rows(dataset: Dataset, table: str) -> int:
    """Count the rows a plain Parquet reader would see in the table's current folders."""
    files = (
        file
        for folder in dataset.folders(table)
        for file in Path(folder.removeprefix("file:")).glob("*.parquet")
    )
    return sum(pq.read_metadata(file).num_rows for file in files)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a small DataFrame from sequences or mappings. Columns omitted from a mapping are null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


_DEFAULT_TRIP = {
    "vendorid": "1",
    "pickup": "2019-01-05 10:00:00",
    "dropoff": "2019-01-05 10:10:00",
    "pulocationid": "1",
    "dolocationid": "2",
    "passenger_count": 1,
    "trip_distance": 2.5,
    "payment_type": 1,
    "fare_amount": 10.0,
    "total_amount": 12.0,
}


def make_raw_trips_df(
    spark: SparkSession, service: Service, *trip_overrides: Mapping
) -> DataFrame:
    """Build a raw trips DataFrame with one row per mapping of overrides to the default trip."""
    rows = [{**_DEFAULT_TRIP, **overrides} for overrides in trip_overrides]
    parsed_rows = [
        {
            **row,
            service.pickup: parse_timestamp(row["pickup"]),
            service.dropoff: parse_timestamp(row["dropoff"]),
        }
        for row in rows
    ]
    return make_df(spark, service.layout, parsed_rows)


def make_csv_line(service: Service, **overrides: object) -> str:
    """Build a CSV line for the default trip with the given field overrides."""
    trip = {**_DEFAULT_TRIP, **overrides}
    trip |= {service.pickup: trip["pickup"], service.dropoff: trip["dropoff"]}
    return ",".join(
        "" if trip.get(name) is None else str(trip[name])
        for name in service.layout.names
    )


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def write_monthly_file(
    folder: Path,
    service: Service,
    month: str,
    lines: Iterable[str],
    suffix: str = ".csv",
) -> Path:
    path = folder / f"{service.table}_{month}{suffix}"
    write_lines(path, [",".join(service.layout.names), *lines])
    return path


def make_deliveries_df(
    spark: SparkSession, *rides: tuple[int, str | None, Sequence[str | None] | None]
) -> DataFrame:
    """Build deliveries from (ID, hash, passenger names) tuples. The ride is null if hash and names are both None."""
    rows = []
    for delivery_id, record_hash, names in rides:
        ride = {
            "record_hash": record_hash,
            "time": {"pickup": "2009-06-14 23:23:00", "dropoff": "pending"},
            "coordinates": {"start": {"lon": -41.5, "lat": 31.2}},
            "passengers": names
            and [name and {"name": name, "rating": 4.0} for name in names],
        }
        rows.append(
            (delivery_id, 1, None if record_hash is None and names is None else ride)
        )
    return make_df(spark, RIDE_DELIVERY_SCHEMA, rows)


def make_pull_responses(feed_id: int, run_no: int, *pages: list) -> list[tuple]:
    """Build an HTTP 200 response row for each page, numbering pages from 1."""
    return [
        (feed_id, run_no, page_no, 1, 200, json.dumps(page))
        for page_no, page in enumerate(pages, start=1)
    ]


def make_recorded_pages(
    spark: SparkSession, *pulls: list[tuple], **options: int
) -> RecordedPages:
    schema = "feed_id bigint, run_no int, page_no int, attempt int, http_status int, body string"
    return RecordedPages(
        make_df(spark, schema, [row for pull in pulls for row in pull]), **options
    )
