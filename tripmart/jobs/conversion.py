"""Convert monthly CSV files to Parquet and export trips as monthly CSV files."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.frames import create_empty_df
from tripmart.functions.names import quoted
from tripmart.functions.times import format_month
from tripmart.operators.filters import is_in_days
from tripmart.operators.inference import with_inferred_types
from tripmart.operators.lines import LineParser
from tripmart.schemas import FOR_HIRE_TRIP_SCHEMA, SERVICES
from tripmart.session import parallel_writes
from tripmart.sinks.files import draft_folder, publish, write_files
from tripmart.sinks.layout import repartition_for_write
from tripmart.sources.files import FileFormat, read_files
from tripmart.sources.monthly import (
    MonthlyFile,
    file_stem,
    list_monthly_files,
    extract_month_from_path,
    run_on_readable_files,
    read_by_header,
    read_lines,
    exclude_bad_files,
)
from tripmart.sources.parquet import read_with_schema_drift
from tripmart.storage import StoragePath

log = logging.getLogger(__name__)

MONTH_REPORT_SCHEMA = "service string, file_month string, status string, row_count bigint, filled_values bigint"


class MonthReport(NamedTuple):
    """Conversion result for one month. Counts are read back from the Parquet output."""

    service: str
    file_month: str
    status: Literal["converted", "unreadable", "missing"]
    row_count: int | None = None
    filled_values: int | None = None


def convert_months(
    spark: SparkSession,
    source: str,
    target: str,
    service: str,
    year: int,
    months: Iterable[int] = range(1, 13),
) -> list[MonthReport]:
    """Convert monthly CSV files to ``<target>/<service>/<service>_tripdata_<yyyy-MM>.parquet`` in one job.

    All months share one schema: the service's declared schema or, if it has none, a schema inferred
    across the months. Months that are missing or contain a malformed line are skipped and reported.
    """
    requested_months = [date(year, month, 1) for month in months]
    files_by_month = list_monthly_files(spark, source, service)
    converted, _ = run_on_readable_files(
        [
            files_by_month[month]
            for month in requested_months
            if month in files_by_month
        ],
        lambda files: _convert_and_publish(
            spark, files, StoragePath(spark, target) / service, service
        ),
    )
    reports = []
    for month in requested_months:
        if converted and month in converted:
            reports.append(
                MonthReport(service, f"{month:%Y-%m}", "converted", *converted[month])
            )
        else:
            reports.append(
                MonthReport(
                    service,
                    f"{month:%Y-%m}",
                    "unreadable" if month in files_by_month else "missing",
                )
            )
            log.warning(
                "skipped %s, which is %s", file_stem(service, month), reports[-1].status
            )
    return reports


def convert_each_month(
    spark: SparkSession, source: str, target: str, service: str
) -> list[MonthReport]:
    """Convert each month independently, inferring a schema per month if the service declares none."""
    months = list_monthly_files(spark, source, service)
    return [
        convert_months(spark, source, target, service, month.year, [month.month])[0]
        for month in months
    ]


def read_for_hire_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Read the converted ``fhv`` files into one DataFrame, handling schema drift between months."""
    monthly_paths = (
        StoragePath(spark, folder) / "fhv/fhv_tripdata_*.parquet"
    ).matches()
    trips = read_with_schema_drift(
        spark, monthly_paths, StructType.fromDDL(FOR_HIRE_TRIP_SCHEMA)
    )
    return trips.select(
        format_month(extract_month_from_path("path")).alias("file_month"), "*"
    ).drop("path")


def _convert_and_publish(
    spark: SparkSession, files: Sequence[MonthlyFile], target: StoragePath, service: str
) -> dict[date, tuple[int, int]]:
    """Stage all months, then publish those with no malformed lines after verifying their row counts."""
    observation = Observation()
    metrics = [
        F.expr(f"count_if(file_month = DATE '{file.month}' AND {condition})").alias(
            f"{metric_name} {file.month}"
        )
        for file in files
        for metric_name, condition in (("all", "true"), ("bad", "is_bad"))
    ]
    valid_df = (
        _read_typed_rows(spark, files, service)
        .observe(observation, *metrics)
        .filter("NOT is_bad")
        .drop("is_bad")
    )
    schema = valid_df.drop("file_month").schema
    non_null_count = F.expr(
        " + ".join(f"count({quoted(name)})" for name in schema.names)
    )

    converted = {}
    with draft_folder(spark, target) as staging_dir:
        valid_df.write.partitionBy("file_month").parquet(staging_dir.uri)
        staged_by_month = (
            spark.read.schema(valid_df.schema)
            .parquet(staging_dir.uri)
            .groupBy("file_month")
        )
        staged_counts = {
            month: (rows, values)
            for month, rows, values in staged_by_month.agg(
                F.count("*"), non_null_count
            ).collect()
        }
        source_counts = observation.get
        for month in (
            file.month for file in files if not source_counts[f"bad {file.month}"]
        ):
            converted[month] = staged_counts.get(month, (0, 0))
            output_path = target / f"{file_stem(service, month)}.parquet"
            if converted[month][0] != source_counts[f"all {month}"]:
                raise RuntimeError(
                    f"{output_path.name} does not hold all the lines of its CSV file"
                )
            if month in staged_counts:
                publish(staging_dir / f"file_month={month}", output_path)
            else:
                write_files(create_empty_df(spark, schema), output_path.uri)
    return converted


def _read_typed_rows(
    spark: SparkSession, files: Sequence[MonthlyFile], service: str
) -> DataFrame:
    if service in SERVICES:
        return LineParser(SERVICES[service].layout)(read_lines(spark, files)).drop(
            "line_text"
        )
    raw_df = read_by_header(spark, files)
    readable_df = raw_df.filter(
        is_in_days(
            F.col("file_month"),
            [file.month for file in exclude_bad_files(files, raw_df)],
        )
    )
    return with_inferred_types(
        raw_df,
        raw_df.drop("file_month", "is_bad").columns,
        judged_by=readable_df,
        lossless=True,
    )


@dataclass(frozen=True)
class ExportResult:
    """Export summary. ``files`` has ``service, month_start, file_name, table_name`` and the ``row_count`` read back."""

    files: DataFrame
    undated_rows: int


def export_months(
    trips: DataFrame, folder: str, pickup_col: str = "pickup_datetime"
) -> ExportResult:
    """Export CSV with headers per ``service`` and pickup month, overwriting existing outputs.

    Each output is a directory of part files named like a monthly source file, so large months are written
    in parallel. Rows with a null pickup time cannot be assigned to a month and are skipped and counted.
    """
    spark = trips.sparkSession
    target = StoragePath(trips.sparkSession, folder)
    csv_format = FileFormat.named("csv")
    if null_pickup_count := trips.filter(F.isnull(pickup_col)).count():
        log.warning(
            "%d rows have no pickup time and are not exported", null_pickup_count
        )

    file_name = F.concat(
        "service", F.lit("_tripdata_"), format_month(pickup_col), F.lit(".csv")
    )
    export_df = trips.filter(F.isnotnull(pickup_col)).withColumn("file_name", file_name)
    output_paths = []
    with draft_folder(spark, target) as staging_dir, parallel_writes(spark):
        writer = repartition_for_write(export_df, ["file_name"]).write.partitionBy(
            "file_name"
        )
        writer.options(**csv_format.write_options).csv(staging_dir.uri)
        for partition in staging_dir.names():
            output_paths.append(target / partition.removeprefix("file_name="))
            publish(staging_dir / partition, output_paths[-1])

    written_df = read_files(
        spark, [path.uri for path in output_paths], "csv", trips.schema
    )
    part_counts = written_df.select("_metadata.file_path").groupBy("file_path").count()
    file_counts = part_counts.groupBy(
        F.expr("split_part(file_path, '/', -2) AS file_name")
    ).agg(F.sum("count").alias("row_count"))
    service = F.substring_index("file_name", "_tripdata_", 1)
    month = extract_month_from_path("file_name")
    manifest_df = file_counts.select(
        service.alias("service"),
        month.alias("month_start"),
        "file_name",
        F.concat(service, F.lit("_tripdata_"), format_month(month, "_")).alias(
            "table_name"
        ),
        "row_count",
    )
    return ExportResult(manifest_df, null_pickup_count)
