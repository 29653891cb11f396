"""Looking into monthly files before, or instead of, loading them.

The audits take a table of lines, ``filename, chunk_id, line_no, line_text``, in which line 1 of every
chunk is the file's header. The other functions read a folder in place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.frames import create_report_df
from tripmart.functions.money import exact_sum
from tripmart.functions.names import quoted
from tripmart.jobs.monthly_load import STRICT, LoadProfile
from tripmart.operators.inference import infer_type_name
from tripmart.operators.joins import union_by_name
from tripmart.operators.lines import LineParser, bad_lines, split_fields
from tripmart.operators.sizing import broadcast_if_small, repartition_for_parsing
from tripmart.schemas import SERVICES, Service
from tripmart.scratch import materialize
from tripmart.sinks.files import write_files
from tripmart.sources.files import (
    UnknownFileFormatError,
    detect_file_format,
    read_csv_or_parquet,
    read_files,
)
from tripmart.sources.monthly import (
    lookup_file_name,
    list_monthly_files,
    extract_month_from_path,
    read_lines,
    exclude_bad_files,
)
from tripmart.storage import StoragePath

log = logging.getLogger(__name__)


def _filter_by_service(lines: DataFrame, service: Service) -> DataFrame:
    return repartition_for_parsing(
        lines.filter(F.col("filename").startswith(f"{service.table}_"))
    )


def quarantine_bad_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write every line that would fail a strict load to ``folder``, with its reason, and return them."""
    data_lines = lines.filter("line_no != 1")
    found = union_by_name(
        bad_lines(_filter_by_service(data_lines, service), service.layout)
        for service in SERVICES.values()
    )
    found = found.select(
        "chunk_id",
        "line_no",
        "filename",
        "fault",
        "field_count",
        "column_name",
        "line_text",
    )
    write_files(found, folder)
    return read_files(lines.sparkSession, folder, "parquet", found.schema)


def audit_loads(lines: DataFrame, profile: LoadProfile = STRICT) -> DataFrame:
    """What loading each service's files in month order would do, file by file, without writing a table."""
    parsed = union_by_name(
        profile.parser(service)(_filter_by_service(lines, service))
        .withColumns({"service": F.lit(service.name), "id": profile.row_id(service)})
        .selectExpr("service", "filename", "line_no != 1 AS is_data", "is_bad", "id")
        for service in SERVICES.values()
    )
    ids = materialize(parsed)
    line_counts = F.count_if("is_data").alias("data_lines"), F.expr(
        "count_if(is_data AND is_bad) AS bad_lines"
    )
    files = materialize(ids.groupBy("service", "filename").agg(*line_counts))
    accepted = ids.filter("is_data").join(
        broadcast_if_small(files.filter("bad_lines = 0")), "filename", "left_semi"
    )

    # After counting, an id has at most one row per file, however often it occurs.
    counted = (
        accepted.groupBy("service", "id", "filename")
        .count()
        .withColumn("month", extract_month_from_path("filename"))
    )
    firsts = counted.withColumn(
        "first_month", F.min("month").over(Window.partitionBy("id", "service"))
    )
    inserted = (
        firsts.filter("month = first_month")
        .groupBy("filename")
        .agg(F.sum("count").alias("inserted"))
    )

    so_far = Window.partitionBy("service").orderBy("filename")
    return files.join(inserted, "filename", "left").select(
        "filename",
        F.expr("if(bad_lines > 0, 'rejected', 'loaded') AS status"),
        "data_lines",
        "bad_lines",
        F.zeroifnull("inserted").alias("rows_inserted"),
        F.expr(
            "if(bad_lines > 0, 0, data_lines - zeroifnull(inserted)) AS rows_skipped"
        ),
        F.sum(F.zeroifnull("inserted")).over(so_far).alias("table_rows"),
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """The type of each column of each file, judged by all the lines that are as wide as its header.

    The lines are summed up per width before they meet the headers, so only summaries are joined.
    """
    split = repartition_for_parsing(lines).select(
        "filename", "line_no", split_fields().alias("fields")
    )
    fields = split.selectExpr(
        "filename",
        "line_no",
        "size(fields) AS width",
        "posexplode_outer(fields) AS (at, text)",
    )
    columns = (
        fields.filter("line_no = 1")
        .selectExpr("filename", "width", "at", "text AS column_name")
        .distinct()
    )
    found = (
        fields.filter("line_no != 1 AND text != ''")
        .groupBy("filename", "width", "at")
        .agg(infer_type_name("text").alias("detected"), F.count("*").alias("filled"))
    )
    return columns.join(found, ["filename", "width", "at"], "left").selectExpr(
        "filename",
        "at + 1 AS column_position",
        "column_name",
        "coalesce(detected, 'string') AS inferred_type",
        "zeroifnull(filled) AS filled_values",
    )


def register_external_csv_table(
    spark: SparkSession, name: str, folder: str, service: Service
) -> list[str]:
    """Expose the service's CSV files as the view ``name``, with exact decimals and without copying them.

    Surplus fields are ignored. Files with a short or mistyped line are left out; their names are returned.
    """
    files = list(list_monthly_files(spark, folder, service.name).values())
    parser = LineParser(
        service.layout, allow_surplus=True, stored_as=service.warehouse_layout
    )
    good_files = exclude_bad_files(files, parser(read_lines(spark, files)))
    rows = parser(read_lines(spark, good_files)).withColumn(
        "filename", lookup_file_name(good_files)
    )
    rows.selectExpr("filename", *service.layout.names).createOrReplaceTempView(name)
    return [file.name for file in files if file not in good_files]


def compute_payment_totals(trips: DataFrame) -> DataFrame:
    """Trips, distance and revenue per file and payment code."""
    sums = [
        exact_sum(trips, name).alias(name) for name in ("trip_distance", "total_amount")
    ]
    return trips.groupBy("filename", "payment_type").agg(
        F.count("*").alias("trips"), *sums
    )


def build_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per file of a mixed folder: its format, its rows, and those with a vendor in the first column.

    A file that is neither CSV nor Parquet is listed as ``refused`` and does not stop the others.
    """
    listed = []
    vendors = [create_report_df(spark, [], "filename string, vendor boolean")]
    for name in StoragePath(spark, folder).names():
        try:
            rows = read_csv_or_parquet(spark, f"{folder}/{name}")
        except UnknownFileFormatError as error:
            log.warning("refused: %s", error)
            listed.append((name, "refused"))
            continue
        listed.append((name, detect_file_format(name)))
        if rows.columns:
            vendors.append(
                rows.select(F.lit(name), F.isnotnull(quoted(rows.columns[0]))).toDF(
                    "filename", "vendor"
                )
            )

    counts = (
        union_by_name(vendors)
        .groupBy("filename")
        .agg(F.count("*").alias("rows"), F.count_if("vendor").alias("filled"))
    )
    return (
        create_report_df(spark, listed, "filename string, file_format string")
        .join(counts, "filename", "left")
        .selectExpr(
            "filename",
            "file_format",
            "if(file_format = 'refused', NULL, zeroifnull(rows)) AS row_count",
            "if(file_format = 'refused', NULL, zeroifnull(filled)) AS vendor_rows",
        )
    )
