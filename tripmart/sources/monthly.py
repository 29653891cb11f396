"""Readers for monthly trip files named ``<service>_tripdata_<yyyy-MM>.csv``, with or without ``.gz``.

Each name refers to a single file or a directory of chunks ordered by path. The first line of every chunk
is treated as the header, regardless of content. Unless files are read in *quoted* mode, fields cannot
contain commas or line breaks, and quotes enclosing a whole field are stripped. A month is always
represented by its first day.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.names import ColumnOrName
from tripmart.operators.lines import split_fields
from tripmart.operators.sizing import estimated_bytes
from tripmart.scratch import get_scratch_root
from tripmart.sources.text import (
    skip_header_lines,
    merge_multiline_records,
    with_sequence_id,
)
from tripmart.storage import StoragePath

log = logging.getLogger(__name__)

Result = TypeVar("Result")

JOB_ERRORS = (Py4JJavaError, PySparkException)

_FILE_NAME_PATTERN = re.compile(
    r"(?P<service>\w+)_tripdata_(?P<month>\d{4}-(0[1-9]|1[0-2]))\.csv(\.gz)?"
)

_QUOTED_FIELD_PATTERN = r'(?<=^|,)"([^",]*)"(?=,|$)'

# Minimum gzip size that justifies a separate task, and the target maximum per task.
_FEWEST_GZIP_BYTES = 1 << 20
_MOST_GZIP_BYTES = 32 << 20


@dataclass(frozen=True)
class MonthlyFile:
    """The file, or directory of chunks, for one service and month."""

    month: date
    name: str
    path: str


def file_stem(service: str, month: date) -> str:
    return f"{service}_tripdata_{month:%Y-%m}"


def monthly_table_name(service: str, month: date) -> str:
    return f"{service}_tripdata_{month:%Y_%m}"


def month_range(start: date, end: date) -> list[date]:
    """Return every month from the month of ``start`` to the month of ``end``, inclusive."""
    month_indexes = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indexes]


def extract_month_from_path(path: ColumnOrName) -> Column:
    """Extract the month from a monthly file's name or path, or from the path of one of its chunks."""
    return F.substring(F.substring_index(path, "_tripdata_", -1), 1, 7).try_cast("date")


def list_monthly_files(
    spark: SparkSession, input_dir: str, service: str
) -> dict[date, MonthlyFile]:
    """Return the service's files, keyed and sorted by month. Uncompressed files take precedence over gzipped ones."""
    root = StoragePath(spark, input_dir)
    files: dict[date, MonthlyFile] = {}
    for name in root.names():
        if (match := _FILE_NAME_PATTERN.fullmatch(name)) and match[
            "service"
        ] == service:
            month = date.fromisoformat(f"{match['month']}-01")
            files.setdefault(month, MonthlyFile(month, name, f"{root}/{name}"))
    return files


def read_lines(
    spark: SparkSession, files: Sequence[MonthlyFile], with_position: bool = False
) -> DataFrame:
    """Read all data lines, including blank ones, as ``file_month, line_text`` in a single scan.

    ``with_position`` adds ``POSITION_COLUMNS``, the sort key that restores each file's line order.
    """
    text_df = spark.read.text([file.path for file in files], recursiveFileLookup=True)
    lines = _extract_data_lines(text_df, quoted=False)
    lines = (
        with_sequence_id(lines)
        if with_position
        else lines.select("file_month", "line_text")
    )
    has_gzip = any(file.name.endswith(".gz") for file in files)
    return (
        repartition_lines(lines, len(text_df.inputFiles()), estimated_bytes(text_df))
        if has_gzip
        else lines
    )


def read_multiline_records(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> DataFrame:
    """Read each CSV record as ``file_month, line_text``, allowing commas and line breaks in quoted fields."""
    text_df = spark.read.text([file.path for file in files], recursiveFileLookup=True)
    lines = _extract_data_lines(text_df, quoted=True)
    return merge_multiline_records(
        lines, get_scratch_root(spark).session_folder("entries")
    ).select("file_month", "line_text")


def stream_lines(
    spark: SparkSession, input_dir: str, service: str, quoted: bool = False
) -> DataFrame:
    """Stream data lines from the service's files as they arrive in ``input_dir``.

    Files must arrive atomically, via rename. Batch size is unlimited because a limit could separate a file's chunks.
    With ``quoted``, lines are left unchanged and include ``chunk`` and ``split`` so each batch can rebuild records.
    """
    month_glob = "[0-9][0-9][0-9][0-9]-[0-9][0-9]"
    pattern = f"{input_dir}/{service}_tripdata_{month_glob}.{{csv,csv.gz}}"
    # Raise maxFileAge: by default Spark ignores files more than a week older than the newest one.
    text_df = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d"
    ).text(pattern)
    lines = _extract_data_lines(text_df, quoted)
    return lines if quoted else lines.select("file_month", "line_text")


def repartition_lines(
    lines: DataFrame, num_chunks: int = 1, total_bytes: int | None = None
) -> DataFrame:
    """Repartition lines that may come from a few large gzip chunks with a combined size of ``total_bytes``.

    Gzip is not splittable, so one task decompresses each chunk. Parsing takes 10x as long and can be parallelized.
    """
    total_bytes = total_bytes or estimated_bytes(lines)
    cores = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(total_bytes // _FEWEST_GZIP_BYTES, cores),
        min(total_bytes // _MOST_GZIP_BYTES, 16 * cores),
    )
    return (
        lines.repartition(num_partitions) if num_partitions > 2 * num_chunks else lines
    )


def _extract_data_lines(text_df: DataFrame, quoted: bool) -> DataFrame:
    month = extract_month_from_path("chunk")
    line = F.col("value") if quoted else _unquote_fields(F.col("value"))
    return skip_header_lines(text_df).select(
        month.alias("file_month"), line.alias("line_text"), "chunk", "split"
    )


def _unquote_fields(line: Column) -> Column:
    return F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "$1")
    ).otherwise(line)


def read_by_header(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    """Read files with no declared schema in a single scan, taking column names from their headers.

    Returns ``file_month``, a string column for each name in any header, and ``is_bad``, which flags lines
    whose field count differs from their header's. Columns are matched by name regardless of case or
    position, and are null for months that lack them.
    """
    headers = {file.month: _read_first_line(spark, file) for file in files}
    aliases: dict[str, str] = {}
    positions: dict[str, dict[date, int]] = defaultdict(dict)
    for month, header in headers.items():
        for pos, name in enumerate(header.split(",")):
            if name.lower() in ("", "file_month", "is_bad") or month in positions.get(
                name.lower(), ()
            ):
                name = f"{name}_{pos + 1}"
            aliases.setdefault(name.lower(), name)
            positions[name.lower()][month] = pos

    field_counts = {month: header.count(",") + 1 for month, header in headers.items()}
    return (
        read_lines(spark, files)
        .select("file_month", split_fields().alias("fields"))
        .select(
            "file_month",
            *(
                F.nullif(F.get("fields", _lookup_by_month(pos)), F.lit("")).alias(
                    aliases[name]
                )
                for name, pos in positions.items()
            ),
            (F.size("fields") != _lookup_by_month(field_counts)).alias("is_bad"),
        )
    )


def lookup_file_name(files: Sequence[MonthlyFile]) -> Column:
    """Return the file name for each row's ``file_month``, or null if no file matches."""
    return (
        _lookup_by_month({file.month: file.name for file in files})
        if files
        else F.lit(None).cast("string")
    )


def _lookup_by_month(values: Mapping[date, object]) -> Column:
    return F.create_map(*(F.lit(item) for pair in values.items() for item in pair))[
        F.col("file_month")
    ]


def _read_first_line(spark: SparkSession, file: MonthlyFile) -> str:
    first_splits = spark.read.text(file.path, recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    first_row = first_splits.select(_unquote_fields(F.col("value"))).first()
    return first_row[0] if first_row else ""


def exclude_bad_files(files: Sequence[MonthlyFile], df: DataFrame) -> list[MonthlyFile]:
    """Return the files with no ``is_bad`` rows in ``df``, logging a warning for each excluded file."""
    bad_line_counts = dict(df.groupBy("file_month").agg(F.count_if("is_bad")).collect())
    for file in files:
        if bad_line_counts.get(file.month):
            log.warning(
                "%s is left out: it has %d bad lines",
                file.name,
                bad_line_counts[file.month],
            )
    return [file for file in files if not bad_line_counts.get(file.month)]


def run_on_readable_files(
    files: Sequence[MonthlyFile], job: Callable[[Sequence[MonthlyFile]], Result]
) -> tuple[Result | None, list[MonthlyFile]]:
    """Run ``job`` on the files, retrying without any that are unreadable, such as truncated gzip files.

    Returns the job's result (``None`` if no files remain) and the unreadable files. Spark's
    ``ignoreCorruptFiles`` would instead silently keep the rows read before the corruption.
    """
    unreadable: list[MonthlyFile] = []
    while remaining := [file for file in files if file not in unreadable]:
        try:
            return job(remaining), unreadable
        except JOB_ERRORS as error:
            if not (
                failed := [
                    file
                    for file in remaining
                    if f"/{file.name}" in get_read_error_message(error)
                ]
            ):
                raise
            unreadable += failed
    return None, unreadable


def get_read_error_message(error: Exception) -> str:
    """Return the ``FAILED_READ_FILE`` messages in a job error, or an empty string for other failures."""
    return " ".join(re.findall(r"\[FAILED_READ_FILE\b.*", str(error)))
