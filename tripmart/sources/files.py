"""Generic file readers: CSV with inferred or overridden types, and reader selection by format or extension."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.functions.names import quoted
from tripmart.operators.inference import with_inferred_types
from tripmart.session import batched_listing
from tripmart.sources.text import skip_header_lines

# Unquoted empty fields are always null. Setting nullValue to a sentinel that never occurs in the data stops
# Spark from also reading quoted empty strings as null.
_CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\uffff",
    "recursiveFileLookup": True,
}
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class FileFormat:
    """A data source with options that round-trip nulls, empty strings, whitespace and line breaks."""

    source: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)

    @staticmethod
    def named(name: str) -> FileFormat:
        """Return the format for ``parquet``, ``csv``, ``jsonl`` or any other installed Spark data source."""
        return _FORMATS.get(name, FileFormat(name))


_FORMATS = {
    "csv": FileFormat(
        "csv",
        {
            "header": True,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        | _TIMESTAMP_FORMAT_OPTIONS,
        _CSV_READ_OPTIONS | {"multiLine": True} | _TIMESTAMP_FORMAT_OPTIONS,
    ),
    "jsonl": FileFormat(
        "json",
        {"ignoreNullFields": False} | _TIMESTAMP_FORMAT_OPTIONS,
        _TIMESTAMP_FORMAT_OPTIONS,
    ),
}


class UnknownFileFormatError(ValueError):
    """The file extension is neither CSV nor Parquet."""


def read_files(
    spark: SparkSession, paths: str | list[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read directories written by ``write_files``."""
    format_spec = FileFormat.named(file_format)
    with batched_listing(spark):
        return (
            spark.read.format(format_spec.source)
            .options(**format_spec.read_options)
            .schema(schema)
            .load(paths)
        )


def detect_file_format(path: str) -> str:
    """Return ``csv`` or ``parquet`` based on the file extension."""
    if path.endswith((".csv", ".csv.gz")):
        return "csv"
    if path.endswith(".parquet"):
        return "parquet"
    raise UnknownFileFormatError(f"{path} is neither CSV nor Parquet")


def read_csv_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, or optionally compressed CSV as string columns, from a file or a directory of part files.

    The first line of each CSV file is its header. Every later line is a row, and blank lines become all-null rows.
    """
    if detect_file_format(path) == "parquet":
        return spark.read.option("recursiveFileLookup", True).parquet(path)
    column_names = spark.read.options(**_CSV_READ_OPTIONS).csv(path).columns or ["_c0"]
    schema_ddl = StructType(
        [StructField(name, StringType()) for name in column_names]
    ).toDDL()
    fields = F.from_csv(
        "value",
        schema_ddl,
        {name: str(value) for name, value in _CSV_READ_OPTIONS.items()},
    ).alias("fields")
    return (
        skip_header_lines(spark.read.text(path, recursiveFileLookup=True))
        .select(fields)
        .select("fields.*")
    )


def read_csv(
    spark: SparkSession, paths: str | list[str], timestamps: Sequence[str] = ()
) -> DataFrame:
    """Read optionally compressed CSV files that share a header, inferring column types from all values.

    Columns in ``timestamps`` are cast to ``timestamp_ntz``; invalid values fail the query.
    """
    raw_df = spark.read.options(**_CSV_READ_OPTIONS).csv(paths)
    typed_df = with_inferred_types(raw_df, raw_df.drop(*timestamps).columns)
    return typed_df.withColumns(
        {name: F.col(quoted(name)).cast("timestamp_ntz") for name in timestamps}
    )


def read_seed(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a manually maintained lookup CSV. Values, including ``NA``, stay strings unless cast by ``column_types``."""
    raw_df = spark.read.options(**_CSV_READ_OPTIONS, multiLine=True).csv(path)
    return raw_df.withColumns(
        {
            name: F.col(quoted(name)).cast(data_type)
            for name, data_type in column_types.items()
        }
    )
