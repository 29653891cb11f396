"""Parquet readers for named tables, glob patterns and monthly files with schema drift."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tripmart.frames import create_empty_df
from tripmart.operators.inference import conform_to_schema
from tripmart.operators.joins import union_by_name
from tripmart.schemas import SERVICES, Service
from tripmart.session import batched_listing
from tripmart.storage import StoragePath


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_trips(spark: SparkSession, data_dir: str) -> dict[Service, DataFrame]:
    """Read the raw trip table for each service."""
    return {
        service: read_table(spark, data_dir, service.table)
        for service in SERVICES.values()
    }


def stream_files(
    spark: SparkSession, path: str, schema: StructType | str, batch_bytes: int = 1 << 36
) -> DataFrame:
    """Stream the Parquet file or directory at ``path`` in micro-batches of about ``batch_bytes``."""
    parent, _, name = StoragePath(spark, path).uri.rpartition("/")
    # File streams accept a single file only as a glob, and by default skip files over a week older than the newest.
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return reader.parquet(f"{parent}/{{{name}}}")


def read_folders(
    spark: SparkSession, base_path: str, partitions: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partition directories under ``base_path`` as one table with a known schema."""
    if not partitions:
        return create_empty_df(spark, schema)
    with batched_listing(spark):
        return (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*(f"{base_path}/{name}" for name in partitions))
        )


def external_parquet_table(
    spark: SparkSession, view_name: str, pattern: str, schema: StructType | None = None
) -> DataFrame:
    """Register the files matching a glob pattern as the temporary view ``view_name``, without copying them.

    If ``schema`` is provided, a pattern with no matches produces an empty table.
    """
    files = StoragePath(spark, pattern).matches()
    if not files and schema is None:
        raise FileNotFoundError(f"nothing matches {pattern}")
    reader = spark.read.schema(schema) if schema else spark.read
    df = (
        reader.option("recursiveFileLookup", True).parquet(*files)
        if files
        else create_empty_df(spark, schema)
    )
    df.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def read_with_schema_drift(
    spark: SparkSession,
    paths: Iterable[str],
    schema: StructType | None = None,
    path_column: str = "path",
) -> DataFrame:
    """Read files as one table, tolerating missing columns and differences in column type, order or case.

    ``mergeSchema`` fails when a column is an integer in one file and a float in another. Instead, files with
    the same schema share a scan, and each scan is cast to ``schema``, which defaults to the narrowest common
    schema. Missing columns and values that cannot be cast become null. Each row's source file path is
    stored in ``path_column``.
    """
    paths_by_schema: dict[StructType, list[str]] = defaultdict(list)
    for path in paths:
        paths_by_schema[spark.read.parquet(path).schema].append(path)
    target_schema = StructType(
        [
            StructField(path_column, StringType()),
            *(schema or merge_schemas(paths_by_schema)),
        ]
    )
    scans = [create_empty_df(spark, target_schema)]
    for file_schema, file_paths in paths_by_schema.items():
        df = (
            spark.read.schema(file_schema)
            .option("recursiveFileLookup", True)
            .parquet(*file_paths)
        )
        scans.append(
            conform_to_schema(
                df.withColumn(path_column, F.col("_metadata.file_path")), target_schema
            )
        )
    return union_by_name(scans)


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas, lowercasing column names. Mixed integer types widen to long, mixed numeric types to
    double, and any other type conflict falls back to string."""
    types_by_column: dict[str, set[DataType]] = defaultdict(set)
    for schema in schemas:
        for field in schema:
            types_by_column[field.name.lower()].add(field.dataType)
    return StructType(
        [
            StructField(name, _find_common_type(types))
            for name, types in types_by_column.items()
        ]
    )


def _find_common_type(types: set[DataType]) -> DataType:
    if len(types) == 1:
        return next(iter(types))
    for base_type, widest_type in (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
    ):
        if all(isinstance(data_type, base_type) for data_type in types):
            return widest_type
    return StringType()
