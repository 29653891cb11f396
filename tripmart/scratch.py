"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import is_local
from tripmart.storage import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> StoragePath:
    """Return the directory set by ``spark.checkpoint.dir``, which must be accessible to all executors.

    Only a local session may leave it unset; it then uses a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            StoragePath(spark, f"file:{tempfile.gettempdir()}")
            .session_folder("tripmart")
            .uri
        )
        root = sc.getCheckpointDir()
    return StoragePath(spark, root)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory in shared scratch storage that lasts until the application exits."""
    return get_scratch_root(spark).session_folder(prefix).uri


def materialize(
    df: DataFrame,
    output_dir: StoragePath | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, using a scratch directory by default.

    Unlike a cache, the result survives executor loss and supports column pruning in downstream plans.
    """
    spark = df.sparkSession
    path = f"{output_dir or create_scratch_dir(spark, 'rows')}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Yield the result of :func:`materialize` and delete its files when the block exits."""
    with get_scratch_root(df.sparkSession).temporary_folder("rows") as temp_dir:
        yield materialize(df, temp_dir)
