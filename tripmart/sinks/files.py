"""File exports to stable paths for downstream tools.

Output is written to a staging directory next to the target and then renamed, so a failed export leaves the
previous one intact. Replaced output moves to the hidden ``_replaced`` directory until its owner expires it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.files import FileFormat
from tripmart.storage import StoragePath


@contextmanager
def draft_folder(
    spark: SparkSession, parent_dir: str | StoragePath
) -> Iterator[StoragePath]:
    """Yield a hidden staging path under ``parent_dir``. Unpublished output is deleted on exit."""
    with StoragePath(spark, parent_dir).temporary_folder("_draft") as staging_dir:
        yield staging_dir / "output"


def publish(staging_path: StoragePath, target: StoragePath) -> None:
    """Move staged output to ``target``, archiving any existing output under ``_replaced``."""
    if target.exists():
        target.move_to(target.parent / f"_replaced/{uuid4().hex}/{target.name}")
    staging_path.move_to(target)


def write_files(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write or replace the directory ``path`` as ``parquet``, ``csv``, ``jsonl`` or any installed format."""
    target = StoragePath(df.sparkSession, path)
    format_spec = FileFormat.named(file_format)
    with draft_folder(df.sparkSession, target.parent) as staging_path:
        df.write.format(format_spec.source).options(**format_spec.write_options).save(
            staging_path.uri
        )
        publish(staging_path, target)


def write_to_lake(
    df: DataFrame, root: str, dataset: str, table: str, file_format: str = "parquet"
) -> str:
    """Write or replace ``<root>/<dataset>/<table>``, and return that path."""
    path = f"{root}/{dataset}/{table}"
    write_files(df, path, file_format)
    return path
