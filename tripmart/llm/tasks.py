"""Helpers for running Python UDFs on Arrow batches and materializing intermediate results to shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tripmart.scratch import materialize, get_scratch_root
from tripmart.session import default_setting
from tripmart.storage import StoragePath

Item = TypeVar("Item")
Store = Callable[[DataFrame], DataFrame]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_CONVERSION_BATCH_SIZE = 256
_GROUPS_PER_PARTITION = 4


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since Python workers hold several copies of a batch."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def get_num_hash_groups(spark: SparkSession) -> int:
    """Return the number of hash groups for tasks that hold one group in memory: a few per shuffle partition."""
    return _GROUPS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def arrow_schema_from_ddl(ddl: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(ddl))


def array_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create a vectorized UDF from a function that takes and returns Arrow arrays."""
    use_small_batches(SparkSession.active())

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return F.arrow_udf(apply_to_batch, return_type)


def value_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create a UDF from a function that processes one row at a time. Values are transferred in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return array_udf(
        lambda *columns: pa.array(
            [func(*row) for row in iter_rows(columns)], arrow_type
        ),
        return_type,
    )


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition through ``func``, which takes rows as tuples and yields batches as lists of columns."""
    use_small_batches(df.sparkSession)
    schema = arrow_schema_from_ddl(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            row for batch in batches for row in iter_rows(batch.columns)
        ):
            yield pa.record_batch(list(columns), schema=schema)

    return df.mapInArrow(process_partition, schema_ddl)


def iter_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """Yield row tuples from Arrow columns, converting a small slice to Python objects at a time to limit memory use."""
    for start in range(0, len(columns[0]), _ROW_CONVERSION_BATCH_SIZE):
        yield from zip(
            *(
                column.slice(start, _ROW_CONVERSION_BATCH_SIZE).to_pylist()
                for column in columns
            ),
            strict=True,
        )


def batch_by_size(
    items: Iterable[Item], size_of: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_of(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes delete their shuffle files on completion instead of at garbage collection."""
    return default_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def stored(df: DataFrame, path: StoragePath | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss, and clean up its shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df, path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a checkpoint function like :func:`stored` for temporary results that are needed only inside the block."""
    with get_scratch_root(spark).temporary_folder(purpose) as temp_dir:
        step_counter = count()
        yield lambda df: stored(df, temp_dir / f"step-{next(step_counter)}")
