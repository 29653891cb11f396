"""Helpers for starting streaming queries that write each micro-batch as a dataset load."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart.session import default_setting
from tripmart.sinks.dataset import Dataset

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def start_load_stream(
    stream_df: DataFrame,
    dataset: Dataset,
    table: str,
    load_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the stream that feeds ``table``, calling ``load_batch(batch_df, load_id)`` for each micro-batch.

    The query processes all available data and stops, or keeps running if ``trigger_interval`` is set, e.g. to
    ``"1 hour"``. The checkpoint is stored inside the dataset to keep the two in sync. A micro-batch replayed
    after a restart keeps the same load ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        conf = batch_df.sparkSession.conf
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # A streaming query disables AQE in its own session, but the load needs it to handle skewed keys.
        previous_aqe = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, dataset.spark.conf.get(_AQE_ENABLED_KEY))
        try:
            load_batch(batch_df, f"{query_id}-{batch_id}")
        finally:
            conf.set(_AQE_ENABLED_KEY, previous_aqe)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # State never expires, so default to RocksDB to keep it on disk rather than on the heap.
    with default_setting(
        dataset.spark, "spark.sql.streaming.stateStore.providerClass", _ROCKSDB_PROVIDER
    ):
        return writer.start(checkpointLocation=f"{dataset.root}/_checkpoints/{table}")


def start_upsert_stream(
    changes: DataFrame,
    dataset: Dataset,
    table: str,
    key_columns: Sequence[str],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``, rewriting only the buckets that contain updated groups."""
    dataset.create_if_absent(table, changes.schema)

    def upsert(batch_df: DataFrame, load_id: str) -> None:
        # A replayed micro-batch contains the same aggregates, so the merge is idempotent.
        with dataset.load(load_id) as load:
            load.merge(table, batch_df, key_columns)

    return start_load_stream(changes, dataset, table, upsert, trigger_interval)
