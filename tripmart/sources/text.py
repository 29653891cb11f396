"""Text file helpers for skipping header lines and merging quoted multiline CSV records."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.sizing import broadcast_if_small
from tripmart.scratch import materialize
from tripmart.storage import StoragePath

POSITION_COLUMNS = ("chunk", "split", "serial")


def skip_header_lines(text_df: DataFrame) -> DataFrame:
    """Return ``value, chunk, split`` from a text scan, dropping each file's first line regardless of content.

    ``chunk`` is the file path and ``split`` is the offset of the input split. Spark does not expose line numbers,
    and a task may read several files in sequence, so a first line is detected by a change of path between
    consecutive rows. Only a hash of the path and offset is sent to Python for the comparison.
    """

    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for batch in batches:
            values = batch.to_numpy()
            changed = values != np.roll(values, 1)
            if len(values):
                changed[0], previous = values[0] != previous, values[-1]
            yield pa.array(changed)

    # Mark the UDF nondeterministic so Catalyst cannot push filters below the comparison.
    is_split_start = F.arrow_udf(differs_from_previous, "boolean").asNondeterministic()
    lines = text_df.selectExpr(
        "value", "_metadata.file_path AS chunk", "_metadata.file_block_start AS split"
    )
    flagged = lines.withColumn(
        "opens_split", is_split_start(F.xxhash64("chunk", "split"))
    )
    return flagged.filter("NOT opens_split OR split > 0").drop("opens_split")


def with_sequence_id(lines: DataFrame) -> DataFrame:
    """Add ``serial``, the last of the ``POSITION_COLUMNS``. The lines must still be in scan order."""
    return lines.withColumn("serial", F.monotonically_increasing_id())


def merge_multiline_records(lines: DataFrame, scratch_dir: StoragePath) -> DataFrame:
    """Merge ``line_text`` values into one row per CSV record, continuing a record while a quote is open.

    Quote state depends on the number of quotes before a line. Quotes are counted per split and only the totals
    are combined, so large files are still read in parallel. For an unterminated record, only the first line is
    kept, which any parser will reject. ``lines`` must come directly from the scan and include ``chunk`` and
    ``split``. They are materialized in ``scratch_dir``.
    """
    quote_count = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit('"'))
    )
    with_parity = materialize(
        with_sequence_id(lines).withColumn("flips", quote_count % 2),
        scratch_dir / "lines",
    )
    splits = with_parity.groupBy("chunk", "split").agg(F.sum("flips").alias("own"))
    by_chunk = Window.partitionBy("chunk")
    sums = {
        "before": F.sum("own").over(by_chunk.orderBy("split")) - F.col("own"),
        "total": F.sum("own").over(by_chunk),
    }
    offsets = broadcast_if_small(
        materialize(splits.withColumns(sums), scratch_dir / "splits")
    )

    split_prefix_sum = F.sum("flips").over(
        Window.partitionBy("chunk", "split").orderBy("serial")
    ) - F.col("flips")
    with_offsets = with_parity.withColumn("in_split", split_prefix_sum).join(
        offsets, ["chunk", "split"]
    )
    with_offsets = with_offsets.withColumn("seen", F.expr("before + in_split")).filter(
        "seen < total OR total % 2 = 0"
    )
    is_single_line = F.expr("flips = 0 AND seen % 2 = 0")
    parts = F.sort_array(
        F.collect_list(
            F.struct(*POSITION_COLUMNS, *lines.drop(*POSITION_COLUMNS).columns)
        )
    ).alias("parts")
    multiline_records = (
        with_offsets.filter(~is_single_line)
        .groupBy("chunk", F.expr("seen DIV 2"))
        .agg(parts)
    )
    record = (
        F.col("parts")[0]
        .withField("line_text", F.array_join("parts.line_text", "\n"))
        .alias("entry")
    )
    merged = multiline_records.select(record).select("entry.*")
    return (
        with_offsets.filter(is_single_line)
        .select(lines.columns)
        .union(merged.select(lines.columns))
    )
