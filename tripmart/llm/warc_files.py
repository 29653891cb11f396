"""Read and write WARC files. Tasks stream one record at a time, so files can be of any size.

Tasks access files through Arrow filesystems: a mounted directory shared by all executors, HDFS or an object
store.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import BinaryIO

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.tasks import batch_by_size, map_rows, stored
from tripmart.storage import StoragePath

_RECORD_END = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^content-type:[ \t]*application/http")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_BYTES_PER_BATCH = 4 << 20


def write_warc(records: DataFrame, path: str, compression_level: int = 6) -> DataFrame:
    """Write ``header, payload`` rows to a new directory and return ``file, records, bytes`` for each file.

    Each non-empty partition becomes one ``.warc.gz`` file, with one gzip member per record. Files are written to a
    temporary path and renamed on completion, so failed or retried tasks expose no partial or duplicate output.
    """
    directory = StoragePath(records.sparkSession, path)
    if directory.names():
        raise FileExistsError(directory.uri)
    uri = directory.uri

    def write_partition(rows: Iterator[tuple]) -> Iterator[Sequence]:
        first_row = next(rows, None)
        if first_row is None:
            return
        task, (fs, root) = TaskContext.get(), _resolve_filesystem(uri)
        filename = f"part-{task.partitionId():05d}.warc.gz"
        temp_path = f"{root}/_attempt-{task.taskAttemptId()}"
        fs.create_dir(root)
        count = size = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BYTES_PER_BATCH
        ) as stream:
            for header, payload in chain([first_row], rows):
                size += stream.write(
                    gzip.compress(
                        header + (payload or b"") + _RECORD_END,
                        compression_level,
                        mtime=0,
                    )
                )
                count += 1
        fs.move(temp_path, f"{root}/{filename}")
        yield [f"{uri}/{filename}"], [count], [size]

    return stored(
        map_rows(
            records.select("header", "payload"),
            write_partition,
            "file string, records long, bytes long",
        )
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files as ``file, header, payload`` rows, one task per file.

    For a record containing an HTTP message, ``header`` includes the HTTP header. A missing directory yields no
    records, and a malformed or truncated record fails the job.
    """
    directory = StoragePath(spark, path)
    uris = [
        (directory / name).uri
        for name in directory.names()
        if name.endswith((".warc", ".warc.gz"))
    ]
    broadcast_uris = spark.sparkContext.broadcast(uris)

    def read_partition(rows: Iterator[tuple]) -> Iterator[Sequence]:
        for uri in (broadcast_uris.value[file_index] for (file_index,) in rows):
            fs, file_path = _resolve_filesystem(uri)
            with fs.open_input_stream(file_path) as stream:
                records = parse_records(io.BufferedReader(stream), uri)
                for batch in batch_by_size(
                    records, lambda record: sum(map(len, record)), _BYTES_PER_BATCH
                ):
                    yield [uri] * len(batch), *zip(*batch, strict=True)

    file_indices = spark.range(len(uris), numPartitions=max(len(uris), 1))
    return map_rows(
        file_indices, read_partition, "file string, header binary, payload binary"
    )


def parse_records(stream: BinaryIO, source_name: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and payload. Records are delimited by Content-Length, regardless of content."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{source_name}: a record starts with {line[:40]!r}")
        lines = [line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        warc_header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(
                f"{source_name}: a record does not have its declared length"
            )
        blank_line = (
            _BLANK_LINE.search(block)
            if _HTTP_CONTENT_TYPE.search(warc_header)
            else None
        )
        payload_start = blank_line.end() if blank_line else 0
        yield warc_header + block[:payload_start], block[payload_start:]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
