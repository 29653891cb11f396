"""A directory of Parquet tables updated by atomic loads.

Spark's Parquet writer cannot overwrite a table that the job is reading, and an interrupted job leaves
partial output. Each write therefore goes to its own batch directory and becomes visible only when its load
commits a manifest::

    <root>/<table>/_batch=00000001-<uuid>/[<day>=2019-01-31/]part-*.parquet
    <root>/_loads/00000001.json

The latest manifest lists each table's current directories. They hold exactly the table's rows as plain
Parquet, so any reader can use them; see :meth:`Dataset.folders`. Nothing is moved or overwritten, which suits
object stores and lets running queries finish. Superseded directories remain until their owner expires them; see
:meth:`Dataset.unused_folders`. Only one process may write to a dataset at a time, but its threads may load
different tables concurrently.
"""

from __future__ import annotations

import hashlib
import json
import logging
import threading
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime
from os import PathLike
from typing import Any, Literal
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.frames import create_report_df
from tripmart.functions.names import quoted
from tripmart.operators.merge import upsert_rows
from tripmart.scratch import materialized, create_scratch_dir
from tripmart.session import parallel_writes
from tripmart.sinks.layout import (
    HashBucketing,
    Layout,
    TimePartitioning,
    repartition_for_write,
)
from tripmart.sources.parquet import read_folders
from tripmart.storage import StoragePath

log = logging.getLogger(__name__)

WriteDisposition = Literal["replace", "append", "merge"]
LoadId = str | int

_BATCH_COLUMN = "_batch"
_WRITE_RECORD_FIELDS = "table_name: string, disposition: string, row_count: bigint"
_LOAD_RECORD_SCHEMA = (
    f"load_id string, written_at string, writes array<struct<{_WRITE_RECORD_FIELDS}>>"
)


class LoadConflictError(RuntimeError):
    """Another writer changed a table while a load was writing to it."""


@dataclass(frozen=True)
class Table:
    """Table metadata: schema, layout, current data directories and custom properties (``notes``) set by loads."""

    schema: StructType
    layout: Layout | None = None
    folders: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    def only(self, partitions: Collection[str]) -> Table:
        return replace(
            self,
            folders=[
                path for path in self.folders if path.partition("/")[2] in partitions
            ],
        )

    def without(self, partitions: Collection[str]) -> Table:
        return replace(
            self,
            folders=[
                path
                for path in self.folders
                if path.partition("/")[2] not in partitions
            ],
        )

    def to_json(self) -> dict:
        layout = self.layout and asdict(self.layout)
        return {
            "schema": self.schema.jsonValue(),
            "layout": layout,
            "folders": self.folders,
            "notes": self.notes,
        }

    @classmethod
    def from_json(cls, data: dict) -> Table:
        layout = data["layout"] and (
            HashBucketing if "key" in data["layout"] else TimePartitioning
        )(**data["layout"])
        return cls(
            StructType.fromJson(data["schema"]), layout, data["folders"], data["notes"]
        )


class Dataset:
    """The tables under ``root``, as of the latest committed load."""

    def __init__(self, spark: SparkSession, root: str | PathLike | StoragePath):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self._finished = 0
        self._tables: dict[str, Table] = {}
        self._lock = threading.RLock()

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Dataset:
        """Create an empty dataset in shared scratch storage that lasts until the application exits."""
        return cls(spark, create_scratch_dir(spark, "dataset"))

    def tables(self) -> list[str]:
        return sorted(self._current())

    def has_table(self, table: str) -> bool:
        return table in self._current()

    def definition(self, table: str) -> Table:
        if not self.has_table(table):
            raise LookupError(f"there is no table {table} in {self.root}")
        return self._tables[table]

    def schema(self, table: str) -> StructType:
        return self.definition(table).schema

    def notes(self, table: str) -> Mapping[str, Any]:
        """Return the table's custom properties, or an empty mapping if the table does not exist."""
        return self._tables[table].notes if self.has_table(table) else {}

    def folders(self, table: str) -> list[str]:
        """Return the directories whose Parquet files hold exactly the table's current rows."""
        return [
            f"{self.root}/{table}/{path}" for path in self.definition(table).folders
        ]

    def has_load(self, table: str, load_id: LoadId) -> bool:
        """Return whether this load ID has committed a write to the table. Jobs check this for idempotent retries."""
        manifest_paths = (
            self._record(int(version))
            for version in self._attempts(str(load_id)).names()
        )
        manifests = (
            json.loads(path.read_text()) for path in manifest_paths if path.exists()
        )
        writes = (
            write
            for manifest in manifests
            if manifest["load_id"] == str(load_id)
            for write in manifest["writes"]
        )
        return any(write["table_name"] == table for write in writes)

    def loads(self) -> DataFrame:
        """Return the load history, with one row per committed load and table written, oldest first."""
        manifests_df = create_report_df(self.spark, [], _LOAD_RECORD_SCHEMA)
        if self._current():
            manifests_df = self.spark.read.json(
                f"{self.root}/_loads", _LOAD_RECORD_SCHEMA
            )
        writes_df = manifests_df.select("load_id", F.inline("writes"), "written_at")
        return writes_df.orderBy("written_at", "table_name")

    def read(self, table: str, dates: Iterable[date | None] | None = None) -> DataFrame:
        """Read the table's current snapshot in a single Parquet scan. Later loads do not affect the result.

        Pass ``dates`` to read only those partitions. Unlike a filter, this also skips file listing for the rest.
        """
        metadata = self.definition(table)
        return self.scan(
            table,
            (
                metadata
                if dates is None
                else metadata.only(set(map(metadata.layout.folder, dates)))
            ),
        )

    def scan(self, table: str, metadata: Table) -> DataFrame:
        """Read the table's rows from the directories listed in ``metadata``."""
        schema = StructType(list(metadata.schema)).add(_BATCH_COLUMN, "string")
        layout = metadata.layout
        if layout:
            schema = schema.add(layout.column, layout.column_type)
        output_columns = [
            *metadata.schema.names,
            *([layout.column] if isinstance(layout, TimePartitioning) else []),
        ]
        df = read_folders(self.spark, f"{self.root}/{table}", metadata.folders, schema)
        return df.selectExpr(*map(quoted, output_columns))

    @contextmanager
    def load(self, load_id: LoadId | None = None) -> Iterator[Load]:
        """Open a multi-table transaction. All changes commit when the block exits, or none do if it raises."""
        before = self._current()
        with ExitStack() as exit_stack:
            load = Load(
                self,
                uuid4().hex if load_id is None else str(load_id),
                self._finished + 1,
                before,
                exit_stack,
            )
            yield load
        if load.tables:
            self._finish(load, before)
            log.info("load %s wrote %s", load.id, load.row_counts)

    def create_if_absent(
        self, table: str, schema: StructType, layout: Layout | None = None
    ) -> None:
        """Create an empty table if it does not exist. An existing table is left unchanged."""
        with self.load() as load:
            if not self.has_table(table):
                load.create(table, schema, layout)

    def replace(
        self, table: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Create or replace a table in its own load and return the stored table."""
        with self.load() as load:
            load.replace(table, df, layout)
        return self.read(table)

    def append(self, table: str, df: DataFrame, load_id: LoadId | None = None) -> int:
        """Append to a table in its own load and return the number of rows added."""
        with self.load(load_id) as load:
            return load.append(table, df)

    def compact(self, table: str, layout: Layout | None = None) -> None:
        """Compact the small files left by repeated appends, optionally changing the table's layout."""
        with self.load() as load:
            metadata = self.definition(table)
            load.replace(
                table,
                self.scan(table, metadata).to(metadata.schema),
                layout or metadata.layout,
            )
            load.note(table, **metadata.notes)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories. They are safe to delete once no load or older query is running."""

        def find_unreferenced(
            parent: StoragePath, referenced_paths: set[str]
        ) -> Iterator[str]:
            for name in sorted(set(parent.names()) - referenced_paths):
                subpaths = {
                    path.removeprefix(f"{name}/")
                    for path in referenced_paths
                    if path.startswith(f"{name}/")
                }
                yield from (
                    find_unreferenced(parent / name, subpaths)
                    if subpaths
                    else [f"{parent}/{name}"]
                )

        tables = sorted(self._current().items())
        return [
            path
            for name, table in tables
            for path in find_unreferenced(self.root / name, set(table.folders))
        ]

    def _record(self, version: int) -> StoragePath:
        return self.root / f"_loads/{version:08d}.json"

    def _attempts(self, load_id: str) -> StoragePath:
        """Return the directory of marker files for the manifest versions this load ID attempted to commit."""
        return self.root / f"_load_ids/{hashlib.sha256(load_id.encode()).hexdigest()}"

    def _current(self) -> dict[str, Table]:
        """Return the latest manifest's tables. Versions are contiguous, so an exponential search finds it."""
        with self._lock:
            latest_version, step = self._finished, 1
            while step:
                if self._record(latest_version + step).exists():
                    latest_version, step = latest_version + step, 2 * step
                else:
                    step //= 2
            if latest_version > self._finished:
                tables_json = json.loads(self._record(latest_version).read_text())[
                    "tables"
                ]
                self._finished, self._tables = latest_version, {
                    name: Table.from_json(table) for name, table in tables_json.items()
                }
            return self._tables

    def _finish(self, load: Load, before: Mapping[str, Table]) -> None:
        with self._lock:
            current = self._current()
            if conflicts := [
                table
                for table in sorted(load.tables)
                if current.get(table) != before.get(table)
            ]:
                raise LoadConflictError(
                    f"{', '.join(conflicts)} changed during load {load.id}"
                )
            manifest = {
                "load_id": load.id,
                "written_at": datetime.now(UTC).isoformat(timespec="microseconds"),
                "writes": load.writes,
                "tables": {
                    name: table.to_json()
                    for name, table in (current | load.tables).items()
                },
            }
            attempt_marker = self._attempts(load.id) / str(self._finished + 1)
            if not attempt_marker.exists():
                attempt_marker.create_text("")
            self._record(self._finished + 1).create_text(json.dumps(manifest))


class Load:
    """A transaction with at most one write per table. Methods that write rows return the input row count."""

    def __init__(
        self,
        dataset: Dataset,
        load_id: str,
        version: int,
        before: Mapping[str, Table],
        folders: ExitStack,
    ):
        self.id = load_id
        self.tables: dict[str, Table] = {}
        self.writes: list[dict] = []
        self._dataset = dataset
        self._number = version
        self._before = before
        self._folders = folders

    @property
    def row_counts(self) -> dict[str, int]:
        return {write["table_name"]: write["row_count"] for write in self.writes}

    def create(
        self, table: str, schema: StructType, layout: Layout | None = None
    ) -> None:
        """Create an empty table, replacing any existing one."""
        self._set(table, Table(schema.toNullable(), layout), "replace", 0)

    def replace(self, table: str, df: DataFrame, layout: Layout | None = None) -> int:
        """Create or replace the table, including its data, schema and layout."""
        new_metadata, row_count = self._write(
            table, df, Table(df.schema.toNullable(), layout)
        )
        return self._set(table, new_metadata, "replace", row_count)

    def append(self, table: str, df: DataFrame, evolve: bool = False) -> int:
        """Append rows, creating the table if it does not exist.

        Columns are matched by name, and those missing from ``df`` are null. New columns raise an error unless
        ``evolve`` enables schema evolution, in which case they are added and read as null for existing rows.
        """
        new_metadata, row_count = self._write(
            table, df, self._extended(table, df, evolve)
        )
        return self._set(table, new_metadata, "append", row_count)

    def replace_partitions(
        self, table: str, df: DataFrame, partitions: Collection[str]
    ) -> int:
        """Overwrite ``partitions`` with ``df``. Partitions are given as paths from the layout's ``folder`` method."""
        new_metadata, row_count = self._write(
            table, df, self._extended(table, df, evolve=False).without(partitions)
        )
        return self._set(table, new_metadata, "merge", row_count)

    def merge(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        also_remove: DataFrame | None = None,
        evolve: bool = False,
    ) -> int:
        """Upsert ``df``, replacing all existing rows with the same key. Key comparison is null-safe.

        Existing rows with a key in ``also_remove`` are deleted even if ``df`` has no replacement. Only the
        affected buckets are read and rewritten. A table that does not yet use :class:`HashBucketing` on this
        key is fully rewritten, with one bucket per cluster core.
        """
        metadata = self._extended(table, df, evolve)
        if isinstance(metadata.layout, TimePartitioning):
            raise ValueError(
                f"{table} is partitioned by date, so it is changed by whole partitions"
            )
        is_bucketed = metadata.layout is not None and list(metadata.layout.key) == list(
            key
        )
        bucketing = (
            metadata.layout
            if is_bucketed
            else HashBucketing(key, df.sparkSession.sparkContext.defaultParallelism)
        )

        source_df = df.withColumn("_stays", F.lit(True))
        observation = Observation()
        if also_remove is not None:
            source_df = source_df.unionByName(
                also_remove.select(*key), allowMissingColumns=True
            )
        metrics = F.count("_stays").alias("rows"), F.collect_set(
            bucketing.value()
        ).alias("buckets")
        with materialized(source_df.observe(observation, *metrics)) as changes_df:
            affected_buckets = set(map(bucketing.folder, observation.get["buckets"]))
            target_df = self._dataset.scan(
                table, metadata.only(affected_buckets) if is_bucketed else metadata
            )
            base_metadata = (
                metadata.without(affected_buckets)
                if is_bucketed
                else replace(metadata, layout=bucketing, folders=())
            )
            new_metadata, _ = self._write(
                table,
                upsert_rows(
                    target_df,
                    changes_df.filter("_stays").drop("_stays"),
                    key,
                    changes_df,
                ),
                base_metadata,
            )
        return self._set(table, new_metadata, "merge", observation.get["rows"])

    def note(self, table: str, **notes: Any) -> None:
        """Set small JSON values as table properties, visible on commit. Any write to the table must come first."""
        metadata = self.tables.get(table) or self._before[table]
        self.tables[table] = replace(metadata, notes={**metadata.notes, **notes})

    def written(self, table: str) -> DataFrame:
        """Read back the rows that this load wrote to the table."""
        existing_dirs = set(
            self._before[table].folders if table in self._before else ()
        )
        new_dirs = [
            path for path in self.tables[table].folders if path not in existing_dirs
        ]
        return self._dataset.scan(table, replace(self.tables[table], folders=new_dirs))

    def _extended(self, table: str, df: DataFrame, evolve: bool) -> Table:
        """Validate the schema of ``df`` and return the existing or new table's metadata with the merged schema."""
        source_schema = df.schema.toNullable()
        metadata = self._before.get(table, Table(source_schema))
        existing_columns = {column.name: column for column in metadata.schema}
        new_columns = [
            column for column in source_schema if column.name not in existing_columns
        ]
        if new_columns and not evolve:
            raise ValueError(
                f"{table} has no column {', '.join(column.name for column in new_columns)}"
            )
        for column in source_schema:
            if column.dataType != existing_columns.get(column.name, column).dataType:
                raise TypeError(
                    f"{table} stores {existing_columns[column.name].simpleString()}, not {column.simpleString()}"
                )
        return replace(metadata, schema=StructType([*metadata.schema, *new_columns]))

    def _write(
        self, table: str, df: DataFrame, base_metadata: Table
    ) -> tuple[Table, int]:
        """Write ``df`` as a new batch. Return ``base_metadata`` with the new directories added, and the row count."""
        pending_dir = (self._dataset.root / table).tentative_folder(
            f"{_BATCH_COLUMN}={self._number:08d}"
        )
        batch_dir = self._folders.enter_context(pending_dir)
        layout = base_metadata.layout
        observation = Observation()
        count_metric = F.count("*").alias("rows")
        if layout:
            partition_columns = [*layout.within, layout.column]
            repartitioned_df = repartition_for_write(
                df.withColumn(layout.column, layout.value()),
                partition_columns,
                layout.cluster_by,
            )
            with parallel_writes(df.sparkSession):
                repartitioned_df.observe(observation, count_metric).write.parquet(
                    batch_dir.uri, "append", partition_columns
                )
            partition_uris = (
                batch_dir / "/".join(f"{column}=*" for column in partition_columns)
            ).matches()
            new_dirs = [
                "/".join(uri.split("/")[-1 - len(partition_columns) :])
                for uri in partition_uris
            ]
        else:
            df.observe(observation, count_metric).write.parquet(batch_dir.uri, "append")
            new_dirs = [batch_dir.name]
        return (
            replace(base_metadata, folders=[*base_metadata.folders, *new_dirs]),
            observation.get["rows"],
        )

    def _set(
        self, table: str, metadata: Table, disposition: WriteDisposition, row_count: int
    ) -> int:
        if table in self.tables:
            raise ValueError(f"load {self.id} has already written to {table}")
        self.tables[table] = metadata
        self.writes.append(
            {"table_name": table, "disposition": disposition, "row_count": row_count}
        )
        return row_count
