"""Normalize nested documents into a flat root table and one child table per array.

All tables in a load are committed atomically, so readers never see orphaned child rows.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from tripmart.frames import create_empty_df
from tripmart.functions.names import FieldNameRegistry
from tripmart.functions.parsing import safe_cast
from tripmart.operators import nested
from tripmart.operators.dedup import latest_per_key
from tripmart.operators.inference import align_to_table_schema
from tripmart.operators.merge import has_non_null_key
from tripmart.scratch import materialize, materialized
from tripmart.session import small_parquet_batches, run_concurrently
from tripmart.sinks.dataset import Dataset, WriteDisposition, Load, LoadId
from tripmart.sources.json import (
    infer_field_types,
    find_name_collisions,
    parse_documents,
)

log = logging.getLogger(__name__)

# Metadata key under which a root table stores its field-to-column mapping.
FIELD_NAMES_TABLE = "field_names"
COLLISIONS_TABLE = "field_name_collisions"


@dataclass(frozen=True)
class IngestReport:
    """Counts of rows written per table and null-key documents skipped. Empty if the load was already committed."""

    row_counts: Mapping[str, int] = field(default_factory=dict)
    keyless_documents: int = 0


@dataclass(frozen=True)
class DocumentTables:
    """Configurable document loader for the root ``table`` and its child tables in ``dataset``.

    Columns are referenced by their flattened names, such as ``time__pickup``.

    - ``unique_by``: columns that uniquely identify a document within a load, avoiding row numbering.
    - ``key`` and ``version``: the business key for merges and the columns that determine its latest document.
    - ``column_types``: explicit types for root table columns; values that cannot be cast become null.
    - ``detect_types``: whether to infer the narrowest compatible type for the remaining string columns.
    """

    dataset: Dataset
    table: str
    unique_by: Sequence[str] = ()
    key: Sequence[str] = ()
    version: Sequence[str] = ()
    column_types: Mapping[str, DataType] = field(default_factory=dict)
    detect_types: bool = True

    def ingest(
        self,
        documents: DataFrame,
        disposition: WriteDisposition,
        load_id: LoadId | None = None,
    ) -> IngestReport:
        """Load rows containing structs and arrays, evolving the table schemas to include new fields.

        ``replace`` overwrites the tables. ``merge`` upserts the latest document per key, replacing all
        of its child rows, and skips documents with a null key. Rerunning an already committed
        ``load_id`` is a no-op.
        """
        if not self._is_due(disposition, load_id):
            return IngestReport()
        with self.dataset.load(load_id) as load:
            registry = self._field_names(disposition)
            null_key_count = self._write(
                nested.snake_case_fields(documents, registry),
                registry,
                disposition,
                load,
            )
        return IngestReport(load.row_counts, null_key_count)

    def ingest_json(
        self,
        json_df: DataFrame,
        disposition: WriteDisposition,
        load_id: LoadId | None = None,
    ) -> IngestReport:
        """Parse JSON strings of unknown schema from the ``body`` column and load them as in :meth:`ingest`.

        Other columns pass through to the root table. Invalid JSON is quarantined in ``<table>_malformed``.
        """
        if not self._is_due(disposition, load_id):
            return IngestReport()
        with self.dataset.load(load_id) as load:
            null_key_count = self.write_json(json_df, disposition, load)
        return IngestReport(load.row_counts, null_key_count)

    def write_json(
        self, json_df: DataFrame, disposition: WriteDisposition, load: Load
    ) -> int:
        """Like :meth:`ingest_json`, but within an existing load. Return the number of null-key documents skipped."""
        registry = self._field_names(disposition)
        with small_parquet_batches(self.dataset.spark):
            documents, malformed_df = parse_documents(json_df, registry)
            null_key_count = self._write(documents, registry, disposition, load)
            if malformed_count := load.append(
                f"{self.table}_malformed", malformed_df, evolve=True
            ):
                log.warning(
                    "load %s of %s sets aside %d bodies that are not JSON",
                    load.id,
                    self.table,
                    malformed_count,
                )
        return null_key_count

    def _field_names(self, disposition: WriteDisposition) -> FieldNameRegistry:
        return FieldNameRegistry(
            None
            if disposition == "replace"
            else self.dataset.notes(self.table).get(FIELD_NAMES_TABLE)
        )

    def _is_due(self, disposition: str, load_id: LoadId | None) -> bool:
        if disposition not in ("replace", "append", "merge"):
            raise ValueError(f"unknown write disposition {disposition!r}")
        if disposition == "merge" and not self.key:
            raise ValueError("a merge needs a key")
        existing_schema = self._kept_schema(self.table, disposition)
        if existing_schema and bool(self.key) != ("root_key" in existing_schema.names):
            raise ValueError(
                f"either all loads of {self.table} name a key or none does, until it is replaced"
            )
        return load_id is None or not self.dataset.has_load(self.table, load_id)

    def _kept_schema(self, table: str, disposition: str) -> StructType:
        """Return the table's existing schema, or an empty schema if the table is new or being replaced."""
        retains_existing_rows = disposition != "replace" and self.dataset.has_table(
            table
        )
        return self.dataset.schema(table) if retains_existing_rows else StructType()

    def _write(
        self,
        documents: DataFrame,
        registry: FieldNameRegistry,
        disposition: WriteDisposition,
        load: Load,
    ) -> int:
        """Write the root and child tables, and return the number of null-key documents skipped."""
        spark = self.dataset.spark
        flat_df = self._root_rows(documents, registry, load.id)
        null_key_count = 0
        # Each table write re-evaluates the input, so materialize non-file sources, which may be nondeterministic.
        with (
            nullcontext(flat_df) if flat_df.inputFiles() else materialized(flat_df)
        ) as root_df:
            if disposition == "merge":
                if null_key_count := root_df.filter(
                    ~has_non_null_key(self.key)
                ).count():
                    log.warning(
                        "load %s of %s leaves out %d documents without a key",
                        load.id,
                        self.table,
                        null_key_count,
                    )
                root_df = latest_per_key(
                    root_df.filter(has_non_null_key(self.key)),
                    ["root_key"],
                    [*self.version, "row_id"],
                )
            tables = nested.split_lists(root_df, self.table, registry)
            if disposition != "append":
                # Include child tables for arrays absent from this batch so their stale rows are deleted too.
                child_tables = {
                    name
                    for name in self.dataset.tables()
                    if name.startswith(self.table + nested.SEPARATOR)
                }
                tables |= {
                    name: create_empty_df(spark, self.dataset.schema(name))
                    for name in child_tables - tables.keys()
                }
            run_concurrently(
                spark,
                lambda name: self._write_table(
                    name, tables[name], root_df, disposition, load
                ),
                tables,
            )
        load.note(self.table, **{FIELD_NAMES_TABLE: registry.known})
        return null_key_count

    def _root_rows(
        self, documents: DataFrame, registry: FieldNameRegistry, load_id: str
    ) -> DataFrame:
        flat_df = nested.flatten(documents, registry, self.table)
        fields_to_cast = [
            column for column in flat_df.schema if column.name in self.column_types
        ]
        typed_df = flat_df.withColumns(
            {
                c.name: safe_cast(c.name, c.dataType, self.column_types[c.name])
                for c in fields_to_cast
            }
        )
        root_df = nested.with_row_ids(typed_df, load_id, self.unique_by)
        return nested.with_root_key(root_df, self.key) if self.key else root_df

    def _write_table(
        self,
        table: str,
        df: DataFrame,
        root_df: DataFrame,
        disposition: WriteDisposition,
        load: Load,
    ) -> None:
        existing_schema = self._kept_schema(table, disposition)
        columns_to_infer = set(df.columns) - {
            *nested.LINK_COLUMNS,
            *self.column_types,
            *self.key,
        }
        df = align_to_table_schema(
            df, existing_schema, columns_to_infer if self.detect_types else ()
        )
        if disposition == "replace":
            load.replace(table, df)
        elif disposition == "append":
            load.append(table, df, evolve=True)
        else:
            load.merge(
                table,
                df,
                ["root_key"],
                also_remove=None if table == self.table else root_df,
                evolve=True,
            )


def discover_fields(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the field name, column name, inferred type and frequency of each key in ``record``.

    Fields whose column names collide are written to the ``field_name_collisions`` table.
    """
    fields = materialize(infer_field_types(records))
    with dataset.load() as load:
        if collision_count := load.replace(
            COLLISIONS_TABLE, find_name_collisions(fields)
        ):
            log.warning(
                "%d fields share a column name with another; see %s in %s",
                collision_count,
                COLLISIONS_TABLE,
                dataset.root,
            )
    return fields
