"""Normalization of nested documents into flat parent and child tables.

All expressions are generated from the schema, so only projections and ``posexplode`` are needed, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tripmart.functions.keys import fingerprint
from tripmart.functions.names import FieldNameRegistry, quoted
from tripmart.operators.merge import has_non_null_key
from tripmart.scratch import materialize

SEPARATOR = "__"

LINK_COLUMNS = ("load_id", "row_id", "parent_id", "list_idx", "root_key")

# A document field is renamed if it collides with a link column or with an internal column used by loads.
RESERVED_NAMES = (*LINK_COLUMNS, "_batch", "_bucket", "_stays", "_position", "_serial")

_ID_DIGITS = 32


def select_paths(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Select nested fields, given a mapping of output names to paths such as ``coordinates.start.lon``."""
    return df.select(*(F.col(path).alias(name) for name, path in paths.items()))


def snake_case_fields(df: DataFrame, registry: FieldNameRegistry) -> DataFrame:
    """Rename every column, and every field at any depth, to snake case."""
    renamed_schema = snake_case_type(df.schema, registry)
    if renamed_schema.simpleString() == df.schema.simpleString():
        return df
    positional_df = df.toDF(*(f"_{idx}" for idx in range(len(renamed_schema))))
    return positional_df.select(
        *(
            F.col(f"_{idx}").cast(f.dataType).alias(f.name)
            for idx, f in enumerate(renamed_schema)
        )
    )


def snake_case_type(
    data_type: DataType,
    registry: FieldNameRegistry,
    scope: str = "$",
    reserved: Collection[str] = (),
) -> DataType:
    """Return the type with fields at any depth renamed to snake case. Top-level fields also avoid ``reserved``."""
    if isinstance(data_type, ArrayType):
        return ArrayType(snake_case_type(data_type.elementType, registry, scope))
    if isinstance(data_type, MapType):
        return MapType(
            data_type.keyType,
            snake_case_type(data_type.valueType, registry, f"{scope}.*"),
        )
    if isinstance(data_type, StructType):
        named_fields = zip(
            registry.assign(scope, data_type.names, {*RESERVED_NAMES, *reserved}),
            data_type,
            strict=True,
        )
        return StructType(
            [
                StructField(n, snake_case_type(f.dataType, registry, f"{scope}.{n}"))
                for n, f in named_fields
            ]
        )
    return data_type


def flatten(df: DataFrame, registry: FieldNameRegistry, table: str) -> DataFrame:
    """Flatten structs into one column per leaf field, named by its path, such as ``coordinates__start__lon``.

    Arrays and maps are unchanged. A null struct yields null in all its leaf columns.
    """
    leaf_paths = list(_leaf_paths(df.schema))
    # Two dots become the separator, and distinguish a nested path from a field whose name contains the separator.
    columns = registry.assign(
        f"table {table}", ["..".join(path) for path in leaf_paths]
    )
    source_paths = [".".join(map(quoted, path)) for path in leaf_paths]
    return df.selectExpr(
        *(
            f"{leaf} AS {quoted(name)}"
            for leaf, name in zip(source_paths, columns, strict=True)
        )
    )


def _leaf_paths(struct: StructType) -> Iterator[tuple[str, ...]]:
    for field in struct:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *subpath) for subpath in _leaf_paths(field.dataType)
            )
        else:
            yield (field.name,)


def with_row_ids(
    df: DataFrame, load_id: str, unique_key: Sequence[str] = ()
) -> DataFrame:
    """Add ``load_id`` and a ``row_id`` that is unique across all loads.

    Parent and child tables are written by separate jobs and must agree on the ids. If ``unique_key`` is
    given, it must identify each row, and the id is derived from it; otherwise the rows are numbered once
    and materialized in scratch space.
    """
    if not unique_key:
        numbered_df = materialize(
            df.withColumn("_serial", F.monotonically_increasing_id())
        )
        return with_row_ids(numbered_df, load_id, ["_serial"]).drop("_serial")
    tagged_df = df.withColumn("load_id", F.lit(load_id))
    return tagged_df.withColumn(
        "row_id",
        F.substring(fingerprint(tagged_df, ["load_id", *unique_key]), 1, _ID_DIGITS),
    )


def with_root_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``root_key``: the document's business key serialized as JSON, or null if any key column is null.

    Child rows inherit it, so that a new version of a document can replace them without a lookup.
    """
    key_values = F.array(*(F.col(name).cast("string") for name in key))
    return df.withColumn(
        "root_key", F.when(has_non_null_key(key), F.to_json(key_values))
    )


def split_lists(
    df: DataFrame, table: str, registry: FieldNameRegistry
) -> dict[str, DataFrame]:
    """Recursively explode the arrays of a flat DataFrame with a ``row_id`` into ``<table>__<column>`` child tables.

    Each element, including nulls, becomes a row with its ``list_idx``, its own ``row_id`` and its
    parent's as ``parent_id``. Non-struct elements go in a ``value`` column. A map is treated as an
    array of entries, each with a ``key`` and a ``value``.
    """
    map_columns = [
        field.name for field in df.schema if isinstance(field.dataType, MapType)
    ]
    df = (
        df.withColumns({name: F.map_entries(quoted(name)) for name in map_columns})
        if map_columns
        else df
    )
    array_fields = [
        field for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    tables = {table: df.drop(*(field.name for field in array_fields))}
    inherited_columns = [name for name in df.columns if name == "root_key"]
    for field in array_fields:
        exploded_df = df.selectExpr(
            f"posexplode({quoted(field.name)}) AS (list_idx, value)",
            "row_id",
            *inherited_columns,
        )
        child_df = exploded_df.selectExpr(
            (
                "value.*"
                if isinstance(field.dataType.elementType, StructType)
                else "value"
            ),
            "list_idx",
            "row_id AS parent_id",
            f"md5(concat_ws('/', row_id, '{field.name}', list_idx)) AS row_id",
            *inherited_columns,
        )
        child_table = f"{table}{SEPARATOR}{field.name}"
        descendant_tables = split_lists(
            flatten(child_df, registry, child_table), child_table, registry
        )
        if name_collisions := tables.keys() & descendant_tables.keys():
            raise ValueError(
                f"two different lists would both become the table {min(name_collisions)}"
            )
        tables |= descendant_tables
    return tables
