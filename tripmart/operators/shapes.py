"""Inference of a common schema for any number of JSON documents.

Each distinct document schema is parsed into its paths, and the paths are deduplicated by a shuffle. As a result,
neither a task nor the driver ever holds more paths than one document has, or than can become columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tripmart.scratch import materialize

MAX_FIELDS = 2_000

# A path segment is a dot followed by a field name, or a wildcard for array elements or map values.
_FIELD, _ELEMENT, _VALUE = ".", "[]", "*"
_OBJECT, _ARRAY, _NULL = "OBJECT", "ARRAY", "VOID"
_NUMERIC_TYPES = {"BIGINT", "DECIMAL", "DOUBLE"}

Path = tuple[str, ...]


def infer_variant_schema(df: DataFrame, variant_column: str) -> StructType | MapType:
    """Infer a type to which every object in a variant column can be cast without loss.

    Mixed numeric types widen to double, and any other mix to string. While there are more than ``MAX_FIELDS``
    paths, the object with the most distinct keys, such as one keyed by ids, is collapsed to a map.
    """
    paths_df = _merge_path_types(
        _extract_paths(df.select(F.schema_of_variant(variant_column)).distinct())
    )
    while len(path_rows := paths_df.orderBy("path").take(MAX_FIELDS + 1)) > MAX_FIELDS:
        paths_df = _merge_path_types(_collapse_widest_to_map(materialize(paths_df)))
    path_types = {tuple(row.path): set(row.kinds) - {_NULL} for row in path_rows}
    children = defaultdict(list)
    for path in filter(None, path_types):
        children[path[:-1]].append(path[-1])
    return (path_types and _resolve_path_type((), path_types, children)) or StructType()


def _extract_paths(schemas_df: DataFrame) -> DataFrame:
    """Return ``path, kinds`` for every value in schema strings such as ``OBJECT<a: ARRAY<BIGINT>>``."""
    token_pattern = re.compile(
        r"(?:(?:`(?P<quoted>(?:[^`]|``)*)`|(?P<name>\w+)): )?(?P<kind>[A-Z]+)(?P<opens><)?|>"
    )

    def parse_schema(schema_str: str) -> Iterator[tuple[Path, str]]:
        path_stack: list[Path] = []
        for token in token_pattern.finditer(schema_str):
            if not token["kind"]:
                path_stack.pop()
                continue
            name = (
                token["name"]
                if token["quoted"] is None
                else token["quoted"].replace("``", "`")
            )
            path = (
                (*path_stack[-1], _ELEMENT if name is None else _FIELD + name)
                if path_stack
                else ()
            )
            yield path, token["kind"]
            if token["opens"]:
                path_stack.append(path)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_schema = pa.schema(
            [(name, pa.list_(pa.string())) for name in ("path", "kinds")]
        )
        for batch in batches:
            typed_paths = {
                pair
                for schema_str in batch[0].drop_null()
                for pair in parse_schema(schema_str.as_py())
            }
            yield pa.record_batch(
                [
                    [path for path, _ in typed_paths],
                    [[type_name] for _, type_name in typed_paths],
                ],
                schema=output_schema,
            )

    return schemas_df.mapInArrow(
        parse_batches, "path array<string>, kinds array<string>"
    )


def _merge_path_types(paths_df: DataFrame) -> DataFrame:
    exploded_df = paths_df.select("path", F.explode("kinds").alias("kind"))
    return exploded_df.groupBy("path").agg(F.collect_set("kind").alias("kinds"))


def _collapse_widest_to_map(paths_df: DataFrame) -> DataFrame:
    field_paths = paths_df.filter(
        F.try_element_at("path", F.lit(-1)).startswith(_FIELD)
    )
    field_counts = field_paths.groupBy(
        F.expr("slice(path, 1, size(path) - 1) AS parent")
    ).count()
    widest_path = field_counts.orderBy(F.desc("count"), "parent").first().parent
    depth = len(widest_path)
    is_under_widest = F.slice("path", 1, depth) == F.lit(widest_path).cast(
        "array<string>"
    )

    def replace_with_wildcard(segment: Column, idx: Column) -> Column:
        return F.when(
            (idx == depth) & segment.startswith(_FIELD) & is_under_widest, _VALUE
        ).otherwise(segment)

    return paths_df.withColumn("path", F.transform("path", replace_with_wildcard))


def _resolve_path_type(
    path: Path,
    path_types: Mapping[Path, set[str]],
    children: Mapping[Path, Sequence[str]],
) -> DataType | None:
    """Return the type of the values at a path, or ``None`` for an object that never has any fields."""
    observed_types = path_types.get(path, set())
    if observed_types == {_OBJECT} and _VALUE in children[path]:
        return MapType(
            StringType(),
            _resolve_path_type((*path, _VALUE), path_types, children) or StringType(),
        )
    if observed_types == {_OBJECT}:
        fields = (
            (
                segment.removeprefix(_FIELD),
                _resolve_path_type((*path, segment), path_types, children),
            )
            for segment in children[path]
        )
        return (
            StructType(
                [
                    StructField(name, data_type)
                    for name, data_type in fields
                    if data_type
                ]
            )
            or None
        )
    if observed_types == {_ARRAY}:
        return ArrayType(
            _resolve_path_type((*path, _ELEMENT), path_types, children) or StringType()
        )
    if observed_types == {"BIGINT"}:
        return LongType()
    if observed_types == {"BOOLEAN"}:
        return BooleanType()
    return (
        DoubleType()
        if observed_types and observed_types <= _NUMERIC_TYPES
        else StringType()
    )
