"""JSON readers: extract flat records from documents, or parse whole documents with an inferred schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from tripmart.functions.json import (
    json_fields,
    extract_json_objects,
    parse_json_strict,
    quote_large_integers,
)
from tripmart.functions.names import FieldNameRegistry, quoted, snake_case_values
from tripmart.operators.inference import infer_type_name
from tripmart.operators.nested import RESERVED_NAMES, snake_case_type
from tripmart.operators.shapes import infer_variant_schema
from tripmart.operators.sizing import repartition_for_parsing
from tripmart.scratch import materialize

# Matches Spark's rendering of a float or zero, or the start of an array or object that may contain one.
_MAYBE_NUMERIC_PATTERN = r'\A(?:-?[0-9]++\.|0\z|"?-?Infinity|[\[{])'


def read_json_bodies(
    spark: SparkSession, path: str, json_lines: bool = False
) -> DataFrame:
    """Read each JSON file, or each line of JSON Lines files, into a ``body`` string column."""
    return spark.read.text(
        path, wholetext=not json_lines, recursiveFileLookup=True
    ).toDF("body")


def explode_json_records(
    documents: DataFrame, envelope_key: str | None = None
) -> DataFrame:
    """Explode the JSON array in ``body``, top-level or under ``envelope_key``, into one row per object.

    Replaces ``body`` with the object's ``position`` and its JSON string, ``record``. Other bodies produce no rows.
    """
    elements = F.posexplode(extract_json_objects("body", envelope_key)).alias(
        "position", "record"
    )
    return (
        repartition_for_parsing(documents)
        .select("*", elements)
        .drop("body")
        .filter("record IS NOT NULL")
    )


def select_fields(
    records: DataFrame, fields: Sequence[str], default: str | None = "N/A"
) -> DataFrame:
    """Replace ``record`` with one string column per field. Missing keys get ``default``; explicit nulls stay null."""
    field_map = F.col("_fields")
    columns = {
        name: F.when(F.map_contains_key(field_map, name), field_map[name]).otherwise(
            default
        )
        for name in fields
    }
    return (
        records.withColumn("_fields", json_fields("record"))
        .drop("record")
        .withColumns(columns)
        .drop("_fields")
    )


def extract_fields_as_strings(
    records: DataFrame, columns: Mapping[str, str], raw_keys: Collection[str] = ()
) -> DataFrame:
    """Replace ``record`` with selected values as strings, quoted or not. ``columns`` maps keys to column names.

    Numbers keep their value. For ``raw_keys`` they also keep their original formatting, which needs a second parse.
    """
    source_col, raw_columns = "json record", {}
    field_map = json_fields(quoted(source_col))
    for key in raw_keys:
        value = F.col(quoted(columns[key]))
        raw_columns[columns[key]] = F.when(
            value.rlike(_MAYBE_NUMERIC_PATTERN), field_map[key]
        ).otherwise(value)
    values = F.json_tuple(quoted(source_col), *columns).alias(*columns.values())
    return (
        records.withColumnRenamed("record", source_col)
        .select("*", values)
        .withColumns(raw_columns)
        .drop(source_col)
    )


def with_raw_json_values(records: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add columns with the raw text of values in ``record``. ``paths`` maps columns to paths like ``time.pickup``.

    Each record is parsed once for all paths. Only values that are missing or may contain a number are re-parsed.
    """
    parsed_columns, raw_columns = {}, {}
    for name, path in paths.items():
        root_key, *nested_keys = path.split(".")
        parsed = F.col("_fields")[root_key]
        raw = json_fields("record")[root_key]
        value = F.col(quoted(name))
        for key in nested_keys:
            parsed = F.from_json(parsed, "map<string, string>")[key]
            # Pass the parent value as an array element so it is parsed once rather than once per reference.
            raw = F.transform(F.array(raw), json_fields)[0][key]
        parsed_columns[name], raw_columns[name] = parsed, F.when(
            ~value.rlike(_MAYBE_NUMERIC_PATTERN), value
        ).otherwise(raw)
    parsed_df = records.withColumn(
        "_fields", F.from_json("record", "map<string, string>")
    )
    return (
        parsed_df.withColumns(parsed_columns).withColumns(raw_columns).drop("_fields")
    )


def get_most_frequent_fields(
    records: DataFrame, limit: int, besides: Collection[str] = ()
) -> list[str]:
    """Return the ``limit`` most frequent keys in ``record``, excluding ``besides``. Ties are broken by name."""
    names = records.select(F.explode(F.json_object_keys("record")).alias("name"))
    counts = names.filter(~F.col("name").isin(*besides)).groupBy("name").count()
    return [row.name for row in counts.orderBy(F.desc("count"), "name").take(limit)]


def remaining_fields(besides: Collection[str]) -> Column:
    """Return a string map of the ``record`` fields not listed in ``besides``, or null if there are none."""
    remaining = F.map_filter(json_fields("record"), lambda key, _: ~key.isin(*besides))
    return F.when(F.size(remaining) > 0, remaining)


def infer_field_types(records: DataFrame) -> DataFrame:
    """Return each key in ``record`` with its column name, the type that fits all its values, and occurrence counts."""
    values = records.select(
        F.explode(json_fields("record")).alias("field_name", "text")
    )
    return values.groupBy("field_name").agg(
        snake_case_values("field_name").alias("column_name"),
        infer_type_name("text").alias("detected_type"),
        F.count("*").alias("present_count"),
        F.count("text").alias("non_null_count"),
    )


def find_name_collisions(fields: DataFrame) -> DataFrame:
    """Return the rows of :func:`infer_field_types` that share a column name with another field."""
    with_counts = fields.withColumn(
        "_sharing", F.count("*").over(Window.partitionBy("column_name"))
    )
    return with_counts.filter("_sharing > 1").drop("_sharing")


def parse_documents(
    bodies: DataFrame, registry: FieldNameRegistry
) -> tuple[DataFrame, DataFrame]:
    """Parse ``body`` with an inferred schema, using ``registry`` to name the fields.

    Returns the valid documents, expanded into columns under a schema that covers all of them, and the
    malformed rows. A top-level array is stored under ``items``, a scalar under ``value``, and an object
    with too many keys to expand under ``entries``. Fields with conflicting types, such as number and
    object, are kept as JSON strings, as are integers of more than 15 digits.
    """
    variant = parse_json_strict(
        quote_large_integers(_wrap_as_object("body")), "variant"
    )
    variant_df = repartition_for_parsing(bodies).withColumn("_variant", variant)
    schema = infer_variant_schema(variant_df, "_variant")
    passthrough_cols = bodies.drop("body").columns
    document = F.col("_variant").cast(schema)
    if isinstance(schema, MapType):
        schema = StructType().add("entries", schema)
        document = F.struct(document)
    aliases = registry.assign("carried", passthrough_cols, RESERVED_NAMES)
    document = document.cast(
        snake_case_type(schema, registry, reserved=[*aliases, "_is_json", "_body"])
    )
    typed_df = variant_df.select(
        *(
            F.col(quoted(column)).alias(name)
            for column, name in zip(passthrough_cols, aliases, strict=True)
        ),
        F.isnotnull("_variant").alias("_is_json"),
        F.when(F.isnull("_variant"), F.col("body")).alias("_body"),
        document.alias("_document"),
    )
    # Materialize in columnar form so each array can later be read without scanning whole documents.
    materialized_df = materialize(
        typed_df.select(*typed_df.columns[:-1], "_document.*")
    )
    malformed_df = materialized_df.filter("NOT _is_json").select(
        *aliases, F.col("_body").alias("body")
    )
    return materialized_df.filter("_is_json").drop("_is_json", "_body"), malformed_df


def _wrap_as_object(body_col: str) -> Column:
    text = F.col(body_col)
    key = F.when(text.rlike(r"\A\s*\["), "items").otherwise("value")
    # Require a single JSON value: once wrapped in braces, trailing members would parse as fields of the document.
    value = F.when(
        F.isnotnull(parse_json_strict(text, "string")) | text.rlike(r"\A\s*null\s*\z"),
        text,
    )
    return F.when(text.rlike(r"\A\s*\{"), text).otherwise(
        F.format_string('{"%s":%s}', key, F.nvl(value, F.lit("")))
    )
