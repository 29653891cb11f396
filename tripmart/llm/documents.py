"""Helpers for building document keys and passing input columns through operators without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import join_on_key
from tripmart.operators.sizing import repartition_for_parsing

_SMALLEST_LONG = -(1 << 63)
_LARGEST_LONG = (1 << 63) - 1


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key(id_column: str = "doc_id") -> Column:
    """Build a 16-byte document key that sorts by id (nulls last), then by text hash."""
    # Flip the sign bit so that bytewise order matches signed numeric order.
    sortable_id = F.coalesce(
        F.col(id_column).cast("long"), F.lit(_LARGEST_LONG)
    ).bitwiseXOR(F.lit(_SMALLEST_LONG))
    text_hash = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return F.unhex(
        F.concat(*(F.lpad(F.hex(part), 16, "0") for part in (sortable_id, text_hash)))
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each row's document key, id and sanitized text as ``doc, doc_id, text``."""
    texts = repartition_for_parsing(docs).select("doc_id", "text")
    return texts.select(
        document_key().alias("doc"), "doc_id", sanitize_text().alias("text")
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack all input columns into a ``row`` struct alongside the document key ``doc``."""
    return docs.select(document_key().alias("doc"), F.struct("*").alias("row"))


def pack_with_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Apply :func:`pack_rows` and left join ``findings`` on the document key."""
    return join_on_key(pack_rows(docs), findings, ["doc"], "left")


def unpack_rows(packed_df: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the packed columns. If ``text`` is given, replace changed texts and update ``n_chars`` if present."""
    columns = {}
    for field in packed_df.schema["row"].dataType:
        columns[field.name] = original = F.col("row").getField(field.name)
        if text is not None and field.name.lower() in ("text", "n_chars"):
            updated = (
                text
                if field.name.lower() == "text"
                else F.length(text).try_cast(field.dataType)
            )
            columns[field.name] = F.when(
                text == sanitize_text("row.text"), original
            ).otherwise(updated)
    return packed_df.select(*(column.alias(name) for name, column in columns.items()))


def unpack_with_results(packed_df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the packed columns and append ``result_columns``, dropping packed columns with the same name."""
    input_columns = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return packed_df.select(
        *(F.col("row").getField(name).alias(name) for name in input_columns),
        *result_columns,
    )
