"""Deterministic keys and hashes derived from row values, so they are stable across task retries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

from tripmart.functions.names import ColumnOrName, quoted, to_column

NULL_TOKEN = "_null_"

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}


def concat_key_fields(fields: Iterable[StructField], separator: str = "") -> Column:
    """Concatenate the fields, formatting nulls as empty strings and fractional types to two decimal places.

    Without a separator, zones (1, 23) and (12, 3) collide. Existing IDs depend on that format,
    so it remains the default; new tables can set a separator.
    """
    parts = []
    for field in fields:
        field_sql = quoted(field.name)
        if isinstance(field.dataType, FractionalType):
            field_sql = f"try_cast({field_sql} AS decimal(38, 2))"
        parts.append(F.expr(f"coalesce(cast({field_sql} AS string), '')"))
    return F.concat_ws(separator, *parts)


def row_hash(
    fields: Iterable[StructField], binary: bool = False, separator: str = ""
) -> Column:
    """Return the MD5 of :func:`concat_key_fields`, as 32 hex digits or as 16 bytes."""
    digest = F.md5(concat_key_fields(fields, separator))
    return F.unhex(digest) if binary else digest


def surrogate_key(*columns: ColumnOrName, null_token: str = NULL_TOKEN) -> Column:
    """Return the hex MD5 of the columns joined by ``-``. ``null_token`` distinguishes nulls from empty strings."""
    parts = [
        F.nvl(to_column(column).cast("string"), F.lit(null_token)) for column in columns
    ]
    return F.md5(F.concat_ws("-", *parts))


def key_to_bytes(key: ColumnOrName) -> Column:
    """Convert a :func:`surrogate_key` to 16 bytes, since its 32 hex digits do not compress in a shuffle."""
    # Surrogate keys are never null. Make the result non-nullable so a null filter does not rehash every row.
    return F.coalesce(F.unhex(key), F.lit(b""))


def fingerprint(df: DataFrame, column_names: Iterable[str]) -> Column:
    """Return a SHA-256 hash that matches only for rows with equal values in the given columns, including nested ones.

    The hash ignores column order and null columns, so it is stable when columns are added to a table.
    """
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    double_columns = {name for name, data_type in df.dtypes if data_type == "double"}
    exprs = (
        (
            f"{quoted(name)} + 0 AS {quoted(name)}"
            if name in double_columns
            else quoted(name)
        )
        for name in sorted(column_names)
    )
    return F.sha2(
        F.to_json(F.expr(f"struct({', '.join(exprs)})"), _LOSSLESS_JSON_OPTIONS), 256
    )
