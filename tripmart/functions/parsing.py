"""Strict parsing of strings into typed values. Invalid input returns null instead of raising an error.

Spark's built-in casts are too lenient for ingestion: they accept ``2009`` as a timestamp,
``y`` as a boolean and ``1f`` as a number. Each cast here is guarded by a regex, which also avoids
the cost of an exception per invalid value. Leading and trailing spaces are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tripmart.functions.names import ColumnOrName, to_column


def get_type_pattern(data_type: DataType) -> str:
    """Return the regex for a value of ``data_type``, allowing leading and trailing spaces."""
    match data_type:
        case IntegralType():
            pattern = r"[+-]?[0-9]++"
        case DoubleType() | DecimalType():
            pattern = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
        case BooleanType():
            pattern = r"(?i:true|false)"
        case TimestampNTZType() | TimestampType():
            pattern = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
        case _:
            raise TypeError(f"text cannot be read as {data_type.simpleString()}")
    return f" *+{pattern} *+"


def matches_type_pattern(text: Column, data_type: DataType) -> Column:
    """Check whether the entire string matches the pattern for ``data_type``."""
    return F.rlike(text, F.lit(rf"\A{get_type_pattern(data_type)}\z"))


def cast_validated_text(text: Column, data_type: DataType) -> Column:
    """Cast a string that already matches the type's pattern. Overflows and invalid dates still return null."""
    match data_type:
        case StringType():
            return text
        case TimestampType():
            return F.concat(F.trim(text), F.lit("Z")).try_cast("timestamp")
        case DoubleType():
            value = text.try_cast("double")
            # Only a number that overflowed to infinity turns into NaN when multiplied by zero.
            return F.nanvl(value * 0 + value, F.lit(None))
    return text.try_cast(data_type.simpleString())


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Validate a string and cast it to ``data_type``. For ``StringType``, return it unchanged, including spaces."""
    text = to_column(text)
    if data_type == StringType():
        return text
    return cast_validated_text(
        F.when(matches_type_pattern(text, data_type), text), data_type
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed 64-bit integer: ``007`` returns 7, while ``1.0`` returns null."""
    return parse_as(text, LongType())


def parse_timestamp_ntz(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without a time zone."""
    return parse_as(text, TimestampNTZType())


def parse_timestamp_utc(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp, regardless of the session time zone."""
    return parse_as(text, TimestampType())


def safe_cast(
    column: ColumnOrName, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a column from ``source_type`` to ``target_type``, returning null for values that do not fit.

    Numeric types are cast directly, rounding half away from zero. Date and timestamp types are also cast
    directly. All other conversions parse the value's string representation.
    """
    column = to_column(column)
    if source_type == target_type:
        return column
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return F.round(column).try_cast(target_type.simpleString())
    for type_family in (NumericType, (DateType, TimestampType, TimestampNTZType)):
        if isinstance(source_type, type_family) and isinstance(
            target_type, type_family
        ):
            return column.try_cast(target_type.simpleString())
    return parse_as(
        column if source_type == StringType() else column.cast("string"), target_type
    )
