"""Type inference for string columns based on all their values, and alignment of later batches to a table schema."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripmart.functions.names import ColumnOrName, quoted, to_column
from tripmart.functions.parsing import (
    cast_validated_text,
    matches_type_pattern,
    parse_as,
    safe_cast,
)

TEXT = StringType()

# The types that can be inferred from a string, narrowest first.
CANDIDATE_TYPES = (LongType(), DoubleType(), BooleanType(), TimestampType())
_TYPE_BITS = {
    data_type: 1 << position for position, data_type in enumerate(CANDIDATE_TYPES)
}

# Formatting that a cast would lose: surrounding spaces, a plus sign or leading zeros.
_PADDED_PATTERN = r"\A(?: |\+|-?0[0-9])| \z"
_EXCEEDS_DOUBLE_PRECISION_PATTERN = r"\A-?[0-9]{16,}\z"


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the candidate types a value can be cast to. A null matches any type and yields null."""
    mask = F.when(F.isnull(text), F.lit(None))
    for data_type, bit in _TYPE_BITS.items():
        double_bit = _TYPE_BITS[DoubleType()] if data_type == LongType() else 0
        mask = mask.when(
            matches_type_pattern(text, data_type)
            & F.isnotnull(cast_validated_text(text, data_type)),
            bit | double_bit,
        )
    return mask.otherwise(0)


def _lossless_type_mask(text: Column) -> Column:
    """Like :func:`_compatible_type_mask`, but exclude lossy casts, such as of ``0700`` or a long serial number."""
    allowed_mask = (
        F.when(text.rlike(_PADDED_PATTERN), 0)
        .when(text.rlike(_EXCEEDS_DOUBLE_PRECISION_PATTERN), _TYPE_BITS[LongType()])
        .otherwise(-1)
    )
    return _compatible_type_mask(text).bitwiseAND(allowed_mask)


def infer_type_name(text: ColumnOrName) -> Column:
    """Aggregate a column to the name of the first candidate type compatible with all its non-null values.

    Falls back to ``string`` if there is no such type, or if there are no values.
    """
    common_mask = F.bit_and(_compatible_type_mask(to_column(text)))
    type_names = [
        F.when(common_mask.bitwiseAND(bit) != 0, data_type.simpleString())
        for data_type, bit in _TYPE_BITS.items()
    ]
    return F.coalesce(*type_names, F.lit("string"))


def infer_compatible_types(
    df: DataFrame, columns: Sequence[str], lossless: bool = False
) -> dict[str, list[DataType]]:
    """Map each column with non-null values to the types that all of them parse as, narrowest first."""
    if not columns:
        return {}
    string_casts = ", ".join(f"string({quoted(name)})" for name in columns)
    values_df = df.selectExpr(
        f"posexplode(array({string_casts})) AS (position, text)"
    ).filter("text IS NOT NULL")
    mask_fn = _lossless_type_mask if lossless else _compatible_type_mask
    column_masks = (
        values_df.groupBy("position").agg(F.bit_and(mask_fn(F.col("text")))).collect()
    )
    return {
        columns[idx]: [*(t for t, bit in _TYPE_BITS.items() if mask & bit), TEXT]
        for idx, mask in column_masks
    }


def with_inferred_types(
    df: DataFrame,
    columns: Sequence[str],
    judged_by: DataFrame | None = None,
    lossless: bool = False,
) -> DataFrame:
    """Cast string columns to the narrowest type compatible with all their values, or with those in ``judged_by``.

    Timestamps stay timezone-naive. With ``lossless``, a column stays a string if any value has surrounding
    spaces, a plus sign, leading zeros or more digits than the type's precision allows.
    """
    typed_columns = {}
    for name, (narrowest, *_) in infer_compatible_types(
        df if judged_by is None else judged_by, columns, lossless
    ).items():
        typed_columns[name] = parse_as(
            quoted(name),
            TimestampNTZType() if narrowest == TimestampType() else narrowest,
        )
    return df.withColumns(typed_columns)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, matched case-insensitively. Missing or uncastable values are null."""
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for field in schema:
        if source := source_fields.get(field.name.lower()):
            columns.append(
                safe_cast(quoted(source.name), source.dataType, field.dataType)
            )
        else:
            columns.append(F.lit(None).cast(field.dataType))
    return df.select(columns).toDF(*schema.names)


def align_to_table_schema(
    df: DataFrame, table_schema: StructType, detect: Collection[str] = ()
) -> DataFrame:
    """Cast a flat batch to the column types of its target table, scanning the batch once.

    String columns in ``detect`` that are new to the table get the narrowest lossless type. An existing column
    never changes type: incompatible values go to a variant column named ``<column>__<type>``, so that
    neither they nor the existing rows are lost. See :func:`coalesce_variant_columns`.
    """
    table_types = {field.name: field.dataType for field in table_schema}
    columns_to_infer = []
    for field in df.schema:
        is_new_string_column = (
            field.name not in table_types
            and field.name in detect
            and field.dataType == TEXT
        )
        if (
            is_new_string_column
            or table_types.get(field.name, field.dataType) != field.dataType
        ):
            columns_to_infer.append(field.name)

    compatible_types = infer_compatible_types(df, columns_to_infer, lossless=True)
    columns = {}
    for name in columns_to_infer:
        text = F.col(quoted(name)).cast("string")
        inferred_type = compatible_types.get(name, [TEXT])[0]
        target_type = table_types.get(name, inferred_type)
        columns[name] = parse_as(text, target_type)
        if target_type not in compatible_types.get(name, [target_type]):
            is_compatible = (
                _lossless_type_mask(text).bitwiseAND(_TYPE_BITS.get(target_type, 0))
                != 0
            )
            columns[name] = F.when(is_compatible, columns[name])
            columns[_variant_column_name(name, inferred_type)] = F.when(
                ~is_compatible, parse_as(text, inferred_type)
            )
    return df.withColumns(columns)


def coalesce_variant_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from a table loaded through :func:`align_to_table_schema`.

    Each column is coalesced with its variant columns, and values of another type are converted once, from
    their string form. Missing or uncastable values are null.
    """
    table_types = {field.name: field.dataType for field in df.schema}
    columns = []
    for field in schema:
        values = [F.lit(None).cast(field.dataType)]
        for name in (
            field.name,
            *(
                _variant_column_name(field.name, data_type)
                for data_type in (*CANDIDATE_TYPES, TEXT)
            ),
        ):
            if table_types.get(name) == field.dataType:
                values.append(F.col(quoted(name)))
            elif name in table_types:
                values.append(
                    parse_as(
                        _cast_to_string(F.col(quoted(name)), table_types[name]),
                        field.dataType,
                    )
                )
        columns.append(F.coalesce(*values).alias(field.name))
    return df.select(columns)


def _variant_column_name(column: str, data_type: DataType) -> str:
    return f"{column}__{data_type.simpleString()}"


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    """Cast to string. Timestamps are formatted in UTC, as they were parsed, regardless of the session time zone."""
    if data_type == TimestampType():
        value = F.timestamp_add(
            "SECOND", F.unix_seconds(value), F.expr("TIMESTAMP_NTZ '1970-01-01'")
        )
    return value.cast("string")
