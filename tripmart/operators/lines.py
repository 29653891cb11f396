"""Positional parsing and validation of CSV lines.

Spark's CSV reader does not distinguish extra fields, missing fields and type mismatches, and validates only
the columns that a query selects. A load must classify these errors and detect them in every column, so it
parses the raw lines. An empty field is null. The input is expected in the ``line_text`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tripmart.functions.names import quoted
from tripmart.functions.parsing import cast_validated_text, parse_as, get_type_pattern
from tripmart.operators.filters import filter_without_pushdown

_QUOTED_TEXT = r'"(?:[^"]++|"")*+"'
_UNQUOTED_TEXT = r'[^",]*+'


def split_fields(line: Column | str = "line_text") -> Column:
    return F.split(line, ",")


class LineParser:
    """Parses CSV lines, adding the typed columns of ``layout`` and an ``is_bad`` flag.

    A line is malformed if it has too few fields, too many (unless ``allow_surplus``), or a type mismatch.
    ``stored_as`` overrides the output types; fields are still validated against ``layout``. With ``allow_quotes``,
    any field may be double-quoted, with embedded quotes escaped by doubling; ``""`` is an empty string.
    """

    def __init__(
        self,
        layout: StructType,
        allow_surplus: bool = False,
        stored_as: StructType | None = None,
        allow_quotes: bool = False,
    ):
        # One regex for the whole line is several times cheaper than one per field.
        fields_pattern = ",".join(
            map(_quotable_pattern if allow_quotes else _field_pattern, layout)
        )
        extra_fields_pattern = (
            rf"(?:,(?:{_QUOTED_TEXT}|{_UNQUOTED_TEXT}))*+\z"
            if allow_quotes
            else r"(?:,|\z)"
        )
        line_end = extra_fields_pattern if allow_surplus else r"\z"
        fields = _split_quoted_fields() if allow_quotes else split_fields()
        self._fields = F.when(
            F.col("line_text").rlike(rf"\A{fields_pattern}{line_end}"), fields
        )
        field_template = "_fields[{}]" if allow_quotes else "nullif(_fields[{}], '')"
        self._texts = [
            f"{field_template.format(idx)} AS _text_{idx}" for idx in range(len(layout))
        ]
        self._values: dict[str, Column] = {}
        error_conditions = ["_fields IS NULL"]
        for idx, (input_field, output_field) in enumerate(
            zip(layout, stored_as or layout, strict=True)
        ):
            text = F.col(f"_text_{idx}")
            validation_column = output_field.name
            self._values[output_field.name] = cast_validated_text(
                text, output_field.dataType
            )
            if input_field.dataType != output_field.dataType and not isinstance(
                input_field.dataType, FractionalType
            ):
                validation_column = f"_checked_{idx}"
                self._values[validation_column] = cast_validated_text(
                    text, input_field.dataType
                )
            if not _is_text(input_field):
                error_conditions.append(
                    f"(_text_{idx} IS NOT NULL AND {quoted(validation_column)} IS NULL)"
                )
        self._outputs = [
            *map(quoted, layout.names),
            f"{' OR '.join(error_conditions)} AS is_bad",
        ]

    def __call__(self, lines: DataFrame) -> DataFrame:
        raw_fields_df = lines.withColumn("_fields", self._fields).selectExpr(
            "*", *self._texts
        )
        return raw_fields_df.withColumns(self._values).selectExpr(
            *map(quoted, lines.columns), *self._outputs
        )


def bad_lines(lines: DataFrame, layout: StructType) -> DataFrame:
    """Return the lines that a strict load rejects, with the rejection reason.

    ``fault`` is ``short``, ``long`` or ``mistyped``; for ``mistyped``, ``column_name`` is the leftmost field
    with a type mismatch. Only malformed lines are examined field by field.
    """
    malformed_df = filter_without_pushdown(
        LineParser(layout)(lines), F.col("is_bad")
    ).select(*lines.columns)
    type_mismatches = []
    for idx, field in enumerate(layout):
        if not _is_text(field):
            text = F.expr(f"nullif(get(_fields, {idx}), '')")
            type_mismatches.append(
                F.when(
                    F.isnotnull(text) & F.isnull(parse_as(text, field.dataType)),
                    field.name,
                )
            )
    count = F.size("_fields")
    return malformed_df.withColumn("_fields", split_fields()).select(
        *lines.columns,
        F.when(count < len(layout), "short")
        .when(count > len(layout), "long")
        .otherwise("mistyped")
        .alias("fault"),
        count.alias("field_count"),
        F.when(
            count == len(layout),
            F.coalesce(*type_mismatches, F.lit(None).cast("string")),
        ).alias("column_name"),
    )


def _split_quoted_fields() -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).when(field != "", field)

    terminated = F.concat("line_text", F.lit(","))
    return F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_QUOTED_TEXT}|{_UNQUOTED_TEXT}),")),
        unquote,
    )


def _quotable_pattern(field: StructField) -> str:
    pattern = _field_pattern(field)
    return (
        f"(?>{_QUOTED_TEXT}|{_UNQUOTED_TEXT})"
        if _is_text(field)
        else f'(?>"{pattern}"|{pattern})'
    )


def _field_pattern(field: StructField) -> str:
    """Return the regex for a field. Numeric patterns only restrict the characters; the cast validates the rest."""
    if _is_text(field):
        return "[^,]*+"
    if isinstance(field.dataType, IntegralType):
        return "[0-9 +-]*+"
    if isinstance(field.dataType, FractionalType):
        return "[0-9.eE +-]*+"
    return f"(?:{get_type_pattern(field.dataType)})?+"


def _is_text(field: StructField) -> bool:
    return field.dataType == StringType()
