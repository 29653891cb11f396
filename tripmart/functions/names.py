"""Helpers for quoting column names and normalizing source field names."""

from __future__ import annotations

import logging
import re
import zlib
from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

ColumnOrName = Column | str

# Matches where snake_case needs an underscore: camelCase boundaries and non-alphanumeric characters.
_WORD_BOUNDARY_PATTERN = r"(?<=[a-z0-9])(?=[A-Z])|[^A-Za-z0-9]"


def to_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def snake_case(name: str) -> str:
    """Convert a name to snake_case, e.g. ``Trip_Dropoff_DateTime`` to ``trip_dropoff_date_time``."""
    return re.sub(_WORD_BOUNDARY_PATTERN, "_", name).lower()


def snake_case_values(name: ColumnOrName) -> Column:
    """Apply the :func:`snake_case` conversion to the values of a column."""
    return F.lower(F.regexp_replace(name, _WORD_BOUNDARY_PATTERN, "_"))


def make_unique_column_names(
    fields: Sequence[str], reserved: Collection[str] = ()
) -> list[str]:
    """Return a unique snake_case column name for each field. The field names must be distinct.

    On a collision, a field that is already normalized keeps its name unless the name is reserved. The others get
    a checksum of their original name as a suffix. Use :class:`FieldNameRegistry` to keep names stable across loads.
    """
    normalized_names = [snake_case(field) for field in fields]
    name_counts = Counter(normalized_names)
    column_names = []
    for field, name in zip(fields, normalized_names, strict=True):
        if not name or name in reserved or (name_counts[name] > 1 and field != name):
            name = f"{name}_{zlib.crc32(field.encode()):08x}"
            log.warning(
                "the name of field %r is taken; it is stored as %s", field, name
            )
        column_names.append(name)
    return column_names


class FieldNameRegistry:
    """Tracks the names assigned to source fields within each scope, such as their parent object.

    Assigned names never change. A new field that collides with an existing name gets a checksum suffix.
    """

    def __init__(self, known: Mapping[str, Mapping[str, str]] | None = None):
        self.known = {
            scope: dict(name_mapping) for scope, name_mapping in (known or {}).items()
        }

    def assign(
        self, scope: str, fields: Sequence[str], reserved: Collection[str] = ()
    ) -> list[str]:
        """Return each field's name, assigning one if needed. New names avoid those in ``reserved``."""
        name_mapping = self.known.setdefault(scope, {})
        new_fields = [field for field in fields if field not in name_mapping]
        name_mapping.update(
            zip(
                new_fields,
                make_unique_column_names(
                    new_fields, {*reserved, *name_mapping.values()}
                ),
                strict=True,
            )
        )
        return [name_mapping[field] for field in fields]
