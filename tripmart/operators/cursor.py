"""Incremental loading using a high-water mark."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.keys import fingerprint
from tripmart.operators.joins import join_on_key
from tripmart.scratch import materialize


@dataclass(frozen=True)
class Cursor:
    """A per-source watermark on ``column``, starting at ``initial``. The ``per`` columns identify the source.

    The state table holds each source's watermark (``mark``) and the ``fingerprint`` of every row loaded
    exactly at the watermark. The next load needs only this state, so loaded rows are never rescanned.
    """

    column: str
    initial: object
    per: Sequence[str]
    identity: Sequence[str]

    def empty_state(self, rows: DataFrame) -> DataFrame:
        """Return the empty state for the first load, with its schema derived from ``rows``."""
        return self._as_state(rows).limit(0)

    def new_rows(
        self, rows: DataFrame, state: DataFrame, loaded: DataFrame | None = None
    ) -> DataFrame:
        """Return rows past their watermark, plus rows at it that are not yet loaded. Duplicates are preserved.

        If a row can be updated to the watermark value without changing its identity, pass the identities of all
        previously loaded rows as ``loaded``.
        """
        watermarks = state.select(*self.per, F.col("mark").alias("_mark")).distinct()
        # The explode blocks predicate pushdown, which would repeat the column's parsing in every filter on it.
        with_cursor = rows.withColumn("_place", F.explode(F.array(self.column)))
        cursor_value = F.col("_place")
        watermark = F.coalesce("_mark", F.lit(self.initial))
        filtered = join_on_key(with_cursor, watermarks, self.per, "left").filter(
            cursor_value >= watermark
        )
        # Only the few rows at the watermark need the anti join. Materialize so both branches share one source scan.
        candidates = materialize(
            filtered.withColumn("_is_tie", cursor_value == watermark).drop(
                "_mark", "_place"
            )
        )
        boundary_rows = candidates.filter("_is_tie").withColumn(
            "_fingerprint", fingerprint(rows, self.identity)
        )
        seen = (
            state
            if loaded is None
            else loaded.withColumn("fingerprint", fingerprint(loaded, self.identity))
        )
        seen = seen.select(
            *self.per, F.col("fingerprint").alias("_fingerprint")
        ).distinct()
        unseen = join_on_key(
            boundary_rows, seen, [*self.per, "_fingerprint"], "left_anti"
        ).drop("_fingerprint")
        return candidates.filter("NOT _is_tie").unionByName(unseen).drop("_is_tie")

    def advance(self, state: DataFrame, loaded: DataFrame) -> DataFrame:
        """Return the updated state after ``loaded`` has been appended."""
        with_cursor = loaded.withColumn("mark", F.col(self.column))
        candidates = with_cursor.select(*self.per, "mark").unionByName(
            state.drop("fingerprint")
        )
        watermarks = candidates.groupBy(*self.per).agg(F.max("mark").alias("mark"))
        old, new = (
            join_on_key(rows, watermarks, [*self.per, "mark"], "left_semi")
            for rows in (state, with_cursor)
        )
        return old.unionByName(self._as_state(new)).distinct()

    def _as_state(self, rows: DataFrame) -> DataFrame:
        state = rows.select(*self.per, self.column, fingerprint(rows, self.identity))
        return state.toDF(*self.per, "mark", "fingerprint")
