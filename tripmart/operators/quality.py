"""Data quality checks. Each can list its violations, and any number of them can be evaluated in one pass."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.sizing import broadcast_if_small

Severity = Literal["warn", "error"]


@dataclass(frozen=True, eq=False)
class Check(ABC):
    """A data quality rule for a single column."""

    name: ClassVar[str]

    column: str
    _: KW_ONLY
    severity: Severity = "error"

    @abstractmethod
    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` that is true for the rows that the check must count."""

    def failures(self, n_records: Column) -> Column:
        """Return the failure count for a flagged value that occurs in ``n_records`` rows."""
        return n_records

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the violations of the rule. An empty result means that the check passes."""
        return self.flag(df, "_flagged").filter("_flagged").drop("_flagged")


class _ValueCheck(Check):
    """A check that reports violations per distinct value, with the value's row count as ``n_records``."""

    tolerated_records: ClassVar[int]

    def failures(self, n_records: Column) -> Column:
        return (n_records > self.tolerated_records).cast("bigint")

    def offenders(self, df: DataFrame) -> DataFrame:
        value_counts = (
            super()
            .offenders(df)
            .groupBy(self.column)
            .agg(F.count("*").alias("n_records"))
        )
        return value_counts.filter(F.col("n_records") > self.tolerated_records)


class NotNull(Check):
    """Checks that the column has no nulls."""

    name = "not_null"

    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        return df.withColumn(flag_column, F.isnull(self.column))


class NonNegative(Check):
    """Checks that the column has no negative values. Nulls pass."""

    name = "non_negative"

    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        return df.withColumn(flag_column, F.col(self.column) < 0)


@dataclass(frozen=True, eq=False)
class Relationships(Check):
    """Checks referential integrity: every value must exist in ``parent_column`` of ``parent``. Nulls pass."""

    name = "relationships"

    parent: DataFrame
    parent_column: str

    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        # Cast the parent keys to the child's type, so that the larger side is compared without a cast.
        parent_key = F.col(self.parent_column)
        cast_key = parent_key.try_cast(df.select(self.column).schema[0].dataType)
        lookup_df = (
            self.parent.filter(cast_key == parent_key)
            .select(cast_key.alias("_known"))
            .distinct()
        )
        joined_df = df.join(
            broadcast_if_small(lookup_df), F.col(self.column) == F.col("_known"), "left"
        )
        return joined_df.withColumn(
            flag_column, F.isnotnull(self.column) & F.isnull("_known")
        ).drop("_known")


class Unique(_ValueCheck):
    """Checks that the column has no duplicate values. Nulls pass."""

    name = "unique"
    tolerated_records = 1

    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        return df.withColumn(flag_column, F.isnotnull(self.column))


@dataclass(frozen=True, eq=False)
class AcceptedValues(_ValueCheck):
    """Checks that every value is one of ``values``. Nulls pass."""

    name = "accepted_values"
    tolerated_records = 0

    values: Sequence[object]

    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        return df.withColumn(
            flag_column,
            F.isnotnull(self.column) & ~F.col(self.column).isin(list(self.values)),
        )


def run_checks(df: DataFrame, model: str, checks: Sequence[Check]) -> DataFrame:
    """Count the failures of all checks in a single scan of ``df``.

    Returns one row per check: ``model, check_name, column_name, severity, failures, status`` and
    ``rows_checked``. The status is ``pass`` if there are no failures, and otherwise the severity.
    """
    row_count_marker = F.expr("struct(-1 AS check, string(NULL) AS value)")
    rows_checked = F.expr("zeroifnull(sum(count) FILTER (WHERE check = -1))")
    entries, summaries = [row_count_marker], []
    for idx, check in enumerate(checks):
        df = check.flag(df, f"_flag_{idx}")
        entry = F.struct(
            F.lit(idx).alias("check"), F.col(check.column).cast("string").alias("value")
        )
        entries.append(F.when(F.col(f"_flag_{idx}"), entry))
        failures = F.sum(F.when(F.col("check") == idx, check.failures(F.col("count"))))
        labels = map(F.lit, (model, check.name, check.column, check.severity))
        summaries.append(F.struct(*labels, F.zeroifnull(failures), rows_checked))

    flagged_df = df.select(F.inline(F.array(*entries))).filter("check IS NOT NULL")
    report = (
        flagged_df.groupBy("check", "value")
        .count()
        .agg(F.array(*summaries).alias("checks"))
    )
    return (
        report.select(F.inline("checks"))
        .toDF(
            "model", "check_name", "column_name", "severity", "failures", "rows_checked"
        )
        .selectExpr(
            "* EXCEPT (rows_checked)",
            "if(failures = 0, 'pass', severity) AS status",
            "rows_checked",
        )
    )
