"""Row filters: time ranges with partition pruning, previews, and filters on expensive columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.names import quoted
from tripmart.functions.times import truncate_to_month

# Beyond this many disjoint ranges, evaluating the pushed-down predicate costs more than the I/O it saves.
_MAX_PUSHDOWN_RANGES = 64


def filter_date_range(
    df: DataFrame, time_col: str, start: date, end: date, day: str | None = None
) -> DataFrame:
    """Return rows whose ``time_col`` falls on a date from ``start`` to ``end``, inclusive.

    Spark cannot infer that a partition column was derived from ``time_col``. Pass that column as ``day``
    to enable partition pruning.
    """
    column = quoted(time_col)
    in_range = df.filter(
        f"{column} >= DATE '{start}' AND {column} < date_add(DATE '{end}', 1)"
    )
    return _prune_day_partitions(in_range, day, start, end)


def filter_timestamp_range(
    df: DataFrame, time_col: str, start: datetime, end: datetime, day: str | None = None
) -> DataFrame:
    """Return rows whose ``time_col`` is between ``start`` and ``end``, inclusive. See :func:`filter_date_range`."""
    in_range = df.filter(
        f"{quoted(time_col)} BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
    )
    return _prune_day_partitions(in_range, day, start.date(), end.date())


def _prune_day_partitions(
    df: DataFrame, day: str | None, start: date, end: date
) -> DataFrame:
    return df if day is None else df.filter(F.col(day).between(start, end))


def is_in_days(day: Column, days: Iterable[date | None]) -> Column:
    """Return whether ``day`` is in ``days``, where ``None`` matches null."""
    days = set(days)
    is_listed = day.isin(sorted(str(value) for value in days - {None}))
    return is_listed | day.isNull() if None in days else is_listed


def filter_months(
    df: DataFrame, time_col: str, months: Iterable[date | None], day: str | None = None
) -> DataFrame:
    """Return rows whose ``time_col`` falls in one of ``months``, given as month start dates. ``None`` matches null.

    Consecutive months are merged into range predicates on ``time_col``, which lets Parquet skip row groups.
    Pass a partition column derived from ``time_col`` as ``day`` to enable partition pruning.
    """
    months = set(months)
    if day is not None:
        df = df.filter(is_in_days(F.trunc(day, "month"), months))
    ranges = _merge_month_ranges(sorted(months - {None}))
    if len(ranges) > _MAX_PUSHDOWN_RANGES:
        return df.filter(is_in_days(truncate_to_month(time_col), months))
    column = quoted(time_col)
    predicates = [
        f"({column} >= DATE '{start}' AND {column} < add_months(DATE '{end}', 1))"
        for start, end in ranges
    ]
    if None in months:
        predicates.append(f"{column} IS NULL")
    return df.filter(" OR ".join(predicates) or "false")


def _merge_month_ranges(months: Sequence[date]) -> list[tuple[date, date]]:
    ranges: list[tuple[date, date]] = []
    for month in months:
        if ranges and (month - ranges[-1][1]).days <= 31:
            ranges[-1] = (ranges[-1][0], month)
        else:
            ranges.append((month, month))
    return ranges


def preview(
    df: DataFrame, num_rows: int = 10, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows, ordered by ``order_by`` and then all other columns for determinism.

    Spark keeps only the top N rows per task and never sorts the full table.
    """
    sort_cols = [*order_by, *(name for name in df.columns if name not in order_by)]
    return df.orderBy(*(F.asc_nulls_last(quoted(name)) for name in sort_cols)).limit(
        num_rows
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply ``df.where(condition)`` without predicate pushdown, for columns that are expensive to compute.

    Catalyst pushes a plain filter below the projection and re-evaluates the whole expression, such as
    parsing a line, for every reference to its result. A generator is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
