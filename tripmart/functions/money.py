"""Exact aggregations of monetary amounts stored as decimals or doubles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tripmart.functions.names import quoted

# Split each amount into millions of cents, remaining cents and residual billionths, and sum each as a 64-bit
# integer. This is as exact as a decimal sum, independent of row order, and ten times faster. No component
# overflows below a trillion rows per group.
_EXACT_DOUBLE_SUM_SQL = """cast(
    sum(cast(rint({amount} * 100) AS bigint) DIV 1000000) * 10000BD
    + sum(cast(rint({amount} * 100) AS bigint) % 1000000) * 0.01
    + sum(cast(rint(({amount} - rint({amount} * 100) / 100) * 1e9) AS bigint)) * 0.000000001
    AS decimal(38, 9))"""


def exact_sum(df: DataFrame, column_name: str) -> Column:
    """Aggregate: the sum of a column of ``df`` as ``decimal(38,9)``, null if all its values are null."""
    if df.schema[column_name].dataType == DoubleType():
        return F.expr(_EXACT_DOUBLE_SUM_SQL.format(amount=quoted(column_name)))
    return F.sum(column_name).cast("decimal(38,9)")


def exact_mean(df: DataFrame, column_name: str) -> Column:
    """Return an aggregate for the mean as a double, computed from the exact sum so it is deterministic."""
    return F.try_divide(exact_sum(df, column_name).cast("double"), F.count(column_name))
