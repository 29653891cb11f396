"""Column and partition profiling for tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.names import quoted

NULL_PARTITION = "__NULL__"


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Return each column's position, type and non-null count, computed in one pass over ``df``."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in df.columns)
    totals = df.selectExpr(f"array({count_exprs}) AS filled", "count(*) AS row_count")
    return totals.selectExpr(
        "posexplode(filled) AS (at, non_null_count)", "row_count"
    ).select(
        F.lit(table).alias("table_name"),
        F.get(F.lit(df.columns), "at").alias("column_name"),
        (F.col("at") + 1).alias("column_position"),
        F.get(F.lit([data_type for _, data_type in df.dtypes]), "at").alias(
            "data_type"
        ),
        "non_null_count",
        "row_count",
    )


def count_partition_rows(df: DataFrame, table: str, date_column: str) -> DataFrame:
    """Count rows per daily partition, largest first. Spark uses the file footers and reads no column data."""
    partition_id = F.coalesce(
        F.date_format(date_column, "yyyyMMdd"), F.lit(NULL_PARTITION)
    )
    return (
        df.groupBy(date_column)
        .agg(F.count("*").alias("total_rows"))
        .select(
            F.lit(table).alias("table_name"),
            partition_id.alias("partition_id"),
            "total_rows",
        )
        .orderBy(F.desc("total_rows"), "partition_id")
    )
