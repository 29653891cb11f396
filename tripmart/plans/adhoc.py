"""Ad hoc SQL queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.names import quoted
from tripmart.functions.payments import register_payment_description


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run Spark SQL that refers to ``tables`` by name and may call ``payment_description(code)``."""
    register_payment_description(spark)
    for name, df in tables.items():
        df.createOrReplaceTempView(quoted(name))
    return spark.sql(query)
