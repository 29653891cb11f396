"""Descriptions of trip payment codes, for both the DataFrame API and SQL."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.names import quoted

# Payment codes reported by taxi meters, and the fallback label for any other code.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
OTHER_PAYMENT_TYPE = "EMPTY"


def _build_description_sql(column_name: str) -> str:
    when_clauses = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_TYPES.items()
    )
    return f"CASE try_cast({quoted(column_name)} AS bigint) {when_clauses} ELSE '{OTHER_PAYMENT_TYPE}' END"


def payment_description(column_name: str) -> Column:
    """Map the payment codes in a column to their labels. Null and unrecognized codes map to ``EMPTY``."""
    return F.expr(_build_description_sql(column_name))


def register_payment_description(spark: SparkSession) -> None:
    """Register ``payment_description(code)`` as a temporary SQL function, which Spark inlines into each query."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION payment_description(code string) RETURNS string "
        f"RETURN {_build_description_sql('code')}"
    )
