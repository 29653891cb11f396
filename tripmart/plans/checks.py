"""Data quality checks for the warehouse models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.payments import PAYMENT_TYPES
from tripmart.operators.joins import union_by_name
from tripmart.operators.quality import (
    AcceptedValues,
    Check,
    NotNull,
    Relationships,
    Unique,
    run_checks,
)
from tripmart.plans.staging import staging_view_name
from tripmart.schemas import GREEN, SERVICES

ACCEPTED_PAYMENT_TYPES = tuple(PAYMENT_TYPES)


def build_model_checks(
    zone_lookup: DataFrame, payment_types: Sequence[int] = ACCEPTED_PAYMENT_TYPES
) -> dict[str, list[Check]]:
    """Return the checks for each model. Only the green drop-off zone and mart total checks have error severity."""
    checks = {}
    for service in SERVICES.values():
        dropoff_severity = "error" if service == GREEN else "warn"
        checks[staging_view_name(service)] = [
            Unique("tripid", severity="warn"),
            NotNull("tripid", severity="warn"),
            Relationships(
                "pickup_locationid", zone_lookup, "locationid", severity="warn"
            ),
            Relationships(
                "dropoff_locationid",
                zone_lookup,
                "locationid",
                severity=dropoff_severity,
            ),
            AcceptedValues("payment_type", payment_types, severity="warn"),
        ]
    checks["monthly_zone_revenue"] = [
        NotNull("revenue_monthly_total_amount", severity="error")
    ]
    return checks


def build_check_report(
    models: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one result row per model and check. A failed check does not stop the others."""
    return union_by_name(
        run_checks(df, model, checks[model])
        for model, df in models.items()
        if model in checks
    )


def offenders(models: Mapping[str, DataFrame], check: Check) -> DataFrame:
    """Return the violations of ``check`` across models with the same columns, labelled by ``model``."""
    return union_by_name(
        check.offenders(df).select(F.lit(model).alias("model"), "*")
        for model, df in models.items()
    )
