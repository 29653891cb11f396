"""Staging models: cast and deduplicate raw green and yellow taxi trips into a common schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType

from tripmart.functions.keys import surrogate_key
from tripmart.functions.parsing import safe_cast
from tripmart.functions.payments import payment_description
from tripmart.operators.dedup import first_per_key
from tripmart.operators.joins import join_on_key
from tripmart.schemas import MONEY_TYPE, Service

TEST_RUN_ROW_LIMIT = 100

AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)
STAGED_COLUMNS = (
    "tripid",
    "vendorid",
    "ratecodeid",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    *AMOUNT_COLUMNS,
    "payment_type",
    "payment_type_description",
)

# Defaults for columns missing from a service's schema. Yellow cab trips are always street hails.
_MISSING_COLUMN_DEFAULTS = {"trip_type": 1, "ehail_fee": 0}

_INTEGER_SOURCE_COLUMNS = {
    "vendorid": "vendorid",
    "ratecodeid": "ratecodeid",
    "pickup_locationid": "pulocationid",
    "dropoff_locationid": "dolocationid",
    "passenger_count": "passenger_count",
    "trip_type": "trip_type",
    "payment_type": "payment_type",
}

# Deduplication keeps the first row per trip in this sort order, which covers every column that can differ.
_DEDUP_PRIORITY_COLUMNS = (
    "pickup_locationid",
    "dropoff_locationid",
    "fare_amount",
    "passenger_count",
)
_KEY_OR_DERIVED_COLUMNS = (
    "tripid",
    "vendorid",
    "pickup_datetime",
    "payment_type_description",
)
_DEDUP_ORDER = (
    *_DEDUP_PRIORITY_COLUMNS,
    *(
        c
        for c in STAGED_COLUMNS
        if c not in _DEDUP_PRIORITY_COLUMNS + _KEY_OR_DERIVED_COLUMNS
    ),
)


def staging_view_name(service: Service) -> str:
    """Return the name of the service's staging view."""
    return f"stg_{service.name}_trips"


def stage_trips(
    raw_df: DataFrame, service: Service, test_run: bool = False
) -> DataFrame:
    """Build the staging model: apply :func:`deduplicate_trips`, then cast amounts and distance to decimals."""
    return with_decimal_amounts(deduplicate_trips(raw_df, service, test_run))


def deduplicate_trips(
    raw_df: DataFrame,
    service: Service,
    test_run: bool = False,
    columns: Sequence[str] = STAGED_COLUMNS,
) -> DataFrame:
    """Return one typed row per vendor and pickup time, with a surrogate key. Numeric amounts keep their source type.

    Rows with a null vendor are dropped. The key uses the raw vendor ID, so ``2`` and ``02`` are
    different trips for vendor 2. A test run keeps only the trips with the smallest surrogate keys.

    Passing fewer ``columns`` returns the same rows as selecting them afterwards, but shuffles less data:
    Spark cannot prune columns used in the deduplication sort order.
    """
    typed_df = _typed(raw_df.filter("vendorid IS NOT NULL"), service)
    dedup_key = ["pickup_datetime", "raw_vendorid"]
    tripid = surrogate_key("raw_vendorid", "pickup_datetime")
    if test_run:
        # Select the sample keys first to avoid shuffling the non-key columns of excluded trips.
        sample_keys_df = (
            typed_df.select(*dedup_key)
            .distinct()
            .withColumn("_id", tripid)
            .orderBy("_id")
            .limit(TEST_RUN_ROW_LIMIT)
        )
        typed_df = join_on_key(
            typed_df, F.broadcast(sample_keys_df), dedup_key, "left_semi"
        )
    trips_df = first_per_key(
        typed_df,
        dedup_key,
        [F.asc_nulls_last(name) for name in _get_dedup_order_prefix(columns)],
    )
    derived_columns = {
        "tripid": tripid,
        "payment_type_description": payment_description("payment_type"),
    }
    return trips_df.withColumns(derived_columns).selectExpr(*columns)


def with_decimal_amounts(trips_df: DataFrame) -> DataFrame:
    """Cast the amount and distance columns to decimals.

    This is the most expensive step per row, so it runs after the shuffle. Plans that only sum amounts
    skip it, because ``exact_sum`` produces the same totals from doubles.
    """
    decimal_columns = {*AMOUNT_COLUMNS, "trip_distance"}
    decimal_type = MONEY_TYPE.simpleString()
    return trips_df.selectExpr(
        *(
            f"cast({c} AS {decimal_type}) AS {c}" if c in decimal_columns else c
            for c in trips_df.columns
        )
    )


def _get_dedup_order_prefix(columns: Sequence[str]) -> Sequence[str]:
    """Return the sort order prefix that covers ``columns``. Rows that tie on it are equal in all those columns."""
    source_columns = {
        "payment_type" if name == "payment_type_description" else name
        for name in columns
    }
    last_index = max(
        (index for index, name in enumerate(_DEDUP_ORDER) if name in source_columns),
        default=0,
    )
    return _DEDUP_ORDER[: last_index + 1]


def _typed(raw_df: DataFrame, service: Service) -> DataFrame:
    """Cast raw columns. Non-integer codes become null, while invalid timestamps and amounts fail the query."""
    service_columns = service.layout.names
    raw_df = raw_df.withColumns(
        {
            name: F.lit(value)
            for name, value in _MISSING_COLUMN_DEFAULTS.items()
            if name not in service_columns
        }
    )
    source_types = {field.name.lower(): field.dataType for field in raw_df.schema}
    columns: dict[str, Column] = {
        name: safe_cast(source, source_types[source], LongType())
        for name, source in _INTEGER_SOURCE_COLUMNS.items()
    }
    columns["payment_type"] = F.zeroifnull(columns["payment_type"])
    columns["raw_vendorid"] = F.col("vendorid")
    columns["pickup_datetime"] = F.col(service.pickup).cast("timestamp_ntz")
    columns["dropoff_datetime"] = F.col(service.dropoff).cast("timestamp_ntz")
    for name in (*AMOUNT_COLUMNS, "trip_distance"):
        if not isinstance(source_types[name], NumericType):
            columns[name] = F.col(name).cast(MONEY_TYPE)
    return raw_df.withColumns(columns)
