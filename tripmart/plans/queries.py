"""Report queries over raw tables. Each takes a SparkSession and a data directory, and persists no tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.keys import key_to_bytes, surrogate_key
from tripmart.functions.parsing import parse_integer
from tripmart.operators.filters import filter_date_range, preview
from tripmart.operators.joins import union_by_name
from tripmart.operators.profile import profile_columns
from tripmart.operators.quality import (
    AcceptedValues,
    NonNegative,
    NotNull,
    Relationships,
    Unique,
)
from tripmart.plans import (
    audits,
    checks,
    core,
    estimates,
    mobility,
    predictions,
    revenue,
)
from tripmart.plans.adhoc import run_sql
from tripmart.plans.staging import stage_trips, staging_view_name
from tripmart.schemas import YELLOW
from tripmart.sources.parquet import read_raw_trips, read_table


def _load_staged_trips(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        staging_view_name(s): stage_trips(trips, s)
        for s, trips in read_raw_trips(spark, data_dir).items()
    }


def _load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_lookup")


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.facts_from_raw(
        read_raw_trips(spark, data_dir), _load_zones(spark, data_dir)
    )


def _load_all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.union_raw_trips(read_raw_trips(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, revenue, distance and duration by borough pair and service."""
    return revenue.aggregate_borough_flows(_load_facts(spark, data_dir))


def top_revenue_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pickup zones by revenue for each month and service."""
    return revenue.get_top_zones_by_revenue(
        core.monthly_zone_revenue(_load_facts(spark, data_dir))
    )


def zone_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-on-month growth and year-to-date revenue for each pickup zone and service."""
    return revenue.compute_zone_growth(
        core.monthly_zone_revenue(_load_facts(spark, data_dir))
    )


def sql_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trips by service, month and payment type using Spark SQL."""
    tables = {
        service.table: trips
        for service, trips in read_raw_trips(spark, data_dir).items()
    }
    return run_sql(spark, revenue.PAYMENT_MIX_SQL, tables)


def warehouse_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all warehouse data quality checks without building the warehouse."""
    models = {
        **_load_staged_trips(spark, data_dir),
        "monthly_zone_revenue": core.monthly_zone_revenue(_load_facts(spark, data_dir)),
    }
    return checks.build_check_report(
        models, checks.build_model_checks(_load_zones(spark, data_dir))
    ).drop("rows_checked")


def check_unique_trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip keys duplicated within a raw table or across services in the fact table."""
    raw_trips = read_raw_trips(spark, data_dir)
    models = {
        s.table: trips.filter("vendorid IS NOT NULL").withColumn(
            "tripid", surrogate_key("vendorid", s.pickup)
        )
        for s, trips in raw_trips.items()
    }
    models["fact_trips"] = core.facts_from_raw(
        raw_trips, _load_zones(spark, data_dir), columns=["tripid"]
    )
    keys_by_model = {
        model: df.select(key_to_bytes("tripid").alias("tripid"))
        for model, df in models.items()
    }
    # A fact table key occurs at most once per service, so partial aggregation before the shuffle would waste memory.
    keys_by_model["fact_trips"] = keys_by_model["fact_trips"].repartition("tripid")
    return checks.offenders(keys_by_model, Unique("tripid")).withColumn(
        "tripid", F.lower(F.hex("tripid"))
    )


def check_not_null_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with a null fare."""
    violations = checks.offenders(
        _load_staged_trips(spark, data_dir), NotNull("fare_amount")
    )
    return violations.select("model", "tripid", "pickup_datetime", "total_amount")


def check_non_negative_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with a negative fare."""
    violations = checks.offenders(
        _load_staged_trips(spark, data_dir), NonNegative("fare_amount")
    )
    return violations.select(
        "model",
        "tripid",
        "pickup_datetime",
        "fare_amount",
        "total_amount",
        "payment_type",
    )


def check_accepted_payment_types(
    spark: SparkSession,
    data_dir: str,
    accepted_types: Sequence[int] = checks.ACCEPTED_PAYMENT_TYPES,
) -> DataFrame:
    """Count staged trips for each payment type that is not in ``accepted_types``."""
    return checks.offenders(
        _load_staged_trips(spark, data_dir),
        AcceptedValues("payment_type", accepted_types),
    )


def check_zone_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged pickup and drop-off location IDs that are missing from the zone lookup."""
    locations_by_model = {
        model: trips.unpivot(
            "tripid",
            ["pickup_locationid", "dropoff_locationid"],
            "column_name",
            "locationid",
        )
        for model, trips in _load_staged_trips(spark, data_dir).items()
    }
    violations = checks.offenders(
        locations_by_model,
        Relationships("locationid", _load_zones(spark, data_dir), "locationid"),
    )
    return violations.select("model", "column_name", "tripid", "locationid")


def trip_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip counts and revenue between the raw tables and the fact table."""
    return audits.reconcile_trips(
        read_raw_trips(spark, data_dir), _load_zones(spark, data_dir)
    )


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each monthly file that were picked up in a different month."""
    return audits.count_late_trips(_load_all_trips(spark, data_dir))


def row_identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct trips per service by each of the two ingestion row IDs and by the staging key."""
    return union_by_name(
        audits.count_trip_identities(trips, service)
        for service, trips in read_raw_trips(spark, data_dir).items()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of every column in the raw trip tables."""
    return union_by_name(
        profile_columns(trips, service.table)
        for service, trips in read_raw_trips(spark, data_dir).items()
    )


def trip_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest yellow trips in a deterministic order."""
    return preview(read_table(spark, data_dir, YELLOW.table), 10, [YELLOW.pickup])


def trip_location_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the pickup and drop-off location of every yellow trip, reading only those columns."""
    trips = read_table(spark, data_dir, YELLOW.table)
    return trips.selectExpr(
        "pulocationid AS pickup_location", "dolocationid AS dropoff_location"
    )


def vendor_trip_count(
    spark: SparkSession,
    data_dir: str,
    vendor_id: int = 1,
    first: date = date(2019, 6, 1),
    last: date = date(2020, 12, 31),
) -> DataFrame:
    """Count a vendor's yellow trips within a pickup date range."""
    trips = filter_date_range(
        read_table(spark, data_dir, YELLOW.table), YELLOW.pickup, first, last
    )
    return trips.filter(parse_integer("vendorid") == vendor_id).agg(
        F.count("*").alias("trips")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pickup zones, routes and trip keys for yellow trips, per file and overall."""
    return estimates.estimate_distinct_counts(
        core.union_raw_trips({YELLOW: read_table(spark, data_dir, YELLOW.table)})
    )


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th fare percentiles per service and pickup zone."""
    return estimates.fare_percentiles(_load_all_trips(spark, data_dir))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.1% of the trips with both location IDs."""
    return estimates.busiest_routes(_load_all_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones using PageRank weighted by trip count."""
    return mobility.zone_flow_rank(
        _load_all_trips(spark, data_dir), _load_zones(spark, data_dir)
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between zones from median trip durations."""
    return mobility.zone_travel_times(
        _load_all_trips(spark, data_dir), _load_zones(spark, data_dir)
    )


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the pickup coordinates in ``ride_documents`` into twelve hotspots."""
    return mobility.pickup_hotspots(
        read_table(spark, data_dir, "ride_documents").select("ride.*")
    )


def tip_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of card tips on fare, distance and tolls for each service."""
    return predictions.fit_tip_models(read_raw_trips(spark, data_dir))


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2019, 7, 1)
) -> DataFrame:
    """Return predicted and actual minutes for yellow trips on or after ``cutoff``, training on earlier trips."""
    return predictions.duration_backtest(
        read_table(spark, data_dir, YELLOW.table), YELLOW, cutoff
    )
