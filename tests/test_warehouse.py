import hashlib
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_csv_line,
    make_df,
    get_query_plan,
    make_raw_trips_df,
    count_parquet_rows,
    collect_rows,
    write_monthly_file,
)
from tripmart.jobs.warehouse import (
    FACT,
    LOOKUP,
    MART,
    ZONES,
    DataTestError,
    Warehouse,
    build_from_files,
)
from tripmart.plans.audits import count_trip_identities, reconcile_trips
from tripmart.plans.core import dim_zones, facts_from_raw, monthly_zone_revenue
from tripmart.plans.queries import check_unique_trip_id
from tripmart.plans.revenue import get_top_zones_by_revenue, compute_zone_growth
from tripmart.plans.staging import stage_trips, with_decimal_amounts
from tripmart.schemas import GREEN, YELLOW
from tripmart.sinks.layout import TimePartitioning


@pytest.fixture
def zones(spark):
    rows = [
        (1, "North", "Docks", "Boro Area"),
        (2, "North", "Park", "BoroBoro boro"),
        (3, "unknown", "Docks", None),
        (4, "Unknown", "N/A", "NA"),
        (5, None, "Fields", "Core"),
    ]
    schema = (
        "locationid decimal(38, 9), borough string, zone string, service_zone string"
    )
    return make_df(
        spark, schema, [(Decimal(location_id), *names) for location_id, *names in rows]
    )


@pytest.fixture
def raw(spark):
    return lambda green=(), yellow=(): {
        GREEN: make_raw_trips_df(spark, GREEN, *green),
        YELLOW: make_raw_trips_df(spark, YELLOW, *yellow),
    }


def make_mart_df(spark, *rows):
    """Build a revenue mart DataFrame for the Green service from (zone, month, total) tuples."""
    schema = "revenue_zone string, revenue_month timestamp_ntz, revenue_monthly_total_amount decimal(38, 9)"
    mart_rows = [
        (
            zone,
            datetime.fromisoformat(f"{month}-01"),
            None if total is None else Decimal(total),
        )
        for zone, month, total in rows
    ]
    return make_df(spark, schema, mart_rows).withColumn("service_type", F.lit("Green"))


def test_trip_id_hashes_raw_vendor_string(spark):
    trips = [
        {"vendorid": vendor, "pickup": None} for vendor in ("2", "2", "02", "x", None)
    ]
    staged_df = stage_trips(make_raw_trips_df(spark, GREEN, *trips), GREEN).select(
        "tripid", "vendorid"
    )
    vendor_ids = {"2": 2, "02": 2, "x": None}
    assert_same_rows(
        staged_df,
        [
            (hashlib.md5(f"{raw_id}-_null_".encode()).hexdigest(), parsed_id)
            for raw_id, parsed_id in vendor_ids.items()
        ],
    )


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        ({"pulocationid": "9"}, {"pulocationid": "10"}),
        ({"pulocationid": "200"}, {"pulocationid": "1.0"}),
        ({"fare_amount": -5.0, "passenger_count": 4}, {"fare_amount": None}),
        ({"payment_type": None}, {"payment_type": 1}),
    ],
)
def test_deduplication_keeps_first_row_ordered_by_cast_values(spark, winner, loser):
    staged_df = stage_trips(
        make_raw_trips_df(spark, YELLOW, loser, winner, loser), YELLOW
    )
    assert_same_rows(
        staged_df, stage_trips(make_raw_trips_df(spark, YELLOW, winner), YELLOW)
    )


def test_both_services_share_staging_schema(spark):
    green_df, yellow_df = (
        stage_trips(make_raw_trips_df(spark, service, {"payment_type": None}), service)
        for service in (GREEN, YELLOW)
    )
    assert green_df.dtypes == yellow_df.dtypes
    assert collect_rows(
        yellow_df, "trip_type", "ehail_fee", "payment_type", "payment_type_description"
    ) == [(1, 0, 0, "EMPTY")]


def test_staging_casts_alternate_raw_types_and_rejects_invalid_amounts(spark):
    retyped_df = make_raw_trips_df(spark, YELLOW, {}).withColumns(
        {"VendorID": F.lit(2), "passenger_count": F.lit(2.5)}
    )
    staged_df = stage_trips(retyped_df.withColumn("fare_amount", F.lit("7.25")), YELLOW)
    assert collect_rows(staged_df, "vendorid", "passenger_count", "fare_amount") == [
        (2, 3, Decimal("7.25"))
    ]
    with pytest.raises(NumberFormatException):
        stage_trips(
            retyped_df.withColumn("fare_amount", F.lit("free")), YELLOW
        ).collect()


def test_dim_zones_replaces_boro_with_green(zones):
    assert collect_rows(dim_zones(zones), "service_zone")[:4] == [
        ("Green Area",),
        ("GreenGreen boro",),
        (None,),
        ("NA",),
    ]


def test_facts_require_known_pickup_and_dropoff_zones(raw, zones):
    dropoff_cases = [
        {"vendorid": f"to {zone}", "dolocationid": zone}
        for zone in ("003", "4", "5", "6", None)
    ]
    duplicates_with_unknown_zone = [{"pulocationid": "0"}, {"pulocationid": "1"}]
    facts_df = facts_from_raw(
        raw(
            green=dropoff_cases + duplicates_with_unknown_zone, yellow=dropoff_cases[:1]
        ),
        zones,
    )
    assert_same_rows(
        facts_df.select("service_type", "dropoff_borough"),
        [("Green", "unknown"), ("Yellow", "unknown")],
    )


@pytest.mark.parametrize(
    "columns",
    [
        ["tripid"],
        ["dropoff_zone", "service_type"],
        ["passenger_count"],
        ["payment_type_description"],
    ],
)
def test_fact_column_pruning_does_not_affect_deduplication(raw, zones, columns):
    duplicate_pairs = [
        ({"pulocationid": "1"}, {"pulocationid": "0"}),
        ({"dolocationid": None}, {"dolocationid": "3"}),
        ({"fare_amount": None}, {"passenger_count": 4}),
        ({"payment_type": 2}, {"payment_type": None}),
    ]
    trips = [
        {"vendorid": str(n), **row}
        for n, (dropped, retained) in enumerate(duplicate_pairs)
        for row in (dropped, retained, dropped)
    ]
    projected_df = facts_from_raw(raw(trips, trips), zones, columns=columns)
    assert projected_df.columns == columns
    assert_same_rows(
        projected_df, facts_from_raw(raw(trips, trips), zones).select(*columns)
    )


def test_uniqueness_check_finds_duplicate_keys_in_raw_and_fact_tables(
    spark, raw, zones, tmp_path
):
    def run_uniqueness_check(directory, raw_trips):
        for service, df in raw_trips.items():
            df.write.parquet(f"{directory}/{service.table}.parquet")
        zones.write.parquet(f"{directory}/{LOOKUP}.parquet")
        return check_unique_trip_id(spark, str(directory))

    null_pickup = {"vendorid": "", "pickup": None}
    null_vendor = {"vendorid": None}
    duplicates_with_unknown_zone = [
        {"vendorid": "2"},
        {"vendorid": "2", "dolocationid": "0"},
    ]
    green = [
        {},
        {},
        {"pulocationid": None},
        null_pickup,
        null_vendor,
        null_vendor,
        *duplicates_with_unknown_zone,
    ]
    yellow = [
        {},
        null_pickup,
        null_pickup,
        null_vendor,
        {"vendorid": "2"},
        {"vendorid": "02"},
    ]
    expected = [
        (GREEN.table, "1-2019-01-05 10:00:00", 3),
        (GREEN.table, "2-2019-01-05 10:00:00", 2),
        (YELLOW.table, "-_null_", 2),
        (FACT, "1-2019-01-05 10:00:00", 2),
        (FACT, "-_null_", 2),
    ]
    expected_hashed = [
        (model, hashlib.md5(key.encode()).hexdigest(), count)
        for model, key, count in expected
    ]
    assert_same_rows(
        run_uniqueness_check(tmp_path / "filled", raw(green, yellow)), expected_hashed
    )
    assert run_uniqueness_check(tmp_path / "empty", raw()).isEmpty()


def test_mart_aggregates_zones_with_same_name(raw, zones):
    green = [
        {"fare_amount": 0.1},
        {
            "vendorid": "2",
            "pulocationid": "3",
            "fare_amount": 0.2,
            "passenger_count": 2,
        },
    ]
    facts_df = facts_from_raw(raw(green, yellow=[{"pickup": None}]), zones)
    mart_df = monthly_zone_revenue(facts_df)
    measures_df = mart_df.select(
        "revenue_month",
        "revenue_monthly_fare",
        "revenue_monthly_ehail_fee",
        "avg_monthly_passenger_count",
    )
    assert_same_rows(
        measures_df,
        [(datetime(2019, 1, 1), Decimal("0.3"), None, 1.5), (None, 10, 0, 1.0)],
    )
    assert_same_rows(mart_df, monthly_zone_revenue(with_decimal_amounts(facts_df)))


def test_build_continues_on_warnings_and_preserves_existing_tables_on_errors(
    spark, dataset, raw, zones
):
    unknown_dropoff = {"vendorid": "2", "dolocationid": "99"}
    warning_result = Warehouse(
        dataset, raw([{}], [{"payment_type": 7}, unknown_dropoff]), zones
    ).build()
    assert not warning_result.failed
    assert [model[2:] for model in warning_result.models] == [
        ("built", row_count, warning_count, 0)
        for row_count, warning_count in ((1, 0), (2, 2), (5, 0), (2, 0), (2, 0))
    ]
    assert len(warning_result.checks) == 11
    assert spark.table("stg_yellow_trips").count() == 2
    assert dataset.tables() == [ZONES, FACT, MART, LOOKUP]

    error_result = Warehouse(dataset, raw([unknown_dropoff]), zones).build()
    assert error_result.failed
    assert [model.status for model in error_result.models] == ["built"] * 3 + [
        "skipped"
    ] * 2
    assert dataset.read(FACT).count() == dataset.read(MART).count() == 2


def test_accepted_payment_types_are_configurable(dataset, raw, zones):
    result = Warehouse(
        dataset, raw([{"payment_type": 7}]), zones, payment_types=[7]
    ).build(["stg_green_trips"])
    assert {check.status for check in result.checks} == {"pass"}


def test_build_in_test_mode_keeps_100_smallest_keys(dataset, raw, zones):
    warehouse = Warehouse(
        dataset, raw([{"vendorid": str(n)} for n in range(150)]), zones
    )
    assert [
        model.row_count for model in warehouse.build([FACT], test_run=True).models
    ] == [100]
    sorted_keys = sorted(collect_rows(facts_from_raw(warehouse.raw, zones), "tripid"))
    assert_same_rows(dataset.read(FACT).select("tripid"), sorted_keys[:100])
    with pytest.raises(ValueError, match="unknown models: other"):
        warehouse.build(["other"])


@pytest.mark.parametrize("stored", [[MART], [FACT, MART]])
def test_refresh_matches_full_rebuild_and_recomputes_only_affected_months(
    dataset, raw, zones, stored
):
    old_trips = [{"pickup": f"2019-0{month}-05 10:00:00"} for month in (1, 2, 3)] + [
        {"pickup": None}
    ]
    corrected_trip = {**old_trips[0], "fare_amount": 1.0, "total_amount": 3.0}
    unknown_zone_duplicate = {**old_trips[1], "pulocationid": "0"}
    new_trips = [
        corrected_trip,
        unknown_zone_duplicate,
        {"pickup": None, "vendorid": "2"},
        {"pickup": "2019-06-01 00:00:00"},
    ]
    Warehouse(dataset, raw(old_trips, old_trips), zones).build(stored)

    warehouse = Warehouse(dataset, raw(old_trips + new_trips, old_trips), zones)
    folders_before = {m: set(dataset.folders(m)) for m in stored}
    changes_df = warehouse.refresh(raw(new_trips)).select(
        F.month("revenue_month"), "change_type", "total_after"
    )
    assert_same_rows(
        changes_df,
        [
            (1, "restated", 3),
            (2, "removed", None),
            (6, "added", 12),
            (None, "restated", 24),
        ],
    )
    facts_df = facts_from_raw(warehouse.raw, zones)
    rebuilt_models = {
        FACT: with_decimal_amounts(facts_df),
        MART: monthly_zone_revenue(facts_df),
    }
    for model in stored:
        assert_same_rows(warehouse.read(model), rebuilt_models[model])
        assert count_parquet_rows(dataset, model) == warehouse.read(model).count()
        assert len(folders_before[model] & set(dataset.folders(model))) == 5
        assert not re.search("Join|Exchange", get_query_plan(warehouse.read(model)))
    assert warehouse.refresh(raw(new_trips)).isEmpty()


def test_refresh_reads_only_affected_months_and_aborts_on_data_test_failure(
    dataset, raw, zones, tmp_path
):
    Warehouse(dataset, raw([{}]), zones).build([MART])
    new_trip = {"pickup": "2019-02-01 10:00:00", "dolocationid": "99"}
    raw_trips = raw([{}, new_trip])
    folders_before = dataset.folders(MART)
    raw_trips[GREEN] = dataset.replace(
        GREEN.table, raw_trips[GREEN], TimePartitioning("pickup_day", GREEN.pickup)
    )
    (january_file,) = tmp_path.glob(
        "dataset/green_tripdata/*/pickup_day=2019-01-05/*.parquet"
    )
    january_file.write_text("made up for the test: unreadable")
    with pytest.raises(DataTestError, match="stg_green_trips.dropoff_locationid"):
        Warehouse(dataset, raw_trips, zones).refresh(raw([new_trip]))
    assert dataset.folders(MART) == folders_before


def test_build_reads_each_raw_table_once(spark, dataset, raw, zones):
    rows_read = spark.sparkContext.accumulator(0)
    raw_trips = raw([{}])

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_trips[GREEN] = raw_trips[GREEN].mapInArrow(
        count_rows_read, raw_trips[GREEN].schema
    )
    assert not Warehouse(dataset, raw_trips, zones).build().failed
    assert rows_read.value == 1


def test_build_from_files_writes_mart_despite_data_test_failure(
    dataset, zones, tmp_path
):
    write_monthly_file(
        tmp_path,
        GREEN,
        "2019-01",
        [
            make_csv_line(GREEN, trip_type=" 2"),
            make_csv_line(GREEN, vendorid=2, dolocationid=99),
        ],
    )
    write_monthly_file(tmp_path, YELLOW, "2019-01", ["short"])
    for expected_inserted in (2, 0):
        loads, result = build_from_files(str(tmp_path), zones, dataset)
        assert [load.rows_inserted for load in loads] == [expected_inserted, 0]
        assert result.failed
        assert collect_rows(dataset.read(FACT), "trip_type") == [(2,)]
        assert collect_rows(
            dataset.read(MART), "revenue_zone", "revenue_monthly_total_amount"
        ) == [("Docks", 12)]


def test_reconciliation_assigns_one_outcome_per_raw_row(raw, zones):
    green = [
        {},
        {"total_amount": None},
        {"vendorid": None},
        {"vendorid": "2", "pulocationid": "x", "total_amount": None},
    ]
    outcomes_df = reconcile_trips(raw(green, yellow=[{}]), zones)
    green_outcomes = [
        ("kept", 1, 12),
        ("duplicate", 1, None),
        ("no_vendor", 1, 12),
        ("unknown_zone", 1, None),
    ]
    assert_same_rows(
        outcomes_df,
        [
            ("Yellow", "kept", 1, 12),
            *(("Green", *outcome) for outcome in green_outcomes),
        ],
    )


def test_identity_audit_detects_id_collisions(spark):
    trips = [
        {"pulocationid": "1", "dolocationid": "23"},
        {"pulocationid": "12", "dolocationid": "3"},
        {},
        {"fare_amount": 1.0},
    ]
    assert collect_rows(
        count_trip_identities(make_raw_trips_df(spark, GREEN, *trips), GREEN)
    ) == [("green", 4, 3, 2, 4, 3, 1)]


@pytest.mark.parametrize(
    ("trips", "counts"),
    [
        ([], (0, 0, 0, 0, 0, 0)),
        ([{}, {}, {}], (3, 1, 1, 1, 1, 1)),
        (
            [{"vendorid": None}, {"vendorid": None}, {"vendorid": ""}],
            (3, 2, 1, 2, 1, 1),
        ),
        (
            [
                {"pickup": None},
                {"pickup": None},
                {"pickup": "2019-01-05 10:10:00", "dropoff": None},
            ],
            (3, 2, 1, 2, 1, 2),
        ),
        (
            [dict.fromkeys([*GREEN.fare_fields, "pickup", "dropoff"])] * 2,
            (2, 1, 1, 1, 1, 0),
        ),
        (
            [
                {"dolocationid": "2", "fare_amount": 15.0},
                {"dolocationid": "21", "fare_amount": 5.0},
            ],
            (2, 2, 2, 2, 1, 1),
        ),
        (
            [{"fare_amount": fare} for fare in (0.0, -0.0, 0.001, None, float("nan"))],
            (5, 1, 1, 4, 2, 1),
        ),
    ],
)
def test_identity_counts_are_exact_with_nulls_and_duplicates(spark, trips, counts):
    assert collect_rows(
        count_trip_identities(make_raw_trips_df(spark, GREEN, *trips), GREEN)
    ) == [("green", *counts)]


def test_top_zone_revenue_share_is_relative_to_all_zones(spark):
    january_rows = [
        (None, "2019-01", 4),
        ("b", "2019-01", 4),
        ("a", "2019-01", 2),
        ("c", "2019-01", None),
    ]
    top_zones_df = get_top_zones_by_revenue(
        make_mart_df(spark, *january_rows, ("a", "2019-02", 0)), zones=2
    )
    assert_same_rows(
        top_zones_df.select("zone_rank", "revenue_zone", "revenue_share"),
        [(1, "b", 0.4), (2, None, 0.4), (1, "a", None)],
    )


def test_growth_is_relative_to_previous_calendar_month(spark):
    monthly_totals = {
        "2018-12": 10,
        "2019-01": 15,
        "2019-03": -5,
        "2019-04": 1,
        "2019-05": None,
    }
    growth_df = compute_zone_growth(
        make_mart_df(spark, *((None, *item) for item in monthly_totals.items()))
    ).orderBy("revenue_month")
    expected = [
        (None, None, 10),
        (10, 0.5, 15),
        (None, None, 10),
        (-5, None, 11),
        (1, None, 11),
    ]
    assert (
        collect_rows(growth_df, "previous_total", "growth", "year_to_date") == expected
    )
