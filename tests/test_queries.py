"""Test every named query on full tables against reference SQL, or Python where SQL cannot express it."""

import bisect
import json
import statistics
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    collect_rows,
    run_duckdb,
)
from tripmart.jobs import expected_sql as jobs_sql
from tripmart.jobs import queries as jobs
from tripmart.plans import expected_sql as plans_sql
from tripmart.plans import queries as plans
from tripmart.streaming import queries as streams

KNOWN_ZONE_TRIPS_SQL = plans_sql.join_known_zones_sql(plans_sql.RAW_TRIPS)


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


@pytest.fixture
def ask(tables):
    return lambda sql: run_duckdb(tables, sql)[1]


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run the selected queries concurrently, since job scheduling dominates runtime on tables this small."""
    selected = [
        test.callspec.params["query"]
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(query, spark, tables) for query in selected}


def test_flattened_rides_and_passengers_have_unique_row_ids(spark, tables):
    rides_df = jobs.ride_document_ingest(spark, tables)
    passengers_df = jobs.ride_passenger_table(spark, tables)
    assert_matches_sql(rides_df.drop("load_id", "row_id"), tables, jobs_sql.FLAT_RIDES)
    assert_matches_sql(
        passengers_df.drop("parent_id", "row_id"), tables, jobs_sql.PASSENGERS
    )
    for df in (rides_df, passengers_df):
        assert df.select("row_id").dropna().distinct().count() == df.count()
    id_pairs = set(collect_rows(passengers_df, "delivery_id", "parent_id"))
    assert len(id_pairs) == len(dict(id_pairs)) == len(set(dict(id_pairs).values()))


def test_normalized_json_has_one_row_per_array_element(spark, tables, ask):
    def load_documents(table):
        return [
            json.loads(body)
            for (body,) in ask(f"SELECT body FROM {table} WHERE json_valid(body)")
        ]

    products = [
        product
        for download in load_documents("product_feeds")
        for product in download.get("products", [])
    ]
    rides = [
        ride
        for page in load_documents("ride_api_pages")
        if isinstance(page, list)
        for ride in page
    ]
    profile = {
        (table, column): stats
        for table, column, _, *stats in collect_rows(
            jobs.json_auto_normalize(spark, tables)
        )
    }
    tag_count = sum(len(product["tags"]) for product in products)
    assert profile["downloads__products__tags", "value"] == [
        "string",
        tag_count,
        tag_count,
    ]
    assert profile["downloads__products", "id"] == [
        "bigint",
        len(products),
        len(products),
    ]
    assert profile["pages__items", "cab_model_year"] == [
        "bigint",
        sum("Cab_ModelYear" in r for r in rides),
        len(rides),
    ]
    assert profile["pages__items", "trip_pickup_date_time"][0] == "timestamp"


def test_stream_dedup_keeps_one_input_row_per_key(spark, tables, ask):
    key_sql = plans_sql.trip_key_sql("lpep_pickup_datetime")
    columns = f"{key_sql}, vendorid, lpep_pickup_datetime, pulocationid, dolocationid, total_amount"
    input_rows = set(
        ask(f"SELECT {columns} FROM green_tripdata WHERE vendorid IS NOT NULL")
    )
    deduped_rows = collect_rows(streams.stream_trip_dedup(spark, tables))
    assert set(deduped_rows) <= input_rows
    assert sorted(row[0] for row in deduped_rows) == sorted(
        {row[0] for row in input_rows}
    )


def test_approx_distinct_counts_are_within_five_percent(spark, tables, ask):
    exact_counts = ask(
        """SELECT coalesce(filename, 'ALL'), count(*), count(DISTINCT pulocationid),
                  count(DISTINCT pulocationid || '>' || dolocationid),
                  count(DISTINCT vendorid || '@' || tpep_pickup_datetime)
           FROM yellow_tripdata GROUP BY ROLLUP (filename)"""
    )
    for approx_row, exact_row in zip(
        sorted(collect_rows(plans.approx_distinct_counts(spark, tables))),
        sorted(exact_counts),
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_percentiles_are_observed_fares_within_rank_tolerance(
    spark, tables, ask
):
    groups = ask(
        f"""SELECT lower(service_type), pulocationid, list(fare_amount ORDER BY fare_amount)
            FROM ({plans_sql.RAW_TRIPS}) WHERE fare_amount IS NOT NULL GROUP BY ALL"""
    )
    estimates = {
        (service, zone): stats
        for service, zone, *stats in collect_rows(
            plans.approx_fare_percentiles(spark, tables)
        )
    }
    assert len(estimates) == len(groups)
    for service, zone, fares in groups:
        n, *percentiles = estimates[service, zone]
        assert n == len(fares)
        for quantile, fare in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = range(
                bisect.bisect_left(fares, fare) + 1,
                bisect.bisect_right(fares, fare) + 1,
            )
            assert any(abs(rank - quantile * n) <= 1 + 0.005 * n for rank in ranks)


def test_zone_flow_rank_matches_brute_force_page_rank(spark, tables, ask):
    zones = [
        zone
        for (zone,) in ask(
            "SELECT locationid::BIGINT FROM zone_lookup WHERE borough <> 'Unknown'"
        )
    ]
    flows = ask(
        f"SELECT pickup_locationid, dropoff_locationid, count(*) FROM ({KNOWN_ZONE_TRIPS_SQL}) GROUP BY ALL"
    )
    scores = dict(
        collect_rows(plans.zone_flow_rank(spark, tables), "locationid", "score")
    )
    assert scores == pytest.approx(brute_force.page_rank(zones, flows), rel=1e-7)


def test_zone_travel_times_match_brute_force_shortest_paths(spark, tables, ask):
    durations = ask(
        f"""SELECT pickup_locationid, dropoff_locationid, list(epoch(dropoff - pickup)) FROM ({KNOWN_ZONE_TRIPS_SQL})
            WHERE dropoff > pickup AND pickup_locationid <> dropoff_locationid GROUP BY ALL"""
    )
    edges = [
        (source, target, statistics.median_low(seconds))
        for source, target, seconds in durations
    ]
    assert_same_rows(
        plans.zone_travel_times(spark, tables), brute_force.shortest_paths(edges)
    )


def test_pickup_hotspot_clusters_converge(spark, tables, ask):
    pickups_sql = "SELECT ride.coordinates.start.lon AS x, ride.coordinates.start.lat AS y FROM ride_documents"
    hotspots = sorted(collect_rows(plans.pickup_hotspots(spark, tables)))
    assert [hotspot[0] for hotspot in hotspots] == list(range(1, 13))
    brute_force.assert_clusters_converged(
        ask(f"{pickups_sql} WHERE x <> 0 AND y <> 0"),
        [hotspot[1:] for hotspot in hotspots],
    )


def test_tip_regression_matches_least_squares(spark, tables, ask):
    for service, training_row_count, *estimates in collect_rows(
        plans.tip_regression(spark, tables)
    ):
        training_rows = ask(
            f"""SELECT fare_amount, trip_distance, tolls_amount, tip_amount FROM {service}_tripdata
                WHERE payment_type = 1 AND fare_amount > 0 AND fare_amount <= 500 AND trip_distance > 0
                  AND trip_distance <= 100 AND tip_amount >= 0 AND tolls_amount >= 0"""
        )
        assert training_row_count == len(training_rows)
        assert estimates == pytest.approx(
            brute_force.fit_least_squares(training_rows), rel=1e-8
        )


def test_duration_model_beats_median_baseline_on_holdout_trips(spark, tables, ask):
    eligible_sql = """
        FROM (SELECT *, epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 60 AS minutes FROM yellow_tripdata)
        WHERE minutes BETWEEN 1 AND 180 AND trip_distance > 0 AND trip_distance <= 100 AND tpep_pickup_datetime"""
    [(median,)] = ask(f"SELECT median(minutes) {eligible_sql} < '2019-07-01'")
    holdout_trips = ask(
        f"SELECT tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, minutes {eligible_sql} >= '2019-07-01'"
    )
    backtest = collect_rows(plans.trip_duration_model(spark, tables))
    assert_same_rows([trip[:-1] for trip in backtest], holdout_trips)
    assert sum(abs(trip[-2] - trip[-1]) for trip in backtest) <= 0.6 * sum(
        abs(trip[-2] - median) for trip in backtest
    )
