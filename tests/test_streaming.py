"""Streaming recovery tests that feed each query several micro-batches and inject failures mid-batch."""

from contextlib import contextmanager
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_deliveries_df,
    make_df,
    make_raw_trips_df,
)
from tripmart.jobs.rides import PASSENGERS, RIDES, read_rides_with_ratings
from tripmart.schemas import (
    GREEN,
    PAYMENT_CHANGE_SCHEMA,
    RIDE_DELIVERY_SCHEMA,
    SERVICES,
    YELLOW,
)
from tripmart.sinks.dataset import Dataset, Load
from tripmart.sources.parquet import stream_files
from tripmart.streaming import rides, trips


@pytest.fixture
def stop_after_the_write(monkeypatch):
    """Return a runner that fails a stream after its batch is committed to the table but before it is checkpointed."""
    original_load = Dataset.load

    @contextmanager
    def commit_then_fail(dataset, load_id=None):
        with original_load(dataset, load_id) as load:
            yield load
        if any(load.row_counts.values()):
            raise RuntimeError("stopped")

    def run_until_failure(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Dataset, "load", commit_then_fail)
            start_query().awaitTermination()

    return run_until_failure


def append_batch(df, directory):
    df.coalesce(1).write.mode("append").parquet(str(directory))


def test_trip_stream_deduplicates_arbitrarily_late_rows(
    spark, dataset, tmp_path, stop_after_the_write
):
    def start_query():
        return trips.deduplicate_trip_stream(
            stream_files(spark, str(tmp_path / "in"), GREEN.layout, 1), dataset, GREEN
        )

    initial_trips = [
        {},
        {},
        {"pickup": None},
        {"pickup": "2041-01-01 00:00:00"},
        {"vendorid": None},
    ]
    append_batch(make_raw_trips_df(spark, GREEN, *initial_trips), tmp_path / "in")
    stop_after_the_write(start_query)
    late_trips = [*initial_trips, {"pickup": "2003-01-01 00:00:00"}]
    append_batch(
        make_raw_trips_df(
            spark, GREEN, *({**trip, "total_amount": 1.0} for trip in late_trips)
        ),
        tmp_path / "in",
    )
    start_query().awaitTermination()
    deduplicated_df = dataset.read(trips.first_arrivals_table_name(GREEN)).selectExpr(
        f"year({GREEN.pickup})", "total_amount"
    )
    assert_same_rows(
        deduplicated_df, [(2019, 12.0), (None, 12.0), (2041, 12.0), (2003, 1.0)]
    )


def test_zone_revenue_counts_each_row_exactly_once(
    spark, dataset, tmp_path, stop_after_the_write
):
    zones_df = make_df(
        spark,
        "locationid int, borough string, zone string",
        [(1, "North", None), (2, "North", "Park")],
    )

    def start_query():
        streams = {
            s: stream_files(spark, str(tmp_path / s.name), s.layout)
            for s in SERVICES.values()
        }
        return trips.track_zone_revenue(streams, zones_df, dataset)

    append_batch(
        make_raw_trips_df(
            spark, GREEN, {"total_amount": 0.1}, {"pickup": "2041-01-01 00:00:00"}
        ),
        tmp_path / "green",
    )
    stop_after_the_write(start_query)
    append_batch(
        make_raw_trips_df(spark, GREEN, {"total_amount": 0.2}, {"dolocationid": "9"}),
        tmp_path / "green",
    )
    append_batch(
        make_raw_trips_df(spark, YELLOW, {"pickup": None, "total_amount": None}),
        tmp_path / "yellow",
    )
    start_query().awaitTermination()
    revenue_df = dataset.read(trips.ZONE_REVENUE_TABLE).selectExpr(
        "service_type", "year(revenue_month)", "trips", "total_amount"
    )
    assert_same_rows(
        revenue_df,
        [
            ("Green", 2019, 2, Decimal("0.3")),
            ("Green", 2041, 1, 12),
            ("Yellow", None, 1, None),
        ],
    )


def test_stale_payment_change_does_not_overwrite_newer_status(
    spark, dataset, tmp_path, stop_after_the_write
):
    def start_query():
        return rides.track_payment_status(
            stream_files(spark, str(tmp_path / "in"), PAYMENT_CHANGE_SCHEMA), dataset
        )

    def make_changes_df(*rows):
        return make_df(
            spark,
            PAYMENT_CHANGE_SCHEMA,
            [
                (
                    key,
                    update_id,
                    1,
                    hour and parse_timestamp(f"2009-06-01 {hour}:00"),
                    "paid",
                    None,
                )
                for key, update_id, hour in rows
            ],
        )

    append_batch(
        make_changes_df(
            ("newer", 1, 12), ("tie", 2, 12), ("untimed", 9, None), (None, 3, 12)
        ),
        tmp_path / "in",
    )
    start_query().awaitTermination()
    append_batch(
        make_changes_df(
            ("newer", 4, 11), ("newer", 5, None), ("tie", 6, 12), ("untimed", 7, 10)
        ),
        tmp_path / "in",
    )
    stop_after_the_write(start_query)
    start_query().awaitTermination()
    status_df = dataset.read(rides.PAYMENT_STATUS_TABLE).select(
        "record_hash", "update_id"
    )
    assert_same_rows(status_df, [("newer", 1), ("tie", 6), ("untimed", 7)])


def test_rides_and_passengers_commit_atomically(
    spark, dataset, tmp_path, stop_after_the_write, monkeypatch
):
    def start_query():
        return rides.start_ride_ingestion(
            stream_files(spark, str(tmp_path / "in"), RIDE_DELIVERY_SCHEMA), dataset
        )

    append_batch(
        make_deliveries_df(spark, (1, "a", ["Ann", None]), (2, None, None)),
        tmp_path / "in",
    )
    stop_after_the_write(start_query)
    start_query().awaitTermination()

    original_append = Load.append

    def fail_on_passenger_append(load, table, *args, **kwargs):
        if table == PASSENGERS:
            raise RuntimeError("stopped")
        return original_append(load, table, *args, **kwargs)

    append_batch(make_deliveries_df(spark, (3, "a", ["Ann"])), tmp_path / "in")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Load, "append", fail_on_passenger_append)
        start_query().awaitTermination()
    assert dataset.read(RIDES).count() == 2

    start_query().awaitTermination()
    rides_df = read_rides_with_ratings(dataset).select(
        "delivery_id", "passenger_rows", "avg_rating"
    )
    assert_same_rows(rides_df, [(1, 2, 4.0), (2, 0, None), (3, 1, 4.0)])
