"""Scalability tests for scan pruning, shuffle counts and skew handling."""

import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    data_dir,
    get_query_plan,
    make_pull_responses,
    make_recorded_pages,
    collect_rows,
)
from tripmart.jobs.bookings import load_new_records
from tripmart.jobs.ride_api import CURSOR_FIELD, INITIAL_WATERMARK, load_new_rides
from tripmart.operators import cursor, sizing
from tripmart.operators.batches import split_batches
from tripmart.operators.dedup import first_per_key
from tripmart.operators.filters import (
    filter_date_range,
    filter_timestamp_range,
    filter_months,
)
from tripmart.operators.lines import bad_lines
from tripmart.operators.merge import get_rows_to_insert, upsert_rows
from tripmart.operators.profile import count_partition_rows
from tripmart.operators.sizing import broadcast_if_small
from tripmart.plans import queries
from tripmart.plans.core import facts_from_raw, monthly_zone_revenue
from tripmart.schemas import GREEN, YELLOW
from tripmart.scratch import materialize
from tripmart.sinks.layout import TimePartitioning, repartition_for_write
from tripmart.sources.parquet import read_raw_trips, read_table

# Spark's thresholds, scaled down so that a few thousand rows behave like a large table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key and one day."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k",
        "int(id % 2) AS batch",
        "timestamp_ntz '2019-01-01' + make_dt_interval(if(id % 3 = 0, 0, id % 10)) AS t",
        "md5(string(id)) AS payload",
    )


@pytest.fixture
def cursor_plans(monkeypatch):
    """Capture the query plans that cursors use to compare rows with their watermarks."""
    plans = []

    def materialize_spy(df):
        plans.append(get_query_plan(df, "simple"))
        return materialize(df)

    monkeypatch.setattr(cursor, "materialize", materialize_spy)
    return plans


def get_final_plan(df):
    df.collect()
    return get_query_plan(df, "simple").split("== Initial Plan ==")[0]


def test_mart_shuffles_each_service_once_without_python_udfs(spark):
    input_dir = data_dir("sf0.001")
    mart_df = monthly_zone_revenue(
        facts_from_raw(
            read_raw_trips(spark, input_dir),
            read_table(spark, input_dir, "zone_lookup"),
        )
    )
    plan = get_query_plan(mart_df, "simple")
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("BroadcastHashJoin") == plan.count("Join") == 2
    assert not re.search("Python|md5|congestion_surcharge", get_query_plan(mart_df))


def test_identity_audit_scans_each_table_once_without_expand_in_scan_stage(spark):
    plan = get_query_plan(
        queries.row_identity_audit(spark, data_dir("sf0.001")), "simple"
    )
    scan_stages = [
        fragment.rpartition("Exchange")[2] for fragment in plan.split("FileScan")[:-1]
    ]
    assert len(scan_stages) == 2
    assert all(
        "partial_count" in stage and "Expand" not in stage for stage in scan_stages
    )


def test_uniqueness_check_reads_only_key_and_zone_columns(spark):
    scans = re.findall(
        "ReadSchema: (.*)",
        get_query_plan(queries.check_unique_trip_id(spark, data_dir("sf0.001"))),
    )
    scanned_columns = {name for scan in scans for name in re.findall(r"(\w+):", scan)}
    assert scanned_columns == {
        "vendorid",
        GREEN.pickup,
        YELLOW.pickup,
        "pulocationid",
        "dolocationid",
        "locationid",
        "borough",
    }


def test_uniqueness_check_preaggregates_only_where_keys_can_be_skewed(spark):
    plan = get_query_plan(
        queries.check_unique_trip_id(spark, data_dir("sf0.001")), "simple"
    )
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(tripid.*\n(.*)", plan)
    assert ["partial_count" in node for node in shuffle_inputs] == [True, True, False]


def test_uniqueness_check_shuffles_binary_keys_and_hashes_each_row_once(spark):
    plan = get_query_plan(
        queries.check_unique_trip_id(spark, data_dir("sf0.001")), "simple"
    )
    shuffle_inputs = plan.split("Exchange hashpartitioning(tripid")[1:]
    assert [subplan.count("unhex(") for subplan in shuffle_inputs] == [1, 1, 1]
    # One hash for each raw table, and one for each service in the fact table.
    assert [subplan.count("md5(") for subplan in shuffle_inputs] == [1, 1, 2]


def test_scans_prune_columns_and_push_down_time_filters(spark):
    input_dir = data_dir("sf0.001")
    assert (
        "ReadSchema: struct<pulocationid:string,dolocationid:string>"
        in get_query_plan(queries.trip_location_projection(spark, input_dir))
    )
    assert "LessThan(tpep_pickup_datetime,2021-01-01T00:00)" in get_query_plan(
        queries.vendor_trip_count(spark, input_dir)
    )
    assert "TakeOrderedAndProject" in get_query_plan(
        queries.trip_preview(spark, input_dir)
    )
    filtered_df = filter_months(
        read_table(spark, input_dir, YELLOW.table),
        YELLOW.pickup,
        [date(2019, 3, 1), date(2019, 4, 1)],
    )
    assert "LessThan(tpep_pickup_datetime,2019-05-01T00:00)" in get_query_plan(
        filtered_df
    )


def test_time_range_filters_prune_day_partitions(dataset, hot_rows, tmp_path):
    partitioned_df = dataset.replace("t", hot_rows, TimePartitioning("day", "t"))
    row_counts = collect_rows(
        count_partition_rows(partitioned_df, "t", "day"), "partition_id", "total_rows"
    )
    assert row_counts[:2] == [("20190101", 12_000), ("20190102", 2_000)]
    for file in tmp_path.glob("dataset/t/*/day=2019-01-0[1456]/*.parquet"):
        file.write_text("made up for the test: unreadable")
    assert (
        filter_date_range(
            partitioned_df, "t", date(2019, 1, 2), date(2019, 1, 3), "day"
        ).count()
        == 4_000
    )
    assert (
        filter_timestamp_range(
            partitioned_df, "t", datetime(2019, 1, 2, 1), datetime(2019, 1, 3), "day"
        ).count()
        == 2_000
    )


def test_skewed_partition_is_written_by_multiple_tasks(
    dataset, hot_rows, configure, tmp_path
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"})
    dataset.replace("t", hot_rows, TimePartitioning("day", "t"))
    assert len(list(tmp_path.glob("dataset/t/*/day=2019-01-01/*.parquet"))) > 1


def test_skewed_partition_is_split_even_if_highly_compressible(
    spark, dataset, configure, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "700k",
            "spark.sql.shuffle.partitions": 64,
        }
    )
    day_expr = "timestamp_ntz '2019-01-01' + make_dt_interval(id % 20)"
    skewed_df = spark.range(900_000, numPartitions=12).selectExpr(
        f"if(id % 3 = 0, NULL, {day_expr}) AS t", "id % 3 * id AS n"
    )
    assert (
        dataset.replace("t", skewed_df, TimePartitioning("day", "t")).count() == 900_000
    )
    file_row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("dataset/t/*/*/*.parquet")
    ]
    assert max(file_row_counts) <= 150_000
    assert len(file_row_counts) <= 20 + 8


def test_partitioned_write_plan_is_size_independent_and_scans_input_once(spark):
    def get_normalized_plan(num_rows):
        failing_df = spark.range(num_rows).selectExpr(
            "id % 3 AS day", "id", "int(raise_error('evaluated')) AS other"
        )
        return re.sub(
            r"\d+",
            "",
            get_query_plan(
                repartition_for_write(failing_df.filter("other IS NULL"), ["day"]),
                "simple",
            ),
        )

    assert get_normalized_plan(10) == get_normalized_plan(10**12)
    assert (
        get_normalized_plan(10).count("Range ("),
        get_normalized_plan(10).count("Exchange"),
        get_normalized_plan(10).count(" ASC"),
    ) == (1, 1, 2)


def test_duplicates_are_dropped_before_shuffle(hot_rows):
    shuffle_input = get_query_plan(
        first_per_key(hot_rows, ["k"], ["payload"]), "simple"
    ).split("Exchange")[1]
    assert re.search(r"WindowGroupLimit .* Partial", shuffle_input)


def test_insert_only_merge_avoids_shuffle(hot_rows, configure):
    configure(LARGE_TABLE_CONF)
    assert "Exchange hashpartitioning" not in get_final_plan(
        get_rows_to_insert(hot_rows, hot_rows.filter("k > 9"), ["k"], "batch")
    )


def test_merges_use_skew_join_when_too_large_to_broadcast(
    hot_rows, configure, monkeypatch
):
    configure(LARGE_TABLE_CONF)
    monkeypatch.setattr(sizing, "estimated_bytes", lambda df: 1 << 40)
    assert "skew=true" in get_final_plan(
        get_rows_to_insert(hot_rows, hot_rows.filter("k > 9"), ["k"])
    )
    assert "skew=true" in get_final_plan(
        upsert_rows(hot_rows, hot_rows.limit(0), ["k"], hot_rows.filter("batch = 1"))
    )


def test_large_table_batches_use_partition_pruning(spark):
    deliveries_df = spark.range(1_200_000).selectExpr("int(id % 6) AS load_no", "id")
    batch_id, batch_df = list(split_batches(deliveries_df, "load_no"))[-1]
    assert (batch_id, batch_df.dtypes, batch_df.count()) == (
        5,
        deliveries_df.dtypes,
        200_000,
    )
    assert re.search(r"PartitionFilters: .*load_no#\d+ = 5", get_query_plan(batch_df))


def test_broadcast_if_small_respects_size_limit(hot_rows, configure):
    configure(LARGE_TABLE_CONF)
    right_df = materialize(hot_rows).select("k", F.col("payload").alias("other"))
    assert "BroadcastHashJoin" in get_query_plan(
        hot_rows.join(broadcast_if_small(right_df), "k")
    )
    assert "Broadcast" not in get_query_plan(
        hot_rows.join(broadcast_if_small(right_df, limit_bytes=1000), "k")
    )


def test_line_split_is_not_repeated_per_field(spark):
    lines_df = read_table(spark, data_dir("sf0.001"), "trip_file_lines")
    assert get_query_plan(bad_lines(lines_df, YELLOW.layout)).count("split(") == 2


def test_nested_record_is_not_reparsed_per_cursor_field_reference(
    spark, dataset, cursor_plans
):
    records = [
        {"key": key, "time": {"dropoff": f"2009-06-{day} 00:00:00"}}
        for key, day in [("old", 14), ("new", 16)]
    ]
    load_new_records(
        make_recorded_pages(spark, make_pull_responses(1, 1, records, [])),
        dataset,
        "t",
        "time.dropoff",
        INITIAL_WATERMARK,
        "key",
    )
    assert collect_rows(dataset.read("t"), "key") == [("new",)]
    (plan,) = cursor_plans
    assert not re.search(r"(Filter|Join) .*from_json", plan)
    # One parse each for the record and its time object, plus three levels of reparsing that only some values need.
    assert plan.count("from_json(") == 2 + 3


def test_flat_record_is_not_reparsed_for_watermark_comparison(
    spark, dataset, cursor_plans
):
    rides = [{CURSOR_FIELD: f"2009-06-{day} 00:00:00"} for day in (14, 16)]
    load_new_rides(
        make_recorded_pages(spark, make_pull_responses(1, 1, rides, [])), dataset
    )
    assert collect_rows(dataset.read("rides"), "trip_dropoff_date_time") == [
        (datetime(2009, 6, 16),)
    ]
    (plan,) = cursor_plans
    assert not re.search(r"(Filter|Join) .*RLIKE", plan)
