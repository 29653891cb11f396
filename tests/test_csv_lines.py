"""Test that CSV headers are identified by position and all monthly file readers see the same data lines."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_csv_line,
    make_df,
    get_query_plan,
    collect_rows,
    write_lines,
)
from tripmart.jobs import conversion, file_audits, layouts
from tripmart.schemas import YELLOW
from tripmart.sources.monthly import list_monthly_files

HEADER = ",".join(YELLOW.layout.names)
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 150,
    "spark.sql.files.openCostInBytes": 0,
}

# Synthetic test data: month -> (file lines including the header, data line count, bad line count).
EDGE_CASE_FILES = {
    "2019-01": ([HEADER, make_csv_line(YELLOW), ",".join(["NULL"] * 18)], 2, 1),
    "2019-02": ([HEADER, make_csv_line(YELLOW), HEADER], 2, 1),
    "2019-03": ([HEADER.rpartition(",")[0], make_csv_line(YELLOW)], 1, 0),
    "2019-04": ([HEADER, "", make_csv_line(YELLOW)], 2, 1),
    "2019-05": (
        [make_csv_line(YELLOW, vendorid=5), make_csv_line(YELLOW, vendorid=6)],
        1,
        0,
    ),
    "2019-06": (["", make_csv_line(YELLOW, vendorid=7)], 1, 0),
}
EXPECTED_LOAD_RESULTS = [
    (
        f"yellow_tripdata_{month}.csv",
        "rejected" if bad_count else "loaded",
        line_count,
        bad_count,
    )
    for month, (_, line_count, bad_count) in EDGE_CASE_FILES.items()
]


def write_edge_case_files(folder, suffix=".csv"):
    for month, (lines, *_) in EDGE_CASE_FILES.items():
        write_lines(folder / f"yellow_tripdata_{month}{suffix}", lines)
    return str(folder)


def test_audits_and_other_readers_match_load_results(spark, tmp_path):
    numbered_lines = [
        (f"yellow_tripdata_{month}.csv", chunk_id, line_no, line)
        for chunk_id, (month, (lines, *_)) in enumerate(EDGE_CASE_FILES.items())
        for line_no, line in enumerate(lines, start=1)
    ]
    lines_df = make_df(
        spark,
        "filename string, chunk_id bigint, line_no bigint, line_text string",
        numbered_lines,
    )
    assert_same_rows(
        file_audits.audit_loads(lines_df).select(
            "filename", "status", "data_lines", "bad_lines"
        ),
        EXPECTED_LOAD_RESULTS,
    )
    quarantined_df = file_audits.quarantine_bad_lines(
        lines_df, f"{tmp_path}/bad"
    ).select("chunk_id", "line_no", "fault")
    assert_same_rows(
        quarantined_df, [(0, 3, "mistyped"), (1, 3, "mistyped"), (3, 2, "short")]
    )

    folder = write_edge_case_files(tmp_path / "files")
    rejected_files = file_audits.register_external_csv_table(
        spark, "odd_files", folder, YELLOW
    )
    assert rejected_files == [
        name for name, status, *_ in EXPECTED_LOAD_RESULTS if status == "rejected"
    ]
    inventory_df = file_audits.build_file_inventory(spark, folder).select(
        "filename", "row_count"
    )
    assert_same_rows(
        inventory_df,
        [(name, line_count) for name, _, line_count, _ in EXPECTED_LOAD_RESULTS],
    )


def test_schemaless_files_preserve_header_like_rows_and_padded_codes(spark, tmp_path):
    write_lines(tmp_path / "fhv_tripdata_2019-01.csv", ["base_code,PULocationID"] * 2)
    write_lines(
        tmp_path / "fhv_tripdata_2019-02.csv", ["base_code,PULocationID", " 007,12"]
    )
    conversion.convert_each_month(spark, str(tmp_path), f"{tmp_path}/parquet", "fhv")
    trips_df = conversion.read_for_hire_trips(spark, f"{tmp_path}/parquet").select(
        "base_code", "pulocationid"
    )
    assert_same_rows(trips_df, [("base_code", None), (" 007", 12.0)])


def test_table_from_schemaless_files_supports_partition_pruning_and_predicate_pushdown(
    spark, dataset, tmp_path
):
    trips = [
        f"{vendor},2019-06-01 10:00:00,2019-06-01 1{hour}:00:00"
        for hour, vendor in enumerate(["2", "1.0", "01"])
    ]
    write_lines(
        tmp_path / "cab_tripdata_2019-06.csv",
        ["VendorID,From,To", *trips, "1,2019-05-31 23:59:59,", "1,,"],
    )
    write_lines(tmp_path / "cab_tripdata_2019-07.csv", ["VendorID,From,To", "x,soon,"])
    files = list(list_monthly_files(spark, str(tmp_path), "cab").values())
    assert layouts.cluster_csv_files(files, dataset, "t", ["from", "to"]) == files[1:]

    daily_counts_df = layouts.count_vendor_trips_per_day(
        dataset.read("t"), 1, date(2019, 6, 1), date(2019, 6, 30), "to"
    )
    assert collect_rows(daily_counts_df) == [
        (date(2019, 6, 1), 2, parse_timestamp("2019-06-01 12:00:00"))
    ]
    assert "EqualTo(VendorID,1.0)" in get_query_plan(daily_counts_df)
    assert "PartitionFilters: [isnotnull(pickup_day" in get_query_plan(daily_counts_df)
    (partition_file,) = tmp_path.glob("dataset/t/*/pickup_day=2019-06-01/*.parquet")
    assert pq.ParquetFile(partition_file).read()["VendorID"].to_pylist() == [1, 1, 2]
