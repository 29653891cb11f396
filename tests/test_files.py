from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.errors import DateTimeException

from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_csv_line,
    make_df,
    make_raw_trips_df,
    collect_rows,
    write_lines,
    write_monthly_file,
)
from tripmart.jobs.archive import import_archive
from tripmart.jobs.conversion import (
    convert_each_month,
    convert_months,
    export_months,
    read_for_hire_trips,
)
from tripmart.jobs.file_audits import (
    register_external_csv_table,
    compute_payment_totals,
    build_file_inventory,
)
from tripmart.jobs.layouts import materialize_external_table
from tripmart.jobs.warehouse import read_zone_lookup
from tripmart.schemas import GREEN, YELLOW
from tripmart.sinks.files import write_files, write_to_lake
from tripmart.sources.files import (
    UnknownFileFormatError,
    read_csv_or_parquet,
    read_csv,
    read_files,
)
from tripmart.sources.parquet import read_with_schema_drift


@pytest.fixture
def for_hire_files(tmp_path):
    lines_by_file = {
        "2019-01.csv.gz": ["base_code,PULocationID,shared_ride", "B1 ,12,true", ",7,"],
        "2019-02.csv": [
            "shared_ride,pulocationid,base_code,affiliate_base",
            "FALSE,12.0,B2,A",
        ],
        "2019-03.csv": ["base_code,PULocationID", "B3,far", "short"],
    }
    for name, lines in lines_by_file.items():
        write_lines(tmp_path / "csv" / f"fhv_tripdata_{name}", lines)
    return str(tmp_path / "csv")


@pytest.mark.parametrize("file_format", ["parquet", "csv", "jsonl", "orc"])
def test_write_read_round_trip_preserves_values(spark, tmp_path, file_format):
    texts = [None, "", " padded ", 'a "quote", a \\ and a\nbreak', "Île", "null", "#1"]
    utc_ts = datetime(2009, 6, 14, 23, 23, 0, 123456, UTC)
    naive_ts = parse_timestamp("2019-03-10 02:30:00")
    schema = "text string, instant timestamp, clock timestamp_ntz, amount double"
    df = make_df(
        spark,
        schema,
        [*((text, utc_ts, naive_ts, 0.1 + 0.2) for text in texts), (None,) * 4],
    )
    path = write_to_lake(df, str(tmp_path), "set", "table", file_format)
    assert path == f"{tmp_path}/set/table"
    assert_same_rows(read_files(spark, path, file_format, df.schema), df)


def test_failed_write_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "out")
    write_files(spark.range(2), path)
    with pytest.raises(Exception, match="broken task"):
        write_files(
            spark.range(1).selectExpr("int(raise_error('broken task')) AS id"), path
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]
    write_files(spark.read.parquet(path).filter("id = 1"), path)
    assert collect_rows(spark.read.parquet(path)) == [(1,)]


def test_csv_types_are_inferred_from_all_values(spark, tmp_path):
    lines = [
        "n,amount,clock,seen,text",
        '1,2,17:00:00,2019-01-01 00:00:00,"a,b"',
        '007,.5,,2019-01-02T10:00:00,""',
    ]
    write_lines(tmp_path / "trips.csv.gz", lines)
    typed_df = read_csv(spark, str(tmp_path / "trips.csv.gz"), timestamps=["seen"])
    assert [data_type for _, data_type in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "timestamp_ntz",
        "string",
    ]
    assert collect_rows(typed_df) == [
        (1, 2, "17:00:00", datetime(2019, 1, 1), "a,b"),
        (7, 0.5, None, datetime(2019, 1, 2, 10), ""),
    ]
    with pytest.raises(DateTimeException):
        read_csv(spark, str(tmp_path / "trips.csv.gz"), timestamps=["text"]).collect()


def test_zone_lookup_preserves_null_like_strings(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_bytes(
        '"LocationID","Borough","Zone"\r\n1,"NA","N/A"\r\n2,,"Île ""A"", B "\r\n3,"","007"\r\n'.encode()
    )
    lookup_df = read_zone_lookup(spark, str(path))
    assert lookup_df.dtypes[0][1] == "decimal(38,9)"
    assert collect_rows(lookup_df) == [
        (1, "NA", "N/A"),
        (2, None, 'Île "A", B '),
        (3, "", "007"),
    ]


def test_file_format_is_detected_from_extension(spark, tmp_path):
    write_lines(tmp_path / "a.csv", ["vendor,fare", "1,2", ",3", "short", "", "1,2,3"])
    write_lines(tmp_path / "b.csv.gz", ["vendor,fare"])
    write_lines(tmp_path / "empty.csv", [])
    write_lines(tmp_path / "notes.txt", ["not trips"])
    make_df(spark, "vendor string", [("",), (None,)]).write.parquet(
        str(tmp_path / "c.parquet")
    )
    with pytest.raises(UnknownFileFormatError):
        read_csv_or_parquet(spark, str(tmp_path / "notes.txt"))
    csv_files = [
        ("a.csv", "csv", 5, 3),
        ("b.csv.gz", "csv", 0, 0),
        ("empty.csv", "csv", 0, 0),
    ]
    other_files = [("c.parquet", "parquet", 2, 1), ("notes.txt", "refused", None, None)]
    assert_same_rows(
        build_file_inventory(spark, str(tmp_path)), csv_files + other_files
    )


def test_conversion_skips_invalid_months_and_overwrites_valid_months(spark, tmp_path):
    source = tmp_path / "csv"
    target = tmp_path / "parquet"
    trip_line = make_csv_line(GREEN)
    write_monthly_file(source, GREEN, "2019-01", [trip_line, trip_line], ".csv.gz")
    write_monthly_file(
        source,
        GREEN,
        "2019-02",
        [trip_line, make_csv_line(GREEN, passenger_count="two")],
    )
    write_monthly_file(source, GREEN, "2019-03", [])
    (source / "green_tripdata_2019-04.csv.gz").write_text(
        "made up for the test: not gzip"
    )
    for _ in range(2):
        results = convert_months(
            spark, str(source), str(target), "green", 2019, range(1, 6)
        )
        skipped = [("unreadable", None, None), ("missing", None, None)]
        assert [result[2:] for result in results] == [
            ("converted", 2, 20),
            skipped[0],
            ("converted", 0, 0),
            *skipped,
        ]
    outputs = sorted(path.name for path in (target / "green").glob("green*"))
    assert outputs == [
        "green_tripdata_2019-01.parquet",
        "green_tripdata_2019-03.parquet",
    ]
    assert (
        spark.read.parquet(f"{target}/green/{outputs[1]}").dtypes
        == make_raw_trips_df(spark, GREEN).dtypes
    )


def test_convert_months_infers_common_schema_from_readable_files(
    spark, tmp_path, for_hire_files
):
    results = convert_months(
        spark, for_hire_files, str(tmp_path), "fhv", 2019, [1, 2, 3]
    )
    assert [result[2:] for result in results] == [
        ("converted", 2, 4),
        ("converted", 1, 4),
        ("unreadable", None, None),
    ]
    combined_df = spark.read.parquet(f"{tmp_path}/fhv/*.parquet")
    assert [data_type for _, data_type in combined_df.dtypes] == [
        "string",
        "double",
        "boolean",
        "string",
    ]
    assert_same_rows(
        combined_df,
        [("B1 ", 12.0, True, None), (None, 7.0, None, None), ("B2", 12.0, False, "A")],
    )


def test_monthly_files_with_schema_drift_are_read_as_one_table(
    spark, tmp_path, for_hire_files
):
    convert_each_month(spark, for_hire_files, str(tmp_path), "fhv")
    paths = sorted(map(str, tmp_path.glob("fhv/*.parquet")))
    assert [
        spark.read.parquet(path).select("pulocationid").dtypes[0][1] for path in paths
    ] == ["bigint", "double"]
    assert dict(read_with_schema_drift(spark, paths).dtypes)["pulocationid"] == "double"
    trips_df = read_for_hire_trips(spark, str(tmp_path)).select(
        "file_month", "pulocationid", "dolocationid", "shared_ride"
    )
    assert_same_rows(
        trips_df,
        [
            ("2019-01", 12.0, None, True),
            ("2019-01", 7.0, None, None),
            ("2019-02", 12.0, None, False),
        ],
    )


def test_external_csv_table_excludes_files_with_invalid_value_in_any_column(
    spark, tmp_path
):
    write_monthly_file(
        tmp_path,
        YELLOW,
        "2019-01",
        [make_csv_line(YELLOW) + ",surplus", make_csv_line(YELLOW)],
        ".csv.gz",
    )
    write_monthly_file(
        tmp_path,
        YELLOW,
        "2019-02",
        [make_csv_line(YELLOW), make_csv_line(YELLOW, congestion_surcharge="n/a")],
    )
    assert register_external_csv_table(spark, "external", str(tmp_path), YELLOW) == [
        "yellow_tripdata_2019-02.csv"
    ]
    assert collect_rows(compute_payment_totals(spark.table("external"))) == [
        ("yellow_tripdata_2019-01.csv.gz", 1, 2, 5, 24)
    ]
    assert register_external_csv_table(spark, "external", str(tmp_path), GREEN) == []
    assert spark.table("external").isEmpty()


def test_external_parquet_table_reads_files_matching_glob(spark, dataset, tmp_path):
    trips_df = make_raw_trips_df(
        spark,
        YELLOW,
        {"pulocationid": "7", "fare_amount": 0.0},
        {"pulocationid": "007"},
        {"pulocationid": None},
    )
    for month in ("2023-12", "2024-01", "2024-02"):
        trips_df.write.parquet(f"{tmp_path}/yellow_tripdata_{month}.parquet")
    for year, counts in (("2024", (6, 2, 2)), ("2025", (0, 0, 0))):
        result_df = materialize_external_table(
            f"{tmp_path}/yellow_tripdata_{year}-*.parquet", dataset, YELLOW
        )
        assert_same_rows(result_df, [("external", *counts), ("materialized", *counts)])


def test_export_months_overwrites_existing_months(spark, tmp_path):
    trips = [
        ("green", parse_timestamp("2019-01-31 23:59:59"), "a\nb"),
        ("green", parse_timestamp("2041-02-01 00:00:00"), None),
        ("green", None, ""),
    ]
    archive_df = make_df(
        spark, "service string, pickup_datetime timestamp_ntz, note string", trips
    )
    export_months(archive_df.unionByName(archive_df), str(tmp_path))
    result = export_months(archive_df, str(tmp_path))
    assert result.undated_rows == 1
    names = [
        (f"green_tripdata_{month}.csv", f"green_tripdata_{month.replace('-', '_')}")
        for month in ("2019-01", "2041-02")
    ]
    assert_same_rows(
        result.files.select("file_name", "table_name", "row_count"),
        [(*pair, 1) for pair in names],
    )


def test_import_archive_is_idempotent(spark, dataset):
    service_years = [
        ("green", 2019),
        ("green", 2020),
        ("green", 2020),
        ("green", 2021),
        ("yellow", 2019),
    ]
    schema = "service string, archive_year int, imp_surcharge decimal(38, 9)"
    archive_df = make_df(
        spark,
        schema,
        [(*service_year, Decimal("0.3")) for service_year in service_years],
    )
    for _ in range(2):
        imported_df = import_archive(archive_df, dataset, GREEN, [2019, 2020])
        assert imported_df.columns[-1] == "improvement_surcharge"
        assert_same_rows(
            imported_df.select("service", "archive_year"), service_years[:3]
        )
