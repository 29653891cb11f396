import json

import pytest

from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_csv_line,
    data_dir,
    make_df,
    collect_rows,
    write_lines,
    write_monthly_file,
)
from tripmart.cli import main
from tripmart.schemas import GREEN, YELLOW


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``~`` in the command to ``tmp_path`` and returns the exit code."""
    return lambda command, *extra_args: main(
        [*command.replace("~", str(tmp_path)).split(), *extra_args]
    )


def test_loads_monthly_files_and_refreshes_mart(run, spark, dataset, tmp_path, capsys):
    write_lines(
        tmp_path / "zones.csv",
        [
            "LocationID,Borough,Zone,service_zone",
            "1,North,Docks,Boro",
            "2,North,Park,Boro",
        ],
    )
    write_monthly_file(tmp_path / "files", GREEN, "2019-01", [make_csv_line(GREEN)])
    write_monthly_file(tmp_path / "files", YELLOW, "2019-01", ["short"])
    assert (
        run(
            "load-month --files ~/files --dataset ~/dataset --service green --month 2019-01"
        )
        == 0
    )
    assert run("backfill --files ~/files --dataset ~/dataset --service yellow") == 1
    assert (
        run(
            "build --dataset ~/dataset --zones ~/zones.csv --select monthly_zone_revenue"
        )
        == 0
    )

    write_monthly_file(
        tmp_path / "files", GREEN, "2019-02", [make_csv_line(GREEN, vendorid=2)]
    )
    assert run("watch --files ~/files --dataset ~/dataset") == 1
    assert run("watch --files ~/files --dataset ~/dataset") == 0
    assert run("refresh --dataset ~/dataset --zones ~/zones.csv --since 2019-02") == 0
    assert "restated" in capsys.readouterr().out

    assert run("compact --dataset ~/dataset --table monthly_zone_revenue") == 0
    assert (
        run(
            "sql --dataset ~/dataset --output ~/out",
            "SELECT total_monthly_trips FROM monthly_zone_revenue",
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out")) == [(2,)]
    assert run("unused-folders --dataset ~/dataset") == 0
    assert capsys.readouterr().out.count("/monthly_zone_revenue/") == 2


def test_imports_and_exports_archive(run, spark, dataset, tmp_path, capsys):
    schema = "service string, archive_year int, pickup_datetime timestamp_ntz"
    make_df(
        spark, schema, [("green", 2019, parse_timestamp("2019-05-01 08:00:00"))]
    ).write.parquet(f"{tmp_path}/archive")
    assert (
        run("import-archive --archive ~/archive --dataset ~/dataset --years 2019") == 0
    )
    assert dataset.read("green_tripdata").count() == 1
    assert run("loads --dataset ~/dataset") == 0
    assert "yellow_tripdata" in capsys.readouterr().out
    assert run("export --archive ~/archive --target ~/months") == 0
    assert (tmp_path / "months/green_tripdata_2019-05.csv").is_dir()


def test_ingests_json_files_and_api_pages(run, dataset, tmp_path):
    rides = [
        {"Trip_Dropoff_DateTime": f"2009-06-{day} 00:00:00", "vendor_name": str(day)}
        for day in (19, 20)
    ]
    for page_no in range(1, 9):
        write_lines(
            tmp_path / f"pages/{page_no}.json",
            [json.dumps(rides if page_no == 1 else [])],
        )
    assert run("ingest-json --source ~/pages --dataset ~/dataset --table pages") == 0
    assert_same_rows(dataset.read("pages__items").select("vendor_name"), [(19,), (20,)])

    api_command = "ingest-api --feeds file://~/pages/{page}.json --dataset ~/dataset --table rides --connections 1"
    assert (
        run(f"{api_command} --run 1 --disposition incremental --initial 2009-06-20")
        == 0
    )
    assert collect_rows(dataset.read("rides"), "vendor_name") == [("20",)]


def test_named_query_prints_result(run, capsys):
    assert run(f"query vendor_trip_count --tables {data_dir('sf0.001')}") == 0
    assert "trips" in capsys.readouterr().out
