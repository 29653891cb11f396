from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_df,
    get_query_plan,
    count_parquet_rows,
    collect_rows,
)
from tripmart.schemas import field_with_comment
from tripmart.sinks.dataset import Dataset, LoadConflictError
from tripmart.sinks.layout import HashBucketing, TimePartitioning


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "k string, v bigint", rows)


def merge(dataset, rows, **options):
    with dataset.load() as load:
        load.merge("t", rows, ["k"], **options)


def test_table_can_be_replaced_by_query_on_itself(dataset, pairs):
    before_df = dataset.replace("t", pairs(("a", 1)))
    after_df = dataset.replace("t", before_df.selectExpr("k", "v + 1 AS w"))
    assert collect_rows(after_df, "w") == [(2,)]
    assert collect_rows(before_df) == [("a", 1)]


def test_create_if_absent_and_compaction_preserve_rows_and_column_comments(
    spark, dataset
):
    schema = StructType([field_with_comment("id", LongType(), "What it is")])
    dataset.create_if_absent("t", schema)
    assert dataset.read("t").isEmpty()
    assert dataset.append("t", spark.range(2)) == 2
    dataset.create_if_absent("t", schema)
    dataset.compact("t")
    reopened_df = Dataset(spark, dataset.root).read("t")
    assert reopened_df.count() == 2
    assert reopened_df.schema["id"].metadata["comment"] == "What it is"


def test_append_matches_columns_by_name_and_evolves_schema_only_when_enabled(
    spark, dataset, pairs
):
    dataset.append("t", pairs(("a", 1)))
    extra_column_df = make_df(spark, "extra boolean, k string", [(True, "b")])
    with pytest.raises(ValueError, match="no column extra"):
        dataset.append("t", extra_column_df)
    with pytest.raises(TypeError, match="stores v:bigint"):
        dataset.append("t", make_df(spark, "v string", [("1",)]))
    with dataset.load() as load:
        load.append("t", extra_column_df, evolve=True)
    assert_same_rows(dataset.read("t"), [("a", 1, None), ("b", None, True)])


def test_merge_replaces_all_rows_with_matching_keys(dataset, pairs):
    dataset.append("t", pairs(("a", 1), ("a", 2), ("b", 3), ("gone", 4), (None, 5)))
    merge(
        dataset,
        pairs(("a", None), ("new", 6), (None, 7)),
        also_remove=pairs(("gone", 0)),
    )
    assert_same_rows(dataset.read("t"), [("a", None), ("b", 3), ("new", 6), (None, 7)])
    dataset.append("t", pairs(("gone", 8), ("a", 9)))
    merge(dataset, pairs(("new", 10), ("new", 11)))
    expected = [
        ("a", None),
        ("a", 9),
        ("b", 3),
        ("gone", 8),
        ("new", 10),
        ("new", 11),
        (None, 7),
    ]
    assert_same_rows(dataset.read("t"), expected)
    assert count_parquet_rows(dataset, "t") == len(expected)
    dataset.compact("t")
    assert_same_rows(dataset.read("t"), expected)


def test_merge_rewrites_only_affected_buckets(dataset, pairs):
    dataset.replace(
        "t", pairs(*((str(n), 0) for n in range(40))), HashBucketing(["k"], 4)
    )
    before = set(dataset.folders("t"))
    merge(dataset, pairs(("7", 1)))
    after = set(dataset.folders("t"))
    assert (len(before), len(after), len(before & after)) == (4, 4, 3)
    assert set(dataset.unused_folders()) == before - after
    assert_same_rows(dataset.read("t"), [(str(n), int(n == 7)) for n in range(40)])
    assert count_parquet_rows(dataset, "t") == 40
    assert "Join" not in get_query_plan(dataset.read("t"))
    assert collect_rows(dataset.loads(), "disposition", "row_count") == [
        ("replace", 40),
        ("merge", 1),
    ]


def test_opening_dataset_reads_only_latest_commit(spark, dataset, pairs, tmp_path):
    for load_id in range(1, 12):
        with dataset.load(load_id) as load:
            load.create(f"t{load_id}", pairs().schema)
    for commit_file in sorted(tmp_path.glob("dataset/_loads/*.json"))[1:-1]:
        commit_file.write_text("made up for the test: unreadable")
    reopened = Dataset(spark, dataset.root)
    assert len(reopened.tables()) == 11
    assert (
        reopened.has_load("t1", 1),
        reopened.has_load("t2", 1),
        reopened.has_load("t1", 12),
    ) == (True, False, False)


def test_failed_load_leaves_all_tables_unchanged(spark, dataset, pairs):
    dataset.append("t", pairs(("a", 1)))
    with pytest.raises(Exception, match="broken task"), dataset.load("second") as load:
        load.append("t", pairs(("b", 2)))
        load.append(
            "u",
            spark.range(1).select(F.raise_error("broken task").cast("int").alias("v")),
        )
    assert collect_rows(dataset.read("t")) == [("a", 1)]
    assert dataset.tables() == ["t"]
    assert not dataset.has_load("t", "second")
    assert dataset.unused_folders() == []


def test_retried_task_output_is_written_and_counted_once(spark, dataset):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    assert (
        dataset.append(
            "t",
            spark.range(50_000, numPartitions=2).mapInArrow(
                fail_first_attempt, "id bigint"
            ),
        )
        == 50_000
    )
    assert dataset.read("t").count() == 50_000


def test_ignores_uncommitted_files_from_interrupted_load(spark, dataset, pairs):
    dataset.append("t", pairs(("a", 1)))
    with pytest.raises(KeyboardInterrupt), dataset.load() as load:
        load.append("t", pairs(("lost", 2)))
        raise KeyboardInterrupt
    restarted = Dataset(spark, dataset.root)
    restarted.append("t", pairs(("b", 2)))
    assert_same_rows(restarted.read("t"), [("a", 1), ("b", 2)])
    assert len(restarted.unused_folders()) == 1


def test_concurrent_writes_to_same_table_conflict(spark, dataset, pairs):
    other_writer = Dataset(spark, dataset.root)
    with dataset.load() as load:
        load.append("t", pairs(("a", 1)))
        other_writer.append("unrelated", pairs(("b", 2)))
    with pytest.raises(LoadConflictError), dataset.load() as load:
        load.append("t", pairs(("late", 3)))
        other_writer.append("t", pairs(("c", 4)))
    assert_same_rows(dataset.read("t"), [("a", 1), ("c", 4)])


def test_partitions_by_day_and_sorts_by_cluster_key(spark, dataset, tmp_path: Path):
    days = ["2019-01-01 23:59:59", "2019-01-02 00:00:00", None]
    trips_df = make_df(
        spark,
        "t timestamp_ntz, vendor string",
        [(parse_timestamp(day), v) for day in days for v in "31212"],
    ).repartition(4)
    dataset.replace(
        "trips", trips_df, TimePartitioning("day", "t", cluster_by=["vendor"])
    )
    dataset.append("trips", trips_df)
    dataset.append("trips", trips_df.limit(0))

    files = list(tmp_path.glob("dataset/trips/*/day=*/*.parquet"))
    assert len(files) == 6
    assert all(
        pq.ParquetFile(file).read()["vendor"].to_pylist() == list("11223")
        for file in files
    )
    counts_df = dataset.read("trips").groupBy("day").count()
    assert_same_rows(
        counts_df, [(day and parse_timestamp(day).date(), 10) for day in days]
    )
    assert (
        len(dataset.read("trips", [parse_timestamp(days[0]).date(), None]).inputFiles())
        == 4
    )


def test_reading_unknown_table_raises(dataset):
    with pytest.raises(LookupError, match="no table t"):
        dataset.read("t")
