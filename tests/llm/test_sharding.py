import zlib
from collections import Counter

import pyarrow.parquet as pq

from tests.llm.support import CLASHING_NAMES, generate_text, with_clashing_columns
from tests.support import assert_same_rows, make_df, collect_rows
from tripmart.llm.queries import mixed_shards
from tripmart.llm.sharding import assign_shards, write_shards

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
EDGE_CASE_ROWS = [
    (1, "a", "x"),
    (1, "a", "x"),
    (1, "a", generate_text(1, 50_000)),
    (2, "", "y"),
]
EDGE_CASE_ROWS += [(None, None, None), (None, None, "")]


def assert_shards_balanced_and_contiguous(assignments, n_shards):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]
    assert (
        max(shard_sizes.values()) - min(shard_sizes[shard] for shard in range(n_shards))
        <= 1
    )


def test_assigns_shard_and_slot_to_every_sample_document(spark, tables, corpus):
    assigned_rows = collect_rows(
        mixed_shards(spark, tables),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "grown_shard",
        "shard",
        "slot",
    )
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in corpus.items()
    ]
    assert_same_rows([row[:5] for row in assigned_rows], expected)
    assert_shards_balanced_and_contiguous([row[5:] for row in assigned_rows], 40)


def test_shards_are_stratified_by_source_and_order_depends_only_on_seed(
    spark, configure
):
    df = spark.range(3001).selectExpr(
        "id AS doc_id", "if(id < 1000, 'hot', string(nullif(id % 7, 0))) AS source"
    )
    assigned_rows = collect_rows(assign_shards(df, 7))
    assert_shards_balanced_and_contiguous([row[2:] for row in assigned_rows], 7)
    source_counts = Counter(row[1] for row in assigned_rows)
    source_shard_counts = Counter(row[1:3] for row in assigned_rows)
    assert all(
        abs(source_shard_counts[source, shard] - total / 7) < 2
        for source, total in source_counts.items()
        for shard in range(7)
    )

    configure(
        {
            "spark.sql.shuffle.partitions": 5,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_same_rows(assign_shards(df.repartition(3), 7), assigned_rows)
    assert (
        len(set(collect_rows(assign_shards(df, 7, seed=1))) & set(assigned_rows)) < 100
    )


def test_assigns_slots_to_edge_case_rows_with_more_shards_than_rows(spark):
    df = with_clashing_columns(
        make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS)
    ).selectExpr("*", "'old' AS Shard", "map(1, 2) AS slot")
    assigned_rows = collect_rows(assign_shards(df, 40))
    assert_same_rows(
        [row[:-2] for row in assigned_rows],
        [(*row, *CLASHING_NAMES) for row in EDGE_CASE_ROWS],
    )
    assert_shards_balanced_and_contiguous([row[-2:] for row in assigned_rows], 40)
    assert (
        collect_rows(
            assign_shards(make_df(spark, DOCUMENT_SCHEMA, []), 3),
            "doc_id",
            "shard",
            "slot",
        )
        == []
    )


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    write_shards(
        make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS), f"{tmp_path}/shards", 2
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").drop("shard", "slot"), EDGE_CASE_ROWS
    )
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == [0, 1, 2]
