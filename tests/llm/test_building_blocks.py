import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import make_documents_df
from tests.support import make_df, collect_rows
from tripmart.llm import census
from tripmart.llm.components import connected_components
from tripmart.llm.documents import select_keyed_texts
from tripmart.llm.tasks import workspace


def test_document_keys_sort_in_id_order_with_nulls_last(spark):
    ids = [-(2**63), -5, -1, 0, 255, 256, 2**40, None]
    keyed_df = select_keyed_texts(
        make_documents_df(spark, [(doc_id, "text") for doc_id in reversed(ids)])
    )
    assert collect_rows(keyed_df.orderBy("doc"), "doc_id") == [
        (doc_id,) for doc_id in ids
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert collect_rows(select_keyed_texts(malformed_df), "text") == [
        ("a\N{REPLACEMENT CHARACTER}b",)
    ]


@pytest.mark.parametrize("with_first", [False, True])
def test_finds_duplicate_keys_within_and_across_batches(spark, monkeypatch, with_first):
    monkeypatch.setattr(census, "_RECORDS_PER_BUNDLE", 20)
    rng = random.Random(1)
    rows = [
        (rng.randbytes(16), [0, *rng.choices(range(-300, 300), k=rng.randrange(8))])
        for _ in range(60)
    ]
    owners_by_key = defaultdict(set)
    for owner, keys in rows:
        for key in keys:
            owners_by_key[key].add(owner)
    duplicates = {
        key: sorted(owners) for key, owners in owners_by_key.items() if len(owners) > 1
    }
    expected = {
        (key, owner)
        for key, owners in duplicates.items()
        for owner in owners[not with_first :]
    }
    df = make_df(
        spark, "owner binary, keys array<long>", [*rows, *rows[:10], (bytes(16), [])]
    )
    result_df = census.find_duplicate_keys(
        df, lambda keys: [np.array(keys, np.int64)], ["key"], with_first=with_first
    )
    assert set(collect_rows(result_df)) == expected


def test_hot_key_records_are_distributed_across_all_partitions():
    records = np.concatenate(
        [census._pack_records(n.to_bytes(16), [np.array([7])], 1) for n in range(4000)]
    )
    partition_ids, payloads = census._partition_records(
        *census._mark(records, 1, with_first=True), 8
    )
    assert list(partition_ids) == list(range(8))
    assert max(len(payload.as_py()) for payload in payloads) < records.nbytes / 6


def test_connected_components_on_chain_star_and_random_graphs(spark, scratch_folders):
    rng = random.Random(2)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(400, 450)),
        (7, 7),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    expected = brute_force.find_components(range(501), edges)
    with workspace(spark, "test") as materialize:
        actual = collect_rows(
            connected_components(make_df(spark, "a long, b long", edges), materialize)
        )
    assert sorted(actual) == [
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    ]
    assert scratch_folders and not any(folder.exists() for folder in scratch_folders)
