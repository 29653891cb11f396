import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_deliveries_df,
    make_df,
    collect_rows,
)
from tripmart.jobs import payments, products, rides, vehicles
from tripmart.jobs.documents import DocumentTables
from tripmart.jobs.rides import (
    PASSENGERS,
    RIDES,
    ingest_rides,
    read_rides_with_passengers,
)
from tripmart.operators import shapes
from tripmart.schemas import PAYMENT_CHANGE_SCHEMA


@pytest.fixture
def bodies(spark):
    """Provide a factory for DataFrames of JSON bodies. Dicts and lists are serialized; strings are used as is."""
    return lambda *documents: make_df(
        spark,
        "body string",
        [(json.dumps(d) if isinstance(d, dict | list) else d,) for d in documents],
    )


def test_flattens_ride_into_parent_row_and_linked_passenger_rows(spark, dataset):
    ingest_rides(
        make_deliveries_df(spark, (9, "earlier", ["replaced"])), dataset, "replace"
    )
    report = ingest_rides(
        make_deliveries_df(
            spark, (1, "a", ["Ann", None, "Ann"]), (2, "a", []), (3, None, None)
        ),
        dataset,
        "replace",
    )
    assert report.row_counts == {RIDES: 3, PASSENGERS: 3}

    rides_df = dataset.read(RIDES)
    expected_ride = (datetime(2009, 6, 14, 23, 23), None, -41.5, None)
    leaf_fields_df = rides_df.select(
        "time__pickup",
        "time__dropoff",
        "coordinates__start__lon",
        "coordinates__end__lon",
    )
    assert_same_rows(leaf_fields_df, [expected_ride, expected_ride, (None,) * 4])
    assert (
        rides_df.select("row_id").distinct().count(),
        rides_df.select("load_id").distinct().count(),
    ) == (3, 1)
    joined_df = read_rides_with_passengers(dataset, "inner")
    assert_same_rows(
        joined_df.select("delivery_id", "list_idx", "name"),
        [(1, 0, "Ann"), (1, 1, None), (1, 2, "Ann")],
    )
    assert joined_df.select("passenger_id").distinct().count() == 3


def test_append_is_idempotent_per_load_and_assigns_unique_row_ids(spark, dataset):
    batch_df = make_deliveries_df(spark, (1, "a", ["Ann"]))
    reports = [
        ingest_rides(batch_df, dataset, "append", load_id) for load_id in (1, 2, 2)
    ]
    assert reports[2].row_counts == {}
    assert [
        dataset.read(table).select("row_id").distinct().count()
        for table in (RIDES, PASSENGERS)
    ] == [2, 2]


def test_merging_ride_replaces_its_passengers(spark, dataset):
    initial_df = make_deliveries_df(
        spark,
        *(
            (n, key, ["old 1", "old 2"])
            for n, key in enumerate(["shorter", "none", "other"], 10)
        ),
    )
    updates_df = make_deliveries_df(
        spark,
        (1, "shorter", ["loses"]),
        (2, "shorter", ["new"]),
        (3, "none", None),
        (4, None, ["keyless"]),
    )
    ingest_rides(initial_df, dataset, "merge", 1)
    assert ingest_rides(updates_df, dataset, "merge", 2).keyless_documents == 1
    ingest_rides(updates_df, dataset, "merge")
    expected = [
        ("shorter", "new"),
        ("none", None),
        ("other", "old 1"),
        ("other", "old 2"),
    ]
    assert_same_rows(
        read_rides_with_passengers(dataset).select("record_hash", "name"), expected
    )
    assert dataset.read(PASSENGERS).count() == 3


def test_primary_key_violation_rejects_entire_load(spark, dataset):
    loads = [["a"], ["b", "b"], ["c", None], ["d", "a"], ["b", "c", "d"]]
    violations = []
    for load_id, keys in enumerate(loads):
        batch_df = rides.select_keyed_ride_columns(
            make_deliveries_df(spark, *((n, key, []) for n, key in enumerate(keys)))
        )
        violations.append(str(rides.insert_keyed_rides(batch_df, dataset, load_id)))
    assert violations == [
        "",
        "keys repeated in the batch: 1",
        "rows without a key: 1",
        "keys already stored: 1",
        "",
    ]
    assert_same_rows(
        dataset.read(rides.KEYED_RIDES).select("record_hash"), ["a", "b", "c", "d"]
    )


def test_infers_schema_and_normalizes_nested_json_into_typed_tables(bodies, dataset):
    order = {
        "orderId": "17",
        "placed": {"At": "2009-06-14 23:23:00", "by": {"isNew": "true"}, "extras": {}},
        "lines": [
            {"price": 1, "tags": ["a", "b"]},
            {"price": 2.5, "grid": [[1, 2], [3]]},
        ],
    }
    report = DocumentTables(dataset, "orders").ingest_json(
        bodies(order, order), "append"
    )
    child_counts = {
        "orders__lines": 4,
        "orders__lines__tags": 4,
        "orders__lines__grid": 4,
        "orders__lines__grid__value": 6,
    }
    assert report.row_counts == {"orders": 2, "orders_malformed": 0, **child_counts}
    orders_df = dataset.read("orders")
    assert set(
        collect_rows(orders_df, "order_id", "placed__at", "placed__by__is_new")
    ) == {(17, datetime(2009, 6, 14, 23, 23), True)}

    lines_df = dataset.read("orders__lines")
    tags_df = dataset.read("orders__lines__tags")
    joined_df = tags_df.join(lines_df, tags_df["parent_id"] == lines_df["row_id"]).join(
        orders_df, lines_df["parent_id"] == orders_df["row_id"]
    )
    assert_same_rows(joined_df.select("price", "value"), [(1.0, "a"), (1.0, "b")] * 2)


def test_schema_evolves_without_data_loss(bodies, dataset):
    tables = DocumentTables(dataset, "t")
    tables.ingest_json(bodies({"id": 1, "price": 10, "seller": "direct"}), "append")
    tables.ingest_json(
        bodies(
            {"id": 2, "price": "on request", "seller": {"name": "x"}, "tags": ["new"]},
            {"id": 3, "price": 7},
        ),
        "append",
    )
    result_df = dataset.read("t").select(
        "id", "price", "price__string", "seller", "seller__name"
    )
    assert_same_rows(
        result_df,
        [
            (1, 10, None, "direct", None),
            (2, None, "on request", None, "x"),
            (3, 7, None, None, None),
        ],
    )
    tables.ingest_json(bodies({"id": 4}), "replace")
    assert dataset.read("t").columns == ["id", "load_id", "row_id"]
    assert dataset.read("t__tags").isEmpty()


def test_preserves_column_mapping_and_large_number_precision(bodies, dataset):
    tables = DocumentTables(dataset, "d")
    serial = 12345678901234567890123
    tables.ingest_json(bodies({"userId": 1, "a": {"b": 1}, "serial": serial}), "append")
    tables.ingest_json(
        bodies({"userId": 2, "user_id": 3, "a": {"b": 2}, "a__b": 4, "serial": 0.5}),
        "append",
    )
    stored_df = dataset.read("d").drop("load_id", "row_id")
    assert_same_rows(
        stored_df.select("user_id", "a__b", "serial"),
        [(1, 1, str(serial)), (2, 2, "0.5")],
    )
    assert_same_rows(
        stored_df.drop("user_id", "a__b", "serial"), [(None, None), (4, 3)]
    )


def test_object_exceeding_max_fields_becomes_key_value_table(bodies, dataset):
    documents = [
        {
            "n": doc_idx,
            "users": {f"{doc_idx}-{n}": {"Age": n} for n in range(shapes.MAX_FIELDS)},
        }
        for doc_idx in range(2)
    ]
    DocumentTables(dataset, "d").ingest_json(bodies(*documents), "append")
    entries = [
        (key, user["Age"])
        for document in documents
        for key, user in document["users"].items()
    ]
    assert_same_rows(dataset.read("d__users").select("key", "value__age"), entries)
    assert_same_rows(dataset.read("d").select("n"), [(0,), (1,)])


def test_preserves_irregular_and_malformed_documents(spark, bodies, dataset):
    # Synthetic test data: colliding keys, mixed types and invalid JSON bodies.
    colliding_doc = {
        "a": 1,
        "A": 2,
        "row_id": 3,
        "b": {"c": 4},
        "b__c": 5,
        "x.y`": 6,
        "OBJECT<": 7,
        "": 8,
        "source": 9,
    }
    bodies_df = bodies(
        colliding_doc,
        {"mixed": [1]},
        {"mixed": "one"},
        [{"n": 1}],
        "42",
        "{cut",
        '{"a": 1} x',
        None,
    )
    report = DocumentTables(dataset, "t").ingest_json(
        bodies_df.selectExpr("10 AS source", "body"), "append"
    )
    assert report.row_counts == {"t": 5, "t__items": 1, "t_malformed": 3}
    values = {
        value
        for row in collect_rows(dataset.read("t").drop("load_id", "row_id"))
        for value in row
    }
    assert values == {None, *range(1, 11), 42, "[1]", "one"}
    assert (
        DocumentTables(dataset, "empty")
        .ingest_json(bodies(), "append")
        .row_counts["empty"]
        == 0
    )


def test_merge_deletes_child_rows_of_arrays_missing_from_new_version(bodies, dataset):
    tables = DocumentTables(dataset, "t", key=["id"], version=["rev"])
    tables.ingest_json(
        bodies(
            {"id": "01", "rev": 1, "tags": ["a"]}, {"id": "1", "rev": 1, "tags": ["b"]}
        ),
        "merge",
    )
    tables.ingest_json(bodies({"id": "01", "rev": 10}, {"id": "01", "rev": 9}), "merge")
    assert_same_rows(dataset.read("t").select("id", "rev"), [("01", 10), ("1", 1)])
    assert collect_rows(dataset.read("t__tags"), "value") == [("b",)]
    with pytest.raises(ValueError, match="all loads of t name a key"):
        DocumentTables(dataset, "t").ingest_json(bodies({"id": "2"}), "append")


def test_missing_key_uses_default_and_explicit_null_is_preserved(bodies):
    items = [
        {"brand": None, "stock": 3},
        "no product",
        {"Brand": "other", "supplier": {"brand": "nested"}},
        {"brand": "É\n"},
    ]
    selected_df = products.select_product_columns(
        bodies({"products": items}, '{"products": [{}]', [], None),
        ["brand", "stock"],
        "?",
    )
    assert collect_rows(selected_df) == [(0, None, "3"), (2, "?", "?"), (3, "É\n", "?")]


def test_brand_prices_are_exact_and_sorted(bodies, tmp_path):
    prices = [
        ("a", 1.0),
        ("a", "1.01"),
        ("b", -1.005),
        (None, 3),
        ("N/A", 4),
        ("", "on request"),
    ]
    items = [{"brand": brand, "price": price} for brand, price in prices] + [
        {"price": 6}
    ]
    summary_df = products.summarize_brands(bodies({"products": items}), str(tmp_path))
    assert collect_rows(summary_df) == [
        ("N/A", 5.0),
        (None, 3.0),
        ("a", 1.01),
        ("b", -1.01),
        ("", None),
    ]
    written_records = [
        json.loads(line)
        for file in tmp_path.glob("products/*.json")
        for line in file.read_text().splitlines()
    ]
    assert {"brand": None, "price": "3"} in written_records


def test_later_load_upserts_payment_even_with_older_timestamp(spark, dataset):
    noon = parse_timestamp("2009-06-01 12:00:00")
    morning = parse_timestamp("2009-06-01 08:00:00")
    first_batch = [
        ("a", 1, 1, noon, "paid", Decimal(5)),
        ("b", 2, 1, noon, "booked", None),
        ("b", 3, 1, noon, "paid", None),
    ]
    second_batch = [
        ("a", 4, 2, morning, None, None),
        ("a", 5, 2, None, "x", None),
        ("b", 6, 2, None, "paid", None),
        (None, 7, 2, noon, "x", None),
    ]
    for load_no, changes in ((1, first_batch), (2, second_batch), (1, first_batch)):
        assert payments.upsert_payments(
            make_df(spark, PAYMENT_CHANGE_SCHEMA, changes * 2), dataset, load_no
        ) == 2 * (load_no - 1)
    assert_same_rows(
        payments.read_current_payments(dataset), [second_batch[0], second_batch[2]]
    )
    report_df = payments.build_merge_report(
        make_df(spark, PAYMENT_CHANGE_SCHEMA, first_batch + second_batch)
    )
    assert_same_rows(report_df, [(1, 3, 0, 2, 0, 0, 2), (2, 4, 1, 0, 1, 1, 2)])


def test_appends_vehicle_version_only_when_attributes_change(spark, dataset):
    schema = "vehicle_id bigint, plate string, garage string, vehicle_status string, seats int"
    exports = [[None, None], [], [None], ["north"], [None]]
    appended_counts = [
        vehicles.append_versions(
            make_df(spark, schema, [{"vehicle_id": 1, "garage": g} for g in garages]),
            dataset,
            load_no,
        )
        for load_no, garages in [*enumerate(exports, start=1), (4, exports[3])]
    ]
    assert appended_counts == [1, 0, 0, 1, 1, 0]
    history_df = vehicles.read_vehicle_history(dataset).select(
        "version_no", "load_no", "garage"
    )
    assert_same_rows(history_df, [(1, 1, None), (2, 4, "north"), (3, 5, None)])
