import hashlib
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from tests.support import parse_timestamp, make_df, collect_rows
from tripmart.functions.json import json_fields, extract_json_objects
from tripmart.functions.keys import fingerprint, row_hash, surrogate_key
from tripmart.functions.money import exact_mean, exact_sum
from tripmart.functions.names import (
    make_unique_column_names,
    snake_case,
    snake_case_values,
)
from tripmart.functions.parsing import parse_as, safe_cast
from tripmart.functions.payments import payment_description
from tripmart.functions.times import (
    minutes_between,
    format_month,
    month_start,
    timestamp_from_epoch,
    timestamp_from_parts,
)
from tripmart.plans.adhoc import run_sql
from tripmart.sources.json import with_raw_json_values


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate ``expression`` for each of ``values``, supplied as the column ``v``."""
    return [
        row[0]
        for row in collect_rows(
            make_df(spark, f"v {data_type}", [(v,) for v in values]).select(expression)
        )
    ]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            LongType(),
            {"7": 7, " 007 ": 7, "+3": 3, "-0": 0},
            ["1.0", "x", "", "1 2", "7\n", "٣", "9" * 20, None],
        ),
        (IntegerType(), {"2147483647": 2147483647}, ["2147483648"]),
        (
            DoubleType(),
            {"8": 8, ".20": 0.2, "5.": 5, " -1e2": -100},
            ["NaN", "Infinity", "1f", "0x1p3", "1e999", "."],
        ),
        (DecimalType(38, 9), {"0.1": Decimal("0.1"), "1e3": 1000}, ["1e30", "1,5"]),
        (BooleanType(), {"true": True, " FALSE": False}, ["t", "1", "yes"]),
    ],
)
def test_strings_are_parsed_strictly(spark, data_type, readable, unreadable):
    actual = evaluate_expression(
        spark, "string", [*readable, *unreadable], parse_as("v", data_type)
    )
    assert actual == [*readable.values(), *(None for _ in unreadable)]


@pytest.mark.parametrize("data_type", [TimestampType(), TimestampNTZType()])
def test_timestamp_parsing_requires_valid_date_and_time(spark, data_type):
    dst_gap_timestamp = " 2019-03-10 02:30:00 "
    invalid = [
        "2009",
        "17:00:00",
        "2009-06-31 08:10:00",
        "2009-06-01 24:00:00",
        "2009-06-01T08:10:00",
        "2009-6-1 8:1:0",
    ]
    actual = evaluate_expression(
        spark, "string", [dst_gap_timestamp, *invalid], parse_as("v", data_type)
    )
    assert actual == [datetime(2019, 3, 10, 2, 30), *(None for _ in invalid)]


def test_safe_cast_rounds_half_away_from_zero(spark):
    rounded = safe_cast("v", DoubleType(), LongType())
    assert evaluate_expression(
        spark, "double", [2.5, -2.5, 1.4, 1e30, float("nan")], rounded
    ) == [3, -3, 1, None, None]


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2019-01-01 00:00:59", "2019-01-01 00:01:01", 1),
        ("2019-01-01 00:00:01", "2019-01-01 00:00:59", 0),
        ("2019-01-01 00:01:01", "2019-01-01 00:00:59", -1),
        ("2019-03-10 01:59:00", "2019-03-10 03:00:00", 61),
        ("1969-12-31 23:59:59", "1970-01-01 00:00:00", 1),
        (None, "2019-01-01 00:00:00", None),
    ],
)
def test_minutes_between_counts_minute_boundaries(spark, start, end, minutes):
    trip_df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(parse_timestamp(start), parse_timestamp(end))],
    )
    assert trip_df.select(minutes_between("a", "b")).first()[0] == minutes


def test_month_functions_ignore_session_time_zone(spark):
    timestamps = [
        parse_timestamp("2019-03-01 00:00:00"),
        parse_timestamp("2019-03-31 23:59:59"),
    ]
    assert (
        evaluate_expression(spark, "timestamp_ntz", timestamps, month_start("v"))
        == [datetime(2019, 3, 1)] * 2
    )
    assert (
        evaluate_expression(spark, "timestamp_ntz", timestamps, format_month("v", "_"))
        == ["2019_03"] * 2
    )
    assert evaluate_expression(
        spark, "date", [date(2041, 12, 9)], format_month("v")
    ) == ["2041-12"]


def test_timestamp_from_parts_and_epoch(spark):
    from_parts = evaluate_expression(
        spark,
        "string",
        ["2009-06-14", "2009-02-30", ""],
        timestamp_from_parts("v", F.lit("23:23:00")),
    )
    assert from_parts == [datetime(2009, 6, 14, 23, 23), None, None]
    from_epoch = evaluate_expression(
        spark,
        "bigint",
        [0, 253402300799, -1, 1245021780000, 2**63 - 1],
        timestamp_from_epoch("v"),
    )
    assert from_epoch == [
        datetime(1970, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59),
        None,
        None,
        None,
    ]


@settings(max_examples=10)
@given(
    st.lists(st.decimals("-999999999.99", "999999999.99", places=2), min_size=1),
    st.lists(st.decimals("-9999", "9999", places=9)),
)
def test_exact_sum_of_doubles_matches_decimal_sum(spark, cent_amounts, subcent_amounts):
    amounts_df = make_df(
        spark,
        "v double",
        [(float(amount),) for amount in cent_amounts + subcent_amounts] + [(None,)],
    )
    assert amounts_df.agg(exact_sum(amounts_df, "v")).first()[0] == sum(
        cent_amounts + subcent_amounts
    )


def test_exact_sum_and_mean_return_null_for_all_null_input(spark):
    for data_type in ("double", "decimal(12, 2)"):
        amounts_df = make_df(spark, f"v {data_type}", [(None,)])
        agg_df = amounts_df.agg(exact_sum(amounts_df, "v"), exact_mean(amounts_df, "v"))
        assert [data_type for _, data_type in agg_df.dtypes] == [
            "decimal(38,9)",
            "double",
        ]
        assert collect_rows(agg_df) == [(None, None)]


def test_row_hash_uses_canonical_value_format(spark):
    df = make_df(
        spark,
        "a string, b timestamp_ntz, c double, d double, e double",
        [(None, parse_timestamp("2019-03-10 02:30:00"), 0.2, 1e7, -0.0)],
    )
    expected_hash = hashlib.md5(b"2019-03-10 02:30:000.2010000000.000.00")
    hashes_df = df.select(row_hash(df.schema), row_hash(df.schema, binary=True))
    assert collect_rows(hashes_df) == [
        (expected_hash.hexdigest(), expected_hash.digest())
    ]


def test_row_hash_needs_separator_to_avoid_concatenation_collisions(spark):
    routes_df = make_df(spark, "a string, b string", [("1", "23"), ("12", "3")])
    assert routes_df.select(row_hash(routes_df.schema)).distinct().count() == 1
    assert (
        routes_df.select(row_hash(routes_df.schema, separator="|")).distinct().count()
        == 2
    )


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    keys = evaluate_expression(
        spark, "string", [None, ""], surrogate_key(F.lit(2), "v")
    )
    assert keys == [
        hashlib.md5(b"2-_null_").hexdigest(),
        hashlib.md5(b"2-").hexdigest(),
    ]


def test_fingerprint_ignores_column_order_and_null_columns(spark):
    df = make_df(
        spark,
        "a string, b string, c string",
        [("x", None, None), (None, "x", None), ("x", "", None)],
    )
    fingerprints = collect_rows(
        df.select(fingerprint(df, ["a", "b"]), fingerprint(df, ["c", "b", "a"]))
    )
    assert all(subset_hash == full_hash for subset_hash, full_hash in fingerprints)
    assert len(set(fingerprints)) == 3


def test_payment_description_in_dataframes_and_sql(spark):
    expected = ["Credit card", "Unknown", "Voided trip", "EMPTY", "EMPTY"]
    assert (
        evaluate_expression(spark, "int", [1, 5, 6, 7, None], payment_description("v"))
        == expected
    )
    codes_df = make_df(spark, "number int, text string", [(2, "x"), (None, " 4")])
    descriptions_df = run_sql(
        spark,
        "SELECT payment_description(number), payment_description(text) FROM codes",
        {"codes": codes_df},
    )
    assert collect_rows(descriptions_df) == [("Cash", "EMPTY"), ("EMPTY", "Dispute")]


def test_snake_case_converts_names_and_column_values(spark):
    names = {
        "Trip_Dropoff_DateTime": "trip_dropoff_date_time",
        "isShared": "is_shared",
        "a1B c-É": "a1_b_c__",
        "ID": "id",
    }
    assert [snake_case(name) for name in names] == list(names.values())
    assert evaluate_expression(spark, "string", names, snake_case_values("v")) == list(
        names.values()
    )


def test_column_name_collisions_are_resolved_independently_of_order():
    fields = ["tipAmt", "tip_amt", "row_id", ""]
    names = make_unique_column_names(fields, reserved={"row_id"})
    assert names[1] == "tip_amt"
    assert len({*names, "row_id", ""}) == 6
    assert make_unique_column_names(fields[::-1], reserved={"row_id"}) == names[::-1]


def test_extract_json_objects_requires_well_formed_array(spark):
    # Synthetic payloads that lenient parsers accept.
    invalid = [
        "[1] trailing",
        "[{}",
        "[1,]",
        "[{'a': 1}]",
        "[NaN]",
        "[01]",
        '{"a": 1}',
        "null",
        "",
        "[]]",
        None,
    ]
    invalid += [
        '[],"error":"timeout"',
        '[],"value":[]',
        "[]}",
        "[],[]",
        "[01.5]",
        "[{1.5: 2}]",
        "[1.]",
        '[1.5"]',
    ]
    assert evaluate_expression(spark, "string", invalid, extract_json_objects("v")) == [
        None
    ] * len(invalid)
    assert evaluate_expression(
        spark, "string", ["[ ]\n", '[{"a": 1.0}, null, 3]'], extract_json_objects("v")
    ) == [
        [],
        ['{"a":1.0}', None, None],
    ]


def test_extract_json_objects_returns_null_for_non_object_elements(spark):
    elements = [{"a": 1}, {}, "{text}", [{}], 3, '{"brand":"ghost"}', "{}"]
    body = json.dumps({"products": elements, "more": {"products": [1]}}, indent=2)
    is_object = F.transform(
        extract_json_objects("v", "products"), lambda element: element.isNotNull()
    )
    assert evaluate_expression(
        spark,
        "string",
        [body, r'{"products": ["\u007b}"]}', '{"products": 3}', "{}"],
        is_object,
    ) == [
        [True, True, False, False, False, False, False],
        [False],
        None,
        None,
    ]


def test_json_extraction_preserves_numbers_and_strings_verbatim(spark):
    values = [
        "1.50",
        "12345678.9",
        "1e3",
        "-0",
        "-12",
        "1" * 30,
        '[0.10,{"a":2.0,"{":"{3.0,"}]',
    ]
    strings = ["1.50,", '{"a": 1.50}', 'x"{\\', ""]
    bodies = [f'[{{"{{k": {value}}}]' for value in (*values, *map(json.dumps, strings))]
    assert (
        evaluate_expression(
            spark, "string", bodies, json_fields(extract_json_objects("v")[0])["{k"]
        )
        == values + strings
    )


def test_json_path_extraction_preserves_raw_values(spark):
    values = [
        "1.50",
        "1e3",
        "-0",
        "0",
        "12",
        "1e999",
        "-1e999",
        "true",
        "[0.10]",
        '{"a":2.0}',
        "1." + "1" * 1200,
    ]
    strings = [" a ", "1.50", "Infinity", "", None]
    expected_by_json = {value: value for value in values} | {
        json.dumps(text): text for text in strings
    }
    # Synthetic records that lack the paths or are not JSON objects.
    unmatched_records = [
        '{"K": 1, "a": {"b": 3}}',
        '{"a": null}',
        '{"a": [{"b": {"k": 1}}]}',
        "{}",
        '{"k": 1',
        None,
    ]
    records = [
        f'{{"k": {value}, "a": {{"b": {{"k": {value}}}}}}}'
        for value in expected_by_json
    ] + unmatched_records
    result_df = with_raw_json_values(
        make_df(spark, "record string", [(r,) for r in records]),
        {"own": "k", "deep": "a.b.k"},
    )
    expected = [*expected_by_json.values(), *[None] * len(unmatched_records)]
    assert collect_rows(result_df) == list(
        zip(records, expected, expected, strict=True)
    )


def test_json_fields_preserves_decimal_literals_verbatim(spark):
    int_part, frac_part = (
        f"substr(string(abs(xxhash64(id, {n}))), 1, 1 + id % {n})" for n in (9, 11)
    )
    df = spark.range(100_000).selectExpr(
        f"concat(if(id % 5 = 0, '0', {int_part}), '.', reverse({frac_part})) AS n"
    )
    assert df.filter(
        json_fields(F.format_string('{"k":%s}', "n"))["k"] != F.col("n")
    ).isEmpty()


def test_exact_sum_handles_totals_exceeding_int64_cents(spark):
    amounts_df = spark.range(1000).select(F.lit(1e15).alias("amount"))
    assert amounts_df.agg(exact_sum(amounts_df, "amount")).first()[0] == 10**18
