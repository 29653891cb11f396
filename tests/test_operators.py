import statistics
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, parse_timestamp, make_df, collect_rows
from tripmart.operators import batches
from tripmart.operators.dedup import first_per_key, latest_per_key
from tripmart.operators.filters import (
    filter_date_range,
    filter_timestamp_range,
    filter_months,
    preview,
)
from tripmart.operators.history import build_validity_ranges
from tripmart.operators.inference import (
    conform_to_schema,
    infer_type_name,
    align_to_table_schema,
    coalesce_variant_columns,
)
from tripmart.operators.lines import LineParser, bad_lines
from tripmart.operators.merge import (
    KeyViolations,
    find_key_violations,
    get_rows_to_insert,
)
from tripmart.operators.ordinal import with_ordinal
from tripmart.operators.profile import profile_columns
from tripmart.operators.quality import (
    AcceptedValues,
    NonNegative,
    NotNull,
    Relationships,
    Unique,
    run_checks,
)
from tripmart.operators.quantiles import lower_median

SCHEMA = (
    StructType()
    .add("name", "string")
    .add("seen", "timestamp_ntz")
    .add("seats", "integer")
    .add("fare", "double")
)


def test_deduplication_treats_null_keys_as_equal(spark):
    df = make_df(
        spark,
        "k string, v int",
        [("a", 2), ("a", 1), ("a", 1), ("a", None), (None, 4), (None, 3)],
    )
    assert_same_rows(
        first_per_key(df, ["k"], [F.asc_nulls_last("v")]), [("a", 1), (None, 3)]
    )
    assert_same_rows(latest_per_key(df, ["k"], ["v"]), [("a", 2), (None, 4)])


def test_insert_only_merge_keeps_duplicates_within_batch(spark):
    batch_df = make_df(spark, "id string", [("new",), ("new",), ("old",)])
    assert (
        collect_rows(
            get_rows_to_insert(
                batch_df, make_df(spark, "id string", [("old",), ("old",)]), ["id"]
            )
        )
        == [("new",)] * 2
    )


@settings(max_examples=5)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(1, 4)), min_size=8))
def test_multi_batch_merge_matches_sequential_merges(spark, rows):
    merged_rows = [(3, 0)]
    for batch in range(1, 5):
        existing_keys = {key for key, _ in merged_rows}
        merged_rows += [
            row for row in rows if row[1] == batch and row[0] not in existing_keys
        ]
    source_df = make_df(spark, "k int, batch int", rows)
    target_df = make_df(spark, "k int", [(3,), (9,)])
    assert_same_rows(
        get_rows_to_insert(source_df, target_df, ["k"], "batch"), merged_rows[1:]
    )


def test_primary_key_violations_are_counted_by_reason(spark):
    def make_keys_df(*values):
        return make_df(spark, "k string", [(value,) for value in values])

    violations = find_key_violations(
        make_keys_df(None, None, "twice", "twice", "stored", "fine"),
        make_keys_df("stored", "other"),
        ["k"],
    )
    assert violations == KeyViolations(keyless_rows=2, repeated_keys=1, stored_keys=1)
    assert not find_key_violations(
        make_keys_df("a", "A", "a "), make_keys_df("b"), ["k"]
    )
    assert not find_key_violations(make_keys_df(), make_keys_df(), ["k"])


def test_date_range_includes_full_end_day_unlike_timestamp_range(spark):
    timestamps = [
        "2024-02-29 23:59:59",
        "2024-03-01 00:00:00",
        "2024-03-15 00:00:00",
        "2024-03-15 00:00:01",
        "2024-03-16 00:00:00",
    ]
    df = make_df(
        spark, "t timestamp_ntz", [(parse_timestamp(ts),) for ts in [*timestamps, None]]
    )
    assert filter_date_range(df, "t", date(2024, 3, 1), date(2024, 3, 15)).count() == 3
    assert (
        filter_timestamp_range(
            df, "t", datetime(2024, 3, 1), datetime(2024, 3, 15)
        ).count()
        == 2
    )


@pytest.mark.parametrize("years", [range(0), range(2001, 2003), range(1950, 2050)])
def test_filter_months_handles_non_contiguous_months(spark, years):
    months = [date(year, month, 1) for year in years for month in (1, 2, 4, 12)]
    timestamps = [
        datetime(2001, month, day) for month in range(1, 13) for day in (1, 28)
    ]
    df = make_df(spark, "t timestamp_ntz", [(ts,) for ts in [*timestamps, None]])
    expected = [(ts,) for ts in timestamps if ts.date().replace(day=1) in months]
    assert_same_rows(filter_months(df, "t", months), expected)
    assert_same_rows(filter_months(df, "t", [*months, None]), [*expected, (None,)])


def test_preview_breaks_ties_by_every_column(spark):
    df = make_df(
        spark, "a string, t int", [("b", 1), (None, 1), ("a", None), ("B", 1), ("B", 1)]
    ).repartition(3)
    assert collect_rows(preview(df, 4, ["t"])) == [
        ("B", 1),
        ("B", 1),
        ("b", 1),
        (None, 1),
    ]


def test_ordinals_have_no_gaps_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = (
        spark.range(300)
        .selectExpr("if(id % 3 = 0, NULL, 'large') AS file", "-id AS line")
        .repartition(5)
    )
    numbered_rows = collect_rows(with_ordinal(df, "n", ["line"], ["file"]))
    for file, size in ((None, 100), ("large", 200)):
        assert [
            n
            for _, n in sorted(
                (line, n) for name, line, n in numbered_rows if name == file
            )
        ] == list(range(size))
    assert_same_rows(
        with_ordinal(df, "n", ["line"]).select("line", "n"),
        [(n - 299, n) for n in range(300)],
    )


def test_line_parser_casts_fields_by_position(spark):
    lines_df = make_df(
        spark,
        "line_text string",
        [(' "a ,2019-01-01 00:00:00 , 007,.20',), (",,,",), ("a,,1,2,extra",)],
    )
    valid_rows = [
        (' "a ', datetime(2019, 1, 1), 7, 0.2, False),
        (None, None, None, None, False),
    ]
    assert collect_rows(LineParser(SCHEMA)(lines_df).drop("line_text")) == [
        *valid_rows,
        (None, None, None, None, True),
    ]
    assert collect_rows(
        LineParser(SCHEMA, allow_surplus=True)(lines_df).drop("line_text")
    ) == [*valid_rows, ("a", None, 1, 2, False)]


def test_line_parser_enforces_source_schema_regardless_of_storage_types(spark):
    storage_schema = StructType.fromDDL(
        "name string, seen timestamp_ntz, seats string, fare decimal(38, 9)"
    )
    lines_df = make_df(
        spark, "line_text string", [(",, 01,",), (",,x,",), (",,3000000000,",)]
    )
    assert collect_rows(
        LineParser(SCHEMA, stored_as=storage_schema)(lines_df).filter("NOT is_bad"),
        "seats",
    ) == [(" 01",)]


def test_find_bad_lines_reports_error_reason(spark):
    # Synthetic lines, one for each failure mode.
    errors_by_line = {
        "": ("short", 1, None),
        "a,never,1": ("short", 3, None),
        "a,never,1,2,": ("long", 5, None),
        "a,2019-02-30 00:00:00,x,2": ("mistyped", 4, "seen"),
        "a,,1.0,2": ("mistyped", 4, "seats"),
        "a,,-,2": ("mistyped", 4, "seats"),
        "a,, ,2": ("mistyped", 4, "seats"),
        "a,,1,1e999": ("mistyped", 4, "fare"),
        "a,,1,1.2.3": ("mistyped", 4, "fare"),
    }
    lines_df = make_df(
        spark, "line_text string", [(line,) for line in [*errors_by_line, "fine,,1,2"]]
    )
    assert_same_rows(
        bad_lines(lines_df, SCHEMA),
        [(line, *error) for line, error in errors_by_line.items()],
    )


def test_single_mismatched_value_widens_inferred_type(spark):
    values_by_type = {
        "bigint": ["2009", " -3", None],
        "double": ["1", "1.0"],
        "boolean": ["true", "False"],
        "timestamp": ["2009-06-14 23:23:00"],
        "string": ["1", "two"],
    }
    cases = [
        *values_by_type.items(),
        ("double", ["9" * 20]),
        ("string", ["23:23:00"]),
        ("string", [None]),
        ("string", ["1", ""]),
    ]
    rows = [
        (case_id, expected, text)
        for case_id, (expected, texts) in enumerate(cases)
        for text in texts
    ]
    inferred_df = (
        make_df(spark, "case int, expected string, text string", rows)
        .groupBy("case", "expected")
        .agg(infer_type_name("text"))
    )
    assert all(
        expected == inferred for _, expected, inferred in collect_rows(inferred_df)
    )


def test_type_mismatches_are_routed_to_variant_columns(spark):
    batch_df = make_df(
        spark,
        "n string, t double, flag string, note string",
        [("1", 2.5, "true", "7"), ("1.5", None, None, "8")],
    )
    aligned_df = align_to_table_schema(
        batch_df, StructType.fromDDL("n bigint, t string"), detect=["flag"]
    )
    assert aligned_df.columns == ["n", "t", "flag", "note", "n__double"]
    assert collect_rows(aligned_df) == [
        (1, "2.5", True, "7", None),
        (None, None, None, "8", 1.5),
    ]


def test_schema_alignment_preserves_leading_zeros_and_round_trips(spark):
    rows = [("0700", "7", "2019-03-10 02:30:00"), ("1700", "07", "later")]
    table_schema = StructType.fromDDL("n bigint, t timestamp")
    aligned_df = align_to_table_schema(
        make_df(spark, "code string, n string, t string", rows),
        table_schema,
        detect=["code"],
    )
    assert (
        collect_rows(
            coalesce_variant_columns(
                aligned_df, StructType.fromDDL("code string, n string, t string")
            )
        )
        == rows
    )


def test_conform_to_schema_matches_columns_case_insensitively(spark):
    df = make_df(spark, "Zone string, Extra int", [("12.0", 1), ("far", 2)])
    assert collect_rows(
        conform_to_schema(df, StructType.fromDDL("shared boolean, zone double"))
    ) == [(None, 12.0), (None, None)]


def test_quality_check_failure_counts_match_failing_rows(spark):
    df = make_df(
        spark, "v bigint", [(v,) for v in (1, 1, 1, 2, 2, -3, 9, 9, None, None)]
    )
    parent_df = make_df(spark, "id double", [(1.0,), (1.0,), (2.5,), (None,)])
    failures_by_check = {
        Unique("v"): 3,
        NotNull("v", severity="warn"): 2,
        NonNegative("v"): 1,
        AcceptedValues("v", [1, 2]): 2,
        AcceptedValues("v", [1, 2, -3, 9]): 0,
        Relationships("v", parent_df, "id"): 5,
    }
    assert [check.offenders(df).count() for check in failures_by_check] == list(
        failures_by_check.values()
    )
    report = collect_rows(
        run_checks(df, "model", list(failures_by_check)),
        "failures",
        "status",
        "rows_checked",
    )
    assert report == [
        (n, check.severity if n else "pass", 10)
        for check, n in failures_by_check.items()
    ]
    assert set(
        collect_rows(
            run_checks(df.limit(0), "model", list(failures_by_check)),
            "failures",
            "status",
        )
    ) == {(0, "pass")}


def test_profile_includes_all_null_columns(spark):
    profile_df = profile_columns(
        make_df(spark, "`a.b` string, c int", [("", None), (None, None)]), "t"
    )
    assert collect_rows(profile_df) == [
        ("t", "a.b", 1, "string", 1, 2),
        ("t", "c", 2, "int", 0, 2),
    ]


@settings(max_examples=5)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-3, 3)), min_size=4))
def test_lower_median(spark, rows):
    expected = [
        (key, statistics.median_low(v for k, v in rows if k == key))
        for key in {key for key, _ in rows}
    ]
    assert_same_rows(
        lower_median(make_df(spark, "k int, v int", [*rows, (0, None)]), ["k"], "v"),
        expected,
    )


def test_validity_ranges_close_on_changed_value_or_missing_key(spark):
    snapshot_rows = [
        (1, 10, "a"),
        (1, 10, "a"),
        (1, 20, "a"),
        (1, 30, "A"),
        (1, 50, "a"),
        (2, 10, None),
        (2, 30, None),
        (2, 50, None),
    ]
    ranges_df = build_validity_ranges(
        make_df(spark, "id int, load int, v string", snapshot_rows),
        ["id"],
        ["v"],
        "load",
    )
    closed_ranges = [
        (1, 10, 30, False, "a"),
        (1, 30, 50, False, "A"),
        (2, 10, 20, False, None),
    ]
    assert_same_rows(
        ranges_df, [*closed_ranges, (1, 50, None, True, "a"), (2, 30, None, True, None)]
    )


def test_get_batch_numbers_rejects_high_cardinality_column(spark, monkeypatch):
    monkeypatch.setattr(batches, "MOST_BATCHES", 3)
    assert batches.get_batch_numbers(spark.range(3), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="does not number batches"):
        batches.get_batch_numbers(spark.range(4), "id")
