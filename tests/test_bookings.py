import json
import re
from collections import defaultdict
from datetime import datetime
from itertools import count

import pytest

from tests.support import (
    assert_same_rows,
    data_dir,
    make_pull_responses,
    make_recorded_pages,
    collect_rows,
    run_duckdb,
)
from tripmart.jobs.bookings import read_bookings_with_bags, load_new_records
from tripmart.jobs.queries import api_nested_incremental
from tripmart.jobs.ride_api import INITIAL_WATERMARK
from tripmart.operators.cursor import Cursor


def make_booking(key, day, **fields):
    return {
        "record_hash": key,
        "time": {"dropoff": f"2009-06-{day} 00:00:00"},
        **fields,
    }


def test_loads_full_records_past_watermark_with_schema_evolution(
    spark, dataset, monkeypatch
):
    first_batch = [
        make_booking("early", 14),
        make_booking("a", 15, shiftStart="0700", Fare={"Total_Amt": 7}),
        make_booking("b", 16),
    ]
    passengers = [
        None,
        {"name": "Ann", "bags": [{"weightKg": "heavy"}, {"weightKg": 2.5}]},
    ]
    booking_at_watermark = make_booking(
        "c", 16, Fare={"Total_Amt": 7.5}, passengers=passengers, promoCodes=[{}, None]
    )
    source = make_recorded_pages(
        spark,
        make_pull_responses(1, 1, first_batch, []),
        make_pull_responses(
            1,
            2,
            [make_booking("a", 16), first_batch[2], booking_at_watermark, "text"],
            [],
        ),
    )

    def load():
        load_new_records(
            source,
            dataset,
            "bookings",
            "time.dropoff",
            INITIAL_WATERMARK,
            "record_hash",
        )

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Cursor, "advance")
        load()
    assert not dataset.has_table("bookings")
    load()
    load()

    columns = "record_hash load_id shift_start fare__total_amt promo_count name bag_idx weight_kg".split()
    expected = [
        ("a", 1, "0700", 7.0, 0, None, None, None),
        ("b", 1, None, None, 0, None, None, None),
    ]
    expected += [
        ("c", 2, None, 7.5, 2, *bag)
        for bag in [(None, None, None), ("Ann", 0, None), ("Ann", 1, 2.5)]
    ]
    assert_same_rows(
        read_bookings_with_bags(dataset, "bookings").select(*columns), expected
    )
    assert set(collect_rows(dataset.read("bookings_state"), "mark")) == {
        (datetime(2009, 6, 16),)
    }


def test_recorded_bookings_match_reference_implementation(spark):
    tables = data_dir("sf0.001")
    valid_pages_sql = "SELECT feed_id, run_no, page_no, body FROM booking_api_pages WHERE http_status = 200 AND json_valid(body)"
    pulls = defaultdict(dict)
    for feed_id, run_no, page_no, body in run_duckdb(
        tables, f"{valid_pages_sql} ORDER BY attempt"
    )[1]:
        if isinstance(page := json.loads(body), list):
            pulls[feed_id, run_no].setdefault(page_no, page)

    watermarks = defaultdict(lambda: datetime(2009, 6, 15))
    loaded_keys = defaultdict(set)
    expected = []
    for (feed_id, run_no), pages in sorted(pulls.items()):
        end_page = next(page_no for page_no in count(1) if not pages.get(page_no))
        records = [
            r
            for page_no in range(1, end_page)
            for r in pages[page_no]
            if isinstance(r, dict) and end_page in pages
        ]
        watermark = watermarks[feed_id]
        existing_keys = set(loaded_keys[feed_id])
        for record in records:
            dropoff, key = _extract_value(
                record, "time.dropoff", _parse_timestamp
            ), record.get("record_hash")
            if dropoff and (
                dropoff > watermark
                or (dropoff == watermark and key not in existing_keys)
            ):
                watermarks[feed_id] = max(watermarks[feed_id], dropoff)
                loaded_keys[feed_id].add(key)
                expected += [
                    (feed_id, run_no, key, dropoff, *values)
                    for values in _flatten_booking(record)
                ]
    assert expected
    assert_same_rows(api_nested_incremental(spark, tables), expected)


def _parse_timestamp(text):
    return (
        datetime.fromisoformat(text)
        if re.fullmatch(r"[\d-]{10} [\d:]{8}", text)
        else None
    )


def _extract_value(record, path, convert=str):
    for key in path.split("."):
        record = record.get(key) if isinstance(record, dict) else None
    try:
        return (
            None
            if record is None
            else convert(record if isinstance(record, str) else json.dumps(record))
        )
    except ValueError:
        return None


def _flatten_booking(record):
    field_types = {
        "Fare.Total_Amt": float,
        "shiftStart": str,
        "cab.modelYear": int,
        "payment.method": str,
    }
    booking_values = (
        *(
            _extract_value(record, path, field_type)
            for path, field_type in field_types.items()
        ),
        len(record.get("promoCodes") or ()),
    )
    for passenger_idx, passenger in list(enumerate(record.get("passengers") or ())) or [
        (None, None)
    ]:
        passenger_values = (
            passenger_idx,
            _extract_value(passenger, "name"),
            _extract_value(passenger, "isMember", {"true": True, "false": False}.get),
        )
        for bag_idx, bag in list(enumerate((passenger or {}).get("bags") or ())) or [
            (None, None)
        ]:
            yield *booking_values, *passenger_values, bag_idx, _extract_value(
                bag, "weightKg", float
            )
