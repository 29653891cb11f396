"""Tests for WARC archiving. All pages and records defined here are synthetic."""

import gzip
import io
import zlib

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.support import generate_text, sha256, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    get_query_plan,
    collect_rows,
)
from tripmart.llm.expected_sql import ARCHIVED_PAGES
from tripmart.llm.queries import archived_pages
from tripmart.llm.warc import Archive, list_captures, warc_field
from tripmart.llm.warc_files import parse_records, read_warc, write_warc


def pages(spark, rows):
    return make_df(spark, "page_id long, url string, html string", rows)


def make_warc_record(fields, block):
    return b"WARC/1.0\r\n%s\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


def iter_gzip_members(folder):
    for file in folder.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data


def test_archived_pages_match_reference_sql(spark, tables):
    assert_matches_sql(archived_pages(spark, tables), tables, ARCHIVED_PAGES)


def test_deduplicates_payloads_and_writes_revisit_records_for_large_duplicates(
    spark, tmp_path
):
    large_html = "é" * 50
    small_html = "x" * 99
    forged_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    huge_html = generate_text(1, 800_000)
    rows = [
        (3, "c", large_html),
        (-1, "a", large_html),
        (None, "n", large_html),
        (4, "d", small_html),
        (5, "e", small_html),
        (5, "e", small_html),
    ]
    rows += [
        (6, None, None),
        (7, "", ""),
        (8, "h é\r\nWARC-Type: revisit", forged_header),
        (9, "i", huge_html),
    ]
    Archive.of_pages(with_clashing_columns(pages(spark, rows))).save(
        f"{tmp_path}/archive"
    )
    archive = Archive.load(spark, f"{tmp_path}/archive")
    assert_same_rows(
        archive.payloads,
        [
            (sha256(html), html.encode())
            for html in (large_html, small_html, forged_header, huge_html)
        ],
    )

    assert (
        sum(
            count
            for (count,) in collect_rows(
                write_warc(archive.records(), f"{tmp_path}/my files"), "records"
            )
        )
        == 10
    )
    responses = [
        (-1, large_html, "a"),
        (4, small_html, "d"),
        (5, small_html, "e"),
        (6, "", "about:blank"),
        (7, "", "about:blank"),
    ]
    responses += [
        (5, small_html, "e"),
        (8, forged_header, "h%20é%0D%0AWARC-Type:%20revisit"),
        (9, huge_html, "i"),
    ]
    expected = [
        (page_id, len(html.encode()), sha256(html), "response", None, uri)
        for page_id, html, uri in responses
    ]
    expected += [
        (page_id, 100, sha256(large_html), "revisit", -1, uri)
        for page_id, uri in [(3, "c"), (None, "n")]
    ]
    assert_same_rows(list_captures(read_warc(spark, f"{tmp_path}/my files")), expected)


def test_duplicate_rows_get_distinct_records(spark, tmp_path):
    pages_df = pages(
        spark,
        [(2, "a", generate_text(1))] * 3
        + [(3, "b", generate_text(1))] * 2
        + [(None, None, None)] * 2,
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    captures_df = archived_pages(spark, str(tmp_path)).select(
        "page_id", "record_type", "refers_to"
    )
    duplicates = [(2, "revisit", 2), (3, "revisit", 2), (None, "response", None)] * 2
    assert_same_rows(captures_df, [(2, "response", None), *duplicates])
    assert (
        Archive.of_pages(pages_df)
        .headers.select(warc_field(F.col("header"), "WARC-Record-ID"))
        .distinct()
        .count()
        == 7
    )


def test_external_records_round_trip_exactly_despite_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    response_fields = b"warc-type: response\r\nX-Odd: \xff\r\n folded\r\nContent-Type: application/http"
    records = [
        make_warc_record(
            response_fields, b"HTTP/1.0 200 OK\nAge: %d\n\n\x89PNG\0\r\n\r\n" % age
        )
        for age in (1, 2, 2)
    ]
    records += [
        make_warc_record(b"WARC-Type: warcinfo", b"a: b\r\n\r\nc"),
        make_warc_record(b"WARC-Type: metadata", b""),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[2:])))
    archive = Archive.of_records(read_warc(spark, str(tmp_path))).save(
        f"{tmp_path}/archive"
    )
    assert archive.payloads.count() == 2
    write_warc(
        archive.records().mapInArrow(
            fail_first_attempt, "header binary, payload binary"
        ),
        f"{tmp_path}/out",
    )
    assert sorted(iter_gzip_members(tmp_path / "out")) == sorted(records)
    with pytest.raises(FileExistsError):
        write_warc(archive.records(), f"{tmp_path}/out")


def test_rebuilds_records_from_bucketed_payloads_with_skewed_key(spark, tmp_path):
    records_df = spark.range(900).selectExpr(
        "binary(string(id)) AS header", "binary(string(id % 3 * id)) AS payload"
    )
    rebuilt_df = Archive.of_records(records_df).save(f"{tmp_path}/it's here").records()
    assert_same_rows(rebuilt_df, records_df)
    assert "Bucketed: true" in get_query_plan(rebuilt_df)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_corrupt_or_missing_payload_raises(spark):
    archive = Archive.of_pages(pages(spark, [(1, "a", "page")]))
    corrupt_payload = F.lit(b"paeg")
    for payloads_df in (
        archive.payloads.withColumn("payload", corrupt_payload),
        archive.payloads.limit(0),
    ):
        with pytest.raises(Exception, match="missing or damaged payload"):
            Archive(archive.headers, payloads_df).records().collect()
    with pytest.raises(Exception, match="wrong payload in record <urn:uuid:"):
        list_captures(
            archive.records().withColumn("payload", corrupt_payload)
        ).collect()


@pytest.mark.parametrize(
    "content",
    [b"HTTP/1.1 200", b"WARC/1.1\r\nA: b", make_warc_record(b"A: b", b"block")[:-6]],
)
def test_malformed_or_truncated_file_raises(content):
    with pytest.raises(ValueError, match="some.warc: a record"):
        list(parse_records(io.BytesIO(content), "some.warc"))


def test_empty_input_produces_no_records(spark, tmp_path):
    pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert (
        collect_rows(archived_pages(spark, str(tmp_path)), "page_id", "record_type")
        == []
    )
