"""A content-addressed web archive that reconstructs WARC records byte for byte.

A record consists of a ``header`` (all bytes before the payload) and a ``payload``. The archive stores each
distinct payload once, keyed by its SHA-256, and the exact headers in a separate table. Records are reconstructed
with a join, and every payload is verified against its digest on read. Stored payloads are bucketed by digest, so
the join shuffles only the headers.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.documents import sanitize_text
from tripmart.llm.tasks import eager_shuffle_cleanup, stored
from tripmart.operators.joins import join_on_key
from tripmart.operators.sizing import broadcast_if_small
from tripmart.storage import StoragePath

# Constants defined by the WARC 1.1 standard.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http;msgtype=response"
_DIGEST_LABEL = "sha256:"
_LINE_END = "\r\n"
# Extension field linking a record to its source row.
_PAGE_ID_FIELD = "WARC-Page-ID"

_BUCKET_COUNT_FILE = "buckets.txt"
# Skew threshold: a payload with more records bypasses the bucketed join, so that many tasks can rebuild them.
_RECORDS_PER_PAYLOAD = 200


@dataclass(frozen=True)
class Archive:
    """WARC records stored as a header table and a deduplicated payload table.

    ``headers`` has ``header, digest`` per record, with a null digest if there is no payload.
    ``payloads`` has ``digest, payload``.
    """

    headers: DataFrame
    payloads: DataFrame

    @classmethod
    def of_records(cls, records: DataFrame) -> Archive:
        """Build an archive from ``header, payload`` rows, keeping duplicates and treating null payloads as empty."""
        digest = F.when(F.length("payload") > 0, _digest(F.col("payload")))
        return cls(
            records.select("header", digest.alias("digest")),
            _deduplicate_payloads(records.select("payload")),
        )

    @classmethod
    def of_pages(
        cls,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
    ) -> Archive:
        """Build an archive with one record per ``page_id, url, html`` row, dated ``captured_at`` (default: now).

        Among identical payloads of at least ``min_revisit_bytes`` bytes, the smallest id becomes the response record
        and the others become revisit records. Null ids sort last, and ties are broken by URL. Null html is treated as
        empty, and a null URL as ``about:blank``. Duplicate rows each get a record with a unique id. Other columns are
        ignored.
        """
        payload = sanitize_text("html").cast("binary")
        metadata = (
            _encode_uri(F.col("url")).alias("uri"),
            _digest(payload).alias("digest"),
            F.length(payload).alias("size"),
        )
        # Row ids are assigned once, on materialization, so downstream task retries produce the same record ids.
        row_id = F.monotonically_increasing_id().alias("serial")
        captures = stored(
            pages.select(F.col("page_id").cast("long"), *metadata, row_id)
        )
        captures = captures.withColumn(
            "own", F.struct(F.isnull("page_id"), "page_id", "uri", _record_id())
        )
        originals = (
            captures.filter(F.col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("own").alias("first"))
        )
        revisit_target = F.when(F.col("first.id") != F.col("own.id"), F.col("first"))
        captures = join_on_key(captures, originals, ["digest"], "left").withColumn(
            "revisited", revisit_target
        )
        warc_date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        digest = F.when(F.isnull("revisited") & (F.col("size") > 0), F.col("digest"))
        headers = captures.select(
            _build_header(warc_date).cast("binary").alias("header"),
            digest.alias("digest"),
        )
        return cls(
            headers, _deduplicate_payloads(pages.select(payload.alias("payload")))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Archive:
        """Load an archive from a directory written by :meth:`save`."""
        directory = StoragePath(spark, path)
        with _temp_payload_table(
            spark, directory, int((directory / _BUCKET_COUNT_FILE).read_text())
        ) as table:
            return cls(spark.read.parquet(f"{directory}/headers"), spark.table(table))

    def save(self, path: str) -> Archive:
        """Write both tables as Parquet to a new directory and return the reloaded archive."""
        spark = self.headers.sparkSession
        directory = StoragePath(spark, path)
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if directory.names():
            raise FileExistsError(directory.uri)
        with eager_shuffle_cleanup(spark), _temp_payload_table(
            spark, directory, num_buckets
        ) as table:
            self.payloads.select("digest", "payload").write.insertInto(table)
            self.headers.write.parquet(f"{directory}/headers", compression="zstd")
        # Write this file last so that an incomplete archive cannot be loaded.
        (directory / _BUCKET_COUNT_FILE).create_text(str(num_buckets))
        return self.load(spark, path)

    def records(self) -> DataFrame:
        """Reconstruct ``header, payload`` for every record. A missing or corrupt payload fails the job."""
        headers = self.headers.filter("digest IS NOT NULL")
        key = ["digest"]
        ref_counts = headers.groupBy(key).count()
        hot_keys = broadcast_if_small(
            stored(ref_counts.filter(F.col("count") > _RECORDS_PER_PAYLOAD).select(key))
        )
        bucketed = join_on_key(headers, hot_keys, key, "left_anti").join(
            self.payloads.hint("merge"), key, "left"
        )
        hot_payloads = self.payloads.join(hot_keys, key, "left_semi")
        skewed = join_on_key(
            join_on_key(headers, hot_keys, key, "left_semi"), hot_payloads, key, "left"
        )

        is_valid = _digest(F.col("payload")) == F.col("digest")
        payload = F.when(is_valid, F.col("payload")).otherwise(
            _raise_error("missing or damaged payload ", F.col("digest"))
        )
        header_only = self.headers.filter("digest IS NULL").select("header", F.lit(b""))
        return (
            bucketed.unionByName(skewed)
            .select("header", payload.alias("payload"))
            .union(header_only)
        )


def warc_field(header: Column, name: str) -> Column:
    """Extract a WARC header field, or null if absent. The HTTP header that follows is ignored."""
    fields = F.substring_index(header.cast("string"), _LINE_END * 2, 1)
    return F.nullif(
        F.regexp_extract(fields, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def list_captures(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, uri`` for all responses and revisits.

    Size and SHA-256 are computed from the payload. A revisit uses the payload of the response whose page id is
    ``refers_to``; both values are null if that response is not in ``records``. A payload that does not match the
    SHA-256 declared in a header fails the job.
    """
    field_map = {
        "id": "WARC-Record-ID",
        "record_type": "WARC-Type",
        "uri": "WARC-Target-URI",
        "page": _PAGE_ID_FIELD,
    }
    field_map |= {"target": "WARC-Refers-To", "declared": "WARC-Payload-Digest"}
    metadata = F.struct(
        F.length("payload").cast("long").alias("size"),
        _digest(F.col("payload")).alias("digest"),
    )
    fields = (
        warc_field(F.col("header"), field).alias(name)
        for name, field in field_map.items()
    )
    parsed = stored(records.select(*fields, metadata.alias("own"))).withColumn(
        "page", F.col("page").try_cast("long")
    )
    responses = parsed.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "id AS target", "page AS refers_to", "own AS full"
    ).dropna(subset="target")
    revisits = parsed.filter("record_type = 'revisit'")
    revisits = join_on_key(
        revisits, originals.dropDuplicates(["target"]), ["target"], "left"
    )
    captures = revisits.unionByName(
        responses.withColumn("full", F.col("own")), allowMissingColumns=True
    )
    declared_digest = F.regexp_substr(
        F.lower("declared"), F.lit(f"(?<=^{_DIGEST_LABEL})[0-9a-f]{{64}}$")
    )
    digest = F.when(
        declared_digest != F.col("full.digest"),
        _raise_error("wrong payload in record ", F.col("id")),
    )
    return captures.select(
        F.col("page").alias("page_id"),
        F.col("full.size").alias("payload_bytes"),
        digest.otherwise(F.col("full.digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "uri",
    )


@contextmanager
def _temp_payload_table(
    spark: SparkSession, directory: StoragePath, num_buckets: int
) -> Iterator[str]:
    """Temporarily register the payloads as an external table and yield its name.

    Spark supports bucketing only through the catalog. The files remain after the table is dropped.
    """
    table = f"payloads_{uuid4().hex}"
    location = f"{directory}/payloads".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"""CREATE TABLE {table} (digest string, payload binary) USING parquet OPTIONS (compression 'zstd')
            CLUSTERED BY (digest) INTO {num_buckets} BUCKETS LOCATION '{location}'"""
    )
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _digest(payload: Column) -> Column:
    return F.sha2(payload, 256)


def _raise_error(message: str, identifier: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), identifier))


def _deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate non-empty payloads by digest. Map-side aggregation keeps frequent payloads from causing skew."""
    non_empty = payloads.filter(F.length("payload") > 0)
    return non_empty.select(
        _digest(F.col("payload")).alias("digest"), "payload"
    ).dropDuplicates(["digest"])


def _encode_uri(url: Column) -> Column:
    """Percent-encode spaces and control characters in the URL to prevent header injection."""
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def encode_char(char: Column) -> Column:
        return F.when(
            char.rlike(unsafe_pattern), F.concat(F.lit("%"), F.hex(char))
        ).otherwise(char)

    encoded = F.when(
        url.rlike(unsafe_pattern),
        F.array_join(F.transform(F.split(url, ""), encode_char), ""),
    ).otherwise(url)
    return F.coalesce(F.nullif(encoded, F.lit("")), F.lit("about:blank"))


def _record_id() -> Column:
    """Derive a version 8 UUID from the capture's fields and row id."""
    hex_digest = F.sha2(F.to_json(F.struct("page_id", "uri", "digest", "serial")), 256)
    return F.regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    ).alias("id")


def _build_header(warc_date: str) -> Column:
    """Build the WARC and HTTP headers of a capture. A revisit record has both headers but no payload."""
    is_revisit = F.isnotnull("revisited")
    size = F.col("size")
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("own.id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("uri"),
        _PAGE_ID_FIELD: F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit(_DIGEST_LABEL), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("revisited.id"),
        "WARC-Refers-To-Target-URI": F.col("revisited.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": F.lit(_HTTP_RESPONSE),
        "Content-Length": F.length(http_header) + F.when(is_revisit, 0).otherwise(size),
    }
    return F.concat(_format_header_block(_VERSION, fields), http_header)


def _format_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block: the start line, one line per non-null field, and a blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_LINE_END, F.lit(start_line), *lines, F.lit(_LINE_END))
