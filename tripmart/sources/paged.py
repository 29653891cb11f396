"""Extraction from paginated APIs that return JSON arrays without a total page count.

A *pull* is one pagination run over one feed, keyed by ``feed_id`` and ``run_no``. It completes on reaching
an empty page, and fails if an earlier page never returns a well-formed array with status 200.

Pages are requested in parallel for all active pulls, in batches (*waves*) of increasing size. Each batch's
responses are landed in shared storage, so downstream steps and executor loss never trigger another request.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tripmart.functions.json import extract_json_objects
from tripmart.operators.joins import join_on_key, union_by_name
from tripmart.operators.sizing import repartition_for_parsing
from tripmart.scratch import materialize
from tripmart.session import small_parquet_batches

PULL_KEY = ("feed_id", "run_no")
_PAGE_KEY = (*PULL_KEY, "page_no")

# A single task processes all of a pull's pages in a batch, though only a few numbers per page.
_MAX_PAGES_PER_BATCH = 1 << 20

FetchFn = Callable[[int, int], tuple[int, str]]


class PageSource(Protocol):
    """Interface for a source of paginated responses."""

    first_wave: int
    wave_growth: int

    def pulls(self) -> DataFrame:
        """Return ``feed_id, run_no`` for each pull to run."""

    def request(self, pages: DataFrame) -> DataFrame:
        """Request the pages and return the landed responses for all attempts; see :func:`land_responses`."""


def land_responses(responses: DataFrame) -> DataFrame:
    """Parse and materialize responses with columns ``feed_id, run_no, page_no, attempt, http_status, body``.

    Replaces the last two with ``record_count`` and ``is_empty``, both null for a failed request, and emits one
    row per ``record`` with its ``position``. A response with no records still produces one row. Output is
    partitioned by ``run_no`` so that loading one run does not scan the others.
    """
    elements = F.when(F.col("http_status") == 200, extract_json_objects("body"))
    parsed = responses.select(*_PAGE_KEY, "attempt", elements.alias("elements"))
    with_counts = parsed.withColumn("records", F.array_compact("elements")).withColumns(
        {
            "is_empty": F.array_size("elements") == 0,
            "record_count": F.array_size("records"),
        }
    )
    rows = with_counts.select(
        "*", F.posexplode_outer("records").alias("position", "record")
    ).drop("elements", "records")
    with small_parquet_batches(responses.sparkSession):
        return materialize(rows, partition_by="run_no")


@dataclass(frozen=True)
class RecordedPages:
    """Page source that replays a response log. Requesting missing pages is cheap, so batch size grows quickly."""

    responses: DataFrame
    first_wave: int = 32
    wave_growth: int = 16

    def pulls(self) -> DataFrame:
        return self.responses.select(*PULL_KEY).distinct()

    def request(self, pages: DataFrame) -> DataFrame:
        return land_responses(
            repartition_for_parsing(self.responses).join(
                pages, list(_PAGE_KEY), "left_semi"
            )
        )


@dataclass(frozen=True)
class FetchedPages:
    """Page source that calls ``fetch(feed_id, page_no)`` on the executors to get each page's status and body.

    At most ``connections`` requests run concurrently. Failed pages are retried with exponential backoff,
    up to ``attempts`` tries in total.
    """

    feeds: DataFrame
    run_no: int
    fetch: FetchFn
    connections: int = 8
    attempts: int = 3
    pause_seconds: float = 1.0
    first_wave: int = 8
    wave_growth: int = 2

    def pulls(self) -> DataFrame:
        return self.feeds.selectExpr(
            "bigint(feed_id) AS feed_id", f"int({self.run_no}) AS run_no"
        ).distinct()

    def request(self, pages: DataFrame) -> DataFrame:
        responses = []
        for attempt in range(1, self.attempts + 1):
            responses.append(
                land_responses(
                    self._fetch_all(pages).withColumn("attempt", F.lit(attempt))
                )
            )
            pages = _get_retryable_pages(responses[-1])
            if attempt == self.attempts or pages.isEmpty():
                break
            time.sleep(self.pause_seconds * 2 ** (attempt - 1))
        return union_by_name(responses)

    def _fetch_all(self, pages: DataFrame) -> DataFrame:
        fetch = self.fetch

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                schema = pa.schema(
                    [*batch.schema, ("http_status", pa.int32()), ("body", pa.string())]
                )
                for page in batch.to_pylist():
                    try:
                        page["http_status"], page["body"] = fetch(
                            page["feed_id"], page["page_no"]
                        )
                    except (OSError, HTTPException):
                        page["http_status"] = page["body"] = None
                    yield pa.RecordBatch.from_pylist([page], schema)

        page_keys = pages.select(*_PAGE_KEY).repartition(self.connections, *_PAGE_KEY)
        return page_keys.mapInArrow(
            fetch_partition,
            "feed_id bigint, run_no int, page_no int, http_status int, body string",
        )


def _get_retryable_pages(responses: DataFrame) -> DataFrame:
    """Return failed pages, excluding those after an empty page, for which many APIs return an error."""
    first_empty_page = F.min(F.when(F.col("is_empty"), F.col("page_no"))).over(
        Window.partitionBy(*PULL_KEY)
    )
    summaries = _summarize_responses(responses).withColumn("end", first_empty_page)
    return summaries.filter(
        "is_empty IS NULL AND (end IS NULL OR page_no < end)"
    ).select(*_PAGE_KEY)


def _summarize_responses(responses: DataFrame) -> DataFrame:
    """Return one row per landed response, without its records."""
    return responses.filter("position IS NULL OR position = 0").drop(
        "position", "record"
    )


def make_http_fetcher(
    url_templates: Mapping[int, str], timeout_seconds: float = 60
) -> FetchFn:
    """Build a fetch function from per-feed URL templates, where ``{page}`` is the page number placeholder."""

    def fetch(feed_id: int, page_no: int) -> tuple[int, str]:
        url = url_templates[feed_id].replace("{page}", str(page_no))
        try:
            with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
                return response.status or 200, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, ""

    return fetch


@dataclass(frozen=True)
class ExtractionResult:
    """Output of a paginated extraction: each pull's pages up to its stop page, and the landed responses."""

    pages: DataFrame
    responses: DataFrame

    def pulls(self) -> DataFrame:
        """Return each pull's ``status``, ``stop_page``, and record and failed request counts up to that page."""
        return self.pages.groupBy(*PULL_KEY).agg(
            F.when(F.bool_or("is_empty"), "complete")
            .otherwise("failed")
            .alias("status"),
            F.max("page_no").alias("stop_page"),
            F.zeroifnull(F.sum("record_count")).alias("records_fetched"),
            F.sum("failed_requests").alias("failed_requests"),
        )

    def complete_pulls(self) -> DataFrame:
        """Return ``feed_id, run_no`` for the pulls that reached an empty page."""
        return self.pages.filter("is_empty").select(*PULL_KEY)

    def records(self) -> DataFrame:
        """Return ``feed_id, run_no, page_no, position`` and the JSON ``record`` for each object in complete pulls."""
        complete_pages = join_on_key(
            self.pages, self.complete_pulls(), PULL_KEY, "left_semi"
        )
        records = self.responses.filter("record IS NOT NULL").join(
            complete_pages, [*_PAGE_KEY, "attempt"], "left_semi"
        )
        return records.select(*_PAGE_KEY, "position", "record")

    def latest(self) -> ExtractionResult:
        """Filter to the latest complete pull for each feed."""
        latest_runs = (
            self.complete_pulls()
            .groupBy("feed_id")
            .agg(F.max("run_no").alias("run_no"))
        )
        return ExtractionResult(
            join_on_key(self.pages, latest_runs, PULL_KEY, "left_semi"), self.responses
        )

    def of_run(self, run_no: int) -> ExtractionResult:
        """Filter to the pulls of the given run."""
        in_run = F.col("run_no") == run_no
        return ExtractionResult(
            self.pages.filter(in_run), self.responses.filter(in_run)
        )


def extract_pages(
    source: PageSource, first_page: int = 1, max_pages: int | None = None
) -> ExtractionResult:
    """Paginate each pull in ``source`` until its first page that is empty or has no successful response.

    ``max_pages`` guards against unbounded feeds: a pull that is still active at the limit counts as failed.
    """
    active_pulls = source.pulls()
    start = first_page
    batch_size = source.first_wave
    page_limit = None if max_pages is None else first_page + max_pages
    pages, responses = [], []
    while True:
        stop = (
            start + batch_size
            if page_limit is None
            else min(start + batch_size, page_limit)
        )
        requested = active_pulls.selectExpr(
            *PULL_KEY, f"explode(sequence({start}, {stop - 1})) AS page_no"
        )
        # The explicit range filter enables predicate pushdown for sources that join on the page number.
        responses.append(
            source.request(requested.filter(f"page_no >= {start} AND page_no < {stop}"))
        )
        metrics = Observation()
        resolved = _resolve_page_batch(requested, responses[-1]).observe(
            metrics, F.count_if(F.isnull("stop_page")).alias("open")
        )
        pages.append(materialize(resolved))
        if not metrics.get["open"] or stop == page_limit:
            return ExtractionResult(union_by_name(pages), union_by_name(responses))
        active_pulls = pages[-1].filter(f"stop_page IS NULL AND page_no = {start}")
        start = stop
        batch_size = min(batch_size * source.wave_growth, _MAX_PAGES_PER_BATCH)


def _resolve_page_batch(requested: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the batch's pages up to each pull's ``stop_page``, which is null if the pull is still active.

    Each page uses the response from its first successful attempt.
    """
    attempts = requested.unionByName(
        _summarize_responses(responses), allowMissingColumns=True
    )
    successful_attempt = F.when(F.isnotnull("is_empty"), F.col("attempt"))
    pages = attempts.groupBy(*_PAGE_KEY).agg(
        F.min(successful_attempt).alias("attempt"),
        F.min_by("is_empty", successful_attempt).alias("is_empty"),
        F.min_by("record_count", successful_attempt).alias("record_count"),
        (F.count("attempt") - F.count("is_empty")).alias("failed_requests"),
    )
    stop_page = F.min(F.expr("if(is_empty IS NOT FALSE, page_no, NULL)")).over(
        Window.partitionBy(*PULL_KEY)
    )
    return pages.withColumn("stop_page", stop_page).filter(
        "stop_page IS NULL OR page_no <= stop_page"
    )
