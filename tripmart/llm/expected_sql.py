"""DuckDB reference implementations of the queries in :mod:`tripmart.llm.queries` that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER same > 1 AS revisits, min(page_id) OVER same AS first_id
    FROM payloads
    WINDOW same AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, first_id, NULL) AS refers_to
FROM referred
"""
