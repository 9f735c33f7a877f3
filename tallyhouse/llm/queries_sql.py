"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first_id
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(first_id IS NULL, 'response', 'revisit') AS record_type,
       first_id AS refers_to, replace(coalesce(nullif(url, ''), 'about:blank'), ' ', '%20') AS url
FROM referring
"""
