"""Independent DuckDB statements of the crawl bookkeeping jobs.

They read ``crawl_requests`` and ``crawled_pages`` as views and parse no HTML.
"""

from __future__ import annotations

# One row per request and requested page, with the page URL as written.
_MANIFEST = """
manifest AS (
  SELECT request_id, category, CAST(page AS INTEGER) AS page, run_date,
         base_url || '/' || category || '/' || city || '?page=' || CAST(page AS VARCHAR) AS url
  FROM crawl_requests, LATERAL (SELECT unnest(range(start_page, end_page + 1)) AS page)
  WHERE start_page <= end_page
)"""

PAGE_MANIFEST_SQL = f"WITH {_MANIFEST}\nSELECT request_id, category, page, url FROM manifest"

PAGE_CHUNKS_SQL = """
WITH chunks AS (
  SELECT request_id, file_name, end_page, unnest(range(start_page, end_page + 1, 20)) AS chunk_start
  FROM crawl_requests WHERE start_page <= end_page
)
SELECT request_id, CAST(chunk_start AS INTEGER) AS chunk_start,
       CAST(least(chunk_start + 19, end_page) AS INTEGER) AS chunk_end,
       split_part(file_name, '.', 1) || '_' || CAST(chunk_start AS VARCHAR) || '_'
         || CAST(least(chunk_start + 19, end_page) AS VARCHAR) || '.csv' AS file_name
FROM chunks"""

SKIP_FAILED_PAGES_SQL = f"""WITH {_MANIFEST}
SELECT m.request_id, m.page, m.url, p.status_code
FROM manifest m JOIN crawled_pages p ON p.url = m.url
WHERE p.status_code IS NOT NULL AND p.status_code < 400 AND p.html IS NOT NULL"""

CRAWL_HEALTH_REPORT_SQL = f"""WITH {_MANIFEST},
matched AS (
  SELECT m.request_id, p.url IS NOT NULL AS stored,
         (p.status_code IS NOT NULL AND p.status_code < 400 AND p.html IS NOT NULL) AS ok
  FROM manifest m LEFT JOIN crawled_pages p ON p.url = m.url
),
counts AS (
  SELECT request_id, COUNT(*) FILTER (WHERE ok) AS pages_ok,
         COUNT(*) FILTER (WHERE stored AND NOT ok) AS pages_failed,
         COUNT(*) FILTER (WHERE NOT stored) AS pages_missing
  FROM matched GROUP BY request_id
)
SELECT r.request_id, r.category, r.run_date,
       CAST(greatest(r.end_page - r.start_page + 1, 0) AS BIGINT) AS pages_requested,
       CAST(coalesce(c.pages_ok, 0) AS BIGINT) AS pages_ok,
       CAST(coalesce(c.pages_failed, 0) AS BIGINT) AS pages_failed,
       CAST(coalesce(c.pages_missing, 0) AS BIGINT) AS pages_missing
FROM crawl_requests r LEFT JOIN counts c ON c.request_id = r.request_id"""

MISSING_INDEX_PAGES_SQL = f"""WITH {_MANIFEST}
SELECT m.request_id, m.page, m.url FROM manifest m
WHERE NOT EXISTS (SELECT 1 FROM crawled_pages p WHERE p.url = m.url)"""
