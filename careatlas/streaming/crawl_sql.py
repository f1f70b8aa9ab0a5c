"""DuckDB reference query for the final state of the crawl progress table."""

STREAM_CRAWL_PROGRESS = """
WITH captures AS (
    SELECT *, min(fetched_on) FILTER (status = 200) OVER (PARTITION BY site, kind, url) AS first_success
    FROM (SELECT DISTINCT capture_id, site, kind, url, status, fetched_at::DATE AS fetched_on FROM page_captures)
)
SELECT site, kind, fetched_on, count(*) AS fetches, count(*) FILTER (status = 200) AS succeeded,
       count(*) FILTER (status = 429) AS rate_limited, count(*) FILTER (status IS NULL) AS no_answer,
       fetches - succeeded - rate_limited - no_answer AS failed,
       count(DISTINCT url) FILTER (fetched_on = first_success) AS new_pages
FROM captures GROUP BY site, kind, fetched_on
"""
