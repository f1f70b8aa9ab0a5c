"""DuckDB SQL for the crawl checks that don't require HTML parsing."""

from careatlas.plans.shared_sql import trim_sql, usable

CRAWL_COVERAGE = """
WITH plan AS (
    SELECT site, s.slug AS specialty_slug, t.slug AS town_slug, format(address, s.slug, t.slug) AS listing_url
    FROM crawl_terms s, crawl_terms t,
         (VALUES ('b', 'https://b.example/medecin/{}/{}'), ('c', 'https://c.example/liens/{}/{}.php')) v(site, address)
    WHERE s.axis = 'specialty' AND t.axis = 'town'
)
SELECT plan.site, specialty_slug, town_slug, count(DISTINCT capture_id) AS attempts,
       count(DISTINCT capture_id) FILTER (status = 200) AS successes,
       CASE WHEN successes > 0 THEN 'captured' WHEN attempts > 0 THEN 'failed' ELSE 'never_tried' END AS state
FROM plan LEFT JOIN (FROM page_captures WHERE kind = 'listing') c
     ON c.site = plan.site AND split_part(c.url, '?', 1) = listing_url
GROUP BY plan.site, specialty_slug, town_slug
"""

ENRICHMENT_BACKLOG = f"""
WITH waiting AS (
    SELECT profile_url, count(*) AS waiting_rows FROM listings_a
    WHERE {trim_sql('profile_url')} <> ''
      AND (NOT {usable('adresse_complete')} OR {trim_sql('adresse_complete')} = {trim_sql('ville')})
    GROUP BY ALL
),
fetches AS (
    SELECT *, first_value(status) OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) AS last_status
    FROM page_captures WHERE site = 'a' AND kind = 'profile'
)
SELECT profile_url, waiting_rows, count(DISTINCT capture_id) AS attempts, last_status,
       coalesce(last_status NOT IN (403, 404), true) AS retry
FROM waiting LEFT JOIN fetches ON url = profile_url
WHERE profile_url NOT IN (SELECT url FROM fetches WHERE status = 200)
GROUP BY profile_url, waiting_rows, last_status
"""
