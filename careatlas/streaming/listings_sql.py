"""DuckDB reference queries for the final state of the merged table and the daily quality report."""

from careatlas.plans.merging_sql import MERGE_SOURCES

STREAM_MERGE_UPSERT = f"SELECT merge_key, origin, origin_row_id, adresse_complete, source FROM ({MERGE_SOURCES})"

STREAM_DAILY_QUALITY = """
SELECT coalesce(strftime(scraped_at, '%Y-%m-%d'), 'unknown') AS scraped_on, count(*) AS n_rows,
       n_rows - count(nullif(nom_professionnel, '')) AS missing_name,
       n_rows - count(nullif(profile_url, '')) AS missing_url,
       n_rows - count(nullif(specialite, '')) AS missing_specialty,
       n_rows - count(nullif(ville, '')) AS missing_town,
       100 * greatest(missing_name, missing_url, missing_specialty, missing_town) > 15 * n_rows AS alert
FROM listings_a GROUP BY scraped_on
"""
