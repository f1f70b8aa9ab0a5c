"""DuckDB SQL for the merge and its reports."""

from careatlas.plans.shared_sql import RAW_ROWS_CTE, normalize_sql, trim_sql, usable

_FIRST_ROWS_CTE = f"""{RAW_ROWS_CTE},
keyed AS (SELECT *, {normalize_sql('nom_professionnel')} || '_' || {normalize_sql('ville')} AS merge_key FROM raw_rows),
firsts AS (FROM keyed QUALIFY row_number() OVER (PARTITION BY merge_key, site ORDER BY row_id) = 1),
best AS (FROM firsts QUALIFY row_number() OVER (PARTITION BY merge_key ORDER BY site) = 1),
donors AS (
    FROM firsts WHERE site <> 'a' AND {usable('adresse_complete')}
    QUALIFY row_number() OVER (PARTITION BY merge_key ORDER BY site) = 1
)"""

MERGE_SOURCES = f"""
WITH {_FIRST_ROWS_CTE}
SELECT b.merge_key, b.site AS origin, b.row_id AS origin_row_id, b.nom_professionnel,
       coalesce(nullif({trim_sql('d.profile_url')}, ''), b.profile_url) AS profile_url, b.specialite, b.ville,
       coalesce({trim_sql('d.adresse_complete')}, b.adresse_complete) AS adresse_complete,
       b.latitude, b.longitude, coalesce(d.site, b.site) AS source
FROM best b LEFT JOIN donors d
     ON d.merge_key = CASE WHEN b.site = 'a' AND NOT {usable('b.adresse_complete')} THEN b.merge_key END
"""

MERGE_REPORT = f"""
WITH {_FIRST_ROWS_CTE},
enriched AS (FROM keyed SEMI JOIN donors USING (merge_key) WHERE site = 'a' AND NOT {usable('adresse_complete')})
SELECT (SELECT count(*) FROM listings_a) AS rows_a,
       (SELECT count(*) FROM listings_b) AS rows_b,
       (SELECT count(*) FROM listings_c) AS rows_c,
       (SELECT count(*) FROM enriched) AS enriched_rows,
       (SELECT count(*) FROM enriched SEMI JOIN firsts USING (site, row_id)) AS enriched_keys,
       (SELECT count(*) FROM best WHERE site = 'b') AS new_from_b,
       (SELECT count(*) FROM best WHERE site = 'c') AS new_from_c,
       (SELECT count(*) FROM best) AS total
"""

SOURCE_OVERLAP = f"""
WITH {RAW_ROWS_CTE},
people AS (
    SELECT {normalize_sql('nom_professionnel')} AS name_key, {normalize_sql('ville')} AS town_key,
           string_agg(DISTINCT site, '' ORDER BY site) AS sites, count(*) AS n_rows
    FROM raw_rows GROUP BY ALL
)
SELECT town_key, sites, count(*) AS n_practitioners, sum(n_rows)::BIGINT AS n_rows FROM people GROUP BY ALL
"""

MISSED_MERGES = rf"""
WITH {RAW_ROWS_CTE},
entries AS (
    SELECT *, string_split(replace(regexp_replace(name, '^(dr\.?|docteur|pr) ', ''), ' ', ''), '') AS letters
    FROM (SELECT {normalize_sql('ville')} AS town_key, {normalize_sql('nom_professionnel')} AS name, count(*) AS n_rows,
                 list(nullif({trim_sql('profile_url')}, '')) AS links
          FROM raw_rows GROUP BY ALL)
    WHERE letters <> ['']
)
SELECT town_key, one.name AS name_1, other.name AS name_2, (one.letters <> other.letters)::INT AS edits,
       one.n_rows AS rows_1, other.n_rows AS rows_2, list_has_any(one.links, other.links) AS shared_link
FROM entries one JOIN entries other USING (town_key)
WHERE one.name < other.name AND abs(len(one.letters) - len(other.letters)) <= 1 AND list_bool_or([
    one.letters[:place - 1] = other.letters[:place - 1]
    AND one.letters[place + (len(one.letters) >= len(other.letters))::INT:]
        = other.letters[place + (len(other.letters) >= len(one.letters))::INT:]
    FOR place IN range(1, len(one.letters) + 2)
])
"""

DIRECTORY_HISTORY = f"""
WITH {RAW_ROWS_CTE},
dated AS (
    SELECT *, {normalize_sql('nom_professionnel')} || '_' || {normalize_sql('ville')} AS merge_key,
           coalesce(scraped_at::DATE, DATE '1970-01-01') AS day
    FROM raw_rows
    JOIN (SELECT 'a' AS site, row_id, scraped_at FROM listings_a
          UNION ALL SELECT 'b', row_id, scraped_at FROM listings_b
          UNION ALL SELECT 'c', row_id, scraped_at FROM listings_c) USING (site, row_id)
),
firsts AS (
    FROM dated JOIN (SELECT DISTINCT merge_key, day AS valid_from FROM dated) USING (merge_key) WHERE day <= valid_from
    QUALIFY row_number() OVER (PARTITION BY merge_key, valid_from, site ORDER BY row_id) = 1
),
best AS (FROM firsts QUALIFY row_number() OVER (PARTITION BY merge_key, valid_from ORDER BY site) = 1),
donors AS (
    FROM firsts WHERE site <> 'a' AND {usable('adresse_complete')}
    QUALIFY row_number() OVER (PARTITION BY merge_key, valid_from ORDER BY site) = 1
),
states AS (
    SELECT b.merge_key, b.valid_from, b.site AS origin, b.row_id AS origin_row_id,
           coalesce(nullif({trim_sql('d.profile_url')}, ''), b.profile_url) AS profile_url,
           coalesce({trim_sql('d.adresse_complete')}, b.adresse_complete) AS adresse_complete,
           coalesce(d.site, b.site) AS source
    FROM best b LEFT JOIN donors d ON d.valid_from = b.valid_from
         AND d.merge_key = CASE WHEN b.site = 'a' AND NOT {usable('b.adresse_complete')} THEN b.merge_key END
),
compared AS (
    SELECT *, CASE WHEN lag(origin) OVER days IS NULL THEN 'added'
                   WHEN lag((origin, origin_row_id)) OVER days <> (origin, origin_row_id) THEN 'replaced'
                   WHEN lag((profile_url, adresse_complete, source)) OVER days
                        <> (profile_url, adresse_complete, source) THEN 'revised' END AS change
    FROM states WINDOW days AS (PARTITION BY merge_key ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY merge_key ORDER BY valid_from) AS valid_to
FROM compared WHERE change IS NOT NULL
"""
