"""DuckDB reference queries for the directory jobs."""

from careatlas.plans.shared_sql import (
    ACTIVITY_COUNT,
    HAS_COORDINATES,
    KNOWN_DISTRICTS_CTE,
    plain,
    trim_sql,
)

DIRECTORY_STATS = """
SELECT count(*) AS total_medecins, count(DISTINCT ville) AS total_villes,
       count(DISTINCT specialite_clean) AS total_specialites, count(*) FILTER (NOT isnan(latitude)) AS avec_gps,
       count(*) FILTER (adresse_complete <> 'Non spécifiée') AS avec_adresse
FROM practitioners
"""

DIRECTORY_PAGES = """
WITH asked AS (
    SELECT request_id, lower(nullif(ville, '')) AS town, lower(nullif(specialite, '')) AS specialty,
           coalesce(page_no, 1)::BIGINT AS page, coalesce(page_size, 50) AS size,
           page >= 1 AND size BETWEEN 1 AND 50000 AS valid
    FROM user_requests WHERE endpoint = 'list'
),
matches AS (
    SELECT lower(ville) AS town, lower(specialite_clean) AS specialty, list_sort(list(row_id)) AS ids
    FROM practitioners GROUP BY CUBE (town, specialty)
)
SELECT request_id, valid, CASE WHEN valid THEN coalesce(len(ids), 0) END AS total,
       CASE WHEN valid THEN coalesce(list_slice(ids, (page - 1) * size + 1, page * size), []) END AS row_ids
FROM asked a LEFT JOIN matches m ON a.town IS NOT DISTINCT FROM m.town AND a.specialty IS NOT DISTINCT FROM m.specialty
"""

TOWN_COUNTS = """
SELECT ville, count(*) AS nb_medecins, (row_number() OVER (ORDER BY count(*) DESC, ville))::INT AS rank_no
FROM practitioners GROUP BY ville
"""

SPECIALTY_COUNTS = f"""
SELECT *, (row_number() OVER (ORDER BY nb_medecins DESC, specialite_clean))::INT AS rank_no
FROM (SELECT specialite_clean, sum({ACTIVITY_COUNT})::BIGINT AS nb_medecins FROM practitioners GROUP BY 1)
WHERE nb_medecins > 0
"""

FILTER_LISTS = """
SELECT axis, entry, (row_number() OVER (PARTITION BY axis ORDER BY entry))::INT AS seq_no
FROM (SELECT 'town', ville FROM practitioners UNION SELECT 'specialty', specialite_clean FROM practitioners)
     t(axis, entry)
"""

MAP_POINTS = f"""
SELECT row_id, coalesce(nom_professionnel, '') AS nom_professionnel, specialite_clean, ville, quartier_clean,
       adresse_complete, latitude, longitude, latitude BETWEEN 27 AND 36 AND longitude BETWEEN -14 AND -1 AS in_box
FROM practitioners WHERE {HAS_COORDINATES}
"""

SPECIALTY_OPPORTUNITIES = """
WITH counts AS (
    SELECT s.specialite, ville, count(*) AS total, count(*) FILTER (lower(specialite_clean) = s.specialite) AS nb_spec
    FROM practitioners, (SELECT DISTINCT lower(specialite_clean) AS specialite FROM practitioners) s
    GROUP BY ALL HAVING total >= 50
)
SELECT *, 1 - nb_spec / total AS score_opportunite,
       (row_number() OVER (PARTITION BY specialite ORDER BY nb_spec, total DESC, ville))::INT AS rank_no
FROM counts
"""

SEARCH_DIRECTORY = f"""
SELECT term, row_id, nom_professionnel, specialite_clean, ville, adresse_complete, profile_url, source
FROM (SELECT DISTINCT lower({trim_sql('search_text')}) AS term FROM user_requests WHERE endpoint = 'search')
JOIN practitioners ON contains(lower(nom_professionnel), term) OR contains(lower(specialite_clean), term)
                      OR contains(lower(ville), term)
WHERE term <> ''
"""

_OFFERS_CTE = f"""{KNOWN_DISTRICTS_CTE},
keyed AS (SELECT *, {trim_sql(plain('specialite_clean'))} AS specialty_key FROM practitioners),
offers AS (FROM keyed WHERE {ACTIVITY_COUNT} > 0)"""

DISTRICT_GAPS = f"""
WITH {_OFFERS_CTE}
SELECT ville, quartier_clean, specialty_key, nb_medecins
FROM (FROM known_districts, (SELECT DISTINCT specialty_key FROM keyed))
ANTI JOIN offers USING (ville, quartier_clean, specialty_key)
"""

REQUESTED_DISTRICT_GAPS = f"""
WITH {_OFFERS_CTE},
asked AS (
    SELECT request_id, ville, coalesce(specialite, 'Pédiatre') AS wanted, {trim_sql(plain('wanted'))} AS specialty_key
    FROM user_requests WHERE endpoint = 'gaps'
),
spellings AS (SELECT specialty_key, arg_min(specialite_clean, row_id) AS spelling FROM offers GROUP BY ALL),
found AS (
    SELECT request_id, list(quartier_clean ORDER BY quartier_clean) AS gaps,
           list(nb_medecins ORDER BY quartier_clean) AS densities
    FROM asked JOIN known_districts USING (ville) ANTI JOIN offers USING (ville, quartier_clean, specialty_key)
    GROUP BY ALL
)
SELECT request_id, coalesce(spelling, wanted) AS spec_label, coalesce(len(gaps), 0)::INT AS n_gaps,
       coalesce(gaps, []) AS gaps, coalesce(densities, []) AS densities
FROM asked LEFT JOIN spellings USING (specialty_key) LEFT JOIN found USING (request_id)
"""

# DuckDB's regex dialect matches the job's except for word boundaries, non-ASCII classes and backtracking features.
SEARCH_BY_PATTERN = f"""
WITH terms AS (
    SELECT DISTINCT lower({trim_sql('search_text')}) AS term FROM user_requests WHERE endpoint = 'search'
),
patterns AS MATERIALIZED (FROM terms WHERE term <> '' AND try(regexp_matches('', term)) IS NOT NULL),
tried AS (
    SELECT term, row_id, [
        coalesce(if(regexp_full_match(term, '[\\pL ]+'), contains(text, term), regexp_matches(text, term)), false)
        FOR text IN texts
    ] AS flags
    FROM patterns, (SELECT row_id, [lower(nom_professionnel), lower(specialite_clean), lower(ville)] AS texts
                    FROM practitioners)
)
SELECT term, row_id, flags[1] AS in_name, flags[2] AS in_specialty, flags[3] AS in_town
FROM tried WHERE flags[1] OR flags[2] OR flags[3]
"""
