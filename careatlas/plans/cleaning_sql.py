"""DuckDB reference queries for the cleaning steps that do not need regex lookarounds."""

from careatlas.plans.shared_sql import (
    MODELING_CTE,
    RAW_ROWS_CTE,
    capitalize_sql,
    display_name_sql,
    normalize_sql,
    trim_sql,
)

STANDARDIZE_NAMES = f"""
SELECT row_id, shown AS nom_professionnel, substr(sha256(shown), 1, 16) AS doctor_id, name_key
FROM (SELECT row_id, {display_name_sql('nom_professionnel')} AS shown,
             CASE WHEN nom_professionnel <> '' THEN {normalize_sql('nom_professionnel')} END AS name_key
      FROM listings_a)
"""

STANDARDIZE_TOWNS = f"""
WITH {RAW_ROWS_CTE},
spellings AS (SELECT ville AS raw_ville, count(*) AS n_rows FROM raw_rows GROUP BY ALL)
SELECT raw_ville, coalesce(ville, shown, 'Non spécifiée') AS ville, variante IS NOT NULL AS corrected, n_rows
FROM (SELECT *, {display_name_sql('raw_ville')} AS shown FROM spellings) LEFT JOIN town_aliases ON variante = shown
"""

CLASSIFY_SPECIALTIES = f"""
WITH declared AS (
    SELECT row_id, {trim_sql("coalesce(nullif(specialite, ''), 'Généraliste')")} AS specialite FROM listings_a
),
family AS (
    SELECT row_id, first(famille ORDER BY priority, famille) AS famille
    FROM declared JOIN (SELECT famille, priority, unnest(keywords) AS keyword FROM specialty_families)
         ON contains(lower(specialite), keyword)
    GROUP BY row_id
)
SELECT row_id, specialite,
       coalesce(famille, {capitalize_sql(trim_sql("split_part(specialite, ',', 1)"))}) AS specialite_clean,
       famille IS NOT NULL AS matched
FROM declared LEFT JOIN family USING (row_id)
"""

DUPLICATE_LISTINGS = f"""
WITH keyed AS (
    SELECT row_id, replace({normalize_sql('nom_professionnel')}, ' ', '') || '_'
                   || upper(coalesce(ville, shown, 'Non spécifiée')) AS dedup_key
    FROM (SELECT row_id, nom_professionnel, {display_name_sql('ville')} AS shown FROM listings_a)
    LEFT JOIN town_aliases ON variante = shown
)
SELECT row_id, dedup_key, min(row_id) OVER same_key AS kept_row_id, count(*) OVER same_key AS group_size
FROM keyed WINDOW same_key AS (PARTITION BY dedup_key) QUALIFY row_id > kept_row_id
"""


def _parse_number(expr: str) -> str:
    decimal_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({trim_sql(expr)}, '{decimal_pattern}') THEN try_cast({trim_sql(expr)} AS DOUBLE) END"


VALIDATE_COORDINATES = f"""
SELECT row_id, if(outside, NULL, y) AS latitude, if(outside, NULL, x) AS longitude,
       if(outside, 'out_of_box', ['missing', 'one_sided', 'ok'][list_count([x, y]) + 1]) AS verdict
FROM (SELECT row_id, {_parse_number('latitude')} AS y, {_parse_number('longitude')} AS x,
             y < 27 OR y > 36 OR x < -14 OR x > -1 AS outside
      FROM listings_a)
"""

SPLIT_SPECIALTIES = f"""
WITH pieces AS (
    SELECT *, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (SELECT *, [{trim_sql('part')} FOR part IN string_split(specialite, ',')] AS parts FROM practitioners)
)
SELECT row_id, piece_no::INT AS piece_no, {capitalize_sql('piece')} AS specialite, doctor_id, ville, specialite_clean
FROM pieces WHERE length(piece) > 2
"""

MODELING_FEATURES = f"WITH {MODELING_CTE} SELECT * EXCLUDE (ville, specialite_clean, quartier_clean) FROM modeling"

INFER_MISSING_DISTRICTS = """
WITH points AS (
    FROM practitioners WHERE latitude BETWEEN 27 AND 36 AND longitude BETWEEN -14 AND -1 AND ville <> 'Non spécifiée'
),
asking AS (FROM points WHERE quartier_clean = 'Autre/Inconnu'),
neighbours AS (
    SELECT a.row_id, n.quartier_clean,
           round(2 * 6371000 * asin(sqrt(
               sin(radians(n.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(n.latitude)) * sin(radians(n.longitude - a.longitude) / 2) ** 2
           )))::BIGINT AS metres,
           row_number() OVER (PARTITION BY a.row_id ORDER BY metres, n.row_id) AS place
    FROM asking a JOIN points n USING (ville) WHERE n.quartier_clean <> 'Autre/Inconnu' QUALIFY place <= 5
),
winners AS (
    SELECT row_id, quartier_clean AS suggested_quartier, count(*) AS n_votes, min(metres) AS distance_m,
           sum(count(*)) OVER (PARTITION BY row_id) AS n_voters
    FROM neighbours GROUP BY row_id, quartier_clean
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY count(*) DESC, min(place)) = 1
)
SELECT row_id, ville, suggested_quartier, coalesce(n_voters, 0)::INT AS n_neighbours,
       coalesce(n_votes, 0)::INT AS votes, distance_m
FROM asking LEFT JOIN winners USING (row_id)
"""
