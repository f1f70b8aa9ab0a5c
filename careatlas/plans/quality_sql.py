"""DuckDB SQL for the data quality checks."""

from careatlas.plans.shared_sql import (
    HAS_COORDINATES,
    RAW_ROWS_CTE,
    normalize_sql,
    trim_sql,
)

QUALITY_GATE = f"""
WITH null_shares AS (
    SELECT coalesce(avg((COLUMNS(*) IS NULL)::INT), 0)
    FROM (SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
                            if(isnan(longitude), NULL, longitude) AS longitude)
          FROM practitioners)
),
measures(check_name, column_name, measure, allowed, beyond) AS (
    SELECT 'missing', name, value, 0.15, if(name IN ('latitude', 'longitude', 'adresse_complete'), 'pass', 'fail')
    FROM (UNPIVOT null_shares ON COLUMNS(*))
    UNION ALL SELECT 'duplicates', 'nom_professionnel', count(*) - count(DISTINCT (nom_professionnel, ville)), 0, 'warn'
    FROM practitioners
    UNION ALL SELECT 'out_of_box', 'latitude', count(*), 0, 'warn'
    FROM practitioners WHERE {HAS_COORDINATES} AND latitude NOT BETWEEN 27 AND 36
    UNION ALL SELECT 'out_of_box', 'longitude', count(*), 0, 'warn'
    FROM practitioners WHERE {HAS_COORDINATES} AND longitude NOT BETWEEN -14 AND -1
    UNION ALL SELECT 'empty', 'specialite', count(*), 0, 'warn' FROM practitioners WHERE {trim_sql('specialite')} = ''
    UNION ALL SELECT 'top_share', 'specialite_clean', coalesce(max(n) / sum(n), 0), 0.8, 'warn'
    FROM (SELECT count(*) AS n FROM practitioners GROUP BY specialite_clean)
    UNION ALL SELECT 'top_share', 'ville', coalesce(max(n) / sum(n), 0), 0.9, 'warn'
    FROM (SELECT count(*) AS n FROM practitioners GROUP BY ville)
    UNION ALL SELECT 'collisions', 'doctor_id', count(*), 0, 'fail'
    FROM (SELECT doctor_id FROM practitioners GROUP BY ALL HAVING min(nom_professionnel) < max(nom_professionnel))
)
SELECT *, bool_and(verdict <> 'fail') OVER () AS gate_open
FROM (SELECT check_name, column_name, measure, if(measure > allowed, beyond, 'pass') AS verdict FROM measures)
"""

SOURCE_MISSING_RATES = f"""
WITH {RAW_ROWS_CTE},
cells AS (UNPIVOT raw_rows ON COLUMNS(* EXCLUDE (site, row_id)) INTO NAME column_name VALUE cell)
SELECT site, column_name, count(row_id) AS n_rows, count(*) FILTER ({trim_sql('cell')} = '') AS n_missing,
       count(*) FILTER ({trim_sql('cell')} = 'Non spécifiée') AS n_placeholder,
       n_missing / greatest(n_rows, 1) AS missing_rate,
       missing_rate > 0.15 AND column_name NOT IN ('adresse_complete', 'latitude', 'longitude') AS over_limit
FROM (FROM unnest(['a', 'b', 'c']) s(site),
           unnest(['nom_professionnel', 'profile_url', 'specialite', 'ville', 'adresse_complete', 'latitude',
                   'longitude']) c(column_name))
LEFT JOIN cells USING (site, column_name)
GROUP BY site, column_name
"""

ID_COLLISIONS = """
SELECT doctor_id, list_sort(list_distinct(list(nom_professionnel))) AS names, count(*) AS n_rows,
       min(row_id) AS first_row_id
FROM practitioners GROUP BY doctor_id HAVING count(DISTINCT nom_professionnel) > 1
"""

UNMATCHED_TOWNS = f"""
SELECT t.ville, nb_medecins, p.ville AS suggested_ville, population_2024::BIGINT AS suggested_population
FROM (SELECT ville, count(*) AS nb_medecins FROM practitioners ANTI JOIN town_population USING (ville) GROUP BY ALL) t
LEFT JOIN town_population p ON {normalize_sql('p.ville')} = {normalize_sql('t.ville')}
QUALIFY row_number() OVER (PARTITION BY t.ville ORDER BY p.ville) = 1
"""

SCREEN_BY_RULES = """
WITH marked AS (
    SELECT row_id, nom_professionnel IS NULL AS unnamed,
           NOT coalesce(regexp_full_match(doctor_id, '[0-9a-f]{16}'), false) AS bad_id,
           NOT EXISTS (FROM town_population known WHERE known.ville = p.ville) AS unknown_town,
           (NOT isnan(latitude) AND latitude NOT BETWEEN 27 AND 36)
           OR (NOT isnan(longitude) AND longitude NOT BETWEEN -14 AND -1) AS outside,
           row_id > min(row_id) OVER (PARTITION BY nom_professionnel, ville) AS repeated
    FROM practitioners p
)
SELECT row_id,
       list_where(['id_format', 'in_box', 'known_town', 'named', 'unique'],
                  [bad_id, coalesce(outside, false), unknown_town, unnamed, repeated]) AS broken,
       unnamed OR bad_id OR unknown_town AS quarantined,
       NOT (avg(unnamed::INT) OVER () > 0.15 OR bool_or(bad_id) OVER () OR avg(unknown_town::INT) OVER () > 0.15)
           AS gate_open
FROM marked
"""

RULE_BREACHES_BY_SEGMENT = f"""
WITH rules(check_name, severity, tolerated) AS (
    VALUES ('named', 'fail', 0.15), ('id_format', 'fail', 0), ('known_town', 'fail', 0.15), ('in_box', 'warn', 0),
           ('unique', 'warn', 0)
),
segments AS (
    SELECT unnest(['source', 'ville', 'specialite_clean']) AS segment_by,
           unnest([source, ville, specialite_clean]) AS segment, broken
    FROM ({SCREEN_BY_RULES}) JOIN practitioners USING (row_id)
),
counted AS (
    SELECT segment_by, segment, check_name, severity, tolerated, count(*) AS n_rows,
           count(*) FILTER (list_contains(broken, check_name)) AS n_breaking
    FROM segments, rules GROUP BY ALL
),
shares AS (
    SELECT *, n_breaking / n_rows AS share,
           coalesce((sum(n_breaking) OVER w - n_breaking) / nullif(sum(n_rows) OVER w - n_rows, 0), 0)
               AS share_elsewhere
    FROM counted WINDOW w AS (PARTITION BY segment_by, check_name)
)
SELECT * EXCLUDE (severity, tolerated), if(share > tolerated, severity, 'pass') AS verdict,
       if(share_elsewhere > tolerated, severity, 'pass') AS verdict_elsewhere
FROM shares
"""
