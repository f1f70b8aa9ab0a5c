"""DuckDB SQL for the k-anonymous release and the re-identification risk of a pseudonymized release."""


def _build_level_ctes(level: int, columns: str, eligible: str = "true") -> str:
    return f"""
sized_{level} AS (
    SELECT *, count(DISTINCT doctor_id) FILTER ({eligible}) OVER (PARTITION BY {columns}) AS group_size FROM left_{level}
),
placed_{level} AS (SELECT row_id, {level} AS level, {columns}, group_size FROM sized_{level} WHERE group_size >= 5),
left_{level + 1} AS (SELECT * EXCLUDE (group_size) FROM sized_{level} WHERE group_size < 5)"""


def _build_risk_query(scenario: str, columns: str) -> str:
    return f"""
SELECT '{scenario}' AS knowledge, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_groups,
       coalesce(sum(n) FILTER (ids = 1), 0)::BIGINT AS n_singled_out,
       coalesce(sum(n) FILTER (ids < 5), 0)::BIGINT AS n_exposed, coalesce(sum(n / ids) / sum(n), 0) AS mean_risk
FROM (SELECT count(*) AS n, count(DISTINCT doctor_id) AS ids FROM practitioners GROUP BY {columns})"""


REIDENTIFICATION_RISK = f"""
{_build_risk_query('town', 'specialite_clean, ville')}
UNION ALL {_build_risk_query('district', 'specialite_clean, ville, quartier_clean')}
UNION ALL {_build_risk_query('address', 'specialite_clean, ville, adresse_complete')}
UNION ALL {_build_risk_query('position', 'specialite_clean, ville, latitude, longitude')}
"""

ANONYMOUS_RELEASE = f"""
WITH left_0 AS (
    SELECT *, latitude BETWEEN 27 AND 36 AND longitude BETWEEN -14 AND -1 AS has_cell,
           CASE WHEN has_cell THEN floor(latitude * 100)::INT END AS lat_cell,
           CASE WHEN has_cell THEN floor(longitude * 100)::INT END AS lon_cell
    FROM practitioners
),
{_build_level_ctes(0, 'specialite_clean, ville, quartier_clean, lat_cell, lon_cell', eligible='has_cell')},
{_build_level_ctes(1, 'specialite_clean, ville, quartier_clean')},
{_build_level_ctes(2, 'specialite_clean, ville')},
{_build_level_ctes(3, 'specialite_clean')}
FROM placed_0 UNION ALL BY NAME FROM placed_1 UNION ALL BY NAME FROM placed_2 UNION ALL BY NAME FROM placed_3
UNION ALL BY NAME SELECT row_id, 4 AS level FROM left_4
"""
