"""DuckDB SQL queries for the chart data and the export file manifest."""

from careatlas.plans.shared_sql import ZONES_CTE
from careatlas.plans.territory_sql import MEDICAL_DESERTS


def _build_ranking_subquery(column: str) -> str:
    return f"""(SELECT {column} AS entry, count(*) AS n,
                       (row_number() OVER (ORDER BY count(*) DESC, {column}))::INT AS rank_no
                FROM practitioners GROUP BY {column})"""


EXPLORATION_REPORT = f"""
SELECT 'towns' AS chart, entry, n AS nb_medecins, rank_no FROM {_build_ranking_subquery('ville')} WHERE rank_no <= 15
UNION ALL SELECT 'treemap', * FROM {_build_ranking_subquery('ville')} WHERE rank_no <= 20
UNION ALL SELECT 'specialties', * FROM {_build_ranking_subquery('specialite_clean')} WHERE rank_no <= 12
UNION ALL SELECT 'sources', * FROM {_build_ranking_subquery('source')}
UNION ALL SELECT 'districts', * FROM {_build_ranking_subquery('quartier_clean')} WHERE rank_no <= 15 AND entry <> 'Autre/Inconnu'
"""

SPECIALTY_TOWN_HEATMAP = f"""
WITH {ZONES_CTE}
SELECT specialite_clean, ville, specialty_rank, town_rank, coalesce(nb_medecins, 0) AS nb_medecins
FROM (SELECT s.entry AS specialite_clean, t.entry AS ville, s.rank_no AS specialty_rank, t.rank_no AS town_rank
      FROM {_build_ranking_subquery('specialite_clean')} s, {_build_ranking_subquery('ville')} t WHERE s.rank_no <= 10 AND t.rank_no <= 10)
LEFT JOIN zones USING (ville, specialite_clean)
"""

SPECIALTY_SHARE = f"""
SELECT slice AS rank_no, specialite, sum(n)::BIGINT AS nb_medecins,
       sum(n) / (SELECT count(*) FROM practitioners) AS share
FROM (SELECT least(rank_no, 11) AS slice, if(rank_no > 10, 'Autres', entry) AS specialite, n
      FROM {_build_ranking_subquery('specialite_clean')})
GROUP BY slice, specialite
"""

TOP_DISTRICTS_BY_TOWN = f"""
SELECT ville, quartier_clean, rank_no AS town_rank,
       (row_number() OVER (PARTITION BY ville ORDER BY count(*) DESC, quartier_clean))::INT AS district_rank,
       count(*) AS nb_medecins
FROM practitioners JOIN {_build_ranking_subquery('ville')} ON entry = ville WHERE rank_no <= 5
GROUP BY ville, quartier_clean, rank_no QUALIFY district_rank <= 5
"""

EXPORT_DASHBOARD_TABLES = f"""
WITH {ZONES_CTE},
files(kind, subject, row_count) AS (
    SELECT 'ISM', specialite_clean, count(*) FROM zones GROUP BY 2
    UNION ALL SELECT 'IOE', specialite_clean, count(*) FROM zones GROUP BY 2
    UNION ALL SELECT 'deserts', specialite_clean, count(*) FROM ({MEDICAL_DESERTS}) GROUP BY 2
    UNION ALL SELECT DISTINCT 'opportunites', ville, (SELECT count(DISTINCT specialite_clean) FROM zones) FROM zones
)
SELECT kind, subject,
       kind || '_' || replace(replace(subject, '/', '-'), ' ', if(kind = 'opportunites', '_', ' ')) || '.csv'
           AS file_name,
       row_count
FROM files
"""
