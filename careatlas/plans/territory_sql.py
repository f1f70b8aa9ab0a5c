"""DuckDB SQL queries for the territorial indicators."""

from careatlas.plans.quality_sql import UNMATCHED_TOWNS
from careatlas.plans.shared_sql import (
    HAS_COORDINATES,
    KNOWN_DISTRICTS_CTE,
    RATED_CTE,
    SUPPLY_CTE,
    ZONES_CTE,
    supply_index_sql,
)


def _min_max_scale_sql(
    value: str, window_spec: str = "", zero_range_check: str = "= 0"
) -> str:
    low = f"min({value}) OVER ({window_spec})"
    high = f"max({value}) OVER ({window_spec})"
    return f"CASE WHEN {high} - {low} {zero_range_check} THEN 0.5 ELSE ({value} - {low}) / ({high} - {low}) END"


def _rank_sql(partition_by: str, order_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT AS rank_no"


def _build_opportunity_index_cte(source_table: str) -> str:
    return f"""indexed AS (
    SELECT *, 0.4 * pib_norm + 0.4 * (1 - ism_norm) + 0.2 * croissance_norm AS ioe,
           CASE WHEN ioe >= 0.70 THEN 'Élevé' WHEN ioe >= 0.50 THEN 'Moyen' WHEN ioe >= 0.35 THEN 'Modéré'
                ELSE 'Saturé' END AS ioe_badge
    FROM (SELECT *, {_min_max_scale_sql('coalesce(pib_par_hab_index, 0)')} AS pib_norm,
                 {_min_max_scale_sql('coalesce(croissance_demo, 0)')} AS croissance_norm,
                 {_min_max_scale_sql('ism', 'PARTITION BY specialite_clean')} AS ism_norm
          FROM {source_table})
)"""


_TOWNS_CTE = """towns AS (
    SELECT ville, sum(n)::BIGINT AS nb_medecins, count(*) AS n_specialties, 0 - sum(part * ln(part)) AS shannon,
           coalesce(sum(n) FILTER (specialite_clean = 'Généraliste'), 0)::BIGINT AS nb_gen,
           nb_medecins - nb_gen AS nb_spec_total, if(nb_spec_total = 0, 'inf'::DOUBLE, nb_gen / nb_spec_total) AS rgs,
           list(specialite_clean ORDER BY n DESC, specialite_clean)[:3] AS top_specialties
    FROM (SELECT ville, specialite_clean, nb_medecins AS n, n / sum(n) OVER (PARTITION BY ville) AS part FROM zones)
    GROUP BY ville
)"""

BUILD_TERRITORY_INDICES = f"""
WITH {RATED_CTE}, {_build_opportunity_index_cte('rated')}
SELECT ville, specialite_clean, nb_medecins, population, ism, pib_norm, croissance_norm, ism_norm, ioe, ioe_badge,
       seuil, desert
FROM indexed
"""

RECONCILED_TERRITORY_INDICES = f"""
WITH respelt AS (
    SELECT coalesce(suggested_ville, ville) AS ville, specialite_clean
    FROM practitioners LEFT JOIN ({UNMATCHED_TOWNS}) USING (ville)
)
FROM (WITH practitioners AS (FROM respelt) FROM ({BUILD_TERRITORY_INDICES}))
"""

NATIONAL_KPIS = f"""
WITH {SUPPLY_CTE}
SELECT (SELECT count(*) FROM practitioners) AS total_medecins, count(DISTINCT ville) AS total_villes,
       avg(ism) AS ism_moyen, count(DISTINCT ville) FILTER (desert) AS villes_avec_desert
FROM supply
"""

NATIONAL_SPECIALTY_DENSITY = f"""
WITH {SUPPLY_CTE}
SELECT specialite_clean, sum(nb_medecins)::BIGINT AS nb_medecins, count(*) AS n_towns, avg(ism) AS ism_national
FROM supply GROUP BY ALL
"""

SUFFICIENCY_TABLE = f"""
WITH {RATED_CTE}
SELECT specialite_clean, ville, nb_medecins, population, ism, seuil, statut,
       {_rank_sql('specialite_clean', 'ism DESC, ville')}
FROM rated
"""

STAFFING_PROJECTIONS = f"""
WITH {RATED_CTE},
plans AS (
    SELECT request_id, ville, specialite AS specialite_clean, coalesce(added_doctors, 10) AS added
    FROM user_requests WHERE endpoint = 'staffing'
),
figures AS (
    SELECT request_id, ism AS ism_now, {supply_index_sql('nb_medecins + added', 'population')} AS ism_projected,
           greatest(0, ceil(seuil * population / 10000) - nb_medecins)::BIGINT AS missing_now,
           greatest(0, missing_now - added) AS missing_after,
           if(seuil > 0, least(1, ism_projected / seuil), 0) AS progress, ism_projected >= seuil AS reached
    FROM plans JOIN rated USING (ville, specialite_clean) WHERE added BETWEEN 1 AND 200
)
SELECT request_id,
       CASE WHEN added NOT BETWEEN 1 AND 200 THEN 'invalid' WHEN ism_now IS NULL THEN 'unknown_zone' ELSE 'ok' END
           AS outcome,
       ism_now, ism_projected, missing_now, missing_after, progress, reached
FROM plans LEFT JOIN figures USING (request_id)
"""

ECONOMIC_OPPORTUNITY_RANKING = f"""
WITH {SUPPLY_CTE}, {_build_opportunity_index_cte('supply')}
SELECT specialite_clean, ville, ioe, ioe_badge, ism, pib_par_hab_index, croissance_demo,
       coalesce(population_2024, 50000)::BIGINT AS population_plot, {_rank_sql('specialite_clean', 'ioe DESC, ville')}
FROM indexed
"""

PRACTICE_SITE_RANKING = f"""
WITH {SUPPLY_CTE}, {_build_opportunity_index_cte('supply')}, {KNOWN_DISTRICTS_CTE}
SELECT *, {_rank_sql('specialite_clean', 'ioe DESC, nb_medecins DESC, ville, quartier_clean')}
FROM (SELECT specialite_clean, ville, quartier_clean, ioe, d.nb_medecins
      FROM known_districts d JOIN indexed USING (ville))
ANTI JOIN practitioners USING (specialite_clean, ville, quartier_clean)
"""

COVERAGE_STATUS = f"""
WITH {ZONES_CTE},
grid AS (
    SELECT ville, specialite_clean, coalesce(population_2024, 0)::BIGINT AS population,
           coalesce(nb_medecins, 0) AS nb_medecins, coalesce(seuil, 0.3) AS seuil
    FROM (FROM town_population, (SELECT DISTINCT specialite_clean FROM practitioners))
    LEFT JOIN zones USING (ville, specialite_clean) LEFT JOIN specialty_families ON famille = specialite_clean
)
SELECT ville, specialite_clean, population, nb_medecins, {supply_index_sql('nb_medecins', 'population')} AS ism, seuil,
       CASE WHEN population > 150000 AND ism < 0.1 THEN 'Désert médical' WHEN ism < seuil THEN 'Sous-couvert'
            ELSE 'Bien couvert' END AS statut
FROM grid
"""

MEDICAL_DESERTS = f"""
SELECT specialite_clean, ville, population, nb_medecins, ism,
       greatest(0, ceil(seuil * population / 10000 - nb_medecins))::BIGINT AS manque_estime,
       {_rank_sql('specialite_clean', 'population DESC, ville')}
FROM ({COVERAGE_STATUS}) WHERE statut = 'Désert médical'
"""

TOWN_CENTROIDS = f"""
SELECT ville, count(*) AS n_points, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM practitioners WHERE {HAS_COORDINATES} GROUP BY ville
"""

COVERAGE_MAP = f"SELECT * EXCLUDE (seuil, n_points) FROM ({COVERAGE_STATUS}) JOIN ({TOWN_CENTROIDS}) USING (ville)"

TOWN_SUPPLY = f"""
WITH {SUPPLY_CTE}
SELECT ville, sum(nb_medecins)::BIGINT AS nb_medecins, count(*) AS n_specialties, avg(ism) AS ism_moy
FROM supply GROUP BY ALL
"""

TOWN_DIVERSITY = f"""
WITH {ZONES_CTE}, {_TOWNS_CTE}
SELECT ville, n_specialties, shannon,
       CASE WHEN shannon > 2.5 THEN 'Élevée — offre bien diversifiée' WHEN shannon >= 1.5 THEN 'Moyenne'
            ELSE 'Faible — offre peu diversifiée' END AS shannon_label
FROM towns
"""

GENERALIST_RATIO = f"""
WITH {ZONES_CTE}, {_TOWNS_CTE}
SELECT ville, nb_gen, nb_spec_total, rgs,
       CASE WHEN rgs > 1 THEN 'Orientée soins primaires' WHEN rgs >= 0.5 THEN 'Équilibrée'
            ELSE 'Sur-spécialisée' END AS rgs_label
FROM towns
"""

TOWN_OPPORTUNITIES = f"""
WITH {SUPPLY_CTE},
gaps AS (
    SELECT ville, specialite_clean, coalesce(nb_medecins, 0) AS nb_medecins, coalesce(ism, 0) AS ism_ville,
           ism_national, round_even(ism_national - ism_ville, 3) + 0 AS ecart, ecart > 0 AS opportunite
    FROM (FROM (SELECT DISTINCT ville FROM supply),
               (SELECT specialite_clean, avg(ism) AS ism_national FROM supply GROUP BY ALL))
    LEFT JOIN supply USING (ville, specialite_clean)
)
SELECT *, {_rank_sql('ville', 'ecart DESC, specialite_clean')} FROM gaps
"""

TOWN_PROFILES = f"""
WITH {ZONES_CTE}, {_TOWNS_CTE},
openings AS (
    SELECT ville, list(specialite_clean ORDER BY rank_no)[:3] AS best
    FROM ({TOWN_OPPORTUNITIES}) WHERE opportunite GROUP BY ville
)
SELECT ville, population_2024::BIGINT AS population, nb_medecins, nb_gen, nb_spec_total, rgs, shannon, top_specialties,
       coalesce(best, []) AS top_opportunities
FROM towns LEFT JOIN town_population USING (ville) LEFT JOIN openings USING (ville)
"""

TOWN_VS_NATIONAL = f"""
WITH {SUPPLY_CTE}
SELECT ville, specialite_clean, ism AS ism_ville, avg(ism) OVER (PARTITION BY specialite_clean) AS ism_national,
       {_rank_sql('ville', 'ism, specialite_clean')}
FROM supply
"""

_PER_REQUEST_ARGS = ("PARTITION BY request_id", "< 1e-9")

COMPARE_TOWNS = f"""
WITH {SUPPLY_CTE}, {_build_opportunity_index_cte('supply')}, {_TOWNS_CTE},
compared AS (
    SELECT request_id, ville, population, nb_medecins, ism_moyen, ioe_moyen, shannon, least(rgs, 5) AS rgs
    FROM (SELECT DISTINCT request_id, unnest(villes) AS ville FROM user_requests WHERE endpoint = 'compare')
    JOIN towns USING (ville)
    JOIN (SELECT ville, population, avg(ism) AS ism_moyen, avg(ioe) AS ioe_moyen FROM indexed GROUP BY ALL)
         USING (ville)
    QUALIFY count(*) OVER (PARTITION BY request_id) BETWEEN 2 AND 5
)
SELECT *, {_min_max_scale_sql('ism_moyen', *_PER_REQUEST_ARGS)} AS ism_radar, {_min_max_scale_sql('ioe_moyen', *_PER_REQUEST_ARGS)} AS ioe_radar,
       {_min_max_scale_sql('shannon', *_PER_REQUEST_ARGS)} AS shannon_radar, {_min_max_scale_sql('rgs', *_PER_REQUEST_ARGS)} AS rgs_radar
FROM compared
"""

OPPORTUNITY_RANK_STABILITY = f"""
WITH {SUPPLY_CTE}, {_build_opportunity_index_cte('supply')},
scored AS (
    SELECT specialite_clean, ville, ioe, wealth, low_supply,
           (wealth * pib_norm + low_supply * (1 - ism_norm) + (10 - wealth - low_supply) * croissance_norm) / 10
           AS score
    FROM indexed, range(11) AS first(wealth), range(11) AS second(low_supply)
    WHERE wealth + low_supply <= 10
),
ranked AS (
    SELECT *, 1 + len([other FOR other IN scores IF other > score + 1e-9]) AS rank_no
    FROM (SELECT *, list(score) OVER (PARTITION BY specialite_clean, wealth, low_supply) AS scores FROM scored)
)
SELECT specialite_clean, ville, ioe, (min(rank_no) FILTER (wealth = 4 AND low_supply = 4))::INT AS base_rank,
       min(rank_no)::INT AS best_rank, max(rank_no)::INT AS worst_rank, avg(rank_no) AS mean_rank,
       (count(*) FILTER (rank_no = 1))::INT AS n_first
FROM ranked GROUP BY ALL
"""
