"""DuckDB SQL expressions and CTEs shared by the ``*_sql`` modules."""

WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def plain(expr: str) -> str:
    return f"lower(strip_accents(coalesce({expr}, '')))"


def normalize_sql(expr: str) -> str:
    return (
        f"trim(regexp_replace({plain(expr)}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"
    )


def capitalize_sql(expr: str) -> str:
    return f"upper(substr({expr}, 1, 1)) || lower(substr({expr}, 2))"


def display_name_sql(expr: str) -> str:
    tokens = rf"regexp_extract_all({trim_sql(expr)}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+')"
    title_cased = f"array_to_string([{capitalize_sql('run')} FOR run IN {tokens}], '')"
    return f"CASE WHEN {expr} <> '' THEN coalesce({title_cased}, '') END"


def usable(address: str) -> str:
    return f"(coalesce({trim_sql(address)}, '') NOT IN ('', 'Non spécifiée'))"


def supply_index_sql(count: str, population: str) -> str:
    return (
        f"CASE WHEN {population} > 0 THEN ({count}) * 10000 / {population} ELSE 0 END"
    )


ACTIVITY_COUNT = f"len([piece FOR piece IN string_split(specialite, ',') IF length({trim_sql('piece')}) > 2])"

HAS_COORDINATES = "(NOT isnan(latitude) AND NOT isnan(longitude))"

RAW_ROWS_CTE = """raw_rows AS (
    SELECT site, row_id, coalesce(COLUMNS(['nom_professionnel', 'profile_url', 'specialite', 'ville',
                                           'adresse_complete', 'latitude', 'longitude']), '')
    FROM (SELECT 'a' AS site, * FROM listings_a
          UNION ALL BY NAME SELECT 'b' AS site, *, adresse_brute AS adresse_complete FROM listings_b
          UNION ALL BY NAME SELECT 'c' AS site, * FROM listings_c)
)"""

ZONES_CTE = "zones AS (SELECT ville, specialite_clean, count(*) AS nb_medecins FROM practitioners GROUP BY ALL)"

SUPPLY_CTE = f"""{ZONES_CTE},
supply AS (
    SELECT *, coalesce(population_2024, 0)::BIGINT AS population, {supply_index_sql('nb_medecins', 'population')} AS ism,
           population > 150000 AND ism < 0.1 AS desert
    FROM zones LEFT JOIN town_population USING (ville)
)"""

RATED_CTE = f"""{SUPPLY_CTE},
rated AS (
    SELECT *, CASE WHEN ism >= seuil THEN 'Suffisant' WHEN ism >= seuil / 2 THEN 'Insuffisant' ELSE 'Critique' END
              AS statut
    FROM (SELECT supply.*, coalesce(seuil, 0.3) AS seuil
          FROM supply LEFT JOIN specialty_families ON famille = specialite_clean)
)"""

KNOWN_DISTRICTS_CTE = """known_districts AS (
    SELECT ville, quartier_clean, count(*) AS nb_medecins FROM practitioners
    WHERE quartier_clean IN (SELECT quartier FROM district_rules WHERE known) AND quartier_clean <> 'Autre/Inconnu'
    GROUP BY ALL
)"""

MODELING_CTE = """modeling AS (
    SELECT row_id, doctor_id, ville, specialite_clean, quartier_clean,
           (dense_rank() OVER (ORDER BY ville) - 1)::INT AS city_code,
           (dense_rank() OVER (ORDER BY specialite_clean) - 1)::INT AS spec_code,
           (dense_rank() OVER (ORDER BY quartier_clean) - 1)::INT AS district_code,
           coalesce((y - avg(y) OVER ()) / nullif(stddev_pop(y) OVER (), 0), 0) AS latitude_scaled,
           coalesce((x - avg(x) OVER ()) / nullif(stddev_pop(x) OVER (), 0), 0) AS longitude_scaled
    FROM (SELECT *, CASE WHEN NOT isnan(latitude) THEN latitude ELSE 0 END AS y,
                    CASE WHEN NOT isnan(longitude) THEN longitude ELSE 0 END AS x
          FROM practitioners)
)"""

ZONE_COUNT_PER_ROW_CTE = f"""counted_rows AS (
    SELECT row_id, zone_count
    FROM practitioners
    JOIN (SELECT ville, specialite_clean,
                 greatest(count(DISTINCT doctor_id) FILTER ({ACTIVITY_COUNT} > 0), 1) AS zone_count
          FROM practitioners GROUP BY ville, specialite_clean) USING (ville, specialite_clean)
)"""
