"""Schemas of the input tables. The first column of each table is its row identifier."""

SCHEMAS = {
    "listings_a": """row_id bigint, nom_professionnel string, profile_url string, specialite string, ville string,
        adresse_complete string, latitude string, longitude string, scraped_at timestamp_ntz""",
    "listings_b": """row_id bigint, nom_professionnel string, profile_url string, specialite string, ville string,
        adresse_brute string, source string, scraped_at timestamp_ntz""",
    "listings_c": """row_id bigint, nom_professionnel string, profile_url string, specialite string, ville string,
        adresse_complete string, source string, scraped_at timestamp_ntz""",
    "merged": """merge_key string, origin string, origin_row_id bigint, nom_professionnel string, profile_url string,
        specialite string, ville string, adresse_complete string, latitude string, longitude string, source string""",
    "history": """merge_key string, valid_from date, valid_to date, change string, origin string, origin_row_id bigint,
        nom_professionnel string, profile_url string, specialite string, ville string, adresse_complete string,
        latitude string, longitude string, source string""",
    "page_captures": """capture_id bigint, site string, kind string, url string, status int, fetched_at timestamp_ntz,
        html string""",
    "csv_files": "file_id bigint, site string, file_name string, landed_at timestamp_ntz, content string",
    "practitioners": """row_id bigint, doctor_id string, nom_professionnel string, profile_url string,
        specialite string, specialite_clean string, ville string, quartier_clean string, adresse_complete string,
        latitude double, longitude double, source string""",
    "user_requests": """request_id bigint, requested_at timestamp_ntz, endpoint string, ville string,
        specialite string, quartier string, search_text string, page_no int, page_size int, added_doctors int,
        villes array<string>""",
    "town_population": "ville string, population_2024 int, pib_par_hab_index int, croissance_demo double",
    "town_aliases": "variante string, ville string",
    "district_rules": "quartier string, priority int, patterns array<string>, known boolean",
    "specialty_families": "famille string, priority int, keywords array<string>, seuil double",
    "crawl_terms": "slug string, axis string, seq_no int, label string",
    "quality_rules": """name string, kind string, columns array<string>, severity string, tolerated double,
        pattern string, low array<double>, high array<double>, lookup_table string, lookup_columns array<string>,
        given array<string>, measure string""",
}

_ADDRESS_ALIASES = ("adresse_complete", "adresse_brute")


def get_column_aliases(column: str) -> tuple[str, ...]:
    """Return the accepted names for a raw listing column, in order of preference."""
    return _ADDRESS_ALIASES if column in _ADDRESS_ALIASES else (column,)
