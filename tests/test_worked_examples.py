"""Hand-computed expected results for a small synthetic country whose values fall on the rule thresholds.

    town     inhabitants  wealth  growth   dentists  generalists  ORL
    Arvel        200,000     100     2.0          2           20    1
    Brise        150,000      50     0.0          1            -    -
    Cadou        400,000       0     4.0          -           20    -
    Dorne        150,001      80     1.0          -            -    -

Recommended per 10,000 inhabitants: 0.2 dentists, 1 generalist, and the default 0.3 for ORL.
"""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from careatlas.cli import JOBS
from careatlas.functions import indicators
from careatlas.operators.indices import OpportunityWeights
from tests.support.awkward import day
from tests.support.tables import assert_same_rows, write_tables

DENTIST = "Dentiste"
GENERALIST = "Généraliste"
ORL = "Orl"
ZONE = "ville specialite_clean"
POSITIONS = {"Arvel": (30.0, -8.0), "Brise": (31.0, -8.0), "Cadou": (None, None)}
DISTRICT_ZONES = [
    ("Arvel", DENTIST, "Port", 2),
    ("Arvel", GENERALIST, "Port", 12),
    ("Arvel", GENERALIST, "Gare", 8),
    ("Arvel", ORL, "Gare", 1),
    ("Brise", DENTIST, "Autre/Inconnu", 1),
    ("Cadou", GENERALIST, "Autre/Inconnu", 20),
]
POPULATION = [
    ("Arvel", 200_000, 100, 2.0),
    ("Brise", 150_000, 50, 0.0),
    ("Cadou", 400_000, 0, 4.0),
]
ARVEL_SHANNON = -sum(count / 23 * math.log(count / 23) for count in (2, 20, 1))
ONE_DEGREE_KM = 6371 * math.pi / 180

# Case name -> (job name, job options, columns to compare, expected rows).
CASES = {
    "indices": (
        "build_territory_indices",
        {},
        f"{ZONE} ism ism_norm ioe desert",
        [
            ("Arvel", DENTIST, 0.1, 1.0, 0.5, False),
            ("Arvel", GENERALIST, 1.0, 1.0, 0.5, False),
            ("Arvel", ORL, 0.05, 0.5, 0.7, True),
            ("Brise", DENTIST, 1 / 15, 0.0, 0.6, False),
            ("Cadou", GENERALIST, 0.5, 0.0, 0.6, False),
        ],
    ),
    "the full and the half threshold": (
        "sufficiency_table",
        {},
        f"{ZONE} seuil statut rank_no",
        [
            ("Arvel", DENTIST, 0.2, "Insuffisant", 1),
            ("Brise", DENTIST, 0.2, "Critique", 2),
            ("Arvel", GENERALIST, 1.0, "Suffisant", 1),
            ("Cadou", GENERALIST, 1.0, "Insuffisant", 2),
            ("Arvel", ORL, 0.3, "Critique", 1),
        ],
    ),
    "sufficiency of one specialty": (
        "sufficiency_table",
        {"specialty": "ORL"},
        ZONE,
        [("Arvel", ORL)],
    ),
    "deserts begin above 150,000 inhabitants and below 0.1": (
        "medical_deserts",
        {},
        f"{ZONE} manque_estime rank_no",
        [
            ("Cadou", DENTIST, 8, 1),
            ("Dorne", DENTIST, 4, 2),
            ("Dorne", GENERALIST, 16, 1),
            ("Cadou", ORL, 12, 1),
            ("Arvel", ORL, 5, 2),
            ("Dorne", ORL, 5, 3),
        ],
    ),
    "deserts of one specialty": (
        "medical_deserts",
        {"specialty": "généraliste"},
        ZONE,
        [("Dorne", GENERALIST)],
    ),
    "only located towns are on the map": (
        "coverage_map",
        {},
        f"{ZONE} statut latitude",
        [
            ("Arvel", DENTIST, "Sous-couvert", 30.0),
            ("Arvel", GENERALIST, "Bien couvert", 30.0),
            ("Arvel", ORL, "Désert médical", 30.0),
            *(
                ("Brise", specialty, "Sous-couvert", 31.0)
                for specialty in (DENTIST, GENERALIST, ORL)
            ),
        ],
    ),
    "staffing plans add 0, 1, 200, 201 and by default 10": (
        "staffing_projections",
        {},
        "request_id outcome ism_projected missing_now missing_after progress reached",
        [
            (0, "invalid", None, None, None, None, None),
            (1, "ok", 0.15, 2, 1, 0.75, False),
            (2, "ok", 10.1, 2, 0, 1.0, True),
            (3, "invalid", None, None, None, None, None),
            (4, "ok", 0.6, 2, 0, 1.0, True),
        ],
    ),
    "wealth alone, scaled over all specialties": (
        "economic_opportunity_ranking",
        {"specialty": DENTIST, "weights": OpportunityWeights(1.0, 0.0, 0.0)},
        "ville ioe ioe_badge rank_no",
        [("Arvel", 1.0, "Élevé", 1), ("Brise", 0.5, "Moyen", 2)],
    ),
    "a tie in a ranking goes to the first name": (
        "economic_opportunity_ranking",
        {"specialty": GENERALIST, "weights": OpportunityWeights(0.5, 0.5, 0.0)},
        "ville ioe rank_no",
        [("Arvel", 0.5, 1), ("Cadou", 0.5, 2)],
    ),
    "a tie under a weighting shares the rank": (
        "opportunity_rank_stability",
        {
            "weightings": [
                OpportunityWeights(0.5, 0.5, 0.0),
                OpportunityWeights(1.0, 0.0, 0.0),
            ]
        },
        f"{ZONE} base_rank best_rank worst_rank mean_rank n_first",
        [
            ("Arvel", DENTIST, 2, 1, 2, 1.5, 1),
            ("Brise", DENTIST, 1, 1, 2, 1.5, 1),
            ("Arvel", GENERALIST, 2, 1, 1, 1.0, 2),
            ("Cadou", GENERALIST, 1, 1, 2, 1.5, 1),
            ("Arvel", ORL, 1, 1, 1, 1.0, 2),
        ],
    ),
    "profiles": (
        "town_profiles",
        {},
        "ville nb_medecins rgs shannon top_specialties top_opportunities",
        [
            ("Arvel", 23, 20 / 3, ARVEL_SHANNON, [GENERALIST, DENTIST, ORL], []),
            ("Brise", 1, 0.0, 0.0, [DENTIST], [GENERALIST, ORL, DENTIST]),
            ("Cadou", 20, math.inf, 0.0, [GENERALIST], [GENERALIST, DENTIST, ORL]),
        ],
    ),
    "one town is still set against the nation": (
        "town_profiles",
        {"town": "cadou"},
        "ville top_opportunities",
        [("Cadou", [GENERALIST, DENTIST, ORL])],
    ),
    "the report of one town": (
        "town_reports",
        {"town": "Brise"},
        "ville n_opportunities",
        [("Brise", 3)],
    ),
    "shortfalls": (
        "town_opportunities",
        {"town": "Brise"},
        "specialite_clean ecart rank_no",
        [(GENERALIST, 0.75, 1), (ORL, 0.05, 2), (DENTIST, 0.017, 3)],
    ),
    "the nation": (
        "national_kpis",
        {},
        "total_medecins total_villes ism_moyen villes_avec_desert",
        [(44, 3, (0.1 + 1 + 0.05 + 1 / 15 + 0.5) / 5, 1)],
    ),
    "specialties": (
        "national_specialty_density",
        {},
        "specialite_clean nb_medecins n_towns ism_national",
        [(DENTIST, 3, 2, 1 / 12), (GENERALIST, 40, 2, 0.75), (ORL, 1, 1, 0.05)],
    ),
    "supply": (
        "town_supply",
        {},
        "ville ism_moy",
        [("Arvel", 1.15 / 3), ("Brise", 1 / 15), ("Cadou", 0.5)],
    ),
    "diversity": (
        "town_diversity",
        {},
        "ville shannon",
        [("Arvel", ARVEL_SHANNON), ("Brise", 0.0), ("Cadou", 0.0)],
    ),
    "generalists": (
        "generalist_ratio",
        {},
        "ville rgs_label",
        [
            ("Arvel", "Orientée soins primaires"),
            ("Brise", "Sur-spécialisée"),
            ("Cadou", "Orientée soins primaires"),
        ],
    ),
    "centroids": (
        "town_centroids",
        {},
        "ville n_points latitude",
        [("Arvel", 23, 30.0), ("Brise", 1, 31.0)],
    ),
    "against the nation": (
        "town_vs_national",
        {},
        f"{ZONE} ism_national rank_no",
        [
            ("Arvel", ORL, 0.05, 1),
            ("Arvel", DENTIST, 1 / 12, 2),
            ("Arvel", GENERALIST, 0.75, 3),
            ("Brise", DENTIST, 1 / 12, 1),
            ("Cadou", GENERALIST, 0.75, 1),
        ],
    ),
    "scarcity": (
        "specialty_opportunities",
        {"smallest_town": 21},
        "specialite ville score_opportunite",
        [
            ("dentiste", "Arvel", 21 / 23),
            ("généraliste", "Arvel", 3 / 23),
            ("orl", "Arvel", 22 / 23),
        ],
    ),
    "gaps": (
        "district_gaps",
        {},
        "ville quartier_clean specialty_key nb_medecins",
        [("Arvel", "Gare", "dentiste", 9), ("Arvel", "Port", "orl", 14)],
    ),
    "sites for a practice": (
        "practice_site_ranking",
        {},
        f"{ZONE} quartier_clean ioe rank_no",
        [("Arvel", DENTIST, "Gare", 0.5, 1), ("Arvel", ORL, "Port", 0.7, 1)],
    ),
    "mean features at three grains": (
        "zone_mean_features",
        {},
        f"grain {ZONE} n_rows mean_spec_code mean_district_code",
        [
            ("town", "Arvel", "", 23, 22 / 23, 37 / 23),
            ("town", "Brise", "", 1, 0.0, 0.0),
            ("town", "Cadou", "", 20, 1.0, 0.0),
            ("specialty", "Arvel", GENERALIST, 20, 1.0, 1.6),
            ("district", "Arvel", GENERALIST, 12, 1.0, 2.0),
            ("district", "Arvel", GENERALIST, 8, 1.0, 1.0),
            *(
                (grain, "Arvel", DENTIST, 2, 0.0, 2.0)
                for grain in ("specialty", "district")
            ),
            *(
                (grain, "Arvel", ORL, 1, 2.0, 1.0)
                for grain in ("specialty", "district")
            ),
            *(
                (grain, "Brise", DENTIST, 1, 0.0, 0.0)
                for grain in ("specialty", "district")
            ),
            *(
                (grain, "Cadou", GENERALIST, 20, 1.0, 0.0)
                for grain in ("specialty", "district")
            ),
        ],
    ),
    "Brise lies one degree north of Arvel": (
        "distance_to_care",
        {},
        f"quartier_clean {ZONE} distance_km nearest_ville",
        [
            ("", "Brise", DENTIST, 0.0, "Brise"),
            ("", "Brise", GENERALIST, ONE_DEGREE_KM, "Arvel"),
            ("", "Brise", ORL, ONE_DEGREE_KM, "Arvel"),
            *(
                (district, "Arvel", specialty, 0.0, "Arvel")
                for district in ("", "Port", "Gare")
                for specialty in (DENTIST, GENERALIST, ORL)
            ),
        ],
    ),
}


def practitioners(district_zones: list[tuple]) -> list[tuple]:
    zones = [zone for *zone, count in district_zones for _ in range(count)]
    return [
        (
            row_id,
            str(row_id),
            "Dr",
            "",
            specialty,
            specialty,
            town,
            district,
            "",
            *POSITIONS.get(town, (None, None)),
        )
        for row_id, (town, specialty, district) in enumerate(zones)
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future of result rows per case. Jobs run concurrently because each is too small to saturate Spark."""
    base_request = {"endpoint": "staffing", "ville": "Arvel", "specialite": DENTIST}
    data = write_tables(
        tmp_path_factory.mktemp("country"),
        practitioners=practitioners(DISTRICT_ZONES),
        town_population=[*POPULATION, ("Dorne", 150_001, 80, 1.0)],
        specialty_families=[(DENTIST, 1, [], 0.2), (GENERALIST, 2, [], 1.0)],
        district_rules=[("Port", 1, [], True), ("Gare", 2, [], True)],
        user_requests=[
            dict(base_request, request_id=i, added_doctors=count)
            for i, count in enumerate([0, 1, 200, 201, None])
        ],
    )

    def run_job(job_name: str, options: dict, columns: str) -> list[dict]:
        return [
            row.asDict()
            for row in JOBS[job_name](spark, data, **options)
            .select(*columns.split())
            .collect()
        ]

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_job, *case[:3]) for name, case in CASES.items()}


@pytest.mark.parametrize("name", CASES)
def test_worked_example(results, name):
    *_, columns, expected_rows = CASES[name]
    assert_same_rows(
        results[name].result(),
        [dict(zip(columns.split(), row)) for row in expected_rows],
    )


def test_badge_thresholds_are_inclusive(spark):
    expected = {
        0.7: "Élevé",
        0.6999: "Moyen",
        0.5: "Moyen",
        0.4999: "Modéré",
        0.35: "Modéré",
        0.3499: "Saturé",
    }
    actual = (
        spark.range(1)
        .select(*(indicators.opportunity_badge(F.lit(score)) for score in expected))
        .first()
    )
    assert list(actual) == list(expected.values())


def test_town_spelling_variant_is_counted_under_canonical_name(spark, tmp_path):
    zones = [("Arvel", ORL, "", 3), ("ARVÉL", ORL, "", 1), ("Ailleurs", ORL, "", 2)]
    tables = dict(
        practitioners=practitioners(zones),
        town_population=POPULATION,
        specialty_families=[],
    )
    indices_df = JOBS["reconciled_territory_indices"](
        spark, write_tables(tmp_path, **tables)
    )
    assert sorted(indices_df.select("ville", "nb_medecins", "ism").collect()) == [
        ("Ailleurs", 2, 0.0),
        ("Arvel", 4, 0.2),
    ]


def test_backlog_lists_profiles_without_successful_fetch(spark, tmp_path):
    urls = ["never", "never", "gone", "busy", "fetched", " "]
    listing_rows = [
        (row_id, "Dr", url, "", "Arvel", "Arvel") for row_id, url in enumerate(urls)
    ]
    fetches = [
        ("gone", 500),
        ("gone", 404),
        ("busy", 429),
        ("fetched", 200),
        ("fetched", 500),
    ]
    captures = [
        (i, "a", "profile", url, status, day(i))
        for i, (url, status) in enumerate(fetches)
    ]
    row_with_address = (9, "Dr", "other", "", "Arvel", "1 Rue du Port")
    data = write_tables(
        tmp_path, listings_a=[*listing_rows, row_with_address], page_captures=captures
    )
    assert sorted(JOBS["enrichment_backlog"](spark, data).collect()) == [
        ("busy", 1, 1, 429, True),
        ("gone", 1, 2, 404, False),
        ("never", 2, 0, None, True),
    ]
