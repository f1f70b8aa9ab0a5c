"""Small tables of edge cases. Every person, place, page and file in them is made up for the tests."""

import random
from datetime import datetime, timedelta

NBSP = "\N{NO-BREAK SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NAN = float("nan")
A = "https://a.example"
B = "https://b.example"
C = "https://c.example"


def day(offset_days: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=offset_days)


LISTINGS_A = [
    (
        -5,
        " dr o'neil EL-AMRÉ ",
        f"{A}/praticien/oneil",
        "Chirurgien dentiste",
        " belport ",
        None,
        "33.5",
        "-7.5",
        day(0),
    ),
    (
        2,
        f"Dr O'Neil  El-Amre{ACUTE}",
        f"{A}/praticien/oneil",
        "ORL",
        "BELPORT",
        "1 Rue Haute",
        "40",
        "-7",
        day(0.99),
    ),
    (3, "DrO'NeilEl-Amre", " ", None, "Bel-Port", "Non spécifiée", "33", None, None),
    (4, None, None, "", None, "", None, "5", day(1)),
    (5, "", "", "  ", "", f" {NBSP}", "NaN", "-7", day(1)),
    (
        6,
        "  ",
        f"{A}/praticien/shared",
        ",x",
        "  ",
        "Hay Amal, 10000, Maroc",
        "3.1e1",
        "-.7e1",
        day(1),
    ),
    (
        7,
        "Dr Lina Sol",
        f"{A}/praticien/sol",
        "PÉDOPSYCHIATRE",
        "St. Mar (Nord)",
        " St. Mar (Nord) ",
        "+27",
        "-14.",
        day(2),
    ),
    (
        8,
        "Dr Omar Vik",
        f"{A}/praticien/vik",
        "orl, radio",
        "st. mar (nord)",
        "2 Bd StX Mar, ST. MAR (NORD).",
        "33,5",
        "3d",
    ),
    (
        9,
        "Dr Ada Nur",
        f"{A}/praticien/nur",
        f"Pe{ACUTE}diatre",
        "Val\\E",
        "3 Av. Marocaine, , Val\\e - MAROC",
        "1e999",
        "-7",
    ),
    (
        10,
        "سلمى نور",
        f"{A}/praticien/shared",
        "Généraliste",
        "Rivé",
        "Clinique de radiologie. Rue 4, Médecin du sport",
    ),
    (
        11,
        "Dr Tom\tBel",
        f"{A}/praticien/gone",
        "Cardio",
        "rive",
        f"Non spécifiée{NBSP}",
        f"{NBSP}36\n",
        "-1",
        day(2),
    ),
    (
        12,
        "Dr Eva Dor",
        f"{A}/praticien/gone",
        "Cardio",
        "Rivé",
        "Rivé",
        "-7",
        "33",
        day(2),
    ),
    (
        13,
        "Dr Ali Zen",
        f"{A}/praticien/busy",
        "Cardio",
        "Non spécifiée",
        None,
        "0",
        "0",
        day(2),
    ),
    (
        14,
        "Dr Noa Fay",
        f"{A}/praticien/bare",
        "Cardio",
        "Belport",
        "",
        "30",
        "-8",
        day(2),
    ),
    (
        15,
        "Dr Ivo Kar",
        f"{A}/praticien/never",
        "Cardio",
        "Belport",
        "Belport, maroc",
        "",
        "-",
        day(2),
    ),
    (
        2**40,
        "Dr Zia Lun",
        f"{A}/praticien/never",
        "Cardio",
        "Belport",
        None,
        None,
        None,
        day(3),
    ),
    (
        17,
        "Dr Max Oru",
        None,
        "Cardio",
        "Belport",
        f"Q. des Fleurs, neurochirurgie{ACUTE} 2, maroc{ACUTE}, 12345 ",
    ),
    (
        18,
        "Dr Long",
        None,
        "Cardio",
        "Belport",
        "rue du médecin " * 400 + "(fin), les oliviers, gastro-entérologue",
    ),
]

LISTINGS_B = [
    (
        1,
        "DR O'NEIL EL-AMRE",
        f" {B}/medecin/x/y/dr-oneil-7 ",
        "Dentiste",
        "Belport",
        " Non spécifiée ",
        "b",
        day(0),
    ),
    (
        2,
        "Dr O'Neil El-Amré",
        f"{B}/medecin/x/y/dr-oneil-8//",
        "Dentiste",
        "Belport",
        "Quartier Haut Lac, Rue 3",
        None,
    ),
    (3, "Dr Tom Bel", " ", None, "RIVÉ", f" 12 hay{NBSP} Amal 2 "),
    (4, None, f"{A}/praticien/shared ", None, None, "Rue Sidi Mélo"),
    (5, "Dr Sam Wu", f"{B}/medecin/x/y/dr-wu", "ORL", "Lacville", "CITÉ DES PINS\n"),
    (
        6,
        "Dr SamWu",
        f"{A}/praticien/sol",
        "ORL",
        "lacvillé",
        f"les Olivie{ACUTE}rs et melo",
    ),
    (
        7,
        "Dr Ali Zen",
        None,
        None,
        "non specifiee",
        "coq rouge, Sidi el Kebir du Grand Lac Vert",
    ),
    (8, "", "", "", "Lacville", None),
    (9, "a_b", None, None, "c", f"e{ACUTE}q. l'orée"),
    (10, "a", None, None, "b_c", "Q.  Aïn-Sel et ses très longs alentours"),
]

LISTINGS_C = [
    (
        9,
        "Dr O'Neil El-Amre",
        f"{C}/fiche/1.php ",
        "Dentiste",
        "Belport",
        "  9 Rue Basse ",
        "c",
        day(0),
    ),
    (
        3,
        "Dr Sam Wu",
        f"{C}/fiche/2.php",
        "ORL",
        "Lacville",
        "5 Rue du Lac",
        "c",
        day(1),
    ),
    (4, "Dr Kim Roy", f"{C}/fiche/2.php", "ORL", "Rive", None, None, None),
    (5, "Dr Noa Fay", None, "ORL", "Belport", ""),
    (6, "Dr Noa Fay", None, "ORL", "Belport", "7 Rue Tardive"),
]

_SEARCH_PAGE = """<html><script>var card = '<div class="result-box"><h2><a>Dr Script</a></h2></div>';</script>
<!-- <div class="result-box"><h2><a href="/praticien/hidden">Dr Hidden</a></h2></div> -->
<div class="result-box"><h2><a href="/x"> </a></h2><h3><a>Dr Shadowed</a></h3></div>
<DIV data-note="a > b" CLASS='carte result-box'><h2><a href=/praticien/sol?de=1&amp;x=2>Dr<b>Lina</b>Sol</a></h2>
  <p>Ouvert à 9</p><p><b>P&eacute;diatre</b>&nbsp;&agrave; Belport et à distance</p></DIV>
<div class="result-box-pub"><h2><a href="/pub">Dr Advert</a></h2></div>
<div class="result-box"><h3><a href="#">Dr "New", One</a></h3>
  <a class="btn btn-profile" href="http://a.example/n">Voir</a></div>
<div class="result-box"><h2><a href="/rdv/1">dr lina sol</a></h2>
  <a class="profile_url" href="/praticien/oneil"><img></a></div>
<div class="result-box"><h2><a>Dr No Link</a></h2></span><p>ORL à Rivé</div>
<div class="result-box"><h2><a href="/praticien/bare">Dr Cut Off"""

_PROFILES_A = {
    "oneil": """<div class="rdv-block x"><div><p><i class="fa-map-marker"></i> 1 Rue Autre</p></div>
        <a href="/maps?q=1,2">Plan</a></div>
        <div class="info-section"><h4>ACC&Egrave;S</h4><p> 4  Rue Neuve<br>Étage</p></div>
        <a href="https://geo.example/maps?q=cabinet&amp;q=33.1.2,-7-&amp;z=3">Plan</a>""",
    "sol": """<section><h3>Les\n  Rendez-vous</h3> disponibles <span class="address">2 Rue Autre</span></section>
        <div>Cabinet :\r\n <span class="address">5 Bd Sud</span></div>
        <a href="/maps?q=ici">Plan</a><a href="/maps?q=1,2"></a>""",
    "bare": """<div class="info-section">Accès</div><p><i class="fa-location-dot"></i></p>
        <a href="/maps?q=31.5,-8.25">Plan</a>""",
    "vik": """<div class="indications-section"><p>RDC</p><p>Sonner deux fois</p></div>
        <div class="cabinet-section"><p>8 Rue du Cabinet</p></div><div class="access-section"><p>7 Rue <b>Est</b></p>
        </div>""",
    "nur": """<h4>Autres lieux</h4><p>a<p>b<p>c<p>Trop loin</p>
        <h4>Lieu de consultation</h4><a>Prendre RDV</a><li>Clinique""",
    "shared": """<div>Une longue introduction qui précède les rendez-vous disponibles
        <dl><dt>Adresse<dd>Voir ci-dessous<dd>Rue 1<dd>Grande Avenue</dl></div>""",
}

_LISTING_B = f"""<a href="/medecin/x/y/dr-oneil-8">1</a><a href='{B}/medecin/x/y/dr-oneil-7'>2</a>
  <a href="/conseils/dr-z-3">3</a>
<a href="/medecin/orl/st-mar/dr-new-08/">4</a><a href="/medecin/orl/st-mar/dr-new-08/">4</a><a name="no-href"></a>
<a href="/medecin/orl/dr-wu?a=1&amp;b=2">5</a><a href="/medecin/x/y/dr-lost-9#avis">6</a>
<!-- <a href="/medecin/x/y/dr-hidden-1"> -->"""

_PROFILE_B = """<a href="/medecin/">Annuaire</a><a href="/medecin/orl"><i></i></a>
  <a href="/medecin/orl/?tri=a/b"> O<b>RL</b> </a>
<h1> dr  ANA d&#39;or </h1><h1>Second</h1><span class="profile__adr">1234567 Rue Marocaine,</span>
<span class="x profile__adr"><b>Belport</b> 20000 MAROC</span><span class="profile__adr">Maroc</span>"""

_LISTING_C = """<h2>Résultats</h2><article><h2><a href="/fiche/1.php">Dr Twice</a></h2><p>1 Rue Perdue du Nord</p>
  </article>
<article><h2><a href="https://c.example/fiche/2.php">Dr <b>É</b>lan</a></h2><p>Bureau 2</p><p>Cabinet de groupe</p>
  <div><p> 30 Place   Ronde, MAROC </p></div></article><article><h2><a href="/fiche/9.php">Dr Élan </a></h2></article>
<div class="result-search-item-profession"><h2><a href="/fiche/3.php">Dr Twice</a></h2>
  <p itemprop="streetAddress">Maroc</p></div>
<div class="result-search-item-profession"><h2><a></a></h2><p>2 Rue Sans Marque</p></div>
<div class="result-search-item-profession"><h2>Annonce</h2></div><article><h2><a href="/fiche/4.php">DR ÉLAN</a></h2>
  </article>
<a href="?page=2">2</a><a href="?tri=1&amp;page=9000000000">Fin</a>"""

PAGE_CAPTURES = [
    (1, "a", "listing", f"{A}/recherche/page/10", 200, day(0), _SEARCH_PAGE),
    (
        2,
        "a",
        "listing",
        f"{A}/recherche/page/9",
        200,
        day(1),
        _SEARCH_PAGE.replace("Rivé", "Lacville"),
    ),
    (
        2,
        "a",
        "listing",
        f"{A}/recherche/page/9",
        200,
        day(1),
        _SEARCH_PAGE.replace("Rivé", "Lacville"),
    ),
    (
        0,
        "a",
        "listing",
        f"{A}/recherche",
        200,
        day(0),
        _SEARCH_PAGE.replace("Cut Off", "Unnumbered"),
    ),
    (
        3,
        "a",
        "listing",
        f"{A}/recherche/page/1",
        500,
        day(0),
        _SEARCH_PAGE.replace("Cut Off", "Error Page"),
    ),
    (4, "a", "listing", f"{A}/recherche/page/2", 200, day(0), None),
    *(
        (capture_id, "a", "profile", f"{A}/praticien/{name}", 200, day(3), html)
        for capture_id, (name, html) in enumerate(_PROFILES_A.items(), start=10)
    ),
    (20, "a", "profile", f"{A}/praticien/bare", 200, day(2), _PROFILES_A["oneil"]),
    (9, "a", "profile", f"{A}/praticien/sol", 200, day(3), None),
    (21, "a", "profile", f"{A}/praticien/gone", 404, day(5), _PROFILES_A["oneil"]),
    (22, "a", "profile", f"{A}/praticien/gone", 429, day(4), None),
    (23, "a", "profile", f"{A}/praticien/busy", 403, day(4), None),
    (24, "a", "profile", f"{A}/praticien/busy", None, day(4), None),
    (24, "a", "profile", f"{A}/praticien/busy", None, day(4), None),
    (30, "b", "listing", f"{B}/medecin/orl/st-mar?suite=1", 200, day(0), _LISTING_B),
    (
        31,
        "b",
        "listing",
        f"{B}/medecin/dentiste/belport",
        200,
        day(0),
        '<a href="/medecin/x/y/dr-oneil-7">',
    ),
    (32, "b", "listing", f"{B}/medecin/orl/belport", None, day(0), None),
    (33, "b", "profile", f"{B}/medecin/x/y/dr-oneil-7", 200, day(1), _PROFILE_B),
    (34, "b", "profile", f"{B}/medecin/x/y/dr-oneil-8", 200, day(1), _PROFILE_B),
    (35, "b", "profile", f"{B}/medecin/orl/st-mar/dr-new-08/", 200, day(2), None),
    (36, "b", "profile", f"{B}/medecin/orl/st-mar/dr-new-08/", 200, day(1), _PROFILE_B),
    (
        37,
        "b",
        "profile",
        f"{B}/medecin/orl/dr-wu?a=1&b=2",
        200,
        day(1),
        '<h1>Dr Lina Sol</h1><a href="/medecin/o/b">',
    ),
    (40, "c", "listing", f"{C}/liens/orl/st-mar.php", 200, day(0), _LISTING_C),
    (
        41,
        "c",
        "listing",
        f"{C}/liens/orl/st-mar.php?page=3",
        200,
        day(0),
        "<p>Rien</p>",
    ),
    (42, "c", "listing", f"{C}/liens/orl/st-mar.php?page=2", 503, day(0), _LISTING_C),
    (
        43,
        "c",
        "listing",
        f"{C}/liens/dentiste/st-mar.php?page=02",
        200,
        day(0),
        _LISTING_C[:300] + '<a href="?page=2">',
    ),
    (
        44,
        "c",
        "listing",
        f"{C}/liens/dentiste/belport.php",
        404,
        day(0),
        '<a href="?page=7">',
    ),
    (
        45,
        "c",
        "listing",
        f"{C}/liens/orl/ailleurs.php",
        200,
        day(0),
        _LISTING_C.replace("9000000000", "1"),
    ),
    (46, "c", "listing", f"{C}/liens/orl/ailleurs.php?page=2", 200, day(0), None),
    (47, "c", "listing", f"{C}/liens/orl/ailleurs.php?page=5", 200, day(0), None),
]

_HEADER = "nom_professionnel,profile_url,specialite,ville,adresse_complete,source"
_QUOTED_HEADER = ",".join(f'"{name}"' for name in _HEADER.split(","))
_MALFORMED_CSV = f"""{BOM}\r\n{_HEADER}\r\n Dr A ,,"x, ""y""\r\n\r\nz",5" V,"1 Rue",c\r\n\r\n{_QUOTED_HEADER}
too,few\na,b,c,d,e,f,too many\n,,,,,\n \nDr Z,u,s,v,a,"cut\noff"""

CSV_FILES = [
    (1, "b", "b_1.csv", day(0), _MALFORMED_CSV),
    (1, "b", "b_1.csv", day(0), _MALFORMED_CSV),
    (
        2,
        "a",
        "a_2.csv",
        day(0.5),
        "ville,adresse_brute,note,note,latitude\nBelport,2 Rue,,x,33\nBelport,2 Rue,,x,33",
    ),
    (3, "b", "b_3.csv", day(0.9), "adresse_brute,adresse_complete\nraw,\n"),
    (4, "c", "c_4.csv", day(1), None),
    (5, "c", "c_5.csv", day(1), ""),
    (6, "c", "c_6.csv", day(-9), f"{_HEADER}\n"),
    (7, "a", "a_7.csv", day(2), 'ville\n""\n"' + 'long ""text"", ' * 5000 + '"\n'),
]

_TOWNS = (
    ["Belport"] * 6
    + ["Rivé"] * 3
    + ["Rive", "belport", "St. Mar (Nord)", "Non spécifiée", "Haut/Bas <Lac>", ""]
)
_SPECIALTIES = ["Généraliste"] * 4 + [
    "Dentiste",
    "Pédiatre",
    "Pediatre",
    "PÉDIATRE",
    "Psychiatre/Psychologue",
    "",
]
_SPECIALTIES += ["Orl", "Sage femme", "Oncologue", "Autres", "Urologue"]
_DISTRICTS = ["Autre/Inconnu"] * 3 + [
    "Mélo",
    "Les Oliviers",
    "Sidi Mélo",
    "Zone Libre",
    "\N{GRINNING FACE}",
    "ﬁn",
    "",
]
_ACTIVITIES = ["Médecine générale"] * 4 + [
    "",
    "ab",
    f" ab{NBSP},,c d",
    "ORL,orl , x",
    "é\N{GRINNING FACE}",
]
_POSITIONS = [(None, None)] * 3 + [
    (33.5, -7.5),
    (27.0, -1.0),
    (NAN, -7.0),
    (31.0, None),
    (48.8, 2.3),
    (30.0, NAN),
]


def _build_practitioners() -> list[tuple]:
    choice = random.Random(7).choice
    rows = []
    for index in range(160):
        person_id = choice(range(120))
        name = choice([f"Dr N{person_id}"] * 12 + [f"Dr M{person_id}", None])
        practice_fields = (
            choice(_SPECIALTIES),
            choice(_TOWNS),
            choice(_DISTRICTS),
            choice(["1 Rue", "Non spécifiée"]),
        )
        id_fields = (index - 20) ** 7, f"{person_id:016x}", name, f"{A}/{person_id}"
        rows.append(
            (
                *id_fields,
                choice(_ACTIVITIES),
                *practice_fields,
                *choice(_POSITIONS),
                "a",
            )
        )
    single_doctor_town_row = (
        5,
        "f" * 16,
        "Dr 100% Seul_",
        None,
        "x",
        "Généraliste",
        "Îlot",
        "Mélo",
        "1 Rue",
        None,
        None,
        "c",
    )
    return [single_doctor_town_row, *reversed(rows)]


def _build_requests() -> list[dict]:
    zones = [
        ("Belport", "Généraliste"),
        ("Rivé", " pédiatre "),
        ("BELPORT", None),
        (None, "Dentiste"),
        ("", ""),
    ]
    zones += [
        ("Nulle Part", "Orl"),
        ("Îlot", "Orl"),
        ("Îlot", "Généraliste"),
        ("Rivé", None),
        ("Belport", "Dentiste"),
    ]
    pages = [
        (None, None),
        (2, 7),
        (1, 50_000),
        (2**31 - 1, 50_000),
        (0, 5),
        (1, 0),
        (1, 50_001),
        (23, 7),
        (2, 7),
    ]
    search_texts = [
        None,
        "",
        NBSP,
        " DR N1 ",
        "dr n1",
        "%",
        "l_",
        ".",
        "é",
        "(nord)",
        "dentiste\nbelport",
        "dentiste belport",
    ]
    town_lists = [
        None,
        [],
        ["Belport"],
        ["Belport", None, "Belport", "Nulle Part"],
        ["Îlot", "Rivé", "Belport", "Rivé"],
    ]
    town_lists += [["Rive", "Non spécifiée"], sorted(set(_TOWNS))]
    requests = [{"endpoint": "search", "search_text": text} for text in search_texts]
    requests += [{"endpoint": "compare", "villes": towns} for towns in town_lists]
    for town, specialty in zones:
        zone = {"ville": town, "specialite": specialty}
        requests += [
            {"endpoint": "list", **zone, "page_no": page, "page_size": size}
            for page, size in pages
        ]
        requests += [
            {"endpoint": "staffing", **zone, "added_doctors": added}
            for added in (None, 0, 200, 2**31 - 1)
        ]
        requests += [
            {"endpoint": "zone", **zone, "quartier": district}
            for district in (None, "", "Mélo")
        ]
        requests.append({"endpoint": "gaps", **zone})
    return [
        {"request_id": request_id, "requested_at": day(0), **request}
        for request_id, request in enumerate(requests)
    ]


EDGE_CASE_TABLES = {
    "listings_a": LISTINGS_A,
    "listings_b": LISTINGS_B,
    "listings_c": LISTINGS_C,
    "page_captures": PAGE_CAPTURES,
    "csv_files": CSV_FILES,
    "practitioners": _build_practitioners(),
    "user_requests": _build_requests(),
    "town_population": [
        ("Belport", 410_003, 100, 1.5),
        ("Rivé", 150_000, None, -0.5),
        ("Rivè", 9, 20, None),
        ("St. Mar (Nord)", 0, 40, 2.0),
        ("Îlot", None, None, None),
        ("Grand Vide", 2_000_000_000, 70, 0.0),
    ],
    "town_aliases": [
        ("Bel-Port", "Belport"),
        ("Rive", "Rivé"),
        ("Rivé", "Rivé-Sur-Mer"),
    ],
    "district_rules": [
        ("Sidi Mélo", 2, ["sidi melo"], True),
        ("Mélo", 1, ["mélo", "melo", None], True),
        ("Les Oliviers", 1, ["oliviers"], True),
        ("Zone Libre", 3, [], False),
        ("Autre/Inconnu", 4, ["specifiee"], True),
    ],
    "specialty_families": [
        ("Dentiste", 1, ["dentiste"], 0.0),
        ("Psychiatre/Psychologue", 2, ["psych"], 0.3),
        ("Pédiatre", 2, ["pédia", "pédo"], 1.2),
        ("Radiologue", 3, ["radio"], 0.3),
        ("Chirurgien", 4, ["chirur"], 0.3),
        ("Généraliste", 5, ["généraliste"], 10.0),
    ],
    "crawl_terms": [
        ("orl", "specialty", 2, "ORL"),
        ("dentiste", "specialty", 1, "Dentiste"),
        ("st-mar", "town", 1, None),
        ("belport", "town", 2, None),
    ],
}
