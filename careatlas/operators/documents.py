"""User-facing documents: CSV exports, printable town reports and text summaries.

Each document is one row, built by an aggregation bounded by the number of towns or specialties.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.functions.csv_text import BYTE_ORDER_MARK, to_csv_record
from careatlas.functions.indicators import decimals
from careatlas.functions.text import Text
from careatlas.operators import indices, towns

# Maps each spreadsheet kind to its exported columns and their headers.
SPREADSHEETS = {
    "ISM": {
        "ville": "Ville",
        "nb_medecins": "Nb médecins",
        "population": "Population",
        "ism": "ISM",
        "statut": "Statut",
    },
    "IOE": {
        "ville": "Ville",
        "ioe": "IOE",
        "ioe_badge": "Potentiel",
        "pib_par_hab_index": "PIB index",
        "ism": "ISM",
        "croissance_demo": "Croissance démo (%)",
    },
    "deserts": {
        "ville": "Ville",
        "population": "Population",
        "nb_medecins": "Nb médecins",
        "ism": "ISM",
        "manque_estime": "Manque estimé",
    },
    "opportunites": {
        "specialite_clean": "Spécialité",
        "ism_national": "ISM national moyen",
        "ism_ville": "ISM ville",
        "ecart": "Écart",
        "nb_medecins": "Nb médecins",
        "opportunite": "Opportunité",
    },
}
INDEX_COLUMNS = ("ism", "ioe", "ism_national", "ism_ville", "ecart")
MAX_REPORTED_OPPORTUNITIES = 10

_REPORT_TEMPLATE = """<!DOCTYPE html>
<html lang="fr">
<head>
<meta charset="utf-8">
<title>Profil médical — %1$s</title>
<style>
@page { size: A4; margin: 2cm }
body { font: 10pt sans-serif; max-width: 17cm; margin: auto }
table { border-collapse: collapse; width: 100%% }
th, td { border-bottom: 1px solid #ccc; padding: 4pt; text-align: left }
</style>
</head>
<body>
<h1>Profil médical — %1$s</h1>
<h2>Indicateurs clés</h2>
<table>
<tr><th>Population</th><td>%2$s</td></tr>
<tr><th>Médecins recensés</th><td>%3$s</td></tr>
<tr><th>dont généralistes</th><td>%4$s</td></tr>
<tr><th>dont spécialistes</th><td>%5$s</td></tr>
<tr><th>Diversité (Shannon)</th><td>%6$s (%7$s)</td></tr>
<tr><th>Généralistes par spécialiste</th><td>%8$s (%9$s)</td></tr>
</table>
<h2>Principales opportunités</h2>
%10$s
</body>
</html>"""
_OPPORTUNITY_TABLE_TEMPLATE = """<table>
<tr><th>Spécialité</th><th>ISM ville</th><th>ISM national</th><th>Écart</th></tr>
%s
</table>"""
_OPPORTUNITY_ROW_TEMPLATE = "<tr><td>%s</td><td>%s</td><td>%s</td><td>%s</td></tr>"
_NO_OPPORTUNITY_HTML = (
    "<p>Aucune spécialité n'est en retrait sur la moyenne nationale.</p>"
)


def _build_file_name(kind: str, subject_col: str, extension: str) -> Column:
    """Build a file name, replacing slashes with hyphens and, for town names, spaces with underscores."""
    sanitized = (
        F.translate(subject_col, "/ ", "-_")
        if subject_col == "ville"
        else F.translate(subject_col, "/", "-")
    )
    return F.concat(F.lit(f"{kind}_"), sanitized, F.lit(extension)).alias("file_name")


def _concat_by_rank(line: Column, condition: Column | None = None) -> Column:
    """Aggregate a group's lines into one string ordered by ``rank_no``, optionally filtered by ``condition``."""
    entry = F.struct("rank_no", line.alias("line"))
    return F.array_join(
        F.sort_array(
            F.collect_list(entry if condition is None else F.when(condition, entry))
        )["line"],
        "\n",
    )


def _render_spreadsheets(
    ranked_df: DataFrame, kind: str, subject_col: str
) -> DataFrame:
    columns = SPREADSHEETS[kind]
    record = to_csv_record(
        *(
            decimals(name, 3) if name in INDEX_COLUMNS else F.col(name)
            for name in columns
        )
    )
    header = F.lit(f"{BYTE_ORDER_MARK}{','.join(columns.values())}\n")
    sheets_df = (
        ranked_df.withColumn("record", record)
        .groupBy(subject_col)
        .agg(
            F.count("*").alias("row_count"),
            F.concat(header, _concat_by_rank(F.col("record"))).alias("content"),
        )
    )
    id_cols = (
        F.lit(kind).alias("kind"),
        F.col(subject_col).alias("subject"),
        _build_file_name(kind, subject_col, ".csv"),
    )
    return sheets_df.select(*id_cols, "row_count", "content")


def build_dashboard_spreadsheets(
    supply: DataFrame, population: DataFrame, families: DataFrame
) -> DataFrame:
    """Build the CSV exports: sufficiency, opportunity and desert tables per specialty, and opportunities per town."""
    deserts_df = indices.deserts(indices.compute_coverage(supply, population, families))
    return (
        _render_spreadsheets(
            indices.rank_by_sufficiency(supply, families), "ISM", "specialite_clean"
        )
        .union(
            _render_spreadsheets(
                indices.rank_by_opportunity(supply), "IOE", "specialite_clean"
            )
        )
        .union(_render_spreadsheets(deserts_df, "deserts", "specialite_clean"))
        .union(
            _render_spreadsheets(towns.opportunities(supply), "opportunites", "ville")
        )
    )


def _escape_html(text: Text) -> Column:
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _format_french_number(col_name: str, decimal_places: int = 0) -> Column:
    """Format a number with spaces as thousands separators and a decimal comma."""
    return F.translate(F.format_number(col_name, decimal_places), ",.", " ,")


def town_reports(supply: DataFrame, population: DataFrame) -> DataFrame:
    """Render one A4 HTML report per town, with its key metrics and top opportunities."""
    is_reported = F.col("opportunite") & (
        F.col("rank_no") <= MAX_REPORTED_OPPORTUNITIES
    )
    metrics = (
        _format_french_number(name, 3)
        for name in ("ism_ville", "ism_national", "ecart")
    )
    table_row = F.format_string(
        _OPPORTUNITY_ROW_TEMPLATE, _escape_html("specialite_clean"), *metrics
    )
    profiles_df = towns.profiles(
        supply,
        population,
        F.count_if(is_reported).alias("n_opportunities"),
        _concat_by_rank(table_row, is_reported).alias("rows"),
    )
    report_html = F.format_string(
        _REPORT_TEMPLATE,
        _escape_html("ville"),
        F.when(F.col("population") > 0, _format_french_number("population")).otherwise(
            "N/D"
        ),
        _format_french_number("nb_medecins"),
        _format_french_number("nb_gen"),
        _format_french_number("nb_spec_total"),
        _format_french_number("shannon", 2),
        "shannon_label",
        _format_french_number("rgs", 2),
        "rgs_label",
        F.when(
            F.col("n_opportunities") > 0,
            F.format_string(_OPPORTUNITY_TABLE_TEMPLATE, "rows"),
        ).otherwise(_NO_OPPORTUNITY_HTML),
    )
    file_name = _build_file_name("rapport", "ville", ".html")
    return profiles_df.select(
        "ville",
        file_name,
        "population",
        "nb_medecins",
        "n_opportunities",
        report_html.alias("content"),
    )


def _format_french_list(array_col: str) -> Column:
    """Format an array of strings as a French list: ``A, B et C``."""
    all_but_last = F.array_join(
        F.filter(array_col, lambda _, index: index < F.size(array_col) - 1), ", "
    )
    return F.concat_ws(
        " et ",
        F.when(F.size(array_col) > 1, all_but_last),
        F.try_element_at(array_col, F.lit(-1)),
    )


def town_narratives(supply: DataFrame, population: DataFrame) -> DataFrame:
    """Summarize each town in three French sentences: size, specialty mix and best specialties for a new practice."""
    doctors_text = F.concat(
        _format_french_number("nb_medecins"),
        F.when(F.col("nb_medecins") > 1, " médecins").otherwise(" médecin"),
    )
    size_sentence = F.when(
        F.col("population") > 0,
        F.format_string(
            "%s compte %s pour %s habitants.",
            "ville",
            doctors_text,
            _format_french_number("population"),
        ),
    ).otherwise(
        F.format_string(
            "%s compte %s, pour une population inconnue.", "ville", doctors_text
        )
    )
    supply_sentence = F.format_string(
        "L'offre, menée par %s, est %s et sa diversité est %s (indice de Shannon de %s).",
        _format_french_list("top_specialties"),
        F.lower("rgs_label"),
        F.lower(F.substring_index("shannon_label", " ", 1)),
        _format_french_number("shannon", 2),
    )
    advice_sentence = F.when(
        F.size("top_opportunities") == 0,
        F.lit(
            "Aucune spécialité n'y est en retrait sur la moyenne nationale, et aucune n'est donc à privilégier."
        ),
    ).otherwise(
        F.format_string(
            "Pour s'y installer, mieux vaut privilégier %s, en retrait sur la moyenne nationale%s.",
            _format_french_list("top_opportunities"),
            F.when(F.col("population") > 0, "").otherwise(
                ", sous réserve d'en connaître la population"
            ),
        )
    )
    narrative = F.concat_ws(" ", size_sentence, supply_sentence, advice_sentence).alias(
        "narrative"
    )
    return towns.profiles(supply, population).select(
        "ville", "top_opportunities", narrative
    )
