"""User-facing queries over the full directory."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.functions import geo
from careatlas.functions.activities import count_activities
from careatlas.functions.text import null_to_empty, trim
from careatlas.operators.joins import tiled_cross_join
from careatlas.operators.matching import with_matches
from careatlas.operators.ordering import rank
from careatlas.vocabulary import COORDINATES, UNSPECIFIED

SEARCH_COLUMNS = ("nom_professionnel", "specialite_clean", "ville")
DISPLAY_COLUMNS = (
    "row_id",
    *SEARCH_COLUMNS,
    "adresse_complete",
    "profile_url",
    "source",
)

# Minimum number of practitioners for a town to be ranked.
MIN_RANKED_TOWN_SIZE = 50


def compute_summary_stats(directory: DataFrame) -> DataFrame:
    """Return one row of counts: practitioners, towns, specialties, rows with coordinates and rows with an address."""
    zones = directory.groupBy("ville", "specialite_clean").agg(
        F.count("*").alias("rows"),
        F.count(geo.known("latitude")).alias("located"),
        F.count_if(F.col("adresse_complete") != UNSPECIFIED).alias("addressed"),
    )
    return zones.agg(
        F.sum("rows").alias("total_medecins"),
        F.count_distinct("ville").alias("total_villes"),
        F.count_distinct("specialite_clean").alias("total_specialites"),
        F.sum("located").alias("avec_gps"),
        F.sum("addressed").alias("avec_adresse"),
    ).fillna(0)


def rank_totals(zones: DataFrame, dimension: str) -> DataFrame:
    """Sum practitioners by ``dimension`` (town or specialty) and rank the totals in descending order."""
    totals = zones.groupBy(dimension).agg(F.sum("nb_medecins").alias("nb_medecins"))
    return totals.withColumn("rank_no", rank(F.desc("nb_medecins"), dimension))


def activity_counts(directory: DataFrame) -> DataFrame:
    """Rank specialties by number of declared activities, counted without exploding them into rows."""
    counts = directory.withColumn("nb_medecins", count_activities("specialite"))
    return rank_totals(counts, "specialite_clean").filter(F.col("nb_medecins") > 0)


def build_filter_options(zones: DataFrame) -> DataFrame:
    """Return the distinct towns and specialties, each numbered in sorted order."""
    values = zones.select(
        F.col("ville").alias("town"), F.col("specialite_clean").alias("specialty")
    )
    entries = values.unpivot([], ["town", "specialty"], "axis", "entry").distinct()
    return entries.withColumn("seq_no", rank("entry", within=["axis"]))


def filter_directory(
    directory: DataFrame, town: str | None = None, specialty: str | None = None
) -> DataFrame:
    """Filter case-insensitively by town and specialty, skipping any filter that isn't provided."""
    for column, value in (("ville", town), ("specialite_clean", specialty)):
        if value:
            directory = directory.filter(F.lower(column) == F.lower(F.lit(value)))
    return directory


def map_points(directory: DataFrame) -> DataFrame:
    """Return practitioners with coordinates; ``in_box`` flags those inside the country's bounding box."""
    return directory.filter(geo.has_coordinates()).select(
        "row_id",
        null_to_empty("nom_professionnel").alias("nom_professionnel"),
        "specialite_clean",
        "ville",
        "quartier_clean",
        "adresse_complete",
        *COORDINATES,
        (~geo.is_outside_bounding_box()).alias("in_box"),
    )


def rank_towns_by_scarcity(
    zones: DataFrame, min_town_size: int = MIN_RANKED_TOWN_SIZE
) -> DataFrame:
    """For each lowercased specialty, rank towns of at least ``min_town_size`` by its practitioner count, ascending."""
    counts = zones.groupBy(
        F.lower("specialite_clean").alias("specialite"), "ville"
    ).agg(F.sum("nb_medecins").alias("nb_spec"))
    towns = (
        zones.groupBy("ville")
        .agg(F.sum("nb_medecins").alias("total"))
        .filter(F.col("total") >= min_town_size)
    )
    return (
        tiled_cross_join(towns, counts.select("specialite").distinct())
        .join(counts, ["specialite", "ville"], "left")
        .fillna({"nb_spec": 0})
        .withColumns(
            {
                "score_opportunite": 1 - F.col("nb_spec") / F.col("total"),
                "rank_no": rank(
                    "nb_spec", F.desc("total"), "ville", within=["specialite"]
                ),
            }
        )
    )


def extract_search_terms(requests: DataFrame) -> DataFrame:
    """Return the distinct non-empty search terms, trimmed and lowercased."""
    texts = requests.select("search_text").distinct()
    return (
        texts.select(F.lower(trim("search_text")).alias("term"))
        .filter(F.col("term") != "")
        .distinct()
    )


def build_search_text() -> Column:
    """Concatenate a row's name, specialty and town into a lowercase, newline-separated string."""
    return F.lower(F.concat_ws("\n", *SEARCH_COLUMNS))


def search(directory: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each row once per ``term`` found in its name, specialty or town, matching all terms in a single pass."""
    matched = with_matches(
        directory,
        build_search_text(),
        terms.select(F.col("term").alias("pattern")),
        "_matches",
    )
    term = F.col("term")
    # Only a term containing the separator can match across column boundaries.
    matches_single_column = reduce(
        or_,
        (F.lower(column).contains(term) for column in SEARCH_COLUMNS),
        ~term.contains("\n"),
    )
    return matched.select(
        F.explode("_matches.pattern").alias("term"), *DISPLAY_COLUMNS
    ).filter(matches_single_column)
