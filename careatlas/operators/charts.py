"""Aggregations for the directory's charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careatlas.operators.directory import rank_totals
from careatlas.operators.joins import tiled_cross_join
from careatlas.operators.ordering import rank
from careatlas.vocabulary import DISTRICT_ZONE, UNKNOWN_DISTRICT, ZONE

# Maps each ranking chart to its grouping column and entry limit (None for no limit).
RANKINGS = {
    "towns": ("ville", 15),
    "treemap": ("ville", 20),
    "specialties": ("specialite_clean", 12),
    "sources": ("source", None),
    "districts": ("quartier_clean", 15),
}
OTHERS_LABEL = "Autres"


def build_directory_cube(directory: DataFrame) -> DataFrame:
    """Count rows by town, specialty, district and source. Every chart can be rolled up from the result."""
    return directory.groupBy(*DISTRICT_ZONE, "source").agg(
        F.count("*").alias("nb_medecins")
    )


def get_top_entries(counts: DataFrame, dimension: str, limit: int | None) -> DataFrame:
    """Rank the top ``limit`` values of ``dimension`` by practitioner count. Each task emits only its local top N."""
    sort_keys = (F.desc("nb_medecins"), dimension)
    totals = counts.groupBy(dimension).agg(F.sum("nb_medecins").alias("nb_medecins"))
    top_entries = totals if limit is None else totals.orderBy(*sort_keys).limit(limit)
    return top_entries.withColumn("rank_no", rank(*sort_keys))


def build_chart_ranking(cube: DataFrame, chart: str) -> DataFrame:
    """Build one of the ``RANKINGS``. The unknown district is filtered out after ranking, so it still uses a rank."""
    dimension, limit = RANKINGS[chart]
    entries = get_top_entries(cube, dimension, limit)
    if dimension == "quartier_clean":
        entries = entries.filter(F.col(dimension) != UNKNOWN_DISTRICT)
    return entries.select(
        F.lit(chart).alias("chart"),
        F.col(dimension).alias("entry"),
        "nb_medecins",
        "rank_no",
    )


def heatmap(counts: DataFrame, size: int = 10) -> DataFrame:
    """Count practitioners for every combination of the top specialties and top towns, including zero counts."""
    towns = get_top_entries(counts, "ville", size).select(
        "ville", F.col("rank_no").alias("town_rank")
    )
    specialties = get_top_entries(counts, "specialite_clean", size).select(
        "specialite_clean", F.col("rank_no").alias("specialty_rank")
    )
    zones = counts.groupBy(*ZONE).agg(F.sum("nb_medecins").alias("nb_medecins"))
    cells = (
        tiled_cross_join(towns, specialties)
        .join(zones, list(ZONE), "left")
        .fillna({"nb_medecins": 0})
    )
    return cells.select(
        "specialite_clean", "ville", "specialty_rank", "town_rank", "nb_medecins"
    )


def heatmap_matrix(cells: DataFrame) -> DataFrame:
    """Pivot a ``heatmap`` to one row per specialty and one column per town, both ordered by rank."""
    towns = dict(
        sorted(
            cells.filter(F.col("specialty_rank") == 1)
            .select("town_rank", "ville")
            .collect()
        )
    )
    headers = ["specialite_clean"]
    for town_rank, town in towns.items():
        # Column names must be unique ignoring case.
        needs_suffix = town.lower() in ("", *map(str.lower, headers))
        headers.append(f"{town} ({town_rank})" if needs_suffix else town)
    matrix = (
        cells.groupBy("specialty_rank", "specialite_clean")
        .pivot("town_rank", list(towns))
        .sum("nb_medecins")
    )
    return (
        matrix.coalesce(1)
        .sortWithinPartitions("specialty_rank")
        .drop("specialty_rank")
        .toDF(*headers)
    )


def compute_specialty_shares(zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Compute each top specialty's share of all practitioners, grouping the rest under ``OTHERS_LABEL``."""
    is_top_n = F.col("rank_no") <= top_n
    return (
        rank_totals(zones, "specialite_clean")
        .groupBy(
            F.least("rank_no", F.lit(top_n + 1)).alias("rank_no"),
            F.when(is_top_n, F.col("specialite_clean"))
            .otherwise(OTHERS_LABEL)
            .alias("specialite"),
        )
        .agg(F.sum("nb_medecins").alias("nb_medecins"))
        .withColumn(
            "share",
            F.col("nb_medecins") / F.sum("nb_medecins").over(Window.partitionBy()),
        )
    )


def top_districts(
    counts: DataFrame, n_towns: int = 5, n_districts: int = 5
) -> DataFrame:
    """Return the top districts of the top towns by practitioner count. The rank limit also applies pre-shuffle."""
    top_towns = get_top_entries(counts, "ville", n_towns).select(
        "ville", F.col("rank_no").alias("town_rank")
    )
    return (
        counts.join(top_towns, "ville")
        .groupBy("ville", "town_rank", "quartier_clean")
        .agg(F.sum("nb_medecins").alias("nb_medecins"))
        .withColumn(
            "district_rank",
            rank(F.desc("nb_medecins"), "quartier_clean", within=["ville"]),
        )
        .filter(F.col("district_rank") <= n_districts)
        .select("ville", "quartier_clean", "town_rank", "district_rank", "nb_medecins")
    )
