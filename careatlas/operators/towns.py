"""Per-town indicators, profiles and comparisons, computed from the bounded-size zone table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.functions import geo, indicators
from careatlas.operators.indices import (
    compute_specialty_densities,
    with_opportunity_index,
)
from careatlas.operators.joins import skew_aware_join, tiled_cross_join
from careatlas.operators.ordering import rank
from careatlas.vocabulary import COORDINATES, GENERALIST, ZONE

# Minimum and maximum number of towns per comparison, and the cap on the generalist ratio in its chart.
COMPARED_TOWNS_RANGE = (2, 5)
RATIO_CAP = 5.0

# Maps each radar chart indicator to the name of its scaled column.
RADAR_AXES = {
    "ism_moyen": "ism_radar",
    "ioe_moyen": "ioe_radar",
    "shannon": "shannon_radar",
    "rgs": "rgs_radar",
}
RADAR_TOLERANCE = 1e-9


def compute_town_metrics(zones: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each town's counts, Shannon diversity and generalist ratio with their labels, plus any ``extra_aggs``."""
    zone_count = F.nullif("nb_medecins", F.lit(0))
    town_total = F.sum("nb_medecins").over(Window.partitionBy("ville"))
    specialty_count = F.count(zone_count)
    ratio = F.coalesce(F.try_divide("nb_gen", "nb_spec_total"), F.lit(float("inf")))
    return (
        zones.withColumn(
            "_entropy", zone_count / town_total * F.log(town_total / zone_count)
        )
        .groupBy("ville")
        .agg(
            F.sum("nb_medecins").alias("nb_medecins"),
            specialty_count.alias("n_specialties"),
            F.sum(
                F.when(
                    F.col("specialite_clean") == GENERALIST, F.col("nb_medecins")
                ).otherwise(0)
            ).alias("nb_gen"),
            # Clamp to the maximum entropy, which a sum of equal shares can exceed through floating-point error.
            F.least(F.sum("_entropy"), F.log(specialty_count)).alias("shannon"),
            *extra_aggs,
        )
        .withColumn("nb_spec_total", F.col("nb_medecins") - F.col("nb_gen"))
        .withColumn("rgs", ratio)
        .withColumns(
            {
                "shannon_label": indicators.diversity_label(F.col("shannon")),
                "rgs_label": indicators.generalist_ratio_label(F.col("rgs")),
            }
        )
    )


def diversity(zones: DataFrame) -> DataFrame:
    return compute_town_metrics(zones).select(
        "ville", "n_specialties", "shannon", "shannon_label"
    )


def generalist_ratio(zones: DataFrame) -> DataFrame:
    return compute_town_metrics(zones).select(
        "ville", "nb_gen", "nb_spec_total", "rgs", "rgs_label"
    )


def compute_mean_supply(supply: DataFrame) -> DataFrame:
    """Compute each town's practitioner count, specialty count and mean supply index over those specialties."""
    metrics = compute_town_metrics(supply, F.avg("ism").alias("ism_moy"))
    return metrics.select("ville", "nb_medecins", "n_specialties", "ism_moy")


def centroids(directory: DataFrame) -> DataFrame:
    """Compute each town's centroid from its practitioners that have coordinates."""
    mean_coordinates = (F.avg(axis).alias(axis) for axis in COORDINATES)
    return (
        directory.filter(geo.has_coordinates())
        .groupBy("ville")
        .agg(F.count("*").alias("n_points"), *mean_coordinates)
    )


def compare_to_national(supply: DataFrame) -> DataFrame:
    """Return each zone's supply index and its specialty's national mean, ranked by ascending supply within the town."""
    return supply.select(
        *ZONE,
        F.col("ism").alias("ism_ville"),
        F.avg("ism").over(Window.partitionBy("specialite_clean")).alias("ism_national"),
        rank("ism", "specialite_clean", within=["ville"]).alias("rank_no"),
    )


def opportunities(supply: DataFrame) -> DataFrame:
    """Every specialty in every town, absent ones too, ranked by ``ecart``, its shortfall against the nation."""
    national = compute_specialty_densities(supply).select(
        "specialite_clean", "ism_national"
    )
    local = supply.select(*ZONE, "nb_medecins", F.col("ism").alias("ism_ville"))
    return (
        tiled_cross_join(supply.select("ville").distinct(), national)
        .join(local, list(ZONE), "left")
        .fillna(0, ["nb_medecins", "ism_ville"])
        .withColumn("ecart", F.bround(F.col("ism_national") - F.col("ism_ville"), 3))
        .select(
            *ZONE,
            "nb_medecins",
            "ism_ville",
            "ism_national",
            "ecart",
            (F.col("ecart") > 0).alias("opportunite"),
            rank(F.desc("ecart"), "specialite_clean", within=["ville"]).alias(
                "rank_no"
            ),
        )
    )


def _top_specialties(metric_col: str, n: int = 3) -> Column:
    """Build an aggregate that collects the top ``n`` specialties by ``metric_col``, among positive values only."""
    entry = F.when(
        F.col(metric_col) > 0, F.struct(-F.col(metric_col), "specialite_clean")
    )
    return F.slice(F.sort_array(F.collect_list(entry)), 1, n)["specialite_clean"]


def profiles(
    supply: DataFrame, population: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each town's metrics, population, top specialties and opportunities, plus ``extra_aggs`` over the latter."""
    metrics = compute_town_metrics(
        opportunities(supply),
        _top_specialties("nb_medecins").alias("top_specialties"),
        _top_specialties("ecart").alias("top_opportunities"),
        *extra_aggs,
    )
    town_population = population.select(
        "ville", F.col("population_2024").cast("bigint").alias("population")
    )
    return metrics.join(town_population, "ville", "left")


def comparisons(requests: DataFrame, supply: DataFrame) -> DataFrame:
    """Return town indicators, raw and min-max scaled per request, for requests that name two to five known towns."""
    metrics = compute_town_metrics(
        with_opportunity_index(supply),
        F.max("population").alias("population"),
        F.avg("ism").alias("ism_moyen"),
        F.avg("ioe").alias("ioe_moyen"),
    )
    towns = metrics.withColumn("rgs", F.least("rgs", F.lit(RATIO_CAP))).select(
        "ville", "population", "nb_medecins", *RADAR_AXES
    )
    requested_towns = requests.select(
        "request_id", F.explode(F.array_distinct("villes")).alias("ville")
    )
    request_window = Window.partitionBy("request_id")
    bounds = {
        f"{raw}_bounds": indicators.min_max_bounds(raw, request_window)
        for raw in RADAR_AXES
    }
    scaled = {
        radar: indicators.min_max_scale(raw, f"{raw}_bounds", RADAR_TOLERANCE)
        for raw, radar in RADAR_AXES.items()
    }
    return (
        skew_aware_join(
            requested_towns, towns, ["ville"], spread_by="request_id", how="inner"
        )
        .withColumns({**bounds, "_towns": F.count("*").over(request_window)})
        .withColumns(scaled)
        .filter(F.col("_towns").between(*COMPARED_TOWNS_RANGE))
        .select("request_id", *towns.columns, *scaled)
    )
