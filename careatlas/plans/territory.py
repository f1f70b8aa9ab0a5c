"""Jobs that compute supply, coverage and opportunity metrics by town and specialty."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.indicators import decimals
from careatlas.operators import gaps, indices, proximity, quality, towns
from careatlas.operators.directory import filter_directory
from careatlas.operators.indices import WEIGHT_GRID, OpportunityWeights
from careatlas.session import run_concurrently
from careatlas.sources.sinks import write_csv, write_table
from careatlas.sources.tables import CatalogLike, read_requests, read_table
from careatlas.sources.workspace import materialize, resolve_output_folder
from careatlas.vocabulary import ZONE

__all__ = [
    "build_territory_indices",
    "reconciled_territory_indices",
    "national_kpis",
    "national_specialty_density",
    "sufficiency_table",
    "staffing_projections",
    "economic_opportunity_ranking",
    "opportunity_rank_stability",
    "practice_site_ranking",
    "coverage_status",
    "medical_deserts",
    "coverage_map",
    "distance_to_care",
    "town_supply",
    "town_diversity",
    "generalist_ratio",
    "town_centroids",
    "town_profiles",
    "town_opportunities",
    "town_vs_national",
    "compare_towns",
]

INDEX_COLUMNS = (
    "nb_medecins",
    "population",
    "ism",
    "pib_norm",
    "croissance_norm",
    "ism_norm",
    "ioe",
    "ioe_badge",
)


def read_zones(spark: SparkSession, data: CatalogLike) -> DataFrame:
    return indices.count_by_zone(read_table(spark, data, "practitioners"))


def read_supply(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return supply metrics per zone. Materialize the result before reusing it to avoid rescanning the source table."""
    return indices.with_supply(
        read_zones(spark, data), read_table(spark, data, "town_population")
    )


def read_offers(spark: SparkSession, data: CatalogLike) -> DataFrame:
    practitioners = read_table(spark, data, "practitioners")
    district_rules = read_table(spark, data, "district_rules")
    return materialize(gaps.aggregate_district_offers(practitioners, district_rules))


def _build_coverage(
    spark: SparkSession, data: CatalogLike, zones: DataFrame
) -> DataFrame:
    population = read_table(spark, data, "town_population")
    families = read_table(spark, data, "specialty_families")
    return indices.compute_coverage(zones, population, families)


def _build_index_table(
    spark: SparkSession,
    data: CatalogLike,
    zones: DataFrame,
    weights: OpportunityWeights,
) -> DataFrame:
    supply = indices.with_supply(zones, read_table(spark, data, "town_population"))
    supply_with_thresholds = indices.with_recommended_density(
        supply, read_table(spark, data, "specialty_families")
    )
    return indices.with_opportunity_index(supply_with_thresholds, weights).select(
        *ZONE, *INDEX_COLUMNS, "seuil", "desert"
    )


def build_territory_indices(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    weights: OpportunityWeights = OpportunityWeights(),
) -> DataFrame:
    """Compute each zone's supply index, opportunity index, recommended density and medical desert flag.

    Overwrites ``indices.parquet`` and the per-town ``diversity.parquet``, ``generalist_ratio.parquet`` and
    ``centroids.parquet``. Zones with no practitioners are omitted; use ``coverage_status`` to include them.
    """
    practitioners = read_table(spark, data, "practitioners")
    output_folder = resolve_output_folder(spark, output)
    zones = materialize(indices.count_by_zone(practitioners))
    index_table, *_ = run_concurrently(
        spark,
        lambda: write_table(
            _build_index_table(spark, data, zones, weights),
            f"{output_folder}/indices.parquet",
        ),
        lambda: write_table(
            towns.diversity(zones), f"{output_folder}/diversity.parquet"
        ),
        lambda: write_table(
            towns.generalist_ratio(zones), f"{output_folder}/generalist_ratio.parquet"
        ),
        lambda: write_table(
            towns.centroids(practitioners), f"{output_folder}/centroids.parquet"
        ),
    )
    return index_table


def reconciled_territory_indices(
    spark: SparkSession,
    data: CatalogLike,
    *,
    weights: OpportunityWeights = OpportunityWeights(),
) -> DataFrame:
    """Compute zone indices after matching town names to the population table, ignoring accents, case and whitespace.

    With an exact join, an unmatched spelling variant gets a supply index of 0 and appears to be an opportunity, while
    the correctly spelled town is undercounted.
    """
    zones = quality.respelt_zones(
        materialize(read_zones(spark, data)), read_table(spark, data, "town_population")
    )
    return _build_index_table(spark, data, materialize(zones), weights)


def national_kpis(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return one row of national KPIs: practitioners, towns, mean supply index and towns with a medical desert."""
    return indices.compute_national_overview(read_supply(spark, data))


def national_specialty_density(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return each specialty's mean supply index across the towns that have it, the baseline for town comparisons."""
    return indices.compute_specialty_densities(read_supply(spark, data))


def sufficiency_table(
    spark: SparkSession, data: CatalogLike, *, specialty: str | None = None
) -> DataFrame:
    """Rate zones against the recommended density and rank them within each specialty, or only for ``specialty``."""
    supply = filter_directory(read_supply(spark, data), specialty=specialty)
    return indices.rank_by_sufficiency(
        supply, read_table(spark, data, "specialty_families")
    )


def staffing_projections(
    spark: SparkSession,
    data: CatalogLike,
    *,
    town: str | None = None,
    specialty: str | None = None,
    added: int | None = None,
) -> DataFrame:
    """Return current supply, projected supply and remaining shortfall for each staffing plan, or the given one."""
    plans = read_requests(
        spark, data, "staffing", ville=town, specialite=specialty, added_doctors=added
    )
    return indices.project_staffing(
        plans, read_supply(spark, data), read_table(spark, data, "specialty_families")
    )


def economic_opportunity_ranking(
    spark: SparkSession,
    data: CatalogLike,
    *,
    specialty: str | None = None,
    weights: OpportunityWeights = OpportunityWeights(),
) -> DataFrame:
    """Rank towns by GDP, growth and low competition within each specialty, or only for ``specialty``."""
    return filter_directory(
        indices.rank_by_opportunity(materialize(read_supply(spark, data)), weights),
        specialty=specialty,
    )


def opportunity_rank_stability(
    spark: SparkSession,
    data: CatalogLike,
    *,
    weights: OpportunityWeights = OpportunityWeights(),
    weightings: Sequence[OpportunityWeights] = WEIGHT_GRID,
) -> DataFrame:
    """Measure the sensitivity of each town's opportunity rank to the index weights.

    Returns its rank under ``weights``, its best, worst and mean rank across ``weightings``, and how often it is first.
    """
    return indices.compute_rank_stability(
        materialize(read_supply(spark, data)), weights, weightings
    )


def practice_site_ranking(
    spark: SparkSession,
    data: CatalogLike,
    *,
    weights: OpportunityWeights = OpportunityWeights(),
) -> DataFrame:
    """Rank districts with no competitors as new practice sites per specialty, highest-opportunity towns first."""
    district_counts = read_offers(spark, data)
    zones = district_counts.groupBy(*ZONE).agg(
        F.sum("nb_medecins").alias("nb_medecins")
    )
    supply = indices.with_supply(zones, read_table(spark, data, "town_population"))
    return gaps.rank_practice_sites(
        district_counts, indices.with_opportunity_index(supply, weights)
    )


def coverage_status(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Classify every town in the population table as a medical desert, under-covered or covered for each specialty."""
    return _build_coverage(spark, data, materialize(read_zones(spark, data)))


def medical_deserts(
    spark: SparkSession, data: CatalogLike, *, specialty: str | None = None
) -> DataFrame:
    """Return large towns with very low supply and their practitioner shortfall, per specialty or for ``specialty``."""
    return indices.deserts(
        filter_directory(coverage_status(spark, data), specialty=specialty)
    )


def coverage_map(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return the coverage status per town and specialty, joined with the town centroids."""
    return (
        coverage_status(spark, data)
        .join(town_centroids(spark, data), "ville")
        .drop("seuil", "n_points")
    )


def distance_to_care(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Compute the distance from each town and district centroid to the nearest practitioner of each specialty.

    This distinguishes remote medical deserts from those with care nearby. Only in-country coordinates are used, and a
    centroid is the mean position of an area's practitioners. Specialties with no coordinates have no distance.
    """
    return proximity.compute_distances_to_care(read_table(spark, data, "practitioners"))


def town_supply(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return each town's practitioner count and mean supply index across its available specialties."""
    return towns.compute_mean_supply(read_supply(spark, data))


def town_diversity(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return each town's specialty diversity, measured as Shannon entropy."""
    return towns.diversity(read_zones(spark, data))


def generalist_ratio(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return each town's generalist-to-specialist ratio, which is infinite if it has no specialists."""
    return towns.generalist_ratio(read_zones(spark, data))


def town_centroids(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return each town's centroid, computed as the mean coordinates of its geolocated practitioners."""
    return towns.centroids(read_table(spark, data, "practitioners"))


def town_profiles(
    spark: SparkSession, data: CatalogLike, *, town: str | None = None
) -> DataFrame:
    """Return size, generalist ratio, diversity, top specialties and top opportunities per town, or for ``town``."""
    profiles = towns.profiles(
        materialize(read_supply(spark, data)),
        read_table(spark, data, "town_population"),
    )
    metric_columns = (
        "population",
        "nb_medecins",
        "nb_gen",
        "nb_spec_total",
        "rgs",
        "shannon",
    )
    return filter_directory(profiles, town).select(
        "ville", *metric_columns, "top_specialties", "top_opportunities"
    )


def town_opportunities(
    spark: SparkSession, data: CatalogLike, *, town: str | None = None
) -> DataFrame:
    """Rank all specialties by their supply gap to the national mean within each town, or only for ``town``."""
    return filter_directory(
        towns.opportunities(materialize(read_supply(spark, data))), town
    )


def town_vs_national(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Compare each town's supply index with the national mean for every specialty available in that town."""
    return towns.compare_to_national(read_supply(spark, data))


def compare_towns(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    names: Sequence[str] = (),
) -> DataFrame:
    """Return indicators and radar chart values for each request to compare two to five towns, or for ``names``.

    Overwrites ``comparisons.csv``.
    """
    requests = read_requests(spark, data, "compare", villes=list(names) or None)
    comparisons = materialize(
        towns.comparisons(requests, materialize(read_supply(spark, data)))
    )
    rounded_columns = {
        name: decimals(name, 3)
        for name, data_type in comparisons.dtypes
        if data_type == "double"
    }
    write_csv(
        comparisons.withColumns(rounded_columns),
        f"{resolve_output_folder(spark, output)}/comparisons.csv",
    )
    return comparisons
