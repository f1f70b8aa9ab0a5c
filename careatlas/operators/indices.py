"""Supply, opportunity and coverage metrics per zone.

Only ``count_by_zone`` scans the directory, and it shuffles one row per zone and task. Everything else uses the zone
table, whose size is bounded by the number of towns and specialties regardless of the number of practitioners.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.functions import indicators
from careatlas.operators.joins import skew_aware_join, tiled_cross_join
from careatlas.operators.ordering import rank
from careatlas.vocabulary import ZONE

SPECIALTY_KEYS = ["specialite_clean"]

# Fallback used to size a town in plots when its population is unknown.
DEFAULT_PLOT_POPULATION = 50_000

# Default value and inclusive bounds for the number of practitioners a staffing plan adds.
DEFAULT_ADDED_PRACTITIONERS = 10
ADDED_PRACTITIONERS_RANGE = (1, 200)

# Opportunity indices within this tolerance are ranked as ties.
RANK_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OpportunityWeights:
    """Component weights of the opportunity index, which scores a town's attractiveness for a new practice."""

    wealth: float = 0.4
    low_supply: float = 0.4
    growth: float = 0.2


# All 66 weight combinations that sum to 1 in steps of 0.1.
WEIGHT_GRID = tuple(
    OpportunityWeights(wealth / 10, low_supply / 10, (10 - wealth - low_supply) / 10)
    for wealth in range(11)
    for low_supply in range(11 - wealth)
)


def count_by_zone(directory: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the row count (``nb_medecins``) and any ``extra_aggs`` per town and specialty, omitting empty zones."""
    return directory.groupBy(*ZONE).agg(F.count("*").alias("nb_medecins"), *extra_aggs)


def with_supply(zones: DataFrame, population: DataFrame) -> DataFrame:
    """Add the town's raw statistics, ``population`` (0 if unknown), the supply index and the medical desert flag."""
    return (
        zones.join(population, "ville", "left")
        .withColumn(
            "population", F.coalesce("population_2024", F.lit(0)).cast("bigint")
        )
        .withColumn(
            "ism", indicators.supply_index(F.col("nb_medecins"), F.col("population"))
        )
        .withColumn(
            "desert", indicators.is_medical_desert(F.col("ism"), F.col("population"))
        )
    )


def with_recommended_density(zones: DataFrame, families: DataFrame) -> DataFrame:
    """Add ``seuil``, the supply index recommended for the specialty."""
    thresholds_df = families.select(F.col("famille").alias("specialite_clean"), "seuil")
    return zones.join(thresholds_df, SPECIALTY_KEYS, "left").fillna(
        {"seuil": indicators.DEFAULT_RECOMMENDED_DENSITY}
    )


def with_sufficiency(supply: DataFrame, families: DataFrame) -> DataFrame:
    """Add the recommended density and the sufficiency status (``statut``) relative to it."""
    zones_df = with_recommended_density(supply, families)
    return zones_df.withColumn(
        "statut", indicators.sufficiency_status(F.col("ism"), F.col("seuil"))
    )


def _compute_opportunity_score(
    wealth: Column | float, low_supply: Column | float, growth: Column | float
) -> Column:
    return (
        wealth * F.col("pib_norm")
        + low_supply * (1 - F.col("ism_norm"))
        + growth * F.col("croissance_norm")
    )


def with_opportunity_index(
    supply: DataFrame, weights: OpportunityWeights = OpportunityWeights()
) -> DataFrame:
    """Add the opportunity index (``ioe``), its badge and its min-max scaled components.

    Wealth and growth are scaled across all zones, and supply within each specialty. Nulls are filled with 0, so a
    single town with missing data widens the range for every zone. ``supply`` is scanned twice.
    """
    metrics = {
        "wealth": F.col("pib_par_hab_index").cast("double"),
        "growth": F.col("croissance_demo"),
    }
    zones_df = supply.withColumns(metrics).fillna(0, list(metrics))
    bounds = {
        "overall": zones_df.agg(
            F.struct(*(indicators.min_max_bounds(name).alias(name) for name in metrics))
        ).scalar(),
        "in_specialty": indicators.min_max_bounds(
            "ism", Window.partitionBy(*SPECIALTY_KEYS)
        ),
    }
    components = {
        "pib_norm": indicators.min_max_scale("wealth", "overall.wealth"),
        "croissance_norm": indicators.min_max_scale("growth", "overall.growth"),
        "ism_norm": indicators.min_max_scale("ism", "in_specialty"),
    }
    ioe = _compute_opportunity_score(**asdict(weights))
    scored_df = (
        zones_df.withColumns(bounds)
        .withColumns(components)
        .select(*supply.columns, *components, ioe.alias("ioe"))
    )
    return scored_df.withColumn("ioe_badge", indicators.opportunity_badge(F.col("ioe")))


def compute_national_overview(supply: DataFrame) -> DataFrame:
    """Return one row with the practitioner and town counts, mean zone supply index and count of towns with a desert."""
    return supply.agg(
        F.coalesce(F.sum("nb_medecins"), F.lit(0)).alias("total_medecins"),
        F.count_distinct("ville").alias("total_villes"),
        F.avg("ism").alias("ism_moyen"),
        F.count_distinct(F.when(F.col("desert"), F.col("ville"))).alias(
            "villes_avec_desert"
        ),
    )


def compute_specialty_densities(supply: DataFrame) -> DataFrame:
    """Compute each specialty's practitioner count, town count and mean supply index across those towns."""
    return supply.groupBy(*SPECIALTY_KEYS).agg(
        F.sum("nb_medecins").alias("nb_medecins"),
        F.count("*").alias("n_towns"),
        F.avg("ism").alias("ism_national"),
    )


def _rank_towns(sort_col: str) -> Column:
    return rank(F.desc(sort_col), "ville", within=SPECIALTY_KEYS).alias("rank_no")


def rank_by_sufficiency(supply: DataFrame, families: DataFrame) -> DataFrame:
    """Rank towns within each specialty by descending supply index, and include their sufficiency status."""
    columns = ("ville", "nb_medecins", "population", "ism", "seuil", "statut")
    return with_sufficiency(supply, families).select(
        *SPECIALTY_KEYS, *columns, _rank_towns("ism")
    )


def rank_by_opportunity(
    supply: DataFrame, weights: OpportunityWeights = OpportunityWeights()
) -> DataFrame:
    """Rank towns within each specialty by descending opportunity index."""
    columns = (
        "ville",
        "ioe",
        "ioe_badge",
        "ism",
        "pib_par_hab_index",
        "croissance_demo",
    )
    plot_size = (
        F.coalesce("population_2024", F.lit(DEFAULT_PLOT_POPULATION))
        .cast("bigint")
        .alias("population_plot")
    )
    return with_opportunity_index(supply, weights).select(
        *SPECIALTY_KEYS, *columns, plot_size, _rank_towns("ioe")
    )


def compute_coverage(
    zones: DataFrame, population: DataFrame, families: DataFrame
) -> DataFrame:
    """Compute the coverage ``statut`` for every specialty and every town in ``population``, including empty zones."""
    all_zones_df = tiled_cross_join(
        population.select("ville"), zones.select(*SPECIALTY_KEYS).distinct()
    )
    counts_df = all_zones_df.join(
        zones.select(*ZONE, "nb_medecins"), list(ZONE), "left"
    ).fillna({"nb_medecins": 0})
    status = indicators.coverage_status(
        F.col("ism"), F.col("population"), F.col("seuil")
    )
    enriched_df = with_recommended_density(with_supply(counts_df, population), families)
    return enriched_df.select(
        *ZONE, "population", "nb_medecins", "ism", "seuil", status.alias("statut")
    )


def deserts(coverage: DataFrame) -> DataFrame:
    """Return the medical deserts in the output of ``compute_coverage``, with their practitioner shortfall.

    Towns are ranked within each specialty by descending population.
    """
    required_count = indicators.practitioners_needed(
        F.col("seuil"), F.col("population")
    )
    shortfall = F.greatest(
        F.ceil(required_count - F.col("nb_medecins")), F.lit(0)
    ).alias("manque_estime")
    return coverage.filter(
        indicators.is_medical_desert(F.col("ism"), F.col("population"))
    ).select(
        *SPECIALTY_KEYS,
        "ville",
        "population",
        "nb_medecins",
        "ism",
        shortfall,
        _rank_towns("population"),
    )


def project_staffing(
    plans: DataFrame, supply: DataFrame, families: DataFrame
) -> DataFrame:
    """Project the effect of each plan's added practitioners on its zone. Metrics are null unless ``outcome`` is ok."""
    zones_df = with_recommended_density(supply, families).select(
        "ville",
        F.col("specialite_clean").alias("specialite"),
        "nb_medecins",
        "population",
        "ism",
        "seuil",
    )
    added_count = F.col("added_doctors")
    current_count = F.col("nb_medecins")
    target_ism = F.col("seuil")
    outcome = (
        F.when(~added_count.between(*ADDED_PRACTITIONERS_RANGE), "invalid")
        .when(current_count.isNull(), "unknown_zone")
        .otherwise("ok")
    )
    projected_ism = indicators.supply_index(
        current_count + added_count, F.col("population")
    )
    shortfall = (
        F.ceil(indicators.practitioners_needed(target_ism, F.col("population")))
        - current_count
    )
    metrics = {
        "ism_now": F.col("ism"),
        "ism_projected": projected_ism,
        "missing_now": F.greatest(shortfall, F.lit(0)),
        "missing_after": F.greatest(shortfall - added_count, F.lit(0)),
        "progress": F.when(
            target_ism > 0, F.least(projected_ism / target_ism, F.lit(1.0))
        ).otherwise(0.0),
        "reached": projected_ism >= target_ism,
    }
    is_valid = F.col("outcome") == "ok"
    return (
        skew_aware_join(
            plans.fillna({"added_doctors": DEFAULT_ADDED_PRACTITIONERS}),
            zones_df,
            ["ville", "specialite"],
            spread_by="request_id",
        )
        .withColumn("outcome", outcome)
        .select(
            "request_id",
            "outcome",
            *(F.when(is_valid, value).alias(name) for name, value in metrics.items()),
        )
    )


def compute_rank_stability(
    supply: DataFrame,
    base_weights: OpportunityWeights,
    weight_grid: Sequence[OpportunityWeights],
) -> DataFrame:
    """Rank each zone within its specialty under ``base_weights``, and summarize its ranks across ``weight_grid``."""
    trial_rows = [
        {"trial": trial_no, **asdict(weights)}
        for trial_no, weights in enumerate([base_weights, *weight_grid])
    ]
    schema = (
        "array<struct<trial: int, wealth: double, low_supply: double, growth: double>>"
    )
    trials_df = with_opportunity_index(supply, base_weights).select(
        "*", F.inline(F.from_json(F.lit(json.dumps(trial_rows)), schema))
    )
    partition_clause = "PARTITION BY specialite_clean, trial"
    at_or_below_window = f"{partition_clause} ORDER BY score RANGE BETWEEN UNBOUNDED PRECEDING AND {RANK_TOLERANCE} FOLLOWING"
    rank_no = F.expr(
        f"1 + count(*) OVER ({partition_clause}) - count(*) OVER ({at_or_below_window})"
    ).cast("int")
    trial_rank = F.when(F.col("trial") > 0, F.col("rank_no"))
    return (
        trials_df.withColumn(
            "score",
            _compute_opportunity_score(
                F.col("wealth"), F.col("low_supply"), F.col("growth")
            ),
        )
        .withColumn("rank_no", rank_no)
        .groupBy(*SPECIALTY_KEYS, "ville", "ioe")
        .agg(
            F.min_by("rank_no", "trial").alias("base_rank"),
            F.min(trial_rank).alias("best_rank"),
            F.max(trial_rank).alias("worst_rank"),
            F.avg(trial_rank).alias("mean_rank"),
            F.count_if(trial_rank == 1).cast("int").alias("n_first"),
        )
    )
