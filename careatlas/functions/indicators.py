"""Formulas and rating scales for the territorial indicators.

ISM is the supply index, in practitioners per 10,000 inhabitants. IOE is the economic opportunity index, from 0
to 1. RGS is the ratio of generalists to specialists.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

PER_INHABITANTS = 10_000

# Recommended practitioners per 10,000 inhabitants for specialties that don't belong to a specialty family.
DEFAULT_RECOMMENDED_DENSITY = 0.3

# A medical desert is a town above the population threshold and below the supply index threshold.
DESERT_POPULATION_THRESHOLD = 150_000
DESERT_SUPPLY_THRESHOLD = 0.1


def supply_index(practitioner_count: Column, population: Column) -> Column:
    """Compute practitioners per 10,000 inhabitants, or 0 if the population is null or not positive."""
    return F.when(
        population > 0, practitioner_count * PER_INHABITANTS / population
    ).otherwise(0.0)


def practitioners_needed(recommended_density: Column, population: Column) -> Column:
    """Compute the unrounded number of practitioners a town needs to reach the recommended density."""
    return recommended_density * population / PER_INHABITANTS


def is_medical_desert(supply: Column, population: Column) -> Column:
    return (population > DESERT_POPULATION_THRESHOLD) & (
        supply < DESERT_SUPPLY_THRESHOLD
    )


def share(part: Column, total: Column) -> Column:
    """Compute ``part / total``, or 0 if ``total`` is zero or either input is null."""
    return F.coalesce(F.try_divide(part, total), F.lit(0.0))


def min_max_bounds(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Return a struct of the minimum (``low``) and maximum (``high``) of ``value``, aggregated or over ``window``."""
    bounds = {"low": F.min(value), "high": F.max(value)}
    return F.struct(
        *(
            (bound.over(window) if window else bound).alias(name)
            for name, bound in bounds.items()
        )
    )


def min_max_scale(value_col: str, bounds_col: str, tolerance: float = 0.0) -> Column:
    """Scale ``value_col`` to 0..1 using its ``min_max_bounds``. Return 0.5 if the range is 0 or below ``tolerance``."""
    low = F.col(f"{bounds_col}.low")
    value_range = F.col(f"{bounds_col}.high") - low
    return F.when((value_range == 0) | (value_range < tolerance), 0.5).otherwise(
        (F.col(value_col) - low) / value_range
    )


def decimals(value: Column | str, scale: int) -> Column:
    """Round half to even and cast to decimal, so the value is written with exactly ``scale`` decimal places."""
    return F.bround(value, scale).try_cast(f"decimal(38,{scale})")


def sufficiency_status(supply: Column, recommended: Column) -> Column:
    return (
        F.when(supply >= recommended, "Suffisant")
        .when(supply >= recommended / 2, "Insuffisant")
        .otherwise("Critique")
    )


def coverage_status(supply: Column, population: Column, recommended: Column) -> Column:
    return (
        F.when(is_medical_desert(supply, population), "Désert médical")
        .when(supply < recommended, "Sous-couvert")
        .otherwise("Bien couvert")
    )


def opportunity_badge(index: Column) -> Column:
    return (
        F.when(index >= 0.70, "Élevé")
        .when(index >= 0.50, "Moyen")
        .when(index >= 0.35, "Modéré")
        .otherwise("Saturé")
    )


def diversity_label(shannon_index: Column) -> Column:
    return (
        F.when(shannon_index > 2.5, "Élevée — offre bien diversifiée")
        .when(shannon_index >= 1.5, "Moyenne")
        .otherwise("Faible — offre peu diversifiée")
    )


def generalist_ratio_label(ratio: Column) -> Column:
    return (
        F.when(ratio > 1, "Orientée soins primaires")
        .when(ratio >= 0.5, "Équilibrée")
        .otherwise("Sur-spécialisée")
    )
