"""Approximate aggregates for quickly profiling a very large directory."""

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators import estimates
from careatlas.plans.merging import read_unioned_listings
from careatlas.sources.tables import CatalogLike, read_table

__all__ = ["approx_zone_doctors", "approx_saturation_cutoffs", "approx_merged_size"]


def approx_zone_doctors(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Estimate distinct practitioner counts per zone, town and specialty, and nationwide, typically within 1%."""
    return estimates.estimate_distinct_doctors(read_table(spark, data, "practitioners"))


def approx_saturation_cutoffs(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return the median and upper quartile of zone size, and the number of rows each cutoff labels as saturated."""
    return estimates.compute_zone_size_percentiles(
        read_table(spark, data, "practitioners")
    )


def approx_merged_size(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Estimate the practitioner count for each combination of sites without running the merge."""
    return estimates.estimate_merged_sizes(read_unioned_listings(spark, data))
