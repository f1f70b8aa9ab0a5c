"""Merging, record linkage and version history for the three sites' raw listings."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from careatlas.operators import history, linkage, merging, near_names
from careatlas.sources.sinks import write_json, write_report, write_table
from careatlas.sources.tables import CatalogLike, read_listings, read_table
from careatlas.sources.workspace import resolve_output_folder

__all__ = [
    "merge_sources",
    "merge_report",
    "source_overlap",
    "link_listings",
    "missed_merges",
    "directory_history",
    "directory_as_of",
]


def read_unioned_listings(spark: SparkSession, data: CatalogLike) -> DataFrame:
    return merging.union_listings(read_listings(spark, data))


def write_merged(spark: SparkSession, data: CatalogLike, folder: str) -> DataFrame:
    """Overwrite the merged table and its report. The table includes per-site row counts for each merge key."""
    observation = Observation()
    merged = merging.merge_listings(read_unioned_listings(spark, data)).observe(
        observation, *merging.merge_total_aggregates()
    )
    written = write_table(merged, f"{folder}/merged.parquet")
    write_report(spark, f"{folder}/merge_report.json", observation.get)
    return written


def merge_sources(
    spark: SparkSession, data: CatalogLike, output: str | None = None
) -> DataFrame:
    """Merge the listings into one row per name and town, filling site a's missing addresses from the other sites.

    The listings may be Parquet or CSV, and site c's is optional. Overwrites ``merged.parquet`` and
    ``merge_report.json``.
    """
    return write_merged(spark, data, resolve_output_folder(spark, output)).select(
        *merging.MERGED_COLUMNS
    )


def merge_report(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return a one-row merge summary: addresses filled, and practitioners added by sites b and c."""
    return merging.compute_merge_gains(read_unioned_listings(spark, data))


def source_overlap(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Count practitioners per town and combination of sites, to show which sites are worth crawling."""
    return merging.compute_site_overlap(read_unioned_listings(spark, data))


def link_listings(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Cluster all raw rows into practitioners by transitively linking shared names and profile URLs."""
    return linkage.link_rows(read_unioned_listings(spark, data))


def missed_merges(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return unmerged name pairs in the same town that differ only by a title, spacing or one typo, for review.

    Each pair includes both names' row counts and whether they share a profile URL. Matching is not transitive.
    """
    return near_names.find_similar_name_pairs(read_unioned_listings(spark, data))


def directory_history(
    spark: SparkSession, data: CatalogLike, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of the merged rows, labeling each version as added, replaced or revised.

    Overwrites ``history.parquet``, which has all columns of the merged table, and ``daily_changes.json``.
    """
    folder = resolve_output_folder(spark, output)
    versions = history.build_version_history(
        merging.union_listings(read_listings(spark, data), "scraped_at")
    )
    # Sort by valid_from so that queries for an early date can skip the later Parquet pages of each file.
    written = write_table(
        versions.sortWithinPartitions("valid_from"), f"{folder}/history.parquet"
    )
    write_json(history.daily_changes(written), f"{folder}/daily_changes.json")
    return written.drop(
        "nom_professionnel", "specialite", "ville", "latitude", "longitude"
    )


def directory_as_of(spark: SparkSession, data: CatalogLike, *, day: date) -> DataFrame:
    """Return a snapshot of the merged directory as of the end of ``day``, using only the ``history`` table."""
    return history.get_snapshot_as_of(read_table(spark, data, "history"), day)
