"""Version history (SCD Type 2) of the merged directory."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careatlas.operators.merging import (
    MERGED_COLUMNS,
    first_row_aggregates,
    build_merged_rows,
    with_merge_key,
)
from careatlas.vocabulary import SITES

CHANGE_TYPES = ("added", "replaced", "revised")

# Effective date for rows with a null ``scraped_at``.
DEFAULT_VALID_FROM = date(1970, 1, 1)


def build_version_history(listings: DataFrame) -> DataFrame:
    """Build one row per version of each merged record, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    A day's snapshot is the merge of all rows with a ``scraped_at`` on or before that day. Rows are pre-aggregated to
    each site's first row per key and day, so even a hot key has at most one row per day in its window partition.
    """
    valid_from = F.coalesce(F.to_date("scraped_at"), F.lit(DEFAULT_VALID_FROM)).alias(
        "valid_from"
    )
    key_window = Window.partitionBy("merge_key").orderBy("valid_from")
    daily_df = (
        with_merge_key(listings)
        .groupBy("merge_key", valid_from)
        .agg(*first_row_aggregates())
    )
    versions_df = build_merged_rows(
        daily_df.withColumns({site: F.min(site).over(key_window) for site in SITES}),
        "valid_from",
    )

    row = F.struct(*MERGED_COLUMNS)
    origin = F.struct("origin", "origin_row_id")
    change_type = (
        F.when(F.lag(origin).over(key_window).isNull(), "added")
        .when(origin != F.lag(origin).over(key_window), "replaced")
        .when(row != F.lag(row).over(key_window), "revised")
    )
    changed_df = versions_df.withColumn("change", change_type).filter(
        F.isnotnull("change")
    )
    valid_to = F.lead("valid_from").over(key_window).alias("valid_to")
    return changed_df.select(
        "merge_key", "valid_from", valid_to, "change", *MERGED_COLUMNS[1:]
    )


def get_snapshot_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the merged directory as of the end of the given day."""
    is_current = (F.col("valid_from") <= as_of_date) & (
        F.isnull("valid_to") | (F.col("valid_to") > as_of_date)
    )
    return history.filter(is_current).select(*MERGED_COLUMNS)


def daily_changes(history: DataFrame) -> DataFrame:
    """Count the records added, replaced by another listing row, and revised on each day."""
    counts = (
        F.count_if(F.col("change") == change_type).alias(change_type)
        for change_type in CHANGE_TYPES
    )
    return history.groupBy(F.col("valid_from").alias("day")).agg(*counts).orderBy("day")
