"""Record extraction from page captures, and crawl completeness checks."""

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators import crawl, extraction
from careatlas.sources.sizing import spread
from careatlas.sources.tables import CatalogLike, read_table

__all__ = [
    "search_page_cards",
    "profile_addresses",
    "profile_coordinates",
    "profile_links",
    "profile_records",
    "listing_page_cards",
    "pagination_gaps",
    "crawl_coverage",
    "extraction_yield",
    "enrichment_backlog",
]


def read_captures(spark: SparkSession, data: CatalogLike) -> DataFrame:
    return spread(read_table(spark, data, "page_captures"))


def _deduplicate_by_capture(extracted: DataFrame) -> DataFrame:
    """Drop the duplicate records produced when the same capture is delivered more than once."""
    return extracted.drop("url", "fetched_at").distinct()


def search_page_cards(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Extract the name, profile URL, specialty and town from every named card on site a's search pages."""
    return _deduplicate_by_capture(extraction.search_cards(read_captures(spark, data)))


def profile_addresses(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Extract the practice address from each of site a's profiles, and report which of the five layouts matched."""
    details = extraction.extract_profile_details(read_captures(spark, data))
    return _deduplicate_by_capture(
        details.select("capture_id", "adresse_complete", "rule_no")
    )


def profile_coordinates(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Extract the coordinate strings from the practitioner's own map link on each of site a's profiles."""
    details = extraction.extract_profile_details(read_captures(spark, data))
    return _deduplicate_by_capture(
        details.select("capture_id", "latitude", "longitude")
    )


def profile_links(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Extract the distinct profile links from site b's listing pages, flagging those already stored."""
    return crawl.extract_profile_links(
        read_captures(spark, data), read_table(spark, data, "listings_b")
    )


def profile_records(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Extract the name, specialty, town and address from each of site b's profiles."""
    return _deduplicate_by_capture(
        extraction.profile_records(read_captures(spark, data))
    )


def listing_page_cards(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Extract the featured and basic cards from site c's listing pages."""
    return _deduplicate_by_capture(
        extraction.extract_listing_cards(read_captures(spark, data))
    )


def pagination_gaps(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """For each of site c's listings, return the number of expected pages that are missing and the first missing page."""
    return crawl.pagination_gaps(read_captures(spark, data))


def crawl_coverage(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Report whether each planned listing of sites b and c was captured, failed or was never attempted."""
    return crawl.compute_crawl_coverage(
        read_table(spark, data, "crawl_terms"), read_table(spark, data, "page_captures")
    )


def extraction_yield(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return the fraction of fetched pages with no records, per site, kind and day. A spike signals a layout change."""
    return crawl.extraction_yield(read_captures(spark, data))


def enrichment_backlog(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return the profiles still to fetch for site a's rows with no address, and whether to retry each."""
    return crawl.enrichment_backlog(
        read_table(spark, data, "listings_a"), read_table(spark, data, "page_captures")
    )
