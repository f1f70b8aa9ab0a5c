"""Crawl completeness reports that compare planned, linked or required pages with those captured."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.functions import urls
from careatlas.functions.address import is_address_missing
from careatlas.functions.text import trim
from careatlas.operators import extraction
from careatlas.operators.extraction import filter_captures, succeeded
from careatlas.operators.ingestion import (
    RECENCY_ORDER,
    extract_listing_page_no,
    get_planned_terms,
    get_stored_profile_ids,
)
from careatlas.operators.joins import skew_aware_join, tiled_cross_join
from careatlas.sources.workspace import materialize
from careatlas.vocabulary import SITE_ORIGINS

# Per-site URL path template for the listing of one specialty in one town.
LISTING_PATHS = {"b": "/medecin/%s/%s", "c": "/liens/%s/%s.php"}

# HTTP status codes that indicate a permanent failure.
NON_RETRYABLE_STATUSES = (403, 404)


def extract_profile_links(captures: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return site b's distinct profile links, each with its capture count and whether its id is already stored."""
    links = materialize(
        extraction.profile_links(captures)
        .groupBy("profile_url")
        .agg(F.count_distinct("capture_id").alias("n_captures"))
        .withColumn("profile_id", urls.profile_id("profile_url"))
    )
    stored_ids = get_stored_profile_ids(stored_df).withColumn("stored", F.lit(True))
    joined = skew_aware_join(links, stored_ids, ["profile_id"], spread_by="profile_url")
    return joined.select(
        "profile_url", "profile_id", "n_captures", F.isnotnull("stored").alias("stored")
    )


def pagination_gaps(captures: DataFrame) -> DataFrame:
    """For each site c listing, compare the page range in its pagination links with the pages captured.

    The full range is never enumerated: the first missing page is either page 1 or directly follows a captured page.
    """
    page_no = F.col("page_no")
    is_captured = F.col("captured")
    links = extraction.extract_hrefs(F.when(succeeded(), F.col("html")))
    pages = materialize(
        filter_captures(captures, "c", "listing")
        .withColumn("links", links)
        .select(
            urls.strip_query_string("url").alias("listing_url"),
            F.when(succeeded(), extract_listing_page_no())
            .otherwise(0)
            .alias("page_no"),
            F.array_max(
                F.transform(
                    "links", lambda link: urls.extract_number_after(link, "page=")
                )
            ).alias("announced"),
        )
    )
    last_pages = pages.groupBy("listing_url").agg(
        F.greatest(F.max("announced"), F.lit(1)).alias("last_page")
    )
    candidates = (
        pages.withColumn(
            "candidate",
            F.explode(F.array(F.lit(1), page_no, F.try_add(page_no, F.lit(1)))),
        )
        .groupBy("listing_url", "candidate")
        .agg(F.bool_or(F.col("candidate") == page_no).alias("captured"))
    )
    return (
        skew_aware_join(candidates, last_pages, ["listing_url"], spread_by="candidate")
        .filter(F.col("candidate").between(1, F.col("last_page")))
        .groupBy("listing_url", "last_page")
        .agg(
            F.count_if(is_captured).alias("captured_pages"),
            (F.col("last_page") - F.count_if(is_captured)).alias("missing_pages"),
            F.min(F.when(~is_captured, F.col("candidate"))).alias("first_missing"),
        )
    )


def compute_crawl_coverage(crawl_terms: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the crawl state of every planned (specialty, town) listing on sites b and c."""
    slug_columns = ("specialty_slug", "town_slug")
    listing_urls = F.array(
        *(
            F.struct(
                F.lit(site).alias("site"),
                F.format_string(SITE_ORIGINS[site] + path, *slug_columns).alias("url"),
            )
            for site, path in LISTING_PATHS.items()
        )
    )
    pairs = tiled_cross_join(
        get_planned_terms(crawl_terms, "town"),
        get_planned_terms(crawl_terms, "specialty"),
    )
    planned_listings = pairs.select(*slug_columns, F.inline(listing_urls))
    fetch_stats = (
        captures.filter(
            F.col("site").isin(*LISTING_PATHS) & (F.col("kind") == "listing")
        )
        .select(
            "capture_id",
            "site",
            urls.strip_query_string("url").alias("url"),
            succeeded().alias("succeeded"),
        )
        .distinct()
        .groupBy("site", "url")
        .agg(F.count("*").alias("attempts"), F.count_if("succeeded").alias("successes"))
    )
    state = (
        F.when(F.col("successes") > 0, "captured")
        .when(F.col("attempts") > 0, "failed")
        .otherwise("never_tried")
    )
    joined = planned_listings.join(fetch_stats, ["site", "url"], "left").fillna(
        0, ["attempts", "successes"]
    )
    return joined.select(
        "site", *slug_columns, "attempts", "successes", state.alias("state")
    )


def extraction_yield(captures: DataFrame) -> DataFrame:
    """Count successful captures, extracted records and captures with no records per site, page kind and day."""
    return (
        extraction.count_records_per_capture(captures)
        .distinct()
        .groupBy("site", "kind", F.to_date("fetched_at").alias("fetched_on"))
        .agg(
            F.count("*").alias("pages"),
            F.sum("records").alias("records"),
            F.count_if(F.col("records") == 0).alias("barren_pages"),
        )
        .withColumn("barren_rate", F.col("barren_pages") / F.col("pages"))
    )


def enrichment_backlog(listing: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the profile URLs of site a rows that lack an address and have no successful profile fetch."""
    pending_profiles = (
        listing.filter(
            is_address_missing("adresse_complete", "ville")
            & (trim("profile_url") != "")
        )
        .groupBy("profile_url")
        .agg(F.count("*").alias("waiting_rows"))
    )
    fetch_stats = (
        filter_captures(captures, "a", "profile")
        .groupBy(F.col("url").alias("profile_url"))
        .agg(
            F.count_distinct("capture_id").alias("attempts"),
            F.max_by("status", F.struct(*RECENCY_ORDER)).alias("last_status"),
            F.bool_or(succeeded()).alias("fetched"),
        )
    )
    is_retryable = F.isnull("last_status") | ~F.col("last_status").isin(
        *NON_RETRYABLE_STATUSES
    )
    return (
        pending_profiles.join(fetch_stats, "profile_url", "left")
        .fillna({"attempts": 0, "fetched": False})
        .filter(~F.col("fetched"))
        .select(
            "profile_url",
            "waiting_rows",
            "attempts",
            "last_status",
            is_retryable.alias("retry"),
        )
    )
