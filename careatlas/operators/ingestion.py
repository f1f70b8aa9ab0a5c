"""Build each site's raw listing from the captured pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.functions import urls
from careatlas.functions.address import is_address_missing
from careatlas.functions.text import extract_first_group
from careatlas.operators import extraction
from careatlas.operators.joins import skew_aware_join, anti_join, bloom_prefilter
from careatlas.operators.ordering import first_per_key, last_per_key
from careatlas.sources.workspace import materialize
from careatlas.vocabulary import GENERALIST, UNSPECIFIED

# Sort keys that reproduce each site's crawl order. Together they uniquely identify a row of that site's listing.
CRAWL_ORDER = {
    "a": ("unnumbered", "page_no", "capture_id", "card_no"),
    "b": ("profile_url",),
    "c": ("specialty_no", "town_no", "page_no", "capture_id", "card_no"),
}
RECENCY_ORDER = ("fetched_at", "capture_id")
PROFILE_FIELDS = ("adresse_complete", "latitude", "longitude")


def extract_search_page_no() -> Column:
    """Extract the search page number from a site A capture's URL."""
    return urls.extract_number_after("url", "/page/")


def extract_listing_page_no() -> Column:
    """Extract the listing page number from a site C capture's URL, defaulting to 1."""
    return F.coalesce(urls.extract_number_after("url", "page="), F.lit(1))


def build_site_a_rows(captures: DataFrame) -> DataFrame:
    """Return one row per practitioner name on site A's search pages."""
    return deduplicate_cards(extraction.search_cards(captures))


def deduplicate_cards(search_cards: DataFrame) -> DataFrame:
    """Keep the first card per name in crawl order and fill missing fields with defaults."""
    cards = search_cards.withColumn("page_no", extract_search_page_no()).drop("url")
    first_cards = first_per_key(
        cards.withColumn("unnumbered", F.isnull("page_no")),
        ["nom_professionnel"],
        CRAWL_ORDER["a"],
    )
    return first_cards.fillna(
        {"profile_url": "", "specialite": GENERALIST, "ville": UNSPECIFIED}
    )


def get_latest_captures(captures: DataFrame, site: str) -> DataFrame:
    """Return the ``capture_id`` of the latest successful capture of each ``profile_url`` on a site."""
    pages = extraction.fetched(captures, site, "profile")
    return last_per_key(
        pages.select(F.col("url").alias("profile_url"), *RECENCY_ORDER),
        ["profile_url"],
        RECENCY_ORDER,
    )


def select_captures_to_parse(
    captures: DataFrame,
    site: str,
    links: DataFrame,
    latest_captures: DataFrame | None = None,
) -> DataFrame:
    """Select the latest successful capture of each ``profile_url`` in ``links``, without reading page content.

    The result may include a few Bloom filter false positives. Pass ``latest_captures`` to reuse the output of
    ``get_latest_captures`` if it has already been computed for these links.
    """
    if latest_captures is None:
        profile_urls = links.select("profile_url").distinct()
        latest_captures = get_latest_captures(captures, site).join(
            profile_urls, "profile_url", "left_semi"
        )
    return bloom_prefilter(
        extraction.fetched(captures, site, "profile"), latest_captures, "capture_id"
    )


def get_latest_profiles(captures: DataFrame) -> DataFrame:
    """Return the address and coordinates from the latest successful capture of each site A profile."""
    details = extraction.extract_profile_details(captures).select(
        F.col("url").alias("profile_url"), *RECENCY_ORDER, *PROFILE_FIELDS
    )
    return last_per_key(details, ["profile_url"], RECENCY_ORDER).drop("fetched_at")


def build_site_a_enriched_rows(captures: DataFrame) -> DataFrame:
    """Build site A's rows and enrich them from their profiles, filling missing profile fields with ``''``."""
    profiles = get_latest_profiles(captures).drop("capture_id")
    rows = skew_aware_join(
        materialize(build_site_a_rows(captures)),
        profiles,
        ["profile_url"],
        spread_by="nom_professionnel",
    )
    return rows.fillna("", list(PROFILE_FIELDS))


def with_profiles(
    rows: DataFrame, captures: DataFrame, latest_captures: DataFrame | None = None
) -> DataFrame:
    """Enrich site A rows with the address and coordinates from their profiles, and add the lookup status.

    ``outcome`` records whether a page was found and had an address, and ``located`` whether it had coordinates.
    See ``select_captures_to_parse`` for ``latest_captures``.
    """
    captures_to_parse = select_captures_to_parse(captures, "a", rows, latest_captures)
    profiles = get_latest_profiles(captures_to_parse).select(
        "profile_url", F.struct(*PROFILE_FIELDS).alias("_profile")
    )
    outcome = (
        F.when(F.isnull("_profile"), "no_page")
        .when(F.isnull("_profile.adresse_complete"), "not_found")
        .otherwise("filled")
    )
    return (
        skew_aware_join(rows, profiles, ["profile_url"], spread_by="row_id")
        .withColumns(
            {name: F.coalesce(f"_profile.{name}", name) for name in PROFILE_FIELDS}
        )
        .withColumns({"outcome": outcome, "located": F.isnotnull("_profile.latitude")})
        .drop("_profile")
    )


def enrich_listing(listing: DataFrame, captures: DataFrame) -> DataFrame:
    """Enrich the rows of site A's listing that have no address from their profiles, and add each row's ``outcome``.

    Rows that already have an address bypass the join, and their profiles aren't parsed.
    """
    needs_address = is_address_missing("adresse_complete", "ville")
    enriched = with_profiles(listing.filter(needs_address), captures).drop("located")
    return (
        listing.filter(~needs_address)
        .withColumn("outcome", F.lit("complete"))
        .unionByName(enriched)
    )


def get_stored_profile_ids(listing: DataFrame) -> DataFrame:
    """Return the distinct profile IDs in the URLs of site B's stored listing."""
    return listing.select(urls.profile_id("profile_url").alias("profile_id")).distinct()


def filter_listing_captures(
    captures: DataFrame, specialties: Sequence[str], towns: Sequence[str]
) -> DataFrame:
    """Filter site B captures by specialty and town URL slugs. An empty list disables that filter."""
    for slugs, pattern in (
        (specialties, "/medecin/([^/?]+)"),
        (towns, "/medecin/[^/?]+/([^/?]+)"),
    ):
        if slugs:
            captures = captures.filter(
                extract_first_group("url", pattern).isin(list(slugs))
            )
    return captures


def build_site_b_rows(
    captures: DataFrame,
    stored: DataFrame | None = None,
    specialties: Sequence[str] = (),
    towns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per captured profile linked from site B's filtered listings, excluding IDs in ``stored``."""
    links = (
        extraction.profile_links(filter_listing_captures(captures, specialties, towns))
        .select("profile_url")
        .distinct()
    )
    if stored is not None:
        # Fall back to the URL when a link has no ID: it never matches a stored ID and avoids skew on a null join key.
        links_with_id = links.withColumn(
            "profile_id", F.coalesce(urls.profile_id("profile_url"), "profile_url")
        )
        links = anti_join(links_with_id, get_stored_profile_ids(stored), ["profile_id"])
    links = materialize(links)
    records = extraction.profile_records(
        select_captures_to_parse(captures, "b", links)
    ).withColumnRenamed("url", "profile_url")
    return last_per_key(records, ["profile_url"], RECENCY_ORDER).join(
        links, "profile_url", "left_semi"
    )


def get_planned_terms(crawl_terms: DataFrame, axis: str) -> DataFrame:
    """Return the crawl plan's specialties or towns as ``<axis>_slug``, ``<axis>_no`` and ``<axis>_label``."""
    terms = crawl_terms.filter(F.col("axis") == axis).select("slug", "seq_no", "label")
    return terms.toDF(f"{axis}_slug", f"{axis}_no", f"{axis}_label")


def build_site_c_rows(captures: DataFrame, crawl_terms: DataFrame) -> DataFrame:
    """Return the first card in crawl order per case-insensitive name and town on site C's planned listings."""
    url_pattern = r"\A[^/?#]*//[^/?#]*/liens/([^/?#]+)/([^/?#]+)\.php(?:[?#]|\z)"
    cards = (
        extraction.extract_listing_cards(
            captures.filter(F.col("url").rlike(url_pattern))
        )
        .withColumn("specialty_slug", F.regexp_extract("url", url_pattern, 1))
        .withColumn("town_slug", F.regexp_extract("url", url_pattern, 2))
        .join(
            get_planned_terms(crawl_terms, "specialty").withColumnRenamed(
                "specialty_label", "specialite"
            ),
            "specialty_slug",
        )
        .join(
            get_planned_terms(crawl_terms, "town").withColumn(
                "ville", urls.slug_to_label("town_slug")
            ),
            "town_slug",
        )
        .withColumns(
            {
                "page_no": extract_listing_page_no(),
                "_name": F.lower("nom_professionnel"),
                "_town": F.lower("ville"),
            }
        )
        .drop("url", "featured", "specialty_slug", "town_slug", "town_label")
    )
    return first_per_key(cards, ["_name", "_town"], CRAWL_ORDER["c"]).drop(
        "_name", "_town"
    )
